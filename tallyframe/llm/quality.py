"""Document quality rules as a short-circuit cascade.

A rule compares one measure of a text with a limit. Measures differ a lot in cost: counting
symbols is one pass in C, finding repeated word windows sorts every window. The cascade
times each rule on a sample of the corpus, counts how many documents it rejects there, and
runs the rules in order of rejections per second, so most bad documents leave after a cheap
test. The order changes the running time, never the verdict.

Words are runs of characters other than space and the controls 9 to 13. A NULL text counts
as empty.
"""

from __future__ import annotations

import random
import re
import time
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import read_table

_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\x0b\x0c\r"
_CONTINUATION = bytes(range(0x80, 0xC0))
_WINDOW = 5
#: Thai, Lao, Tibetan, Burmese, Khmer, Chinese and Japanese put no spaces between words.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3000-\u30ff\u3400-\u9fff\uf900-\ufaff\uff00-\uffef\U00020000-\U0003ffff]")


class Measures:
    """Measures of one text, each computed when first asked for."""

    def __init__(self, text: bytes | None):
        self.text = text or b""
        self._known: dict[str, int] = {}
        self._words: list[bytes] | None = None

    def __getitem__(self, name: str) -> int:
        if name not in self._known:
            self._known[name] = getattr(self, f"_{name}")()
        return self._known[name]

    @property
    def words(self) -> list[bytes]:
        if self._words is None:
            self._words = self.text.split()
        return self._words

    def _n_words(self) -> int:
        return len(self.words)

    def _word_chars(self) -> int:
        return len(self.text.translate(None, _SPACES + _CONTINUATION))

    def _n_unspaced(self) -> int:
        return len(_UNSPACED.findall(self.text.decode("utf-8", "replace")))

    def _n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, _SYMBOLS))

    def _n_lines(self) -> int:
        return sum(1 for line in self.text.split(b"\n") if line.strip())

    def _n_dup_lines(self) -> int:
        lines = [line for line in self.text.split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    def _n_repeat_words(self) -> int:
        return repeated_window_words(self.words, _WINDOW)


def repeated_window_words(words: list[bytes], width: int) -> int:
    """How many words lie in a ``width``-word window that occurs twice or more in ``words``.

    Windows are named exactly: pairs of names are numbered until a name covers the window,
    so memory stays in proportion to the text.
    """
    n = len(words) - width + 1
    if n < 2:
        return 0
    ids: dict[bytes, int] = {}
    single = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    if len(ids) == len(words):
        return 0
    name, length = single, 1
    while length < width:
        step = min(length, width - length)
        pairs = name[: len(name) - step] * np.int64(len(words)) + name[step:]
        name = np.unique(pairs, return_inverse=True)[1]
        length += step
    again = np.bincount(name)[name] > 1
    if not again.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    at = np.nonzero(again)[0]
    edges[at] += 1
    np.subtract.at(edges, at + width, 1)
    return int((np.cumsum(edges)[:-1] > 0).sum())


@dataclass(frozen=True)
class Rule:
    """Rejects a document when ``rejects(measures)`` is true."""

    name: str
    rejects: Callable[[Measures], bool]


def _odd_word_length(m: Measures) -> bool:
    """Too long counts only where most characters are of scripts that put spaces between words."""
    if m["word_chars"] > 20 * m["n_words"]:
        return 2 * m["n_unspaced"] <= m["word_chars"]
    return m["word_chars"] < 2 * m["n_words"]


#: Too short to train on, or more than a fifth of the words inside repeated windows.
BASE_RULES = [
    Rule("few_words", lambda m: m["n_words"] < 10),
    Rule("repeated_windows", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
]

#: Markup debris and tables, repeated lines, and texts whose mean word length no language has.
TEXT_RULES = [
    Rule("symbols", lambda m: 100 * m["n_symbols"] > 30 * m["n_words"]),
    Rule("repeated_lines", lambda m: m["n_dup_lines"] > 2 and 100 * m["n_dup_lines"] > 30 * m["n_lines"]),
    Rule("word_length", _odd_word_length),
]


def _some_files(docs: DataFrame, n: int) -> DataFrame:
    """The rows of ``n`` files of ``docs`` drawn at random; all rows where it isn't read from files."""
    files = sorted(docs.inputFiles())
    drawn = random.Random(17).sample(files, min(n, len(files)))
    try:
        return docs.where(F.col("_metadata.file_path").isin(drawn))
    except AnalysisException:
        return docs


def rule_order(docs: DataFrame, rules: list[Rule], sample_rows: int = 500, sample_files: int = 8) -> list[Rule]:
    """``rules`` by rejections per second on up to ``sample_rows`` documents, best first.

    The documents come from ``sample_files`` files. Spark reads one partition of them and goes on
    to more only while rows are missing, so the cost doesn't grow with the corpus.
    """

    def timed(batches):
        seen = 0
        for batch in batches:
            texts = batch.column(0).to_pylist()[: sample_rows - seen]
            seen += len(texts)
            spent, rejected = [], []
            for text in texts:
                marks, verdicts = [time.perf_counter()], []
                for rule in rules:
                    verdicts.append(bool(rule.rejects(Measures(text))))
                    marks.append(time.perf_counter())
                spent.append(np.diff(marks).tolist())
                rejected.append(verdicts)
            yield pa.RecordBatch.from_pydict(
                {"spent": pa.array(spent, pa.list_(pa.float64())), "rejected": pa.array(rejected, pa.list_(pa.bool_()))}
            )

    texts = _some_files(docs, sample_files).select(F.col("text").cast("binary").alias("text")).where(F.rand(17) < 0.2)
    found = texts.mapInArrow(timed, "spent array<double>, rejected array<boolean>").limit(sample_rows).collect()
    rates = [(sum(r.rejected[i] for r in found) + 1) / (sum(r.spent[i] for r in found) + 1e-9) for i in range(len(rules))]
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-rates[i], i))]


def passes_rules(rules: list[Rule]):
    """A column function: true where a text passes every rule, tested in the given order."""

    @F.arrow_udf("boolean")
    def passes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [not any(rule.rejects(m) for rule in rules) for m in map(Measures, texts.to_pylist())], pa.bool_()
        )

    return lambda text: passes(F.col(text).cast("binary"))


def keep_good(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes every rule, with all their columns.

    Repeated rows get the same verdict; a NULL or empty text is rejected for its length; an
    empty table gives an empty table.
    """
    ordered = rule_order(docs, rules or BASE_RULES + TEXT_RULES)
    return docs.where(passes_rules(ordered)("text"))


def measure_documents(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """(doc_id, measures, base_failed, kept): the base measures of every document and its verdict.

    Documents that fail a base rule skip the other rules.
    """
    ordered = rule_order(docs, rules)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fields = ", ".join(f"{n}: long" for n in names)

    @F.arrow_udf(f"struct<{fields}, base_failed: boolean, kept: boolean>")
    def report(texts: pa.Array) -> pa.Array:
        rows = []
        for m in map(Measures, texts.to_pylist()):
            failed = any(rule.rejects(m) for rule in BASE_RULES)
            kept = not failed and not any(rule.rejects(m) for rule in ordered)
            rows.append([*(m[n] for n in names), failed, kept])
        columns = list(zip(*rows)) or [[]] * (len(names) + 2)
        types = [pa.int64()] * len(names) + [pa.bool_()] * 2
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], [*names, "base_failed", "kept"]
        )

    return docs.select("doc_id", report(F.col("text").cast("binary")).alias("q")).select("doc_id", "q.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base quality measures and the keep-or-reject verdict of every document."""
    return measure_documents(read_table(spark, tables_dir, "documents"), TEXT_RULES)
