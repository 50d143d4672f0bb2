"""Remove repeated phrases with Aho-Corasick automata.

A phrase is a window of consecutive words. Recurring phrases are confirmed across the corpus
first; each shard of the corpus then compiles the confirmed phrases it contains into an
automaton and streams its documents through it, which finds every occurrence. An automaton
holds phrases of its own shard only, so its size is bounded by the shard, and every document
is read once however many phrases the corpus repeats.

Words are runs of characters other than space and the controls 9 to 13.
"""

from __future__ import annotations

import random
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import windows as w
from tallyframe.session import read_table


# A word's number is spelled in two characters, the second of eleven bits. The automaton searches a node's
# branches one by one, so few characters make it far faster than one symbol for each word.
_SPELLED = 2


def _spell(numbers: np.ndarray) -> str:
    return np.stack([(numbers >> 11) + 48, (numbers & 2047) + 48], axis=1).astype("<u2").tobytes().decode("utf-16-le")


_IS_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
_seeds = random.Random(0)
_BYTE = np.array([_seeds.getrandbits(64) for _ in range(256)], np.uint64)
_PLACE = np.uint64(_seeds.getrandbits(61) * 8 + 5)


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit polynomial hash of every word of all texts in a row, and the words of each text."""
    symbols = np.frombuffer(b"".join(t + b" " for t in texts), np.uint8)
    space = _IS_SPACE[symbols]
    edges = np.nonzero(np.diff(space, prepend=True))[0]
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    first = np.cumsum(sizes) - sizes
    letters = symbols[~space]
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    powers = np.cumprod(np.full(sizes.max(initial=0), _PLACE))
    ends = np.cumsum([len(t) + 1 for t in texts])
    return np.add.reduceat(_BYTE[letters] * powers[place], first), np.diff(np.searchsorted(starts, ends), prepend=0)


class _Shard:
    """The words of one chunk."""

    def __init__(self, ids: list[int | None], texts: list[bytes], length: int):
        self.ids = w.chunk_ids(ids)
        self.words, sizes = _word_hashes(texts)
        self.windows = w.Windows(self.ids, self.words, sizes, length, max(1, length * 8 // 13))

    @cached_property
    def spelled(self) -> str:
        """The words as the automaton reads them, numbered within the chunk."""
        return _spell(np.unique(self.words, return_inverse=True)[1])


class _Rounds:
    def __init__(self, length: int, buckets: int):
        self.length, self.buckets = length, buckets

    def anchors(self, ids, texts, answers) -> w.Question:
        held = _Shard(ids, texts, self.length).windows
        return w.Question(held.run_anchor, held.run_doc)

    def _phrases(self, held: w.Windows, answers) -> tuple[np.ndarray, w.Question]:
        """Starts of windows around a repeated anchor, and the question whether they recur."""
        anchors = w.Question(held.run_anchor, held.run_doc)
        again = anchors.repeated(w.read_answers(answers, 0, anchors, self.buckets))
        left, docs = held.members(np.nonzero(again)[0])
        return left, w.Question(held.name_at[left], docs)

    def phrases(self, ids, texts, answers) -> w.Question:
        return self._phrases(_Shard(ids, texts, self.length).windows, answers)[1]

    def automaton(self, shard: _Shard, answers) -> ahocorasick.Automaton:
        """The recurring phrases of the shard; each leads to the smallest document id that
        holds it, or to None when an earlier document outside the shard does."""
        left, question = self._phrases(shard.windows, answers)
        elsewhere = w.read_answers(answers, 1, question, self.buckets)
        confirmed = np.nonzero(question.earlier(elsewhere))[0]
        _, one_of_each = np.unique(question.group[confirmed], return_index=True)
        found = ahocorasick.Automaton()
        for i in confirmed[one_of_each]:
            at, group = left[i], question.group[i]
            first = None if elsewhere[group] else int(question.docs[group])
            found.add_word(shard.spelled[at * _SPELLED : (at + self.length) * _SPELLED], (first,))
        found.make_automaton()
        return found


def without_repeated_phrases(docs: DataFrame, length: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``docs``.

    Removes each word covered by a ``length``-word window whose words also start in a document
    with a smaller doc_id; ``kept`` joins the rest by single spaces. NULL texts have no words,
    NULL ids come last, rows with equal ids do not affect each other.
    """
    chunks = w.chunk_table(docs)
    rounds = _Rounds(length, w.bucket_count(chunks))
    answers: list[DataFrame] = []
    for question, exact in ((rounds.anchors, False), (rounds.phrases, True)):
        answers.append(w.ask(w.with_answers(chunks, answers), question, rounds.buckets, exact))

    def stream(batches):
        for row in w.read_chunks(batches):
            shard = _Shard(row["ids"], row["texts"], length)
            automaton = rounds.automaton(shard, row["answers"])
            sizes, removed, kept, at = [], [], [], 0
            for doc, text in zip(shard.ids.tolist(), map(bytes.split, row["texts"])):
                spelled, ends = shard.spelled[at * _SPELLED : (at + len(text)) * _SPELLED], []
                at += len(text)
                if len(automaton) and len(text) >= length:
                    found = ((end + 1, first) for end, (first,) in automaton.iter(spelled))
                    ends = [e // _SPELLED - 1 for e, first in found if e % _SPELLED == 0 and (first is None or first < doc)]
                remove = w.covered(len(text), np.array(ends, np.int64) - length + 1, length)
                sizes.append(len(text))
                removed.append(int(remove.sum()))
                kept.append(b" ".join(x for x, r in zip(text, remove.tolist()) if not r) if ends else b" ".join(text))
            columns = [*(pa.array(c, pa.int64()) for c in (row["ids"], sizes, removed)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    final = w.with_answers(chunks, answers).select("ids", "sizes", "texts", "answers")
    return final.mapInArrow(stream, "doc_id long, n_words long, n_removed long, kept binary")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document's words, as counts and a digest."""
    cut = without_repeated_phrases(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
