"""Each stage of the corpus pipeline on rows whose fate is known, then all stages together. All texts
are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
REPEATED = "every page of this made up site ends with the same twelve words"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(5)

    def passage(n: int) -> str:
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(n))

    item = passage(30)
    texts = {i: f"{passage(60)}\n{passage(60)}" for i in range(60)}
    texts |= {70: f"{passage(80)}\n{REPEATED}", 71: f"{passage(80)}\n{REPEATED}", 80: f"{passage(50)} {item} {passage(50)}", 90: "too short", 91: None}
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, passage(30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {r[0]: r for r in rows}


def _run(stage, spark, rows, folder):
    found = stage(spark, spark.createDataFrame(list(rows), SCHEMA), folder)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted(map(tuple, found.collect()))


def test_quality_rules_drop_bad_documents_only(spark, corpus):
    folder, rows = corpus
    assert _run(corpus_pipeline.quality_rules, spark, rows.values(), folder) == [r for i, r in rows.items() if i < 90]


def test_line_dedup_takes_the_later_line(spark, corpus):
    folder, rows = corpus
    found = {r[0]: r[1] for r in _run(corpus_pipeline.line_dedup, spark, [r for i, r in rows.items() if i < 90], folder)}
    assert found.pop(71).strip() == rows[71][1].removesuffix(REPEATED).strip()
    assert found == {i: r[1] for i, r in rows.items() if i < 90 and i != 71}


def test_near_dedup_keeps_the_first_copy(spark, corpus):
    folder, rows = corpus
    kept = [r for i, r in rows.items() if i < 90]
    copies = [(100 + i, *rows[i][1:]) for i in range(20)] + [rows[3]] * 30
    assert _run(corpus_pipeline.near_dedup, spark, kept + copies, folder) == kept


def test_decontamination_drops_the_leak(spark, corpus):
    folder, rows = corpus
    kept = [r for i, r in rows.items() if i < 80]
    assert _run(corpus_pipeline.decontamination, spark, [*kept, rows[80]], folder) == kept


def test_whole_pipeline(spark, corpus):
    folder, rows = corpus
    taken = Counter(r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect())
    # Sources weigh 3, 1 and 2 and share 150 % of all words: 1/2, 1/6 and 1/3 of it.
    assert set(taken) <= {i for i in rows if i < 80} and max(taken.values()) <= 3
    words = Counter()
    for i, n in taken.items():
        words[i % 3] += n * len((rows[i][1] if i != 71 else rows[i][1].removesuffix(REPEATED)).split())
    sizes = Counter()
    for i, row in rows.items():
        if i < 80:
            sizes[i % 3] += len((row[1] if i != 71 else row[1].removesuffix(REPEATED)).split())
    total = 1.5 * sum(sizes.values())
    first = min(total / 2, 2 * sizes[0])
    targets = [first, (total - first) / 3, (total - first) * 2 / 3]
    assert all(abs(words[s] - targets[s]) <= 240 for s in range(3)), (words, targets)
