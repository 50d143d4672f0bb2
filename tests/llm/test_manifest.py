"""The Merkle manifest against a plain recursive version, on rows built here."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, rank string, tree string, path string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text) -> str:
    fields = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def grow(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def climb(levels, at, digest):
    """The siblings on the way up, and the root that ``digest`` leads to."""
    siblings = []
    for level in levels[:-1]:
        run, own = level[at // 8 * 8 :][:8], at % 8
        siblings += run[:own] + run[own + 1 :]
        digest = sha("".join(run[:own] + [digest] + run[own + 1 :]))
        at //= 8
    return siblings, digest


def brute(rows):
    trees: dict = {}
    for r in rows:
        trees.setdefault(r["lang"], []).append(r)
    langs = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    for x in langs:
        trees[x].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["text"])))
    levels = {x: grow([leaf(r, r["text"]) for r in trees[x]]) for x in langs}
    top = grow([levels[x][-1][0] for x in langs])
    out = []
    for i, x in enumerate(langs):
        for j, r in enumerate(trees[x]):
            below, digest = climb(levels[x], j, leaf(r, r["received"]))
            above, digest = climb(top, i, digest)
            own, root = levels[x][0][j], top[-1][0]
            out.append((r["doc_id"], own, levels[x][-1][0], root, sha("".join(below + above)), digest, digest == root))
    return out


def text(i: int) -> str | None:
    return None if i % 11 == 0 else "" if i % 13 == 0 else f"Text é 日本 {i} " * (3000 if i == 5 else i % 4)


@pytest.fixture(scope="module")
def docs(spark):
    """Languages of one, two, nine, 70 and 600 documents, a NULL id, NULL fields and repeated rows."""
    sizes = {"xx": 1, None: 2, "é": 9, "Z": 70, "en": 600}
    langs = [x for x, n in sizes.items() for _ in range(n)]
    rows = [(i * 37 % 1009, f"s{i % 3}" if i % 7 else None, x, i if i % 5 else None, text(i), "d", "r", "t", "p") for i, x in enumerate(langs)]
    return spark.createDataFrame([*rows, *[rows[-1]] * 20, (None, None, "en", None, None, None, None, None, None)], SCHEMA)


def test_proofs_equal_a_plain_version(docs):
    altered = docs.withColumn("received", F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text")))
    got = [tuple(r) for r in manifest.verify_copies(altered, "received").collect()]
    want = brute(altered.collect())
    assert sorted(got, key=str) == sorted(want, key=str)
    assert 0 < sum(r[-1] for r in got) < len(got)


@pytest.mark.parametrize("condition", ["lang = 'xx'", "lang = 'Z'", "lang is null"])
def test_a_single_language(docs, condition):
    part = docs.where(condition).withColumn("received", F.col("text"))
    got = [tuple(r) for r in manifest.verify_copies(part, "received").collect()]
    assert sorted(got, key=str) == sorted(brute(part.collect()), key=str)
    assert all(r[-1] for r in got)


def test_single_requests_and_stored_records(docs):
    made = manifest.build(docs.where("lang = 'Z'"))
    records = {r["digest"]: r["children"] for r in made.records().collect()}
    leaves = [made.root]
    while leaves[0] in records:
        leaves = [c for d in leaves for c in records[d]]
    assert leaves == [r["digest"] for r in made.leaves.orderBy("rank").collect()]
    asked = made.leaves.where("rank = 9").select("tree", "rank", F.col("rank").alias("request"))
    found = manifest.proofs(made, asked).select("digest", manifest.fold(F.col("digest"), F.col("path"))).collect()
    assert [tuple(r) for r in found] == [(leaves[9], made.root)]


def test_empty_table(docs):
    none = docs.where("false").withColumn("received", F.col("text"))
    assert manifest.verify_copies(none, "received").count() == 0
    assert manifest.build(none).records().count() == 0
