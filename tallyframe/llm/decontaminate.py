"""Benchmark decontamination by pigeonhole edit matching.

A test item of m characters may differ from a passage of a document in up to
``error_rate * m`` edits. Split into one piece more than that budget, at least one piece must
survive unchanged, so an automaton over all pieces finds every place worth checking, and
Myers' bit-parallel distance (J. ACM 46(3), 1999) decides each one exactly.

Letter case and runs of white space are ignored on both sides.
"""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import materialize, read_table


def _plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def best_distance(item: str, text: str) -> int:
    """Fewest edits that turn ``item`` into some passage of ``text``."""
    if item in text:
        return 0
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    # Bits say where the distance rises or falls from one row of the edit matrix to the next.
    rises, falls = full, 0
    distance = best = len(item)
    for c in text:
        same = where.get(c, 0)
        flat = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | (full & ~(flat | rises)), rises & flat
        distance += bool(up & last) - bool(down & last)
        best = min(best, distance)
        up, down = up << 1 & full, down << 1 & full
        meets = same | falls
        rises, falls = down | (full & ~(meets | up)), up & meets
    return best


class ItemMatcher:
    """Finds the test items that a text contains within their edit budgets."""

    def __init__(self, items: list[str], error_rate: float):
        self.items = items
        self.budgets = [int(error_rate * len(item)) for item in items]
        self.pieces = ahocorasick.Automaton()
        spots: dict[str, list[tuple[int, int]]] = {}
        for k, (item, budget) in enumerate(zip(items, self.budgets)):
            cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                spots.setdefault(item[a:b], []).append((k, a))
        for piece, at in spots.items():
            self.pieces.add_word(piece, (len(piece), at))
        self.pieces.make_automaton()

    def find(self, text: str | None) -> dict[int, int]:
        """Item number -> smallest distance, for the items found in ``text``."""
        plain, found = _plain(text), {}
        checked: dict[int, tuple[int, int]] = {}
        for end, (length, spots) in self.pieces.iter(plain):
            for k, offset in spots:
                start, budget = end + 1 - length - offset, self.budgets[k]
                lo, hi = max(0, start - budget), start + len(self.items[k]) + budget
                a, b = checked.get(k, (0, 0))
                if found.get(k) == 0 or (a <= lo and hi <= b):
                    continue
                checked[k] = (lo, hi)
                distance = best_distance(self.items[k], plain[lo:hi])
                if distance <= budget:
                    found[k] = min(distance, found.get(k, distance))
        return found


def with_matches(docs: DataFrame, items: DataFrame, error_rate: float = 0.07, block_chars: int = 2_000_000) -> DataFrame:
    """``docs`` plus ``_matches``: array of (item_id, distance) for the test items in each text.

    ``items`` has ``item_id`` and ``text``; NULL and blank items are skipped. The items are
    the query set: they go to the workers in blocks of about ``block_chars`` characters, one
    pass over the documents per block, so an automaton never outgrows a worker.
    """
    plain = materialize(
        items.where(F.trim("text") != "").select(F.col("item_id").cast("string").alias("item_id"), "text"),
        docs.sparkSession,
        "items",
    )
    blocks = 1 + (plain.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    out = docs.withColumn("_matches", F.array().cast("array<struct<item_id:string,distance:int>>"))
    for block in range(blocks):
        own = plain.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        own = [(r["item_id"], _plain(r["text"])) for r in own if _plain(r["text"])]
        if not own:
            continue
        if block:
            out = materialize(out, docs.sparkSession, "matches")
        out = out.withColumn("_matches", F.concat("_matches", _match_column(own, error_rate)(F.col("text"))))
    return out


def _match_column(items: list[tuple[str | None, str]], error_rate: float):
    made: list[ItemMatcher] = []

    @F.arrow_udf("array<struct<item_id:string,distance:int>>")
    def matches(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(ItemMatcher([text for _, text in items], error_rate))
        kind = pa.list_(pa.struct([("item_id", pa.string()), ("distance", pa.int32())]))
        return pa.array(
            [[(items[k][0], d) for k, d in sorted(made[0].find(t).items())] for t in texts.to_pylist()], kind
        )

    return matches


def keep_clean(docs: DataFrame, items: DataFrame, error_rate: float = 0.07) -> DataFrame:
    """The rows of ``docs`` that contain no test item, with all their columns. Rows with a
    NULL or empty text stay; repeated rows share their verdict."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return with_matches(rows, items, error_rate).where(F.size("_matches") == 0).select("row.*")


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, item_id, distance): one row for each test item found in a document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_matches(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("_matches").alias("m")).groupBy("doc_id", "m.item_id").agg(
        F.min("m.distance").alias("distance")
    )
