"""SimHash near-duplicates through a hierarchical index in Gray order.

A document's 64-bit fingerprint has a bit set where more than half of its word-shingle
hashes have it set, so similar texts differ in few bits. Two fingerprints within ``max_bits``
agree on some of any ``max_bits + c`` blocks of bits; each fingerprint is dealt out once per
choice of ``c`` blocks, and every partition builds an index over what it received:
fingerprints sorted by Gray rank, upper nodes standing for runs that share their leading bits.
Pairs of nodes are compared from the top; once the shared bits of two nodes differ in too
many places, everything below them is pruned together.

Each partition passes on one link per fingerprint and group it found, not all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.components import connected_components
from tallyframe.session import materialize, read_table

_SEED = 42
_BLOCK = 65_536
_LEVEL_BITS = 8
_FRONTIER = 2_000_000


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a text's word shingles (A-Z lower-cased, repeats counted); 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    hashed = xxhash.xxh64_intdigest
    for lo in range(0, n, _BLOCK):
        hi = min(n, lo + _BLOCK)
        part = [words[lo + k : hi + k] for k in range(shingle)] if len(words) >= shingle else [[b" ".join(words)]]
        values = np.fromiter((hashed(b" ".join(t), _SEED) for t in zip(*part)), np.uint64, hi - lo)
        ones += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > n, bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprint_column(text: str, shingle: int):
    """The fingerprint of column ``text`` as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in texts.to_pylist()], pa.int64())

    return simhash(F.col(text).cast("binary"))


def _layout(blocks: int) -> list[tuple[int, int]]:
    """(first bit, width) of each of ``blocks`` nearly equal blocks of 64 bits."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _permuted(values: np.ndarray, chosen: tuple[int, ...], layout: list[tuple[int, int]]) -> np.ndarray:
    """``values`` with the chosen blocks moved to the leading bits."""
    out = np.zeros_like(values)
    for i in [*chosen, *(i for i in range(len(layout)) if i not in chosen)]:
        start, width = layout[i]
        out = (out << np.uint64(width)) | ((values >> np.uint64(start)) & np.uint64((1 << width) - 1))
    return out


def _gray_rank(values: np.ndarray) -> np.ndarray:
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def near_pairs(values: np.ndarray, key_bits: int, max_bits: int):
    """Yields index arrays (i, j) of distinct ``values`` that share their leading ``key_bits``
    and differ in at most ``max_bits`` bits; ``values`` must be sorted by Gray rank."""
    depths = [*range(key_bits, 64, _LEVEL_BITS), 64]
    starts = []
    for depth in depths:
        top = values >> np.uint64(64 - depth)
        starts.append(np.concatenate([[0], np.nonzero(top[1:] != top[:-1])[0] + 1]).astype(np.int64))
    # First child of each node; a node's children end where the next node's begin.
    child = [np.append(np.searchsorted(low, up), len(low)) for up, low in zip(starts, starts[1:])]
    roots = np.nonzero(np.diff(np.append(starts[0], len(values))) > 1)[0]
    stack = [(0, roots, roots)]
    while stack:
        level, a, b = stack.pop()
        if not len(a):
            continue
        if level == len(depths) - 1:
            apart = a != b
            yield a[apart], b[apart]
            continue
        begin = child[level]
        wide = begin[b + 1] - begin[b]
        size = (begin[a + 1] - begin[a]) * wide
        if size.sum() > _FRONTIER and len(a) > 1:
            half = len(a) // 2
            stack += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        pair = np.repeat(np.arange(len(a)), size)
        within = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
        x = begin[a][pair] + within // wide[pair]
        y = begin[b][pair] + within % wide[pair]
        low = starts[level + 1]
        differing = np.bitwise_count((values[low[x]] ^ values[low[y]]) >> np.uint64(64 - depths[level + 1]))
        keep = (x <= y) & (differing <= max_bits)
        stack.append((level + 1, x[keep], y[keep]))


def _merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest reachable index of each item after adding the links (i, j)."""
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all fingerprints of column ``fp`` at most ``max_bits`` apart.

    Chains of links lead from each fingerprint to every other within reach; the links are
    not all pairs. More blocks are used for larger tables, which keeps the groups that share
    their key small and changes no result.
    """
    spark = prints.sparkSession
    n = prints.count()
    clean = 1
    while n >> (64 * clean // (max_bits + clean)) > 16 and clean < 4:
        clean += 1
    layout = _layout(max_bits + clean)
    choices = list(combinations(range(len(layout)), clean))
    key_bits = [sum(layout[i][1] for i in c) for c in choices]

    def deal(batches):
        for batch in batches:
            values = np.asarray(batch.column(0)).view(np.uint64)
            for k, chosen in enumerate(choices):
                key = _permuted(values, chosen, layout) >> np.uint64(64 - key_bits[k])
                yield pa.RecordBatch.from_pydict(
                    {"choice": np.full(len(values), k, np.int32), "bits": key.view(np.int64), "fp": values.view(np.int64)}
                )

    def search(batches):
        parts = [(np.asarray(b.column(0)), np.asarray(b.column(2)).view(np.uint64)) for b in batches]
        if not parts:
            return
        choice, values = (np.concatenate(x) for x in zip(*parts))
        for k in np.unique(choice):
            own = values[choice == k]
            moved = _permuted(own, choices[k], layout)
            order = np.argsort(_gray_rank(moved))
            own, moved = own[order], moved[order]
            root = np.arange(len(own))
            for i, j in near_pairs(moved, key_bits[k], max_bits):
                root = _merge(root, i, j)
            linked = np.nonzero(root != np.arange(len(own)))[0]
            yield pa.RecordBatch.from_pydict(
                {"a": own[linked].view(np.int64), "b": own[root[linked]].view(np.int64)}
            )

    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n * len(choices) // 1_000_000)
    dealt = prints.select("fp").mapInArrow(deal, "choice int, bits long, fp long")
    return dealt.repartition(parts, "choice", "bits").mapInArrow(search, "a long, b long")


def with_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints`` (any columns, with ``fp``) plus ``group``, one value per near-duplicate group."""
    links = near_links(prints.select("fp").distinct(), max_bits)
    found = connected_components(links).select(F.col("node").alias("fp"), F.col("component").alias("group"))
    return prints.join(found, "fp", "left").withColumn("group", F.coalesce("group", "fp"))


def _looked_up(rows: DataFrame, values: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` joined with ``values``, which has one row per ``key`` and the number ``n`` of its rows.

    Keys that hold over a thousandth of all rows, so fewer than a thousand, are broadcast: no
    task receives all rows of a frequent key.
    """
    frequent = F.broadcast(values.where(F.col("n") * 1000 > total).drop("n"))
    rest = rows.join(frequent, key, "left_anti").join(values.drop("n"), key)
    return rows.join(frequent, key).unionByName(rest)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable through links of at most ``max_bits``
    differing bits. Texts without words share fingerprint zero. Repeated rows stay rows.
    """
    spark = docs.sparkSession
    prints = materialize(docs.select("doc_id", fingerprint_column("text", shingle).alias("fp")), spark, "prints")
    each = prints.groupBy("fp").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    each = materialize(with_groups(each, max_bits), spark, "print_groups")
    groups = each.groupBy("group").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("n"))
    named = _looked_up(each.select("fp", "group", F.col("n").alias("rows")), groups, "group", each.count())
    named = materialize(named.select("fp", F.col("rows").alias("n"), "component_id"), spark, "print_components")
    return _looked_up(prints, named, "fp", prints.count()).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of each near-duplicate group of ``docs``, with all its columns: the smallest
    doc_id (NULL ids last, ties by text hash). Only ids and hashes are grouped; the texts
    are joined to the survivors once."""
    spark = docs.sparkSession
    key = F.xxhash64("text")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", key.alias("text_key"))
    prints = docs.select(place.alias("place"), fingerprint_column("text", shingle).alias("fp"))
    each = materialize(prints.groupBy("fp").agg(F.min("place").alias("first")), spark, "prints")
    chosen = with_groups(each, max_bits).groupBy("group").agg(F.min("first").alias("place"))

    # Keys without NULLs serve the join and the removal of repeats alike, so texts are shuffled once.
    place_key = [
        F.col("place.last").alias("last"),
        F.coalesce(F.col("place.doc_id").cast("string"), F.lit("")).alias("id"),
        F.col("place.text_key").alias("text_key"),
    ]
    rows = docs.select(F.struct(*docs.columns).alias("row"), place.alias("place")).select("row", *place_key)
    keys = ["last", "id", "text_key"]
    return rows.join(chosen.select(*place_key), keys, "left_semi").dropDuplicates(keys).select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
