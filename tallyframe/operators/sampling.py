"""Seeded, exact-size sampling that gives the same rows whatever the input partitioning.

Identical rows are interchangeable, so a row's identity is its content plus a copy number.
``indexed_rows`` numbers all rows 0..N-1 in a content-defined order without moving the
table through one task:

1. Identical rows are counted (``groupBy(all columns)``, combined map-side, so even a
   group holding a third of the table shrinks to one row before the shuffle).
2. Distinct rows are ordered by a hash of their content and cut into ranges of hashes; each
   range's rows get a running start offset from a window inside the range, plus the range's
   offset from a window over the (few) range totals. The index follows the hash order, so it
   does not depend on how many ranges there are.
3. Each distinct row is expanded back to its copies in chunks of bounded size, so a large
   group is expanded by many tasks, not one.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyframe.session import estimated_bytes, materialize

_CHUNK = 100_000
# Bytes of distinct rows ranked by one window task when numbering rows.
_BUCKET_BYTES = 128 * 1024 * 1024
# Samples up to this size are taken with a per-task top-k; larger ones by key bands.
_TOP_K_LIMIT = 100_000


def indexed_rows(df: DataFrame, buckets: int | None = None, index_col: str = "_row_index") -> DataFrame:
    """All rows of ``df`` with a dense ``index_col`` 0..N-1, deterministic for the content."""
    cols = df.columns
    spark = df.sparkSession
    if buckets is None:
        base = max(8, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
        size = estimated_bytes(df)
        buckets = max(base, math.ceil(size / _BUCKET_BYTES)) if size else base
    order = [F.col("_h")] + [F.col(c).asc_nulls_first() for c in cols]
    groups = (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_cnt"))
        .withColumn("_h", F.xxhash64(*[F.col(c) for c in cols]))
        .withColumn(
            "_b", F.least(F.floor((F.col("_h") / F.lit(2.0**64) + 0.5) * buckets), F.lit(buckets - 1)).cast("long")
        )
    )
    in_bucket = groups.withColumn(
        "_end",
        F.sum("_cnt").over(
            Window.partitionBy("_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    # One row per bucket: the window below runs over at most `buckets` rows.
    bucket_sizes = groups.groupBy("_b").agg(F.sum("_cnt").alias("_bsize"))
    bucket_offsets = bucket_sizes.select(
        "_b",
        (
            F.sum("_bsize").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow))
            - F.col("_bsize")
        ).alias("_boff"),
    )
    starts = in_bucket.join(F.broadcast(bucket_offsets), "_b").withColumn(
        "_start", F.col("_boff") + F.col("_end") - F.col("_cnt")
    )
    chunks = starts.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.ceil(F.col("_cnt") / F.lit(_CHUNK)).cast("int") - 1))
    ).repartition("_h", "_chunk")
    copies = chunks.withColumn(
        "_k",
        F.explode(
            F.sequence(
                F.col("_chunk") * F.lit(_CHUNK),
                F.least(F.col("_cnt"), (F.col("_chunk") + 1) * F.lit(_CHUNK)) - 1,
            )
        ),
    )
    return copies.select(*cols, (F.col("_start") + F.col("_k")).cast("long").alias(index_col))


def _smallest_keys(keyed: DataFrame, n: int, lo: int, hi: int, total: int) -> DataFrame:
    """The n rows with the smallest (_key, _row_index) among ``total`` rows whose keys are
    uniform on [lo, hi).

    Small n: a per-task top-k. Large n: the rows below a cut a few standard deviations
    under the expected n-th key are taken whole, and the search recurses into the narrow
    band around the cut, so no task ever ranks more than a band of about sqrt(n) rows.
    """
    if n >= total:
        return keyed
    if n <= _TOP_K_LIMIT:
        return keyed.orderBy("_key", "_row_index").limit(n)
    p = n / total
    spread = 6.0 * math.sqrt(p * (1.0 - p) / total) + 10.0 / total
    while True:
        a = lo + int(max(0.0, p - spread) * (hi - lo))
        b = lo + int(min(1.0, p + spread) * (hi - lo)) if p + spread < 1.0 else hi
        got = keyed.agg(
            F.count_if(F.col("_key") < a).alias("below"),
            F.count_if((F.col("_key") >= a) & (F.col("_key") < b)).alias("band"),
        ).first()
        if got["below"] == 0 and got["band"] >= total:
            # The band is the whole input: it is already small enough to rank directly.
            return keyed.orderBy("_key", "_row_index").limit(n)
        if got["below"] <= n <= got["below"] + got["band"]:
            band = keyed.where((F.col("_key") >= a) & (F.col("_key") < b))
            rest = _smallest_keys(band, n - got["below"], a, b, got["band"])
            return keyed.where(F.col("_key") < a).unionByName(rest)
        spread *= 2.0


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows without replacement: the rows whose dense index has the
    smallest seeded hash. Deterministic for the content, whatever the partitioning."""
    keyed = indexed_rows(df).withColumn("_key", F.xxhash64(F.lit(seed), F.col("_row_index")))
    if n <= _TOP_K_LIMIT:
        return keyed.orderBy("_key", "_row_index").limit(n).select(*df.columns)
    keyed = materialize(keyed, df.sparkSession, "sample_keys")
    total = keyed.count()
    chosen = _smallest_keys(keyed, n, -(2**63), 2**63, total)
    return chosen.select(*df.columns)


def sample_by_group(df: DataFrame, group: Column, plan: Mapping[str, tuple[str, int]]) -> DataFrame:
    """For each value of ``group`` in ``plan``, given (fraction, seed), exactly that fraction of its
    rows, rounded half to even, without replacement. Other values give no rows. Fractions are
    decimal texts, so that halves are exact."""
    sizes = df.where(group.isin(*plan)).groupBy(group.alias("g")).count()
    rows = {r["g"]: r["count"] for r in sizes.collect()}
    parts = df.limit(0)
    for value, (fraction, seed) in plan.items():
        n = round(Decimal(fraction) * rows.get(value, 0))
        parts = parts.unionByName(sample_rows(df.where(group == value), n, seed))
    return parts


def bootstrap_sample(df: DataFrame, seed: int, frac: float = 1.0) -> DataFrame:
    """round(frac x rows) draws with replacement; draw i picks row position
    hash(seed, i) mod rows, so every position is equally likely on every draw."""
    spark = df.sparkSession
    n = df.count()
    draws = int(round(frac * n))
    if n == 0 or draws == 0:
        return df.limit(0)
    picks = spark.range(draws).select(
        F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(n)).alias("_row_index")
    )
    idx = indexed_rows(df)
    return picks.join(idx, "_row_index").select(*df.columns)


def repeated_sample_means(
    df: DataFrame, col: str, sizes: list[int], trials: int, seed: int
) -> DataFrame:
    """Mean of ``col`` in each of ``trials`` samples without replacement per sample size.

    A sample is drawn as row positions: draw i of (size, trial) is a seeded hash modulo the
    row count, and the first ``size`` different positions count. Only the drawn positions are
    joined to the row index. Should a sample run short of different positions, all are drawn
    again with twice as many draws. A size of at least the row count takes every row.
    Returns (sample_size, trial, sample_mean).
    """
    spark = df.sparkSession
    base = materialize(indexed_rows(df.where(F.col(col).isNotNull()).select(col)), spark, "sample_index")
    n = base.count()
    wanted = [(s, min(s, n), t) for s in sizes for t in range(1, trials + 1)]
    plan = spark.createDataFrame(wanted, "sample_size int, _take long, trial int")
    per_row = 2
    while True:
        every = F.col("_take") == n
        draws = F.when(every, F.col("_take")).otherwise(per_row * F.col("_take") + 10)
        drawn = plan.where("_take > 0").withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), draws)))
        position = F.pmod(F.xxhash64(F.lit(seed), "sample_size", "trial", "_i"), F.lit(max(n, 1)))
        different = drawn.withColumn("_row_index", F.when(every, F.col("_i") - 1).otherwise(position))
        different = different.groupBy("sample_size", "_take", "trial", "_row_index").agg(F.min("_i").alias("_i"))
        turn = F.row_number().over(Window.partitionBy("sample_size", "trial").orderBy("_i"))
        chosen = materialize(different.withColumn("_turn", turn).where("_turn <= _take"), spark, "sample_positions")
        short = chosen.groupBy("sample_size", "_take", "trial").count().where("count < _take")
        if short.isEmpty():
            break
        per_row *= 2
    return chosen.join(base, "_row_index").groupBy("sample_size", "trial").agg(
        F.avg(F.col(col).cast("double")).alias("sample_mean")
    )
