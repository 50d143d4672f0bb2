"""Grouped aggregates, shares, spines and pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyframe.functions import hour_floor, round_half_even, safe_divide
from tallyframe.session import materialize


def exact_sum(col: Column | str, scale: int = 10) -> Column:
    """Sum of a double column computed in decimal, so the result does not depend on the
    order in which partitions are merged; returned as double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(f"decimal(38,{scale})")).cast("double")


def revenue_summary(df: DataFrame, key: str, amount: str, digits: int = 2) -> DataFrame:
    """Revenue, row count and mean order value per non-NULL key, rounded half to even."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(exact_sum(amount).alias("_rev"), F.count(F.lit(1)).alias("n_orders"))
        .select(
            key,
            round_half_even("_rev", digits).alias("total_revenue"),
            "n_orders",
            round_half_even(F.col("_rev") / F.col("n_orders"), digits).alias("avg_order_value"),
        )
    )


def with_grand_total(grouped: DataFrame, col: str, name: str = "_total") -> DataFrame:
    """Attach the column total of an already grouped table to every row.

    The total is a one-row aggregate, so broadcasting it is bounded by construction; the
    grouped input is shared through exchange reuse rather than recomputed.
    """
    total = grouped.agg(F.sum(col).alias(name))
    return grouped.crossJoin(F.broadcast(total))


def value_shares(
    df: DataFrame, key: str, digits: int | None = 1, count_name: str = "n", share_name: str = "share_pct"
) -> DataFrame:
    """Count per non-NULL key value and its percentage of all rows with a value."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    pct = F.lit(100.0) * safe_divide(F.col(count_name), F.col("_total"))
    if digits is not None:
        pct = round_half_even(pct, digits)
    return with_grand_total(counts, count_name).select(key, count_name, pct.alias(share_name))


def sum_shares(df: DataFrame, key: str, value: str, digits: int = 1, share_name: str = "share_pct") -> DataFrame:
    """Each non-NULL key's percentage of the column total over rows with a key."""
    sums = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum(F.col(value).cast("long")).alias("_s"))
    pct = round_half_even(F.lit(100.0) * safe_divide(F.col("_s"), F.col("_total")), digits)
    return with_grand_total(sums, "_s").select(key, pct.alias(share_name))


def hour_spine(buckets: DataFrame, col: str = "hour_start", count_col: str | None = None) -> DataFrame:
    """Every hour from the first to the last bucket of a grouped table (inclusive).

    With ``count_col`` the bounds are taken over buckets with a positive count; referring to
    the aggregated column keeps the optimizer from re-deriving the bounds from the raw input,
    so the grouped result is shared instead of recomputed."""
    key = F.col(col) if count_col is None else F.when(F.col(count_col) > 0, F.col(col))
    bounds = buckets.agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias(col)).where(
        F.col(col).isNotNull()
    )


def resample_count(df: DataFrame, ts: str, out_count: str = "n_requests") -> DataFrame:
    """Rows per left-closed hour from the first to the last bucket, empty hours as 0.

    The grouped counts (one row per hour) are written once to the checkpoint folder; the
    spine's bounds and the join both read that small table, so the input is scanned once."""
    counts = materialize(
        df.where(F.col(ts).isNotNull())
        .groupBy(hour_floor(ts).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias(out_count)),
        df.sparkSession,
        "hourly_counts",
    )
    return hour_spine(counts, "hour_start", out_count).join(counts, "hour_start", "left").select(
        "hour_start", F.coalesce(F.col(out_count), F.lit(0)).cast("long").alias(out_count)
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first k rows in the given order, numbered from 1.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every task keeps its own k best
    rows and only those reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def group_transform(df: DataFrame, keys: Sequence[str], col: str, stat: str = "mean", name: str | None = None) -> DataFrame:
    """Attach a group statistic of ``col`` (sum, mean, median) to every row; a NULL key gets
    NULL. The statistic is aggregated per group and joined back, so a group with a third of
    all rows is combined map-side instead of being ranked in one window task; adaptive
    execution broadcasts the grouped side when it is small."""
    x = F.col(col).cast("double")
    stats = {
        "sum": F.sum(x),
        "mean": F.avg(x),
        "median": F.percentile(x, F.lit(0.5)),
    }
    if stat not in stats:
        raise ValueError(f"unknown statistic {stat!r}; use one of {sorted(stats)}")
    out = name or f"{col}_{stat}"
    grouped = df.groupBy(*keys).agg(stats[stat].alias(out))
    return df.join(grouped, list(keys), "left")


def count_pivot(df: DataFrame, row: str, col: str, levels: Sequence) -> DataFrame:
    """A zero-filled count matrix: one row per ``row`` value, one column per listed level of
    ``col``. The levels are given, so the output schema never depends on the data."""
    return (
        df.groupBy(row)
        .pivot(col, list(levels))
        .agg(F.count(F.lit(1)))
        .na.fill(0, [str(v) for v in levels])
    )


def reindex_order(df: DataFrame, key: str, labels: Sequence[str], position: str = "position") -> DataFrame:
    """Rows in the caller's label order (for example Monday to Sunday): every listed label
    once with its position, columns NULL where the label is absent; other labels dropped.
    The label table is built from the argument, so it is bounded by construction."""
    spark = df.sparkSession
    order = spark.createDataFrame([(i + 1, v) for i, v in enumerate(labels)], f"{position} int, {key} string")
    return F.broadcast(order).join(df, key, "left").orderBy(position)
