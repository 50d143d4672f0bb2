"""Exact quantiles of many groups at once, however many rows or distinct values a group has.

Spark's ``percentile`` merges all distinct values of a group in one task. Here each group's
range of values is cut into bins instead, and only the number of rows, the smallest and the
largest value of each bin are kept. The bins that hold a wanted place are cut again until
they hold a single value: with 4,096 bins, two or three passes for most columns. A pass
combines its counts before it shuffles, so a group with most of the rows makes no large task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyframe.session import materialize


def _narrowed(values: DataFrame, by: list[str], ranges: DataFrame, bins: int) -> DataFrame:
    """The bins of ``ranges`` that hold one of their places, each with its true bounds."""
    wide = ranges.where("_lo < _hi").withColumnsRenamed({c: f"_of_{c}" for c in by}).drop("_count")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in by])
    inside = values.join(wide, same & F.col("_x").between(F.col("_lo"), F.col("_hi")))
    # Halves keep the difference of very large values finite; the largest value always gets a bin of its own.
    share = F.try_divide(F.col("_x") / 2 - F.col("_lo") / 2, F.col("_hi") / 2 - F.col("_lo") / 2)
    near = F.least(F.floor(F.coalesce(share, F.lit(0.0)) * bins), F.lit(bins - 1))
    binned = inside.withColumn("_bin", F.when(F.col("_x") == F.col("_hi"), bins).otherwise(near))
    cut = binned.groupBy(*by, "_below", "_bin").agg(
        F.first("_n").alias("_n"),
        F.first("_places").alias("_places"),
        F.count("*").alias("_count"),
        F.min("_x").alias("_lo"),
        F.max("_x").alias("_hi"),
    )
    earlier = Window.partitionBy(*by, "_below").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    cut = cut.withColumn("_start", F.col("_below") + F.coalesce(F.sum("_count").over(earlier), F.lit(0)))
    cut = cut.withColumn("_below", F.col("_start")).drop("_start", "_bin")
    return cut.where(F.exists("_places", lambda p: (p >= F.col("_below")) & (p < F.col("_below") + F.col("_count"))))


def grouped_quantiles(df: DataFrame, by: Sequence[str], col: str, probs: Sequence[float], bins: int = 4096) -> DataFrame:
    """(*by, n, quantiles): for each group, its non-NULL values of ``col`` and their exact,
    linearly interpolated quantiles, as ``percentile`` gives them.

    NULL is a group like any other; groups without a value have no row. NaN counts as NULL.
    """
    by = list(by)
    x = F.col(col).cast("double") + F.lit(0.0)
    values = df.select(*by, x.alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    at = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    places = F.array_distinct(F.array(*[f(p).cast("long") for p in at for f in (F.floor, F.ceil)]))
    ranges = values.groupBy(*by).agg(F.count("*").alias("_n"), F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    ranges = ranges.select(*by, "_n", places.alias("_places"), F.lit(0).cast("long").alias("_below"), F.col("_n").alias("_count"), "_lo", "_hi")
    ranges = materialize(ranges, df.sparkSession, "quantile_ranges")
    found = ranges.where("_lo = _hi")
    while not ranges.where("_lo < _hi").isEmpty():
        ranges = materialize(_narrowed(values, by, ranges, bins).select(ranges.columns), df.sparkSession, "quantile_ranges")
        found = found.unionByName(ranges.where("_lo = _hi"))

    runs = found.groupBy(*by).agg(F.first("_n").alias("_n"), F.collect_list(F.struct("_below", "_count", "_lo")).alias("_runs"))

    def value(place: Column) -> Column:
        held = F.filter("_runs", lambda r: (r["_below"] <= place) & (place < r["_below"] + r["_count"]))
        return held[0]["_lo"]

    def between(p: Column) -> Column:
        low, high = value(F.floor(p)), value(F.ceil(p))
        return F.when(low == high, low).otherwise((F.ceil(p) - p) * low + (p - F.floor(p)) * high)

    return runs.select(*by, F.col("_n").alias("n"), F.array(*[between(p) for p in at]).alias("quantiles"))
