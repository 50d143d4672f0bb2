"""Feature encoding and scaling: over fixed level lists, or over levels and scales learned from
past rows and saved, so that new rows are prepared in exactly the same way."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions import exact_quantiles
from tallyframe.operators.quantiles import grouped_quantiles

MAX_LEVELS = 1000


def ordinal_encode(col: str, order: Sequence[str]) -> Column:
    """Rank from 1 in ``order``; an unlisted or NULL value gives NULL."""
    pairs = [x for i, v in enumerate(order) for x in (F.lit(v), F.lit(i + 1))]
    return F.try_element_at(F.create_map(*pairs), F.col(col)).cast("int")


def one_hot(col: str, levels: Sequence[str], prefix: str) -> list[Column]:
    """A 0/1 int column per level, named ``<prefix>_<level lower-case>``; NULL or an
    unlisted value gives all zeros."""
    return [
        F.coalesce(F.col(col) == F.lit(v), F.lit(False)).cast("int").alias(f"{prefix}_{v.lower()}")
        for v in levels
    ]


def bucketize(col: str, cuts: Sequence[tuple[float, str]], default: str) -> Column:
    """First label whose lower cut the value reaches (cuts in descending order), else the
    default; NULL gets the default."""
    expr = None
    for cut, label in cuts:
        cond = F.col(col) >= F.lit(cut)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def robust_scale(df: DataFrame, cols: Sequence[str], suffix: str = "_scaled") -> DataFrame:
    """Add ``<col>_scaled`` = (x - median) / IQR; a zero IQR divides by 1.

    Exact quartiles come from one aggregate whose single row is broadcast."""
    stats = df.agg(*[exact_quantiles(c, [0.25, 0.5, 0.75]).alias(f"_rq_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(stats))
    for c in cols:
        q = F.col(f"_rq_{c}")
        iqr = q[2] - q[0]
        div = F.when(iqr == 0, F.lit(1.0)).otherwise(iqr)
        out = out.withColumn(f"{c}{suffix}", (F.col(c).cast("double") - q[1]) / div)
    return out.drop(*[f"_rq_{c}" for c in cols])


def learn_features(past: DataFrame, categories: Sequence[str], numbers: Sequence[str], max_levels: int = MAX_LEVELS) -> DataFrame:
    """One row for each column: its distinct non-NULL ``levels`` in text order, or its ``quartiles``.

    Fails, naming the column, where one has more than ``max_levels`` levels: it holds free text or
    ids, which one-hot encoding can't represent. Levels are counted before they are gathered, so
    such a column does not fill one task first.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("level")) for c in categories])
    levels = past.select(F.inline(pairs)).where("level is not null").distinct()
    for r in levels.groupBy("name").count().where(F.col("count") > max_levels).orderBy("name").collect():
        raise ValueError(f"column {r['name']} has {r['count']} levels, more than {max_levels}")
    learned = levels.groupBy("name").agg(F.array_sort(F.collect_list("level")).alias("levels"))

    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("x")) for c in numbers])
    quartiles = grouped_quantiles(past.select(F.inline(pairs)), ["name"], "x", [0.25, 0.5, 0.75])
    return learned.select("name", "levels", F.lit(None).cast("array<double>").alias("quartiles")).unionByName(
        quartiles.select("name", F.lit(None).cast("array<string>").alias("levels"), F.col("quantiles").alias("quartiles"))
    )


def _level_flags(levels: Column, value: Column) -> Column:
    return F.transform(levels, lambda level: F.coalesce((level == value).cast("int"), F.lit(0)))


def learned_columns(learned: DataFrame, categories: Sequence[str], numbers: Sequence[str]) -> list[Column]:
    """Feature columns from a saved table of :func:`learn_features`.

    ``<column>_onehot`` holds a 0/1 entry for each learned level; ``unseen`` names the columns whose
    value was never learned; ``<column>_scaled`` is the distance from the median in quartile ranges.
    The table has at most ``max_levels`` levels a column, so it becomes part of the plan.
    """
    known = {r["name"]: r for r in learned.collect()}
    out, unseen = [], []
    for c in categories:
        value = F.col(c).cast("string")
        levels = F.array(*map(F.lit, known[c]["levels"] if c in known else [])).cast("array<string>")
        out.append(_level_flags(levels, value).alias(f"{c}_onehot"))
        unseen.append(F.when(value.isNotNull() & ~F.array_contains(levels, value), F.lit(c)))
    names = F.concat_ws(",", *unseen)
    out.append(F.when(names != "", names).alias("unseen"))
    for c in numbers:
        low, median, high = known[c]["quartiles"] if c in known else (None, None, None)
        spread = None if low is None else high - low or 1.0
        out.append(((F.col(c).cast("double") - F.lit(median)) / F.lit(spread)).cast("double").alias(f"{c}_scaled"))
    return out
