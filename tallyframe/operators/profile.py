"""Column profiling and validation.

Every profile is one wide aggregate (or one unpivot + aggregate) reshaped to long form with
``inline``; no job is run per column, so the job count does not grow with the column count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType
from pyspark.sql.window import Window

from tallyframe.functions import exact_quantiles, parse_iso_date, round_half_even, safe_divide
from tallyframe.session import materialize


def long_form(df: DataFrame, structs: Sequence[Column]) -> DataFrame:
    """Turn a one-row (or any) frame with per-column structs into one row per struct."""
    return df.select(F.inline(F.array(*structs)))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """One row: n_rows and n_duplicate_rows (rows minus distinct full rows; NULL equals NULL).

    Grouping by every column is NULL-safe and combines map-side.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").cast("long").alias("n_rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("n_duplicate_rows"),
    ).select(F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("n_duplicate_rows", F.lit(0)).alias("n_duplicate_rows"))


def _as_text(df: DataFrame, c: str) -> Column:
    """A value as text for counting. Floating values get + 0.0 first so that -0.0 and 0.0,
    which are equal numbers, become the same text."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, (FloatType, DoubleType)):
        return (F.col(c) + F.lit(0.0)).cast("string")
    return F.col(c).cast("string")


def unpivot_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) pairs, values as text; NULL values kept."""
    return df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value")) for c in cols]))
    )


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, n_distinct) of non-NULL values, exact, from one unpivot + two aggregates."""
    pairs = unpivot_text(df, cols).where(F.col("value").isNotNull()).distinct()
    counts = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(counts, "column_name", "left").select(
        "column_name", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct")
    )


def missing_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(position, column_name, n_missing, n_rows) for each column, one aggregate."""
    cols = list(cols or df.columns)
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)]
    )
    return long_form(
        agg,
        [
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("column_name"),
                F.col(f"_m{i}").cast("long").alias("n_missing"),
                F.col("_rows").cast("long").alias("n_rows"),
            )
            for i, c in enumerate(cols)
        ],
    )


def missing_summary(df: DataFrame, digits: int = 2) -> DataFrame:
    """Columns with at least one NULL: n_missing and missing_pct of all rows."""
    m = missing_counts(df)
    return m.where(F.col("n_missing") > 0).select(
        "column_name",
        "n_missing",
        round_half_even(F.lit(100.0) * safe_divide("n_missing", "n_rows"), digits).alias("missing_pct"),
    )


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column, one aggregate."""
    exprs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        exprs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            exact_quantiles(x, [0.25, 0.5, 0.75]).alias(f"q{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    agg = df.agg(*exprs)
    return long_form(
        agg,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("long").alias("count"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"std{i}").alias("std"),
                F.col(f"min{i}").alias("min"),
                F.col(f"q{i}")[0].alias("q25"),
                F.col(f"q{i}")[1].alias("q50"),
                F.col(f"q{i}")[2].alias("q75"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(cols)
        ],
    )


def iqr_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """One row with q1_<c>, q3_<c>, lo_<c>, hi_<c> for each column (exact quartiles)."""
    agg = df.agg(*[exact_quantiles(c, [0.25, 0.75]).alias(f"_q_{c}") for c in cols])
    out = []
    for c in cols:
        q1, q3 = F.col(f"_q_{c}")[0], F.col(f"_q_{c}")[1]
        out += [
            q1.alias(f"q1_{c}"),
            q3.alias(f"q3_{c}"),
            (q1 - F.lit(k) * (q3 - q1)).alias(f"lo_{c}"),
            (q3 + F.lit(k) * (q3 - q1)).alias(f"hi_{c}"),
        ]
    return agg.select(*out)


def outside(c: str) -> Column:
    """Strictly outside the fences attached as lo_<c>/hi_<c>; never NULL."""
    x = F.col(c).cast("double")
    return F.coalesce((x < F.col(f"lo_{c}")) | (x > F.col(f"hi_{c}")), F.lit(False))


def iqr_outlier_summary(df: DataFrame, cols: Sequence[str], k: float = 1.5, digits: int = 2) -> DataFrame:
    """Fences and outlier counts per column: quartiles first (one aggregate), then one
    counting pass with the one-row fences broadcast."""
    fences = iqr_fences(df, cols, k)
    counted = df.crossJoin(F.broadcast(fences)).agg(
        *[F.first(f"{p}_{c}").alias(f"{p}_{c}") for c in cols for p in ("q1", "q3", "lo", "hi")],
        *[F.count_if(outside(c)).alias(f"o_{c}") for c in cols],
        *[F.count(c).alias(f"n_{c}") for c in cols],
    )
    return long_form(
        counted,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"q1_{c}").alias("q1"),
                F.col(f"q3_{c}").alias("q3"),
                (F.col(f"q3_{c}") - F.col(f"q1_{c}")).alias("iqr"),
                F.col(f"lo_{c}").alias("lower"),
                F.col(f"hi_{c}").alias("upper"),
                F.col(f"o_{c}").cast("long").alias("n_outliers"),
                round_half_even(F.lit(100.0) * safe_divide(F.col(f"o_{c}"), F.col(f"n_{c}")), digits).alias(
                    "outlier_pct"
                ),
            )
            for c in cols
        ],
    )


def date_like_shares(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, parse_share): rows parsing as yyyy-MM-dd over all rows."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(parse_iso_date(F.col(c))).alias(f"_d{i}") for i, c in enumerate(cols)],
    )
    return long_form(
        agg,
        [
            F.struct(F.lit(c).alias("column_name"), safe_divide(F.col(f"_d{i}"), F.col("_rows")).alias("parse_share"))
            for i, c in enumerate(cols)
        ],
    )


def domain_violations(df: DataFrame, allowed: dict[str, Sequence[str]]) -> DataFrame:
    """(column_name, value, n_rows) for present values outside each column's allowed set."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in allowed
    ]
    pairs = df.select(F.inline(F.array(*structs)))
    bad = None
    for c, values in allowed.items():
        cond = (F.col("column_name") == c) & ~F.col("value").isin(*values)
        bad = cond if bad is None else (bad | cond)
    return (
        pairs.where(F.col("value").isNotNull() & bad)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def quality_report(df: DataFrame, date_threshold: float = 0.8, digits: int = 2) -> DataFrame:
    """Per column: type, missing count and %, distinct count, a sample value, date-like flag
    and outlier % (numeric columns only); table rows and duplicate rows on every row."""
    cols = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    nums = set(numeric_columns(df))
    base = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)],
        *[F.min(F.col(c).cast("string")).alias(f"_s{i}") for i, c in enumerate(cols)],
        *[F.count(parse_iso_date(F.col(c).cast("string"))).alias(f"_d{i}") for i, c in enumerate(cols)],
    )
    per_col = long_form(
        base,
        [
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("column_name"),
                F.lit(types[c]).alias("data_type"),
                F.col(f"_m{i}").cast("long").alias("n_missing"),
                round_half_even(F.lit(100.0) * safe_divide(F.col(f"_m{i}"), F.col("_rows")), digits).alias(
                    "missing_pct"
                ),
                F.col(f"_s{i}").alias("sample_value"),
                F.coalesce(safe_divide(F.col(f"_d{i}"), F.col("_rows")) > F.lit(date_threshold), F.lit(False)).alias(
                    "date_like"
                ),
            )
            for i, c in enumerate(cols)
        ],
    )
    if nums:
        outl = iqr_outlier_summary(df, sorted(nums)).select(
            "column_name", F.col("outlier_pct").alias("outlier_pct")
        )
    else:
        outl = df.sparkSession.createDataFrame([], "column_name string, outlier_pct double")
    return (
        per_col.join(distinct_counts(df, cols), "column_name", "left")
        .join(outl, "column_name", "left")
        .crossJoin(F.broadcast(duplicate_row_count(df)))
        .select(
            F.col("position").cast("int"),
            "column_name",
            "data_type",
            "n_missing",
            "missing_pct",
            "n_distinct",
            "sample_value",
            "date_like",
            F.col("outlier_pct").cast("double"),
            "n_rows",
            "n_duplicate_rows",
        )
    )


def first_look(df: DataFrame) -> DataFrame:
    """Types, completeness, distinct counts, numeric ranges and means, duplicates."""
    cols = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    nums = set(numeric_columns(df))
    base = df.agg(
        *[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(cols)],
        *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)],
        *[
            e
            for i, c in enumerate(cols)
            if c in nums
            for e in (
                F.min(F.col(c).cast("double")).alias(f"_lo{i}"),
                F.max(F.col(c).cast("double")).alias(f"_hi{i}"),
                F.avg(F.col(c).cast("double")).alias(f"_mu{i}"),
            )
        ],
    )
    nul = F.lit(None).cast("double")
    per_col = long_form(
        base,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(types[c]).alias("data_type"),
                F.col(f"_n{i}").cast("long").alias("n_non_null"),
                F.col(f"_m{i}").cast("long").alias("n_missing"),
                (F.col(f"_lo{i}") if c in nums else nul).alias("min_value"),
                (F.col(f"_hi{i}") if c in nums else nul).alias("max_value"),
                (F.col(f"_mu{i}") if c in nums else nul).alias("mean"),
            )
            for i, c in enumerate(cols)
        ],
    )
    return (
        per_col.join(distinct_counts(df, cols), "column_name", "left")
        .crossJoin(F.broadcast(duplicate_row_count(df)))
        .select(
            "column_name", "data_type", "n_non_null", "n_missing", "n_distinct",
            "min_value", "max_value", "mean", "n_rows", "n_duplicate_rows",
        )
    )


def explore_columns(df: DataFrame, max_unique_show: int = 20, n_leading: int = 10) -> DataFrame:
    """Per column: all value counts when it has at most ``max_unique_show`` values (NULL
    counted as one), else a numeric summary for numeric columns, else its most frequent
    values.

    Output rows: (column_name, section, label, n, value). ``section`` is ``value_count``,
    ``summary`` or ``leading_value``.
    """
    cols = df.columns
    nums = set(numeric_columns(df))
    # Value counts of every column, written once: the cardinality, the full counts and the
    # leading values all read this table instead of re-scanning the input.
    counts = materialize(
        unpivot_text(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")),
        df.sparkSession,
        "column_value_counts",
    )
    # One row per column, written first so that the planner sends it to the value counts.
    card = materialize(counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("_card")), df.sparkSession, "cardinalities")
    tagged = counts.join(card, "column_name")
    small = tagged.where(F.col("_card") <= max_unique_show).select(
        "column_name", F.lit("value_count").alias("section"), F.col("value").alias("label"), "n",
        F.lit(None).cast("double").alias("value"),
    )
    # Most frequent values of wide text columns: a salted first pass keeps at most
    # n_leading per (column, salt) so no single task ranks a whole high-cardinality column.
    wide_text = tagged.where((F.col("_card") > max_unique_show) & ~F.col("column_name").isin(*nums))
    salted = wide_text.withColumn("_salt", F.abs(F.hash("value")) % 64)
    order = [F.col("n").desc(), F.col("value").asc_nulls_last()]
    pre = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy("column_name", "_salt").orderBy(*order))
    ).where(F.col("_r") <= n_leading)
    leading = pre.withColumn("_r", F.row_number().over(Window.partitionBy("column_name").orderBy(*order))).where(
        F.col("_r") <= n_leading
    ).select(
        "column_name", F.lit("leading_value").alias("section"), F.col("value").alias("label"), "n",
        F.lit(None).cast("double").alias("value"),
    )
    num_cols = sorted(nums)
    if num_cols:
        desc = describe(df, num_cols)
        stats = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
        summary = desc.select(
            "column_name",
            F.inline(F.array(*[F.struct(F.lit(s).alias("label"), F.col(s).cast("double").alias("value")) for s in stats])),
        ).join(card.where(F.col("_card") > max_unique_show).select("column_name"), "column_name").select(
            "column_name", F.lit("summary").alias("section"), "label", F.lit(None).cast("long").alias("n"), "value"
        )
        return small.unionByName(leading).unionByName(summary)
    return small.unionByName(leading)


def stage_missing(stages: dict[str, DataFrame], cols: Sequence[str]) -> DataFrame:
    """Missing count per column at each named stage, one column per stage."""
    out = None
    for name, df in stages.items():
        m = missing_counts(df, cols).select("column_name", F.col("n_missing").alias(name))
        out = m if out is None else out.join(m, "column_name")
    return out
