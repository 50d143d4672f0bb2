"""Cafe till records: type coercion, sentinel clean-up, staged imputation with an audit log,
and the revenue KPIs computed from the repaired rows.

The repair never drops a row. Each fill statistic is taken from the previous step's output:

1. quantity, price_per_unit, total_spent -> double (plain decimal text only), date -> date.
2. item, payment_method, location: NULL, ``ERROR`` and ``UNKNOWN`` -> ``Unknown``.
3. price: the item's median price (items other than Unknown), then the column median.
4. quantity: back-solved as total / price (half to even), then the column median.
5. total: quantity x price where missing.
6. order_month (``yyyy-MM``) and order_weekday (English name) from the date.

Every step leaves a marker column behind; one aggregate over the markers yields the
decision log, so auditing costs no extra pass per step.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import (
    english_weekday,
    exact_quantiles,
    month_label,
    parse_iso_date,
    round_half_even,
    to_number,
)
from tallyframe.operators import profile
from tallyframe.operators.aggregate import exact_sum, reindex_order, revenue_summary
from tallyframe.session import materialize, observed, read_table, work_path

RAW_COLUMNS = [
    "transaction_id",
    "item",
    "quantity",
    "price_per_unit",
    "total_spent",
    "payment_method",
    "location",
    "transaction_date",
]
NUMERIC_COLUMNS = ["quantity", "price_per_unit", "total_spent"]
CATEGORY_COLUMNS = ["item", "payment_method", "location"]
# Text the till exports for a value it could not record; compared case-sensitively.
SENTINELS = ["ERROR", "UNKNOWN"]
UNKNOWN = "Unknown"
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

CLEAN_COLUMNS = RAW_COLUMNS + ["order_month", "order_weekday"]

log = logging.getLogger(__name__)

# (step, target) of each decision-log entry, in order.
LOG_ENTRIES = [
    ("convert_types", "quantity"),
    ("convert_types", "price_per_unit"),
    ("convert_types", "total_spent"),
    ("convert_types", "transaction_date"),
    ("clean_categorical", "item"),
    ("clean_categorical", "payment_method"),
    ("clean_categorical", "location"),
    ("fill_price_per_unit", "price_per_unit"),
    ("fill_price_per_unit", "price_per_unit"),
    ("fill_quantity", "quantity"),
    ("fill_quantity", "quantity"),
    ("fill_total_spent", "total_spent"),
    ("add_derived_columns", "transaction_date"),
]


def read_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The till table with every column read as text."""
    raw = read_table(spark, tables_dir, "cafe_txns")
    return raw.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS])


def coerce_types(raw: DataFrame) -> DataFrame:
    """Numbers and dates parsed; marker columns record values that were present but failed."""
    out = raw
    for c in NUMERIC_COLUMNS:
        out = out.withColumn(f"_bad_{c}", F.col(c).isNotNull() & to_number(c).isNull())
    out = out.withColumn(
        "_bad_transaction_date",
        F.col("transaction_date").isNotNull() & parse_iso_date("transaction_date").isNull(),
    )
    return out.withColumns(
        {**{c: to_number(c) for c in NUMERIC_COLUMNS}, "transaction_date": parse_iso_date("transaction_date")}
    )


def unify_sentinels(df: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """NULL and the sentinel texts become ``Unknown``; other text passes unchanged."""
    out = df
    for c in columns:
        is_sentinel = F.col(c).isNull() | F.col(c).isin(*SENTINELS)
        out = out.withColumn(f"_unk_{c}", is_sentinel).withColumn(
            c, F.when(is_sentinel, F.lit(UNKNOWN)).otherwise(F.col(c))
        )
    return out


def typed_rows(raw: DataFrame) -> DataFrame:
    """Coerced and sentinel-unified rows, before any fill."""
    return unify_sentinels(coerce_types(raw))


def fill_price(df: DataFrame) -> DataFrame:
    """Item median price (known items only), then the overall median of the filled column."""
    item_median = (
        df.where((F.col("item") != UNKNOWN) & F.col("price_per_unit").isNotNull())
        .groupBy("item")
        .agg(exact_quantiles("price_per_unit", [0.5])[0].alias("_item_median"))
    )
    # One row per distinct item, written first: the planner then knows its size and, while it
    # is small, sends it to the rows instead of shuffling the rows by item.
    item_median = materialize(item_median, df.sparkSession, "item_prices")
    step1 = (
        df.join(item_median, "item", "left")
        .withColumn(
            "_price_from_item",
            F.col("price_per_unit").isNull() & (F.col("item") != UNKNOWN) & F.col("_item_median").isNotNull(),
        )
        .withColumn(
            "price_per_unit",
            F.when(F.col("_price_from_item"), F.col("_item_median")).otherwise(F.col("price_per_unit")),
        )
        .drop("_item_median")
    )
    overall = step1.agg(exact_quantiles("price_per_unit", [0.5])[0].alias("_price_median"))
    return (
        step1.crossJoin(F.broadcast(overall))
        .withColumn("_price_from_global", F.col("price_per_unit").isNull())
        .withColumn("price_per_unit", F.coalesce("price_per_unit", "_price_median"))
        .drop("_price_median")
    )


def fill_quantity(df: DataFrame) -> DataFrame:
    """Missing quantity = round_half_even(total / price) where possible, then the median."""
    can_solve = (
        F.col("quantity").isNull()
        & F.col("total_spent").isNotNull()
        & F.col("price_per_unit").isNotNull()
        & (F.col("price_per_unit") != 0)
    )
    step1 = df.withColumn("_qty_solved", can_solve).withColumn(
        "quantity",
        F.when(can_solve, F.rint(F.col("total_spent") / F.col("price_per_unit"))).otherwise(F.col("quantity")),
    )
    median = step1.agg(exact_quantiles("quantity", [0.5])[0].alias("_qty_median"))
    return (
        step1.crossJoin(F.broadcast(median))
        .withColumn("_qty_from_median", F.col("quantity").isNull())
        .withColumn("quantity", F.coalesce("quantity", "_qty_median"))
        .drop("_qty_median")
    )


def fill_total(df: DataFrame) -> DataFrame:
    """Missing total = quantity x price."""
    return df.withColumn("_total_filled", F.col("total_spent").isNull()).withColumn(
        "total_spent", F.coalesce(F.col("total_spent"), F.col("quantity") * F.col("price_per_unit"))
    )


def add_date_parts(df: DataFrame) -> DataFrame:
    """order_month and order_weekday, both NULL without a date."""
    return df.withColumns(
        {
            "order_month": month_label("transaction_date"),
            "order_weekday": english_weekday("transaction_date"),
            "_no_date": F.col("transaction_date").isNull(),
        }
    )


def repair(raw: DataFrame) -> DataFrame:
    """The full repair chain, keeping the audit marker columns (names start with ``_``).

    The three dependent statistics (item medians, the overall price median, the quantity
    median) are aggregates over the same typed rows; each reads only the columns it needs,
    and the shared item-median subplan is computed once through exchange reuse.
    """
    return add_date_parts(fill_total(fill_quantity(fill_price(typed_rows(raw)))))


def clean_columns(repaired: DataFrame) -> DataFrame:
    return repaired.select(*CLEAN_COLUMNS)


LOG_MARKERS = [
    "_bad_quantity",
    "_bad_price_per_unit",
    "_bad_total_spent",
    "_bad_transaction_date",
    "_unk_item",
    "_unk_payment_method",
    "_unk_location",
    "_price_from_item",
    "_price_from_global",
    "_qty_solved",
    "_qty_from_median",
    "_total_filled",
    "_no_date",
]


def marker_counts() -> list:
    """One count per decision-log entry, in log order."""
    return [F.count_if(F.col(m)).alias(f"c{i}") for i, m in enumerate(LOG_MARKERS)]


def log_from_counts(counts: DataFrame) -> DataFrame:
    """(position, step, target, count) rows from the one-row marker counts."""
    entries = ", ".join(
        f"struct({i + 1} as position, '{step}' as step, '{target}' as target, c{i} as count)"
        for i, (step, target) in enumerate(LOG_ENTRIES)
    )
    return counts.selectExpr(f"inline(array({entries}))").select(
        F.col("position").cast("int"), "step", "target", F.col("count").cast("long")
    )


def decision_log(repaired: DataFrame) -> DataFrame:
    """Thirteen ordered (position, step, target, count) rows from one aggregate of markers."""
    return log_from_counts(repaired.agg(*marker_counts()))


def monthly_revenue(clean: DataFrame) -> DataFrame:
    return revenue_summary(clean, "order_month", "total_spent")


def weekday_revenue(clean: DataFrame) -> DataFrame:
    """Revenue of each weekday that has orders, Monday first."""
    found = revenue_summary(clean, "order_weekday", "total_spent")
    return reindex_order(found, "order_weekday", WEEKDAYS).where("n_orders is not null").select(found.columns)


def item_sales(clean: DataFrame) -> DataFrame:
    """Quantity and revenue per item (undated rows included), 1 decimal, half to even."""
    return clean.groupBy("item").agg(
        round_half_even(exact_sum("quantity"), 1).alias("total_qty_sold"),
        round_half_even(exact_sum("total_spent"), 1).alias("total_revenue"),
    )


@dataclass
class CafeOutputs:
    cleaned: DataFrame
    monthly: DataFrame
    weekday: DataFrame
    items: DataFrame
    log: DataFrame
    ingest_rows: int
    final_rows: int
    output_dir: str


def run_pipeline(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> CafeOutputs:
    """Repair the till table and write the cleaned table, three KPI tables and the log.

    The cleaned table is written in one pass; the decision-log counts and the ingest row
    count are observed on that same pass (``DataFrame.observe``), so auditing adds no job.
    The KPI tables then read the written cleaned table.
    """
    out = output_dir or work_path(spark, "cafe_pipeline")
    raw = read_raw(spark, tables_dir)
    audit = Observation("cafe_decision_log")
    watched = repair(raw).observe(audit, F.count(F.lit(1)).alias("n_rows"), *marker_counts())
    clean_columns(watched).write.mode("overwrite").parquet(os.path.join(out, "cleaned"))
    metrics = observed(audit, raw)
    cleaned = spark.read.parquet(os.path.join(out, "cleaned"))
    counts = spark.createDataFrame(
        [tuple(int(metrics.get(f"c{i}") or 0) for i in range(len(LOG_MARKERS)))],
        ", ".join(f"c{i} bigint" for i in range(len(LOG_MARKERS))),
    )
    tables = {
        "monthly_revenue": monthly_revenue(cleaned),
        "weekday_revenue": weekday_revenue(cleaned),
        "item_sales": item_sales(cleaned),
        "decision_log": log_from_counts(counts),
    }
    for name, t in tables.items():
        t.coalesce(1).write.mode("overwrite").parquet(os.path.join(out, name))
    final_rows = cleaned.count()
    ingest_rows = int(metrics.get("n_rows") or 0)
    log.info("cafe repair: ingested %d rows, wrote %d cleaned rows to %s", ingest_rows, final_rows, out)

    def read(name: str) -> DataFrame:
        return spark.read.parquet(os.path.join(out, name))

    return CafeOutputs(
        cleaned=cleaned,
        monthly=read("monthly_revenue"),
        weekday=read("weekday_revenue"),
        items=read("item_sales"),
        log=read("decision_log"),
        ingest_rows=ingest_rows,
        final_rows=final_rows,
        output_dir=out,
    )


# ---------------------------------------------------------------- single-output jobs


def repaired_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair(read_raw(spark, tables_dir))


def sales_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole pipeline (all five outputs written) and return the cleaned rows."""
    return run_pipeline(spark, tables_dir).cleaned


def decision_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decision_log(repaired_rows(spark, tables_dir))


def monthly_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_revenue(clean_columns(repaired_rows(spark, tables_dir)))


def weekday_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekday_revenue(clean_columns(repaired_rows(spark, tables_dir)))


def item_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_sales(clean_columns(repaired_rows(spark, tables_dir)))


def top_month_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The (month, known location) pair with the highest revenue; ties to the earlier month,
    then the smaller location."""
    clean = clean_columns(repaired_rows(spark, tables_dir))
    pairs = (
        clean.where(F.col("order_month").isNotNull() & (F.col("location") != UNKNOWN))
        .groupBy("order_month", "location")
        .agg(exact_sum("total_spent").alias("_rev"))
    )
    return (
        pairs.orderBy(F.col("_rev").desc(), "order_month", "location")
        .limit(1)
        .select("order_month", "location", round_half_even("_rev", 2).alias("total_revenue"))
    )


def mismatch_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute quantity on rows where total != quantity x price (at 2 decimals), even if
    the quantity was observed; count the rows breaking the rule before and after."""
    clean = clean_columns(repaired_rows(spark, tables_dir))
    q, p, t = F.col("quantity"), F.col("price_per_unit"), F.col("total_spent")

    def breaks(qty):
        return F.coalesce(round_half_even(t, 2) != round_half_even(qty * p, 2), F.lit(False))

    repaired_q = F.when(breaks(q) & (p != 0), F.rint(t / p)).otherwise(q)
    return clean.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(breaks(q)).alias("n_mismatch_before"),
        F.count_if(breaks(q) & F.coalesce(p != 0, F.lit(False))).alias("n_repaired"),
        F.count_if(breaks(repaired_q)).alias("n_mismatch_after"),
    )


# ---------------------------------------------------------------- profiling of the raw table

# Menu, payment and location values the till may send; the sentinels are allowed too.
ALLOWED_VALUES = {
    "item": ["Espresso", "Latte", "Green Tea", "Bagel", "Muffin", "Croissant", "Lemonade", "Panini", "Soup"],
    "payment_method": ["Card", "Cash", "Mobile Pay", "Gift Card"],
    "location": ["Counter", "Takeout", "Delivery"],
}


def quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.quality_report(read_raw(spark, tables_dir))


def stage_missing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per column in the raw, typed (parsed, text unchanged) and repaired rows."""
    raw = read_raw(spark, tables_dir)
    typed = coerce_types(raw).select(*RAW_COLUMNS)
    final = clean_columns(repair(raw)).select(*RAW_COLUMNS)
    table = profile.stage_missing({"raw_missing": raw, "typed_missing": typed, "final_missing": final}, RAW_COLUMNS)
    return table.select("column_name", "raw_missing", "typed_missing", "final_missing")


def domain_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    allowed = {c: values + SENTINELS for c, values in ALLOWED_VALUES.items()}
    return profile.domain_violations(read_raw(spark, tables_dir), allowed)


def datetime_like_job(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    raw = read_raw(spark, tables_dir)
    shares = profile.date_like_shares(raw, profile.string_columns(raw))
    return shares.select(
        "column_name", "parse_share", F.coalesce(F.col("parse_share") > threshold, F.lit(False)).alias("is_datetime_like")
    )


def explore_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.explore_columns(read_raw(spark, tables_dir))


def price_dependency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does the item fix the unit price? Distinct prices, exact median and smallest mode."""
    typed = typed_rows(read_raw(spark, tables_dir))
    return typed.groupBy("item").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("price_per_unit").alias("n_prices"),
        F.count_distinct("price_per_unit").alias("n_distinct_prices"),
        exact_quantiles("price_per_unit", [0.5])[0].alias("median_price"),
        F.mode("price_per_unit", deterministic=True).alias("mode_price"),
    )


def product_rule_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """total = quantity x price on typed rows, and its overlap with total outliers."""
    typed = coerce_types(read_raw(spark, tables_dir))
    fences = profile.iqr_fences(typed, ["total_spent"])
    q, p, t = F.col("quantity"), F.col("price_per_unit"), F.col("total_spent")
    checked = q.isNotNull() & p.isNotNull() & t.isNotNull()
    mismatch = checked & (round_half_even(t, 2) != round_half_even(q * p, 2))
    outlier = profile.outside("total_spent")
    return typed.crossJoin(F.broadcast(fences)).agg(
        F.count_if(checked).alias("n_checked"),
        F.count_if(mismatch).alias("n_mismatch"),
        F.count_if(outlier).alias("n_outliers"),
        F.count_if(mismatch & outlier).alias("n_both"),
    )



def category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each value of item, payment_method and location after the sentinels are
    unified to Unknown: (column_name, value, n_rows, share), share a fraction rounded half
    to even to 3 decimals. One unpivot and one aggregate cover all three columns."""
    typed = unify_sentinels(read_raw(spark, tables_dir)).select(*CATEGORY_COLUMNS)
    pairs = profile.unpivot_text(typed, CATEGORY_COLUMNS)
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    totals = counts.groupBy("column_name").agg(F.sum("n_rows").alias("_total"))
    # One row per category column: broadcasting it is bounded by construction.
    return counts.join(F.broadcast(totals), "column_name").select(
        "column_name", "value", "n_rows", round_half_even(F.col("n_rows") / F.col("_total"), 3).alias("share")
    )

# Reference SQL (DuckDB dialect) of the repair and its outputs, used to test the Spark
# plans: the same coercion, staged medians and half-to-even rounding. REPAIRED_CTE yields
# the cleaned columns plus the audit markers.
_NUM = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"
REPAIRED_CTE = f"""
typed AS (
  SELECT transaction_id,
    item AS raw_item, payment_method AS raw_payment, location AS raw_location,
    quantity AS raw_quantity, price_per_unit AS raw_price, total_spent AS raw_total, transaction_date AS raw_date,
    CASE WHEN item IS NULL OR item IN ('ERROR', 'UNKNOWN') THEN 'Unknown' ELSE item END AS item,
    CASE WHEN payment_method IS NULL OR payment_method IN ('ERROR', 'UNKNOWN') THEN 'Unknown' ELSE payment_method END
      AS payment_method,
    CASE WHEN location IS NULL OR location IN ('ERROR', 'UNKNOWN') THEN 'Unknown' ELSE location END AS location,
    CASE WHEN regexp_full_match(trim(quantity), {_NUM}) THEN CAST(trim(quantity) AS DOUBLE) END AS quantity,
    CASE WHEN regexp_full_match(trim(price_per_unit), {_NUM}) THEN CAST(trim(price_per_unit) AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(trim(total_spent), {_NUM}) THEN CAST(trim(total_spent) AS DOUBLE) END AS total,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END AS d
  FROM cafe_txns
),
item_median AS (
  SELECT item, quantile_cont(price, 0.5) AS m FROM typed
  WHERE item <> 'Unknown' AND price IS NOT NULL GROUP BY item
),
p1 AS (
  SELECT t.*, t.price IS NULL AND t.item <> 'Unknown' AND im.m IS NOT NULL AS price_from_item,
         CASE WHEN t.price IS NULL AND t.item <> 'Unknown' THEN im.m ELSE t.price END AS price1
  FROM typed t LEFT JOIN item_median im ON t.item = im.item
),
p2 AS (
  SELECT p1.*, price1 IS NULL AS price_from_global,
         coalesce(price1, (SELECT quantile_cont(price1, 0.5) FROM p1)) AS price2
  FROM p1
),
q1 AS (
  SELECT *, quantity IS NULL AND total IS NOT NULL AND price2 <> 0 AS qty_solved,
         CASE WHEN quantity IS NULL AND total IS NOT NULL AND price2 <> 0
              THEN round_even(total / price2, 0) ELSE quantity END AS qty1
  FROM p2
),
q2 AS (SELECT *, qty1 IS NULL AS qty_from_median, coalesce(qty1, (SELECT quantile_cont(qty1, 0.5) FROM q1)) AS qty2 FROM q1),
repaired AS (
  SELECT transaction_id, item, qty2 AS quantity, price2 AS price_per_unit,
         coalesce(total, qty2 * price2) AS total_spent, payment_method, location, d AS transaction_date,
         strftime(d, '%Y-%m') AS order_month, dayname(d) AS order_weekday,
         raw_quantity IS NOT NULL AND quantity IS NULL AS bad_quantity,
         raw_price IS NOT NULL AND price IS NULL AS bad_price,
         raw_total IS NOT NULL AND total IS NULL AS bad_total,
         raw_date IS NOT NULL AND d IS NULL AS bad_date,
         raw_item IS NULL OR raw_item IN ('ERROR', 'UNKNOWN') AS unk_item,
         raw_payment IS NULL OR raw_payment IN ('ERROR', 'UNKNOWN') AS unk_payment,
         raw_location IS NULL OR raw_location IN ('ERROR', 'UNKNOWN') AS unk_location,
         price_from_item, price_from_global, qty_solved, qty_from_median, total IS NULL AS total_filled,
         d IS NULL AS no_date
  FROM q2
)
"""

SALES_REPAIR_SQL = "WITH " + REPAIRED_CTE + """
SELECT transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date,
       order_month, order_weekday
FROM repaired
"""

MONTHLY_REVENUE_SQL = "WITH " + REPAIRED_CTE + """
SELECT order_month,
       round_even(sum(total_spent) * 100, 0) / 100 AS total_revenue,
       count(*) AS n_orders,
       round_even(sum(total_spent) / count(*) * 100, 0) / 100 AS avg_order_value
FROM repaired WHERE order_month IS NOT NULL GROUP BY order_month
"""

WEEKDAY_REVENUE_SQL = "WITH " + REPAIRED_CTE + """
SELECT order_weekday,
       round_even(sum(total_spent) * 100, 0) / 100 AS total_revenue,
       count(*) AS n_orders,
       round_even(sum(total_spent) / count(*) * 100, 0) / 100 AS avg_order_value
FROM repaired WHERE order_weekday IS NOT NULL GROUP BY order_weekday
"""

ITEM_SALES_SQL = "WITH " + REPAIRED_CTE + """
SELECT item, round_even(sum(quantity) * 10, 0) / 10 AS total_qty_sold,
       round_even(sum(total_spent) * 10, 0) / 10 AS total_revenue
FROM repaired GROUP BY item
"""

TOP_MONTH_LOCATION_SQL = "WITH " + REPAIRED_CTE + """
SELECT order_month, location, round_even(sum(total_spent) * 100, 0) / 100 AS total_revenue
FROM repaired WHERE order_month IS NOT NULL AND location <> 'Unknown'
GROUP BY 1, 2 ORDER BY sum(total_spent) DESC, order_month, location LIMIT 1
"""

DECISION_LOG_SQL = "WITH " + REPAIRED_CTE + """,
c AS (
  SELECT count(*) FILTER (WHERE bad_quantity) AS c1, count(*) FILTER (WHERE bad_price) AS c2,
         count(*) FILTER (WHERE bad_total) AS c3, count(*) FILTER (WHERE bad_date) AS c4,
         count(*) FILTER (WHERE unk_item) AS c5, count(*) FILTER (WHERE unk_payment) AS c6,
         count(*) FILTER (WHERE unk_location) AS c7, count(*) FILTER (WHERE price_from_item) AS c8,
         count(*) FILTER (WHERE price_from_global) AS c9, count(*) FILTER (WHERE qty_solved) AS c10,
         count(*) FILTER (WHERE qty_from_median) AS c11, count(*) FILTER (WHERE total_filled) AS c12,
         count(*) FILTER (WHERE no_date) AS c13
  FROM repaired
)
SELECT 1 AS position, 'convert_types' AS step, 'quantity' AS target, c1 AS count FROM c
UNION ALL SELECT 2, 'convert_types', 'price_per_unit', c2 FROM c
UNION ALL SELECT 3, 'convert_types', 'total_spent', c3 FROM c
UNION ALL SELECT 4, 'convert_types', 'transaction_date', c4 FROM c
UNION ALL SELECT 5, 'clean_categorical', 'item', c5 FROM c
UNION ALL SELECT 6, 'clean_categorical', 'payment_method', c6 FROM c
UNION ALL SELECT 7, 'clean_categorical', 'location', c7 FROM c
UNION ALL SELECT 8, 'fill_price_per_unit', 'price_per_unit', c8 FROM c
UNION ALL SELECT 9, 'fill_price_per_unit', 'price_per_unit', c9 FROM c
UNION ALL SELECT 10, 'fill_quantity', 'quantity', c10 FROM c
UNION ALL SELECT 11, 'fill_quantity', 'quantity', c11 FROM c
UNION ALL SELECT 12, 'fill_total_spent', 'total_spent', c12 FROM c
UNION ALL SELECT 13, 'add_derived_columns', 'transaction_date', c13 FROM c
"""

MISMATCH_REPAIR_SQL = "WITH " + REPAIRED_CTE + """,
r AS (
  SELECT *, coalesce(round_even(total_spent * 100, 0) <> round_even(quantity * price_per_unit * 100, 0), false) AS breaks
  FROM repaired
),
r2 AS (
  SELECT *, CASE WHEN breaks AND price_per_unit <> 0 THEN round_even(total_spent / price_per_unit, 0) ELSE quantity END AS q2
  FROM r
)
SELECT count(*) AS n_rows, count(*) FILTER (WHERE breaks) AS n_mismatch_before,
       count(*) FILTER (WHERE breaks AND price_per_unit <> 0) AS n_repaired,
       count(*) FILTER (WHERE coalesce(round_even(total_spent * 100, 0) <> round_even(q2 * price_per_unit * 100, 0), false))
         AS n_mismatch_after
FROM r2
"""

PRICE_DEPENDENCY_SQL = "WITH " + REPAIRED_CTE + """,
pc AS (SELECT item, price, count(*) AS n FROM typed WHERE price IS NOT NULL GROUP BY 1, 2)
SELECT t.item, count(*) AS n_rows, count(t.price) AS n_prices, count(DISTINCT t.price) AS n_distinct_prices,
       quantile_cont(t.price, 0.5) AS median_price,
       (SELECT arg_min(price, (-n, price)) FROM pc WHERE pc.item = t.item) AS mode_price
FROM typed t GROUP BY t.item
"""

PRODUCT_RULE_CHECK_SQL = "WITH " + REPAIRED_CTE + """,
f AS (SELECT quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.75) AS q3 FROM typed),
x AS (
  SELECT quantity IS NOT NULL AND price IS NOT NULL AND total IS NOT NULL AS checked,
         coalesce(round_even(total * 100, 0) <> round_even(quantity * price * 100, 0), false) AS mism,
         coalesce(total < q1 - 1.5 * (q3 - q1) OR total > q3 + 1.5 * (q3 - q1), false) AS outl
  FROM typed, f
)
SELECT count(*) FILTER (WHERE checked) AS n_checked, count(*) FILTER (WHERE checked AND mism) AS n_mismatch,
       count(*) FILTER (WHERE outl) AS n_outliers, count(*) FILTER (WHERE checked AND mism AND outl) AS n_both
FROM x
"""

DOMAIN_CHECK_SQL = """
SELECT 'item' AS column_name, item AS value, count(*) AS n_rows FROM cafe_txns
WHERE item IS NOT NULL AND item NOT IN ('Espresso', 'Latte', 'Green Tea', 'Bagel', 'Muffin', 'Croissant', 'Lemonade',
                                        'Panini', 'Soup', 'ERROR', 'UNKNOWN') GROUP BY 2
UNION ALL
SELECT 'payment_method', payment_method, count(*) FROM cafe_txns
WHERE payment_method IS NOT NULL AND payment_method NOT IN ('Card', 'Cash', 'Mobile Pay', 'Gift Card', 'ERROR', 'UNKNOWN')
GROUP BY 2
UNION ALL
SELECT 'location', location, count(*) FROM cafe_txns
WHERE location IS NOT NULL AND location NOT IN ('Counter', 'Takeout', 'Delivery', 'ERROR', 'UNKNOWN') GROUP BY 2
"""

DATETIME_LIKE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, s AS parse_share, coalesce(s > 0.8, false) AS is_datetime_like FROM (
  SELECT count(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    THEN try_strptime({c}, '%Y-%m-%d') END) / count(*) AS s FROM cafe_txns)"""
    for c in RAW_COLUMNS
)

STAGE_MISSING_SQL = "WITH " + REPAIRED_CTE + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       (SELECT count(*) FILTER (WHERE {c} IS NULL) FROM cafe_txns) AS raw_missing,
       (SELECT count(*) FILTER (WHERE {t} IS NULL) FROM typed) AS typed_missing,
       (SELECT count(*) FILTER (WHERE {c} IS NULL) FROM repaired) AS final_missing"""
    for c, t in [
        ("transaction_id", "transaction_id"), ("item", "raw_item"), ("quantity", "quantity"),
        ("price_per_unit", "price"), ("total_spent", "total"), ("payment_method", "raw_payment"),
        ("location", "raw_location"), ("transaction_date", "d"),
    ]
)

# The sample value is the smallest non-NULL text of the column.
QUALITY_REPORT_SQL = "WITH d AS (SELECT count(*) AS n_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cafe_txns)) AS n_dup FROM cafe_txns)\n" + "\nUNION ALL\n".join(
    f"""SELECT {i + 1} AS position, '{c}' AS column_name, 'string' AS data_type,
       count(*) FILTER (WHERE {c} IS NULL) AS n_missing,
       round_even(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) * 100, 0) / 100 AS missing_pct,
       count(DISTINCT {c}) AS n_distinct, min({c}) AS sample_value,
       coalesce(count(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                           THEN try_strptime({c}, '%Y-%m-%d') END) / count(*) > 0.8, false) AS date_like,
       CAST(NULL AS DOUBLE) AS outlier_pct, any_value(d.n_rows) AS n_rows, any_value(d.n_dup) AS n_duplicate_rows
FROM cafe_txns, d"""
    for i, c in enumerate(RAW_COLUMNS)
)

CATEGORY_SHARES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, v AS value, count(*) AS n_rows,
       round_even(count(*) / sum(count(*)) OVER () * 1000, 0) / 1000 AS share
FROM (SELECT CASE WHEN {c} IS NULL OR {c} IN ('ERROR', 'UNKNOWN') THEN 'Unknown' ELSE {c} END AS v FROM cafe_txns)
GROUP BY v"""
    for c in CATEGORY_COLUMNS
)
