"""Checks of the raw till records: numbers that look wrong, dates in several formats, and values
in exported files that don't fit their column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import exact_quantiles, first_date_format, parse_iso_date, round_half_even, to_number
from tallyframe.plans import cafe
from tallyframe.sources.files import LoadedCsv, load_typed_csv

QUANTITIES = [1, 2, 3, 4, 5]
PRICES = [2.5, 2.75, 3, 3.25, 3.5, 4, 4.5, 6, 7.5]
DATE_FORMATS = ["yyyy-MM-dd", "dd/MM/yyyy"]


def suspect_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records with a quantity or price outside the allowed values, an outlying total, or a
    total that is not quantity x price. A flag is false where a value it needs is missing."""
    typed = cafe.coerce_types(cafe.read_raw(spark, tables_dir)).select("transaction_id", *cafe.NUMERIC_COLUMNS)
    q = exact_quantiles("total_spent", [0.25, 0.75])
    fences = typed.agg(q.alias("_q")).select(
        (F.col("_q")[0] - 1.5 * (F.col("_q")[1] - F.col("_q")[0])).alias("_lo"),
        (F.col("_q")[1] + 1.5 * (F.col("_q")[1] - F.col("_q")[0])).alias("_hi"),
    )
    flags = {
        "quantity_invalid": ~F.col("quantity").isin(QUANTITIES),
        "price_invalid": ~F.col("price_per_unit").isin(PRICES),
        "total_outlier": (F.col("total_spent") < F.col("_lo")) | (F.col("total_spent") > F.col("_hi")),
        "total_mismatch": round_half_even("total_spent", 2) != round_half_even(F.col("quantity") * F.col("price_per_unit"), 2),
    }
    flagged = typed.crossJoin(F.broadcast(fences)).select(
        *typed.columns, *[F.coalesce(flag, F.lit(False)).alias(name) for name, flag in flags.items()]
    )
    return flagged.where(" or ".join(flags))


def date_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each different date text with its rows, the first format that reads it and the date."""
    raw = cafe.read_raw(spark, tables_dir).where(F.col("transaction_date").isNotNull())
    texts = raw.groupBy(F.col("transaction_date").alias("raw_text")).agg(F.count(F.lit(1)).alias("n_rows"))
    read = texts.withColumn("_read", first_date_format("raw_text", DATE_FORMATS))
    return read.select("raw_text", "n_rows", F.col("_read.format").alias("date_format"), F.col("_read.date").alias("parsed_date"))


def load_csv(spark: SparkSession, path: str, output_dir: str) -> LoadedCsv:
    """Till records from CSV files: numbers and dates typed, rows with other values set aside.

    Texts may hold line breaks, so a file is read by one task; exports come as many files.
    """
    columns = {c: to_number(c) if c in cafe.NUMERIC_COLUMNS else None for c in cafe.RAW_COLUMNS}
    columns["transaction_date"] = parse_iso_date("transaction_date")
    return load_typed_csv(spark, path, columns, output_dir, multi_line=True)


# ---------------------------------------------------------------- reference SQL

_NUMBER = r"CASE WHEN regexp_full_match(trim({0}), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim({0})::double END"

SUSPECT_ROWS_SQL = f"""
WITH t AS (SELECT transaction_id, {", ".join(_NUMBER.format(c) + f" AS {c}" for c in cafe.NUMERIC_COLUMNS)} FROM cafe_txns),
f AS (SELECT quantile_cont(total_spent, 0.25) AS a, quantile_cont(total_spent, 0.75) AS b FROM t),
r AS (SELECT t.*, coalesce(quantity NOT IN (1, 2, 3, 4, 5), false) AS qi,
  coalesce(price_per_unit NOT IN (2.5, 2.75, 3, 3.25, 3.5, 4, 4.5, 6, 7.5), false) AS pi,
  coalesce(total_spent < a - 1.5 * (b - a) OR total_spent > b + 1.5 * (b - a), false) AS o,
  coalesce(round_even(total_spent, 2) <> round_even(quantity * price_per_unit, 2), false) AS m FROM t, f)
SELECT * FROM r WHERE qi OR pi OR o OR m
"""

DATE_FORMATS_SQL = r"""
WITH t AS (SELECT transaction_date AS raw, count(*) AS n, trim(transaction_date, e' \t\r\n') AS x
  FROM cafe_txns WHERE transaction_date IS NOT NULL GROUP BY 1),
d AS (SELECT *, CASE WHEN regexp_full_match(x, '\d{4}-\d\d-\d\d') THEN try_strptime(x, '%Y-%m-%d')::date END AS a,
  CASE WHEN regexp_full_match(x, '\d\d/\d\d/\d{4}') THEN try_strptime(x, '%d/%m/%Y')::date END AS b FROM t)
SELECT raw, n, CASE WHEN a IS NOT NULL THEN 'yyyy-MM-dd' WHEN b IS NOT NULL THEN 'dd/MM/yyyy' END, coalesce(a, b) FROM d
"""

LOAD_CSV_SQL = r"""
WITH t AS (SELECT transaction_id, nullif(item, '') AS item, nullif(quantity, '') AS quantity, nullif(price_per_unit, '') AS price_per_unit,
  nullif(total_spent, '') AS total_spent, nullif(payment_method, '') AS payment_method, nullif(location, '') AS location,
  nullif(transaction_date, '') AS transaction_date FROM cafe_txns),
c AS (SELECT *, """ + ", ".join(_NUMBER.format(c) + f" AS {c}_n" for c in cafe.NUMERIC_COLUMNS) + r""",
  CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d') THEN try_strptime(transaction_date, '%Y-%m-%d')::date END AS transaction_date_n FROM t)
SELECT transaction_id, item, quantity_n, price_per_unit_n, total_spent_n, payment_method, location, transaction_date_n,
  nullif(concat_ws(',', """ + ", ".join(
    f"CASE WHEN {c} IS NOT NULL AND {c}_n IS NULL THEN '{c}' END" for c in [*cafe.NUMERIC_COLUMNS, "transaction_date"]
) + """), '') FROM c
"""
