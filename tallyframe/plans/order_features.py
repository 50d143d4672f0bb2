"""Features for new shop orders, with the levels and scales of past ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.features import learn_features, learned_columns
from tallyframe.plans import orders
from tallyframe.session import work_path

CATEGORIES = ["region", "channel", "category"]
NUMBERS = ["customer_age", "amount", "quantity"]
# Orders from this day on are new.
NEW_SINCE = "2025-06-01"


@dataclass
class FittedFeatures:
    features: DataFrame
    learned_path: str


def fit_and_prepare(valid: DataFrame, new_since: str = NEW_SINCE, output_dir: str | None = None) -> FittedFeatures:
    """Learns from the valid orders before ``new_since``, saves what it learned, and prepares the
    others from the saved copy. An order's features don't depend on other new orders."""
    spark = valid.sparkSession
    path = output_dir or work_path(spark, "order_features")
    is_new = F.col("ordered_at") >= F.lit(new_since).cast("timestamp_ntz")
    learn_features(valid.where(~is_new), CATEGORIES, NUMBERS).write.mode("error").parquet(path)
    columns = learned_columns(spark.read.parquet(path), CATEGORIES, NUMBERS)
    return FittedFeatures(valid.where(is_new).select("order_id", *columns), path)


def fitted_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_and_prepare(orders.valid_orders(spark, tables_dir)).features


# ---------------------------------------------------------------- reference SQL

_LEVELS = "(SELECT list(DISTINCT {0} ORDER BY {0}) FILTER ({0} IS NOT NULL) FROM past)"

FITTED_FEATURES_SQL = f"""
WITH {orders.FUNNEL_CTE},
past AS (SELECT * FROM kept WHERE ordered_at < '{NEW_SINCE}'), fresh AS (SELECT * FROM kept WHERE ordered_at >= '{NEW_SINCE}'),
q AS (SELECT {", ".join(f"quantile_cont({c}::double, [0.25, 0.5, 0.75]) AS {c}_q" for c in NUMBERS)} FROM past),
l AS (SELECT {", ".join(_LEVELS.format(c) + f" AS {c}_l" for c in CATEGORIES)})
SELECT order_id, {", ".join(f"list_transform({c}_l, lambda x: coalesce((x = {c})::int, 0))" for c in CATEGORIES)},
  nullif(concat_ws(',', {", ".join(f"CASE WHEN {c} IS NOT NULL AND NOT list_contains({c}_l, {c}) THEN '{c}' END" for c in CATEGORIES)}), ''),
  {", ".join(f"({c} - {c}_q[2]) / coalesce(nullif({c}_q[3] - {c}_q[1], 0), 1)" for c in NUMBERS)}
FROM fresh, q, l
"""
