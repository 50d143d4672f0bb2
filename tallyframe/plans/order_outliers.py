"""How outlier orders weigh on revenue, and how their amounts are spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import safe_divide
from tallyframe.operators import stats
from tallyframe.plans import orders
from tallyframe.session import materialize


def outlier_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, mean order and revenue share per category, with and without outlier orders; the
    row without a category is for all orders."""
    normal = F.when(F.col("amount_outlier") == 0, F.col("amount"))
    per = orders.clean(orders.read_orders(spark, tables_dir)).groupBy("category").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("amount_outlier") == 1).alias("n_outliers"),
        F.sum("amount").alias("revenue"),
        F.count("amount").alias("n"),
        F.sum(normal).alias("revenue_without"),
        F.count(normal).alias("n_without"),
    )
    per = materialize(per, spark, "category_revenue")
    sums = [c for c in per.columns if c != "category"]
    total = per.agg(*[F.coalesce(F.sum(c), F.lit(0).cast(per.schema[c].dataType)).alias(c) for c in sums])
    both = per.where(F.col("category").isNotNull()).unionByName(total.withColumn("category", F.lit(None).cast("string")))
    whole = total.select(F.col("revenue").alias("_all"), F.col("revenue_without").alias("_all_without"))
    both = both.fillna(0.0, ["revenue", "revenue_without"]).crossJoin(F.broadcast(whole))
    return both.select(
        "category",
        "n_orders",
        "n_outliers",
        "revenue",
        safe_divide("revenue", "n").alias("avg_amount"),
        (F.lit(100.0) * safe_divide("revenue", "_all")).alias("share_pct"),
        "revenue_without",
        safe_divide("revenue_without", "n_without").alias("avg_without"),
        (F.lit(100.0) * safe_divide("revenue_without", "_all_without")).alias("share_without_pct"),
    )


def amount_log_histogram(spark: SparkSession, tables_dir: str, bins: int = 39) -> DataFrame:
    """Normal (0) and outlier (1) orders over the same bins of log10(amount)."""
    cleaned = orders.clean(orders.read_orders(spark, tables_dir)).where("amount > 0")
    found = stats.equal_width_histogram(cleaned.withColumn("log_amount", F.log10("amount")), "log_amount", bins, "amount_outlier", [0, 1])
    return found.withColumnsRenamed({"bin_lo": "log_lo", "bin_hi": "log_hi"})


# ---------------------------------------------------------------- reference SQL

OUTLIER_IMPACT_SQL = f"""
WITH c AS ({orders.CLEANING_SQL}),
t AS (SELECT sum(amount) AS a, sum(amount) FILTER (amount_outlier = 0) AS w FROM c)
SELECT category, count(*), count(*) FILTER (amount_outlier = 1), coalesce(sum(amount), 0), avg(amount),
  100 * coalesce(sum(amount), 0) / any_value(a), coalesce(sum(amount) FILTER (amount_outlier = 0), 0),
  avg(amount) FILTER (amount_outlier = 0), 100 * coalesce(sum(amount) FILTER (amount_outlier = 0), 0) / any_value(w)
FROM c, t GROUP BY GROUPING SETS ((category), ()) HAVING category IS NOT NULL OR grouping(category) = 1
"""

AMOUNT_LOG_HISTOGRAM_SQL = f"""
WITH c AS (SELECT amount_outlier AS o, log10(amount) AS x FROM ({orders.CLEANING_SQL}) WHERE amount > 0),
e AS (SELECT bin, lo + (bin - 1) * (hi - lo) / 39 AS a, CASE WHEN bin = 39 THEN hi ELSE lo + bin * (hi - lo) / 39 END AS b
  FROM (SELECT min(x) AS lo, max(x) AS hi FROM c), (SELECT unnest(range(1, 40)) AS bin))
SELECT g.o, e.bin, e.a, e.b, count(c.x) FROM e CROSS JOIN (VALUES (0), (1)) g(o)
LEFT JOIN c ON c.o = g.o AND c.x >= e.a AND (c.x < e.b OR e.bin = 39) GROUP BY ALL
"""
