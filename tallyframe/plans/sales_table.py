"""One row per purchase with its member's and product's attributes, and what it says about
customers who come back."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import round_half_even, safe_divide
from tallyframe.session import read_table, work_path

log = logging.getLogger(__name__)


def unambiguous(dimension: DataFrame, key: str, found: str) -> DataFrame:
    """One row per key with its attributes and ``found`` = true. Identical rows count once; keys
    that still have several rows are left out, as are NULL keys."""
    attributes = [c for c in dimension.columns if c != key]
    rows = dimension.where(F.col(key).isNotNull()).dropDuplicates()
    single = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*attributes)).alias("_a"))
    return single.where("_n = 1").select(key, "_a.*", F.lit(True).alias(found))


def conflicting(dimension: DataFrame, key: str) -> DataFrame:
    """The different rows of each key that has several."""
    rows = dimension.where(F.col(key).isNotNull()).dropDuplicates()
    several = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return rows.join(several, key, "left_semi")


def join_attributes(purchases: DataFrame, members: DataFrame, products: DataFrame) -> DataFrame:
    """Every purchase once, with ``has_member`` and ``has_product``; without a match the
    attributes are NULL."""
    wide = purchases.join(unambiguous(members, "customer_id", "has_member"), "customer_id", "left").join(
        unambiguous(products, "product_id", "has_product"), "product_id", "left"
    )
    attributes = [c for t, key in ((members, "customer_id"), (products, "product_id")) for c in t.columns if c != key]
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("has_member", "has_product")]
    return wide.select(*purchases.columns, *attributes, *flags)


@dataclass
class SalesTable:
    sales: DataFrame
    conflicting_members: DataFrame
    n_without_member: int
    n_without_product: int


def write_sales_table(spark: SparkSession, tables_dir: str) -> SalesTable:
    """Write the sales table and, apart from it, member rows whose ids conflict; count the
    purchases that found no member and no product."""
    purchases, members, products = (read_table(spark, tables_dir, t) for t in ("purchases", "members", "products"))
    path, quarantine = work_path(spark, "sales_table"), work_path(spark, "conflicting_members")
    join_attributes(purchases, members, products).write.parquet(path)
    conflicting(members, "customer_id").write.parquet(quarantine)
    sales = spark.read.parquet(path)
    unmatched = sales.agg(F.count_if(~F.col("has_member")).alias("m"), F.count_if(~F.col("has_product")).alias("p")).first()
    log.info("sales table: %d purchases without a member, %d without a product", unmatched.m, unmatched.p)
    return SalesTable(sales, spark.read.parquet(quarantine), unmatched.m, unmatched.p)


def sales_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_sales_table(spark, tables_dir).sales


def repeat_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers, repeat buyers and mean amounts overall, per product category and per channel. A
    repeat buyer has two or more purchases under the same label, cancelled ones included."""
    purchases = read_table(spark, tables_dir, "purchases").where(F.col("customer_id").isNotNull())
    category = unambiguous(read_table(spark, tables_dir, "products").select("product_id", "category"), "product_id", "_found")
    labels = {"all": F.lit("all"), "category": F.col("category"), "channel": F.col("channel")}
    label = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), c.alias("label")) for d, c in labels.items()]))
    rows = purchases.join(category, "product_id", "left").select("customer_id", "amount", label).where(F.col("label").isNotNull())
    buyers = rows.groupBy("dimension", "label", "customer_id").agg(
        (F.count(F.lit(1)) > 1).alias("again"), F.sum("amount").alias("spent"), F.count("amount").alias("n")
    )

    def mean(who) -> F.Column:
        return safe_divide(F.sum(F.when(who, F.col("spent"))), F.sum(F.when(who, F.col("n"))))

    return buyers.groupBy("dimension", "label").agg(
        F.count(F.lit(1)).alias("n_buyers"),
        F.count_if("again").alias("n_repeat_buyers"),
        round_half_even(F.lit(100.0) * F.count_if("again") / F.count(F.lit(1)), 1).alias("repeat_rate_pct"),
        mean(F.col("again")).alias("avg_amount_repeat"),
        mean(~F.col("again")).alias("avg_amount_once"),
    )


# ---------------------------------------------------------------- reference SQL

SALES_TABLE_SQL = """
WITH m AS (SELECT * FROM (SELECT DISTINCT * FROM members) QUALIFY count(*) OVER (PARTITION BY customer_id) = 1),
p AS (SELECT * FROM (SELECT DISTINCT * FROM products) QUALIFY count(*) OVER (PARTITION BY product_id) = 1)
SELECT s.*, m.* EXCLUDE (customer_id), p.* EXCLUDE (product_id), m.customer_id IS NOT NULL, p.product_id IS NOT NULL
FROM purchases s LEFT JOIN m USING (customer_id) LEFT JOIN p USING (product_id)
"""

REPEAT_BUYERS_SQL = """
WITH p AS (SELECT product_id, any_value(category) AS category FROM (SELECT DISTINCT product_id, category FROM products)
  GROUP BY product_id HAVING count(*) = 1),
s AS (SELECT customer_id, amount, channel, category FROM purchases LEFT JOIN p USING (product_id) WHERE customer_id IS NOT NULL),
r AS (SELECT 'all' AS dimension, 'all' AS label, customer_id, amount FROM s
  UNION ALL SELECT 'category', category, customer_id, amount FROM s WHERE category IS NOT NULL
  UNION ALL SELECT 'channel', channel, customer_id, amount FROM s WHERE channel IS NOT NULL),
t AS (SELECT *, count(*) OVER (PARTITION BY dimension, label, customer_id) > 1 AS again FROM r)
SELECT dimension, label, count(DISTINCT customer_id), count(DISTINCT customer_id) FILTER (again),
  round_even(100.0 * count(DISTINCT customer_id) FILTER (again) / count(DISTINCT customer_id), 1),
  avg(amount) FILTER (again), avg(amount) FILTER (NOT again)
FROM t GROUP BY dimension, label
"""
