"""What purchases look like as a whole: the spread of their amounts, and customers who return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import fraction_pct, month_label
from tallyframe.operators.quantiles import grouped_quantiles
from tallyframe.session import materialize, read_table

AMOUNT_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}


def amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quantiles of purchase amounts over all purchases and for each product category,
    brand and sales channel. Purchases of unknown products are in the first and last only."""
    products = read_table(spark, tables_dir, "products").select("product_id", "category", "brand")
    sold = read_table(spark, tables_dir, "purchases").join(products, "product_id", "left")
    labels = [("all", F.lit("all")), *[(c, F.col(c)) for c in ("category", "brand", "channel")]]
    labels = F.array(*[F.struct(F.lit(d).alias("dimension"), c.alias("label")) for d, c in labels])
    rows = sold.select(F.inline(F.filter(labels, lambda x: x["label"].isNotNull())), "amount")
    spread = grouped_quantiles(rows, ["dimension", "label"], "amount", list(AMOUNT_QUANTILES.values()))
    return spread.select("dimension", "label", "n", *[F.col("quantiles")[i].alias(name) for i, name in enumerate(AMOUNT_QUANTILES)])


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by the month of their first purchase, with how many of them bought in each
    month since, and for how much. Months in which none did are included."""
    bought = read_table(spark, tables_dir, "purchases").where(F.col("customer_id").isNotNull())
    month = (F.year("order_date") * 12 + F.month("order_date") - 1).alias("month")
    # One row for each customer and month, so a customer's history fits one row however much it buys.
    monthly = bought.groupBy("customer_id", month).agg(F.sum(F.col("amount").cast("decimal(38,6)")).alias("revenue"))
    history = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort"), F.collect_list(F.struct("month", "revenue")).alias("months"))
    active = history.select("cohort", F.inline("months")).groupBy("cohort", "month").agg(F.count("*").alias("n_active"), F.sum("revenue").alias("revenue"))
    active = materialize(active, spark, "cohort_months")

    sizes = active.where("month = cohort").select("cohort", F.col("n_active").alias("cohort_size"))
    last = active.agg(F.max("month").alias("last"))
    every = sizes.crossJoin(F.broadcast(last)).select("cohort", "cohort_size", F.explode(F.sequence("cohort", "last")).alias("month"))
    filled = every.join(active, ["cohort", "month"], "left")
    n_active = F.coalesce("n_active", F.lit(0))
    return filled.select(
        month_label(F.make_date(F.expr("cohort div 12"), F.col("cohort") % 12 + 1, F.lit(1))).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_since"),
        "cohort_size",
        n_active.alias("n_active"),
        fraction_pct(n_active, "cohort_size", 1).alias("retention_pct"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
    )


# ---------------------------------------------------------------- reference SQL

AMOUNT_QUANTILES_SQL = """
WITH j AS (SELECT amount, channel, category, brand FROM purchases LEFT JOIN products USING (product_id)),
r AS (SELECT 'all' AS dimension, 'all' AS label, amount FROM j
  UNION ALL SELECT 'category', category, amount FROM j UNION ALL SELECT 'brand', brand, amount FROM j
  UNION ALL SELECT 'channel', channel, amount FROM j)
SELECT dimension, label, count(*), quantile_cont(amount, 0.05), quantile_cont(amount, 0.25), quantile_cont(amount, 0.5),
  quantile_cont(amount, 0.75), quantile_cont(amount, 0.95), quantile_cont(amount, 0.99)
FROM r WHERE label IS NOT NULL GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = """
WITH p AS (SELECT customer_id, amount, date_trunc('month', order_date)::date AS m FROM purchases WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort FROM p GROUP BY 1),
s AS (SELECT cohort, count(*) AS n FROM c GROUP BY 1),
e AS (SELECT s.*, unnest(range(0, date_diff('month', cohort, (SELECT max(m) FROM p)) + 1)) AS k FROM s),
a AS (SELECT cohort, date_diff('month', cohort, m) AS k, count(DISTINCT customer_id) AS active, sum(amount::decimal(38, 6)) AS revenue
  FROM p JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT strftime(cohort, '%Y-%m'), k::int, n, coalesce(active, 0), round_even(100.0 * coalesce(active, 0) / n, 1), coalesce(revenue, 0)::double
FROM e LEFT JOIN a USING (cohort, k)
"""
