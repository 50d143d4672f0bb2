"""Where web-log errors pile up, and what they depend on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyframe.functions import round_half_even, safe_divide
from tallyframe.operators import stats
from tallyframe.plans.weblog import is_error, read_log, tidy_rows


def error_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions with an error: how many, how long without a break, and the page behind most.

    Requests count in order of time, then id. Each error is numbered by the error-free
    requests before it, so an unbroken run shares one number."""
    rows = read_log(spark, tables_dir).dropDuplicates().withColumn("error", F.coalesce(is_error(), F.lit(False)))
    so_far = Window.partitionBy("session_id").orderBy("ts", "log_id").rowsBetween(Window.unboundedPreceding, 0)
    numbered = rows.select("session_id", "ts", "error", F.count_if(~F.col("error")).over(so_far).alias("run"))
    error_at = F.when(F.col("error"), F.col("ts"))
    runs = numbered.groupBy("session_id", "run").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("error").alias("errors"), F.min(error_at).alias("lo"), F.max(error_at).alias("hi")
    )
    sessions = runs.groupBy("session_id").agg(
        F.sum("n").alias("n_requests"),
        F.sum("errors").alias("n_errors"),
        F.min("lo").alias("first_error_at"),
        F.max("hi").alias("last_error_at"),
        F.max("errors").alias("longest_error_run"),
    )
    pages = rows.where(F.col("error") & F.col("page").isNotNull()).groupBy("session_id", "page").agg(F.count(F.lit(1)).alias("n"))
    top = pages.groupBy("session_id").agg(F.min(F.struct(-F.col("n"), "page"))["page"].alias("top_error_page"))
    top = top.withColumnRenamed("session_id", "_session")
    joined = sessions.where("n_errors > 0").join(top, F.col("session_id").eqNullSafe(F.col("_session")), "left")
    rate = round_half_even(F.lit(100.0) * F.col("n_errors") / F.col("n_requests"), 2).alias("error_rate_pct")
    return joined.select(
        "session_id", "n_requests", "n_errors", rate, "first_error_at", "last_error_at", "longest_error_run", "top_error_page"
    )


FACTORS = ["page", "device", "hour"]


def error_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test of independence between errors and each factor, with Cramer's V.

    The log is reduced to errors per level of each factor in one pass."""
    rows = tidy_rows(read_log(spark, tables_dir))
    level = F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level")) for f in FACTORS]))
    levels = rows.select(F.coalesce(is_error(), F.lit(False)).alias("error"), level).where(F.col("level").isNotNull())
    levels = levels.groupBy("factor", "level").agg(
        F.count(F.lit(1)).cast("double").alias("rows"), F.count_if("error").cast("double").alias("errors")
    )
    totals = levels.groupBy("factor").agg(F.sum("rows").alias("n"), F.sum("errors").alias("bad"), F.count(F.lit(1)).alias("n_levels"))
    # Both outcomes of a level are off by the same number of rows.
    expected = F.col("rows") * F.col("bad") / F.col("n")
    part = F.pow(F.col("errors") - expected, F.lit(2)) * (safe_divide(F.lit(1.0), expected) + safe_divide(F.lit(1.0), F.col("rows") - expected))
    sums = levels.join(F.broadcast(totals), "factor").groupBy("factor", "n", "n_levels").agg(F.sum(part).alias("chi2"))
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, FACTORS))).alias("factor"))
    tests = names.join(sums, "factor", "left").select(
        "factor",
        F.coalesce(F.col("n").cast("long"), F.lit(0).cast("long")).alias("n"),
        F.coalesce("n_levels", F.lit(0).cast("long")).alias("n_levels"),
        F.when(F.col("n_levels") > 1, F.col("chi2")).alias("chi2"),
    )
    df = (F.col("n_levels") - 1).alias("df")
    return tests.select(
        "factor", "n", "n_levels", "chi2", df, stats.chi2_p_value("chi2", df).alias("p_value"), F.sqrt(F.col("chi2") / F.col("n")).alias("cramers_v")
    )


# ---------------------------------------------------------------- reference SQL

ERROR_SESSIONS_SQL = """
WITH l AS (SELECT *, coalesce(status_code >= 400, false) AS error FROM (SELECT DISTINCT * FROM weblog)),
g AS (SELECT *, count(*) FILTER (NOT error) OVER (PARTITION BY session_id ORDER BY ts NULLS FIRST, log_id NULLS FIRST
  ROWS UNBOUNDED PRECEDING) AS run FROM l),
r AS (SELECT session_id, max(n) AS longest FROM (SELECT session_id, run, count(*) AS n FROM g WHERE error GROUP BY ALL) GROUP BY 1),
p AS (SELECT session_id, page FROM (SELECT session_id, page, count(*) AS n FROM l WHERE error AND page IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY n DESC, page) = 1),
s AS (SELECT session_id, count(*) AS n, count(*) FILTER (error) AS e, min(ts) FILTER (error) AS lo, max(ts) FILTER (error) AS hi FROM l GROUP BY 1)
SELECT s.session_id, n, e, round_even(100.0 * e / n, 2), lo, hi, longest, page
FROM s JOIN r ON s.session_id IS NOT DISTINCT FROM r.session_id LEFT JOIN p ON s.session_id IS NOT DISTINCT FROM p.session_id
"""
