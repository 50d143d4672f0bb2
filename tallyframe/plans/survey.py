"""Campus survey and A/B test statistics: moments, modes, correlations, a pooled t-test,
per-class IQR filtering, least-squares regression, sigma coverage, repeated sampling,
salary spreads, drink shares and a two-proportion z-test."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import exact_quantiles, is_weekend_day, safe_divide
from tallyframe.operators import sampling, stats
from tallyframe.operators.aggregate import value_shares
from tallyframe.session import read_table, work_path

MOMENT_VARIABLES = ["price", "satisfaction", "daily_spend", "study_hours", "exam_score", "salary"]
CORRELATION_VARIABLES = ["age", "price", "satisfaction", "daily_spend", "study_hours", "exam_score", "salary"]
# The 68-95-99.7 rule of the normal distribution.
NORMAL_COVERAGE = {1: 68.0, 2: 95.0, 3: 99.7}


def read_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "survey")


def moment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.moment_summary(read_survey(spark, tables_dir), MOMENT_VARIABLES)


def modes(spark: SparkSession, tables_dir: str, col: str = "satisfaction") -> DataFrame:
    """Every value whose frequency equals the largest frequency."""
    counts = read_survey(spark, tables_dir).where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    top = counts.agg(F.max("n").alias("_max"))
    return counts.join(F.broadcast(top), F.col("n") == F.col("_max")).select(
        F.col(col).cast("bigint").alias("value"), "n"
    )


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.correlation_matrix(read_survey(spark, tables_dir), CORRELATION_VARIABLES)


def weekday_weekend_ttest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled two-sample Student t-test of daily spend, weekdays (a) against weekends (b)."""
    s = read_survey(spark, tables_dir)
    weekend = F.coalesce(is_weekend_day("spend_day"), F.lit(False))
    x = F.col("daily_spend").cast("double")
    a, b = F.when(~weekend, x), F.when(weekend, x)
    agg = s.agg(
        F.count(a).alias("n_weekday"),
        F.count(b).alias("n_weekend"),
        F.avg(a).alias("mean_weekday"),
        F.avg(b).alias("mean_weekend"),
        F.stddev_samp(a).alias("std_weekday"),
        F.stddev_samp(b).alias("std_weekend"),
    )
    df_ = F.col("n_weekday") + F.col("n_weekend") - 2
    sp2 = safe_divide(
        (F.col("n_weekday") - 1) * F.col("std_weekday") ** 2 + (F.col("n_weekend") - 1) * F.col("std_weekend") ** 2, df_
    )
    t = safe_divide(
        F.col("mean_weekday") - F.col("mean_weekend"),
        F.sqrt(sp2 * (safe_divide(F.lit(1.0), F.col("n_weekday")) + safe_divide(F.lit(1.0), F.col("n_weekend")))),
    )
    with_t = agg.withColumn("t_stat", t).withColumn("df", df_.cast("bigint"))
    return with_t.withColumn("p_value", stats.t_p_value(F.col("t_stat"), F.col("df").cast("double"))).select(
        "n_weekday", "n_weekend", "mean_weekday", "mean_weekend", "std_weekday", "std_weekend", "t_stat", "df", "p_value"
    )


@dataclass
class ClassFilter:
    summary: DataFrame
    kept: DataFrame
    path: str


def class_iqr_filter_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> ClassFilter:
    """Keep exam scores inside their class's own inclusive IQR fences; write the kept rows
    and summarise each class before and after. Fences are aggregated per class and joined
    back (AQE broadcasts the small class table)."""
    s = read_survey(spark, tables_dir)
    scored = s.where(F.col("exam_score").isNotNull())
    fences = scored.groupBy("class_name").agg(exact_quantiles("exam_score", [0.25, 0.75]).alias("_q")).select(
        "class_name",
        (F.col("_q")[0] - 1.5 * (F.col("_q")[1] - F.col("_q")[0])).alias("lower"),
        (F.col("_q")[1] + 1.5 * (F.col("_q")[1] - F.col("_q")[0])).alias("upper"),
    )
    joined = scored.join(fences, "class_name")
    inside = F.col("exam_score").between(F.col("lower"), F.col("upper"))
    path = output_dir or work_path(spark, "survey_class_filtered")
    joined.where(inside).select(*s.columns).write.mode("overwrite").parquet(path)
    x = F.col("exam_score").cast("double")
    kept_x = F.when(inside, x)
    summary = joined.groupBy("class_name", "lower", "upper").agg(
        F.count(x).alias("n_before"),
        F.avg(x).alias("mean_before"),
        F.stddev_samp(x).alias("std_before"),
        F.count(kept_x).alias("n_after"),
        F.avg(kept_x).alias("mean_after"),
        F.stddev_samp(kept_x).alias("std_after"),
    ).select(
        "class_name", "n_before", "mean_before", "std_before", "n_after", "mean_after", "std_after", "lower", "upper"
    )
    return ClassFilter(summary=summary, kept=spark.read.parquet(path), path=path)


def class_iqr_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_iqr_filter_run(spark, tables_dir).summary


def study_regression(spark: SparkSession, tables_dir: str, points: int = 100) -> DataFrame:
    """Least-squares line of exam score on study hours and predictions on an even grid."""
    s = read_survey(spark, tables_dir).where(F.col("study_hours").isNotNull() & F.col("exam_score").isNotNull())
    y, x = F.col("exam_score").cast("double"), F.col("study_hours").cast("double")
    fit = s.agg(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        (F.lit(1.0) - safe_divide(
            F.regr_syy(y, x) - safe_divide(F.regr_sxy(y, x) * F.regr_sxy(y, x), F.regr_sxx(y, x)), F.regr_syy(y, x)
        )).alias("r2"),
        F.min(x).alias("_lo"),
        F.max(x).alias("_hi"),
    )
    grid = fit.where(F.col("_lo").isNotNull()).select("*", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point_no")).withColumn(
        "study_hours",
        F.col("_lo") + (F.col("point_no") - 1) * (F.col("_hi") - F.col("_lo")) / F.lit(float(max(points - 1, 1))),
    )
    return grid.select(
        F.col("point_no").cast("int"),
        "study_hours",
        (F.col("intercept") + F.col("slope") * F.col("study_hours")).alias("predicted_score"),
        "slope",
        "intercept",
        "r2",
    )


def sigma_coverage(spark: SparkSession, tables_dir: str, col: str = "daily_spend") -> DataFrame:
    """Share of values within k population standard deviations of the mean, k = 1, 2, 3."""
    s = read_survey(spark, tables_dir).select(F.col(col).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    moments = s.agg(F.avg("_x").alias("_mu"), F.stddev_pop("_x").alias("_sd"))
    within = {k: (F.col("_x") >= F.col("_mu") - k * F.col("_sd")) & (F.col("_x") <= F.col("_mu") + k * F.col("_sd")) for k in NORMAL_COVERAGE}
    agg = s.crossJoin(F.broadcast(moments)).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(c).alias(f"_w{k}") for k, c in within.items()]
    )
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(k).cast("int").alias("k"),
                        (F.lit(100.0) * safe_divide(F.col(f"_w{k}"), F.col("_n"))).alias("pct"),
                        F.lit(exp).alias("expected_pct"),
                    )
                    for k, exp in NORMAL_COVERAGE.items()
                ]
            )
        )
    )


def sample_means(
    spark: SparkSession,
    tables_dir: str,
    col: str = "daily_spend",
    sizes: tuple[int, ...] = (10, 30, 100),
    trials: int = 200,
    seed: int = 42,
) -> DataFrame:
    """Per sample size: mean and spread of the means of seeded samples without
    replacement, beside the population mean and the standard error sd / sqrt(size)."""
    s = read_survey(spark, tables_dir)
    means = sampling.repeated_sample_means(s, col, list(sizes), trials, seed)
    pop = s.agg(F.avg(col).alias("population_mean"), F.stddev_pop(col).alias("population_std"))
    return (
        means.groupBy("sample_size")
        .agg(
            F.count(F.lit(1)).alias("n_trials"),
            F.avg("sample_mean").alias("mean_of_means"),
            F.stddev_samp("sample_mean").alias("std_of_means"),
        )
        .crossJoin(F.broadcast(pop))
        .withColumn("expected_se", F.col("population_std") / F.sqrt(F.col("sample_size").cast("double")))
    )


def salary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_survey(spark, tables_dir).where(F.col("region").isNotNull())
    x = F.col("salary").cast("double")
    return s.groupBy("region").agg(
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        exact_quantiles(x, [0.25, 0.5, 0.75]).alias("_q"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    ).select(
        "region", "n", "mean", F.col("_q")[1].alias("median"), "std", "min", "max",
        F.col("_q")[0].alias("q1"), F.col("_q")[2].alias("q3"),
    )


def drink_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_shares(read_survey(spark, tables_dir), "coffee_type", 1, count_name="n")


def proportion_ztest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled two-proportion z-test of conversion, arm A against arm B, per user: a user
    counts once (converted if any exposure converted); users seen in both arms are left
    out."""
    trials = read_table(spark, tables_dir, "ab_trials").where(F.col("arm").isNotNull())
    users = trials.groupBy("user_id").agg(
        F.min("arm").alias("_arm"), F.max("arm").alias("_arm2"), F.max("converted").alias("_conv")
    ).where(F.col("_arm") == F.col("_arm2"))
    agg = users.agg(
        F.count_if(F.col("_arm") == "A").alias("n_a"),
        F.count_if(F.col("_arm") == "B").alias("n_b"),
        F.count_if((F.col("_arm") == "A") & (F.col("_conv") == 1)).alias("conv_a"),
        F.count_if((F.col("_arm") == "B") & (F.col("_conv") == 1)).alias("conv_b"),
    )
    rate_a, rate_b = safe_divide("conv_a", "n_a"), safe_divide("conv_b", "n_b")
    pooled = safe_divide(F.col("conv_a") + F.col("conv_b"), F.col("n_a") + F.col("n_b"))
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (safe_divide(F.lit(1.0), F.col("n_a")) + safe_divide(F.lit(1.0), F.col("n_b"))))
    out = agg.select(
        "n_a", "n_b", "conv_a", "conv_b",
        rate_a.alias("rate_a"), rate_b.alias("rate_b"),
        (F.lit(100.0) * (rate_b - rate_a)).alias("diff_pct_points"),
        safe_divide(rate_a - rate_b, se).alias("z_stat"),
    )
    return out.withColumn("p_value", stats.normal_p_value(F.col("z_stat")))




# Reference SQL (DuckDB dialect) for testing the Spark plans.
DRINK_SHARES_SQL = """
SELECT coffee_type, count(*) AS n,
       round_even(100.0 * count(*) / (SELECT count(*) FROM survey WHERE coffee_type IS NOT NULL) * 10, 0) / 10
         AS share_pct
FROM survey WHERE coffee_type IS NOT NULL GROUP BY coffee_type
"""

MOMENT_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS variable, count({c}) AS n, avg({c}) AS mean, quantile_cont({c}, 0.5) AS median,
       stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max,
       CASE WHEN count({c}) >= 3 AND var_pop({c}) > 0 THEN skewness({c}) END AS skew
FROM survey"""
    for c in MOMENT_VARIABLES
)

SALARY_STATS_SQL = """
SELECT region, count(salary) AS n, avg(salary) AS mean, quantile_cont(salary, 0.5) AS median,
       stddev_samp(salary) AS std, min(salary) AS min, max(salary) AS max,
       quantile_cont(salary, 0.25) AS q1, quantile_cont(salary, 0.75) AS q3
FROM survey WHERE region IS NOT NULL GROUP BY region
"""

CLASS_IQR_FILTER_SQL = """
WITH f AS (
  SELECT class_name, quantile_cont(exam_score, 0.25) AS q1, quantile_cont(exam_score, 0.75) AS q3
  FROM survey WHERE exam_score IS NOT NULL GROUP BY 1
),
j AS (
  SELECT s.class_name, s.exam_score, f.q1 - 1.5 * (f.q3 - f.q1) AS lower, f.q3 + 1.5 * (f.q3 - f.q1) AS upper
  FROM survey s JOIN f ON s.class_name = f.class_name WHERE s.exam_score IS NOT NULL
)
SELECT class_name, count(*) AS n_before, avg(exam_score) AS mean_before, stddev_samp(exam_score) AS std_before,
       count(*) FILTER (WHERE exam_score BETWEEN lower AND upper) AS n_after,
       avg(exam_score) FILTER (WHERE exam_score BETWEEN lower AND upper) AS mean_after,
       stddev_samp(exam_score) FILTER (WHERE exam_score BETWEEN lower AND upper) AS std_after,
       any_value(lower) AS lower, any_value(upper) AS upper
FROM j GROUP BY class_name
"""

SIGMA_COVERAGE_SQL = """
WITH m AS (SELECT avg(daily_spend) AS mu, stddev_pop(daily_spend) AS sd FROM survey)
SELECT CAST(k AS INTEGER) AS k,
       100.0 * (SELECT count(*) FROM survey, m WHERE daily_spend BETWEEN mu - k * sd AND mu + k * sd)
             / (SELECT count(daily_spend) FROM survey) AS pct,
       e AS expected_pct
FROM (VALUES (1, 68.0), (2, 95.0), (3, 99.7)) v(k, e)
"""

MODES_SQL = """
WITH c AS (SELECT satisfaction AS value, count(*) AS n FROM survey WHERE satisfaction IS NOT NULL GROUP BY 1)
SELECT value, n FROM c WHERE n = (SELECT max(n) FROM c)
"""

CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS var_x, '{b}' AS var_y,
       count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
                 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0
            THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r
FROM survey"""
    for a in CORRELATION_VARIABLES
    for b in CORRELATION_VARIABLES
)

STUDY_REGRESSION_SQL = """
WITH s AS (SELECT * FROM survey WHERE study_hours IS NOT NULL AND exam_score IS NOT NULL),
fit AS (
  SELECT regr_slope(exam_score, study_hours) AS slope, regr_intercept(exam_score, study_hours) AS intercept,
         1 - (regr_syy(exam_score, study_hours) - regr_sxy(exam_score, study_hours) ^ 2 / regr_sxx(exam_score, study_hours))
             / regr_syy(exam_score, study_hours) AS r2,
         min(study_hours) AS lo, max(study_hours) AS hi
  FROM s
)
SELECT CAST(i AS INTEGER) AS point_no, lo + (i - 1) * (hi - lo) / 99.0 AS study_hours,
       intercept + slope * (lo + (i - 1) * (hi - lo) / 99.0) AS predicted_score, slope, intercept, r2
FROM fit, range(1, 101) t(i)
"""
