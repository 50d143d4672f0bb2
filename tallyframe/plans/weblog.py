"""Web request log: the three-part latency/bytes/errors report, cleaning, device shares,
error rates, missing-latency analysis, latency distributions and heavy users."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import exact_quantiles, normalize_text, round_half_even, safe_divide
from tallyframe.operators import stats
from tallyframe.operators.aggregate import sum_shares, top_k, value_shares, with_grand_total
from tallyframe.operators.duplicates import drop_repeated_rows
from tallyframe.session import materialize, read_table, work_path
from tallyframe.sources import files

# Declared narrow types of the log, in column order.
WEBLOG_TYPES = {
    "log_id": "bigint",
    "ts": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "user_id": "string",
    "session_id": "bigint",
    "page": "string",
    "device": "string",
    "status_code": "smallint",
    "response_ms": "smallint",
    "bytes_sent": "int",
    "hour": "smallint",
}


def read_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with its declared narrow column types."""
    raw = read_table(spark, tables_dir, "weblog")
    return raw.select(*[F.col(c).cast(t).alias(c) for c, t in WEBLOG_TYPES.items()])


def read_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export of the log (header row, columns in the order above) read with the
    declared narrow types instead of schema inference."""
    schema = ", ".join(f"{c} {t}" for c, t in WEBLOG_TYPES.items())
    return files.read_csv(spark, path, schema)


def is_error() -> F.Column:
    return F.coalesce(F.col("status_code") >= 400, F.lit(False))


# ---------------------------------------------------------------- the report


def latency_by_page_frame(log: DataFrame) -> DataFrame:
    x = F.col("response_ms").cast("double")
    return log.where(F.col("page").isNotNull()).groupBy("page").agg(
        round_half_even(F.avg(x), 2).alias("mean_ms"),
        round_half_even(exact_quantiles(x, [0.5])[0], 2).alias("median_ms"),
        round_half_even(F.stddev_samp(x), 2).alias("std_ms"),
    )


def latency_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latency_by_page_frame(read_log(spark, tables_dir))


def byte_share_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sum_shares(read_log(spark, tables_dir), "device", "bytes_sent", 1)


def errors_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_log(spark, tables_dir)
    return (
        log.where(F.col("page").isNotNull() & is_error())
        .groupBy("page")
        .agg(F.count(F.lit(1)).alias("n_errors"))
    )


def report_frame(log: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """All three results from one scan and one shuffle: every row is unpivoted into a
    page row and a device row, and a single grouped aggregate computes the latency
    statistics and error count per page and the byte total per device.

    With a session, the grouped result (one row per page or device) is written once to
    the checkpoint folder; the byte total is then taken from that small table, so the
    log itself is read exactly once."""
    rows = log.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("page").alias("_kind"),
                    F.col("page").alias("_label"),
                    F.col("response_ms").cast("double").alias("_ms"),
                    is_error().alias("_err"),
                    F.lit(None).cast("long").alias("_bytes"),
                ),
                F.struct(
                    F.lit("device").alias("_kind"),
                    F.col("device").alias("_label"),
                    F.lit(None).cast("double").alias("_ms"),
                    F.lit(False).alias("_err"),
                    F.col("bytes_sent").cast("long").alias("_bytes"),
                ),
            )
        )
    ).where(F.col("_label").isNotNull())
    grouped = rows.groupBy("_kind", "_label").agg(
        F.avg("_ms").alias("mean_ms"),
        exact_quantiles("_ms", [0.5])[0].alias("median_ms"),
        F.stddev_samp("_ms").alias("std_ms"),
        F.count_if("_err").alias("n_errors"),
        F.sum("_bytes").alias("_bytes"),
    )
    if spark is not None:
        grouped = materialize(grouped, spark, "weblog_report_groups")
    total = grouped.where(F.col("_kind") == "device").agg(F.sum("_bytes").alias("_total"))
    with_total = grouped.crossJoin(F.broadcast(total))
    page_rows = F.array(
        *[
            F.struct(F.lit("latency").alias("section"), F.lit(m).alias("metric"), round_half_even(m, 2).alias("value"))
            for m in ("mean_ms", "median_ms", "std_ms")
        ],
        F.struct(F.lit("errors").alias("section"), F.lit("n_errors").alias("metric"), F.col("n_errors").cast("double").alias("value")),
    )
    device_rows = F.array(
        F.struct(
            F.lit("byte_share").alias("section"),
            F.lit("share_pct").alias("metric"),
            round_half_even(F.lit(100.0) * safe_divide("_bytes", "_total"), 1).alias("value"),
        )
    )
    exploded = with_total.select(
        F.col("_label").alias("label"),
        F.col("n_errors"),
        F.explode(F.when(F.col("_kind") == "page", page_rows).otherwise(device_rows)).alias("_r"),
    )
    return exploded.where(
        (F.col("_r.section") != "errors") | (F.col("n_errors") > 0)
    ).select(F.col("_r.section").alias("section"), "label", F.col("_r.metric").alias("metric"), F.col("_r.value").alias("value"))


def report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_frame(read_log(spark, tables_dir), spark)


# ---------------------------------------------------------------- cleaning


def tidy_rows(log: DataFrame) -> DataFrame:
    """The first cleaning steps: drop exact redeliveries, strip and lower-case device, null
    hours outside 0-23, and cast to the output types."""
    return drop_repeated_rows(log).select(
        "log_id",
        "ts",
        "user_id",
        "session_id",
        "page",
        normalize_text("device", lower=True).alias("device"),
        F.col("status_code").cast("int").alias("status_code"),
        F.col("response_ms").cast("double").alias("response_ms"),
        F.col("bytes_sent").cast("bigint").alias("bytes_sent"),
        F.when(F.col("hour").between(0, 23), F.col("hour")).cast("int").alias("hour"),
    )


def latency_fill_and_cap(tidy: DataFrame) -> DataFrame:
    """One row: the median of observed latency (the fill) and the upper IQR fence of the
    filled column (the cap).

    Both come from one table of (latency, count): the filled column is that table with the
    NULL count moved onto the median, so its quartiles need no second pass over the rows.
    """
    counts = tidy.groupBy("response_ms").agg(F.count(F.lit(1)).alias("_n"))
    med = counts.where(F.col("response_ms").isNotNull()).agg(
        F.percentile("response_ms", F.lit(0.5), F.col("_n")).alias("_fill")
    )
    filled = counts.crossJoin(F.broadcast(med)).select(
        F.coalesce("response_ms", "_fill").alias("_x"), "_n", "_fill"
    )
    return filled.groupBy().agg(
        F.first("_fill").alias("_fill"),
        F.percentile("_x", F.array(F.lit(0.25), F.lit(0.75)), F.col("_n")).alias("_q"),
    ).select("_fill", (F.col("_q")[1] + 1.5 * (F.col("_q")[1] - F.col("_q")[0])).alias("_cap"))


def clean_frame(log: DataFrame) -> DataFrame:
    """Drop exact redeliveries, normalize device, null impossible hours, fill missing
    latency with the median, then cap it at the upper IQR fence of the filled column. The
    deduplicated rows are written once for both the statistics and the output."""
    tidy = materialize(tidy_rows(log), log.sparkSession, "weblog_tidy")
    stats_row = latency_fill_and_cap(tidy)
    filled = F.coalesce(F.col("response_ms"), F.col("_fill"))
    return (
        tidy.crossJoin(F.broadcast(stats_row))
        .withColumn("response_ms", F.when(filled > F.col("_cap"), F.col("_cap")).otherwise(filled))
        .drop("_fill", "_cap")
    )


@dataclass
class CleanedLog:
    cleaned: DataFrame
    path: str


def clean_and_write(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> CleanedLog:
    path = output_dir or work_path(spark, "weblog_cleaned")
    clean_frame(read_log(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return CleanedLog(cleaned=spark.read.parquet(path), path=path)


def cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_and_write(spark, tables_dir).cleaned


def cleaning_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density curves of latency for each device, before and after cleaning, over one grid.

    Both curves of a device have the same bandwidth (Scott's rule on its cleaned rows), so they
    differ only where cleaning changed the values.
    """
    def latencies(log: DataFrame, stage: str) -> DataFrame:
        device = normalize_text("device", lower=True)
        rows = log.select(F.lit(stage).alias("stage"), device.alias("device"), F.col("response_ms").cast("double").alias("response_ms"))
        return rows.where("device is not null and response_ms is not null")

    after = latencies(cleaning(spark, tables_dir), "after")
    bandwidth = F.stddev_samp("response_ms") * F.pow(F.count("*"), F.lit(-0.2))
    spread = after.groupBy("device").agg(bandwidth.alias("bandwidth"), F.min("response_ms").alias("low"), F.max("response_ms").alias("high"))
    spread = materialize(spread, spark, "latency_spread")
    low, high = spread.agg(F.min("low"), F.max("high")).first()
    values = latencies(read_log(spark, tables_dir), "before").unionByName(after)
    if low is None:
        low = high = 0.0
    return stats.density_curves(values, ["stage", "device"], "response_ms", spread.select("device", "bandwidth"), low, high)


def device_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device shares over the cleaned rows; latency filling does not change the rows or
    devices, so only the tidy steps run."""
    cleaned = tidy_rows(read_log(spark, tables_dir))
    return value_shares(cleaned, "device", 1, count_name="n_requests")


def error_rate_by_path_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error rate per (page, hour) over the cleaned rows (latency filling does not matter)."""
    cleaned = tidy_rows(read_log(spark, tables_dir))
    return (
        cleaned.where(F.col("page").isNotNull() & F.col("hour").isNotNull())
        .groupBy("page", "hour")
        .agg(F.count(F.lit(1)).alias("n_requests"), F.count_if(is_error()).alias("n_errors"))
        .withColumn("error_rate_pct", round_half_even(F.lit(100.0) * safe_divide("n_errors", "n_requests"), 2))
    )


def missing_latency_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_log(spark, tables_dir)
    per = log.groupBy(F.hour("ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("response_ms").isNull()).alias("n_missing")
    ).where(F.col("hour").isNotNull())
    return with_grand_total(per, "n_missing").select(
        "hour",
        "n_rows",
        "n_missing",
        round_half_even(F.lit(100.0) * safe_divide("n_missing", "n_rows"), 2).alias("missing_pct"),
        round_half_even(F.lit(100.0) * safe_divide("n_missing", "_total"), 2).alias("share_of_missing_pct"),
    )


# ---------------------------------------------------------------- distributions


def latency_boxplot(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_log(spark, tables_dir).withColumn("device", normalize_text("device", lower=True))
    return stats.boxplot_stats(log, "device", "response_ms")


def latency_histogram(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    return stats.equal_width_histogram(read_log(spark, tables_dir), "response_ms", bins)


def latency_kde(spark: SparkSession, tables_dir: str, points: int = 200) -> DataFrame:
    return stats.gaussian_kde_grid(read_log(spark, tables_dir), "response_ms", points)


def top_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    per = read_log(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(is_error()).alias("n_errors")
    )
    return top_k(per, [F.col("n_requests").desc(), F.col("user_id").asc()], k).select(
        "rank", "user_id", "n_requests", "n_errors"
    )


def approx_latency_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per page p50/p90/p99 from a mergeable quantile sketch (rank error 1/accuracy)."""
    log = read_log(spark, tables_dir).where(F.col("page").isNotNull() & F.col("response_ms").isNotNull())
    q = F.percentile_approx(F.col("response_ms").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return log.groupBy("page").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "page", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_distinct_users(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    log = read_log(spark, tables_dir)
    return log.groupBy(F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.approx_count_distinct("user_id", rsd).alias("approx_users")
    )



def delay_seconds() -> Column:
    """received_at - ts in seconds, the same in every session time zone."""
    return F.expr("cast(cast(received_at - ts as interval second) as decimal(18, 6))").cast("double")


def arrival_delay(spark: SparkSession, tables_dir: str, late_after_s: float = 300.0) -> DataFrame:
    """How late rows reach the collector, per hour of event time: row count, median and 99th
    percentile of received_at - ts in whole seconds, its exact maximum in seconds, and the
    share of rows more than ``late_after_s`` late. The maximum is the lateness bound a stream
    must accept. Rows are first counted per hour and second, which bounds what the quantiles
    hold in memory."""
    log = read_log(spark, tables_dir)
    rows = log.select(F.hour("ts").cast("int").alias("hour"), delay_seconds().alias("_d")).where(F.col("hour").isNotNull())
    counts = rows.groupBy("hour", F.floor("_d").cast("double").alias("_s")).agg(
        F.count(F.lit(1)).alias("_n"), F.max("_d").alias("_max"), F.count_if(F.col("_d") > late_after_s).alias("_late")
    )
    return counts.groupBy("hour").agg(
        F.sum("_n").alias("n_rows"),
        F.percentile("_s", F.array(F.lit(0.5), F.lit(0.99)), F.col("_n")).alias("_q"),
        F.max("_max").alias("max_delay_s"),
        F.sum("_late").alias("_late"),
    ).select(
        "hour",
        "n_rows",
        F.col("_q")[0].alias("median_delay_s"),
        F.col("_q")[1].alias("p99_delay_s"),
        "max_delay_s",
        round_half_even(F.lit(100.0) * safe_divide("_late", "n_rows"), 2).alias("late_share_pct"),
    )


# Reference SQL (DuckDB dialect) for testing the Spark plans.
LATENCY_BY_PAGE_SQL = """
SELECT page,
       round_even(avg(response_ms) * 100, 0) / 100 AS mean_ms,
       round_even(quantile_cont(response_ms, 0.5) * 100, 0) / 100 AS median_ms,
       round_even(stddev_samp(response_ms) * 100, 0) / 100 AS std_ms
FROM weblog WHERE page IS NOT NULL GROUP BY page
"""

ERRORS_BY_PAGE_SQL = """
SELECT page, count(*) AS n_errors FROM weblog
WHERE page IS NOT NULL AND status_code >= 400 GROUP BY page
"""

BYTE_SHARE_BY_DEVICE_SQL = """
SELECT device,
       round_even(100.0 * sum(bytes_sent) / (SELECT sum(bytes_sent) FROM weblog WHERE device IS NOT NULL) * 10, 0) / 10
         AS share_pct
FROM weblog WHERE device IS NOT NULL GROUP BY device
"""

TOP_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank, user_id,
       count(*) AS n_requests, count(*) FILTER (WHERE status_code >= 400) AS n_errors
FROM weblog GROUP BY user_id ORDER BY n_requests DESC, user_id LIMIT 10
"""

MISSING_LATENCY_BY_HOUR_SQL = """
WITH per AS (
  SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n_rows, count(*) FILTER (WHERE response_ms IS NULL) AS n_missing
  FROM weblog GROUP BY 1
)
SELECT hour, n_rows, n_missing, round_even(100.0 * n_missing / n_rows * 100, 0) / 100 AS missing_pct,
       round_even(100.0 * n_missing / nullif((SELECT sum(n_missing) FROM per), 0) * 100, 0) / 100 AS share_of_missing_pct
FROM per
"""

DEVICE_SHARES_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM weblog),
c AS (
  SELECT lower(regexp_replace(device, '^\s+|\s+$', '', 'g')) AS device, count(*) AS n_requests
  FROM d WHERE device IS NOT NULL GROUP BY 1
)
SELECT device, n_requests, round_even(100.0 * n_requests / (SELECT sum(n_requests) FROM c) * 10, 0) / 10 AS share_pct FROM c
"""

ERROR_RATE_BY_PATH_HOUR_SQL = """
WITH d AS (SELECT DISTINCT * FROM weblog)
SELECT page, CAST(hour AS INTEGER) AS hour, count(*) AS n_requests, count(*) FILTER (WHERE status_code >= 400) AS n_errors,
       round_even(100.0 * count(*) FILTER (WHERE status_code >= 400) / count(*) * 100, 0) / 100 AS error_rate_pct
FROM d WHERE page IS NOT NULL AND hour BETWEEN 0 AND 23 GROUP BY 1, 2
"""

APPROX_DISTINCT_USERS_EXACT_SQL = """
SELECT CAST(ts AS DATE) AS date, count(*) AS n_requests, count(DISTINCT user_id) AS exact_users FROM weblog GROUP BY 1
"""

LATENCY_BOXPLOT_SQL = r"""
WITH v AS (
  SELECT lower(regexp_replace(device, '^\s+|\s+$', '', 'g')) AS device, CAST(response_ms AS DOUBLE) AS x
  FROM weblog WHERE device IS NOT NULL AND response_ms IS NOT NULL
),
q AS (
  SELECT device, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY device
)
SELECT q.device, count(*) AS n, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM v JOIN q ON v.device = q.device GROUP BY q.device, q1, median, q3
"""

LATENCY_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(response_ms AS DOUBLE) AS x FROM weblog WHERE response_ms IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, CASE WHEN min(x) = max(x) THEN 1 ELSE 30 END AS nb FROM v),
spine AS (
  SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * (hi - lo) / nb AS bin_lo,
         CASE WHEN i = nb THEN hi ELSE lo + i * (hi - lo) / nb END AS bin_hi, i = nb AS is_last
  FROM b, range(1, b.nb + 1) t(i)
)
SELECT s.bin, s.bin_lo, s.bin_hi, count(v.x) AS n
FROM spine s LEFT JOIN v ON v.x >= s.bin_lo AND (v.x < s.bin_hi OR s.is_last)
GROUP BY s.bin, s.bin_lo, s.bin_hi
"""

CLEANING_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM weblog),
t AS (
  SELECT log_id, ts, user_id, session_id, page, lower(regexp_replace(device, '^\s+|\s+$', '', 'g')) AS device,
         CAST(status_code AS INTEGER) AS status_code, CAST(response_ms AS DOUBLE) AS response_ms,
         CAST(bytes_sent AS BIGINT) AS bytes_sent, CAST(CASE WHEN hour BETWEEN 0 AND 23 THEN hour END AS INTEGER) AS hour
  FROM d
),
f AS (SELECT * REPLACE (coalesce(response_ms, (SELECT quantile_cont(response_ms, 0.5) FROM t)) AS response_ms) FROM t),
c AS (SELECT quantile_cont(response_ms, 0.75) + 1.5 * (quantile_cont(response_ms, 0.75) - quantile_cont(response_ms, 0.25))
        AS cap FROM f)
SELECT log_id, ts, user_id, session_id, page, device, status_code, least(response_ms, cap) AS response_ms, bytes_sent, hour
FROM f, c
"""

REPORT_SQL = """
WITH lat AS (
  SELECT page, avg(response_ms) AS mean_ms, quantile_cont(response_ms, 0.5) AS median_ms,
         stddev_samp(response_ms) AS std_ms
  FROM weblog WHERE page IS NOT NULL GROUP BY page
)
SELECT 'latency' AS section, page AS label, 'mean_ms' AS metric, round_even(mean_ms * 100, 0) / 100 AS value FROM lat
UNION ALL SELECT 'latency', page, 'median_ms', round_even(median_ms * 100, 0) / 100 FROM lat
UNION ALL SELECT 'latency', page, 'std_ms', round_even(std_ms * 100, 0) / 100 FROM lat
UNION ALL
SELECT 'byte_share', device, 'share_pct',
       round_even(100.0 * sum(bytes_sent) / (SELECT sum(bytes_sent) FROM weblog WHERE device IS NOT NULL) * 10, 0) / 10
FROM weblog WHERE device IS NOT NULL GROUP BY device
UNION ALL
SELECT 'errors', page, 'n_errors', CAST(count(*) AS DOUBLE) FROM weblog
WHERE page IS NOT NULL AND status_code >= 400 GROUP BY page
"""

LATENCY_KDE_SQL = """
WITH v AS (SELECT CAST(response_ms AS DOUBLE) AS x FROM weblog WHERE response_ms IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT CAST(i AS INTEGER) AS point_no, lo + (i - 1) * (hi - lo) / 199.0 AS gx, n, h FROM s, range(1, 201) t(i)),
c AS (SELECT x, count(*) AS k FROM v GROUP BY x)
SELECT point_no, gx AS x, sum(k * exp(-0.5 * ((gx - c.x) / h) ^ 2)) / sqrt(2 * pi()) / (n * h) AS density
FROM g, c GROUP BY point_no, gx, n, h
"""

ARRIVAL_DELAY_SQL = """
WITH d AS (
  SELECT CAST(hour(ts) AS INTEGER) AS hour, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay FROM weblog
)
SELECT hour, count(*) AS n_rows, quantile_cont(floor(delay), 0.5) AS median_delay_s,
       quantile_cont(floor(delay), 0.99) AS p99_delay_s,
       max(delay) AS max_delay_s,
       round_even(100.0 * count(*) FILTER (WHERE delay > 300) / count(*) * 100, 0) / 100 AS late_share_pct
FROM d GROUP BY hour
"""

# The plain sum over all values; the job bins them and may differ by 0.5 % of a curve's maximum.
CLEANING_DENSITY_SQL = """
WITH c AS (""" + CLEANING_SQL.strip().rstrip(";") + """),
b AS (SELECT lower(regexp_replace(device, '^\\s+|\\s+$', '', 'g')) AS device, response_ms::double AS x FROM weblog),
v AS (SELECT 'before' AS stage, device, x, count(*) AS n FROM b WHERE device IS NOT NULL AND x IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'after', device, response_ms::double, count(*) FROM c WHERE device IS NOT NULL AND response_ms IS NOT NULL GROUP BY ALL),
h AS (SELECT device, stddev_samp(response_ms) * pow(count(*), -0.2) AS h FROM c WHERE response_ms IS NOT NULL GROUP BY 1),
g AS (SELECT min(x) AS a, max(x) AS z FROM v WHERE stage = 'after'),
p AS (SELECT k::int AS k, a + (k - 1) * (z - a) / 199 AS p FROM g, range(1, 201) t(k))
SELECT stage, device, k, p, sum(n * exp(-0.5 * pow((p - x) / nullif(h, 0), 2))) / (sum(n) * nullif(h, 0) * sqrt(2 * pi()))
FROM v JOIN h USING (device), p GROUP BY stage, device, k, p, h
"""
