"""Access-log traffic: parsing with a reject table, status and path reports, hourly and
daily counts with empty buckets, heat maps, peaks and per-client error rates."""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import english_weekday, round_half_even, safe_divide
from tallyframe.operators.aggregate import resample_count, top_k
from tallyframe.session import materialize, observed, read_table, work_path
from tallyframe.sources.access_log import complete, parse_lines

log = logging.getLogger(__name__)


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its parsed fields (all NULL when the line does not parse)."""
    return parse_lines(read_table(spark, tables_dir, "access_lines"))


def good_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with every field present and a valid timestamp."""
    return parsed_lines(spark, tables_dir).where(complete())


@dataclass
class ParseResult:
    parsed: DataFrame
    rejects: DataFrame
    n_lines: int
    n_incomplete: int
    path: str


def parse_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> ParseResult:
    """Parse, write the parsed table and a reject table (line_id, raw) of lines with any
    field missing, and count them. The raw line rides along through one scan and is
    dropped from the parsed output."""
    out = output_dir or work_path(spark, "access_parse")
    lines = read_table(spark, tables_dir, "access_lines")
    parsed = parse_lines(lines, keep_raw=True)
    parsed.write.mode("overwrite").parquet(os.path.join(out, "_all"))
    allp = spark.read.parquet(os.path.join(out, "_all"))
    allp.where(~complete()).select("line_id", "raw").write.mode("overwrite").parquet(os.path.join(out, "rejects"))
    counts = allp.agg(F.count(F.lit(1)).alias("n"), F.count_if(~complete()).alias("bad")).first()
    log.info("access log: %d lines, %d with a missing field", counts["n"], counts["bad"])
    return ParseResult(
        parsed=allp.drop("raw"),
        rejects=spark.read.parquet(os.path.join(out, "rejects")),
        n_lines=counts["n"],
        n_incomplete=counts["bad"],
        path=out,
    )


def parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_run(spark, tables_dir).parsed


def label_counts(good: DataFrame) -> DataFrame:
    """(kind, label, n): line counts per status and per path from one aggregate; every
    line is unpivoted into a status row and a path row."""
    rows = good.select(
        F.inline(
            F.array(
                F.struct(F.lit("status").alias("kind"), F.col("status").cast("string").alias("label")),
                F.struct(F.lit("path").alias("kind"), F.col("path").alias("label")),
            )
        )
    )
    return rows.groupBy("kind", "label").agg(F.count(F.lit(1)).alias("n"))


def report_frame(counts: DataFrame, top_paths: int = 5) -> DataFrame:
    """Long form (section, label, value, rank) from the label counts: line count per
    status, share of status >= 400, and the busiest paths."""
    status = counts.where(F.col("kind") == "status").select(
        F.lit("status").alias("section"),
        "label",
        F.col("n").cast("double").alias("value"),
        F.lit(None).cast("int").alias("rank"),
    )
    share = status.agg(
        round_half_even(
            F.lit(100.0) * safe_divide(F.sum(F.when(F.col("label").cast("int") >= 400, F.col("value")).otherwise(0.0)), F.sum("value")), 1
        ).alias("value")
    ).select(
        F.lit("error_share").alias("section"), F.lit("status>=400").alias("label"), "value", F.lit(None).cast("int").alias("rank")
    )
    paths = counts.where(F.col("kind") == "path")
    busiest = top_k(paths, [F.col("n").desc(), F.col("label").asc()], top_paths).select(
        F.lit("top_path").alias("section"), "label", F.col("n").cast("double").alias("value"), "rank"
    )
    return status.unionByName(share).unionByName(busiest)


def report(spark: SparkSession, tables_dir: str, top_paths: int = 5) -> DataFrame:
    """The access-log report from one scan: the label counts are written once to the
    checkpoint folder (they are small: one row per status and per path) while the number
    of lines that do not parse is observed on the same scan and logged."""
    lines = parsed_lines(spark, tables_dir)
    unparsed = Observation("access_unparsed")
    watched = lines.observe(unparsed, F.count_if(~complete()).alias("n_unparsed"), F.count(F.lit(1)).alias("n_lines"))
    counts = materialize(label_counts(watched.where(complete())), spark, "access_label_counts")
    got = observed(unparsed, lines)
    log.info("access log report: %s of %s lines not parsed", got.get("n_unparsed"), got.get("n_lines"))
    return report_frame(counts, top_paths)


def hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resample_count(good_lines(spark, tables_dir), "ts")


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    good = good_lines(spark, tables_dir)
    return good.groupBy(F.to_date("ts").alias("date")).agg(F.count(F.lit(1)).alias("n_requests")).select(
        "date", english_weekday("date").alias("weekday"), "n_requests"
    )


def date_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per (date, hour) over observed dates x observed hours, zero-filled."""
    good = good_lines(spark, tables_dir)
    # At most days x 24 rows, written once: the grid and the counts both read it.
    cells = materialize(
        good.groupBy(F.to_date("ts").alias("date"), F.col("hour")).agg(F.count(F.lit(1)).alias("n")),
        spark,
        "access_heatmap_cells",
    )
    grid = cells.select("date").distinct().crossJoin(cells.select("hour").distinct())
    return grid.join(cells, ["date", "hour"], "left").select(
        "date", F.col("hour").cast("int"), F.coalesce("n", F.lit(0)).cast("long").alias("n_requests")
    )


def peak_hour_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest hour per date (earliest on a tie) via min over (-count, hour) structs."""
    good = good_lines(spark, tables_dir)
    cells = good.groupBy(F.to_date("ts").alias("date"), F.col("hour")).agg(F.count(F.lit(1)).alias("n"))
    best = cells.groupBy("date").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("hour").alias("hour"))).alias("_b"))
    return best.select("date", F.col("_b.hour").cast("int").alias("peak_hour"), (-F.col("_b.neg_n")).cast("long").alias("n_requests"))


def error_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    good = good_lines(spark, tables_dir)
    per = good.groupBy("path").agg(
        F.count_if(F.col("status") == 404).alias("n_404"),
        F.count_if(F.col("status") == 500).alias("n_500"),
        F.count(F.lit(1)).alias("n_requests"),
    )
    return per.where((F.col("n_404") + F.col("n_500")) > 0).select(
        "path",
        "n_404",
        "n_500",
        (F.col("n_404") + F.col("n_500")).alias("n_errors"),
        "n_requests",
        round_half_even(F.lit(100.0) * safe_divide(F.col("n_404") + F.col("n_500"), F.col("n_requests")), 1).alias(
            "error_rate_pct"
        ),
    )


def top_error_clients(spark: SparkSession, tables_dir: str, min_requests: int = 5, k: int = 10) -> DataFrame:
    good = good_lines(spark, tables_dir)
    per = good.groupBy("ip").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("status") >= 400).alias("n_errors")
    ).where(F.col("n_requests") >= min_requests)
    rated = per.withColumn(
        "error_rate_pct", round_half_even(F.lit(100.0) * safe_divide("n_errors", "n_requests"), 1)
    )
    order = [F.col("error_rate_pct").desc(), F.col("n_requests").desc(), F.col("ip").asc()]
    return top_k(rated, order, k).select("rank", "ip", "n_requests", "n_errors", "error_rate_pct")



# Reference SQL (DuckDB dialect) for testing the Spark plans. PARSED_LINES_SQL is the parse
# step as a common table expression; the queries below build on it.
PARSED_LINES_SQL = r"""
parsed AS (
  SELECT line_id,
         CASE WHEN m THEN regexp_extract(raw, '(\d+\.\d+\.\d+\.\d+) - - \[([^\]]+)\] "(\w+) (\S+)[^"]*" (\d+) (\d+)', 1) END AS ip,
         CASE WHEN m THEN try_strptime(regexp_extract(raw, '(\d+\.\d+\.\d+\.\d+) - - \[([^\]]+)\] "(\w+) (\S+)[^"]*" (\d+) (\d+)', 2), '%d/%b/%Y:%H:%M:%S') END AS ts,
         CASE WHEN m THEN regexp_extract(raw, '(\d+\.\d+\.\d+\.\d+) - - \[([^\]]+)\] "(\w+) (\S+)[^"]*" (\d+) (\d+)', 3) END AS method,
         CASE WHEN m THEN regexp_extract(raw, '(\d+\.\d+\.\d+\.\d+) - - \[([^\]]+)\] "(\w+) (\S+)[^"]*" (\d+) (\d+)', 4) END AS path,
         CASE WHEN m THEN TRY_CAST(regexp_extract(raw, '(\d+\.\d+\.\d+\.\d+) - - \[([^\]]+)\] "(\w+) (\S+)[^"]*" (\d+) (\d+)', 5) AS INTEGER) END AS status,
         CASE WHEN m THEN TRY_CAST(regexp_extract(raw, '(\d+\.\d+\.\d+\.\d+) - - \[([^\]]+)\] "(\w+) (\S+)[^"]*" (\d+) (\d+)', 6) AS BIGINT) END AS size
  FROM (SELECT *, coalesce(regexp_matches(raw, '(\d+\.\d+\.\d+\.\d+) - - \[([^\]]+)\] "(\w+) (\S+)[^"]*" (\d+) (\d+)'), false) AS m
        FROM access_lines)
),
good AS (
  SELECT * FROM parsed
  WHERE ip IS NOT NULL AND ts IS NOT NULL AND method IS NOT NULL AND path IS NOT NULL
    AND status IS NOT NULL AND size IS NOT NULL
)
"""

DAILY_COUNTS_SQL = "WITH " + PARSED_LINES_SQL + """
SELECT CAST(ts AS DATE) AS date, dayname(ts) AS weekday, count(*) AS n_requests FROM good GROUP BY 1, 2
"""

ERROR_BREAKDOWN_SQL = "WITH " + PARSED_LINES_SQL + """
SELECT path, count(*) FILTER (WHERE status = 404) AS n_404, count(*) FILTER (WHERE status = 500) AS n_500,
       count(*) FILTER (WHERE status IN (404, 500)) AS n_errors, count(*) AS n_requests,
       round_even(100.0 * count(*) FILTER (WHERE status IN (404, 500)) / count(*) * 10, 0) / 10 AS error_rate_pct
FROM good GROUP BY path HAVING count(*) FILTER (WHERE status IN (404, 500)) > 0
"""

TOP_ERROR_CLIENTS_SQL = "WITH " + PARSED_LINES_SQL + """,
per AS (
  SELECT ip, count(*) AS n_requests, count(*) FILTER (WHERE status >= 400) AS n_errors,
         round_even(100.0 * count(*) FILTER (WHERE status >= 400) / count(*) * 10, 0) / 10 AS error_rate_pct
  FROM good GROUP BY ip HAVING count(*) >= 5
)
SELECT CAST(row_number() OVER (ORDER BY error_rate_pct DESC, n_requests DESC, ip) AS INTEGER) AS rank,
       ip, n_requests, n_errors, error_rate_pct
FROM per ORDER BY rank LIMIT 10
"""

PEAK_HOUR_PER_DAY_SQL = "WITH " + PARSED_LINES_SQL + """,
cells AS (SELECT CAST(ts AS DATE) AS date, hour(ts) AS hour, count(*) AS n FROM good GROUP BY 1, 2)
SELECT date, CAST(arg_min(hour, (-n, hour)) AS INTEGER) AS peak_hour, max(n) AS n_requests FROM cells GROUP BY date
"""

DATE_HOUR_HEATMAP_SQL = "WITH " + PARSED_LINES_SQL + """,
cells AS (SELECT CAST(ts AS DATE) AS date, hour(ts) AS hour, count(*) AS n FROM good GROUP BY 1, 2)
SELECT d.date, CAST(h.hour AS INTEGER) AS hour, coalesce(c.n, 0) AS n_requests
FROM (SELECT DISTINCT date FROM cells) d CROSS JOIN (SELECT DISTINCT hour FROM cells) h
LEFT JOIN cells c ON c.date = d.date AND c.hour = h.hour
"""

LOG_PARSE_SQL = "WITH " + PARSED_LINES_SQL + """
SELECT line_id, ip, ts, method, path, status, size, CAST(hour(ts) AS INTEGER) AS hour, dayname(ts) AS weekday
FROM parsed
"""

LOG_REPORT_SQL = "WITH " + PARSED_LINES_SQL + """
SELECT 'status' AS section, CAST(status AS VARCHAR) AS label, CAST(count(*) AS DOUBLE) AS value, CAST(NULL AS INTEGER) AS rank
FROM good GROUP BY status
UNION ALL
SELECT 'error_share', 'status>=400', round_even(100.0 * count(*) FILTER (WHERE status >= 400) / count(*) * 10, 0) / 10, NULL
FROM good
UNION ALL
SELECT * FROM (
  SELECT 'top_path', path, CAST(n AS DOUBLE), CAST(row_number() OVER (ORDER BY n DESC, path) AS INTEGER)
  FROM (SELECT path, count(*) AS n FROM good GROUP BY path) ORDER BY n DESC, path LIMIT 5
)
"""

HOURLY_COUNTS_SQL = "WITH " + PARSED_LINES_SQL + """,
c AS (SELECT date_trunc('hour', ts) AS hour_start, count(*) AS n FROM good GROUP BY 1),
spine AS (
  SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM c
)
SELECT s.hour_start, coalesce(c.n, 0) AS n_requests FROM spine s LEFT JOIN c ON s.hour_start = c.hour_start
"""
