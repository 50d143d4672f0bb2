"""Structured Streaming versions of the hourly traffic counts.

Design:

* Sources are Parquet file streams; rows may arrive out of event-time order. Where the
  lateness is bounded, a watermark of exactly that bound keeps every row (a row's hour
  bucket ends after its own timestamp, which is never older than the watermark) while
  letting finished hours leave the state store. Where it is not, no watermark is set.
* Aggregates run in ``update`` mode. ``foreachBatch`` writes each micro-batch's changed
  rows under ``updates/batch_id=<id>`` with overwrite, so a batch replayed after a
  failure replaces its own output instead of adding to it; with the checkpoint this
  gives exactly-once results across restarts.
* The current result is the row of the latest batch for each key, read back with one
  aggregate (max over (batch id, values)), not by collecting batches on the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.functions import hour_floor
from tallyframe.sources.access_log import complete, parse_lines

ACCESS_LINE_SCHEMA = "line_id bigint, raw string"
WEBLOG_SCHEMA = (
    "log_id bigint, ts timestamp_ntz, received_at timestamp_ntz, user_id string, session_id bigint, "
    "page string, device string, status_code smallint, response_ms smallint, bytes_sent int, hour smallint"
)


def _event_time(col: str) -> F.Column:
    """Watermarks and windows need a zoned timestamp. The zone-less wall clock is read as a
    UTC instant field by field, so windows align with wall-clock hours whatever the session
    time zone (no half-hour offsets, no daylight-saving gaps)."""
    ts = F.col(col)
    return F.make_timestamp_ltz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.date_part(F.lit("SECOND"), ts), F.lit("UTC")
    )


def _hour_start(col: str) -> F.Column:
    """The zone-less hour of a group; every row of a one-hour window shares it."""
    return F.max(hour_floor(col))


def hourly_access_counts(lines: DataFrame, lateness: str | None = None) -> DataFrame:
    """Streaming (hour_start, n_requests, n_errors) over parsed access-log lines.

    Without a ``lateness`` bound no line is ever dropped: the state then keeps one small
    row per hour bucket seen, which grows with the time span, not with the volume."""
    parsed = parse_lines(lines).where(complete()).withColumn("_et", _event_time("ts"))
    if lateness is not None:
        parsed = parsed.withWatermark("_et", lateness)
    return (
        parsed.groupBy(F.window("_et", "1 hour").alias("_w"))
        .agg(
            _hour_start("ts").alias("hour_start"),
            F.count(F.lit(1)).alias("n_requests"),
            F.count_if(F.col("status") >= 400).alias("n_errors"),
        )
        .select(
            "hour_start",
            F.col("n_requests").cast("long"),
            F.col("n_errors").cast("long"),
        )
    )


def page_hour_error_counts(rows: DataFrame, lateness: str = "6 hours 1 second") -> DataFrame:
    """Streaming (page, hour_start, n_requests, n_errors), each log_id counted once.

    Redelivered copies share log_id and ts; deduplicating on both under the watermark
    keeps one copy while the state for old ids expires with the watermark. Rows up to six
    hours late count; a row exactly as late as the watermark allows would be dropped, hence
    the extra second."""
    deduped = (
        rows.withColumn("_et", _event_time("ts"))
        .withWatermark("_et", lateness)
        .dropDuplicates(["log_id", "_et"])
    )
    return (
        deduped.where(F.col("page").isNotNull())
        .groupBy(F.col("page"), F.window("_et", "1 hour").alias("_w"))
        .agg(
            _hour_start("ts").alias("hour_start"),
            F.count(F.lit(1)).alias("n_requests"),
            F.count_if(F.coalesce(F.col("status_code") >= 400, F.lit(False))).alias("n_errors"),
        )
        .select(
            "page",
            "hour_start",
            F.col("n_requests").cast("long"),
            F.col("n_errors").cast("long"),
        )
    )


def read_stream(spark: SparkSession, source_dir: str, schema: str) -> DataFrame:
    """A Parquet file stream over ``source_dir``, files taken in arrival order."""
    return spark.readStream.schema(schema).option("latestFirst", "false").parquet(source_dir)


def start_upsert(
    agg: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate in update mode into an idempotent per-batch update log.

    ``state_partitions`` sets how many partitions the state store (and each batch's output)
    uses. It is fixed when the checkpoint is first created, so size it to the state (keys
    alive at once), not to the input volume; left unset, the session's shuffle-partition
    setting applies. The setting is changed only while the query starts."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            os.path.join(out_dir, "updates", f"batch_id={batch_id}")
        )

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    if state_partitions is None:
        return writer.start()
    conf = agg.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


def _latest_snapshot(spark: SparkSession, out_dir: str) -> int | None:
    """The batch id covered by the newest snapshot, or None when there is none."""
    path = os.path.join(out_dir, "snapshots")
    try:
        row = spark.read.parquet(path).agg(F.max("upto").alias("upto")).first()
    except Exception:
        return None
    return None if row is None or row["upto"] is None else int(row["upto"])


def current_result(spark: SparkSession, out_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """The latest value of every key: the newest snapshot (if any) plus the update batches
    written after it (partition-pruned by batch id), reduced by one aggregate."""
    upto = _latest_snapshot(spark, out_dir)
    updates = spark.read.parquet(os.path.join(out_dir, "updates"))
    if upto is not None:
        snap = (
            spark.read.parquet(os.path.join(out_dir, "snapshots"))
            .where(F.col("upto") == upto)
            .select(*keys, *values, F.col("upto").cast("long").alias("_batch_id"))
        )
        updates = updates.where(F.col("batch_id") > upto).select(*keys, *values, "_batch_id").unionByName(snap)
    latest = updates.groupBy(*keys).agg(F.max(F.struct("_batch_id", *values)).alias("_last"))
    return latest.select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values])


def snapshot(spark: SparkSession, out_dir: str, keys: list[str], values: list[str]) -> int | None:
    """Write the current result as a snapshot covering every batch so far, so later reads
    skip the batches before it. Earlier batches stay where they are. Returns the batch id
    the snapshot covers (None when no batch has been written)."""
    updates = spark.read.parquet(os.path.join(out_dir, "updates"))
    row = updates.agg(F.max("batch_id").alias("m")).first()
    if row is None or row["m"] is None:
        return None
    upto = int(row["m"])
    if _latest_snapshot(spark, out_dir) == upto:
        return upto
    current_result(spark, out_dir, keys, values).write.mode("overwrite").parquet(
        os.path.join(out_dir, "snapshots", f"upto={upto}")
    )
    return upto


# Reference SQL (DuckDB dialect): the batch result each stream must equal once the whole
# table has arrived.
HOURLY_ACCESS_COUNTS_SQL = r"""
WITH parsed AS (
  SELECT regexp_extract(raw, '(\d+\.\d+\.\d+\.\d+) - - \[([^\]]+)\] "(\w+) (\S+)[^"]*" (\d+) (\d+)', 1) AS ip,
         try_strptime(regexp_extract(raw, '(\d+\.\d+\.\d+\.\d+) - - \[([^\]]+)\] "(\w+) (\S+)[^"]*" (\d+) (\d+)', 2),
                      '%d/%b/%Y:%H:%M:%S') AS ts,
         TRY_CAST(regexp_extract(raw, '(\d+\.\d+\.\d+\.\d+) - - \[([^\]]+)\] "(\w+) (\S+)[^"]*" (\d+) (\d+)', 5) AS INTEGER)
           AS status,
         TRY_CAST(regexp_extract(raw, '(\d+\.\d+\.\d+\.\d+) - - \[([^\]]+)\] "(\w+) (\S+)[^"]*" (\d+) (\d+)', 6) AS BIGINT)
           AS size
  FROM access_lines
  WHERE coalesce(regexp_matches(raw, '(\d+\.\d+\.\d+\.\d+) - - \[([^\]]+)\] "(\w+) (\S+)[^"]*" (\d+) (\d+)'), false)
)
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS n_requests, count(*) FILTER (WHERE status >= 400) AS n_errors
FROM parsed WHERE ts IS NOT NULL AND status IS NOT NULL AND size IS NOT NULL GROUP BY 1
"""

PAGE_HOUR_ERROR_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT ON (log_id) * FROM weblog)
SELECT page, date_trunc('hour', ts) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (WHERE status_code >= 400) AS n_errors
FROM d WHERE page IS NOT NULL GROUP BY 1, 2
"""
