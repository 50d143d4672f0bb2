"""Access-log lines (common log format) to typed columns, entirely with built-in regex
functions so parsing stays inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions import english_weekday, parse_log_time

# ip - - [time] "METHOD PATH ..." STATUS SIZE, found anywhere in the line (first match).
ACCESS_LOG_PATTERN = r'(\d+\.\d+\.\d+\.\d+) - - \[([^\]]+)\] "(\w+) (\S+)[^"]*" (\d+) (\d+)'
PARSED_COLUMNS = ["ip", "ts", "method", "path", "status", "size", "hour", "weekday"]


def cut_fields(found: str) -> list[Column]:
    """The fields of column ``found``, the text that ``ACCESS_LOG_PATTERN`` matched; NULL for NULL.

    The pattern fixes which characters lie between the fields, so each is cut out by position.
    """
    c = F.col(found)
    ip, head, numbers = F.substring_index(c, " ", 1), F.substring_index(c, "]", 1), F.substring_index(c, " ", -2)
    request = F.substring(c, F.length(head) + 4, F.length(c) - F.length(head) - F.length(numbers) - 5)
    method = F.substring_index(request, " ", 1)
    target = F.translate(F.substring(request, F.length(method) + 2, F.length(request)), "\t\n\x0b\f\r", " " * 5)
    return [
        ip.alias("ip"),
        F.substring(head, F.length(ip) + 7, F.length(head)).alias("time_text"),
        method.alias("method"),
        F.substring_index(target, " ", 1).alias("path"),
        F.substring_index(numbers, " ", 1).alias("status"),
        F.substring_index(numbers, " ", -1).alias("size"),
    ]


def parse_lines(
    lines: DataFrame, id_col: str = "line_id", raw_col: str = "raw", keep_raw: bool = False
) -> DataFrame:
    """(line_id, ip, ts, method, path, status, size, hour, weekday), one row per line;
    with ``keep_raw`` the raw line is carried along as a last column.

    The parsed fields leave through a one-element ``inline``: a filter on them (such as
    ``complete()``) then stays above the parse instead of being pushed below it with the
    regex search copied in. Each line is searched once."""
    extra = [F.col(raw_col)] if keep_raw else []
    found = F.nullif(F.regexp_extract(raw_col, ACCESS_LOG_PATTERN, 0), F.lit(""))
    fields = lines.select(F.col(id_col), found.alias("_found"), *extra).select(F.col(id_col), *cut_fields("_found"), *extra)
    ts = parse_log_time(F.col("time_text"))
    parsed = F.struct(
        F.col(id_col).alias(id_col),
        F.col("ip").alias("ip"),
        ts.alias("ts"),
        F.col("method").alias("method"),
        F.col("path").alias("path"),
        F.col("status").try_cast("int").alias("status"),
        F.col("size").try_cast("bigint").alias("size"),
        F.hour(ts).cast("int").alias("hour"),
        english_weekday(ts).alias("weekday"),
        *[F.col(raw_col).alias(raw_col)] * bool(keep_raw),
    )
    return fields.select(F.inline(F.array(parsed)))


def complete() -> Column:
    """True when every parsed field is present (the ts parsed too)."""
    cond = F.lit(True)
    for c in ["ip", "ts", "method", "path", "status", "size"]:
        cond = cond & F.col(c).isNotNull()
    return cond
