"""CSV and Parquet readers and writers.

CSV text keeps leading and trailing spaces, quotes and tabs on both write and read: the
writer's default whitespace trimming is turned off, quotes are escaped by doubling, and
every field is quoted so embedded separators survive.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.session import observed

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Tokens a CSV reader should treat as missing.
MISSING_TOKENS = ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "None"]


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV parts with a header; NULL is written as an empty field and
    empty text as a quoted empty string."""
    (
        df.write.mode("error")
        .options(**_CSV_OPTIONS)
        .option("quoteAll", "true")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read a CSV folder with a header; a declared schema binds columns by position, so
    it must follow the header order. Without one, every column is read as text.

    ``multi_line`` allows quoted fields with line breaks, at the price of reading each file
    in a single task; leave it off for large inputs so files split across tasks."""
    reader = (
        spark.read.options(**_CSV_OPTIONS)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("multiLine", "true" if multi_line else "false")
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def null_tokens(df: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Turn the usual missing-value tokens in text columns into NULL."""
    return df.select(
        *[
            F.when(F.col(f.name).isin(*tokens), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.simpleString() == "string"
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("error").parquet(path)


def csv_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV, read it back and compare row and column counts.

    One row: rows_written, rows_read, cols_written, cols_read, ok (both counts agree).
    The column count read back comes from the header of the written files.
    """
    spark = df.sparkSession
    write_csv(df, path)
    back = read_csv(spark, path)
    counts = df.agg(F.count(F.lit(1)).alias("rows_written")).crossJoin(
        back.agg(F.count(F.lit(1)).alias("rows_read"))
    )
    cols_written, cols_read = len(df.columns), len(back.columns)
    return counts.select(
        F.col("rows_written").cast("long"),
        F.col("rows_read").cast("long"),
        F.lit(cols_written).cast("int").alias("cols_written"),
        F.lit(cols_read).cast("int").alias("cols_read"),
        ((F.col("rows_written") == F.col("rows_read")) & F.lit(cols_written == cols_read)).alias("ok"),
    )


def csv_scan(spark: SparkSession, path: str, infer_types: bool = True) -> DataFrame:
    """A CSV folder with a header, column types inferred from the data (a sampling pass
    over the files), and the usual missing-value tokens in text columns turned into NULL.
    Prefer ``read_csv`` with a declared schema for large inputs: inference reads the data."""
    reader = spark.read.options(**_CSV_OPTIONS).option("inferSchema", "true" if infer_types else "false")
    return null_tokens(reader.csv(path))


@dataclass
class LoadedCsv:
    """``rows`` are all records with their typed values; ``good`` those without a fault, and
    ``quarantine`` the others with their original text."""

    rows: DataFrame
    good: DataFrame
    quarantine: DataFrame
    n_good: int
    n_bad: int


def load_typed_csv(spark: SparkSession, path: str, columns: Mapping[str, Column | None], output_dir: str, multi_line: bool = False) -> LoadedCsv:
    """Load a CSV folder with declared columns and set aside the rows that don't fit.

    ``columns`` names the columns in file order, each with the expression that reads its type from
    its text, or None for text. A value that its expression can't read becomes NULL and is named
    in ``bad_columns``; empty fields are missing, not bad. A line with more or fewer fields than
    columns is bad as a whole and named ``*``. The files are read once; all output is written
    below ``output_dir``.
    """
    texts = ", ".join(f"`{c}` string" for c in columns)
    reader = spark.read.options(**_CSV_OPTIONS).option("nullValue", "").option("emptyValue", "")
    reader = reader.option("multiLine", str(multi_line).lower()).option("columnNameOfCorruptRecord", "_line")
    raw = reader.schema(f"{texts}, _line string").csv(path)
    typed = {c: F.col(c) if read is None else read for c, read in columns.items()}
    faults = [F.when(F.col("_line").isNotNull(), F.lit("*"))]
    faults += [F.when(F.col(c).isNotNull() & typed[c].isNull(), F.lit(c)) for c in columns]
    found = F.concat_ws(",", *faults)
    original = F.struct(*columns, F.col("_line").alias("line")).alias("_text")
    rows = raw.select(*[v.alias(c) for c, v in typed.items()], F.when(found != "", found).alias("bad_columns"), original)

    counts = Observation("loaded_csv")
    is_bad = F.col("bad_columns").isNotNull()
    watched = rows.withColumn("_bad", is_bad).observe(counts, F.count_if(is_bad).alias("bad"), F.count_if(~is_bad).alias("good"))
    watched.write.mode("error").partitionBy("_bad").parquet(os.path.join(output_dir, "rows"))
    got = observed(counts, raw)
    loaded = spark.read.schema(watched.schema).parquet(os.path.join(output_dir, "rows"))
    return LoadedCsv(
        rows=loaded.drop("_bad", "_text"),
        good=loaded.where("not _bad").select(*columns),
        quarantine=loaded.where("_bad").select("bad_columns", "_text.*"),
        n_good=int(got.get("good") or 0),
        n_bad=int(got.get("bad") or 0),
    )
