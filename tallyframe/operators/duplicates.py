"""Removal of repeated rows that moves few of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import materialize


def drop_repeated_rows(df: DataFrame, broadcast_hashes: int = 2_000_000) -> DataFrame:
    """One of each set of fully identical rows, as ``dropDuplicates`` gives them.

    Rows are hashed first, and only those whose hash occurs more than once are shuffled whole and
    compared; the rest stay where they are. ``df`` is read three times, so it should be a stored
    table. With more than ``broadcast_hashes`` repeated hashes (16 MB), all rows are shuffled.
    """
    row_hash = F.xxhash64(*df.columns)
    hashes = df.select(row_hash.alias("_row_hash")).groupBy("_row_hash").agg(F.count(F.lit(1)).alias("_n"))
    repeated = materialize(hashes.where("_n > 1").select("_row_hash"), df.sparkSession, "repeated_hashes")
    n = repeated.count()
    if n == 0:
        return df
    if n > broadcast_hashes:
        return df.dropDuplicates()
    same = row_hash == F.col("_row_hash")
    single = df.join(F.broadcast(repeated), same, "left_anti")
    return single.unionByName(df.join(F.broadcast(repeated), same, "left_semi").dropDuplicates())
