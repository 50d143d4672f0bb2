"""Date formats inferred from the texts themselves, one for each source.

A text such as ``01/02/2025`` fits two formats, but a source writes all its dates alike. So each
text votes for every format that reads it, and the format with most votes reads the source.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = ("yyyy", "MM", "dd", "HH", "mm", "ss")


def read_time(text: Column, form: str) -> Column:
    """The time that ``text`` names if it has exactly the form of ``form``, else NULL.

    Formats have four-digit years and two-digit parts (``dd/MM/yyyy HH:mm``), so the parts are
    cut out by place; missing parts of the time are zero. The session time zone has no effect.
    """
    pattern = re.sub("|".join(_PARTS), lambda part: f"[0-9]{{{len(part[0])}}}", re.escape(form).replace("\\ ", " "))

    def part(name: str) -> Column:
        at = form.find(name)
        return F.lit(0) if at < 0 else F.substring(text, at + 1, len(name)).try_cast("int")

    fits = text.rlike(f"^{pattern}\\z") & (part("ss") < 60)
    return F.when(fits, F.try_make_timestamp_ntz(*[part(p) for p in _PARTS]))


def infer_formats(df: DataFrame, source: str, text: str, formats: Sequence[str]) -> DataFrame:
    """(source, n_texts, date_format): the one of ``formats`` that reads most texts of each source.

    ``date_format`` is NULL for ambiguous sources, of which several formats read equally many.
    """
    read = [F.count_if(read_time(F.col(text), f).isNotNull()).alias(f"_{i}") for i, f in enumerate(formats)]
    votes = df.groupBy(source).agg(F.count(text).alias("n_texts"), *read)
    ballots = F.array(*[F.struct(F.col(f"_{i}").alias("votes"), F.lit(f).alias("form")) for i, f in enumerate(formats)])
    winners = F.filter(ballots, lambda b: b["votes"] == F.array_max(F.array(*[F.col(f"_{i}") for i in range(len(formats))])))
    return votes.select(source, "n_texts", F.when(F.size(winners) == 1, winners[0]["form"]).alias("date_format"))


def parse_by_source(df: DataFrame, source: str, text: str, inferred: DataFrame, formats: Sequence[str]) -> DataFrame:
    """``df`` with the ``date_format`` of its source and the time ``parsed_at`` that it reads."""
    known = inferred.select(F.col(source).alias("_source"), "date_format")
    read = F.coalesce(*[F.when(F.col("date_format") == f, read_time(F.col(text), f)) for f in formats])
    return df.join(known, F.col(source).eqNullSafe(F.col("_source")), "left").drop("_source").withColumn("parsed_at", read)
