"""Order dates that arrive as text, in a format that each source chose for itself."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyframe.operators.date_formats import infer_formats, parse_by_source
from tallyframe.session import materialize

DATE_FORMATS = ["dd/MM/yyyy HH:mm", "MM/dd/yyyy HH:mm", "yyyy-MM-dd"]


@dataclass
class ReadDates:
    """``ambiguous`` lists the sources whose format can't be told, with their number of texts."""

    rows: DataFrame
    ambiguous: DataFrame


def read_dates(orders: DataFrame, source: str = "product_id", text: str = "date_text") -> ReadDates:
    """Parses ``text`` by the format inferred for each source."""
    inferred = materialize(infer_formats(orders, source, text, DATE_FORMATS), orders.sparkSession, "date_formats")
    rows = parse_by_source(orders, source, text, inferred, DATE_FORMATS)
    return ReadDates(rows, inferred.where("date_format is null").select(source, "n_texts"))
