"""Text clean-up and coercion of text to numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction, or a bare fraction; nothing else.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Unicode white space at either end. Spark's trim() only removes ASCII spaces, so tabs and
# no-break spaces would survive it.
_EDGE_SPACE = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"


def strip_unicode(col: Column | str) -> Column:
    """Remove Unicode white space (tabs, no-break spaces, ...) at both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_text(col: Column | str, strip: bool = True, lower: bool = False) -> Column:
    """Strip and optionally lower-case a text column; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    if strip:
        c = strip_unicode(c)
    if lower:
        c = F.lower(c)
    return c


def to_number(col: Column | str) -> Column:
    """Text to double when the trimmed text is a plain decimal number, else NULL.

    A regex guard is used instead of a bare cast because Spark's cast accepts forms such as
    ``'1d'`` or ``'NaN'`` that are not plain numbers.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = strip_unicode(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))
