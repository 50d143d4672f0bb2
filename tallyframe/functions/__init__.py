"""Column helpers. All are built-in Spark expressions, so they stay inside whole-stage codegen."""

from tallyframe.functions.dates import (
    english_weekday,
    first_date_format,
    hour_floor,
    is_weekend_day,
    month_label,
    parse_iso_date,
    parse_log_time,
)
from tallyframe.functions.numeric import (
    exact_quantiles,
    fraction_pct,
    round_half_even,
    safe_divide,
)
from tallyframe.functions.text import (
    PLAIN_NUMBER,
    normalize_text,
    strip_unicode,
    to_number,
)

__all__ = [
    "PLAIN_NUMBER",
    "english_weekday",
    "exact_quantiles",
    "first_date_format",
    "fraction_pct",
    "hour_floor",
    "is_weekend_day",
    "month_label",
    "normalize_text",
    "parse_iso_date",
    "parse_log_time",
    "round_half_even",
    "safe_divide",
    "strip_unicode",
    "to_number",
]
