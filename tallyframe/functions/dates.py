"""Date parsing and date parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.text import strip_unicode

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_iso_date(col: Column | str) -> Column:
    """A valid ``yyyy-MM-dd`` text to a date, anything else (``2025-02-30``, ``31/12/2025``,
    sentinels) to NULL."""
    c = _c(col)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def first_date_format(col: Column | str, formats: Sequence[str]) -> Column:
    """(format, date) of the first of ``formats``, written with ``yyyy``, ``MM`` and ``dd``, that
    reads the whole text, outer white space aside, as a real date; NULL when none does."""
    text, tried = strip_unicode(col), []
    for form in formats:
        digits = form.replace("yyyy", "[0-9]{4}").replace("MM", "[0-9]{2}").replace("dd", "[0-9]{2}")
        date = F.when(text.rlike(f"^{digits}$"), F.try_to_date(text, form))
        tried.append(F.when(date.isNotNull(), F.struct(F.lit(form).alias("format"), date.alias("date"))))
    return F.coalesce(*tried)


# English month abbreviations of access-log times, in calendar order.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
_LOG_TIME = r"^([0-9]{2})/([A-Z][a-z]{2})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def parse_log_time(col: Column | str) -> Column:
    """Access-log time text ``dd/MMM/yyyy:HH:mm:ss`` (English month) to a timestamp
    without zone; NULL when it does not parse or names no real time (31 Feb, hour 24).

    Built from its fields (one pattern check, then fixed-position substrings), so the
    result never depends on the session time zone; a zoned parse would move wall-clock
    times inside a daylight-saving gap."""
    c = _c(col)
    months = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS) for x in (F.lit(m), F.lit(i + 1))])

    def part(pos: int, length: int) -> Column:
        return F.substring(c, pos, length).cast("int")

    sec = part(19, 2)
    return F.when(
        c.rlike(_LOG_TIME) & (sec < 60),
        F.try_make_timestamp_ntz(
            part(8, 4), F.try_element_at(months, F.substring(c, 4, 3)), part(1, 2), part(13, 2), part(16, 2), sec
        ),
    )


def month_label(col: Column | str) -> Column:
    """``yyyy-MM`` text of a date or timestamp."""
    return F.date_format(_c(col), "yyyy-MM")


def english_weekday(col: Column | str) -> Column:
    """Full English day name (Monday ... Sunday)."""
    return F.date_format(_c(col), "EEEE")


def is_weekend_day(day_name: Column | str) -> Column:
    """True for Saturday and Sunday given an English day name."""
    return _c(day_name).isin("Saturday", "Sunday")


def hour_floor(col: Column | str) -> Column:
    """The start of the wall-clock hour of a zone-less timestamp, itself zone-less.
    ``date_trunc`` would pass through the session time zone and shift hours that fall in
    a daylight-saving gap."""
    c = _c(col)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
