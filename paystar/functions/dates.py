"""Creation times are zone-less text in several shapes; these rules read them.

``created_day`` takes the calendar date at the start of the text (``yyyy-MM-dd`` alone or
followed by a space or ``T``). ``created_ts`` reads the wall-clock date and time as
written, keeping fractions and ignoring any zone suffix. Neither shifts zones, and text
that is not a valid date (``dd/MM/yyyy``, ``2023-02-30``) gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystar.functions.text import strip_blanks

_DAY_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$"
# date, optional time (minutes, seconds, fraction), optional zone suffix
_DATE_TIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[ T]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.][0-9]{1,9})?)?))?"
    r"\s*(?:Z|UTC|[+-][0-9]{2}(?::?[0-9]{2})?)?$"
)


def created_day(created: Column) -> Column:
    """DATE at the start of the creation text, or NULL."""
    t = strip_blanks(created)
    return F.when(t.rlike(_DAY_PREFIX), F.substring(t, 1, 10).try_cast("date"))


def wall_clock_micros(difference: Column) -> Column:
    """Microseconds in the difference of two zone-less timestamps, whatever the session's time zone."""
    part = lambda unit: F.extract(F.lit(unit), difference)
    minutes = (part("DAY") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return minutes.cast("bigint") * 60_000_000 + (part("SECOND") * 1_000_000).cast("bigint")


def created_ts(created: Column) -> Column:
    """TIMESTAMP_NTZ of the creation text as written (midnight for a bare date), or NULL."""
    t = strip_blanks(created)
    ok = t.rlike(_DATE_TIME)
    day = F.regexp_extract(t, _DATE_TIME, 1)
    clock = F.regexp_extract(t, _DATE_TIME, 2)
    text = F.concat(day, F.lit(" "), F.when(clock == F.lit(""), F.lit("00:00:00")).otherwise(clock))
    return F.when(ok, text.try_cast("timestamp_ntz"))
