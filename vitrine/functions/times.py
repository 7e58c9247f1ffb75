"""Time expressions that do not depend on the session time zone.

Windows are aligned on UTC epoch boundaries and texts are rendered as UTC
wall-clock time, whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_SECONDS = 60
HOUR_SECONDS = 3600
DAY_SECONDS = 86400

# An ISO-8601 date and time with 1 to 6 optional fraction digits and an
# optional offset (``Z`` or ``+HH:MM`` / ``-HH:MM``).
ISO_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})\z"


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 text to a timestamp; no offset means UTC; anything else gives null."""
    with_zone = F.when(text.rlike(_HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_EVENT_TIME), with_zone.try_cast("timestamp"))


def floor_time(ts: Column, step_seconds: int) -> Column:
    """Start of the UTC-aligned window of ``step_seconds`` holding ``ts``."""
    micros = F.unix_micros(ts)
    step = F.lit(step_seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def add_seconds(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds * 1_000_000))


def utc_wallclock(ts: Column) -> Column:
    """Shift ``ts`` so that rendering it in the session zone shows its UTC wall clock."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_format(ts: Column, pattern: str) -> Column:
    """Render ``ts`` as UTC wall-clock text with a datetime ``pattern``."""
    return F.date_format(utc_wallclock(ts), pattern)


def utc_date(ts: Column) -> Column:
    return F.to_date(utc_wallclock(ts))


def hour_prefix(ts: Column) -> Column:
    """``year=YYYY/month=MM/day=DD/hour=HH/`` folder of ``ts`` in UTC."""
    return utc_format(ts, "'year='yyyy'/month='MM'/day='dd'/hour='HH'/'")
