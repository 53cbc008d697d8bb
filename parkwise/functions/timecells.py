"""Time helpers computed on epoch microseconds.

Working on integers keeps every result independent of the session time zone:
slot flooring, the local (UTC+8, no daylight saving) time-of-week cell, and the
UTC parts used in object keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000
US_PER_MINUTE = 60 * US_PER_SECOND
US_PER_HOUR = 60 * US_PER_MINUTE
US_PER_DAY = 24 * US_PER_HOUR
SLOT_MINUTES = 10
LOCAL_OFFSET_HOURS = 8  # local time is UTC+8 all year


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to_minutes(ts: Column | str, minutes: int = SLOT_MINUTES) -> Column:
    """Floor an instant to a multiple of `minutes` since the epoch, in UTC."""
    us = F.unix_micros(col_(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(minutes * US_PER_MINUTE)))


def slot_offset_us(ts: Column | str, minutes: int = SLOT_MINUTES) -> Column:
    return F.pmod(F.unix_micros(col_(ts)), F.lit(minutes * US_PER_MINUTE))


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC date of an instant."""
    return F.floor(F.unix_micros(col_(ts)) / F.lit(US_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(utc_day_number(ts))


def utc_hour(ts: Column | str) -> Column:
    return F.floor(F.pmod(F.unix_micros(col_(ts)), F.lit(US_PER_DAY)) / F.lit(US_PER_HOUR)).cast("int")


def _local_us(ts: Column | str, offset_hours: int) -> Column:
    return F.unix_micros(col_(ts)) + F.lit(offset_hours * US_PER_HOUR)


def local_day_number(ts: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return F.floor(_local_us(ts, offset_hours) / F.lit(US_PER_DAY)).cast("int")


def local_date(ts: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return F.date_from_unix_date(local_day_number(ts, offset_hours))


def local_weekday(ts: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """0 = Monday ... 6 = Sunday; 1970-01-01 was a Thursday (3)."""
    return F.pmod(local_day_number(ts, offset_hours) + F.lit(3), F.lit(7)).cast("int")


def local_minute_of_day(ts: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return F.floor(F.pmod(_local_us(ts, offset_hours), F.lit(US_PER_DAY)) / F.lit(US_PER_MINUTE)).cast("int")


def local_bucket_minute(ts: Column | str, bucket_minutes: int = 60, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    m = local_minute_of_day(ts, offset_hours)
    return (m - F.pmod(m, F.lit(bucket_minutes))).cast("int")


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Elapsed minutes as a double."""
    return (F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))) / F.lit(float(US_PER_MINUTE))


def add_minutes(ts: Column | str, minutes: Column | int) -> Column:
    m = minutes if isinstance(minutes, Column) else F.lit(minutes)
    return F.timestamp_micros(F.unix_micros(col_(ts)) + m.cast("long") * F.lit(US_PER_MINUTE))


def two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_iso_seconds(ts: Column | str) -> Column:
    """'YYYY-MM-DDTHH:MM:SS+00:00' of an instant, whole seconds."""
    us = F.unix_micros(col_(ts))
    day_us = F.pmod(us, F.lit(US_PER_DAY))
    hour = F.floor(day_us / F.lit(US_PER_HOUR))
    minute = F.floor(F.pmod(day_us, F.lit(US_PER_HOUR)) / F.lit(US_PER_MINUTE))
    second = F.floor(F.pmod(day_us, F.lit(US_PER_MINUTE)) / F.lit(US_PER_SECOND))
    return F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("T"), two(hour), F.lit(":"), two(minute), F.lit(":"), two(second),
        F.lit("+00:00"),
    )


def utc_iso_micros(ts: Column | str) -> Column:
    """'YYYY-MM-DDTHH:MM:SS.ffffff+00:00' of an instant."""
    us = F.unix_micros(col_(ts))
    frac = F.lpad(F.pmod(us, F.lit(US_PER_SECOND)).cast("string"), 6, "0")
    base = utc_iso_seconds(ts)
    return F.concat(F.substring(base, 1, 19), F.lit("."), frac, F.lit("+00:00"))


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 date-time text to an instant; no offset means UTC; NULL if not parseable."""
    pattern = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}:?\d{2})?$"
    has_zone = text.rlike(r"(Z|z|[+-]\d{2}:?\d{2})$") & text.rlike(r"[T ]\d{2}:\d{2}")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(pattern), zoned.try_cast("timestamp"))
