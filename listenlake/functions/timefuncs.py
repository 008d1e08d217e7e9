"""Time expressions that do not depend on the session time zone.

Dates are derived from the absolute microsecond count, so a job gives UTC days
whatever ``spark.sql.session.timeZone`` a cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_millis(ts: Column | str) -> Column:
    """Whole milliseconds since the epoch, rounded down."""
    return F.unix_millis(_col(ts))


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC date of ``ts`` (NULL stays NULL)."""
    micros = F.unix_micros(_col(ts))
    # Whole-number division: a double cannot hold the last microsecond of a far day.
    return F.call_function("div", micros - F.pmod(micros, F.lit(MICROS_PER_DAY)), F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(ts))


def date_key_of_date(d: Column | str) -> Column:
    """yyyyMMdd integer key of a date: year*10000 + month*100 + day."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def utc_date_key(ts: Column | str) -> Column:
    """yyyyMMdd integer key of the UTC date of a timestamp."""
    return date_key_of_date(utc_date(ts))


def date_of_key(key: Column | str) -> Column:
    """The date a yyyyMMdd key stands for (NULL when it is no real date)."""
    key = _col(key)
    return F.try_make_timestamp_ntz(
        (key / 10000).cast("int"), (key / 100 % 100).cast("int"), (key % 100).cast("int"),
        F.lit(0), F.lit(0), F.lit(0)).cast("date")


def date_of_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Date built from lake partition values; NULL when any is NULL or impossible."""
    return F.try_make_timestamp_ntz(_col(year), _col(month), _col(day),
                                    F.lit(0), F.lit(0), F.lit(0)).cast("date")
