"""Calendar keys computed in UTC, independent of the session time zone.

Timestamps are UTC instants. Spark's ``year`` and ``date_format`` render a
timestamp in the session time zone, so the UTC day is derived from the epoch
microseconds with integer arithmetic first; everything after that works on a
``date``, which has no time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp (null for null)."""
    m = _micros(ts)
    days = (m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def calendar_year(ts: Column) -> Column:
    """Calendar year of a timestamp in UTC, as int."""
    return F.year(utc_date(ts))


def month_label(ts: Column) -> Column:
    """``yyyy-MM`` label of the UTC calendar month; text order is time order."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, with a fraction only when not whole."""
    m = _micros(ts)
    tod = F.pmod(m, F.lit(MICROS_PER_DAY))
    secs = (tod - F.pmod(tod, F.lit(MICROS_PER_SECOND))) / F.lit(MICROS_PER_SECOND)
    secs = secs.cast("long")
    frac = F.pmod(tod, F.lit(MICROS_PER_SECOND))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    hh = two((secs / 3600).cast("long"))
    mi = two(F.pmod((secs / 60).cast("long"), F.lit(60)))
    ss = two(F.pmod(secs, F.lit(60)))
    fraction = F.when(
        frac != 0,
        F.concat(F.lit("."), F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", "")),
    ).otherwise(F.lit(""))
    return F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit(" "), hh, F.lit(":"), mi, F.lit(":"), ss, fraction
    )
