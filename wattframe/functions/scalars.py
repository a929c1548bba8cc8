"""Scalar column expressions used across the operators.

Every helper returns a ``Column`` built from built-in functions, so the work
stays inside whole-stage code generation.  ANSI mode is assumed: parsing uses
the ``try_`` variants so bad text becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A measure is a plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIME_PATTERN = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_measure(c) -> Column:
    """Text measure to double; null, '?', 'NaN' and any non-decimal text give null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_date_time(date_col, time_col, date_fmt: str = "d/M/yyyy") -> Column:
    """Combine a local date text and an ``HH:mm:ss`` text into ``timestamp_ntz``.

    Impossible calendar dates (31/11) and times (24:00:00, 12:60:00) give null.
    The result carries no time zone: it is the date plus an offset, so the
    session zone never shifts a wall-clock reading.  The time is checked by
    shape and range on its integer fields, which is much cheaper per row than
    a formatter.
    """
    d = F.try_to_date(_col(date_col), date_fmt)
    t = _col(time_col)
    hh = F.substring(t, 1, 2).try_cast("int")
    mm = F.substring(t, 4, 2).try_cast("int")
    ss = F.substring(t, 7, 2).try_cast("int")
    valid_time = t.rlike(TIME_PATTERN) & (hh < 24) & (mm < 60) & (ss < 60)
    return F.when(valid_time & d.isNotNull(), d.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hh, mm, ss))


def year_to_date(year_col) -> Column:
    """1 January of the year."""
    return F.make_date(_col(year_col), F.lit(1), F.lit(1))


def round_half_even(c, digits: int) -> Column:
    """Round half to even at ``digits`` decimals, as pandas/NumPy do.

    ``rint(x * 10^d) / 10^d`` matches DuckDB's ``round_even`` on the values the
    reports produce, where Spark's ``round`` rounds half up.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def payment_status(days_col) -> Column:
    """'Late' when days to payment is negative, else 'OnTime' (null included)."""
    return F.when(_col(days_col) < 0, F.lit("Late")).otherwise(F.lit("OnTime"))


def customer_tenure(since_col, as_of: str) -> tuple[Column, Column]:
    """Start year and whole days from ``since`` to ``as_of`` (floored)."""
    since = _col(since_col).cast("timestamp_ntz")
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", since, as_of_ts)
    year = F.year(since)
    days = F.floor(seconds / F.lit(86400)).cast("bigint")
    return year, days


def peak_hour(profile_col, start: int = 0, length: int = 24) -> Column:
    """0-based position of the earliest maximum within ``profile[start:start+length]``.

    Returns -1 when the slice is empty (the channel is absent).
    """
    p = _col(profile_col)
    part = F.slice(p, start + 1, length)
    return F.when(F.size(part) > 0, F.array_position(part, F.array_max(part)) - 1).otherwise(F.lit(-1)).cast("int")


def weekday_name(date_col) -> Column:
    return F.date_format(_col(date_col), "EEEE")


def iso_week_label(date_col) -> Column:
    """'Week <ISO-8601 week number>' without padding."""
    return F.concat(F.lit("Week "), F.weekofyear(_col(date_col)).cast("string"))


def month_year_label(date_col) -> Column:
    return F.date_format(_col(date_col), "MMMM yyyy")


def calendar_labels(ts_col) -> dict[str, Column]:
    """Report labels of a date or timestamp."""
    c = _col(ts_col)
    return {
        "year_month": F.date_format(c, "yyyy-MM"),
        "date": F.date_format(c, "yyyy-MM-dd"),
        "time": F.date_format(c, "HH:mm:ss"),
        "weekday": weekday_name(c),
        "month_year": month_year_label(c),
        "long_date": F.date_format(c, "EEEE, MMMM dd, yyyy"),
    }
