"""Time arithmetic and the reporting labels derived from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.columns import col_of


def hours_between(start, stop) -> Column:
    """Seconds from ``start`` to ``stop`` divided by 3600, as a double (may be negative)."""
    micros = F.unix_micros(col_of(stop)) - F.unix_micros(col_of(start))
    return micros / F.lit(1_000_000.0) / F.lit(3600.0)


def month_name(ts) -> Column:
    """Full English month name, such as ``January``."""
    return F.date_format(col_of(ts), "MMMM")


def month_start(ts) -> Column:
    """First day of the month of ``ts``."""
    ts = col_of(ts)
    return F.make_date(F.year(ts), F.month(ts), F.lit(1))


def ts_literal(value: dt.datetime) -> Column:
    """A UTC timestamp literal (naive values are taken as UTC)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def days_since(date_col, as_of: dt.datetime) -> Column:
    """Calendar days from ``date_col`` to the date of ``as_of`` (negative if later)."""
    return F.datediff(date_literal(as_of.date()), col_of(date_col))


def year_gap(earlier, later) -> Column:
    """Year boundaries crossed between two dates, not birthdays passed."""
    return F.year(col_of(later)) - F.year(col_of(earlier))


def one_year_before(as_of: dt.datetime) -> dt.datetime:
    """The same instant one calendar year earlier (29 February falls back to the 28th)."""
    try:
        return as_of.replace(year=as_of.year - 1)
    except ValueError:
        return as_of.replace(year=as_of.year - 1, day=28)


def aging_bucket(days) -> Column:
    """Claim age bucket: at most 30 days (negatives too), 60, 90, then ``90+ Days``."""
    days = col_of(days)
    return (
        F.when(days <= 30, F.lit("0-30 Days"))
        .when(days <= 60, F.lit("31-60 Days"))
        .when(days <= 90, F.lit("61-90 Days"))
        .otherwise(F.lit("90+ Days"))
    )


def claim_status(total_outstanding) -> Column:
    """``Outstanding`` when the balance is positive, else (null too) settled."""
    return F.when(col_of(total_outstanding) > 0, F.lit("Outstanding")).otherwise(
        F.lit("Fully Paid / Settled")
    )


def in_window(c, start: dt.datetime, end: dt.datetime) -> Column:
    """True when ``c`` lies in ``[start, end]``; null times are out."""
    c = col_of(c)
    return c.isNotNull() & (c >= ts_literal(start)) & (c <= ts_literal(end))
