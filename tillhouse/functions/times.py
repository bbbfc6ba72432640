"""Date and time helpers. Days, weeks and months are in UTC."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def start_of_day(day: date) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return F.expr(f"TIMESTAMP '{day.isoformat()} 00:00:00Z'")


def start_of_month(timestamp: str | Column) -> Column:
    """Truncate to the first day of the month."""
    return F.trunc(timestamp, "month")


def start_of_week(timestamp: str | Column) -> Column:
    """Truncate to the first day of the week (Monday)."""
    return F.trunc(timestamp, "week")


def calendar_months_between(start: str | Column, end: str | Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return F.months_between(start_of_month(end), start_of_month(start)).cast("int")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def date_id(date_expr: str) -> Column:
    """Convert a date to an integer key in YYYYMMDD format."""
    return F.expr(
        f"year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr})"
    )


def month_starts(end_date: date, count: int) -> list[date]:
    """Return the first day of each of the ``count`` months up to and including the month of ``end_date``."""
    end_month = end_date.year * 12 + end_date.month - 1
    return [
        date(month // 12, month % 12 + 1, 1)
        for month in range(end_month - count + 1, end_month + 1)
    ]
