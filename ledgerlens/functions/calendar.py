"""Calendar periods: half-open ``[period_start, period_end)`` day ranges.

A periods table has columns ``period_start`` and ``period_end`` (DATE).  Its
size is bounded by the calendar (one row per day, week or month requested),
never by the number of trades, which is why the costing code may broadcast it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    """Accept a ``date`` or a ``YYYY-M-D`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    y, m, d = (int(x) for x in str(value).strip().split("-"))
    return dt.date(y, m, d)


def single_period(spark: SparkSession, start, end=None) -> DataFrame:
    """One period; ``end`` defaults to the day after ``start``."""
    s = as_date(start)
    e = as_date(end) if end is not None else s + dt.timedelta(days=1)
    return spark.createDataFrame([(s, e)], "period_start date, period_end date")


def week_start(day: Column) -> Column:
    """Monday on or before ``day`` (weeks run Monday 00:00 to the next Monday)."""
    return F.trunc(day, "week")


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def period_key(day: Column, grain: str) -> Column:
    """The start of the ``grain`` ('day', 'week', 'month') period holding ``day``."""
    if grain == "day":
        return day
    if grain == "week":
        return week_start(day)
    if grain == "month":
        return month_start(day)
    raise ValueError(f"unknown grain {grain!r}")


def next_start(start: Column, grain: str) -> Column:
    if grain == "day":
        return F.date_add(start, 1)
    if grain == "week":
        return F.date_add(start, 7)
    if grain == "month":
        return F.add_months(start, 1)
    raise ValueError(f"unknown grain {grain!r}")


def step_expr(grain: str) -> Column:
    return {"day": F.expr("INTERVAL 1 DAY"), "week": F.expr("INTERVAL 7 DAY"),
            "month": F.expr("INTERVAL 1 MONTH")}[grain]


def spanning_periods(days: DataFrame, grain: str, day_col: str = "day") -> DataFrame:
    """Every ``grain`` period from the one holding the earliest to the one holding
    the latest value of ``days[day_col]``, empty periods included.

    The min/max is a single global aggregate (partial per partition), and the
    sequence expands to at most one row per calendar period.
    """
    bounds = days.agg(F.min(period_key(F.col(day_col), grain)).alias("lo"),
                      F.max(period_key(F.col(day_col), grain)).alias("hi"))
    starts = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), step_expr(grain))).alias("period_start"))
    return starts.select("period_start", next_start(F.col("period_start"), grain).alias("period_end"))


def traded_periods(trades: DataFrame, day: str, grain: str) -> DataFrame:
    """The ``grain`` periods that hold at least one date of column ``day``."""
    starts = trades.select(period_key(F.col(day), grain).alias("period_start")).where("period_start is not null").distinct()
    return starts.select("period_start", next_start(F.col("period_start"), grain).alias("period_end"))


def trailing_series(spark: SparkSession, as_of, days: int = 7, weeks: int = 5) -> DataFrame:
    """Home-page periods: the last ``days`` days ending with ``as_of`` and the last
    ``weeks`` Monday weeks ending with the week holding ``as_of``.

    Columns: grain, position (1 = oldest), period_start, period_end.
    """
    a = as_date(as_of)
    rows = []
    for i in range(days):
        d = a - dt.timedelta(days=days - 1 - i)
        rows.append(("day", i + 1, d, d + dt.timedelta(days=1)))
    monday = a - dt.timedelta(days=a.weekday())
    for i in range(weeks):
        w = monday - dt.timedelta(days=7 * (weeks - 1 - i))
        rows.append(("week", i + 1, w, w + dt.timedelta(days=7)))
    return spark.createDataFrame(rows, "grain string, position int, period_start date, period_end date")


def period_days(periods: DataFrame) -> DataFrame:
    """One row per (period, calendar day inside it), for equi-joining trades by day."""
    return periods.select("period_start", "period_end",
                          F.explode(F.sequence(F.col("period_start"),
                                               F.date_sub(F.col("period_end"), 1))).alias("day"))


def seconds_after(day: Column, at: Column) -> Column:
    """Whole seconds from the start of ``day`` to the TIMESTAMP_NTZ ``at``, in any session time zone."""
    return (F.datediff(F.to_date(at), day).cast("bigint") * 86_400
            + F.hour(at) * 3_600 + F.minute(at) * 60 + F.second(at))


def parse_day(text: Column) -> Column:
    """``Y-M-D`` text (single-digit month and day accepted) to DATE; null when invalid."""
    return F.try_to_timestamp(text, F.lit("y-M-d")).cast("date")


def period_bounds(start_text: Column, end_text: Column | None = None) -> tuple[Column, Column]:
    """(start, end) DATE columns of a half-open period; the end defaults to the next day."""
    start = parse_day(start_text)
    end = parse_day(end_text) if end_text is not None else F.lit(None).cast("date")
    return start, F.coalesce(end, F.date_add(start, 1))


def format_day(day: Column) -> Column:
    """DATE as ``YYYY-MM-DD`` text."""
    return F.date_format(day, "yyyy-MM-dd")
