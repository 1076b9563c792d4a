"""Named selections over the ledger and the order book.

These are the building blocks the reports use inline, exposed for callers who
want one item's or one period's rows.  Each is a plain filter, so it reaches
the Parquet scan as a pushed predicate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import as_date

BUY = 1


def _ts(day):
    return F.lit(as_date(day)).cast("timestamp_ntz")


def transactions_in_range(ledger: DataFrame, start, end=None) -> DataFrame:
    """Trades with ``start <= transaction_date < end``; ``end`` defaults to the next day."""
    end_ts = _ts(end) if end is not None else F.date_add(F.lit(as_date(start)), 1).cast("timestamp_ntz")
    return ledger.where((F.col("transaction_date") >= _ts(start)) & (F.col("transaction_date") < end_ts))


def before(ledger: DataFrame, end) -> DataFrame:
    """Trades dated before ``end``."""
    return ledger.where(F.col("transaction_date") < _ts(end))


def open_orders(book: DataFrame, side: str | None = None) -> DataFrame:
    """Active orders (state 0), of one side when given."""
    active = book.where(F.col("order_state") == 0)
    return active if side is None else active.where(F.col("order_type") == F.lit(side))


def candidate_lots(ledger: DataFrame, end) -> DataFrame:
    """Every purchase dated before ``end``, with no lower bound: the lots a period may use."""
    return ledger.where((F.col("transaction_type") == BUY) & (F.col("transaction_date") < _ts(end)))


def of_items(rows: DataFrame, items: list[int] | None) -> DataFrame:
    """The rows of the given items, or all if none are given; the ids reach the scan as a filter."""
    return rows if items is None else rows.where(F.col("type_id").isin(*items))


def key_range(rows: DataFrame, key: str):
    """(lowest, highest) ``key`` of ``rows``: two scalars from one aggregate."""
    return tuple(rows.agg(F.min(key), F.max(key)).first())


def within(df: DataFrame, key: str, bounds) -> DataFrame:
    """``df`` cut to ``bounds`` on ``key`` (from :func:`key_range`).

    As a literal filter the range reaches the Parquet scan, so a table kept in
    key or time order is read only where the other side's keys can be; joins
    that follow stay exact.  Empty bounds match nothing.
    """
    lo, hi = bounds
    if lo is None:
        return df.where(F.lit(False))
    return df.where(F.col(key).between(_literal(lo), _literal(hi)))


def _literal(value):
    """A literal of the column's kind; wall-clock times stay TIMESTAMP_NTZ whatever the session zone."""
    if isinstance(value, dt.datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return F.lit(value)
