"""Code tables: order states and trade sides."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order state codes and their display names.
ORDER_STATES = {
    0: "Active",
    1: "Closed",
    2: "Completed/Expired",
    3: "Cancelled",
    4: "Pending",
    5: "Deleted",
}


def state_label(code: Column) -> Column:
    """Readable order state; null for a null or unknown code."""
    m = F.create_map(*[x for k, v in ORDER_STATES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, code)


def trade_side(code: Column) -> Column:
    """'buy' for 1, 'sell' for 0, null otherwise."""
    return F.when(code == 1, F.lit("buy")).when(code == 0, F.lit("sell"))


def decode_trade_side(text: Column) -> Column:
    """Feed side text: 1 (buy) only for exactly 'buy'; anything else, missing included, is 0."""
    return F.when(F.coalesce(text == F.lit("buy"), F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def decode_order_side(bid: Column) -> Column:
    """Feed bid flag: 'buy' only for exactly '1'; anything else, missing included, is 'sell'."""
    return F.when(F.coalesce(bid == F.lit("1"), F.lit(False)), F.lit("buy")).otherwise(F.lit("sell"))
