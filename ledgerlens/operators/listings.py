"""Item page lists and the display form of the item summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import money
from ledgerlens.functions.codes import state_label, trade_side
from ledgerlens.operators.ordering import position_in_group, rank_in_group


def item_order_listing(book: DataFrame) -> DataFrame:
    """Every buy and sell order of each item in any state, oldest first, with a state label."""
    rows = book.where(F.col("type_id").isNotNull() & F.col("order_type").isin("buy", "sell")).select(
        "type_id", "order_type", "order_id", "issued_date", "price", "vol_entered", "vol_remaining",
        "order_state")
    rows = position_in_group(rows, ["type_id", "order_type"], "issued_date", "order_id")
    return rows.select("type_id", "order_type", "position", "order_id", "issued_date", "price",
                       "vol_entered", "vol_remaining", "order_state",
                       state_label(F.col("order_state")).alias("state_label"))


def item_trade_listing(ledger: DataFrame) -> DataFrame:
    """Every trade of each item in time order, with side, value and counterparty."""
    rows = ledger.where(F.col("type_id").isNotNull()).select(
        "type_id", "transaction_id", "transaction_date", "character_id", "transaction_type", "quantity",
        "price", "client_name")
    rows = position_in_group(rows, ["type_id"], "transaction_date", "transaction_id")
    return rows.select("type_id", "position", "transaction_id", "transaction_date", "character_id",
                       trade_side(F.col("transaction_type")).alias("side"), "quantity", "price",
                       money.money(F.col("price") * F.col("quantity")).alias("value"), "client_name")


def period_trade_listing(trades: DataFrame, names: DataFrame) -> DataFrame:
    """The given trades in time order, with item name, side, value and counterparty."""
    placed = rank_in_group(trades, [], ["transaction_date", "transaction_id"], "position")
    return placed.join(names, "type_id", "left").select(
        "position", "transaction_id", "transaction_date", "character_id", "type_id", "type_name",
        trade_side(F.col("transaction_type")).alias("side"), "quantity", "price",
        money.money(F.col("price") * F.col("quantity")).alias("value"), "client_name", "station_id")


def _when_text(ts_col: str):
    # As text, a time without zone is what was stored, also in hours that the session's zone skips.
    return F.coalesce(F.substring(F.col(ts_col).cast("string"), 1, 19), F.lit("None"))


def item_summary_display(summary: DataFrame) -> DataFrame:
    """The item summary as text: grouped digits, fixed decimals, 'None' for absent times."""
    return summary.select(
        "type_id", "rank", F.col("type_name").alias("name_text"),
        money.grouped_text(F.col("bought_qty"), 0).alias("bought_text"),
        money.grouped_text(F.col("sold_qty"), 0).alias("sold_text"),
        money.grouped_text(F.col("actual_profit"), 2).alias("actual_profit_text"),
        money.grouped_text(F.col("profit_on_sold"), 2).alias("profit_on_sold_text"),
        money.grouped_text(F.col("buy_units"), 0).alias("buy_orders_text"),
        money.grouped_text(F.col("sell_units"), 0).alias("sell_orders_text"),
        _when_text("last_buy").alias("last_bought_text"),
        _when_text("last_sell").alias("last_sold_text"))
