"""Lifetime item positions: trade totals, open-order exposure, summaries and profits.

All figures are one-pass conditional aggregations (partial aggregation runs
before the shuffle, so a busy item costs one row per partition).  Profits at
average cost are exact and rounded half away from zero (:mod:`..functions.money`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import money
from ledgerlens.functions.codes import state_label
from ledgerlens.functions.money import WHOLE, cents, cents_over
from ledgerlens.operators.ordering import rank_in_group

BUY, SELL = 1, 0


def _sum0(c: Column, cast: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(cast)


def trade_sums(group: list[str]):
    """Aggregations shared by item and trader totals (side codes other than 0/1 add nothing)."""
    buy = F.col("transaction_type") == BUY
    sell = F.col("transaction_type") == SELL
    value = F.col("price") * F.col("quantity")
    return [_sum0(F.when(buy, F.col("quantity")), "bigint").alias("bought_qty"),
            _sum0(F.when(buy, value), "decimal(38,2)").alias("bought_value"),
            _sum0(F.when(sell, F.col("quantity")), "bigint").alias("sold_qty"),
            _sum0(F.when(sell, value), "decimal(38,2)").alias("sold_value")]


def item_trade_totals(ledger: DataFrame) -> DataFrame:
    """Per item: units and value bought and sold, last buy and last sell time."""
    return (ledger.where(F.col("type_id").isNotNull())
            .groupBy("type_id")
            .agg(*trade_sums(["type_id"]),
                 F.max(F.when(F.col("transaction_type") == BUY, F.col("transaction_date"))).alias("last_buy"),
                 F.max(F.when(F.col("transaction_type") == SELL, F.col("transaction_date"))).alias("last_sell")))


def item_order_exposure(book: DataFrame) -> DataFrame:
    """Per item with an active order: remaining units and value on each side."""
    buy = F.col("order_type") == "buy"
    sell = F.col("order_type") == "sell"
    value = F.col("price") * F.col("vol_remaining")
    return (book.where((F.col("order_state") == 0) & F.col("type_id").isNotNull())
            .groupBy("type_id")
            .agg(_sum0(F.when(buy, F.col("vol_remaining")), "bigint").alias("buy_units"),
                 _sum0(F.when(buy, value), "decimal(38,2)").alias("buy_value"),
                 _sum0(F.when(sell, F.col("vol_remaining")), "bigint").alias("sell_units"),
                 _sum0(F.when(sell, value), "decimal(38,2)").alias("sell_value"),
                 F.count(F.when(sell, F.lit(1))).alias("open_sell_orders")))


def _open_order_sums() -> list[Column]:
    active = F.col("order_state") == 0
    buy = active & (F.col("order_type") == "buy")
    sell = active & (F.col("order_type") == "sell")
    value = F.col("price") * F.col("vol_remaining")
    return [F.count(F.when(buy, F.lit(1))).cast("bigint").alias("num_buy"),
            F.count(F.when(sell, F.lit(1))).cast("bigint").alias("num_sell"),
            _sum0(F.when(buy, value), "decimal(38,2)").alias("total_buy"),
            _sum0(F.when(sell, value), "decimal(38,2)").alias("total_sell")]


def open_order_totals(book: DataFrame) -> DataFrame:
    """One row: count and remaining value of active buy and sell orders (zeros when none)."""
    return book.agg(*_open_order_sums())


def open_orders_by_day(book: DataFrame, changes: DataFrame, days: DataFrame) -> DataFrame:
    """``open_order_totals`` at the end of each of ``days`` (day), from the book before all ``changes`` to it.

    Each order adds the difference between its last state of a day and the one
    before, so a day costs its changes and not a book of its own.  The windows
    run over an order's days and over all days.
    """
    state = ["order_type", "order_state", "price", "vol_remaining"]
    last = F.max_by(F.struct(*state), F.struct("edit_timestamp", "response_id", "pos")).alias("last")
    images = changes.groupBy("order_id", F.to_date("edit_timestamp").alias("day")).agg(last).select("order_id", "day", "last.*")
    at_first = book.select("order_id", F.lit(None).cast("date").alias("day"), *state)
    figures = images.unionByName(at_first).groupBy("order_id", "day").agg(*_open_order_sums())
    names = ["num_buy", "num_sell", "total_buy", "total_sell"]
    own = Window.partitionBy("order_id").orderBy(F.col("day").asc_nulls_first())
    steps = figures.select("day", *[(F.col(c) - F.coalesce(F.lag(c).over(own), F.lit(0))).alias(c) for c in names])
    by_day = steps.groupBy("day").agg(*[F.sum(c).alias(c) for c in names])
    upto = Window.orderBy(F.col("day").asc_nulls_first())
    totals = days.join(by_day, "day", "full").select(
        "day", *[F.coalesce(F.sum(c).over(upto), F.lit(0)).cast(figures.schema[c].dataType).alias(c) for c in names])
    return totals.where(F.col("day").isNotNull())


SUMMARY_COLUMNS = ["type_id", "type_name", "bought_qty", "bought_value", "sold_qty", "sold_value",
                   "last_buy", "last_sell", "buy_units", "buy_value", "sell_units", "sell_value",
                   "avg_buy", "avg_sell", "actual_profit", "profit_on_sold", "rank"]


def item_summary(ledger: DataFrame, book: DataFrame, names: DataFrame) -> DataFrame:
    """Every item with trades or active orders: totals, averages, profits, rank.

    Missing sums read 0 and missing last trade times stay null.  An item sold
    but never bought has cost 0.  The rank is a distributed global rank, so
    no task holds every item.
    """
    t = item_trade_totals(ledger)
    x = item_order_exposure(book).drop("open_sell_orders")
    j = t.join(x, "type_id", "full")
    z = {c: F.coalesce(F.col(c), F.lit(0)) for c in
         ["bought_qty", "bought_value", "sold_qty", "sold_value", "buy_units", "buy_value",
          "sell_units", "sell_value"]}
    j = j.select("type_id", "last_buy", "last_sell", *[z[c].alias(c) for c in z])
    b, bv, s, sv = F.col("bought_qty"), F.col("bought_value"), F.col("sold_qty"), F.col("sold_value")
    j = j.select("*",
                 F.coalesce(money.avg_price(bv, b), F.lit(0)).cast("decimal(38,2)").alias("avg_buy"),
                 F.coalesce(money.avg_price(sv, s), F.lit(0)).cast("decimal(38,2)").alias("avg_sell"),
                 money.money(sv - bv).alias("actual_profit"),
                 money.profit_at_average_cost(sv, bv, s, b).alias("profit_on_sold"))
    j = rank_in_group(j.join(names, "type_id", "left"), [], [F.desc("profit_on_sold"), F.asc("type_id")])
    return j.select(*SUMMARY_COLUMNS)


REPORT_COLUMNS = ["type_id", "type_name", "bought_qty", "bought_value", "sold_qty", "sold_value",
                  "listed_units", "listed_value", "avg_buy_price", "avg_sell_price", "avg_listed_price",
                  "actual_profit", "profit_on_sold", "projected_sell_orders", "projected_all"]


def item_report(ledger: DataFrame, book: DataFrame, names: DataFrame,
                items: DataFrame | None = None) -> DataFrame:
    """Item detail figures for every item with any trade or any order (any state),
    or for the requested ``items`` (a DataFrame of type_id), where an item with
    no activity gets zero totals.

    Projections: listed stock selling at its listed prices, and all stock held
    (bought minus sold) selling at the listed average, or at the average sale
    price when nothing is listed.
    """
    if items is not None:
        items = items.select("type_id").distinct()
        ledger = ledger.join(items, "type_id", "left_semi")
        book = book.join(items, "type_id", "left_semi")
    listed = (F.col("order_state") == 0) & (F.col("order_type") == "sell")
    # Orders in any state give their item a row; only listed ones count.
    x = (book.where(F.col("type_id").isNotNull()).groupBy("type_id")
         .agg(_sum0(F.when(listed, F.col("vol_remaining")), "bigint").alias("sell_units"),
              _sum0(F.when(listed, F.col("price") * F.col("vol_remaining")), "decimal(38,2)").alias("sell_value"),
              F.count(F.when(listed, F.lit(1))).alias("open_sell_orders")))
    j = item_trade_totals(ledger).drop("last_buy", "last_sell").join(x, "type_id", "full")
    if items is not None:
        j = items.join(j, "type_id", "left")
    b = F.coalesce(F.col("bought_qty"), F.lit(0))
    bv = F.coalesce(F.col("bought_value"), F.lit(0))
    s = F.coalesce(F.col("sold_qty"), F.lit(0))
    sv = F.coalesce(F.col("sold_value"), F.lit(0))
    lu = F.coalesce(F.col("sell_units"), F.lit(0))
    lv = F.coalesce(F.col("sell_value"), F.lit(0))
    n = F.coalesce(F.col("open_sell_orders"), F.lit(0))
    j = j.select("type_id", b.cast("bigint").alias("B"), money.money(bv).alias("BV"),
                 s.cast("bigint").alias("S"), money.money(sv).alias("SV"),
                 lu.cast("bigint").alias("L"), money.money(lv).alias("LV"), n.alias("N"))
    B, BV, S, SV, L, LV, N = (F.col(c) for c in ["B", "BV", "S", "SV", "L", "LV", "N"])
    actual = money.money(SV - BV)
    held = (B - S).cast(WHOLE)
    # actual_profit + (B - S) * LV / L, and the same at SV / S, both exact.
    at_listed = cents_over((cents(SV) - cents(BV)) * L.cast(WHOLE) + held * cents(LV), L)
    at_sold = cents_over((cents(SV) - cents(BV)) * S.cast(WHOLE) + held * cents(SV), S)
    projected_all = (F.when(N > 0, F.when(L > 0, at_listed))
                     .when(S > 0, at_sold))
    out = j.select(
        "type_id", F.col("B").alias("bought_qty"), F.col("BV").alias("bought_value"),
        F.col("S").alias("sold_qty"), F.col("SV").alias("sold_value"),
        F.col("L").alias("listed_units"), F.col("LV").alias("listed_value"),
        money.avg_price(BV, B).alias("avg_buy_price"),
        money.avg_price(SV, S).alias("avg_sell_price"),
        money.avg_price(LV, L).alias("avg_listed_price"),
        actual.alias("actual_profit"),
        F.when(S > 0, money.profit_at_average_cost(SV, BV, S, B)).alias("profit_on_sold"),
        money.money(actual + LV).alias("projected_sell_orders"),
        projected_all.cast("decimal(38,2)").alias("projected_all"))
    return out.join(names, "type_id", "left").select(*REPORT_COLUMNS)


def open_order_prospects(ledger: DataFrame, book: DataFrame, names: DataFrame) -> DataFrame:
    """What each active order would earn if it filled, at the item's average trade price on the other side.

    Units for sale are judged by what all accounts paid for the item, units
    wanted by what they sold it for.  The profit comes from the exact average;
    it is null, like ``avg_price``, for an item without such trades.
    """
    orders = book.where((F.col("order_state") == 0) & F.col("order_type").isin("buy", "sell")
                        & F.col("type_id").isNotNull())
    selling = F.col("order_type") == "sell"
    j = (orders.join(item_trade_totals(ledger), "type_id", "left").join(names, "type_id", "left")
         .withColumn("units", F.when(selling, F.col("bought_qty")).otherwise(F.col("sold_qty")))
         .withColumn("value", F.when(selling, F.col("bought_value")).otherwise(F.col("sold_value"))))
    units = F.col("units").cast(WHOLE)
    above = (cents(F.col("price")) * units - cents(F.col("value"))) * F.col("vol_remaining").cast(WHOLE)
    earned = cents_over(F.when(selling, above).otherwise(-above), units)
    return j.select("order_id", "character_id", "type_id", "type_name", "order_type", "price", "vol_remaining",
                    money.avg_price(F.col("value"), F.col("units")).alias("avg_price"),
                    F.when(F.col("units") > 0, earned).alias("expected_profit"))


def trader_item_summary(ledger: DataFrame) -> DataFrame:
    """Per (trader, item): trade totals, cash profit and profit at average cost.

    Each account's position is its own: one account's purchases never cost
    another's sales.
    """
    t = (ledger.where(F.col("type_id").isNotNull())
         .groupBy("character_id", "type_id").agg(*trade_sums(["character_id", "type_id"])))
    b, bv, s, sv = F.col("bought_qty"), F.col("bought_value"), F.col("sold_qty"), F.col("sold_value")
    return t.select("character_id", "type_id", "bought_qty", "bought_value", "sold_qty", "sold_value",
                    money.money(sv - bv).alias("actual_profit"),
                    money.profit_at_average_cost(sv, bv, s, b).alias("profit_on_sold"))


def order_state_summary(book: DataFrame) -> DataFrame:
    """Orders, remaining units and value by (side, state); null codes form their own groups."""
    value = F.col("price") * F.col("vol_remaining")
    g = (book.groupBy("order_type", "order_state")
         .agg(F.count(F.lit(1)).alias("orders"),
              _sum0(F.col("vol_remaining"), "bigint").alias("units_remaining"),
              _sum0(value, "decimal(38,2)").alias("value_remaining"),
              F.count(F.when((F.col("order_state") == 0) & (F.col("vol_remaining") == 0), F.lit(1)))
              .alias("empty_active")))
    return g.select("order_type", "order_state", state_label(F.col("order_state")).alias("state_label"),
                    "orders", "units_remaining", "value_remaining", "empty_active")


def counterparty_totals(ledger: DataFrame) -> DataFrame:
    """Per counterparty name (compared exactly): trades, value each way, items, first and last trade."""
    value = F.col("price") * F.col("quantity")
    return (ledger.where(F.col("client_name").isNotNull())
            .groupBy("client_name")
            .agg(F.count(F.lit(1)).alias("trades"),
                 _sum0(F.when(F.col("transaction_type") == BUY, value), "decimal(38,2)").alias("bought_value"),
                 _sum0(F.when(F.col("transaction_type") == SELL, value), "decimal(38,2)").alias("sold_value"),
                 F.countDistinct("type_id").alias("items"),
                 F.min("transaction_date").alias("first_trade"),
                 F.max("transaction_date").alias("last_trade")))


def item_daily_prices(ledger: DataFrame) -> DataFrame:
    """Per item and calendar day of counted trades: units bought and sold, their
    volume-weighted average prices (exact, rounded half away from zero; null
    when no units), and the lowest and highest unit price traded.

    One partial aggregation keyed by (item, day), so a busy item is spread
    over its days and combined map-side.
    """
    counted = ledger.where(F.col("type_id").isNotNull() & F.col("transaction_date").isNotNull()
                           & F.col("quantity").isNotNull() & F.col("price").isNotNull()
                           & F.col("transaction_type").isin(BUY, SELL))
    g = (counted.groupBy("type_id", F.to_date("transaction_date").alias("day"))
         .agg(F.count(F.lit(1)).alias("trades"), *trade_sums(["type_id"]),
              F.min("price").alias("low_price"), F.max("price").alias("high_price")))
    return g.select("type_id", "day", "trades", "bought_qty",
                    money.avg_price(F.col("bought_value"), F.col("bought_qty")).alias("avg_buy_price"),
                    "sold_qty", money.avg_price(F.col("sold_value"), F.col("sold_qty")).alias("avg_sell_price"),
                    "low_price", "high_price")
