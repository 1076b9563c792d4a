"""Stock on hand, first in, first out: each purchased unit is costed once.

A sale takes the units longest in stock; what it sells beyond the stock costs
nothing, also when the item is bought later.  Two facts make that a matter of
sums instead of a walk over an item's trades:

* the units sold without stock, up to any moment, are the most by which sales
  ever ran ahead of purchases;
* the units taken from stock are the first ones bought, so their cost is the
  value of the item's first so many units.

As in the period costing, sums run over an item's days, then over the seconds
of a day, then over the lots of a second, never over all trades of an item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import calendar, money
from ledgerlens.operators.asof import last_below
from ledgerlens.operators.costing import BUY, counted_condition
from ledgerlens.operators.positions import trade_sums
from ledgerlens.session import materialize

FLOWS = ["bought_qty", "bought_value", "sold_qty", "sold_value"]


def _reach(rows: DataFrame, probes: DataFrame, by: list[str], step: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Moves each probe to the row of its ``by`` group, in order of ``step``, that holds its last unit.

    A probe wants the value of the group's first ``left`` units.  The rows
    before the one found are added to ``spent`` and taken off ``left``.
    """
    upto = Window.partitionBy(*by).orderBy(step).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = rows.select(*by, step, *carry, (F.sum("bought_qty").over(upto) - F.col("bought_qty")).alias("units"),
                       (F.sum("bought_value").over(upto) - F.col("bought_value")).alias("value"))
    found = last_below(sums, probes, by=by, data_key=F.col("units"), probe_key=F.col("left"),
                       carry=[step, "units", "value", *carry])
    return (found.withColumn("left", F.col("left") - F.col("units"))
            .withColumn("spent", money.money(F.col("spent") + F.col("value"))).drop("units", "value"))


def _stock_days(ledger: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Trades that count, their sums by second, and by day with running units in, out and taken from stock."""
    trades = ledger.where(counted_condition() & (F.col("quantity") > 0))
    seconds = materialize(trades.groupBy("type_id", F.to_date("transaction_date").alias("day"), "transaction_date")
                          .agg(*trade_sums(["type_id"])))
    in_day = Window.partitionBy("type_id", "day").orderBy("transaction_date")
    days = (seconds.withColumn("net", F.sum(F.col("bought_qty") - F.col("sold_qty")).over(in_day))
            .groupBy("type_id", "day").agg(*[F.sum(c).alias(c) for c in FLOWS], F.min("net").alias("lowest")))
    upto = Window.partitionBy("type_id").orderBy("day")
    ahead = (F.col("units_out") - F.col("sold_qty")) - (F.col("units_in") - F.col("bought_qty")) - F.col("lowest")
    days = materialize(
        days.withColumn("units_in", F.sum("bought_qty").over(upto)).withColumn("value_in", F.sum("bought_value").over(upto))
        .withColumn("units_out", F.sum("sold_qty").over(upto)).withColumn("ahead", ahead)
        .withColumn("taken", F.col("units_out") - F.greatest(F.lit(0), F.max("ahead").over(upto))))
    return trades, seconds, days


def units_in_stock(ledger: DataFrame) -> DataFrame:
    """Per item with trades, the units left after all of them, by the rules of :func:`monthly_stock`."""
    _, _, days = _stock_days(ledger)
    return days.groupBy("type_id").agg(F.max_by(F.col("units_in") - F.col("taken"), "day").alias("stock_units"))


def monthly_stock(ledger: DataFrame) -> DataFrame:
    """Per month and item with trades: flows, units and cost taken from stock, profit, and what is left.

    All accounts are pooled.  In one second, purchases come before sales, and
    lots are taken in the order of their ids.  Trades without positive
    quantity don't count.
    """
    trades, seconds, days = _stock_days(ledger)

    keys = ["type_id", "month_start"]
    months = (days.groupBy("type_id", calendar.month_start(F.col("day")).alias("month_start"))
              .agg(*[F.sum(c).alias(c) for c in FLOWS], F.max("units_in").alias("units_in"),
                   F.max_by("value_in", "day").alias("value_in"), F.max("taken").alias("taken")))
    probes = months.where("taken > 0").select(*keys, F.col("taken").alias("left"), money.money(F.lit(0)).alias("spent"))
    bought = F.col("bought_qty") > 0
    at = materialize(_reach(days.where(bought), probes, ["type_id"], "day"))
    at = materialize(_reach(seconds.where(bought).join(at.select("type_id", "day").distinct(), ["type_id", "day"], "left_semi"),
                            at, ["type_id", "day"], "transaction_date"))
    second = ["type_id", "transaction_date"]
    lots = (trades.where(F.col("transaction_type") == BUY).join(at.select(*second).distinct(), second, "left_semi")
            .select(*second, "transaction_id", "price", F.col("quantity").cast("bigint").alias("bought_qty"),
                    money.money(F.col("price") * F.col("quantity")).alias("bought_value")))
    at = _reach(lots, at, second, "transaction_id", ("price",))
    spent = at.select(*keys, money.money(F.col("spent") + F.col("price") * F.col("left")).alias("spent"))

    earlier = Window.partitionBy("type_id").orderBy("month_start")
    months = months.join(spent, keys, "left").withColumn("spent", F.coalesce("spent", money.money(F.lit(0))))
    months = (months.withColumn("covered_units", F.col("taken") - F.coalesce(F.lag("taken").over(earlier), F.lit(0)))
              .withColumn("cost", money.money(F.col("spent") - F.coalesce(F.lag("spent").over(earlier), F.lit(0)))))
    return months.select(
        "month_start", "type_id", "bought_qty", money.money(F.col("bought_value")).alias("bought_value"), "sold_qty",
        money.money(F.col("sold_value")).alias("sold_value"), "covered_units", "cost",
        money.money(F.col("sold_value") - F.col("cost")).alias("profit"),
        (F.col("units_in") - F.col("taken")).alias("stock_units"),
        money.money(F.col("value_in") - F.col("spent")).alias("stock_cost"))
