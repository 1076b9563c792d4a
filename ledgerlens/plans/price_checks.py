"""Trades made far from an item's usual price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import money
from ledgerlens.functions.codes import trade_side
from ledgerlens.operators.costing import BUY, counted_condition
from ledgerlens.plans import item_pages
from ledgerlens.sources import catalog, tables

USUAL_DAYS = 30
FEWEST_TRADES = 5
SIDE = ["type_id", "transaction_type", "day"]


def usual_prices(trades: DataFrame, days: int = USUAL_DAYS, fewest: int = FEWEST_TRADES) -> DataFrame:
    """Per item, side and day with trades: ``twice``, double the median price of the ``days`` days before.

    Days with fewer than ``fewest`` trades before them are left out.  Trades
    are counted by day and price first, so a busy item costs one row per price
    and day.  An item's days are cut into spans of ``days``.  Each is handled with the
    span before it, so a row is copied once, and no task needs all prices of an item.
    """
    number = F.unix_date("day")
    span = F.floor(number / days)
    prices = (trades.groupBy(*SIDE, "price").agg(F.count(F.lit(1)).alias("n"))
              .select(*SIDE, "n", number.alias("number"), (F.col("price") * 100).cast("long").alias("cents"),
                      span.alias("own_span"), F.explode(F.sequence(span, span + 1)).alias("span")))
    before = Window.partitionBy("type_id", "transaction_type", "span").orderBy("number").rangeBetween(-days, -1)
    # Doubles hold the cents of any stored price, and their halves, exactly.
    median = F.expr("percentile(cents, 0.5D, n)").over(before)
    known = (prices.withColumn("total", F.sum("n").over(before)).withColumn("median", median)
             .where((F.col("span") == F.col("own_span")) & (F.col("total") >= fewest)))
    twice = (F.max("median") * 2).cast("decimal(17,0)") * F.lit("0.01").cast("decimal(3,2)")
    return known.groupBy(*SIDE).agg(twice.cast("decimal(17,2)").alias("twice"))


def unusual_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades priced more than a quarter off the item's usual price, and what each gained or lost by it.

    The usual price is the median of the same side's trades in the 30 days before the trade's day.
    """
    trades = tables.ledger(spark, data_dir).where(counted_condition()).withColumn("day", F.to_date("transaction_date"))
    usual = usual_prices(trades)
    below = (F.col("twice") - F.col("price") * 2).cast("decimal(18,2)")
    gain = F.when(F.col("transaction_type") == BUY, below).otherwise(-below) * F.col("quantity")
    two = F.lit(2)
    names = catalog.item_names(tables.item_lookups(spark, data_dir))
    return (trades.join(usual, SIDE).where(F.abs(below) * 4 > F.abs("twice")).join(names, "type_id", "left")
            .select("transaction_id", "transaction_date", "character_id", "type_id", "type_name",
                    trade_side(F.col("transaction_type")).alias("side"), "quantity", "price",
                    money.cents_over(money.cents(F.col("twice")), two).alias("usual_price"),
                    money.cents_over(money.cents(gain), two).alias("gain")))


def _half(value: str) -> str:
    """SQL for half of a two-decimal value, rounded half away from zero."""
    cents = f"CAST(({value}) * 100 AS HUGEINT)"
    return f"CAST(CAST(SIGN({cents}) * ((ABS({cents}) + 1) // 2) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))"


UNUSUAL_TRADES_SQL = f"""
WITH counted AS (
  SELECT *, CAST(transaction_date AS DATE) AS day FROM wallet_transactions
  WHERE type_id IS NOT NULL AND transaction_date IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
    AND transaction_type IN (0, 1)),
usual AS (
  SELECT d.type_id, d.transaction_type, d.day, LIST_SORT(LIST(p.price)) AS prices
  FROM (SELECT DISTINCT type_id, transaction_type, day FROM counted) d
  JOIN counted p ON p.type_id = d.type_id AND p.transaction_type = d.transaction_type
    AND p.day >= d.day - {USUAL_DAYS} AND p.day < d.day
  GROUP BY ALL HAVING COUNT(*) >= {FEWEST_TRADES}),
compared AS (
  SELECT c.*, prices[(LEN(prices) + 1) // 2] + prices[LEN(prices) // 2 + 1] AS twice
  FROM counted c JOIN usual USING (type_id, transaction_type, day)),
names AS ({item_pages.LOAD_ITEM_CATALOG_SQL})
SELECT transaction_id, transaction_date, character_id, type_id, n.type_name,
       CASE transaction_type WHEN 1 THEN 'buy' ELSE 'sell' END AS side, quantity, price, {_half("twice")} AS usual_price,
       {_half("(CASE transaction_type WHEN 1 THEN 1 ELSE -1 END) * quantity * (twice - 2 * price)")} AS gain
FROM compared LEFT JOIN names n USING (type_id)
WHERE 4 * ABS(2 * price - twice) > ABS(twice)"""
