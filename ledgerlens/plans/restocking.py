"""What to buy: items whose stock won't last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import money
from ledgerlens.functions.calendar import as_date
from ledgerlens.operators import positions, stock
from ledgerlens.operators.filters import before
from ledgerlens.operators.ordering import rank_in_group
from ledgerlens.plans import item_pages, period_pages
from ledgerlens.sources import catalog, tables

RESTOCK_START = "2032-04-20"
RESTOCK_END = "2032-05-20"


def restock_list(spark: SparkSession, data_dir: str, start=RESTOCK_START, end=RESTOCK_END) -> DataFrame:
    """Items that sold more in ``[start, end)`` than stock and active buy orders hold, most profitable first.

    ``to_buy`` is what is missing to sell as much again, ``days_left`` how long
    the stock lasts at that pace.  Stock counts all trades before ``end``.
    """
    days = (as_date(end) - as_date(start)).days
    sold = period_pages.period_item_costing(spark, data_dir, start, end).where("sold_qty > 0").select("type_id", "sold_qty", "profit")
    left = stock.units_in_stock(before(tables.ledger(spark, data_dir), end))
    incoming = positions.item_order_exposure(tables.order_book(spark, data_dir)).select("type_id", F.col("buy_units").alias("incoming_units"))
    items = (sold.join(left, "type_id", "left").join(incoming, "type_id", "left")
             .na.fill(0, ["stock_units", "incoming_units"])
             .withColumn("to_buy", F.col("sold_qty") - F.col("stock_units") - F.col("incoming_units")).where("to_buy > 0"))
    ranked = rank_in_group(items, [], [F.col("profit").desc_nulls_last(), F.col("type_id").asc()])
    return ranked.join(catalog.item_names(tables.item_lookups(spark, data_dir)), "type_id", "left").select(
        "type_id", "type_name", "sold_qty", "profit", "stock_units", "incoming_units", "to_buy",
        money.avg_price(F.col("stock_units") * days, F.col("sold_qty")).alias("days_left"), "rank")


# Reference SQL (DuckDB).  Units sold without stock are the most by which sales ever ran ahead of purchases.
RESTOCK_LIST_SQL = f"""
WITH sold AS ({period_pages.period_item_costing_sql(RESTOCK_START, RESTOCK_END)}),
exposure AS ({item_pages.ITEM_ORDER_EXPOSURE_SQL}),
names AS ({item_pages.LOAD_ITEM_CATALOG_SQL}),
steps AS (
  SELECT type_id, SUM(CASE transaction_type WHEN 1 THEN quantity ELSE -quantity END) OVER (
           PARTITION BY type_id ORDER BY transaction_date, transaction_type DESC, transaction_id ROWS UNBOUNDED PRECEDING) AS net,
         CASE transaction_type WHEN 1 THEN quantity ELSE -quantity END AS step
  FROM wallet_transactions
  WHERE transaction_date < TIMESTAMP '{RESTOCK_END}' AND price IS NOT NULL AND quantity > 0 AND transaction_type IN (0, 1)),
stock AS (SELECT type_id, CAST(SUM(step) + GREATEST(0, -MIN(net)) AS BIGINT) AS units FROM steps GROUP BY type_id),
items AS (
  SELECT type_id, sold_qty, profit, COALESCE(k.units, 0) AS stock_units, COALESCE(e.buy_units, 0) AS incoming_units
  FROM sold LEFT JOIN stock k USING (type_id) LEFT JOIN exposure e USING (type_id) WHERE sold_qty > 0)
SELECT type_id, n.type_name, sold_qty, profit, stock_units, incoming_units, sold_qty - stock_units - incoming_units AS to_buy,
       CAST(CAST((2 * 3000 * stock_units + sold_qty) // (2 * sold_qty) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS days_left,
       CAST(ROW_NUMBER() OVER (ORDER BY profit DESC NULLS LAST, type_id) AS INTEGER) AS rank
FROM items LEFT JOIN names n USING (type_id)
WHERE sold_qty > stock_units + incoming_units"""
