"""Item pages and book health over the stored ledger and order book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import listings, positions, quality
from ledgerlens.operators.filters import of_items
from ledgerlens.sources import catalog, tables


def _names(spark, data_dir):
    return catalog.item_names(tables.item_lookups(spark, data_dir))


def load_item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item name dimension from landed catalog lookups."""
    return catalog.load_item_catalog(tables.item_lookups(spark, data_dir))


def item_trade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: lifetime units and value bought and sold, last buy and last sale."""
    return positions.item_trade_totals(tables.ledger(spark, data_dir))


def item_order_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: remaining units and value of active buy and sell orders."""
    return positions.item_order_exposure(tables.order_book(spark, data_dir))


def open_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The home page header: active order counts and remaining values per side."""
    return positions.open_order_totals(tables.order_book(spark, data_dir))


def item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item with trades or active orders, its figures and profit rank."""
    return positions.item_summary(tables.ledger(spark, data_dir), tables.order_book(spark, data_dir),
                                  _names(spark, data_dir))


def item_report(spark: SparkSession, data_dir: str, items: list[int] | None = None) -> DataFrame:
    """The item detail figures, with profit projections; all items, or those given, traded or not."""
    asked = None if items is None else spark.createDataFrame([(i,) for i in items], "type_id bigint")
    return positions.item_report(of_items(tables.ledger(spark, data_dir), items),
                                 of_items(tables.order_book(spark, data_dir), items), _names(spark, data_dir), asked)


def item_page(spark: SparkSession, data_dir: str, type_id: int | None = None) -> DataFrame:
    """Everything one item's page shows, as lines of its sections: figures, buy_orders, sell_orders and trades.

    By default the page of the most traded item.
    """
    if type_id is None:
        trades = tables.ledger(spark, data_dir).where("type_id is not null").groupBy("type_id").count()
        busiest = trades.orderBy(F.desc("count"), "type_id").first()
        type_id = busiest["type_id"] if busiest else -1
    report = item_report(spark, data_dir, [type_id])
    figures = [c for c in positions.REPORT_COLUMNS if c not in ("type_id", "type_name")]
    lines = F.explode(F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("label"),
                                         F.col(c).cast("decimal(38,2)").alias("value"))
                                for i, c in enumerate(figures, 1)])).alias("line")
    parts = [report.select(lines).select(F.lit("figures").alias("section"), "line.*")]
    orders = item_order_listing(spark, data_dir, [type_id])
    parts.append(orders.select(
        F.concat("order_type", F.lit("_orders")).alias("section"), "position", F.col("order_id").alias("entry_id"),
        F.col("issued_date").alias("entry_time"), F.col("state_label").alias("label"),
        F.col("vol_entered").alias("quantity"), F.col("vol_remaining").alias("remaining"), "price"))
    trades = item_trade_listing(spark, data_dir, [type_id])
    parts.append(trades.select(
        F.lit("trades").alias("section"), "position", F.col("transaction_id").alias("entry_id"),
        F.col("transaction_date").alias("entry_time"), F.col("side").alias("label"), "quantity", "price", "value"))
    page = parts[0].unionByName(parts[1], True).unionByName(parts[2], True).withColumn("type_id", F.lit(type_id).cast("bigint"))
    return page.join(_names(spark, data_dir).where(F.col("type_id") == type_id), "type_id", "left").select(
        "type_id", "type_name", "section", "position", "entry_id", "entry_time", "label", "quantity", "remaining",
        "price", "value")


def item_summary_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item summary as display text."""
    return listings.item_summary_display(item_summary(spark, data_dir))


def item_order_listing(spark: SparkSession, data_dir: str, items: list[int] | None = None) -> DataFrame:
    """Each item's buy and sell orders in any state, oldest first; all items, or those given."""
    return listings.item_order_listing(of_items(tables.order_book(spark, data_dir), items))


def item_trade_listing(spark: SparkSession, data_dir: str, items: list[int] | None = None) -> DataFrame:
    """Each item's trades in time order; all items, or those given."""
    return listings.item_trade_listing(of_items(tables.ledger(spark, data_dir), items))


def item_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and day: units and average prices bought and sold, low and high price."""
    return positions.item_daily_prices(tables.ledger(spark, data_dir))


def trader_item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade figures per account and item; no account's purchases cost another's sales."""
    return positions.trader_item_summary(tables.ledger(spark, data_dir))


def counterparty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counterparty: trades, value each way, items and dates."""
    return positions.counterparty_totals(tables.ledger(spark, data_dir))


def open_order_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each active order would earn if it filled, to find orders to reprice or cancel."""
    return positions.open_order_prospects(tables.ledger(spark, data_dir), tables.order_book(spark, data_dir),
                                          _names(spark, data_dir))


def order_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, remaining units and value by side and state."""
    return positions.order_state_summary(tables.order_book(spark, data_dir))


def ledger_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows that break the schema's rules or the codes reports rely on."""
    return quality.ledger_quality_check(tables.ledger(spark, data_dir), tables.order_book(spark, data_dir))


def catalog_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items the ledger or book mention that the catalog cannot name."""
    lookups = tables.item_lookups(spark, data_dir)
    return quality.catalog_misses(tables.ledger(spark, data_dir), tables.order_book(spark, data_dir),
                                  catalog.load_item_catalog(lookups), lookups)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the item pages.
# ---------------------------------------------------------------------------

ITEM_TRADE_TOTALS_SQL = """
SELECT type_id,
       CAST(COALESCE(SUM(CASE WHEN transaction_type = 1 THEN quantity END), 0) AS BIGINT) AS bought_qty,
       CAST(COALESCE(SUM(CASE WHEN transaction_type = 1 THEN price * quantity END), 0) AS DECIMAL(38,2)) AS bought_value,
       CAST(COALESCE(SUM(CASE WHEN transaction_type = 0 THEN quantity END), 0) AS BIGINT) AS sold_qty,
       CAST(COALESCE(SUM(CASE WHEN transaction_type = 0 THEN price * quantity END), 0) AS DECIMAL(38,2)) AS sold_value,
       MAX(CASE WHEN transaction_type = 1 THEN transaction_date END) AS last_buy,
       MAX(CASE WHEN transaction_type = 0 THEN transaction_date END) AS last_sell
FROM wallet_transactions WHERE type_id IS NOT NULL GROUP BY type_id"""

ITEM_ORDER_EXPOSURE_SQL = """
SELECT type_id,
       CAST(COALESCE(SUM(CASE WHEN order_type = 'buy' THEN vol_remaining END), 0) AS BIGINT) AS buy_units,
       CAST(COALESCE(SUM(CASE WHEN order_type = 'buy' THEN price * vol_remaining END), 0) AS DECIMAL(38,2)) AS buy_value,
       CAST(COALESCE(SUM(CASE WHEN order_type = 'sell' THEN vol_remaining END), 0) AS BIGINT) AS sell_units,
       CAST(COALESCE(SUM(CASE WHEN order_type = 'sell' THEN price * vol_remaining END), 0) AS DECIMAL(38,2)) AS sell_value,
       CAST(COUNT(CASE WHEN order_type = 'sell' THEN 1 END) AS BIGINT) AS open_sell_orders
FROM market_orders WHERE order_state = 0 AND type_id IS NOT NULL GROUP BY type_id"""

OPEN_ORDER_TOTALS_SQL = """
SELECT CAST(COUNT(CASE WHEN order_type = 'buy' THEN 1 END) AS BIGINT) AS num_buy,
       CAST(COUNT(CASE WHEN order_type = 'sell' THEN 1 END) AS BIGINT) AS num_sell,
       CAST(COALESCE(SUM(CASE WHEN order_type = 'buy' THEN price * vol_remaining END), 0) AS DECIMAL(38,2)) AS total_buy,
       CAST(COALESCE(SUM(CASE WHEN order_type = 'sell' THEN price * vol_remaining END), 0) AS DECIMAL(38,2)) AS total_sell
FROM market_orders WHERE order_state = 0"""

_NAMES_CTE = """names AS (
  SELECT type_id,
         CASE WHEN ok AND json_type(j) = 'ARRAY' AND json_type(j, '$[0]') = 'OBJECT'
                   AND json_type(j, '$[0].typeName') = 'VARCHAR'
              THEN json_extract_string(j, '$[0].typeName') END AS type_name
  FROM (SELECT type_id, http_status BETWEEN 200 AND 299 AS ok, TRY_CAST(body AS JSON) AS j
        FROM item_lookups))"""


def _rdiv(value: str, units: str) -> str:
    c = f"CAST(({value}) * 100 AS HUGEINT)"
    n = f"CAST(({units}) AS HUGEINT)"
    return (f"CAST(CAST(SIGN({c}) * ((2 * ABS({c}) + {n}) // (2 * {n})) AS DECIMAL(38,0)) / 100 "
            f"AS DECIMAL(38,2))")


def _profit_on_sold(sv: str, bv: str, s: str, b: str) -> str:
    num = (f"(CAST(({sv}) * 100 AS HUGEINT) * CAST({b} AS HUGEINT) - "
           f"CAST(({bv}) * 100 AS HUGEINT) * CAST({s} AS HUGEINT))")
    n = f"CAST({b} AS HUGEINT)"
    return (f"CASE WHEN {b} > 0 THEN CAST(CAST(SIGN({num}) * ((2 * ABS({num}) + {n}) // (2 * {n})) "
            f"AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) ELSE CAST({sv} AS DECIMAL(38,2)) END")


ITEM_SUMMARY_SQL = f"""
WITH t AS ({ITEM_TRADE_TOTALS_SQL}),
x AS ({ITEM_ORDER_EXPOSURE_SQL}),
{_NAMES_CTE},
j AS (
  SELECT COALESCE(t.type_id, x.type_id) AS type_id,
         COALESCE(t.bought_qty, 0) AS bought_qty, COALESCE(t.bought_value, 0) AS bought_value,
         COALESCE(t.sold_qty, 0) AS sold_qty, COALESCE(t.sold_value, 0) AS sold_value,
         t.last_buy, t.last_sell,
         COALESCE(x.buy_units, 0) AS buy_units, COALESCE(x.buy_value, 0) AS buy_value,
         COALESCE(x.sell_units, 0) AS sell_units, COALESCE(x.sell_value, 0) AS sell_value
  FROM t FULL OUTER JOIN x ON t.type_id = x.type_id),
k AS (
  SELECT j.*,
         CASE WHEN bought_qty > 0 THEN {_rdiv('bought_value', 'bought_qty')} ELSE CAST(0 AS DECIMAL(38,2)) END AS avg_buy,
         CASE WHEN sold_qty > 0 THEN {_rdiv('sold_value', 'sold_qty')} ELSE CAST(0 AS DECIMAL(38,2)) END AS avg_sell,
         CAST(sold_value - bought_value AS DECIMAL(38,2)) AS actual_profit,
         {_profit_on_sold('sold_value', 'bought_value', 'sold_qty', 'bought_qty')} AS profit_on_sold
  FROM j)
SELECT k.type_id, n.type_name, CAST(bought_qty AS BIGINT), CAST(bought_value AS DECIMAL(38,2)),
       CAST(sold_qty AS BIGINT), CAST(sold_value AS DECIMAL(38,2)), last_buy, last_sell,
       CAST(buy_units AS BIGINT), CAST(buy_value AS DECIMAL(38,2)), CAST(sell_units AS BIGINT),
       CAST(sell_value AS DECIMAL(38,2)), avg_buy, avg_sell, actual_profit, profit_on_sold,
       CAST(ROW_NUMBER() OVER (ORDER BY profit_on_sold DESC, k.type_id) AS INTEGER) AS rank
FROM k LEFT JOIN names n ON n.type_id = k.type_id"""

TRADER_ITEM_SUMMARY_SQL = f"""
WITH t AS (
  SELECT character_id, type_id,
         CAST(COALESCE(SUM(CASE WHEN transaction_type = 1 THEN quantity END), 0) AS BIGINT) AS bought_qty,
         CAST(COALESCE(SUM(CASE WHEN transaction_type = 1 THEN price * quantity END), 0) AS DECIMAL(38,2)) AS bought_value,
         CAST(COALESCE(SUM(CASE WHEN transaction_type = 0 THEN quantity END), 0) AS BIGINT) AS sold_qty,
         CAST(COALESCE(SUM(CASE WHEN transaction_type = 0 THEN price * quantity END), 0) AS DECIMAL(38,2)) AS sold_value
  FROM wallet_transactions WHERE type_id IS NOT NULL GROUP BY character_id, type_id)
SELECT character_id, type_id, bought_qty, bought_value, sold_qty, sold_value,
       CAST(sold_value - bought_value AS DECIMAL(38,2)) AS actual_profit,
       {_profit_on_sold('sold_value', 'bought_value', 'sold_qty', 'bought_qty')} AS profit_on_sold
FROM t"""

COUNTERPARTY_TOTALS_SQL = """
SELECT client_name, CAST(COUNT(*) AS BIGINT) AS trades,
       CAST(COALESCE(SUM(CASE WHEN transaction_type = 1 THEN price * quantity END), 0) AS DECIMAL(38,2)) AS bought_value,
       CAST(COALESCE(SUM(CASE WHEN transaction_type = 0 THEN price * quantity END), 0) AS DECIMAL(38,2)) AS sold_value,
       CAST(COUNT(DISTINCT type_id) AS BIGINT) AS items,
       MIN(transaction_date) AS first_trade, MAX(transaction_date) AS last_trade
FROM wallet_transactions WHERE client_name IS NOT NULL GROUP BY client_name"""

_STATE_LABEL = """CASE order_state WHEN 0 THEN 'Active' WHEN 1 THEN 'Closed' WHEN 2 THEN 'Completed/Expired'
       WHEN 3 THEN 'Cancelled' WHEN 4 THEN 'Pending' WHEN 5 THEN 'Deleted' END"""

ORDER_STATE_SUMMARY_SQL = f"""
SELECT order_type, order_state, {_STATE_LABEL} AS state_label,
       CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(vol_remaining), 0) AS BIGINT) AS units_remaining,
       CAST(COALESCE(SUM(price * vol_remaining), 0) AS DECIMAL(38,2)) AS value_remaining,
       CAST(COUNT(CASE WHEN order_state = 0 AND vol_remaining = 0 THEN 1 END) AS BIGINT) AS empty_active
FROM market_orders GROUP BY order_type, order_state"""

ITEM_ORDER_LISTING_SQL = f"""
SELECT type_id, order_type,
       CAST(ROW_NUMBER() OVER (PARTITION BY type_id, order_type ORDER BY issued_date ASC NULLS LAST, order_id)
            AS INTEGER) AS position,
       order_id, issued_date, price, vol_entered, vol_remaining, order_state, {_STATE_LABEL} AS state_label
FROM market_orders WHERE type_id IS NOT NULL AND order_type IN ('buy', 'sell')"""

ITEM_TRADE_LISTING_SQL = """
SELECT type_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY type_id ORDER BY transaction_date ASC NULLS LAST, transaction_id)
            AS INTEGER) AS position,
       transaction_id, transaction_date, character_id,
       CASE transaction_type WHEN 1 THEN 'buy' WHEN 0 THEN 'sell' END AS side,
       quantity, price, CAST(price * quantity AS DECIMAL(38,2)) AS value, client_name
FROM wallet_transactions WHERE type_id IS NOT NULL"""

LEDGER_QUALITY_CHECK_SQL = """
WITH wd AS (SELECT transaction_id FROM wallet_transactions GROUP BY 1 HAVING COUNT(*) > 1),
     md AS (SELECT order_id FROM market_orders GROUP BY 1 HAVING COUNT(*) > 1),
r AS (
  SELECT 'wallet_transactions' AS table_name, transaction_id AS row_id, 'duplicate_key' AS rule
    FROM wallet_transactions WHERE transaction_id IN (SELECT transaction_id FROM wd)
  UNION SELECT 'wallet_transactions', transaction_id, 'null_required' FROM wallet_transactions WHERE character_id IS NULL
  UNION SELECT 'wallet_transactions', transaction_id, 'bad_side' FROM wallet_transactions
    WHERE transaction_type IS NULL OR transaction_type NOT IN (0, 1)
  UNION SELECT 'wallet_transactions', transaction_id, 'null_measure' FROM wallet_transactions
    WHERE quantity IS NULL OR price IS NULL OR type_id IS NULL OR transaction_date IS NULL
  UNION SELECT 'market_orders', order_id, 'duplicate_key' FROM market_orders WHERE order_id IN (SELECT order_id FROM md)
  UNION SELECT 'market_orders', order_id, 'null_required' FROM market_orders WHERE character_id IS NULL
  UNION SELECT 'market_orders', order_id, 'bad_order_type' FROM market_orders
    WHERE order_type IS NULL OR order_type NOT IN ('buy', 'sell')
  UNION SELECT 'market_orders', order_id, 'bad_state' FROM market_orders
    WHERE order_state IS NULL OR order_state NOT BETWEEN 0 AND 5
  UNION SELECT 'market_orders', order_id, 'null_measure' FROM market_orders
    WHERE price IS NULL OR vol_remaining IS NULL OR type_id IS NULL OR issued_date IS NULL)
SELECT * FROM r"""

LOAD_ITEM_CATALOG_SQL = """
WITH l AS (
  SELECT type_id, http_status BETWEEN 200 AND 299 AS ok, TRY_CAST(body AS JSON) AS j FROM item_lookups)
SELECT type_id,
       CASE WHEN ok AND json_type(j) = 'ARRAY' AND json_type(j, '$[0]') = 'OBJECT'
                 AND json_type(j, '$[0].typeName') = 'VARCHAR'
            THEN json_extract_string(j, '$[0].typeName') END AS type_name,
       COALESCE(ok AND json_type(j) = 'ARRAY' AND json_array_length(j) > 0, FALSE) AS found
FROM l"""

CATALOG_MISSES_SQL = f"""
WITH {_NAMES_CTE.replace('names AS', 'cat AS', 1)},
t AS (SELECT type_id, COUNT(*) AS trades FROM wallet_transactions WHERE type_id IS NOT NULL GROUP BY 1),
o AS (SELECT type_id, COUNT(*) AS orders FROM market_orders WHERE type_id IS NOT NULL GROUP BY 1),
items AS (SELECT COALESCE(t.type_id, o.type_id) AS type_id, t.trades, o.orders
          FROM t FULL OUTER JOIN o ON t.type_id = o.type_id)
SELECT i.type_id, i.type_id IN (SELECT type_id FROM item_lookups) AS looked_up,
       CAST(COALESCE(i.trades, 0) AS BIGINT) AS trades, CAST(COALESCE(i.orders, 0) AS BIGINT) AS orders
FROM items i
WHERE i.type_id NOT IN (SELECT type_id FROM cat WHERE type_name IS NOT NULL)"""


def _round_over(num_cents: str, n: str) -> str:
    """Exact integer-cent quotient num_cents / n, half away from zero, as DECIMAL(38,2)."""
    return (f"CAST(CAST(SIGN({num_cents}) * ((2 * ABS({num_cents}) + CAST({n} AS HUGEINT)) // "
            f"(2 * CAST({n} AS HUGEINT))) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))")


ITEM_REPORT_SQL = f"""
WITH items AS (
  SELECT type_id FROM wallet_transactions WHERE type_id IS NOT NULL
  UNION SELECT type_id FROM market_orders WHERE type_id IS NOT NULL),
t AS ({ITEM_TRADE_TOTALS_SQL}),
x AS ({ITEM_ORDER_EXPOSURE_SQL}),
{_NAMES_CTE},
j AS (
  SELECT i.type_id,
         CAST(COALESCE(t.bought_qty, 0) AS BIGINT) AS B, CAST(COALESCE(t.bought_value, 0) AS DECIMAL(38,2)) AS BV,
         CAST(COALESCE(t.sold_qty, 0) AS BIGINT) AS S, CAST(COALESCE(t.sold_value, 0) AS DECIMAL(38,2)) AS SV,
         CAST(COALESCE(x.sell_units, 0) AS BIGINT) AS L, CAST(COALESCE(x.sell_value, 0) AS DECIMAL(38,2)) AS LV,
         COALESCE(x.open_sell_orders, 0) AS N
  FROM items i LEFT JOIN t USING (type_id) LEFT JOIN x USING (type_id)),
c AS (
  SELECT j.*, CAST(SV * 100 AS HUGEINT) AS svc, CAST(BV * 100 AS HUGEINT) AS bvc,
         CAST(LV * 100 AS HUGEINT) AS lvc FROM j)
SELECT c.type_id, n.type_name, B AS bought_qty, BV AS bought_value, S AS sold_qty, SV AS sold_value,
       L AS listed_units, LV AS listed_value,
       CASE WHEN B > 0 THEN {_rdiv('BV', 'B')} END AS avg_buy_price,
       CASE WHEN S > 0 THEN {_rdiv('SV', 'S')} END AS avg_sell_price,
       CASE WHEN L > 0 THEN {_rdiv('LV', 'L')} END AS avg_listed_price,
       CAST(SV - BV AS DECIMAL(38,2)) AS actual_profit,
       CASE WHEN S > 0 THEN {_profit_on_sold('SV', 'BV', 'S', 'B')} END AS profit_on_sold,
       CAST(SV - BV + LV AS DECIMAL(38,2)) AS projected_sell_orders,
       CASE WHEN N > 0 THEN CASE WHEN L > 0 THEN
                 {_round_over('((svc - bvc) * L + CAST(B - S AS HUGEINT) * lvc)', 'L')} END
            WHEN S > 0 THEN {_round_over('((svc - bvc) * S + CAST(B - S AS HUGEINT) * svc)', 'S')}
       END AS projected_all
FROM c LEFT JOIN names n USING (type_id)"""


ITEM_DAILY_PRICES_SQL = f"""
WITH g AS (
  SELECT type_id, CAST(transaction_date AS DATE) AS day, COUNT(*) AS trades,
         CAST(COALESCE(SUM(CASE WHEN transaction_type = 1 THEN quantity END), 0) AS BIGINT) AS bought_qty,
         CAST(COALESCE(SUM(CASE WHEN transaction_type = 1 THEN price * quantity END), 0) AS DECIMAL(38,2)) AS bv,
         CAST(COALESCE(SUM(CASE WHEN transaction_type = 0 THEN quantity END), 0) AS BIGINT) AS sold_qty,
         CAST(COALESCE(SUM(CASE WHEN transaction_type = 0 THEN price * quantity END), 0) AS DECIMAL(38,2)) AS sv,
         MIN(price) AS low_price, MAX(price) AS high_price
  FROM wallet_transactions
  WHERE type_id IS NOT NULL AND transaction_date IS NOT NULL AND quantity IS NOT NULL
    AND price IS NOT NULL AND transaction_type IN (0, 1)
  GROUP BY 1, 2)
SELECT type_id, day, CAST(trades AS BIGINT) AS trades, bought_qty,
       CASE WHEN bought_qty > 0 THEN {_rdiv('bv', 'bought_qty')} END AS avg_buy_price,
       sold_qty,
       CASE WHEN sold_qty > 0 THEN {_rdiv('sv', 'sold_qty')} END AS avg_sell_price,
       low_price, high_price
FROM g"""
