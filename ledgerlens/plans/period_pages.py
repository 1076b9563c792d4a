"""Period pages: recent-lot costing reports over the stored ledger.

Each job takes ``(spark, data_dir)`` plus its period parameters and returns a
DataFrame.  The ``*_SQL`` constants state what a single-period job returns in
plain SQL over the same tables (the direct window formulation of the costing),
and the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import calendar, money
from ledgerlens.operators import costing, listings, reports, stock
from ledgerlens.operators.filters import transactions_in_range
from ledgerlens.operators.ordering import rank_in_group
from ledgerlens.session import materialize
from ledgerlens.sources import catalog, tables

REPORT_START = "2032-04-01"
REPORT_END = "2032-05-01"
DASHBOARD_AS_OF = "2032-05-15"


def _costing(spark, data_dir, start, end):
    periods = calendar.single_period(spark, start, end)
    return costing.cost_periods(tables.ledger(spark, data_dir), periods, until=end, since=start)


def period_item_costing(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Flows, covered units, cost and profit of every item traded in ``[start, end)``."""
    return _costing(spark, data_dir, start, end).select(
        "type_id", "bought_qty", "bought_value", "sold_qty", "sold_value", "covered_units", "cost", "profit")


def _period_report(spark, data_dir, start, end, ties):
    ledger = tables.ledger(spark, data_dir)
    names = catalog.item_names(tables.item_lookups(spark, data_dir))
    rows = reports.period_report(ledger, calendar.single_period(spark, start, end), names, ties, until=end,
                                 since=start)
    return rows.select("type_id", "type_name", "sold_qty", "sold_value", "covered_units", "cost",
                       "avg_sell_price", "avg_cost", "profit", "rank")


def period_report(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """The period page: costed sold items with averages and profit, ranked."""
    return _period_report(spark, data_dir, start, end, "peers")


def period_report_ordered(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """The period page with tied lots taken one after another (date, then id, descending)."""
    return _period_report(spark, data_dir, start, end, "ordered")


def period_report_by_trader(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """The period page of each account on its own: its sales costed against its own purchases, ranked by profit.

    An account's item is costed like an item of its own, under a key made of both ids.
    """
    ledger = tables.ledger(spark, data_dir)
    own_item = F.when(F.col("type_id").isNotNull(), F.struct("character_id", "type_id"))
    costed = costing.cost_periods(ledger.withColumn("type_id", own_item), calendar.single_period(spark, start, end),
                                  until=end, since=start, sold_only=True)
    rows = reports.sale_rows(costed).withColumnRenamed("type_id", "key").select("*", "key.*").drop("key")
    ranked = rank_in_group(rows, ["character_id"], [F.desc("profit"), F.asc("type_id")])
    return ranked.join(catalog.item_names(tables.item_lookups(spark, data_dir)), "type_id", "left").select(
        "character_id", "type_id", "type_name", "sold_qty", "sold_value", "covered_units", "cost",
        "avg_sell_price", "avg_cost", "profit", "rank")


def period_trade_listing(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Every trade dated in the period, in time order."""
    trades = transactions_in_range(tables.ledger(spark, data_dir), start, end)
    return listings.period_trade_listing(trades, catalog.item_names(tables.item_lookups(spark, data_dir)))


def lot_allocation(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Which purchase lots cover a period's sales, and how many units each gives."""
    periods = calendar.single_period(spark, start, end)
    return costing.matched_lots(tables.ledger(spark, data_dir), periods, until=end, since=start).select(
        "transaction_id", "type_id", "transaction_date", "quantity", "price", "ahead", "counted")


def running_buy_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buy, the units of its item bought at that second or later."""
    return costing.running_buy_quantity(tables.ledger(spark, data_dir))


def tie_sensitive_items(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Items whose period cost changes between the peers and ordered tie rules."""
    c = _costing(spark, data_dir, start, end)
    differs = ((~F.col("covered_units").eqNullSafe(F.col("ordered_covered")))
               | (~F.col("cost").eqNullSafe(F.col("ordered_cost"))))
    return c.where(differs).select(
        "type_id", "sold_qty", F.col("covered_units").alias("peers_covered"),
        F.col("cost").alias("peers_cost"), "ordered_covered", "ordered_cost")


def oversold_items(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Items that sold more units in the period than their matched lots cover."""
    c = _costing(spark, data_dir, start, end)
    cov = F.coalesce(F.col("covered_units"), F.lit(0))
    return (c.where((F.col("sold_qty") > 0) & (F.col("covered_units").isNull()
                                              | (F.col("covered_units") < F.col("sold_qty"))))
            .select("type_id", "sold_qty", "covered_units",
                    (F.col("sold_qty") - cov).cast("bigint").alias("uncovered_units"),
                    F.col("cost").isNotNull().alias("has_cost"),
                    F.col("lots_before_end").cast("bigint").alias("lots_before_end")))


def _grain_costing(ledger, grain, lot_days=None):
    # Other periods have no sales to cost, however far apart the trades lie.
    return costing.cost_periods(ledger, materialize(calendar.traded_periods(reports.ledger_days(ledger), "day", grain)),
                                sold_only=True, lot_days=lot_days)


def item_report_by(ledger: DataFrame, grain: str, key_name: str, lot_days: DataFrame | None = None) -> DataFrame:
    """The period report for every 'day', 'week' or 'month' of ``ledger``, each costed alone."""
    rows = reports.period_item_rows(_grain_costing(ledger, grain, lot_days))
    return rows.select(F.col("period_start").alias(key_name), *reports.REPORT_COLUMNS)


def daily_item_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period report for every trading day at once, each day costed alone."""
    return item_report_by(tables.ledger(spark, data_dir), "day", "day")


def weekly_item_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period report for every Monday-based week at once."""
    return item_report_by(tables.ledger(spark, data_dir), "week", "week_start")


def monthly_item_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period report for every calendar month at once."""
    return item_report_by(tables.ledger(spark, data_dir), "month", "month_start")


def lot_age_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and sold item, how old its matched purchase lots were when sold."""
    ledger = tables.ledger(spark, data_dir)
    ages = reports.lot_ages(ledger, calendar.spanning_periods(reports.ledger_days(ledger), "month"))
    return ages.drop("period_end").withColumnRenamed("period_start", "month_start")


def monthly_stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and item, what was bought, sold and left in stock; monthly profits add up, as each unit is costed once."""
    return stock.monthly_stock(tables.ledger(spark, data_dir))


def top_items_by_week(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` most profitable costed items of every week, with names."""
    weeks = _grain_costing(tables.ledger(spark, data_dir), "week")
    best = Window.partitionBy("period_start").orderBy(F.desc("profit"), "type_id")
    # Spark keeps the first rows of each week before the exchange.
    weekly = (reports.sale_rows(weeks).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
              .withColumnRenamed("period_start", "week_start"))
    names = catalog.item_names(tables.item_lookups(spark, data_dir))
    return weekly.join(names, "type_id", "left").select("week_start", "rank", "type_id", "type_name", "profit")


def period_totals(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """The period page header: trades, value bought and sold, profit on costed sales."""
    periods = calendar.single_period(spark, start, end)
    ledger = tables.ledger(spark, data_dir)
    costed = costing.cost_periods(ledger, periods, until=end, since=start, sold_only=True)
    return reports.period_totals(ledger, periods, costed).select(
        "period_start", "period_end", "trades", "total_bought", "total_sold", "profit_on_sold")


def dashboard_from_ledger(spark: SparkSession, ledger: DataFrame, as_of, lot_days: DataFrame | None = None) -> DataFrame:
    """Home-page series over ``ledger``: seven days and five Monday weeks ending at
    ``as_of``, each costed on its own, plus a total row per grain."""
    series = calendar.trailing_series(spark, as_of)
    periods = series.select("period_start", "period_end").distinct()
    first, last = series.agg(F.min("period_start"), F.max("period_end")).first()
    costed = costing.cost_periods(ledger, periods, until=last, since=first, sold_only=True, lot_days=lot_days)
    totals = reports.period_totals(ledger, periods, costed)
    per = series.join(totals, ["period_start", "period_end"], "left")
    return reports.series_with_totals(per)


def dashboard_series(spark: SparkSession, data_dir: str, as_of=DASHBOARD_AS_OF) -> DataFrame:
    """The home page day and week series with their total rows."""
    return dashboard_from_ledger(spark, tables.ledger(spark, data_dir), as_of)


def _profit_history(spark, data_dir, grain, key_name):
    ledger = tables.ledger(spark, data_dir)
    periods = calendar.spanning_periods(reports.ledger_days(ledger), grain)
    t = reports.period_totals(ledger, periods)
    return t.select(F.col("period_start").alias(key_name), "trades", "total_bought", "total_sold",
                    "profit_on_sold")


def daily_profit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period totals for every day from the first to the last trading day."""
    return _profit_history(spark, data_dir, "day", "day")


def weekly_profit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period totals for every Monday week of the ledger, empty weeks included."""
    return _profit_history(spark, data_dir, "week", "week_start")


def monthly_profit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period totals for every calendar month of the ledger."""
    return _profit_history(spark, data_dir, "month", "month_start")


def trader_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trader and day: trades, units and value bought and sold, with the trader's name."""
    ledger = tables.ledger(spark, data_dir).where(costing.counted_condition())
    buy = F.col("transaction_type") == costing.BUY
    sell = F.col("transaction_type") == costing.SELL
    value = F.col("price") * F.col("quantity")
    flows = (ledger.groupBy("character_id", F.to_date("transaction_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("trades"),
                  F.coalesce(F.sum(F.when(buy, F.col("quantity"))), F.lit(0)).cast("bigint").alias("bought_qty"),
                  money.money(F.coalesce(F.sum(F.when(buy, value)), F.lit(0))).alias("bought_value"),
                  F.coalesce(F.sum(F.when(sell, F.col("quantity"))), F.lit(0)).cast("bigint").alias("sold_qty"),
                  money.money(F.coalesce(F.sum(F.when(sell, value)), F.lit(0))).alias("sold_value")))
    # One name per account: traders is keyed by character_id.
    names = tables.traders(spark, data_dir).select("character_id", "character_name")
    return flows.join(names, "character_id", "left").select(
        "character_id", "day", "character_name", "trades", "bought_qty", "bought_value", "sold_qty",
        "sold_value")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the single-period jobs: the direct formulation,
# a window over each item's lots, which the Spark jobs must agree with.
# ---------------------------------------------------------------------------

_COUNTED = """counted AS (
  SELECT * FROM wallet_transactions
  WHERE type_id IS NOT NULL AND transaction_date IS NOT NULL AND quantity IS NOT NULL
    AND price IS NOT NULL AND transaction_type IN (0, 1))"""

_FLOWS = """flows AS (
  SELECT type_id,
         CAST(COALESCE(SUM(CASE WHEN transaction_type = 1 THEN quantity END), 0) AS BIGINT) AS bought_qty,
         CAST(COALESCE(SUM(CASE WHEN transaction_type = 1 THEN price * quantity END), 0) AS DECIMAL(38,2)) AS bought_value,
         CAST(COALESCE(SUM(CASE WHEN transaction_type = 0 THEN quantity END), 0) AS BIGINT) AS sold_qty,
         CAST(COALESCE(SUM(CASE WHEN transaction_type = 0 THEN price * quantity END), 0) AS DECIMAL(38,2)) AS sold_value,
         COUNT(*) AS trades
  FROM counted
  WHERE transaction_date >= TIMESTAMP '{start}' AND transaction_date < TIMESTAMP '{end}'
  GROUP BY type_id)"""


def _lots(order: str) -> str:
    return f"""lots AS (
  SELECT c.transaction_id, c.type_id, c.transaction_date, c.quantity, c.price,
         SUM(c.quantity) OVER (PARTITION BY c.type_id ORDER BY {order}) - c.quantity AS ahead
  FROM counted c
  WHERE c.transaction_type = 1 AND c.transaction_date < TIMESTAMP '{{end}}'
    AND c.type_id IN (SELECT type_id FROM flows)),
alloc AS (
  SELECT l.*, LEAST(l.quantity, f.sold_qty - l.ahead) AS counted
  FROM lots l JOIN flows f USING (type_id)
  WHERE l.ahead <= f.sold_qty),
cost AS (
  SELECT type_id, CAST(SUM(counted) AS BIGINT) AS covered_units,
         CAST(SUM(price * counted) AS DECIMAL(38,2)) AS cost
  FROM alloc GROUP BY type_id)"""


_PEERS_ORDER = ("c.transaction_date DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")
_ORDERED_ORDER = ("c.transaction_date DESC, c.transaction_id DESC "
                  "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")


def _round_div(value: str, units: str) -> str:
    """Exact value/units rounded half away from zero to cents, in integer cents."""
    c = f"CAST(({value}) * 100 AS HUGEINT)"
    n = f"CAST(({units}) AS HUGEINT)"
    return (f"CAST(CAST(SIGN({c}) * ((2 * ABS({c}) + {n}) // (2 * {n})) AS DECIMAL(38,0)) / 100 "
            f"AS DECIMAL(38,2))")


def _costing_sql(order: str, start=REPORT_START, end=REPORT_END) -> str:
    return ("WITH " + _COUNTED + ",\n" + _FLOWS + ",\n" + _lots(order)).format(start=start, end=end)


def period_item_costing_sql(start=REPORT_START, end=REPORT_END) -> str:
    """Reference SQL of the item costing for ``[start, end)``."""
    return _costing_sql(_PEERS_ORDER, start, end) + """
SELECT f.type_id, f.bought_qty, f.bought_value, f.sold_qty, f.sold_value, c.covered_units, c.cost,
       CAST(CASE WHEN f.sold_qty > 0 AND c.cost IS NOT NULL THEN f.sold_value - c.cost END AS DECIMAL(38,2)) AS profit
FROM flows f LEFT JOIN cost c USING (type_id)"""


PERIOD_ITEM_COSTING_SQL = period_item_costing_sql()


def period_report_sql(order: str = None, start=REPORT_START, end=REPORT_END) -> str:
    """Reference SQL of the period report for ``[start, end)``."""
    return _report_sql(order or _PEERS_ORDER, start, end)


def _report_sql(order: str, start=REPORT_START, end=REPORT_END) -> str:
    return _costing_sql(order, start, end) + """,
names AS (
  SELECT type_id,
         CASE WHEN ok AND json_type(j) = 'ARRAY' AND json_type(j, '$[0]') = 'OBJECT'
                   AND json_type(j, '$[0].typeName') = 'VARCHAR'
              THEN json_extract_string(j, '$[0].typeName') END AS type_name
  FROM (SELECT type_id, http_status BETWEEN 200 AND 299 AS ok, TRY_CAST(body AS JSON) AS j
        FROM item_lookups))
SELECT f.type_id, n.type_name, f.sold_qty, f.sold_value, c.covered_units, c.cost,
       """ + _round_div("f.sold_value", "f.sold_qty") + """ AS avg_sell_price,
       """ + _round_div("c.cost", "f.sold_qty") + """ AS avg_cost,
       CAST(f.sold_value - c.cost AS DECIMAL(38,2)) AS profit,
       CAST(ROW_NUMBER() OVER (ORDER BY f.sold_value - c.cost DESC, f.type_id) AS INTEGER) AS rank
FROM flows f JOIN cost c USING (type_id) LEFT JOIN names n USING (type_id)
WHERE f.sold_qty > 0"""


PERIOD_REPORT_SQL = _report_sql(_PEERS_ORDER)
PERIOD_REPORT_ORDERED_SQL = _report_sql(_ORDERED_ORDER)

LOT_ALLOCATION_SQL = _costing_sql(_PEERS_ORDER) + """
SELECT transaction_id, type_id, transaction_date, quantity, price, CAST(ahead AS BIGINT) AS ahead,
       CAST(counted AS BIGINT) AS counted
FROM alloc"""

RUNNING_BUY_QUANTITY_SQL = """
SELECT transaction_id, type_id, transaction_date, quantity,
       CAST(SUM(quantity) OVER w AS BIGINT) AS running,
       CAST(SUM(quantity) OVER w - quantity AS BIGINT) AS ahead
FROM wallet_transactions
WHERE transaction_type = 1 AND type_id IS NOT NULL AND transaction_date IS NOT NULL AND quantity IS NOT NULL
WINDOW w AS (PARTITION BY type_id ORDER BY transaction_date DESC
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

OVERSOLD_ITEMS_SQL = _costing_sql(_PEERS_ORDER) + """,
before_end AS (
  SELECT type_id, CAST(SUM(quantity) AS BIGINT) AS lots_before_end FROM counted
  WHERE transaction_type = 1 AND transaction_date < TIMESTAMP '""" + REPORT_END + """' GROUP BY type_id)
SELECT f.type_id, f.sold_qty, c.covered_units,
       CAST(f.sold_qty - COALESCE(c.covered_units, 0) AS BIGINT) AS uncovered_units,
       c.cost IS NOT NULL AS has_cost, CAST(COALESCE(b.lots_before_end, 0) AS BIGINT) AS lots_before_end
FROM flows f LEFT JOIN cost c USING (type_id) LEFT JOIN before_end b USING (type_id)
WHERE f.sold_qty > 0 AND (c.covered_units IS NULL OR c.covered_units < f.sold_qty)"""

PERIOD_TOTALS_SQL = _costing_sql(_PEERS_ORDER) + """
SELECT DATE '""" + REPORT_START + """' AS period_start, DATE '""" + REPORT_END + """' AS period_end,
       CAST(COALESCE(SUM(f.trades), 0) AS BIGINT) AS trades,
       CAST(COALESCE(SUM(f.bought_value), 0) AS DECIMAL(38,2)) AS total_bought,
       CAST(COALESCE(SUM(f.sold_value), 0) AS DECIMAL(38,2)) AS total_sold,
       CAST(COALESCE(SUM(CASE WHEN f.sold_qty > 0 THEN f.sold_value - c.cost END), 0) AS DECIMAL(38,2)) AS profit_on_sold
FROM flows f LEFT JOIN cost c USING (type_id)"""

TRADER_DAILY_FLOWS_SQL = """
SELECT w.character_id, CAST(w.transaction_date AS DATE) AS day, t.character_name,
       CAST(COUNT(*) AS BIGINT) AS trades,
       CAST(COALESCE(SUM(CASE WHEN transaction_type = 1 THEN quantity END), 0) AS BIGINT) AS bought_qty,
       CAST(COALESCE(SUM(CASE WHEN transaction_type = 1 THEN price * quantity END), 0) AS DECIMAL(38,2)) AS bought_value,
       CAST(COALESCE(SUM(CASE WHEN transaction_type = 0 THEN quantity END), 0) AS BIGINT) AS sold_qty,
       CAST(COALESCE(SUM(CASE WHEN transaction_type = 0 THEN price * quantity END), 0) AS DECIMAL(38,2)) AS sold_value
FROM wallet_transactions w LEFT JOIN traders t USING (character_id)
WHERE w.type_id IS NOT NULL AND w.transaction_date IS NOT NULL AND w.quantity IS NOT NULL
  AND w.price IS NOT NULL AND w.transaction_type IN (0, 1)
GROUP BY ALL"""



# ---------------------------------------------------------------------------
# Reference SQL for the multi-period jobs: every (period, item) costed by the
# direct window over all of the item's lots before the period end.
# ---------------------------------------------------------------------------

def _multi_period_sql(periods: str, order: str = _PEERS_ORDER) -> str:
    """CTEs ``periods(ps, pe)``, ``flows`` and ``cost`` for the given periods."""
    return f"""WITH {_COUNTED},
periods AS ({periods}),
flows AS (
  SELECT p.ps, p.pe, c.type_id,
         CAST(COALESCE(SUM(CASE WHEN transaction_type = 1 THEN quantity END), 0) AS BIGINT) AS bought_qty,
         CAST(COALESCE(SUM(CASE WHEN transaction_type = 1 THEN price * quantity END), 0) AS DECIMAL(38,2)) AS bought_value,
         CAST(COALESCE(SUM(CASE WHEN transaction_type = 0 THEN quantity END), 0) AS BIGINT) AS sold_qty,
         CAST(COALESCE(SUM(CASE WHEN transaction_type = 0 THEN price * quantity END), 0) AS DECIMAL(38,2)) AS sold_value,
         COUNT(*) AS trades
  FROM counted c JOIN periods p
    ON c.transaction_date >= CAST(p.ps AS TIMESTAMP) AND c.transaction_date < CAST(p.pe AS TIMESTAMP)
  GROUP BY p.ps, p.pe, c.type_id),
lots AS (
  SELECT f.ps, f.pe, f.type_id, f.sold_qty, c.quantity, c.price,
         SUM(c.quantity) OVER (PARTITION BY f.ps, f.pe, f.type_id ORDER BY {order}) - c.quantity AS ahead
  FROM flows f JOIN counted c
    ON c.type_id = f.type_id AND c.transaction_type = 1 AND c.transaction_date < CAST(f.pe AS TIMESTAMP)),
cost AS (
  SELECT ps, pe, type_id, CAST(SUM(LEAST(quantity, sold_qty - ahead)) AS BIGINT) AS covered_units,
         CAST(SUM(price * LEAST(quantity, sold_qty - ahead)) AS DECIMAL(38,2)) AS cost
  FROM lots WHERE ahead <= sold_qty GROUP BY ps, pe, type_id),
costed AS (
  SELECT f.*, c.covered_units, c.cost,
         CAST(CASE WHEN f.sold_qty > 0 AND c.cost IS NOT NULL THEN f.sold_value - c.cost END AS DECIMAL(38,2)) AS profit
  FROM flows f LEFT JOIN cost c USING (ps, pe, type_id))"""


def _item_rows_sql(periods: str, key: str) -> str:
    return _multi_period_sql(periods) + f"""
SELECT CAST(ps AS DATE) AS {key}, type_id, sold_qty, sold_value, covered_units, cost,
       {_round_div('sold_value', 'sold_qty')} AS avg_sell_price,
       {_round_div('cost', 'sold_qty')} AS avg_cost, profit,
       CAST(ROW_NUMBER() OVER (PARTITION BY ps ORDER BY profit DESC, type_id) AS INTEGER) AS rank
FROM costed WHERE sold_qty > 0 AND cost IS NOT NULL"""


_DAYS = "SELECT DISTINCT CAST(transaction_date AS DATE) AS ps, CAST(transaction_date AS DATE) + 1 AS pe FROM counted"
_WEEKS = ("SELECT DISTINCT CAST(date_trunc('week', transaction_date) AS DATE) AS ps, "
          "CAST(date_trunc('week', transaction_date) AS DATE) + 7 AS pe FROM counted")
_MONTHS = ("SELECT DISTINCT CAST(date_trunc('month', transaction_date) AS DATE) AS ps, "
           "CAST(date_trunc('month', transaction_date) + INTERVAL 1 MONTH AS DATE) AS pe FROM counted")

DAILY_ITEM_REPORT_SQL = _item_rows_sql(_DAYS, "day")
WEEKLY_ITEM_REPORT_SQL = _item_rows_sql(_WEEKS, "week_start")
MONTHLY_ITEM_REPORT_SQL = _item_rows_sql(_MONTHS, "month_start")

TOP_ITEMS_BY_WEEK_SQL = "WITH weekly AS (" + WEEKLY_ITEM_REPORT_SQL + """),
names AS (
  SELECT type_id,
         CASE WHEN ok AND json_type(j) = 'ARRAY' AND json_type(j, '$[0]') = 'OBJECT'
                   AND json_type(j, '$[0].typeName') = 'VARCHAR'
              THEN json_extract_string(j, '$[0].typeName') END AS type_name
  FROM (SELECT type_id, http_status BETWEEN 200 AND 299 AS ok, TRY_CAST(body AS JSON) AS j
        FROM item_lookups))
SELECT w.week_start, w.rank, w.type_id, n.type_name, w.profit
FROM weekly w LEFT JOIN names n USING (type_id) WHERE w.rank <= 5"""


def _history_sql(step: str, trunc: str, key: str) -> str:
    periods = (f"SELECT CAST(s AS DATE) AS ps, CAST(s + {step} AS DATE) AS pe FROM ("
               f"SELECT UNNEST(generate_series(MIN(CAST(date_trunc('{trunc}', transaction_date) AS DATE)), "
               f"MAX(CAST(date_trunc('{trunc}', transaction_date) AS DATE)), {step})) AS s FROM counted)")
    return _multi_period_sql(periods) + f"""
SELECT CAST(p.ps AS DATE) AS {key}, CAST(COALESCE(SUM(c.trades), 0) AS BIGINT) AS trades,
       CAST(COALESCE(SUM(c.bought_value), 0) AS DECIMAL(38,2)) AS total_bought,
       CAST(COALESCE(SUM(c.sold_value), 0) AS DECIMAL(38,2)) AS total_sold,
       CAST(COALESCE(SUM(c.profit), 0) AS DECIMAL(38,2)) AS profit_on_sold
FROM periods p LEFT JOIN costed c ON c.ps = p.ps AND c.pe = p.pe
GROUP BY p.ps"""


DAILY_PROFIT_HISTORY_SQL = _history_sql("INTERVAL 1 DAY", "day", "day")
WEEKLY_PROFIT_HISTORY_SQL = _history_sql("INTERVAL 7 DAY", "week", "week_start")
MONTHLY_PROFIT_HISTORY_SQL = _history_sql("INTERVAL 1 MONTH", "month", "month_start")


def _dashboard_sql(as_of: str = DASHBOARD_AS_OF) -> str:
    periods = f"""
  SELECT 'day' AS grain, CAST(i + 1 AS INTEGER) AS position,
         CAST(DATE '{as_of}' - INTERVAL (6 - i) DAY AS DATE) AS ps,
         CAST(DATE '{as_of}' - INTERVAL (5 - i) DAY AS DATE) AS pe
  FROM range(7) t(i)
  UNION ALL
  SELECT 'week', CAST(i + 1 AS INTEGER),
         CAST(CAST(date_trunc('week', DATE '{as_of}') AS DATE) - INTERVAL (7 * (4 - i)) DAY AS DATE),
         CAST(CAST(date_trunc('week', DATE '{as_of}') AS DATE) - INTERVAL (7 * (4 - i)) DAY + INTERVAL 7 DAY AS DATE)
  FROM range(5) t(i)"""
    return _multi_period_sql(periods) + """,
per AS (
  SELECT p.grain, p.position, p.ps AS period_start, p.pe AS period_end,
         CAST(COALESCE(SUM(c.bought_value), 0) AS DECIMAL(38,2)) AS total_bought,
         CAST(COALESCE(SUM(c.sold_value), 0) AS DECIMAL(38,2)) AS total_sold,
         CAST(COALESCE(SUM(c.profit), 0) AS DECIMAL(38,2)) AS profit_on_sold
  FROM periods p LEFT JOIN costed c ON c.ps = p.ps AND c.pe = p.pe
  GROUP BY p.grain, p.position, p.ps, p.pe)
SELECT * FROM per
UNION ALL
SELECT grain, 0, NULL, NULL, CAST(SUM(total_bought) AS DECIMAL(38,2)), CAST(SUM(total_sold) AS DECIMAL(38,2)),
       CAST(SUM(profit_on_sold) AS DECIMAL(38,2))
FROM per GROUP BY grain"""


DASHBOARD_SERIES_SQL = _dashboard_sql()


def dashboard_series_sql(as_of) -> str:
    """Reference SQL of the home-page series for ``as_of``."""
    return _dashboard_sql(str(as_of))

TIE_SENSITIVE_ITEMS_SQL = ("WITH peers AS (" + PERIOD_ITEM_COSTING_SQL + "), ordered AS ("
                           + _costing_sql(_ORDERED_ORDER) + """
SELECT f.type_id, c.covered_units, c.cost FROM flows f LEFT JOIN cost c USING (type_id))
SELECT p.type_id, p.sold_qty, p.covered_units AS peers_covered, p.cost AS peers_cost,
       o.covered_units AS ordered_covered, o.cost AS ordered_cost
FROM peers p JOIN ordered o USING (type_id)
WHERE p.covered_units IS DISTINCT FROM o.covered_units OR p.cost IS DISTINCT FROM o.cost""")
