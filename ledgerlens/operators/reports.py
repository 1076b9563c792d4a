"""Period pages built on recent-lot costing: item reports, totals and series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import calendar, money
from ledgerlens.operators.costing import SELL, cost_periods, counted_trades, matched_lots
from ledgerlens.operators.ordering import rank_in_group

REPORT_COLUMNS = ["type_id", "sold_qty", "sold_value", "covered_units", "cost",
                  "avg_sell_price", "avg_cost", "profit", "rank"]


def costed_sales(costing: DataFrame, ties: str = "peers") -> DataFrame:
    """Rows of a costing with units sold and a cost, in the chosen tie rule."""
    if ties == "peers":
        c = costing
    elif ties == "ordered":
        c = (costing.drop("covered_units", "cost", "profit")
             .withColumnRenamed("ordered_covered", "covered_units")
             .withColumnRenamed("ordered_cost", "cost")
             .withColumnRenamed("ordered_profit", "profit"))
    else:
        raise ValueError("ties must be 'peers' or 'ordered'")
    return c.where((F.col("sold_qty") > 0) & F.col("cost").isNotNull())


def sale_rows(costing: DataFrame, ties: str = "peers") -> DataFrame:
    """Costed sales with their averages per unit sold, without rank."""
    return costed_sales(costing, ties).select(
        "period_start", "period_end", "type_id", "sold_qty", "sold_value", "covered_units", "cost",
        money.avg_price(F.col("sold_value"), F.col("sold_qty")).alias("avg_sell_price"),
        money.avg_price(F.col("cost"), F.col("sold_qty")).alias("avg_cost"),
        "profit")


def period_item_rows(costing: DataFrame, ties: str = "peers") -> DataFrame:
    """The period report rows for every period: averages and a rank per period.

    Averages divide by units sold (units beyond the covered ones cost nothing)
    and are rounded half away from zero; the rank orders each period's items by
    profit descending, then type_id, as a distributed rank, so a period with
    very many items never sits in one task.
    """
    rows = sale_rows(costing, ties)
    return rank_in_group(rows, ["period_start", "period_end"], [F.desc("profit"), F.asc("type_id")])


def period_report(ledger: DataFrame, periods: DataFrame, names: DataFrame | None = None,
                  ties: str = "peers", until=None, since=None) -> DataFrame:
    """Period report rows for each period, with item names when ``names`` is given."""
    rows = period_item_rows(cost_periods(ledger, periods, until, since, sold_only=True), ties)
    if names is not None:
        rows = rows.join(names, "type_id", "left")
    return rows


def period_totals(ledger: DataFrame, periods: DataFrame, costing: DataFrame | None = None) -> DataFrame:
    """Header figures of every period, empty periods included with zeros.

    total_bought / total_sold sum counted trades; profit_on_sold sums the profit
    of costed sales only, so sales without a matching lot count in total_sold
    but not in profit.
    """
    c = costing if costing is not None else cost_periods(ledger, periods, sold_only=True)
    keys = ["period_start", "period_end"]
    agg = (c.groupBy(*keys)
           .agg(F.sum("trades").alias("trades"),
                F.sum("bought_value").alias("total_bought"),
                F.sum("sold_value").alias("total_sold"),
                F.sum(F.when((F.col("sold_qty") > 0) & F.col("cost").isNotNull(), F.col("profit")))
                .alias("profit_on_sold")))
    return (periods.join(agg, keys, "left")
            .select(*[c for c in periods.columns],
                    F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"),
                    money.money(F.coalesce("total_bought", F.lit(0))).alias("total_bought"),
                    money.money(F.coalesce("total_sold", F.lit(0))).alias("total_sold"),
                    money.money(F.coalesce("profit_on_sold", F.lit(0))).alias("profit_on_sold")))


def lot_ages(ledger: DataFrame, periods: DataFrame) -> DataFrame:
    """How old the lots matched to each period's sales of an item were when sold.

    Lots are matched to a period's sales as a whole, so the time of sale is the
    mean time of the item's sells, weighted by units.  Ages are days, exact
    until rounded; a lot bought after that time has a negative one.  Only lots
    that give units count; without any, dates and ages are null.
    """
    keys = ["period_start", "period_end", "type_id"]
    time = calendar.seconds_after(F.col("period_start"), F.col("transaction_date")).cast(money.WHOLE)
    used = F.col("counted") > 0
    lots = matched_lots(ledger, periods).groupBy(*keys).agg(
        F.sum("counted").cast("bigint").alias("covered_units"), F.count(F.when(used, F.lit(1))).alias("lots"),
        F.min(F.when(used, F.col("transaction_date"))).alias("oldest_lot"),
        F.max(F.when(used, F.col("transaction_date"))).alias("newest_lot"),
        F.sum(F.when(used, F.col("counted"))).cast(money.WHOLE).alias("used"),
        F.sum(F.when(used, time * F.col("counted"))).cast(money.WHOLE).alias("lot_time"),
        F.min(F.when(used, time)).alias("first_time"))
    sells = (counted_trades(ledger).where(F.col("transaction_type") == SELL)
             .join(F.broadcast(calendar.period_days(periods)), "day").groupBy(*keys)
             .agg(F.sum("quantity").cast("bigint").alias("sold_qty"),
                  F.sum(time * F.col("quantity")).cast(money.WHOLE).alias("sale_time")))
    sold, unit = F.col("sold_qty").cast(money.WHOLE), F.lit(86_400).cast(money.WHOLE)
    oldest = money.cents_over((F.col("sale_time") - F.col("first_time") * sold) * 100, sold * unit)
    mean = money.cents_over((F.col("sale_time") * F.col("used") - F.col("lot_time") * sold) * 100,
                            sold * F.col("used") * unit)
    return sells.where(F.col("sold_qty") > 0).join(lots, keys).select(
        *keys, "sold_qty", "covered_units", "lots", "oldest_lot", "newest_lot",
        F.when(F.col("lots") > 0, oldest).alias("oldest_age_days"), F.when(F.col("lots") > 0, mean).alias("avg_age_days"))


def series_with_totals(totals: DataFrame) -> DataFrame:
    """Add a total row (position 0, null bounds) per grain to a trailing series."""
    figures = ["total_bought", "total_sold", "profit_on_sold"]
    grand = (totals.groupBy("grain")
             .agg(*[money.money(F.sum(c)).alias(c) for c in figures])
             .select("grain", F.lit(0).alias("position"), F.lit(None).cast("date").alias("period_start"),
                     F.lit(None).cast("date").alias("period_end"), *figures))
    return totals.select("grain", "position", "period_start", "period_end", *figures).unionByName(grand)


def ledger_days(ledger: DataFrame) -> DataFrame:
    """Calendar days of counted trades (for spanning period series)."""
    return counted_trades(ledger).select("day")
