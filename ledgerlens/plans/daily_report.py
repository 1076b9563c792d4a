"""A stored daily item report that follows the ledger: each run costs only what new trades can have changed.

A trade changes its own day, and a purchase also the cost of its item's later
sales.  So a run costs the items of new trades again from the first day of such
a trade on, takes the purchases' day sums that loads keep, and ranks the days
whose figures changed.  All other rows are copied.

Each state of the report is a folder named after the last load in it.  Readers
take the newest one that was written to its end.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import calendar
from ledgerlens.operators import costing, reports
from ledgerlens.operators.filters import key_range
from ledgerlens.operators.ordering import rank_in_group
from ledgerlens.plans import loading, period_pages
from ledgerlens.session import list_subfolders, materialize, new_run_folder, path_exists
from ledgerlens.sources import feeds, tables
from ledgerlens.sources.store import TableStore

KEYS = ["day", "type_id"]
COMPARED = ["sold_qty", "sold_value", "covered_units", "cost"]
SHOWN = [*COMPARED, "profit"]


def stored_report(spark: SparkSession, root: str) -> tuple[int, DataFrame] | None:
    """The last load that the newest complete report under ``root`` holds (-1: none yet), and the report."""
    found = sorted(((int(n.split("_")[1]), n) for n in list_subfolders(spark, f"{root}/report")), reverse=True)
    for load, name in found:
        if path_exists(spark, f"{root}/report/{name}/_SUCCESS"):
            return load, spark.read.parquet(f"{root}/report/{name}")
    return None


def _write(spark: SparkSession, root: str, load: int, report: DataFrame) -> DataFrame:
    path = f"{root}/report/upto_{load}_{uuid.uuid4().hex}"
    report.write.parquet(path)
    return spark.read.parquet(path)


def touched_items(store: TableStore, after: int) -> DataFrame:
    """(type_id, day): each item whose trades loads after batch ``after`` changed, and the first day of such a trade.

    A trade that arrived earlier than its stored row replaces it, so the replaced row's item counts, too.
    """
    rows = store.read("ledger_additions", with_batch=True)
    new = rows.where(F.col("batch") > after).select("transaction_id")
    return (rows.join(new, "transaction_id", "left_semi").where(costing.counted_condition())
            .groupBy("type_id").agg(F.to_date(F.min("transaction_date")).alias("day")))


def recosted(ledger: DataFrame, lot_days: DataFrame, items: DataFrame, since: dt.date) -> DataFrame:
    """The report's rows of ``items`` from the day ``since`` on, without rank."""
    trades = materialize(ledger.join(items, "type_id", "left_semi"))
    days = reports.ledger_days(trades).where(F.col("day") >= F.lit(since))
    periods = materialize(calendar.traded_periods(days, "day", "day"))
    rows = costing.cost_periods(trades, periods, since=since, sold_only=True, lot_days=lot_days)
    return reports.sale_rows(rows).withColumnRenamed("period_start", "day").drop("period_end")


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that only one of two reports holds, or whose units, value or cost differ, with the figures of both."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*KEYS, F.lit(True).alias(f"in_{name}"), *[F.col(c).alias(f"{c}_{name}") for c in SHOWN])

    both = side(before, "before").join(side(after, "after"), KEYS, "full")
    differs = reduce(Column.__or__, [~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")) for c in COMPARED])
    change = (F.when(F.col("in_before").isNull(), "added").when(F.col("in_after").isNull(), "removed")
              .when(differs, "changed"))
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *KEYS, "change", *[f"{c}_{name}" for c in SHOWN for name in ("before", "after")])


def update_daily_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load new trade replies, bring the stored daily report up to date, and return every figure that changed.

    ``root`` keeps the loads and the report from run to run; without it, each
    call starts from the report over the given ledger.  A run without new
    replies changes nothing and returns no row.
    """
    root = (root or new_run_folder(spark, "daily-report")).rstrip("/")
    store = TableStore(spark, f"{root}/store")
    base = tables.ledger(spark, data_dir)
    stored = stored_report(spark, root)
    if stored is None:
        stored = -1, _write(spark, root, -1, period_pages.daily_item_report(spark, data_dir))
    held, report = stored
    replies = tables.responses(spark, data_dir).where(F.col("feed") == feeds.TRADE_FEED)
    loading.load_new_replies(replies, tables.traders(spark, data_dir), base, None, store, "daily-report")
    last = store.read("finished_loads", with_batch=True).agg(F.max("batch")).first()[0]

    items = materialize(touched_items(store, held))
    since, _ = key_range(items, "day")
    if since is None:
        nothing = report.where(F.lit(False))
        return changed_figures(nothing, nothing)
    again = F.col("day") >= F.lit(since)
    old = report.where(again).join(items, "type_id", "left_semi")
    new = materialize(recosted(loading.ledger_after(base, store), loading.lot_days_after(base, store), items, since))
    changes = materialize(changed_figures(old, new))
    rows = (report.where(~again).unionByName(report.where(again).join(items, "type_id", "left_anti")).drop("rank")
            .unionByName(new))
    # One row per day: the calendar bounds them.
    days = changes.select("day").distinct()
    ranked = rank_in_group(rows.join(days, "day", "left_semi"), ["day"], [F.desc("profit"), F.asc("type_id")])
    _write(spark, root, last, report.join(days, "day", "left_anti").unionByName(ranked.select(*report.columns)))
    return changes
