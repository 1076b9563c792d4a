"""Publishes the tables behind all pages of the site from one state of the ledger and the order book.

A publication is a folder ``pages/version=<n>`` with one table per page.  It
counts once its report stands in ``published/version=<n>``, which is written
last.  Readers take the newest version with a complete report, so they never
see pages of two states, and a publication that stops halfway leaves the
earlier one in place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import money
from ledgerlens.operators import listings, positions
from ledgerlens.plans import feed_jobs, loading, period_pages
from ledgerlens.session import list_subfolders, new_run_folder, path_exists
from ledgerlens.sources import catalog, tables

# The profit column of each page table that has one.
PROFIT = {"home_series": "profit_on_sold", "items": "profit_on_sold", "item_details": "profit_on_sold", "days": "profit"}


def page_tables(spark: SparkSession, ledger: DataFrame, book: DataFrame, names: DataFrame, as_of,
                lot_days: DataFrame | None = None) -> dict[str, DataFrame]:
    """The table behind each page: home page, item list, item pages and day reports.

    ``lot_days`` are stored day sums of the ledger's purchases, if there are any.
    """
    return {
        "home_series": period_pages.dashboard_from_ledger(spark, ledger, as_of, lot_days),
        "home_orders": positions.open_order_totals(book),
        "items": positions.item_summary(ledger, book, names),
        "item_details": positions.item_report(ledger, book, names),
        "item_orders": listings.item_order_listing(book),
        "item_trades": listings.item_trade_listing(ledger),
        "days": period_pages.item_report_by(ledger, "day", "day", lot_days),
    }


def published_version(spark: SparkSession, root: str) -> int | None:
    """The newest version under ``root`` that was published to its end."""
    versions = sorted((int(n.split("=")[1]) for n in list_subfolders(spark, f"{root}/published")), reverse=True)
    return next((v for v in versions if path_exists(spark, f"{root}/published/version={v}/_SUCCESS")), None)


def read_page(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The published table ``name``; all pages read between two publications belong together."""
    return spark.read.parquet(f"{root}/pages/version={published_version(spark, root)}/{name}")


def publish(spark: SparkSession, pages: dict[str, DataFrame], root: str) -> DataFrame:
    """Write ``pages`` as the next version and make it valid; returns each table's rows and profit."""
    version = 1 + max((int(n.split("=")[1]) for n in list_subfolders(spark, f"{root}/pages")), default=-1)
    lines = []
    for name, page in pages.items():
        path = f"{root}/pages/version={version}/{name}"
        page.write.parquet(path)
        profit = F.coalesce(F.sum(PROFIT[name]), F.lit(0)) if name in PROFIT else F.lit(None)
        lines.append(spark.read.schema(page.schema).parquet(path).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), money.money(profit).alias("profit")))
    report = f"{root}/published/version={version}"
    reduce(DataFrame.union, lines).coalesce(1).write.parquet(report)
    return spark.read.parquet(report)


def publish_pages(spark: SparkSession, data_dir: str, as_of=feed_jobs.REFRESH_AS_OF, root: str | None = None) -> DataFrame:
    """Load both feeds, then publish every page from the ledger and book as they stand after the load.

    ``root`` keeps the loads and all publications; without it, each call starts anew.
    """
    root = (root or new_run_folder(spark, "site")).rstrip("/")
    store, _ = feed_jobs.run_full_load(spark, data_dir, store_root=f"{root}/store")
    ledger = loading.ledger_after(tables.ledger(spark, data_dir), store)
    book = loading.stored_book(tables.order_book(spark, data_dir), store)
    names = catalog.item_names(tables.item_lookups(spark, data_dir))
    lot_days = loading.lot_days_after(tables.ledger(spark, data_dir), store)
    return publish(spark, page_tables(spark, ledger, book, names, as_of, lot_days), root)
