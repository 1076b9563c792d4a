"""The load that runs week after week into one lasting store, its log, and the upkeep of that store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import money
from ledgerlens.functions.calendar import week_start
from ledgerlens.plans import loading
from ledgerlens.session import new_run_folder
from ledgerlens.sources import tables
from ledgerlens.sources.store import TableStore


def load_weeks(spark: SparkSession, data_dir: str, store: TableStore) -> None:
    """One run for each Monday-based week with polls, in date order; a week that is loaded already adds nothing."""
    responses = tables.responses(spark, data_dir)
    polled = F.col("observed_at").isNotNull()
    weeks = responses.where(polled).select(week_start(F.to_date("observed_at")).alias("week")).distinct().orderBy("week")
    for row in weeks.collect():  # the calendar bounds them
        monday = F.lit(str(row["week"])).cast("timestamp_ntz")
        of_week = responses.where((F.col("observed_at") >= monday) & (F.col("observed_at") < monday + F.expr("interval 7 days")))
        loading.load_new_replies(of_week, tables.traders(spark, data_dir), tables.ledger(spark, data_dir),
                                 tables.order_book(spark, data_dir), store, str(row["week"]))


def load_log(base_ledger: DataFrame, base_book: DataFrame, store: TableStore) -> DataFrame:
    """What each finished run received, added and left, derived from the stored tables themselves.

    A trade, an order or a log row counts for the first run that stored it.
    """
    def per_run(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("batch").agg(F.count(F.lit(1)).alias(name))

    def firsts(table: str, *key: str) -> DataFrame:
        return store.read(table, with_batch=True).groupBy(*key).agg(F.min("batch").alias("batch"))

    new_orders = firsts("order_history", "order_id").join(base_book, "order_id", "left_anti")
    counts = [per_run(store.read("replies", with_batch=True), "responses"), per_run(store.read("rejects", with_batch=True), "refused"),
              per_run(firsts("ledger_additions", "transaction_id"), "trades_added"), per_run(new_orders, "orders_added"),
              per_run(firsts("order_history", "response_id", "pos"), "changes_logged")]
    names = ["responses", "refused", "trades_added", "orders_added", "changes_logged"]
    runs = store.read("finished_loads", with_batch=True).withColumn("run", F.substring_index("load_id", "/", 1))
    runs = reduce(lambda log, part: log.join(part, "batch", "left"), counts, runs)
    log = runs.groupBy("run").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
    # One row per run.
    upto = Window.orderBy("run")
    return log.select("run", *names, (F.lit(base_ledger.count()) + F.sum("trades_added").over(upto)).alias("ledger_rows"),
                      (F.lit(base_book.count()) + F.sum("orders_added").over(upto)).alias("book_rows"))


def weekly_loads(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load every week into one store and report per week what came in, what was added and what the store then held."""
    store = TableStore(spark, store_root or new_run_folder(spark, "weekly-loads"))
    load_weeks(spark, data_dir, store)
    log = load_log(tables.ledger(spark, data_dir), tables.order_book(spark, data_dir), store)
    return log.withColumn("run", F.col("run").cast("date")).withColumnRenamed("run", "week_start")


def compact_store(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge the batches that weekly loads left and report what readers find in the ledger, the book and the change log."""
    store = TableStore(spark, store_root or new_run_folder(spark, "compact-store"))
    load_weeks(spark, data_dir, store)
    store.merge()
    held = {"ledger": (loading.ledger_after(tables.ledger(spark, data_dir), store), "quantity"),
            "book": (loading.stored_book(tables.order_book(spark, data_dir), store), "vol_remaining"),
            "changes": (loading.history_view(store), "vol_remaining")}
    return reduce(DataFrame.union, [
        rows.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                 money.money(F.coalesce(F.sum(money.line_value(F.col("price"), F.col(units))), F.lit(0))).alias("value"))
        for name, (rows, units) in held.items()])
