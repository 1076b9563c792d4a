"""The stored daily report after loads: what changed, against plain SQL over the ledgers before and after."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerlens.operators import costing
from ledgerlens.plans import daily_report, loading
from ledgerlens.plans.period_pages import DAILY_ITEM_REPORT_SQL
from ledgerlens.sources import tables
from ledgerlens.sources.store import TableStore
from pyspark.sql import functions as F

from oracle import TABLES, assert_same, duck, rows_of_spark
from test_refreshed_pages import loaded


def report(con):
    """{(day, item): (units, value, covered units, cost, profit)}"""
    rows = con.execute(f"SELECT day, type_id, sold_qty, sold_value, covered_units, cost, profit FROM ({DAILY_ITEM_REPORT_SQL})")
    return {r[:2]: r[2:] for r in rows.fetchall()}


def changes(before, after):
    """Rows as the job returns them; figures are given in pairs."""
    out = set()
    for key in before.keys() | after.keys():
        old, new = before.get(key), after.get(key)
        if old != new:
            kind = "added" if old is None else "removed" if new is None else "changed"
            out.add((*key, kind, *[v for pair in zip(old or [None] * 5, new or [None] * 5) for v in pair]))
    return out


@pytest.fixture(scope="module")
def half(loaded, tmp_path_factory):
    """The same tables with every second reply landed so far."""
    folder = tmp_path_factory.mktemp("half")
    for name in TABLES:
        table = pq.read_table(os.path.join(loaded[0], f"{name}.parquet"))
        if name == "feed_responses":
            table = table.filter(pc.equal(pc.bit_wise_and(table["response_id"], 1), 0))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_report_follows_two_loads(spark, loaded, half, run_dir):
    folder, con = loaded
    given = report(duck(folder))
    first = {tuple(r) for r in daily_report.update_daily_report(spark, half, run_dir).collect()}
    between = {tuple(r)[:2]: tuple(r)[2:] for r in daily_report.stored_report(spark, run_dir)[1].select(
        *daily_report.KEYS, *daily_report.SHOWN).collect()}
    assert first == changes(given, between)
    second = {tuple(r) for r in daily_report.update_daily_report(spark, folder, run_dir).collect()}
    assert second == changes(between, report(con)) and first | second
    assert_same(daily_report.stored_report(spark, run_dir)[1], con, DAILY_ITEM_REPORT_SQL)

    store, base = TableStore(spark, f"{run_dir}/store"), tables.ledger(spark, folder)
    lots = costing.counted_trades(loading.ledger_after(base, store)).where(F.col("transaction_type") == costing.BUY)
    sums = costing.day_sums(lots)
    assert rows_of_spark(loading.lot_days_after(base, store).select(*sums.columns)) == rows_of_spark(sums)

    assert daily_report.update_daily_report(spark, folder, run_dir).isEmpty()
    assert_same(daily_report.stored_report(spark, run_dir)[1], con, DAILY_ITEM_REPORT_SQL)


def test_loads_read_stored_ids_by_partition(spark, run_dir):
    store = TableStore(spark, run_dir)
    ledger = spark.range(-5_000, 500_000, 3).withColumnRenamed("id", "transaction_id")
    rows = spark.createDataFrame([(-4_999,), (1,), (490_000,), (490_001,), (9_000_000_000,), (None,)], "transaction_id long")
    ids = loading.stored_ids(ledger, rows, store, ids_a_block=1_000)
    plan = ids._jdf.queryExecution().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    assert ids.count() < 5_000
    found = {r[0] for r in rows.join(ids, "transaction_id", "left_semi").collect()}
    assert found == {r[0] for r in rows.join(ledger, "transaction_id", "left_semi").collect()} != set()
    assert loading.stored_ids(ledger, rows.where("transaction_id > 1000000"), store).isEmpty()
    assert loading.stored_ids(ledger.limit(0), rows, TableStore(spark, f"{run_dir}/empty")).isEmpty()


def test_new_trades_are_compared_with_ids_near_theirs(spark):
    ledger = spark.range(-50_000, 5_000_000, 50).withColumnRenamed("id", "transaction_id")
    rows = spark.createDataFrame([(-49_950,), (100,), (101,), (4_000_000,), (9_000_000_000,), (None,)], "transaction_id long")
    known = {r[0] for r in rows.join(ledger, "transaction_id", "left_semi").collect()}
    assert known == {-49_950, 100, 4_000_000}
    for most_runs, most_ids in (5, 1_000), (3, 50_000):  # the second needs longer runs
        near = loading.ids_near(ledger, rows, most_runs)
        assert near.count() < most_ids
        assert {r[0] for r in rows.join(near, "transaction_id", "left_semi").collect()} == known
