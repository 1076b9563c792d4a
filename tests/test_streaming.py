"""Streams must end equal to the batch jobs, across batch splits, restarts and replays."""

import os

import pyarrow.parquet as pq
import pytest
from ledgerlens.plans import loading
from ledgerlens.schemas import BOOK_COLUMNS, LEDGER_COLUMNS
from ledgerlens.sources import tables
from ledgerlens.sources.store import TableStore

import feed_oracle as fo
from oracle import rows_of_spark
from test_feeds import _check


def _land(folder, table, parts, sort_key=None, start=0):
    """Write ``parts`` slices of ``table`` as separate files, one after another."""
    os.makedirs(folder, exist_ok=True)
    if sort_key:
        table = table.sort_by(sort_key)
    n = table.num_rows
    step = (n + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{start + i:04d}.parquet"))


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_reloading_the_same_replies_changes_nothing(spark, data_dir, run_dir):
    from pyspark.sql import functions as F

    store = TableStore(spark, os.path.join(run_dir, "store"))
    replies = tables.responses(spark, data_dir)
    traders = tables.traders(spark, data_dir)
    ledger = tables.ledger(spark, data_dir)
    book = tables.order_book(spark, data_dir)
    loading.load_feeds(replies, traders, ledger, book, store)
    book_once = rows_of_spark(loading.book_after(book, store))
    loading.load_feeds(replies, traders, ledger, book, store)
    added_again = store.read("ledger_additions", with_batch=True).where(F.col("batch") == 1).count()
    logged_again = store.read("order_history", with_batch=True).where(F.col("batch") == 1).count()
    assert (added_again, logged_again) == (0, 0)
    assert rows_of_spark(loading.book_after(book, store)) == book_once
    assert store.read("ledger_additions", with_batch=True).where(F.col("batch") == 0).count() > 0


def test_two_loads_into_one_store_keep_both(spark, data_dir, run_dir):
    store = TableStore(spark, os.path.join(run_dir, "store"))
    replies, traders = tables.responses(spark, data_dir), tables.traders(spark, data_dir)
    ledger = tables.ledger(spark, data_dir)
    numbers = [loading.load_feeds(replies.where(f"response_id % 2 = {half}"), traders, ledger, None, store)
               for half in (0, 1)]
    assert numbers == [0, 1]
    good, _ = fo.typed_rows(fo.classify(fo.load(data_dir, "feed_responses"), fo.load(data_dir, "traders")), "WalletTransactions")
    _check(loading.additions_view(store).select(*LEDGER_COLUMNS), fo.new_trades(good, fo.load(data_dir, "wallet_transactions")))
