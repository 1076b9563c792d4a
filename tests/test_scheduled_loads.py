"""Weekly loads into one store, its merging, and the publication of all pages, against the brute-force load rules."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerlens.plans import feed_jobs, item_pages, loading, period_pages, publishing, scheduled_loads
from ledgerlens.sources import tables
from ledgerlens.sources.store import TableStore

import feed_oracle as fo
from oracle import assert_same, rows_of_spark
from test_refreshed_pages import loaded


def monday(rec):
    day = rec["observed_at"].date()
    return day - dt.timedelta(days=day.weekday())


def value(rows, units):
    return sum((r["price"] * r[units] for r in rows if r["price"] is not None and r[units] is not None), Decimal(0))


@pytest.fixture(scope="module")
def weeks(spark, data_root, tmp_path_factory):
    """A store after all weekly loads, and what each run has to report."""
    folder, root = os.path.join(data_root, "odd"), str(tmp_path_factory.mktemp("store"))
    log = scheduled_loads.weekly_loads(spark, folder, root)
    responses, traders = fo.load(folder, "feed_responses"), fo.load(folder, "traders")
    ledger, book = fo.load(folder, "wallet_transactions"), fo.load(folder, "market_orders")
    want, trades, orders, logged = [], len(ledger), len(book), 0
    for week in sorted({monday(r) for r in responses}):
        # Everything up to this week, loaded at once.
        classified = fo.classify([r for r in responses if monday(r) <= week], traders)
        own = fo.classify([r for r in responses if monday(r) == week], traders)
        ledger_now = len(ledger) + len(fo.new_trades(fo.typed_rows(classified, "WalletTransactions")[0], ledger))
        book_now, history = fo.load_orders(fo.typed_rows(classified, "MarketOrders")[0], book)
        want.append((week, len(own), sum(1 for _, reason, _ in own if reason), ledger_now - trades, len(book_now) - orders,
                     len(history) - logged, ledger_now, len(book_now)))
        trades, orders, logged = ledger_now, len(book_now), len(history)
    return folder, TableStore(spark, root), [tuple(r) for r in log.orderBy("week_start").collect()], want


def state(spark, folder, store):
    return (rows_of_spark(loading.ledger_after(tables.ledger(spark, folder), store)),
            rows_of_spark(loading.stored_book(tables.order_book(spark, folder), store)),
            rows_of_spark(loading.history_view(store)), rows_of_spark(store.read("rejects")))


def test_each_week_reports_what_it_added(weeks):
    _, _, got, want = weeks
    assert got == want


def test_loading_and_merging_again_change_nothing(spark, weeks):
    folder, store, log, _ = weeks
    before = state(spark, folder, store)
    assert before[2] == rows_of_spark(feed_jobs.order_change_history(spark, folder))
    scheduled_loads.load_weeks(spark, folder, store)
    assert state(spark, folder, store) == before and len(store._batches("replies")) == len(log)

    # A merge that stops before its end leaves a folder without the mark of a complete one.
    os.makedirs(f"{store.root}/merged/order_history/upto-99-stopped")
    assert state(spark, folder, store) == before
    last = store.merge()
    assert last == len(log) - 1 == store.merged_upto("ledger_additions") == store.merge()
    assert state(spark, folder, store) == before
    with pytest.raises(ValueError):
        store.write("rejects", last, store.read("rejects"))

    scheduled_loads.load_weeks(spark, folder, store)
    assert state(spark, folder, store) == before
    again = scheduled_loads.load_log(tables.ledger(spark, folder), tables.order_book(spark, folder), store)
    assert [tuple(r)[1:] for r in again.orderBy("run").collect()] == [r[1:] for r in log]


def test_a_stopped_week_is_repeated_and_late_replies_follow(spark, data_root, run_dir, monkeypatch):
    folder, store = os.path.join(data_root, "odd"), TableStore(spark, run_dir)
    tables_read = tables.traders(spark, folder), tables.ledger(spark, folder), tables.order_book(spark, folder)
    replies = tables.responses(spark, folder)
    with monkeypatch.context() as stopped:
        stopped.setattr(loading, "merge_order_batch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loading.load_new_replies(replies.where("response_id % 3 > 0"), *tables_read, store, "first")
    assert store.merge() == -1  # an unfinished load isn't merged
    loading.load_new_replies(replies.where("response_id % 3 > 0"), *tables_read, store, "first")
    assert store.merge() == 0
    loading.load_new_replies(replies, *tables_read, store, "first")
    assert store.read("replies").count() == replies.count()
    _, book, history, _ = state(spark, folder, store)
    assert book == rows_of_spark(feed_jobs.ingest_order_feed(spark, folder))
    assert history == rows_of_spark(feed_jobs.order_change_history(spark, folder))


def test_compact_store_reports_the_loaded_state(spark, weeks):
    folder, store, _, want = weeks
    got = {r.table_name: (r.rows, r.value) for r in scheduled_loads.compact_store(spark, folder, store.root).collect()}
    responses = fo.classify(fo.load(folder, "feed_responses"), fo.load(folder, "traders"))
    book, history = fo.load_orders(fo.typed_rows(responses, "MarketOrders")[0], fo.load(folder, "market_orders"))
    assert {k: v[0] for k, v in got.items()} == {"ledger": want[-1][6], "book": len(book), "changes": len(history)}
    assert got["book"][1] == value([dict(zip(fo.BOOK, r)) for r in book], "vol_remaining")


def test_published_pages_show_one_state(spark, loaded, run_dir, monkeypatch):
    folder, con = loaded
    report = publishing.publish_pages(spark, folder, root=run_dir).collect()
    checks = {"home_series": period_pages.dashboard_series_sql(feed_jobs.REFRESH_AS_OF), "home_orders": item_pages.OPEN_ORDER_TOTALS_SQL,
              "items": item_pages.ITEM_SUMMARY_SQL, "item_details": item_pages.ITEM_REPORT_SQL,
              "item_orders": item_pages.ITEM_ORDER_LISTING_SQL, "item_trades": item_pages.ITEM_TRADE_LISTING_SQL,
              "days": period_pages.DAILY_ITEM_REPORT_SQL}
    assert {r.table_name for r in report} == set(checks)
    for r in report:
        page = publishing.read_page(spark, run_dir, r.table_name)
        assert_same(page, con, checks[r.table_name])
        profit = publishing.PROFIT.get(r.table_name)
        assert r.rows == page.count()
        assert r.profit == (sum((p[0] or 0 for p in page.select(profit).collect()), Decimal(0)) if profit else None)

    # A publication that stops halfway leaves the last one readable.
    with pytest.raises(ZeroDivisionError):
        with monkeypatch.context() as stopped:
            stopped.setattr(publishing.money, "money", lambda _: 1 / 0)
            publishing.publish(spark, {"home_orders": spark.range(3)}, run_dir)
    assert publishing.read_page(spark, run_dir, "home_orders").count() == 1
    if folder.endswith("odd"):
        assert sorted(publishing.publish_pages(spark, folder, root=run_dir).collect()) == sorted(report)
