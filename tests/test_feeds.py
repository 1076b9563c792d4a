import os
from collections import Counter

import pytest

from ledgerlens.plans import feed_jobs as fj
from ledgerlens.sources import feeds
from pyspark.sql import functions as F

import feed_oracle as fo
from oracle import rows_of_spark, _norm

SCALES = ["sf0.01", "odd"]


def _counter(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _check(df, rows):
    got, want = rows_of_spark(df), _counter(rows)
    missing, extra = want - got, got - want
    assert not missing and not extra, (sum(missing.values()), sum(extra.values()),
                                       list(missing)[:3], list(extra)[:3])


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_root):
    d = os.path.join(data_root, request.param)
    classified = fo.classify(fo.load(d, "feed_responses"), fo.load(d, "traders"))
    return d, classified


def test_feed_rejects(spark, case):
    d, classified = case
    want = [(r["response_id"], r["character_id"], r["feed"], r["observed_at"], reason)
            for r, reason, _ in classified if reason is not None]
    _check(fj.feed_rejects(spark, d), want)


def test_parse_trade_rows(spark, case):
    d, classified = case
    good, _ = fo.typed_rows(classified, "WalletTransactions")
    cols = ["response_id", "pos", "observed_at"] + fo.LEDGER
    df = fj.parse_trade_rows(spark, d)
    assert df.columns == cols
    _check(df, [tuple(g[c] for c in cols) for g in good])


def test_parse_order_rows(spark, case):
    d, classified = case
    good, _ = fo.typed_rows(classified, "MarketOrders")
    cols = ["response_id", "pos", "observed_at"] + fo.BOOK
    df = fj.parse_order_rows(spark, d)
    assert df.columns == cols
    _check(df, [tuple(g[c] for c in cols) for g in good])


def test_row_violations(spark, case):
    d, classified = case
    _, bt = fo.typed_rows(classified, "WalletTransactions")
    _, bo = fo.typed_rows(classified, "MarketOrders")
    _check(fj.row_violations(spark, d), bt + bo)


def test_ingest_trade_feed(spark, case):
    d, classified = case
    good, _ = fo.typed_rows(classified, "WalletTransactions")
    _check(fj.ingest_trade_feed(spark, d), fo.new_trades(good, fo.load(d, "wallet_transactions")))


def test_rebuild_ledger(spark, case):
    d, classified = case
    good, _ = fo.typed_rows(classified, "WalletTransactions")
    _check(fj.rebuild_ledger_from_feeds(spark, d), fo.new_trades(good, []))


def test_ingest_order_feed_and_history(spark, case):
    d, classified = case
    good, _ = fo.typed_rows(classified, "MarketOrders")
    book, history = fo.load_orders(good, fo.load(d, "market_orders"))
    _check(fj.ingest_order_feed(spark, d), book)
    _check(fj.order_change_history(spark, d), history)


def test_rebuild_order_book(spark, case):
    d, classified = case
    good, _ = fo.typed_rows(classified, "MarketOrders")
    book, _ = fo.load_orders(good, [])
    _check(fj.rebuild_order_book_from_feeds(spark, d), book)


def test_order_book_as_of(spark, case):
    import datetime as dt
    d, classified = case
    good, _ = fo.typed_rows(classified, "MarketOrders")
    cut = dt.datetime(2032, 6, 10)
    book, _ = fo.load_orders([g for g in good if g["observed_at"] <= cut], fo.load(d, "market_orders"))
    _check(fj.order_book_as_of(spark, d), book)


def test_trade_id_conflicts(spark, case):
    d, classified = case
    good, _ = fo.typed_rows(classified, "WalletTransactions")
    _check(fj.trade_id_conflicts(spark, d), fo.trade_id_conflicts(good, fo.load(d, "wallet_transactions")))


def test_restated_days(spark, case):
    d, classified = case
    good, _ = fo.typed_rows(classified, "WalletTransactions")
    _check(fj.restated_days(spark, d), fo.restated_days(good, fo.load(d, "wallet_transactions")))


def test_stale_active_orders(spark, case):
    d, classified = case
    good, _ = fo.typed_rows(classified, "MarketOrders")
    _check(fj.stale_active_orders(spark, d),
           fo.stale_active_orders(classified, good, fo.load(d, "market_orders")))


def test_feed_poll_health(spark, case):
    d, classified = case
    _check(fj.feed_poll_health(spark, d), fo.feed_poll_health(classified))


def test_order_lifecycle(spark, case):
    d, classified = case
    good, _ = fo.typed_rows(classified, "MarketOrders")
    _check(fj.order_lifecycle(spark, d), fo.order_lifecycle(good, fo.load(d, "market_orders")))


def test_duplicate_landings(spark, case):
    d, _ = case
    _check(fj.duplicate_landings(spark, d), fo.duplicate_landings(fo.load(d, "feed_responses")))


def test_account_load_summary(spark, case):
    d, classified = case
    want = fo.account_load_summary(classified, fo.load(d, "wallet_transactions"), fo.load(d, "market_orders"))
    _check(fj.account_load_summary(spark, d), want)


@pytest.mark.parametrize("job", [fj.parse_trade_rows, fj.parse_order_rows, fj.feed_rejects])
def test_a_reply_is_parsed_once(spark, data_root, job):
    """Filters on the refusal reason don't repeat the parse; a second one tells text after the root."""
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_xml(") == 2


@pytest.mark.parametrize("job", [fj.parse_trade_rows, fj.parse_order_rows])
def test_a_price_is_read_once(spark, data_root, job):
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("decimal(15,2)") == 1


def test_names_in_other_case_are_found_by_the_quick_search(spark):
    """Only replies in which the quick search finds something are searched name by name."""
    # Made up for this test: rows whose names differ from the known ones in case alone, then plain rows.
    odd = ['<result><Rowset><row typeID="1"/></Rowset></result>', "<result><rowset><ROW\n/></rowset></result>",
           '<row typeid="1"/>', "<row price='1'\tTypeID = '2'/>", '<row orderID="5" BID="1"/>', "<row></Row>"]
    plain = ['<api version="2"><result><rowset name="Row"><row typeID="1" price="2" typeName="bid"/></rowset></result></api>']
    rows = spark.createDataFrame([(b,) for b in odd + plain], "body string")
    found = rows.select(rows.body.rlike(feeds._MAYBE_OTHER_CASE), feeds._exact_names(rows.body) != rows.body).collect()
    assert [tuple(r) for r in found] == [(True, True)] * len(odd) + [(False, False)] * len(plain)


def test_replies_of_a_busy_account_are_parsed_by_all_tasks(spark):
    """Also if the join to the registered accounts moves replies by account."""
    columns = "response_id long, character_id long, feed string, observed_at timestamp_ntz, http_status int, body string"
    replies = spark.createDataFrame([(i, 1, "MarketOrders", None, 200, "<api/>") for i in range(100)], columns)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        parsed = feeds.classify_responses(replies, spark.range(1, 2).withColumnRenamed("id", "character_id"), parse_tasks=4)
        assert parsed.select(F.spark_partition_id()).distinct().count() == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
