"""Stock costing, open orders by day and poll gaps, each compared with a plain walk over the rows."""

import datetime as dt
import os
from collections import deque
from decimal import Decimal

import pytest

from ledgerlens.operators import quality, stock
from ledgerlens.plans import feed_jobs, period_pages

import feed_oracle
from fixture_data import ts


def stock_walk(trades):
    """(month, item) -> bought, sold, covered units, cost, units and value left."""
    counted = [t for t in trades if t["transaction_type"] in (0, 1) and (t["quantity"] or 0) > 0
               and None not in (t["type_id"], t["transaction_date"], t["price"])]
    counted.sort(key=lambda t: (t["transaction_date"], -t["transaction_type"], t["transaction_id"]))
    lots, months = {}, {}
    for t in counted:
        own = lots.setdefault(t["type_id"], deque())
        row = months.setdefault((t["transaction_date"].date().replace(day=1), t["type_id"]), [0, 0, 0, Decimal(0), 0, 0])
        if t["transaction_type"] == 1:
            own.append([t["quantity"], t["price"]])
            row[0] += t["quantity"]
        else:
            wanted = t["quantity"]
            row[1] += wanted
            while wanted and own:
                units = min(wanted, own[0][0])
                row[2] += units
                row[3] += units * own[0][1]
                own[0][0] -= units
                wanted -= units
                if not own[0][0]:
                    own.popleft()
        row[4:] = [sum(n for n, _ in own), sum(n * p for n, p in own)]
    return {k: tuple(v) for k, v in months.items()}


def stock_rows(df):
    rows = df.collect()
    assert all(r.profit == r.sold_value - r.cost for r in rows)
    return {(r.month_start, r.type_id): (r.bought_qty, r.sold_qty, r.covered_units, r.cost, r.stock_units, r.stock_cost)
            for r in rows}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_stock_ledger_matches_a_walk(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    want = stock_walk(feed_oracle.load(data_dir, "wallet_transactions"))
    assert want and stock_rows(period_pages.monthly_stock_ledger(spark, data_dir)) == want


def test_units_sold_without_stock_cost_nothing(spark):
    rows = [(1, "2024-01-05 10:00:00", 5, "9.00", 0), (2, "2024-01-06 10:00:00", 4, "2.00", 1),
            (3, "2024-01-06 10:00:00", 6, "3.00", 1), (4, "2024-01-06 10:00:00", 5, "9.00", 0),
            (5, "2024-03-01 00:00:00", 9, "9.00", 0), (6, "2024-03-02 00:00:00", 1, "7.00", 1)]
    ledger = spark.createDataFrame([(i, ts(t), n, 1, Decimal(p), side) for i, t, n, p, side in rows],
                                   "transaction_id long, transaction_date timestamp_ntz, quantity int, type_id long, "
                                   "price decimal(15,2), transaction_type int")
    january, march = (dt.date(2024, 1, 1), 1), (dt.date(2024, 3, 1), 1)
    assert stock_rows(stock.monthly_stock(ledger)) == {january: (10, 10, 5, 11, 5, 15), march: (1, 9, 5, 15, 1, 7)}
    assert stock.monthly_stock(ledger.where("false")).count() == 0


def test_open_orders_of_each_day_match_the_book_of_that_day(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    responses, traders, stored = (feed_oracle.load(data_dir, n) for n in ("feed_responses", "traders", "market_orders"))
    snaps, _ = feed_oracle.typed_rows(feed_oracle.classify(responses, traders), "MarketOrders")
    rows = {r.day: tuple(r)[1:] for r in feed_jobs.order_exposure_history(spark, data_dir).collect()}
    polled = [r["observed_at"].date() for r in responses]
    assert sorted(rows) == [min(polled) + dt.timedelta(days=i) for i in range((max(polled) - min(polled)).days + 1)]
    for day, found in rows.items():
        book, _ = feed_oracle.load_orders([s for s in snaps if s["observed_at"].date() <= day], stored)
        want = []
        for side in ("buy", "sell"):
            active = [o for o in (dict(zip(feed_oracle.BOOK, b)) for b in book)
                      if o["order_state"] == 0 and o["order_type"] == side]
            want.append((len(active), sum((o["price"] or 0) * (o["vol_remaining"] or 0) for o in active)))
        assert found == (want[0][0], want[1][0], want[0][1], want[1][1])
    assert found == tuple(feed_jobs.refreshed_open_order_totals(spark, data_dir).first())


def test_last_day_equals_the_loaded_book_with_odd_rows(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    last = max(feed_jobs.order_exposure_history(spark, data_dir).collect())
    assert tuple(last)[1:] == tuple(feed_jobs.refreshed_open_order_totals(spark, data_dir).first())


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_poll_gaps_match_a_walk(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    classified = feed_oracle.classify(*(feed_oracle.load(data_dir, n) for n in ("feed_responses", "traders")))
    good, _ = feed_oracle.typed_rows(classified, "WalletTransactions")
    last = {}
    for g in sorted((g for g in good if g["transaction_date"]), key=lambda g: g["pos"]):
        last[g["response_id"]] = g["transaction_date"]
    spans = {}
    for r, reason, rows in classified:
        if reason is None and r["feed"] == "WalletTransactions":
            end = r["observed_at"]
            start = end - dt.timedelta(days=3)
            if len(rows) >= 200 and r["response_id"] in last:
                start = min(end, max(start, last[r["response_id"]]))
            spans.setdefault(r["character_id"], []).append((start, end))
    want = set()
    for account, own in spans.items():
        own.sort()
        covered = min(e for _, e in own)
        for start, end in own:
            if start > covered:
                want.add((account, covered, start))
            covered = max(covered, end)
    got = [tuple(r) for r in feed_jobs.trade_feed_gaps(spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_full_polls_leave_gaps(spark):
    spans = [(1, "2024-01-01 00:00:00", "2024-01-04 00:00:00"), (1, "2024-01-05 00:00:00", "2024-01-06 00:00:00"),
             (1, "2024-01-05 12:00:00", "2024-01-05 18:00:00"), (1, "2024-01-06 00:00:00", "2024-01-09 00:00:00"),
             (2, "2024-01-01 00:00:00", "2024-01-04 00:00:00")]
    polls = spark.createDataFrame([(i, ts(a), ts(b)) for i, a, b in spans],
                                  "character_id long, span_start timestamp_ntz, span_end timestamp_ntz")
    gap = (1, ts("2024-01-04 00:00:00"), ts("2024-01-05 00:00:00"))
    assert [tuple(r) for r in quality.uncovered_times(polls.union(polls)).collect()] == [gap]
