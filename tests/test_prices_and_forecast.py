"""Unusual trades against plain SQL, and order forecasts against a walk over each order's snapshots."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from ledgerlens.plans import order_forecast, price_checks
from ledgerlens.schemas import BOOK_COLUMNS

import feed_oracle as fo
from oracle import assert_same, duck, rows_of_spark


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_unusual_trades_match_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same(price_checks.unusual_trades(spark, folder), duck(folder), price_checks.UNUSUAL_TRADES_SQL)


def test_usual_price_is_the_median_of_thirty_days_before(spark):
    day = dt.date(2024, 3, 31)
    rows = [(0, "9.00"), (1, "5.00"), (2, "1.00"), (2, "1.00"), (30, "2.01"), (30, "4.00"), (30, "4.00"), (31, "0.01")]
    trades = spark.createDataFrame([(1, 1, day - dt.timedelta(days=n), Decimal(p)) for n, p in rows],
                                   "type_id long, transaction_type int, day date, price decimal(15,2)")
    usual = {r["day"]: r["twice"] for r in price_checks.usual_prices(trades).collect()}
    assert usual == {day: Decimal("6.01"), day - dt.timedelta(days=1): Decimal("3.01")}


def rounded(value):
    cents = abs(value) * 100
    whole = (2 * cents.numerator + cents.denominator) // (2 * cents.denominator)
    return (Decimal(whole) / 100 * (1 if value >= 0 else -1)).normalize()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_forecast_matches_a_walk_over_snapshots(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    good, _ = fo.typed_rows(fo.classify(fo.load(folder, "feed_responses"), fo.load(folder, "traders")), "MarketOrders")
    rows, _ = fo.load_orders(good, fo.load(folder, "market_orders"))
    book = {r["order_id"]: r for r in (dict(zip(BOOK_COLUMNS, row)) for row in rows)}
    seen = defaultdict(list)
    for snapshot in sorted(good, key=fo.arrival):
        seen[snapshot["order_id"]].append(snapshot)
    filled, watched = Counter(), Counter()
    for order, snapshots in seen.items():
        key = book[order]["type_id"], book[order]["order_type"]
        for was, now in zip(snapshots, snapshots[1:]):
            if was["order_state"] == 0 and (was["vol_remaining"] or 0) > 0 and now["vol_remaining"] is not None:
                filled[key] += max(0, was["vol_remaining"] - now["vol_remaining"])
                watched[key] += (now["observed_at"] - was["observed_at"]) // dt.timedelta(microseconds=1)
    want = Counter()
    for r in book.values():
        if r["order_state"] == 0 and r["order_type"] in ("buy", "sell") and r["type_id"] is not None:
            key = r["type_id"], r["order_type"]
            speed = Fraction(filled[key] * 86_400_000_000, watched[key]) if watched[key] else None
            days = rounded(r["vol_remaining"] / speed) if speed and r["vol_remaining"] is not None else None
            want[(r["order_id"], r["character_id"], *key, r["vol_remaining"], None if speed is None else rounded(speed), days)] += 1
    assert rows_of_spark(order_forecast.order_fill_forecast(spark, folder)) == want
    assert any(row[-1] is not None for row in want)
