import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerlens.operators import positions, reports
from ledgerlens.plans import item_pages, period_pages

from fixture_data import book_df, ledger_df, ts
from oracle import rows_of_spark


def test_active_orders_are_judged_by_the_other_side(spark):
    names = spark.createDataFrame([(1, "Bolt")], "type_id bigint, type_name string")
    rows = {r.order_id: r for r in positions.open_order_prospects(ledger_df(spark), book_df(spark), names).collect()}
    assert set(rows) == {101, 102, 104, 105}
    # Bought at 110 / 20, listed at 12; sold at 172 / 17, wanted at 4.
    assert (rows[101].type_name, rows[101].avg_price, rows[101].expected_profit) == ("Bolt", Decimal("5.50"), 13)
    assert (rows[102].avg_price, rows[102].expected_profit) == (Decimal("10.12"), Decimal("61.18"))
    assert (rows[104].avg_price, rows[104].expected_profit) == (None, None)
    assert rows[105].expected_profit == 0


def test_lot_ages_of_a_month(spark):
    month = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 2, 1))], "period_start date, period_end date")
    rows = {r.type_id: r for r in reports.lot_ages(ledger_df(spark), month).collect()}
    # Item 4 was never bought and the tie drops item 6, so neither has a cost.
    assert set(rows) == {1, 2, 3, 5}
    found = {i: (r.sold_qty, r.covered_units, r.lots, r.oldest_age_days, r.avg_age_days) for i, r in rows.items()}
    assert found == {1: (17, 17, 2, Decimal("1.74"), Decimal("1.15")),
                     2: (5, 5, 1, Decimal("-0.33"), Decimal("-0.33")),  # bought after the sale
                     3: (5, 3, 1, Decimal("3.00"), Decimal("3.00")),
                     5: (15, 10, 2, Decimal("1.25"), Decimal("1.25"))}
    assert (rows[1].oldest_lot, rows[1].newest_lot) == (ts("2024-01-08 09:00:00"), ts("2024-01-09 09:00:00"))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_ages_cover_the_rows_of_the_monthly_report(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    columns = ["month_start", "type_id", "sold_qty", "covered_units"]
    assert (rows_of_spark(period_pages.lot_age_report(spark, data_dir).select(columns))
            == rows_of_spark(period_pages.monthly_item_report(spark, data_dir).select(columns)))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_prospects_use_the_averages_of_the_item_report(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    report = {r.type_id: r for r in item_pages.item_report(spark, data_dir).distinct().collect()}
    rows = item_pages.open_order_prospects(spark, data_dir).collect()
    assert rows
    for r in rows:
        item = report[r.type_id]
        assert r.avg_price == (item.avg_buy_price if r.order_type == "sell" else item.avg_sell_price)
