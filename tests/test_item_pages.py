import os
from decimal import Decimal as D

import pytest

from ledgerlens.operators import listings, positions
from ledgerlens.plans import item_pages as ip

from fixture_data import book_df, ledger_df
from oracle import assert_same, duck

CASES = [
    (ip.item_trade_totals, ip.ITEM_TRADE_TOTALS_SQL),
    (ip.item_order_exposure, ip.ITEM_ORDER_EXPOSURE_SQL),
    (ip.open_order_totals, ip.OPEN_ORDER_TOTALS_SQL),
    (ip.item_summary, ip.ITEM_SUMMARY_SQL),
    (ip.item_report, ip.ITEM_REPORT_SQL),
    (ip.trader_item_summary, ip.TRADER_ITEM_SUMMARY_SQL),
    (ip.counterparty_totals, ip.COUNTERPARTY_TOTALS_SQL),
    (ip.order_state_summary, ip.ORDER_STATE_SUMMARY_SQL),
    (ip.item_order_listing, ip.ITEM_ORDER_LISTING_SQL),
    (ip.item_trade_listing, ip.ITEM_TRADE_LISTING_SQL),
    (ip.ledger_quality_check, ip.LEDGER_QUALITY_CHECK_SQL),
    (ip.load_item_catalog, ip.LOAD_ITEM_CATALOG_SQL),
    (ip.catalog_misses, ip.CATALOG_MISSES_SQL),
    (ip.item_daily_prices, ip.ITEM_DAILY_PRICES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


# type_id -> (B, BV, S, SV, actual, profit_on_sold, projected_sell_orders, projected_all)
EXPECTED_ITEMS = {
    1: (20, D("110.00"), 17, D("172.00"), D("62.00"), D("78.50"), D("86.00"), D("98.00")),
    2: (10, D("20.00"), 5, D("20.00"), D("0.00"), D("10.00"), D("0.00"), D("20.00")),
    3: (3, D("6.00"), 5, D("35.00"), D("29.00"), D("25.00"), D("29.00"), D("15.00")),
    4: (0, D("0.00"), 4, D("10.00"), D("10.00"), D("10.00"), D("10.00"), D("0.00")),
    5: (20, D("30.00"), 15, D("45.00"), D("15.00"), D("22.50"), D("15.00"), D("30.00")),
    6: (20, D("30.00"), 5, D("15.00"), D("-15.00"), D("7.50"), D("-15.00"), D("30.00")),
    7: (2, D("16.00"), 0, D("0.00"), D("-16.00"), None, D("-16.00"), None),
    8: (0, D("0.00"), 0, D("0.00"), D("0.00"), None, D("27.00"), D("0.00")),
}


def test_item_report_hand_worked(spark):
    names = spark.createDataFrame([(1, "Ore")], "type_id bigint, type_name string")
    rows = {r.type_id: r for r in positions.item_report(ledger_df(spark), book_df(spark), names).collect()}
    assert set(rows) == set(EXPECTED_ITEMS)
    for t, exp in EXPECTED_ITEMS.items():
        r = rows[t]
        got = (r.bought_qty, r.bought_value, r.sold_qty, r.sold_value, r.actual_profit, r.profit_on_sold,
               r.projected_sell_orders, r.projected_all)
        assert got == exp, t
    assert rows[1].type_name == "Ore" and rows[2].type_name is None
    assert rows[7].avg_listed_price is None and rows[8].avg_buy_price is None


def test_open_order_totals_hand_worked(spark):
    r = positions.open_order_totals(book_df(spark)).collect()[0]
    assert (r.num_buy, r.num_sell, r.total_buy, r.total_sell) == (1, 3, D("40.00"), D("51.00"))


def test_open_order_totals_empty_book_is_zero(spark):
    r = positions.open_order_totals(book_df(spark, [])).collect()[0]
    assert (r.num_buy, r.num_sell, r.total_buy, r.total_sell) == (0, 0, D("0.00"), D("0.00"))


def test_summary_display_text(spark):
    summary = spark.createDataFrame(
        [(1, 1, "Ore", 1234567, 0, D("-1234567.505"), D("0.005"), 5, 0, None, None)],
        "type_id bigint, rank int, type_name string, bought_qty bigint, sold_qty bigint, "
        "actual_profit decimal(38,3), profit_on_sold decimal(38,3), buy_units bigint, sell_units bigint, "
        "last_buy timestamp_ntz, last_sell timestamp_ntz")
    r = listings.item_summary_display(summary).collect()[0]
    assert r.bought_text == "1,234,567" and r.actual_profit_text == "-1,234,567.51"
    assert r.profit_on_sold_text == "0.01" and r.last_bought_text == "None"


def test_item_report_for_requested_items(spark):
    names = spark.createDataFrame([], "type_id bigint, type_name string")
    wanted = spark.createDataFrame([(1,), (99,)], "type_id bigint")
    rows = {r.type_id: r for r in positions.item_report(ledger_df(spark), book_df(spark), names, wanted).collect()}
    assert set(rows) == {1, 99}
    assert rows[1].profit_on_sold == D("78.50")
    assert (rows[99].bought_qty, rows[99].sold_value, rows[99].profit_on_sold) == (0, D("0.00"), None)


def test_filters(spark):
    from ledgerlens.operators import filters
    led = ledger_df(spark)
    assert filters.transactions_in_range(led, "2024-01-10").count() == 8
    assert filters.transactions_in_range(led, "2024-01-10", "2024-01-12").count() == 9
    assert filters.candidate_lots(led, "2024-01-10").count() == 8
    assert filters.open_orders(book_df(spark), "sell").count() == 3


def _when(v):
    return v.strftime("%Y-%m-%d %H:%M:%S") if v is not None else "None"


def _grouped(value, decimals):
    from decimal import ROUND_HALF_UP
    q = D(value).quantize(D(1).scaleb(-decimals), rounding=ROUND_HALF_UP)
    return f"{q:,.{decimals}f}"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_summary_display_matches_python_formatting(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    summary = {r.type_id: r for r in ip.item_summary(spark, data_dir).collect()}
    shown = {r.type_id: r for r in ip.item_summary_display(spark, data_dir).collect()}
    assert set(summary) == set(shown)
    for t, s in summary.items():
        r = shown[t]
        assert (r.rank, r.name_text) == (s.rank, s.type_name)
        assert r.bought_text == _grouped(s.bought_qty, 0) and r.sold_text == _grouped(s.sold_qty, 0)
        assert r.actual_profit_text == _grouped(s.actual_profit, 2)
        assert r.profit_on_sold_text == _grouped(s.profit_on_sold, 2)
        assert r.buy_orders_text == _grouped(s.buy_units, 0) and r.sell_orders_text == _grouped(s.sell_units, 0)
        assert (r.last_bought_text, r.last_sold_text) == (_when(s.last_buy), _when(s.last_sell))
