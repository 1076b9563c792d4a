import os

import pytest

from ledgerlens.plans import period_pages as pp

from oracle import assert_same, duck

CASES = [
    (pp.period_item_costing, pp.PERIOD_ITEM_COSTING_SQL),
    (pp.period_report, pp.PERIOD_REPORT_SQL),
    (pp.period_report_ordered, pp.PERIOD_REPORT_ORDERED_SQL),
    (pp.lot_allocation, pp.LOT_ALLOCATION_SQL),
    (pp.running_buy_quantity, pp.RUNNING_BUY_QUANTITY_SQL),
    (pp.oversold_items, pp.OVERSOLD_ITEMS_SQL),
    (pp.period_totals, pp.PERIOD_TOTALS_SQL),
    (pp.trader_daily_flows, pp.TRADER_DAILY_FLOWS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


MULTI = [
    (pp.daily_item_report, pp.DAILY_ITEM_REPORT_SQL),
    (pp.weekly_item_report, pp.WEEKLY_ITEM_REPORT_SQL),
    (pp.monthly_item_report, pp.MONTHLY_ITEM_REPORT_SQL),
    (pp.top_items_by_week, pp.TOP_ITEMS_BY_WEEK_SQL),
    (pp.daily_profit_history, pp.DAILY_PROFIT_HISTORY_SQL),
    (pp.weekly_profit_history, pp.WEEKLY_PROFIT_HISTORY_SQL),
    (pp.monthly_profit_history, pp.MONTHLY_PROFIT_HISTORY_SQL),
    (pp.dashboard_series, pp.DASHBOARD_SERIES_SQL),
    (pp.tie_sensitive_items, pp.TIE_SENSITIVE_ITEMS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", MULTI, ids=[c[0].__name__ for c in MULTI])
def test_multi_period_matches_reference_sql(spark, data_root, scale, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
