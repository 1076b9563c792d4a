from decimal import Decimal as D

from ledgerlens.functions import calendar
from ledgerlens.operators import costing, reports

from fixture_data import ledger_df

# type_id -> (sold_qty, sold_value, peers_covered, peers_cost, peers_profit, ordered_cost, ordered_profit)
EXPECTED = {
    1: (15, D("150.00"), 15, D("85.00"), D("65.00"), D("85.00"), D("65.00")),
    2: (5, D("20.00"), 5, D("15.00"), D("5.00"), D("15.00"), D("5.00")),
    3: (5, D("35.00"), 3, D("6.00"), D("29.00"), D("6.00"), D("29.00")),
    4: (4, D("10.00"), None, None, None, None, None),
    5: (15, D("45.00"), 10, D("15.00"), D("30.00"), D("25.00"), D("20.00")),
    6: (5, D("15.00"), None, None, None, D("10.00"), D("5.00")),
    7: (0, D("0.00"), 0, D("0.00"), None, D("0.00"), None),
}


def test_cost_one_day(spark):
    periods = calendar.single_period(spark, "2024-01-10", "2024-01-11")
    rows = {r.type_id: r for r in costing.cost_periods(ledger_df(spark), periods).collect()}
    assert set(rows) == set(EXPECTED)
    for t, (sq, sv, pc, pcost, pprof, ocost, oprof) in EXPECTED.items():
        r = rows[t]
        assert (r.sold_qty, r.sold_value, r.covered_units, r.cost, r.profit) == (sq, sv, pc, pcost, pprof), t
        assert (r.ordered_cost, r.ordered_profit) == (ocost, oprof), t


def test_report_rank_and_averages(spark):
    periods = calendar.single_period(spark, "2024-01-10", "2024-01-11")
    rows = reports.period_report(ledger_df(spark), periods).orderBy("rank").collect()
    assert [r.type_id for r in rows] == [1, 5, 3, 2]
    item3 = [r for r in rows if r.type_id == 3][0]
    assert item3.avg_cost == D("1.20")
    assert item3.avg_sell_price == D("7.00")


def test_matched_lots_sum_to_cost(spark):
    periods = calendar.single_period(spark, "2024-01-10", "2024-01-11")
    lots = costing.matched_lots(ledger_df(spark), periods).collect()
    by_item = {}
    for r in lots:
        u, v = by_item.get(r.type_id, (0, D("0")))
        by_item[r.type_id] = (u + r.counted, v + r.price * r.counted)
    for t, exp in EXPECTED.items():
        if exp[2] is None:
            assert t not in by_item
        else:
            assert by_item[t] == (exp[2], exp[3]), t


def test_running_buy_quantity_ties_share(spark):
    rows = {r.transaction_id: r for r in costing.running_buy_quantity(ledger_df(spark)).collect()}
    assert rows[11].running == rows[12].running == 20
    assert rows[1].running == 20 and rows[2].running == 10
    assert rows[7].ahead == 0 and rows[5].running == 10


# (grain, period_start, total_bought, total_sold, profit_on_sold) with as_of 2024-01-11
EXPECTED_SERIES = [
    ("day", "2024-01-05", "0.00", "0.00", "0.00"),
    ("day", "2024-01-06", "0.00", "0.00", "0.00"),
    ("day", "2024-01-07", "6.00", "0.00", "0.00"),
    ("day", "2024-01-08", "50.00", "0.00", "0.00"),
    ("day", "2024-01-09", "125.00", "0.00", "0.00"),
    ("day", "2024-01-10", "31.00", "275.00", "129.00"),
    ("day", "2024-01-11", "0.00", "22.00", "10.00"),
    ("week", "2023-12-11", "0.00", "0.00", "0.00"),
    ("week", "2023-12-18", "0.00", "0.00", "0.00"),
    ("week", "2023-12-25", "0.00", "0.00", "0.00"),
    ("week", "2024-01-01", "6.00", "0.00", "0.00"),
    ("week", "2024-01-08", "206.00", "297.00", "141.00"),
]


def test_dashboard_series_hand_worked(spark):
    import datetime as dt
    from ledgerlens.plans.period_pages import dashboard_from_ledger
    rows = dashboard_from_ledger(spark, ledger_df(spark), "2024-01-11").collect()
    got = {(r.grain, r.position): r for r in rows}
    for i, (grain, start, b, s, p) in enumerate(EXPECTED_SERIES):
        pos = i + 1 if grain == "day" else i - 6
        r = got[(grain, pos)]
        assert r.period_start == dt.date.fromisoformat(start)
        assert (r.total_bought, r.total_sold, r.profit_on_sold) == (D(b), D(s), D(p)), (grain, start)
    # Each period is costed on its own, so the two series' profits differ.
    assert got[("day", 0)].profit_on_sold == D("139.00")
    assert got[("week", 0)].profit_on_sold == D("141.00")
    assert got[("day", 0)].total_bought == got[("week", 0)].total_bought == D("212.00")
