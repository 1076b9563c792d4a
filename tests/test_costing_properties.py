"""Costing against a direct evaluation of the definition on random ledgers.

The ledgers are made up for the test: a few items, buys and sells spread over
two weeks, many trades sharing a second, some zero and negative quantities.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerlens import schemas
from ledgerlens.operators import costing

T0 = dt.datetime(2024, 3, 1)


def random_ledger(seed, n=220, negative=False):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        item = rnd.choice([1, 1, 1, 2, 3, 4])           # item 1 is the busy one
        when = T0 + dt.timedelta(days=rnd.randint(0, 13), seconds=rnd.choice([0, 0, 5, 3600, 7200, 43200]))
        side = rnd.choice([0, 1, 1])
        qty = rnd.choice([0, 1, 2, 5, 10, 20])
        if negative and rnd.random() < 0.05:
            qty = -rnd.randint(1, 5)
        price = Decimal(rnd.randint(1, 999)) / 100
        rows.append((i + 1, 9, when, qty, item, price, "c", 1, side))
    return rows


def direct_cost(rows, start, end, ordered):
    """Per item traded in [start, end): (sold, covered, cost) straight from the definition."""
    s_dt, e_dt = dt.datetime.combine(start, dt.time()), dt.datetime.combine(end, dt.time())
    out = {}
    items = {r[4] for r in rows if s_dt <= r[2] < e_dt}
    for item in items:
        sold = sum(r[3] for r in rows if r[4] == item and r[8] == 0 and s_dt <= r[2] < e_dt)
        lots = [r for r in rows if r[4] == item and r[8] == 1 and r[2] < e_dt]
        covered, cost, matched = 0, Decimal(0), False
        for lot in lots:
            if ordered:
                ahead = sum(o[3] for o in lots if (o[2], o[0]) > (lot[2], lot[0]))
            else:
                ahead = sum(o[3] for o in lots if o[2] >= lot[2]) - lot[3]
            if ahead <= sold:
                n = min(lot[3], sold - ahead)
                covered += n
                cost += lot[5] * n
                matched = True
        out[item] = (sold, covered if matched else None, cost if matched else None)
    return out


def periods_df(spark):
    rows = []
    for d in range(14):
        day = T0.date() + dt.timedelta(days=d)
        rows.append((day, day + dt.timedelta(days=1)))
    rows.append((T0.date(), T0.date() + dt.timedelta(days=7)))
    rows.append((T0.date() + dt.timedelta(days=3), T0.date() + dt.timedelta(days=12)))
    return rows, spark.createDataFrame(rows, "period_start date, period_end date")


@pytest.mark.parametrize("seed,negative", [(1, False), (2, False), (3, True), (4, True)])
def test_cost_periods_matches_definition(spark, seed, negative):
    rows = random_ledger(seed, negative=negative)
    ledger = spark.createDataFrame(rows, schemas.WALLET_TRANSACTIONS)
    plist, periods = periods_df(spark)
    got = {(r.period_start, r.period_end, r.type_id): r for r in costing.cost_periods(ledger, periods).collect()}
    for start, end in plist:
        for ordered in (False, True):
            for item, (sold, cov, cost) in direct_cost(rows, start, end, ordered).items():
                r = got[(start, end, item)]
                assert r.sold_qty == sold
                have = (r.ordered_covered, r.ordered_cost) if ordered else (r.covered_units, r.cost)
                assert have == (cov, cost), (start, end, item, ordered)


@pytest.mark.parametrize("seed,negative", [(5, False), (6, True)])
def test_matched_lots_sum_to_cost(spark, seed, negative):
    rows = random_ledger(seed, negative=negative)
    ledger = spark.createDataFrame(rows, schemas.WALLET_TRANSACTIONS)
    plist, periods = periods_df(spark)
    sums = {}
    for r in costing.matched_lots(ledger, periods).collect():
        key = (r.period_start, r.period_end, r.type_id)
        u, v = sums.get(key, (0, Decimal(0)))
        sums[key] = (u + r.counted, v + r.price * r.counted)
    for start, end in plist:
        for item, (sold, cov, cost) in direct_cost(rows, start, end, False).items():
            if cov is None:
                assert (start, end, item) not in sums
            else:
                assert sums[(start, end, item)] == (cov, cost), (start, end, item)
