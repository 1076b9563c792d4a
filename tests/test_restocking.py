"""The restock list against plain SQL, and stock after units sold without any."""

import os
from decimal import Decimal

import pytest

from ledgerlens.operators import stock
from ledgerlens.plans import restocking

from fixture_data import ts
from oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_restock_list_matches_sql(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    columns = ["type_id", "type_name", "sold_qty", "profit", "stock_units", "incoming_units", "to_buy", "days_left", "rank"]
    listed = restocking.restock_list(spark, data_dir)
    assert_same(listed, duck(data_dir), restocking.RESTOCK_LIST_SQL, columns)
    assert scale == "odd" or listed.count() > 0


def test_later_purchases_never_make_up_for_units_sold_without_stock(spark):
    rows = [(1, "2024-01-05 10:00:00", 5, 0), (2, "2024-01-06 10:00:00", 4, 1), (3, "2024-01-06 10:00:00", 1, 0)]
    ledger = spark.createDataFrame([(i, ts(t), n, 1, Decimal(1), side) for i, t, n, side in rows],
                                   "transaction_id long, transaction_date timestamp_ntz, quantity int, type_id long, "
                                   "price decimal(15,2), transaction_type int")
    assert [tuple(r) for r in stock.units_in_stock(ledger).collect()] == [(1, 3)]
