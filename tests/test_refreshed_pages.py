"""Pages after a load: the same reference SQL, run over the ledger and book that
the brute-force statement of the load rules produces."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerlens import schemas
from ledgerlens.plans import feed_jobs as fj
from ledgerlens.plans import item_pages as ip
from ledgerlens.plans import period_pages as pp

import feed_oracle as fo
from oracle import assert_same, duck


def _arrow(rows, schema):
    fields = [(f.name, {"LongType()": pa.int64(), "IntegerType()": pa.int32(), "StringType()": pa.string(),
                         "TimestampNTZType()": pa.timestamp("us"), "DecimalType(15,2)": pa.decimal128(15, 2)}
               [repr(f.dataType)]) for f in schema.fields]
    cols = list(zip(*rows)) if rows else [[] for _ in fields]
    return pa.table({n: pa.array(list(c), type=t) for (n, t), c in zip(fields, cols)})


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def loaded(request, data_root, tmp_path_factory):
    d = os.path.join(data_root, request.param)
    classified = fo.classify(fo.load(d, "feed_responses"), fo.load(d, "traders"))
    good_t, _ = fo.typed_rows(classified, "WalletTransactions")
    good_o, _ = fo.typed_rows(classified, "MarketOrders")
    stored = fo.load(d, "wallet_transactions")
    ledger = [tuple(r[c] for c in fo.LEDGER) for r in stored] + fo.new_trades(good_t, stored)
    book, _ = fo.load_orders(good_o, fo.load(d, "market_orders"))
    out = tmp_path_factory.mktemp("loaded")
    pq.write_table(_arrow(ledger, schemas.WALLET_TRANSACTIONS), out / "wallet_transactions.parquet")
    pq.write_table(_arrow(book, schemas.MARKET_ORDERS), out / "market_orders.parquet")
    con = duck(d)
    con.execute(f"CREATE OR REPLACE VIEW wallet_transactions AS SELECT * FROM read_parquet('{out}/wallet_transactions.parquet')")
    con.execute(f"CREATE OR REPLACE VIEW market_orders AS SELECT * FROM read_parquet('{out}/market_orders.parquet')")
    return d, con


def test_refreshed_period_report(spark, loaded):
    d, con = loaded
    sql = pp.period_report_sql(start=fj.REFRESH_START, end=fj.REFRESH_END)
    assert_same(fj.refreshed_period_report(spark, d), con, sql)


def test_refreshed_dashboard(spark, loaded):
    d, con = loaded
    assert_same(fj.refreshed_dashboard(spark, d), con, pp.dashboard_series_sql(fj.REFRESH_AS_OF))


def test_refreshed_item_summary(spark, loaded):
    d, con = loaded
    assert_same(fj.refreshed_item_summary(spark, d), con, ip.ITEM_SUMMARY_SQL)


def test_refreshed_open_order_totals(spark, loaded):
    d, con = loaded
    assert_same(fj.refreshed_open_order_totals(spark, d), con, ip.OPEN_ORDER_TOTALS_SQL)
