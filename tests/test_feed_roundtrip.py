"""Round trip: stored rows rendered as feed replies parse back to the same rows.

The replies are made up for the test from the stored ledger and order book,
so counterparty names with '&', quotes, non-Latin letters and padding pass
through XML escaping.
"""

import datetime as dt
import os
from xml.sax.saxutils import quoteattr

import pyarrow.parquet as pq

from ledgerlens import schemas
from ledgerlens.sources import feeds

from oracle import rows_of_spark


def _attrs(pairs):
    return " ".join(f"{k}={quoteattr(str(v))}" for k, v in pairs if v is not None)


def _ts(v):
    return v.strftime("%Y-%m-%d %H:%M:%S") if v is not None else None


def _trade_row(t):
    side = {1: "buy", 0: "sell"}.get(t["transaction_type"])
    return "<row " + _attrs([
        ("transactionDateTime", _ts(t["transaction_date"])), ("transactionID", t["transaction_id"]),
        ("quantity", t["quantity"]), ("typeName", ""), ("typeID", t["type_id"]), ("price", t["price"]),
        ("clientName", t["client_name"]), ("stationID", t["station_id"]), ("transactionType", side)]) + " />"


def _order_row(o):
    bid = {"buy": "1", "sell": "0"}.get(o["order_type"])
    return "<row " + _attrs([
        ("orderID", o["order_id"]), ("stationID", o["station_id"]), ("volEntered", o["vol_entered"]),
        ("volRemaining", o["vol_remaining"]), ("orderState", o["order_state"]), ("typeID", o["type_id"]),
        ("range", o["range"]), ("price", o["price"]), ("bid", bid), ("issued", _ts(o["issued_date"]))]) + " />"


def _reply(rows):
    return ('<?xml version="1.0" encoding="UTF-8"?>\n<api version="2"><currentTime>x</currentTime>'
            '<result><rowset name="r">' + "".join(rows) + "</rowset></result></api>")


def test_stored_rows_round_trip(spark, data_root):
    d = os.path.join(data_root, "odd")
    trades = pq.read_table(os.path.join(d, "wallet_transactions.parquet")).to_pylist()
    orders = pq.read_table(os.path.join(d, "market_orders.parquet")).to_pylist()
    # Rows whose side or date cannot be written as the feed does are left out.
    trades = [t for t in trades if t["transaction_type"] in (0, 1)]
    orders = [o for o in orders if o["order_type"] in ("buy", "sell")]
    at = dt.datetime(2032, 7, 1)
    replies, rid = [], 1
    for feed, rows, render in (("WalletTransactions", trades, _trade_row), ("MarketOrders", orders, _order_row)):
        by_account = {}
        for r in rows:
            by_account.setdefault(r["character_id"], []).append(r)
        for account, mine in by_account.items():
            for i in range(0, len(mine), 150):
                replies.append((rid, account, feed, at, 200, _reply([render(r) for r in mine[i:i + 150]])))
                rid += 1
    responses = spark.createDataFrame(replies, schemas.FEED_RESPONSES)
    accounts = spark.createDataFrame(sorted({(r[1],) for r in replies}), "character_id bigint")
    accounts = accounts.selectExpr("character_id", "CAST(NULL AS STRING) AS character_name",
                                   "CAST(NULL AS BIGINT) AS key_id")
    classified = feeds.classify_responses(responses, accounts)
    got_t = feeds.parse_trade_rows(classified).select(*schemas.LEDGER_COLUMNS)
    got_o = feeds.parse_order_rows(classified).select(*schemas.BOOK_COLUMNS)
    want_t = spark.createDataFrame([tuple(t[c] for c in schemas.LEDGER_COLUMNS) for t in trades],
                                   schemas.WALLET_TRANSACTIONS)
    want_o = spark.createDataFrame([tuple(o[c] for c in schemas.BOOK_COLUMNS) for o in orders],
                                   schemas.MARKET_ORDERS)
    assert rows_of_spark(got_t) == rows_of_spark(want_t)
    assert rows_of_spark(got_o) == rows_of_spark(want_o)
    assert feeds.row_violations(classified).count() == 0
