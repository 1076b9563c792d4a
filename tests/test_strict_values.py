"""Bodies and values that must be refused; all texts are made up for the test."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerlens.sources import catalog, feeds

ROW = '<row transactionID="1" quantity="5" price="1.00" transactionDateTime="2032-06-01 10:00:00"/>'
GOOD = f"<api><result><rowset>{ROW}</rowset></result></api>"


def reason_of(spark, body):
    time = dt.datetime(2032, 6, 1)
    replies = spark.createDataFrame([(1, 7, feeds.TRADE_FEED, time, 200, body)],
                                    "response_id long, character_id long, feed string, observed_at timestamp_ntz, "
                                    "http_status int, body string")
    return feeds.classify_responses(replies, spark.createDataFrame([(7,)], "character_id long"), 1)


@pytest.mark.parametrize("body, reason", [
    (GOOD, None),
    ('<?xml version="1.0"?>\n' + GOOD + "\n<!-- end -->\n", None),
    (GOOD + "text", "bad_xml"),
    (GOOD + "<more/>", "bad_xml"),
    (GOOD + GOOD, "bad_xml"),
    ("<api/>", "no_result"),
    ("<api><Result><rowset/></Result></api>", "no_result"),
    ("<api><result><RowSet/></result></api>", "no_rowset"),
    (GOOD + "<!-- </api> <api> -->", None),
    (GOOD.replace("<api>", "<api><note><![CDATA[</api>]]></note>"), None),
    ("<rowset><result><rowset/><rowset/></result></rowset>", None),
    ("<?xml version='1.0'?><!DOCTYPE api><api><result><rowset/></result></api><!-- </api> -->", None),
    ("<api><Result><rowset/></Result><x><result/></x></api>", "no_result"),
    ("<api><result/></api>", "no_rowset"),
    (GOOD + "</api>", "bad_xml"),
    ('<api x="1"/><b></api>', "bad_xml"),
])
def test_replies(spark, body, reason):
    assert reason_of(spark, body).first()["reason"] == reason


@pytest.mark.parametrize("case_sensitive", ["false", "true"])
def test_names_count_only_as_written(spark, case_sensitive):
    rows = """<row TransactionID="5" price='1'/><Row transactionID="6"/><row clientName="a Price='2'" transactionID="7" PRICE="3"/>"""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", case_sensitive)
    try:
        got = feeds.typed_trade_rows(reason_of(spark, GOOD.replace(ROW, rows))).orderBy("pos").collect()
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)
    assert [(r.pos, r.transaction_id, r.price, r.client_name, r["_reason"]) for r in got] == [
        (0, None, D("1.00"), None, "missing_id"), (1, 7, None, "a Price='2'", None)]


@pytest.mark.parametrize("old, new, column, value", [
    ('"2032-06-01 10:00:00"', '"2032-06-01 10:00:60"', "transaction_date", "bad"),
    ('quantity="5"', 'quantity="5&#10;"', "quantity", "bad"),
    ('quantity="5"', 'quantity="+5"', "quantity", 5),
    ('price="1.00"', 'price="0.0049999999999999999999999"', "price", D("0.00")),
    ('price="1.00"', 'price="0.005"', "price", D("0.01")),
])
def test_values(spark, old, new, column, value):
    row = feeds.typed_trade_rows(reason_of(spark, GOOD.replace(old, new))).first()
    assert row["_reason"] == "bad_value" if value == "bad" else row[column] == value


@pytest.mark.parametrize("body, name, found", [
    ('[{"typeName":"X"}]', "X", True),
    ('{"typeName":"X"}', None, False),
    ('[{"typeName":"A"}] junk', None, False),
    ("[{'typeName':'A'}]", None, False),
    ('[{"typeName":5}]', None, True),
    ('[{"typeName":"A"},5]', "A", True),
    ('["a",{"typeName":"B"}]', None, True),
    ("[]", None, False),
    ('[{"typeName":"A"}]] junk', None, False),
    ('[{"typeName":"A"}],"w":[1]', None, False),
    ('[{"typeName":"A","typeName":"B"}]', None, False),
])
def test_catalog_bodies(spark, body, name, found):
    lookups = spark.createDataFrame([(1, 200, body)], "type_id long, http_status int, body string")
    assert tuple(catalog.load_item_catalog(lookups).first()) == (1, name, found)
