import os

import pytest

from ledgerlens.plans import item_pages, period_pages

from oracle import rows_of_spark


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_item_page_has_the_rows_of_its_parts(spark, data_dir):
    page = item_pages.item_page(spark, data_dir).cache()
    item = page.first()["type_id"]
    counts = {r["section"]: r["count"] for r in page.groupBy("section").count().collect()}
    assert counts["figures"] == 13
    assert counts["trades"] == item_pages.item_trade_listing(spark, data_dir).where(f"type_id = {item}").count()
    orders = item_pages.item_order_listing(spark, data_dir).where(f"type_id = {item}").count()
    assert counts["buy_orders"] + counts["sell_orders"] == orders


def test_page_of_an_unknown_item_has_zero_figures(spark, data_dir):
    rows = item_pages.item_page(spark, data_dir, -5).collect()
    assert {r["section"] for r in rows} == {"figures"} and rows[0]["value"] == 0


def test_period_trade_listing_is_numbered_in_time_order(spark, data_dir):
    rows = period_pages.period_trade_listing(spark, data_dir).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["transaction_date"], r["transaction_id"]) for r in rows]
    assert keys == sorted(keys) and len(rows) > 100


def test_items_of_one_trader_are_costed_as_in_the_period_report(spark, data_dir):
    ledger = spark.read.parquet(f"{data_dir}/wallet_transactions.parquet")
    single = (ledger.where("type_id is not null").groupBy("type_id").agg({"character_id": "count"})
              .join(ledger.groupBy("type_id").agg({"character_id": "max"}), "type_id")
              .join(ledger.groupBy("type_id").agg({"character_id": "min"}), "type_id")
              .where("`max(character_id)` = `min(character_id)`").select("type_id"))
    own = period_pages.period_report_by_trader(spark, data_dir).drop("character_id", "rank").join(single, "type_id")
    every = period_pages.period_report(spark, data_dir).drop("rank").join(single, "type_id")
    assert rows_of_spark(own) == rows_of_spark(every)
