"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the
    schema is given up front and every later step is declarative.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wallet_transactions")


def order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_orders")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_responses")


def traders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traders")


def item_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_lookups")
