"""Declared schemas of the stored tables, the landed feeds and parsed rows.

Tables are always read with these schemas; nothing is inferred.  Money is
DECIMAL(15,2) per unit and DECIMAL(38,2) for totals, never floating point.
"""

from pyspark.sql import types as T

PRICE = T.DecimalType(15, 2)
MONEY = T.DecimalType(38, 2)

TRADERS = T.StructType([
    T.StructField("character_id", T.LongType()),
    T.StructField("character_name", T.StringType()),
    T.StructField("key_id", T.LongType()),
])

WALLET_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("character_id", T.LongType()),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("type_id", T.LongType()),
    T.StructField("price", PRICE),
    T.StructField("client_name", T.StringType()),
    T.StructField("station_id", T.IntegerType()),
    T.StructField("transaction_type", T.IntegerType()),
])

MARKET_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("character_id", T.LongType()),
    T.StructField("issued_date", T.TimestampNTZType()),
    T.StructField("type_id", T.LongType()),
    T.StructField("price", PRICE),
    T.StructField("order_type", T.StringType()),
    T.StructField("station_id", T.IntegerType()),
    T.StructField("range", T.IntegerType()),
    T.StructField("vol_entered", T.IntegerType()),
    T.StructField("vol_remaining", T.IntegerType()),
    T.StructField("order_state", T.IntegerType()),
])

FEED_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("character_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

ITEM_LOOKUPS = T.StructType([
    T.StructField("type_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "traders": TRADERS,
    "wallet_transactions": WALLET_TRANSACTIONS,
    "market_orders": MARKET_ORDERS,
    "feed_responses": FEED_RESPONSES,
    "item_lookups": ITEM_LOOKUPS,
}

LEDGER_COLUMNS = [f.name for f in WALLET_TRANSACTIONS.fields]
BOOK_COLUMNS = [f.name for f in MARKET_ORDERS.fields]

# Arrival position of a parsed feed row: poll time, landing id, place in reply.
ARRIVAL_COLUMNS = ["observed_at", "response_id", "pos"]

PARSED_TRADE = T.StructType(
    [T.StructField("response_id", T.LongType()), T.StructField("pos", T.IntegerType()),
     T.StructField("observed_at", T.TimestampNTZType())] + list(WALLET_TRANSACTIONS.fields))

PARSED_ORDER = T.StructType(
    [T.StructField("response_id", T.LongType()), T.StructField("pos", T.IntegerType()),
     T.StructField("observed_at", T.TimestampNTZType())] + list(MARKET_ORDERS.fields))

ORDER_HISTORY = T.StructType(
    [T.StructField("order_id", T.LongType()), T.StructField("edit_timestamp", T.TimestampNTZType()),
     T.StructField("response_id", T.LongType()), T.StructField("pos", T.IntegerType())]
    + [f for f in MARKET_ORDERS.fields if f.name != "order_id"])

HISTORY_COLUMNS = [f.name for f in ORDER_HISTORY.fields]
