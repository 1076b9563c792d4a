"""Small hand-worked ledger and order book (made up for the tests).

Every expected figure in the tests was worked out by hand from the costing
and position rules; the comments name the case each row exercises.
"""

import datetime as dt
from decimal import Decimal

from ledgerlens import schemas


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


# (transaction_id, type_id, date, side, quantity, price)
LEDGER = [
    (1, 1, "2024-01-08 09:00:00", 1, 10, "5.00"),   # lot used in part
    (2, 1, "2024-01-09 09:00:00", 1, 10, "6.00"),   # lot used on two days
    (3, 1, "2024-01-10 00:00:00", 0, 15, "10.00"),  # start is inclusive
    (4, 1, "2024-01-11 00:00:00", 0, 2, "11.00"),   # end is exclusive
    (5, 2, "2024-01-09 10:00:00", 1, 5, "1.00"),    # passes <=, contributes 0 units
    (6, 2, "2024-01-10 10:00:00", 0, 5, "4.00"),
    (7, 2, "2024-01-10 18:00:00", 1, 5, "3.00"),    # bought after the sale
    (8, 3, "2024-01-07 12:00:00", 1, 3, "2.00"),    # Sunday: previous week
    (9, 3, "2024-01-10 12:00:00", 0, 5, "7.00"),    # oversold
    (10, 4, "2024-01-10 13:00:00", 0, 4, "2.50"),   # never bought
    (11, 5, "2024-01-09 08:00:00", 1, 10, "1.00"),  # tied lot
    (12, 5, "2024-01-09 08:00:00", 1, 10, "2.00"),  # tied lot
    (13, 5, "2024-01-10 14:00:00", 0, 15, "3.00"),  # tie understates cost
    (14, 6, "2024-01-09 08:00:00", 1, 10, "1.00"),  # tied lot
    (15, 6, "2024-01-09 08:00:00", 1, 10, "2.00"),  # tied lot
    (16, 6, "2024-01-10 15:00:00", 0, 5, "3.00"),   # tie drops the item
    (17, 7, "2024-01-10 16:00:00", 1, 2, "8.00"),   # never sold
]

# (order_id, type_id, order_type, order_state, price, vol_entered, vol_remaining)
BOOK = [
    (101, 1, "sell", 0, "12.00", 5, 2),
    (102, 1, "buy", 0, "4.00", 10, 10),
    (103, 1, "sell", 2, "10.00", 15, 0),   # listed, not counted
    (104, 8, "sell", 0, "9.00", 3, 3),     # item with orders only
    (105, 7, "sell", 0, "9.00", 2, 0),     # active with no volume
    (106, 2, "buy", 3, "1.00", 5, 5),      # cancelled
]


def ledger_df(spark, rows=LEDGER):
    data = [(tid, 90000001, ts(d), q, typ, Decimal(p), "client", 60000001, side)
            for (tid, typ, d, side, q, p) in rows]
    return spark.createDataFrame(data, schemas.WALLET_TRANSACTIONS)


def book_df(spark, rows=BOOK):
    data = [(oid, 90000001, ts("2024-01-05 00:00:00"), typ, Decimal(p), side, 60000001, 0,
             ve, vr, st) for (oid, typ, side, st, p, ve, vr) in rows]
    return spark.createDataFrame(data, schemas.MARKET_ORDERS)
