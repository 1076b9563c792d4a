"""Merging feed rows into the stored tables.

Trades: first write wins.  A trade already stored is never changed; among
feed rows of a new trade, the first arrival by (observed_at, response_id,
pos) gives its values.

Orders: a known order keeps all stored columns except price, vol_remaining
and order_state, which take the values of its last-arriving snapshot (nulls
included).  A new order takes its first snapshot's values for the other
columns.  The change log holds one after-image per first sight and per real
change of (price, vol_remaining, order_state), nulls comparing equal.

All steps are keyed aggregations (``min_by`` / ``max_by`` with partial
aggregation) or joins on the ids; the previous snapshot of an order comes
from a distributed lag (:func:`..ordering.previous_in_group`), so a busy order
never sorts in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import previous_in_group
from ledgerlens.schemas import BOOK_COLUMNS, HISTORY_COLUMNS, LEDGER_COLUMNS

ARRIVAL = ["observed_at", "response_id", "pos"]
MUTABLE = ["price", "vol_remaining", "order_state"]
FROZEN = [c for c in BOOK_COLUMNS if c not in MUTABLE and c != "order_id"]


def _arrival():
    return F.struct(*[F.col(c) for c in ARRIVAL])


def first_arrivals(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per ``key``: the values of its first arrival plus that arrival's position."""
    payload = F.struct(*[F.col(c) for c in columns + ARRIVAL])
    agg = rows.groupBy(key).agg(F.min_by(payload, _arrival()).alias("_first"))
    return agg.select(key, *[F.col("_first")[c].alias(c) for c in columns + ARRIVAL])


def new_trades(trade_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Trades of ``trade_rows`` not yet stored, each with its first arrival's values.

    Returns the ledger columns plus the arrival columns of the winning row.
    The anti join runs before the per-id aggregation so stored ids never
    reach the aggregation.
    """
    cols = [c for c in LEDGER_COLUMNS if c != "transaction_id"]
    fresh = trade_rows.join(stored.select("transaction_id"), "transaction_id", "left_anti")
    return first_arrivals(fresh, "transaction_id", cols).select(*LEDGER_COLUMNS, *ARRIVAL)


def upsert_orders(snapshots: DataFrame, stored: DataFrame) -> DataFrame:
    """The whole order book after applying ``snapshots`` to ``stored``."""
    frozen = F.struct(*[F.col(c) for c in FROZEN])
    mutable = F.struct(*[F.col(c) for c in MUTABLE])
    snap = snapshots.groupBy("order_id").agg(F.min_by(frozen, _arrival()).alias("_f"),
                                             F.max_by(mutable, _arrival()).alias("_m"))
    st = stored.select("order_id", F.struct(*[F.col(c) for c in FROZEN]).alias("_sf"),
                       F.struct(*[F.col(c) for c in MUTABLE]).alias("_sm"), F.lit(True).alias("_stored"))
    j = st.join(snap, "order_id", "full")
    f = F.when(F.col("_stored").isNotNull(), F.col("_sf")).otherwise(F.col("_f"))
    m = F.when(F.col("_m").isNotNull(), F.col("_m")).otherwise(F.col("_sm"))
    j = j.select("order_id", f.alias("_F"), m.alias("_M"))
    out = {"order_id": F.col("order_id")}
    out.update({c: F.col("_F")[c] for c in FROZEN})
    out.update({c: F.col("_M")[c] for c in MUTABLE})
    return j.select(*[out[c].alias(c) for c in BOOK_COLUMNS])


def change_history(snapshots: DataFrame, stored: DataFrame, written: bool = False) -> DataFrame:
    """After-images for each first sight and each real change, in arrival order.

    Each order's snapshots are walked in arrival order from its stored row (if
    any); a snapshot gives a row when the order was unknown before it, or when
    its (price, vol_remaining, order_state) differ from the current values.
    Set ``written`` when ``snapshots`` are read from files.
    """
    mutable = F.struct(*[F.col(c) for c in MUTABLE])
    st = stored.select("order_id", F.struct(*[F.col(c) for c in FROZEN]).alias("_sf"),
                       mutable.alias("_sm"))
    s = snapshots.select("order_id", *ARRIVAL, *FROZEN, *MUTABLE).withColumn("_cur", mutable)
    # The previous snapshot's values, split so one busy order never sorts in one task.
    s = previous_in_group(s, ["order_id"], ARRIVAL, "_cur", "_prev", written=written)
    first = s.groupBy("order_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in FROZEN]), _arrival()).alias("_firstf"))
    s = s.join(first, "order_id").join(st, "order_id", "left")
    before = F.coalesce(F.col("_prev"), F.col("_sm"))
    first_sight = F.col("_prev").isNull() & F.col("_sm").isNull() & F.col("_sf").isNull()
    changed = ~F.col("_cur").eqNullSafe(before)
    keep = s.where(first_sight | changed)
    fro = F.when(F.col("_sf").isNotNull(), F.col("_sf")).otherwise(F.col("_firstf"))
    keep = keep.withColumn("_fro", fro)
    out = {"order_id": F.col("order_id"), "edit_timestamp": F.col("observed_at"),
           "response_id": F.col("response_id"), "pos": F.col("pos")}
    out.update({c: F.col("_fro")[c] for c in FROZEN})
    out.update({c: F.col(c) for c in MUTABLE})
    return keep.select(*[out[c].alias(c) for c in HISTORY_COLUMNS])


def book_from_history(stored: DataFrame, history: DataFrame) -> DataFrame:
    """Stored book overlaid with each order's latest after-image (by arrival)."""
    h = history.withColumnRenamed("edit_timestamp", "observed_at")
    latest = h.groupBy("order_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in BOOK_COLUMNS if c != "order_id"]),
                 _arrival()).alias("_l"))
    latest = latest.select("order_id", *[F.col("_l")[c].alias(c) for c in BOOK_COLUMNS if c != "order_id"])
    untouched = stored.join(latest.select("order_id"), "order_id", "left_anti")
    return untouched.select(*BOOK_COLUMNS).unionByName(latest.select(*BOOK_COLUMNS))
