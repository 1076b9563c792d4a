"""Loading landed feed replies into the stored ledger and order book.

A load batch takes a set of landed replies and:

1. refuses bad replies with a reason (``rejects``);
2. types every row of accepted replies once and stages them (``trade_rows``,
   ``order_rows``); rows that cannot be stored go to ``row_violations``;
3. appends trades not stored yet, with the values of their first arrival
   (``ledger_additions``), and what they change in the sums of each item's
   purchases per day (``lot_days``);
4. appends the order change log (``order_history``) and the state of each order
   that it saw (``order_book``).

The ledger after a load is the given stored ledger plus the additions; the
book is the given stored book overlaid with each order's latest after-image.
Both are derived on read from append-only batch folders (:mod:`..sources.store`),
so a replayed batch rewrites its own folders and changes nothing else.
Staging the typed rows also cuts the lineage: the merge steps read files, not
a re-parse of the XML.

Arrival order is (observed_at, response_id, pos), also across batches: a reply
that lands late (larger response_id, earlier poll time) still counts as the
earlier arrival.  For trades a later batch may therefore append a row for an
already-added id whose arrival is earlier; the read takes the earliest.  For
orders, the state says when each was last seen.  A batch reads older snapshots only
for orders that it saw no later than that.  If one of them has a late snapshot, its whole
log is re-walked and written again with ``rewrite = true``; the read keeps, per
order, the rows from its latest rewrite on.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators import costing, merge
from ledgerlens.operators.filters import key_range, within
from ledgerlens.schemas import BOOK_COLUMNS, HISTORY_COLUMNS, LEDGER_COLUMNS
from ledgerlens.sources import feeds
from ledgerlens.session import list_subfolders, materialize
from ledgerlens.sources.store import TableStore, named_load

ARRIVAL = merge.ARRIVAL
LOT_COLUMNS = ["type_id", "transaction_date", "quantity", "price", "transaction_type"]
# Most partitions of the copied trade ids, and the ids that one holds before there are more.
ID_BLOCKS = 1000
IDS_A_BLOCK = 1_000_000
# Loads that read the given ids as they are: copying 12 million took 11 to 16 times as long as reading them once.
LOADS_BEFORE_COPY = 20
LOT_SUMS = ["du", "dv", "dc", "negatives"]
# Ids in a row that are compared together, and the most such runs that a load looks for at once.
IDS_A_RUN = 10_000
MOST_RUNS = 100_000


def _arrival():
    return F.struct(*[F.col(c) for c in ARRIVAL])


def _violations_of(staged: DataFrame, feed: str) -> DataFrame:
    return staged.where(F.col("reason").isNotNull()).select(
        "response_id", "pos", F.lit(feed).alias("feed"), "reason", "attribute", "raw_value")


def _stage(classified: DataFrame, feed: str) -> DataFrame:
    typed = (feeds.typed_trade_rows(classified) if feed == feeds.TRADE_FEED
             else feeds.typed_order_rows(classified))
    return (typed.withColumnRenamed("_reason", "reason").withColumnRenamed("_attribute", "attribute")
            .withColumnRenamed("_raw", "raw_value"))


# ---------------------------------------------------------------- trades ---

def additions_view(store: TableStore, before: int | None = None) -> DataFrame:
    """Trades the loads added: per id, the earliest-arriving appended row."""
    adds = store.read("ledger_additions", before=before)
    cols = [c for c in LEDGER_COLUMNS if c != "transaction_id"]
    return merge.first_arrivals(adds, "transaction_id", cols).select(*LEDGER_COLUMNS, *ARRIVAL)


def ledger_after(base_ledger: DataFrame, store: TableStore) -> DataFrame:
    """The stored ledger after all loads: given rows plus added trades.

    The added trades are resolved (earliest arrival per id) once and written,
    so reports that read the ledger from several branches do not repeat it.
    """
    return base_ledger.select(*LEDGER_COLUMNS).unionByName(
        materialize(additions_view(store).select(*LEDGER_COLUMNS)))


def _id_block(width: int) -> Column:
    return F.expr(f"transaction_id div {width}")


def stored_ids(base_ledger: DataFrame, rows: DataFrame, store: TableStore, ids_a_block: int = IDS_A_BLOCK) -> DataFrame:
    """The given ledger's trade ids, of those blocks of ids alone that ``rows`` have trades in.

    The ids are copied once per store into at most ``ID_BLOCKS`` + 1 partitions of equal id range,
    so a load reads few of them, however the ledger itself is ordered and even with one very old trade.
    """
    def split() -> DataFrame:
        low, high, count = base_ledger.agg(F.min("transaction_id"), F.max("transaction_id"), F.count("transaction_id")).first()
        width = 1 if low is None else (high - low) // min(ID_BLOCKS, count // ids_a_block + 1) + 1
        return (base_ledger.select("transaction_id", F.lit(width).alias("width"), _id_block(width).alias("block"))
                .repartitionByRange("block"))

    path = store.written_once("given_trade_ids", split, ("width", "block"))
    widths = list_subfolders(store.spark, path)
    if not widths:
        return base_ledger.select("transaction_id").where(F.lit(False))
    width = int(widths[0].split("=")[1])
    held = [int(n.split("=")[1]) for n in list_subfolders(store.spark, f"{path}/{widths[0]}")]
    met = rows.select(_id_block(width).alias("block")).where(F.col("block").between(min(held), max(held))).distinct().collect()
    ids = store.spark.read.schema("transaction_id long, width long, block long").parquet(path)
    return ids.where(F.col("block").isin([r["block"] for r in met])).select("transaction_id")


def ids_near(ids: DataFrame, rows: DataFrame, most_runs: int = MOST_RUNS) -> DataFrame:
    """Those of ``ids`` (transaction_id) that lie in the same run of ids as a trade of ``rows``.

    A load brings recent trades, so most of a long ledger is left out before it is shuffled.
    Runs are longer when the trades lie far apart, so that few enough are met to be broadcast.
    """
    width = IDS_A_RUN
    while True:
        met = materialize(rows.where(F.col("transaction_id").isNotNull()).select(_id_block(width).alias("run")).distinct())
        if met.count() <= most_runs:
            return ids.withColumn("run", _id_block(width)).join(F.broadcast(met), "run", "left_semi").select("transaction_id")
        width *= 100


def merge_trade_batch(good_rows: DataFrame, base_ledger: DataFrame, store: TableStore,
                      batch_id: int) -> None:
    """Append this batch's new trades (first write wins, judged across batches)."""
    bounds = key_range(good_rows, "transaction_id")
    given_ids = stored_ids(base_ledger, good_rows, store) if batch_id >= LOADS_BEFORE_COPY else base_ledger.select("transaction_id")
    stored = within(given_ids, "transaction_id", bounds)
    candidates = merge.new_trades(good_rows, ids_near(stored, good_rows))
    earlier = within(store.read("ledger_additions", before=batch_id), "transaction_id", bounds)
    # The struct starts with the arrival, so the least one is the row that readers take so far.
    prior = earlier.groupBy("transaction_id").agg(F.min(F.struct(*ARRIVAL, *LOT_COLUMNS)).alias("_prior"))
    first = F.struct(*[F.col("_prior")[c] for c in ARRIVAL])
    keep = materialize(candidates.join(prior, "transaction_id", "left")
                       .where(F.col("_prior").isNull() | (_arrival() < first)))
    store.write("ledger_additions", batch_id, keep)
    replaced = keep.where(F.col("_prior").isNotNull()).select("_prior.*")
    store.write("lot_days", batch_id, _lot_days(keep).unionByName(_lot_days(replaced, -1)))


def _lot_days(trades: DataFrame, sign: int = 1) -> DataFrame:
    """Day sums of the purchases in ``trades``; with ``sign`` -1, what takes them back."""
    lots = trades.where(costing.counted_condition() & (F.col("transaction_type") == costing.BUY))
    sums = costing.day_sums(lots.withColumn("day", F.to_date("transaction_date")))
    return sums.select("type_id", "day", *[(F.col(c) * sign).cast(sums.schema[c].dataType).alias(c) for c in LOT_SUMS])


def lot_days_after(base_ledger: DataFrame, store: TableStore) -> DataFrame:
    """Per item and day, the sums of all purchases after the loads, as costing takes them.

    Those of the given ledger are written once per store.  Loads add what they change.
    """
    given = store.spark.read.parquet(store.written_once("given_lot_days", lambda: _lot_days(base_ledger)))
    sums = given.unionByName(store.read("lot_days")).groupBy("type_id", "day").agg(
        *[F.sum(c).cast(given.schema[c].dataType).alias(c) for c in LOT_SUMS])
    return sums.where("dc > 0")


# ---------------------------------------------------------------- orders ---

def history_view(store: TableStore, before: int | None = None) -> DataFrame:
    """The change log: per order, rows from its latest full rewrite onwards."""
    h = store.read("order_history", before=before, with_batch=True)
    last_rw = h.where(F.col("rewrite")).groupBy("order_id").agg(F.max("batch").alias("_rb"))
    return (h.join(last_rw, "order_id", "left")
            .where(F.col("_rb").isNull() | (F.col("batch") >= F.col("_rb")))
            .select(*HISTORY_COLUMNS))


def book_after(base_book: DataFrame, store: TableStore, before: int | None = None) -> DataFrame:
    """The order book after all loads (below batch ``before`` when given)."""
    return merge.book_from_history(base_book, history_view(store, before))


def order_states(store: TableStore, before: int | None = None) -> DataFrame:
    """Each order that the loads saw, as it last was, with that arrival and the batch that wrote it."""
    rows = store.read("order_book", before=before, with_batch=True)
    columns = [c for c in rows.columns if c != "order_id"]
    last = rows.groupBy("order_id").agg(F.max_by(F.struct(*columns), "batch").alias("_last"))
    return last.select("order_id", *[F.col("_last")[c].alias(c) for c in columns])


def stored_book(base_book: DataFrame, store: TableStore, before: int | None = None) -> DataFrame:
    """The order book as the loads (below batch ``before`` when given) left it."""
    return _overlay(base_book, order_states(store, before))


def _overlay(base_book: DataFrame, states: DataFrame) -> DataFrame:
    untouched = base_book.join(states.select("order_id"), "order_id", "left_anti")
    return untouched.select(*BOOK_COLUMNS).unionByName(states.select(*BOOK_COLUMNS))


def snapshots_view(store: TableStore, before: int | None = None, with_batch: bool = False) -> DataFrame:
    """Good order snapshots staged by the loads."""
    rows = store.read("order_rows", before=before, with_batch=with_batch)
    cols = feeds.ORDER_ROW_COLUMNS + (["batch"] if with_batch else [])
    return rows.where(F.col("reason").isNull()).select(*cols)


def earlier_snapshots(store: TableStore, batch_id: int, orders: DataFrame) -> DataFrame:
    """Snapshots of ``orders`` (order_id) from the batches before ``batch_id``."""
    old = within(snapshots_view(store, before=batch_id), "order_id", key_range(orders, "order_id"))
    return old.join(orders, "order_id", "left_semi")


def merge_order_batch(base_book: DataFrame, store: TableStore, batch_id: int) -> None:
    """Append the change log of this batch's staged snapshots, and the state of their orders after it."""
    this = snapshots_view(store, before=batch_id + 1, with_batch=True).where(F.col("batch") == batch_id).drop("batch")
    bounds = key_range(this, "order_id")
    base = within(base_book, "order_id", bounds)
    states = materialize(within(order_states(store, before=batch_id), "order_id", bounds))
    seen = states.select("order_id", _arrival().alias("_seen"))

    def seen_first(rows: DataFrame) -> DataFrame:
        return rows.groupBy("order_id").agg(F.min(_arrival()).alias("_first")).join(seen, "order_id")

    # Orders with a snapshot that is late or that an earlier batch has, too.
    unsure = materialize(seen_first(this).where(F.col("_first") <= F.col("_seen")).select("order_id"))
    if unsure.isEmpty():
        parts = [(this, _overlay(base, states), False)]
    else:
        old = earlier_snapshots(store, batch_id, unsure)
        # (response_id, pos) identifies a snapshot; a rerun of the same replies brings no new ones.
        new = this.join(old.select("response_id", "pos"), ["response_id", "pos"], "left_anti")
        late = materialize(seen_first(new).where(F.col("_first") < F.col("_seen")).select("order_id"))
        all_late = (old.unionByName(new).join(late, "order_id", "left_semi").dropDuplicates(["response_id", "pos"]))
        parts = [(new.join(late, "order_id", "left_anti"), _overlay(base, states), False), (all_late, base, True)]
    changes, after = [], []
    for snapshots, book, rewrite in parts:
        stored = book.join(snapshots.select("order_id"), "order_id", "left_semi")
        changes.append(merge.change_history(snapshots, stored).withColumn("rewrite", F.lit(rewrite)))
        last = snapshots.groupBy("order_id").agg(F.max(_arrival()).alias("_last"))
        after.append(merge.upsert_orders(snapshots, stored).join(last, "order_id").select(*BOOK_COLUMNS, "_last.*"))
    store.write("order_history", batch_id, reduce(DataFrame.unionByName, changes))
    store.write("order_book", batch_id, reduce(DataFrame.unionByName, after))


# ------------------------------------------------------------------ jobs ---

def load_feeds(responses: DataFrame, traders: DataFrame, base_ledger: DataFrame | None,
               base_book: DataFrame | None, store: TableStore, load_id: str | None = None) -> int:
    """One scheduled load of every registered account: trades first, then orders.

    Returns the number of the load's batch in ``store``.  Each load gets a new
    one; repeat a failed load with its ``load_id`` to write over what it left.

    Pass ``base_ledger=None`` or ``base_book=None`` to skip that feed.  Refused
    replies and bad rows of the loaded feeds go to quarantine.  A load that is
    finished and merged with others isn't repeated.
    """
    load_id = load_id or uuid.uuid4().hex
    batch_id = store.claim_batch(load_id)
    if batch_id <= store.merged_upto("loads"):
        return batch_id
    wanted = ([feeds.TRADE_FEED] if base_ledger is not None else []) + \
             ([feeds.ORDER_FEED] if base_book is not None else [])
    # Parse the XML once: stage every reply with its reason and rows, then read it back.
    scope = responses if len(wanted) == 2 else responses.where(F.col("feed").isin(*wanted))
    store.write("replies", batch_id, feeds.classify_responses(scope, traders))
    classified = store.read("replies", with_batch=True).where(F.col("batch") == batch_id).drop("batch")
    store.write("rejects", batch_id, feeds.feed_rejects(classified))
    violations = []
    if base_ledger is not None:
        store.write("trade_rows", batch_id, _stage(classified, feeds.TRADE_FEED))
        violations.append(_violations_of(store.read("trade_rows", with_batch=True)
                                         .where(F.col("batch") == batch_id), feeds.TRADE_FEED))
    if base_book is not None:
        store.write("order_rows", batch_id, _stage(classified, feeds.ORDER_FEED))
        violations.append(_violations_of(store.read("order_rows", with_batch=True)
                                         .where(F.col("batch") == batch_id), feeds.ORDER_FEED))
    bad = violations[0]
    for v in violations[1:]:
        bad = bad.unionByName(v)
    store.write("row_violations", batch_id, bad)
    if base_ledger is not None:
        good = (store.read("trade_rows", with_batch=True).where(F.col("batch") == batch_id)
                .where(F.col("reason").isNull()).select(*feeds.TRADE_ROW_COLUMNS))
        merge_trade_batch(good, base_ledger, store, batch_id)
    if base_book is not None:
        merge_order_batch(base_book, store, batch_id)
    store.write("finished_loads", batch_id, named_load(store.spark, load_id))
    return batch_id


def load_new_replies(responses: DataFrame, traders: DataFrame, base_ledger: DataFrame, base_book: DataFrame,
                     store: TableStore, name: str) -> None:
    """Load those of ``responses`` that no finished load has; without any, the store stays as it is.

    ``name`` names the run.  If it stopped halfway, repeating it writes over
    what it left.
    """
    finished = store.read("finished_loads", with_batch=True)
    bounds = key_range(responses, "response_id")
    loaded = (within(store.read("replies", with_batch=True).select("response_id", "batch"), "response_id", bounds)
              .join(finished, "batch", "left_semi"))
    fresh = responses.join(loaded, "response_id", "left_anti")
    if not fresh.isEmpty():
        earlier = finished.where(F.substring_index("load_id", "/", 1) == name).count()
        load_feeds(fresh, traders, base_ledger, base_book, store, f"{name}/{earlier}")
