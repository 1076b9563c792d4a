"""Jobs over the landed feed replies: quarantine, parsing, loads and their audits.

Jobs that load (``ingest_*``, ``rebuild_*``, ``refreshed_*``,
``account_load_summary``) write to a fresh run folder under the session's
checkpoint root and report from what they wrote.  The other jobs are pure
views over the replies and the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions import calendar, money
from ledgerlens.operators import merge, positions, quality, reports
from ledgerlens.operators.filters import key_range, within
from ledgerlens.operators.ordering import previous_in_group, running_max_before
from ledgerlens.operators.costing import BUY, SELL
from ledgerlens.plans import loading, period_pages
from ledgerlens.schemas import BOOK_COLUMNS, LEDGER_COLUMNS
from ledgerlens.session import materialize, new_run_folder
from ledgerlens.sources import catalog, feeds, tables
from ledgerlens.sources.store import TableStore

BOOK_AS_OF = "2032-06-10 00:00:00"
REFRESH_START = "2032-06-01"
REFRESH_END = "2032-07-01"
REFRESH_AS_OF = "2032-07-01"


def _classified(spark, data_dir):
    return feeds.classify_responses(tables.responses(spark, data_dir), tables.traders(spark, data_dir))


def _store(spark, purpose, root=None):
    """The store at ``root``, which lasts from load to load, or a fresh one."""
    return TableStore(spark, root or new_run_folder(spark, purpose))


# ------------------------------------------------------------ parsing ---

def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed reply a load must refuse, with the first reason that applies."""
    return feeds.feed_rejects(_classified(spark, data_dir))


def parse_trade_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trade rows of accepted replies with their arrival position."""
    return feeds.parse_trade_rows(_classified(spark, data_dir))


def parse_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order snapshots of accepted replies with their arrival position."""
    return feeds.parse_order_rows(_classified(spark, data_dir))


def row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of accepted replies that cannot be stored, with the offending attribute.

    Both feeds' rows come from one parse: the classified replies are written
    once and read by the trade and the order branch.
    """
    return feeds.row_violations(materialize(_classified(spark, data_dir)))


def duplicate_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies that landed more than once, with the id of the first landing."""
    return quality.duplicate_landings(tables.responses(spark, data_dir))


# -------------------------------------------------------------- loads ---

def run_trade_load(spark: SparkSession, data_dir: str, base_ledger: DataFrame | None = None,
                   purpose: str = "trade-load", store_root: str | None = None) -> TableStore:
    """Load every landed trade reply; returns the store."""
    store = _store(spark, purpose, store_root)
    base = base_ledger if base_ledger is not None else tables.ledger(spark, data_dir)
    loading.load_feeds(tables.responses(spark, data_dir), tables.traders(spark, data_dir), base, None, store)
    return store


def run_order_load(spark: SparkSession, data_dir: str, base_book: DataFrame | None = None,
                   purpose: str = "order-load", store_root: str | None = None) -> TableStore:
    """Load every landed order reply; returns the store."""
    store = _store(spark, purpose, store_root)
    base = base_book if base_book is not None else tables.order_book(spark, data_dir)
    loading.load_feeds(tables.responses(spark, data_dir), tables.traders(spark, data_dir), None, base, store)
    return store


def run_full_load(spark: SparkSession, data_dir: str, purpose: str = "load",
                  store_root: str | None = None) -> tuple[TableStore, int]:
    """The scheduled load: all registered accounts, trades then orders; returns the store and the load's batch."""
    store = _store(spark, purpose, store_root)
    batch = loading.load_feeds(tables.responses(spark, data_dir), tables.traders(spark, data_dir),
        tables.ledger(spark, data_dir), tables.order_book(spark, data_dir), store)
    return store, batch


def ingest_trade_feed(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load the landed trade feeds; returns the trades that loads into this store added to the ledger."""
    store = run_trade_load(spark, data_dir, store_root=store_root)
    return loading.additions_view(store).select(*LEDGER_COLUMNS)


def ingest_order_feed(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Upsert the landed order snapshots; returns the whole book after the load."""
    store = run_order_load(spark, data_dir, store_root=store_root)
    return loading.stored_book(tables.order_book(spark, data_dir), store)


def order_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log the order load appends: first sights and real changes."""
    store = run_order_load(spark, data_dir)
    return loading.history_view(store)


def _empty(spark, schema):
    return spark.createDataFrame([], schema)


def rebuild_ledger_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger the landed feeds alone can rebuild, written to a new table."""
    store = run_trade_load(spark, data_dir, _empty(spark, schemas.WALLET_TRANSACTIONS), "rebuild-ledger")
    store.write("rebuilt_ledger", 0, loading.additions_view(store), schemas.WALLET_TRANSACTIONS)
    return store.read("rebuilt_ledger", schema=schemas.WALLET_TRANSACTIONS)


def rebuild_order_book_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order book and change log rebuilt from the landed order feeds alone."""
    empty = _empty(spark, schemas.MARKET_ORDERS)
    store = run_order_load(spark, data_dir, empty, "rebuild-book")
    store.write("rebuilt_book", 0, loading.book_after(empty, store), schemas.MARKET_ORDERS)
    return store.read("rebuilt_book", schema=schemas.MARKET_ORDERS)


def order_book_as_of(spark: SparkSession, data_dir: str, as_of=BOOK_AS_OF) -> DataFrame:
    """The book as it stood at ``as_of``: stored rows plus snapshots observed by then."""
    snaps = parse_order_rows(spark, data_dir).where(
        F.col("observed_at") <= F.lit(as_of).cast("timestamp_ntz"))
    return merge.upsert_orders(snaps, tables.order_book(spark, data_dir))


def order_exposure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and remaining value of active buy and sell orders at the end of every day of the feeds."""
    book = tables.order_book(spark, data_dir)
    changes = merge.change_history(materialize(parse_order_rows(spark, data_dir)), book, written=True)
    polled = tables.responses(spark, data_dir).select(F.to_date("observed_at").alias("day"))
    days = calendar.spanning_periods(polled, "day").select(F.col("period_start").alias("day"))
    return positions.open_orders_by_day(book, changes, days)


# ------------------------------------------------------------- audits ---

def stale_active_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active orders in the loaded book that their account's latest accepted poll no longer lists."""
    classified = materialize(_classified(spark, data_dir).where(F.col("reason").isNull() & (F.col("feed") == feeds.ORDER_FEED)))
    snaps = materialize(feeds.parse_order_rows(classified))
    book = merge.upsert_orders(snaps, tables.order_book(spark, data_dir))
    latest = (classified.groupBy("character_id")
              .agg(F.max(F.struct("observed_at", "response_id"))["response_id"].alias("latest_response")))
    listed = snaps.select(F.col("response_id").alias("latest_response"), "order_id").distinct()
    last_seen = snaps.groupBy("order_id").agg(F.max("observed_at").alias("last_seen"))
    active = book.where(F.col("order_state") == 0).select("order_id", "character_id", "type_id")
    return (active.join(latest, "character_id")
            .join(listed, ["latest_response", "order_id"], "left_anti")
            .join(last_seen, "order_id", "left")
            .select("order_id", "character_id", "type_id", "last_seen"))


def trade_feed_gaps(spark: SparkSession, data_dir: str, reach_days: int = 3, most_rows: int = 200) -> DataFrame:
    """Times for which an account's trades may be missing, because no poll of its trade feed reached back that far.

    A poll lists the trades of the last ``reach_days``, newest first, but at
    most ``most_rows``; a full one reaches back only to its last dated trade.
    """
    polls = materialize(_classified(spark, data_dir).where(F.col("reason").isNull() & (F.col("feed") == feeds.TRADE_FEED)))
    oldest = (feeds.parse_trade_rows(polls).where(F.col("transaction_date").isNotNull())
              .groupBy("response_id").agg(F.max_by("transaction_date", "pos").alias("oldest")))
    whole = F.col("observed_at") - F.make_dt_interval(F.lit(reach_days))
    listed = F.when(F.size("rows") >= most_rows, F.col("oldest"))
    spans = polls.join(oldest, "response_id", "left").select(
        "character_id", F.least("observed_at", F.greatest(whole, listed)).alias("span_start"),
        F.col("observed_at").alias("span_end"))
    return quality.uncovered_times(spans)


def feed_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and feed: replies, failures by kind, last good poll, late landings."""
    c = _classified(spark, data_dir).drop("rows")
    # Running max of poll time over earlier landings, as a distributed prefix
    # scan: one busy account's polls never sort in a single task.
    c = running_max_before(c, ["character_id", "feed"], "response_id", "observed_at", "_seen_before")
    c = c.withColumn("_late", F.coalesce(F.col("observed_at") < F.col("_seen_before"), F.lit(False)))
    r = F.col("reason")
    return (c.groupBy("character_id", "feed")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count(F.when(r.isNull(), 1)).alias("accepted"),
                 F.count(F.when(r == "http_error", 1)).alias("http_errors"),
                 F.count(F.when(r.isin("no_body", "bad_xml", "no_result", "no_rowset"), 1)).alias("bad_bodies"),
                 F.count(F.when(r == "unregistered_account", 1)).alias("unregistered"),
                 F.max(F.when(r.isNull(), F.col("observed_at"))).alias("last_ok"),
                 F.count(F.when(F.col("_late"), 1)).alias("late_landed")))


def _daily_sides(df: DataFrame) -> DataFrame:
    value = F.col("price") * F.col("quantity")
    return (df.where(F.col("transaction_date").isNotNull())
            .groupBy(F.to_date("transaction_date").alias("day"))
            .agg(F.sum(F.when(F.col("transaction_type") == BUY, value)).alias("b"),
                 F.sum(F.when(F.col("transaction_type") == SELL, value)).alias("s"),
                 F.count(F.lit(1)).alias("n")))


def restated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose bought or sold totals a feed load changes, before and after."""
    base = tables.ledger(spark, data_dir)
    rows = materialize(parse_trade_rows(spark, data_dir))
    added = materialize(merge.new_trades(rows, within(base, "transaction_id",
                                                      key_range(rows, "transaction_id"))))
    add = _daily_sides(added)
    # Only days the load touches are read from the stored ledger.
    days = key_range(added.where(F.col("transaction_date").isNotNull()), "transaction_date")
    lo_hi = (None, None) if days[0] is None else (
        days[0].replace(hour=0, minute=0, second=0, microsecond=0), days[1].replace(hour=23, minute=59, second=59, microsecond=999_999))
    before = _daily_sides(within(base, "transaction_date", lo_hi)).join(add.select("day"), "day", "left_semi")
    j = add.join(before.select("day", F.col("b").alias("b0"), F.col("s").alias("s0")), "day", "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    out = j.select("day", money.money(z("b0")).alias("bought_before"),
                   money.money(z("b0") + z("b")).alias("bought_after"),
                   money.money(z("s0")).alias("sold_before"),
                   money.money(z("s0") + z("s")).alias("sold_after"),
                   F.col("n").cast("bigint").alias("added_trades"))
    return out.where((F.col("bought_before") != F.col("bought_after"))
                     | (F.col("sold_before") != F.col("sold_after")))


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order seen in the feeds: first and last sight, changes, reprices and final state."""
    base = tables.order_book(spark, data_dir)
    snaps = materialize(parse_order_rows(spark, data_dir))
    history = merge.change_history(snaps, base, written=True)
    book = merge.upsert_orders(snaps, base)
    seen = snaps.groupBy("order_id").agg(F.min("observed_at").alias("first_seen"),
                                         F.max("observed_at").alias("last_seen"))
    h = history.select("order_id", "edit_timestamp", "response_id", "pos", "price",
                       F.struct("price").alias("_p"))
    h = previous_in_group(h, ["order_id"], ["edit_timestamp", "response_id", "pos"], "_p", "_prev")
    h = h.join(base.select("order_id", F.col("price").alias("_stored_price"), F.lit(True).alias("_st")),
               "order_id", "left")
    prev = F.when(F.col("_prev").isNotNull(), F.col("_prev")["price"]).otherwise(F.col("_stored_price"))
    has_prev = F.col("_prev").isNotNull() | F.col("_st").isNotNull()
    h = h.select("order_id", (has_prev & ~F.col("price").eqNullSafe(prev)).alias("_repriced"))
    counts = h.groupBy("order_id").agg(F.count(F.lit(1)).alias("changes"),
                                       F.count(F.when(F.col("_repriced"), 1)).alias("reprices"))
    return (seen.join(counts, "order_id", "left")
            .join(book.select("order_id", F.col("order_state").alias("final_state"),
                              F.col("vol_remaining").alias("final_remaining")), "order_id", "left")
            .select("order_id", "first_seen", "last_seen",
                    F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"),
                    F.coalesce("reprices", F.lit(0)).cast("bigint").alias("reprices"),
                    "final_state", "final_remaining"))


_COMPARED = ["character_id", "transaction_date", "quantity", "type_id", "price", "client_name",
             "station_id", "transaction_type"]


def trade_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose values differ from the kept ones (stored, or first arrival).

    The parsed rows are written once and read twice: once for the first
    arrival of each new trade (a keyed ``min_by`` aggregation, partial before
    the shuffle) and once for the comparison.
    """
    rows = materialize(parse_trade_rows(spark, data_dir))
    # Stored rows are read only within the feed's id range.
    base = within(tables.ledger(spark, data_dir), "transaction_id", key_range(rows, "transaction_id"))
    kept = base.select(*LEDGER_COLUMNS).unionByName(merge.new_trades(rows, base).select(*LEDGER_COLUMNS))
    k = kept.select("transaction_id", F.struct(*[F.col(c) for c in _COMPARED]).alias("_kept"))
    j = rows.join(k, "transaction_id")
    diffs = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_kept")[c]), F.lit(c))
                                      for c in _COMPARED]))
    return (j.select("transaction_id", "response_id", "pos", diffs.alias("_d"),
                     F.col("_kept")["price"].alias("kept_price"), F.col("price").alias("feed_price"))
            .where(F.size("_d") > 0)
            .select("transaction_id", "response_id", "pos", F.array_join("_d", ",").alias("differing"),
                    "kept_price", "feed_price"))


def account_load_summary(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Run the scheduled load and report per account and feed what it did."""
    store, batch = run_full_load(spark, data_dir, "scheduled-load", store_root)
    responses = tables.responses(spark, data_dir).select("response_id", "character_id", "feed")
    keys = ["character_id", "feed"]

    def per_response(df, name):
        return (df.groupBy("response_id").agg(F.count(F.lit(1)).alias(name)))

    def own(table):
        return store.read(table, with_batch=True).where(F.col("batch") == batch)

    refused = own("rejects").select("response_id").withColumn("refused", F.lit(1))
    parsed = per_response(own("trade_rows").where(F.col("reason").isNull()), "p1").unionByName(
        per_response(own("order_rows").where(F.col("reason").isNull()), "p1"))
    bad = per_response(own("row_violations"), "bad")
    stored = per_response(own("ledger_additions"), "st").unionByName(per_response(own("order_history"), "st"))
    j = (responses.join(refused, "response_id", "left").join(parsed, "response_id", "left")
         .join(bad, "response_id", "left").join(stored, "response_id", "left"))

    def z(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return j.groupBy(*keys).agg(F.count(F.lit(1)).alias("responses"), z("refused").alias("refused"),
                                z("p1").alias("rows_parsed"), z("bad").alias("rows_bad"),
                                z("st").alias("rows_stored"))


# ---------------------------------------------------- refreshed pages ---

def refreshed_period_report(spark: SparkSession, data_dir: str, start=REFRESH_START,
                            end=REFRESH_END) -> DataFrame:
    """Load the trade feeds, then the period report from the ledger after the load."""
    store = run_trade_load(spark, data_dir, purpose="refresh-period")
    ledger = loading.ledger_after(tables.ledger(spark, data_dir), store)
    names = catalog.item_names(tables.item_lookups(spark, data_dir))
    rows = reports.period_report(ledger, calendar.single_period(spark, start, end), names, until=end,
                                 since=start)
    return rows.select("type_id", "type_name", "sold_qty", "sold_value", "covered_units", "cost",
                       "avg_sell_price", "avg_cost", "profit", "rank")


def refreshed_dashboard(spark: SparkSession, data_dir: str, as_of=REFRESH_AS_OF) -> DataFrame:
    """Load the trade feeds, then the home-page series from the ledger after the load."""
    store = run_trade_load(spark, data_dir, purpose="refresh-dashboard")
    ledger = loading.ledger_after(tables.ledger(spark, data_dir), store)
    return period_pages.dashboard_from_ledger(spark, ledger, as_of)


def refreshed_item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds, then the item summary from the ledger and book after the load."""
    store, _ = run_full_load(spark, data_dir, "refresh-items")
    ledger = loading.ledger_after(tables.ledger(spark, data_dir), store)
    book = loading.book_after(tables.order_book(spark, data_dir), store)
    names = catalog.item_names(tables.item_lookups(spark, data_dir))
    return positions.item_summary(ledger, book, names)


def refreshed_open_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order feeds, then the active-order header from the book after the load."""
    store = run_order_load(spark, data_dir, purpose="refresh-orders")
    return positions.open_order_totals(loading.book_after(tables.order_book(spark, data_dir), store))
