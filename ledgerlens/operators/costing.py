"""Recent-lot costing of period sales.

For an item that sold ``S`` units in a period ``[start, end)``, its lots are all
its counted purchases dated before ``end``, however early.  A lot's ``ahead`` is
the number of units of the item's lots dated later (before ``end``) plus, under
the ``peers`` tie rule, the units of its other lots dated the same second, or,
under the ``ordered`` rule, those of same-second lots with a larger
transaction id.  A lot matches when ``ahead <= S`` and covers
``min(quantity, S - ahead)`` units.  The period cost is the price of the covered
units; it is null (not zero) when no lot matches.  Periods are costed on their
own: earlier sales never use lots up.

How it runs at scale
--------------------
Evaluating ``ahead`` with one window per item sorts each item's whole history
in one task, once per period, and one item holds a large share of all trades.
This module never does that.  Lots are first summed per (item, day), or these
sums are read where loads keep them.  Prefix sums are taken per item over days
(rows bounded by the calendar) and, on boundary days alone, over seconds (at
most 86,400 rows a day).  ``older``,
the units of an item's lots strictly before a second, is then the day prefix
plus the in-day prefix.

With ``T`` the units of the item's lots before ``end`` and ``k = T - S``:

* if ``k <= 0`` every lot before ``end`` is fully covered;
* otherwise the *boundary second* is the last second whose ``older < k``;
  lots after it are fully covered, lots before it never match, and only the
  lots of that one second need per-lot work.

``T`` and the boundary are found with as-of lookups (:mod:`.asof`) against the
day and second prefix tables, and the boundary lots with an equi-join on
(item, second).  Cost and covered units of the fully covered range come from
differences of prefix sums, so per-period work is proportional to the number
of (period, item) pairs, not to the number of lots.  Both tie rules come out
of the same pass since they differ only inside the boundary second.

The boundary argument needs ``older`` to be non-decreasing in time, which
holds while quantities are non-negative.  An item with a negative lot quantity
is *uneven*: for each of its days, the least and greatest units that decide
whether a lot matches are kept.  Most days are then covered whole or not at
all, and only lots of the days between are looked at one by one
(:func:`uneven_days`).

Only lots of items that the periods trade (or sell) are summed at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import calendar, money
from ledgerlens.operators.asof import last_below
from ledgerlens.operators.filters import key_range, transactions_in_range
from ledgerlens.session import materialize

BUY, SELL = 1, 0
KEYS = ["type_id", "period_start", "period_end"]


def counted_condition() -> Column:
    """Trades that enter period figures: all measures present and a known side."""
    return (F.col("type_id").isNotNull() & F.col("transaction_date").isNotNull()
            & F.col("quantity").isNotNull() & F.col("price").isNotNull()
            & F.col("transaction_type").isin(BUY, SELL))


def counted_trades(ledger: DataFrame, until=None) -> DataFrame:
    """Counted trades with their calendar day (pruned to the columns costing needs).

    ``until`` (a date) keeps trades dated before it; the filter reaches the
    Parquet scan, so row groups past the last period end are skipped.
    """
    df = ledger.where(counted_condition())
    if until is not None:
        df = df.where(F.col("transaction_date") < F.lit(calendar.as_date(until)).cast("timestamp_ntz"))
    return df.select("transaction_id", "type_id", "transaction_date", "quantity", "price",
                     "transaction_type", F.to_date("transaction_date").alias("day"))


def traded_in_periods(counted: DataFrame, periods: DataFrame, since, sold_only: bool):
    """``(flows, lots)``: the flows of the periods, written once, and the lots of their items.

    Flows are read from trades dated ``since`` or later.  With ``sold_only``,
    lots are those of items with units sold.
    """
    recent = counted
    if since is not None:
        recent = counted.where(F.col("transaction_date") >= F.lit(calendar.as_date(since)).cast("timestamp_ntz"))
    flows = materialize(period_flows(recent, periods))
    items = (flows.where(F.col("sold_qty") > 0) if sold_only else flows).select("type_id").distinct()
    return flows, counted.where(F.col("transaction_type") == BUY).join(items, "type_id", "left_semi")


def day_sums(lots: DataFrame) -> DataFrame:
    """Per item and day: units (du), value (dv) and count (dc) of its lots, and how many have a negative quantity."""
    return lots.groupBy("type_id", "day").agg(
        F.sum("quantity").cast("bigint").alias("du"),
        F.sum(F.col("price") * F.col("quantity")).cast("decimal(38,2)").alias("dv"),
        F.count(F.lit(1)).alias("dc"), F.count_if(F.col("quantity") < 0).alias("negatives"))


def day_prefixes(sums: DataFrame) -> DataFrame:
    """:func:`day_sums` with du_before/dv_before/dc_before (the same for the item's earlier days),
    total_u (all units of the item) and uneven (it has a negative quantity); written once."""
    item = Window.partitionBy("type_id")
    wd = Window.partitionBy("type_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return materialize(sums.select(
        "type_id", "day", "du", "dv", "dc", F.sum("du").over(item).cast("bigint").alias("total_u"),
        (F.sum("negatives").over(item) > 0).alias("uneven"),
        F.coalesce(F.sum("du").over(wd), F.lit(0)).cast("bigint").alias("du_before"),
        F.coalesce(F.sum("dv").over(wd), F.lit(0)).cast("decimal(38,2)").alias("dv_before"),
        F.coalesce(F.sum("dc").over(wd), F.lit(0)).cast("bigint").alias("dc_before")))


def second_sums(lots: DataFrame, with_value: bool = True) -> DataFrame:
    """Units (u), value (v) and count (c) of an item's lots per second."""
    v_expr = (F.col("price") * F.col("quantity")) if with_value else F.lit(None).cast("decimal(26,2)")
    return (lots.groupBy("type_id", "transaction_date")
            .agg(F.sum("quantity").cast("bigint").alias("u"), F.sum(v_expr).cast("decimal(38,2)").alias("v"),
                 F.count(F.lit(1)).alias("c"), F.count_if(F.col("quantity") < 0).alias("negatives"))
            .withColumn("day", F.to_date("transaction_date")))


def second_prefixes(sec: DataFrame, days: DataFrame) -> DataFrame:
    """:func:`second_sums` of whole days with older_u/older_v/older_c, the sums over all the item's
    strictly earlier seconds, and total_u."""
    ws = (Window.partitionBy("type_id", "day").orderBy("transaction_date")
          .rowsBetween(Window.unboundedPreceding, -1))
    secs = sec.select(
        "type_id", "day", "transaction_date", "u", "v", "c",
        F.coalesce(F.sum("u").over(ws), F.lit(0)).alias("in_u"),
        F.coalesce(F.sum("v").over(ws), F.lit(0)).alias("in_v"),
        F.coalesce(F.sum("c").over(ws), F.lit(0)).alias("in_c"))
    return secs.join(days.select("type_id", "day", "total_u", "du_before", "dv_before", "dc_before"),
                     ["type_id", "day"]).select(
        "type_id", "day", "transaction_date", "u", "v", "c", "total_u",
        (F.col("du_before") + F.col("in_u")).cast("bigint").alias("older_u"),
        (F.col("dv_before") + F.col("in_v")).cast("decimal(38,2)").alias("older_v"),
        (F.col("dc_before") + F.col("in_c")).cast("bigint").alias("older_c"))


def lot_prefixes(lots: DataFrame, with_value: bool = True):
    """``(days, seconds)`` for all of ``lots``: :func:`day_prefixes` and :func:`second_prefixes`.

    The per-second sums are written once: the day table comes from them, too.
    """
    sec = materialize(second_sums(lots, with_value))
    days = day_prefixes(sec.groupBy("type_id", "day").agg(
        F.sum("u").alias("du"), F.sum("v").alias("dv"), F.sum("c").alias("dc"), F.sum("negatives").alias("negatives")))
    return days, second_prefixes(sec, days)


def lots_to_split(lots: DataFrame, probes: DataFrame, days: DataFrame) -> DataFrame:
    """The lots that must be looked at below the day: those of boundary days, and all of uneven items.

    The range of these days reaches the scan as a date filter.
    """
    wanted = materialize(probes.where("b_day is not null and not uneven").select("type_id", F.col("b_day").alias("day")).distinct()
                         .unionByName(days.where("uneven").select("type_id", "day")))
    first, last = key_range(wanted, "day")
    if first is None:
        return lots.where(F.lit(False))
    return materialize(transactions_in_range(lots, first, last + dt.timedelta(days=1)).join(wanted, ["type_id", "day"], "left_semi"))


def uneven_lots(lots: DataFrame, days: DataFrame, secs: DataFrame) -> DataFrame:
    """Lots of items with a negative quantity, with older_u and id_u.

    ``id_u`` sums the units of the lot's second up to its transaction id.
    """
    items = days.where("uneven").select("type_id").distinct()
    return materialize(
        with_id_units(lots.join(items, "type_id", "left_semi"), ["type_id", "transaction_date"])
        .join(secs.select("type_id", "transaction_date", "older_u"), ["type_id", "transaction_date"])
        .select("type_id", "day", "transaction_date", "transaction_id", "quantity", "price", "older_u", "id_u"))


def with_id_units(lots: DataFrame, second: list[str]) -> DataFrame:
    w = Window.partitionBy(*second).orderBy("transaction_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return lots.withColumn("id_u", F.sum("quantity").over(w).cast("bigint"))


def uneven_days(boundaries: DataFrame, lots: DataFrame) -> DataFrame:
    """Days with lots that may match, per (period, uneven item), from :func:`uneven_lots`.

    A lot matches when ``older + quantity >= k`` and is covered whole when
    ``older >= k``; under ``ordered``, ``older + id_u`` and that less its
    quantity decide.  If the least of these reaches ``k`` on a day, the day is
    ``whole``: its units, value and count are covered.  Days whose greatest
    stays below ``k`` are left out.
    """
    q, older, by_id = F.col("quantity"), F.col("older_u"), F.col("older_u") + F.col("id_u")
    deciding = [older, older + q, by_id, by_id - q]
    per_day = lots.groupBy("type_id", "day").agg(
        F.min(F.least(*deciding)).alias("low"), F.max(F.greatest(*deciding)).alias("high"),
        F.sum("quantity").cast("bigint").alias("day_u"), F.sum(F.col("price") * q).alias("day_v"),
        F.count(F.lit(1)).alias("day_c"))
    return (boundaries.where("uneven").select(*KEYS, "sold_qty", "t_u", "k").join(per_day, "type_id")
            .where("day < period_end and high >= k").withColumn("whole", F.col("low") >= F.col("k")))


def period_flows(counted: DataFrame, periods: DataFrame) -> DataFrame:
    """Per (period, item) with a counted trade in it: units and value bought and sold.

    Trades meet periods through an equi-join on the calendar day against the
    broadcast (period, day) table, whose size the calendar bounds.  The sums are
    partially aggregated before the shuffle, so a busy item costs one row per
    partition, not one per trade.
    """
    pdays = F.broadcast(calendar.period_days(periods))
    buy = F.col("transaction_type") == BUY
    sell = F.col("transaction_type") == SELL
    value = F.col("price") * F.col("quantity")
    return (counted.join(pdays, "day")
            .groupBy("period_start", "period_end", "type_id")
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.coalesce(F.sum(F.when(buy, F.col("quantity"))), F.lit(0)).cast("bigint").alias("bought_qty"),
                 money.money(F.coalesce(F.sum(F.when(buy, value)), F.lit(0))).alias("bought_value"),
                 F.coalesce(F.sum(F.when(sell, F.col("quantity"))), F.lit(0)).cast("bigint").alias("sold_qty"),
                 money.money(F.coalesce(F.sum(F.when(sell, value)), F.lit(0))).alias("sold_value")))


def _boundary_days(flows: DataFrame, days: DataFrame) -> DataFrame:
    """Every flows row with T (lots before end) and the day of its boundary second (b_day), if any.

    The flows columns ride through the as-of lookups as probe payload, so no
    step joins back to them.  A probe with ``k <= 0`` finds no boundary (every
    day's earlier units are >= 0 >= k) and keeps null boundary columns.
    """
    d_cum = days.select("type_id", "day",
                        (F.col("du_before") + F.col("du")).alias("cu"),
                        (F.col("dv_before") + F.col("dv")).alias("cv"),
                        (F.col("dc_before") + F.col("dc")).alias("cc"), "uneven")
    t = last_below(d_cum, flows, by=["type_id"], data_key=F.col("day"),
                   probe_key=F.col("period_end"), carry=["cu", "cv", "cc", "uneven"], strict=True)
    t = (t.withColumn("t_u", F.coalesce("cu", F.lit(0)).cast("bigint"))
         .withColumn("t_v", F.coalesce("cv", F.lit(0)).cast("decimal(38,2)"))
         .withColumn("t_c", F.coalesce("cc", F.lit(0)).cast("bigint"))
         .withColumn("uneven", F.coalesce("uneven", F.lit(False)))
         .drop("cu", "cv", "cc")
         .withColumn("k", F.col("t_u") - F.col("sold_qty")))
    # Boundary day: the last lot day whose earlier units are below k.
    return last_below(days.select("type_id", "day", "du_before"), t, by=["type_id"],
                      data_key=F.col("du_before"), probe_key=F.col("k"), carry=["day"],
                      data_tiebreak=[F.col("day")], strict=True, prefix="b_")


def _boundary_seconds(probes: DataFrame, secs: DataFrame) -> DataFrame:
    """:func:`_boundary_days` with the boundary second: the day's last one whose older units are below k."""
    bs = last_below(secs.select("type_id", "day", "transaction_date", "older_u", "older_v", "older_c",
                                "u", "v", "c"),
                    probes.withColumnRenamed("b_day", "day"), by=["type_id", "day"], data_key=F.col("older_u"), probe_key=F.col("k"),
                    carry=["transaction_date", "older_u", "older_v", "older_c", "u", "v", "c"],
                    data_tiebreak=[F.col("transaction_date")], strict=True, prefix="b_")
    return bs.drop("day").withColumnRenamed("b_transaction_date", "b_sec")


def cost_periods(ledger: DataFrame, periods: DataFrame, until=None, since=None,
                 sold_only: bool = False, lot_days: DataFrame | None = None) -> DataFrame:
    """Recent-lot costing of every (period, item) with a counted trade in the period.

    ``periods`` holds ``period_start`` and ``period_end`` (DATE, half-open) and may
    list overlapping periods; ``until`` and ``since`` optionally bound their latest
    end and first start so that scans can skip other data.  With ``sold_only``, an
    item that no period sells keeps its flows but gets no cost.  ``lot_days`` are stored :func:`day_sums` of the
    ledger's lots; with them, only the lots of boundary days are read.  Returns one row per (period, type_id) with
    trades, bought_qty, bought_value, sold_qty, sold_value, lots_before_end,
    covered_units, cost, profit (``peers`` rule) and ordered_covered,
    ordered_cost, ordered_profit (``ordered`` rule).
    """
    counted = counted_trades(ledger, until)
    flows, lots = traded_in_periods(counted, periods, since, sold_only)
    if lot_days is None:
        sums = day_sums(lots)
    else:
        sold = flows.where(F.col("sold_qty") > 0) if sold_only else flows
        sums = lot_days.join(sold.select("type_id").distinct(), "type_id", "left_semi")
    days = day_prefixes(sums)
    # One row per (period, item); written once because several branches read it.
    probes = materialize(_boundary_days(flows, days))
    lots = lots_to_split(lots, probes, days)
    secs = second_prefixes(second_sums(lots), days)
    b = materialize(_boundary_seconds(probes, secs))

    # Per-lot work only for lots dated in a boundary second.  The inner join
    # lets adaptive execution broadcast the boundary seconds when they are few;
    # the same-second id order is taken inside the joined rows.
    lot_columns = ["transaction_date", "transaction_id", "quantity", "price"]
    edge = (b.where(F.col("b_sec").isNotNull() & ~F.col("uneven"))
            .select(*KEYS, "sold_qty", "t_u", F.col("b_older_u").alias("older_u"),
                    F.col("b_sec").alias("transaction_date"))
            .join(lots.select("type_id", *lot_columns), ["type_id", "transaction_date"]))
    edge = with_id_units(edge, [*KEYS, "transaction_date"])
    uneven = uneven_lots(lots, days, secs)
    met = uneven_days(b, uneven)
    singly = met.where("not whole").select(*KEYS, "sold_qty", "t_u", "day").join(uneven, ["type_id", "day"])
    edge = edge.unionByName(singly.select(*edge.columns))
    s = F.col("sold_qty")
    running = F.col("t_u") - F.col("older_u")
    peer_ahead = running - F.col("quantity")
    ord_ahead = running - F.col("id_u")
    q = F.col("quantity").cast("bigint")
    pc = F.when(peer_ahead <= s, F.least(q, s - peer_ahead))
    oc = F.when(ord_ahead <= s, F.least(q, s - ord_ahead))
    covered_lots = edge.select(*KEYS, pc.alias("pu"), (F.col("price") * pc).alias("pv"),
                               pc.isNotNull().cast("bigint").alias("pn"), oc.alias("ou"),
                               (F.col("price") * oc).alias("ov"), oc.isNotNull().cast("bigint").alias("on"))
    covered_days = met.where("whole").select(*KEYS, F.col("day_u").alias("pu"), F.col("day_v").alias("pv"),
                                             F.col("day_c").alias("pn"), F.col("day_u").alias("ou"),
                                             F.col("day_v").alias("ov"), F.col("day_c").alias("on"))
    edge = (covered_lots.unionByName(covered_days).groupBy(*KEYS)
            .agg(*[F.sum(c).alias(f"e_{c}") for c in ("pu", "pv", "pn", "ou", "ov", "on")]))
    agg = b.join(edge, KEYS, "left")
    agg = agg.select(*[c for c in b.columns],
                     *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                       for c in ("e_pu", "e_pv", "e_pn", "e_ou", "e_ov", "e_on")])

    # Units, value and count of the fully covered lots after the boundary second
    # (all lots before the end when there is none; none for uneven items).
    uneven_item = F.col("uneven")
    has_b = F.col("b_sec").isNotNull()
    in_u = (F.when(uneven_item, F.lit(0)).when(has_b, F.col("t_u") - F.col("b_older_u") - F.col("b_u"))
            .otherwise(F.col("t_u")))
    in_v = (F.when(uneven_item, F.lit(0)).when(has_b, F.col("t_v") - F.col("b_older_v") - F.col("b_v"))
            .otherwise(F.col("t_v")))
    in_c = (F.when(uneven_item, F.lit(0)).when(has_b, F.col("t_c") - F.col("b_older_c") - F.col("b_c"))
            .otherwise(F.col("t_c")))
    res = agg.select(*KEYS, "trades", "bought_qty", "bought_value", "sold_qty", "sold_value",
                     F.col("t_u").alias("lots_before_end"), in_u.alias("in_u"), in_v.alias("in_v"),
                     in_c.alias("in_c"), "e_pu", "e_pv", "e_pn", "e_ou", "e_ov", "e_on")

    def covered(u, n):
        return F.when(F.col("in_c") + F.col(n) > 0, (F.col("in_u") + F.col(u)).cast("bigint"))

    def cost(v, n):
        return F.when(F.col("in_c") + F.col(n) > 0, money.money(F.col("in_v") + F.col(v)))

    res = res.select(*KEYS, "trades", "bought_qty", "bought_value", "sold_qty", "sold_value",
                     "lots_before_end",
                     covered("e_pu", "e_pn").alias("covered_units"), cost("e_pv", "e_pn").alias("cost"),
                     covered("e_ou", "e_on").alias("ordered_covered"),
                     cost("e_ov", "e_on").alias("ordered_cost"))

    def profit(c):
        return F.when((F.col("sold_qty") > 0) & F.col(c).isNotNull(),
                      money.money(F.col("sold_value") - F.col(c)))

    return res.withColumn("profit", profit("cost")).withColumn("ordered_profit", profit("ordered_cost"))


def matched_lots(ledger: DataFrame, periods: DataFrame, until=None, since=None) -> DataFrame:
    """Every matched lot of every (period, item) under the ``peers`` rule.

    One row per (period, lot) with ahead and counted units.  Lots are reached
    by an equi-join on (item, day) over the days from the boundary second's day
    to the period end, so a busy item's lots are spread over many tasks and a
    lot is only touched by the periods whose matched range contains it.
    """
    counted = counted_trades(ledger, until)
    flows, lots = traded_in_periods(counted, periods, since, sold_only=False)
    days, secs = lot_prefixes(lots)
    b = materialize(_boundary_seconds(_boundary_days(flows, days), secs).where(F.col("t_c") > 0))
    first_day = days.groupBy("type_id").agg(F.min("day").alias("first_day"))
    probe = [*KEYS, "sold_qty", "t_u", "b_sec", "day"]
    even = (b.where("not uneven").join(first_day, "type_id")
            .withColumn("day", F.explode(F.sequence(F.coalesce(F.to_date("b_sec"), F.col("first_day")),
                                                    F.date_sub(F.col("period_end"), 1)))))
    met = uneven_days(b, uneven_lots(lots, days, secs)).withColumn("b_sec", F.lit(None).cast("timestamp_ntz"))
    probes = even.select(*probe).unionByName(met.select(*probe))
    lot_rows = lots.join(secs.select("type_id", "transaction_date", "older_u"),
                         ["type_id", "transaction_date"])
    joined = probes.join(lot_rows, ["type_id", "day"]).where(
        (F.col("transaction_date") < F.col("period_end").cast("timestamp_ntz"))
        & (F.col("b_sec").isNull() | (F.col("transaction_date") >= F.col("b_sec"))))
    ahead = (F.col("t_u") - F.col("older_u") - F.col("quantity")).cast("bigint")
    return (joined.select("period_start", "period_end", "transaction_id", "type_id", "transaction_date",
                          "quantity", "price", ahead.alias("ahead"), "sold_qty")
            .where(F.col("ahead") <= F.col("sold_qty"))
            .select("period_start", "period_end", "transaction_id", "type_id", "transaction_date",
                    "quantity", "price", "ahead",
                    F.least(F.col("quantity").cast("bigint"), F.col("sold_qty") - F.col("ahead"))
                    .alias("counted")))


def running_buy_quantity(ledger: DataFrame) -> DataFrame:
    """For every buy, the units of the item bought at that second or later.

    Buys here need type_id, date and quantity but not a price.  ``running`` is
    the item's total minus the units strictly before the buy's second, taken from
    the same bounded prefix tables as the costing; tied buys share one value.
    """
    buys = (ledger.where((F.col("transaction_type") == BUY) & F.col("type_id").isNotNull()
                         & F.col("transaction_date").isNotNull() & F.col("quantity").isNotNull())
            .select("transaction_id", "type_id", "transaction_date", "quantity"))
    _, secs = lot_prefixes(buys, with_value=False)
    r = buys.join(secs.select("type_id", "transaction_date", "older_u", "total_u"), ["type_id", "transaction_date"])
    running = (F.col("total_u") - F.col("older_u")).cast("bigint")
    return r.select("transaction_id", "type_id", "transaction_date", "quantity",
                    running.alias("running"), (running - F.col("quantity")).cast("bigint").alias("ahead"))
