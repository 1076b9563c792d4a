"""How long active orders still need to fill, from how fast orders filled between polls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import calendar, money
from ledgerlens.operators.merge import ARRIVAL
from ledgerlens.operators.ordering import previous_in_group
from ledgerlens.plans import feed_jobs, loading
from ledgerlens.session import materialize
from ledgerlens.sources import tables

MICROS_A_DAY = 86_400_000_000


def _micros(at: Column) -> Column:
    """Microseconds from 1970 to the TIMESTAMP_NTZ ``at``, in any session time zone."""
    seconds = calendar.seconds_after(F.lit("1970-01-01").cast("date"), at) - F.second(at)
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), at) * 1_000_000).cast("bigint")


def fill_speeds(snapshots: DataFrame, book: DataFrame) -> DataFrame:
    """Per item and side: units filled, and the microseconds that active orders were watched.

    Two successive snapshots of an order count if the first shows it active
    with units left and the second tells its units.  A rise fills nothing.
    """
    seen = snapshots.select("order_id", *ARRIVAL, "vol_remaining",
                            F.struct("order_state", "vol_remaining", "observed_at").alias("now"))
    steps = previous_in_group(seen, ["order_id"], ARRIVAL, "now", "was").where(
        "was.order_state = 0 and was.vol_remaining > 0 and vol_remaining is not null")
    steps = steps.groupBy("order_id").agg(
        F.sum(F.greatest(F.lit(0), F.col("was.vol_remaining").cast("bigint") - F.col("vol_remaining"))).alias("filled"),
        F.sum(_micros(F.col("observed_at")) - _micros(F.col("was.observed_at"))).alias("watched"))
    return (steps.join(book.select("order_id", "type_id", "order_type"), "order_id").groupBy("type_id", "order_type")
            .agg(F.sum("filled").cast(money.WHOLE).alias("filled"), F.sum("watched").cast(money.WHOLE).alias("watched")))


def forecast(snapshots: DataFrame, book: DataFrame) -> DataFrame:
    """Each active order of a known item and side with its item's speed and the days it still needs.

    Both are null where nothing was watched, and the days also where nothing was filled.
    """
    active = book.where((F.col("order_state") == 0) & F.col("order_type").isin("buy", "sell") & F.col("type_id").isNotNull())
    per_day = F.col("filled") * F.lit(MICROS_A_DAY)
    speed = F.when(F.col("watched") > 0, money.cents_over(per_day * 100, F.col("watched")))
    days = F.when((F.col("watched") > 0) & (F.col("filled") > 0),
                  money.cents_over(F.col("vol_remaining").cast(money.WHOLE) * F.col("watched") * 100, per_day))
    return active.join(fill_speeds(snapshots, book), ["type_id", "order_type"], "left").select(
        "order_id", "character_id", "type_id", "order_type", "vol_remaining",
        speed.alias("units_per_day"), days.alias("expected_days"))


def order_fill_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed order feeds, then estimate when each active order will have filled."""
    store = feed_jobs.run_order_load(spark, data_dir, purpose="fill-forecast")
    book = materialize(loading.stored_book(tables.order_book(spark, data_dir), store))
    return forecast(loading.snapshots_view(store), book)
