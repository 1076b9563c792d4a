"""Checks of stored rows and landed replies: rule violations, catalog gaps, copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _violations(df: DataFrame, table: str, key: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """Rows that break a rule, and keys that occur more than once, without joining the table to itself."""
    broken = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in rules]))
    by_row = df.select(F.col(key).alias("row_id"), F.explode(broken).alias("rule")).distinct()
    repeated = (df.groupBy(F.col(key).alias("row_id")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .where(F.col("row_id").isNotNull()).select("row_id", F.lit("duplicate_key").alias("rule")))
    return by_row.unionByName(repeated).select(F.lit(table).alias("table_name"), "row_id", "rule")


def ledger_violations(ledger: DataFrame) -> DataFrame:
    return _violations(ledger, "wallet_transactions", "transaction_id", [
        ("null_required", F.col("character_id").isNull()),
        ("bad_side", ~F.coalesce(F.col("transaction_type").isin(0, 1), F.lit(False))),
        ("null_measure", F.col("quantity").isNull() | F.col("price").isNull() | F.col("type_id").isNull()
         | F.col("transaction_date").isNull()),
    ])


def book_violations(book: DataFrame) -> DataFrame:
    return _violations(book, "market_orders", "order_id", [
        ("null_required", F.col("character_id").isNull()),
        ("bad_order_type", ~F.coalesce(F.col("order_type").isin("buy", "sell"), F.lit(False))),
        ("bad_state", ~F.coalesce(F.col("order_state").between(0, 5), F.lit(False))),
        ("null_measure", F.col("price").isNull() | F.col("vol_remaining").isNull() | F.col("type_id").isNull()
         | F.col("issued_date").isNull()),
    ])


def ledger_quality_check(ledger: DataFrame, book: DataFrame) -> DataFrame:
    """One row per (table, row id, rule) that a stored row breaks."""
    return ledger_violations(ledger).unionByName(book_violations(book))


def catalog_misses(ledger: DataFrame, book: DataFrame, catalog: DataFrame,
                   lookups: DataFrame) -> DataFrame:
    """Items mentioned by trades or orders that the catalog cannot name, with their activity."""
    t = ledger.where(F.col("type_id").isNotNull()).groupBy("type_id").agg(F.count(F.lit(1)).alias("trades"))
    o = book.where(F.col("type_id").isNotNull()).groupBy("type_id").agg(F.count(F.lit(1)).alias("orders"))
    named = catalog.where(F.col("type_name").isNotNull()).select("type_id").distinct()
    asked = lookups.select("type_id").distinct().withColumn("looked_up", F.lit(True))
    items = t.join(o, "type_id", "full").join(named, "type_id", "left_anti")
    return items.join(asked, "type_id", "left").select(
        "type_id", F.coalesce("looked_up", F.lit(False)).alias("looked_up"),
        F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))


def duplicate_landings(responses: DataFrame) -> DataFrame:
    """Replies that landed more than once: same account, feed, poll time, status and body.

    Bodies are compared by their SHA-256, so their text is never exchanged; a
    null body matches a null body.
    """
    key = ["character_id", "feed", "observed_at", "http_status", "digest"]
    landed = responses.withColumn("digest", F.sha2("body", 256)).select("response_id", *key)
    first = landed.groupBy(*key).agg(F.min("response_id").alias("original_id")).alias("f")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}")) for c in key]
    return (landed.alias("r").join(first, same).where(F.col("response_id") > F.col("original_id"))
            .select("response_id", "original_id", "r.character_id", "r.feed", "r.observed_at"))


def uncovered_times(spans: DataFrame) -> DataFrame:
    """Per account, the stretches between its polls that no span (span_start to span_end, both included) covers.

    Behind the end of a span there is a gap if all spans that end later start
    later, too.  One account's distinct poll times are sorted in one task.
    """
    ends = spans.groupBy("character_id", "span_end").agg(F.min("span_start").alias("span_start"))
    later = Window.partitionBy("character_id").orderBy(F.desc("span_end")).rowsBetween(Window.unboundedPreceding, -1)
    gaps = ends.withColumn("gap_end", F.min("span_start").over(later)).where(F.col("gap_end") > F.col("span_end"))
    return gaps.select("character_id", F.col("span_end").alias("gap_start"), "gap_end")
