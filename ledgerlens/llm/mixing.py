"""Mixes sources to target weights by hash thresholds, without sorting documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.columns import WORD, free_name, whole_text
from ledgerlens.llm.stages import staged

# Bits of a document's hash that one histogram resolves, and how often the boundary bucket is refined.
LEVEL_BITS = 12
LEVELS = 3


def source_targets(sizes: DataFrame, weights: list[float], most_repeats: float) -> DataFrame:
    """Per source: size, target and the words a threshold has to find beyond whole repeats.

    Sources in code point order, null last, take ``weights`` in turn.  Targets
    share the size of all documents by weight; none exceeds ``most_repeats``
    times its source, and the excess goes to the others by weight.  That is a
    water level: sources are filled in the order of their limit per weight.
    This step handles one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = (totals.withColumn("weight", F.element_at(cycle, ((F.row_number().over(order) - 1) % len(weights)) + 1))
                .withColumn("most", F.col("source_size") * F.lit(float(most_repeats))))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    # The level at which the remaining sources would stand if all earlier ones were full.
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    open_level = F.when(F.col("most") >= F.col("level") * F.col("weight"), F.col("level"))
    levelled = weighted.withColumn("level", level)
    # The first source that isn't full sets the level for all after it.
    levelled = levelled.withColumn("first_open", F.first(open_level, ignorenulls=True).over(
        filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    target = F.least(F.col("most"), F.coalesce(F.col("first_open") * F.col("weight"), F.col("most")))
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    return (levelled.withColumn("target", target).withColumn("repeats", repeats.cast("long"))
            .select("source", "source_size", "target", "repeats",
                    (F.col("target") - F.col("repeats") * F.col("source_size")).alias("budget")))


def budget_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the hash below which documents are taken once more.

    Each level sums sizes by source and the next ``LEVEL_BITS`` bits of the
    hash.  Buckets below the budget are in, and only the documents of the one
    bucket in which the budget ends go on to the next level.  The last such
    bucket is taken too if that comes nearer to the budget.
    """
    bits = 2 ** LEVEL_BITS
    at = targets.select("source", F.col("budget").alias("left"), F.lit(0).cast("long").alias("prefix"))
    for level in range(1, LEVELS + 1):
        shift = 63 - LEVEL_BITS * level
        inside = F.shiftright("hash", shift + LEVEL_BITS) == F.col("prefix")
        rows = sizes.alias("s").join(at.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")) & inside)
        histogram = (rows.groupBy("t.source", "prefix", "left", F.shiftright("hash", shift).alias("bucket"))
                     .agg(F.sum("size").alias("words")))
        running = Window.partitionBy("source").orderBy("bucket")
        below = histogram.withColumn("upto", F.sum("words").over(running)).where(F.col("upto") <= F.col("left"))
        full = below.groupBy("source").agg(F.max("bucket").alias("last"), F.max("upto").alias("taken"))
        first = F.col("prefix") * bits
        ends = (histogram.alias("h").join(full.alias("f"), F.col("h.source").eqNullSafe(F.col("f.source")), "left")
                .where(F.col("bucket") > F.coalesce(F.col("last"), F.lit(-1).cast("long")))
                .groupBy("h.source").agg(F.min("bucket").alias("next"), F.min_by("words", "bucket").alias("next_words")))
        left = F.col("left") - F.coalesce("taken", F.lit(0))
        nearer = F.when((F.lit(level) == LEVELS) & (F.col("next_words") < 2 * left), 1).otherwise(0)
        at = staged(at.alias("a").join(full.alias("f"), F.col("a.source").eqNullSafe(F.col("f.source")), "left")
                    .join(ends.alias("e"), F.col("a.source").eqNullSafe(F.col("e.source")), "left")
                    .select("a.source", left.alias("left"),
                            F.coalesce(F.col("next") + nearer, F.col("last") + 1, first).alias("prefix")))
    return at.select("source", F.shiftleft("prefix", 63 - LEVEL_BITS * LEVELS).alias("threshold"))


def id_hash(id_column: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(id_column)), 1)


def document_sizes(documents: DataFrame, id_column: str = "doc_id", source_column: str = "source",
                   text_column: str = "text") -> DataFrame:
    """id, source, hash and size (words) of each row."""
    return staged(documents.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), id_hash(id_column).alias("hash"),
        F.regexp_count(whole_text(text_column), F.lit(WORD)).cast("long").alias("size")))


def source_plan(sizes: DataFrame, weights: list[float], most_repeats: float) -> DataFrame:
    """Per source (column of): source_size, target, whole repeats and the threshold for one more."""
    targets = staged(source_targets(sizes, list(weights), most_repeats))
    return (targets.alias("t").join(budget_thresholds(sizes, targets).alias("b"),
                                    F.col("t.source").eqNullSafe(F.col("b.source")), "left")
            .select(F.col("t.source").alias("of"), "source_size", "target", "repeats", "threshold"))


def times_taken(repeats: Column, threshold: Column, hashed: Column) -> Column:
    return repeats + F.when(hashed < threshold, 1).otherwise(0)


def mix_sources(documents: DataFrame, weights: list[float] = (5, 2, 1), most_repeats: float = 3,
                id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """How often the mix takes each document: whole repeats plus one if its hash is below its source's threshold.

    Returns ``id_column``, size (words of the text, null: 0), source_size,
    target, repeats and taken (size times repeats), one row per input row.
    The hash depends on the id alone, so reruns agree, and a smaller budget
    takes a subset.  Null is a source of its own.  Sources without words get
    the target 0.  Rows that repeat an id are taken or left together.
    """
    sizes = document_sizes(documents, id_column, source_column, text_column)
    plan = source_plan(sizes, weights, most_repeats)
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("repeats", times_taken(F.col("repeats"), F.col("threshold"), F.col("hash")))
            .select(F.col("id").alias(id_column), "size", "source_size", "target", "repeats",
                    (F.col("size") * F.col("repeats")).alias("taken")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: weights 5, 2 and 1 in turn, no source more than three times."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))


def take_mix(spark: SparkSession, docs: DataFrame, data_dir: str, weights: list[float] = (5, 2, 1),
             most_repeats: float = 3) -> DataFrame:
    """The documents of the mix, each row as often as the mix takes it.

    Rows meet only the plan of their source, so null and repeated ids don't matter.
    """
    plan, copy = free_name(docs, "source_plan"), free_name(docs, "copy_number")
    per_source = source_plan(document_sizes(docs), weights, most_repeats).select(F.struct("*").alias(plan))
    repeats = times_taken(F.col(f"{plan}.repeats"), F.col(f"{plan}.threshold"), id_hash("doc_id"))
    return (docs.join(F.broadcast(per_source), F.col("source").eqNullSafe(F.col(f"{plan}.of")))
            .withColumn(copy, F.explode(F.array_repeat(F.lit(0), repeats.cast("int"))))
            .select(*docs.columns))
