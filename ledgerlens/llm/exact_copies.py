"""Exact duplicates through an extendible-hash index kept on shared files.

A directory maps the leading bits of a text's key to a bucket.  It doubles while
a bucket holds more keys than its capacity.  Texts are put into their buckets
through the directory, where texts of one key are chained and their bytes
compared.  Owner tasks write the buckets as key ranges.  Each document then
finds its text by directory slot, bucket and chain.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.columns import free_name, one_space, whole_text
from ledgerlens.llm.stages import staged

# Directory slots beyond 2**20 are not made; a bucket that is still overfull then chains its records.
MAX_DEPTH = 20


def leading_bits(key: str, depth: int):
    """The leading ``depth`` bits of a 64-bit key."""
    return F.shiftrightunsigned(F.col(key), 64 - depth) if depth else F.lit(0).cast("long")


class Directory(NamedTuple):
    """Which bucket holds the keys with each value (slot) of their leading ``depth`` bits.

    At most 2**20 rows; buckets without keys have none.
    """

    slots: DataFrame
    depth: int

    def locate(self, records: DataFrame) -> DataFrame:
        """``records`` with the bucket of their key."""
        keyed = records.withColumn("slot", leading_bits("key", self.depth))
        return keyed.join(F.broadcast(self.slots), "slot").drop("slot")


def bucket_directory(records: DataFrame, capacity: int) -> Directory:
    """The directory for the keys of ``records``.

    More bits can't tell records of one key apart, so capacity counts distinct
    keys.  Each round doubles the directory and splits only the overfull
    buckets.  Rounds read key counts by leading bits, at most 2**20 rows, not
    the keys again.
    """
    counts = staged(records.select("key").distinct().groupBy(leading_bits("key", MAX_DEPTH).alias("fine"))
                    .agg(F.count(F.lit(1)).alias("keys")))
    depth, closed = 0, []
    sizes = staged(counts.groupBy(F.lit(0).cast("long").alias("bits")).agg(F.sum("keys").alias("keys")))
    while True:
        full = F.col("keys") > capacity
        last = depth == MAX_DEPTH or sizes.where(full).isEmpty()
        closed.append((sizes if last else sizes.where(~full)).select(F.lit(depth).alias("depth"), "bits"))
        if last:
            break
        parent = F.shiftrightunsigned("fine", MAX_DEPTH - depth).alias("bits")
        split = counts.select("*", parent).join(sizes.where(full).select("bits"), "bits", "left_semi")
        depth += 1
        sizes = staged(split.groupBy(F.shiftrightunsigned("fine", MAX_DEPTH - depth).alias("bits"))
                       .agg(F.sum("keys").alias("keys")))
    width = F.expr(f"shiftleft(1L, {depth} - depth)")
    buckets = reduce(DataFrame.union, closed).select((F.col("bits") * width).alias("bucket"), width.alias("width"))
    slots = buckets.select(F.explode(F.expr("sequence(bucket, bucket + width - 1)")).alias("slot"), "bucket")
    return Directory(staged(slots), depth)


def fill_buckets(texts: DataFrame, directory: Directory) -> DataFrame:
    """The index: one row per distinct text with bucket, key, text_sha256, keep_id and group_size.

    ``texts`` has id, key and text.  Grouping within a bucket and key chains the
    texts that share the key and compares their bytes.  Spark combines the
    copies of one scan task before the exchange, so a text that a third of all
    rows hold leaves each task once.
    """
    chains = (directory.locate(texts).groupBy("bucket", "key", "text")
              .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    return staged(staged(chains).repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"))


def mark_exact_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      capacity: int = 100_000) -> DataFrame:
    """Every document with the one that stays of its group of equal texts.

    Texts are equal when they are the same after each run of white space
    becomes one space; null counts as empty.  Returns ``id_column``, keep_id
    (the smallest id of the group), group_size, kept and text_sha256, one row
    per input row.  Rows that repeat an id are all returned; of those with the
    smallest id each is marked as kept.  An empty table gives an empty result.
    """
    text = one_space(whole_text(text_column))
    texts = documents.select(F.col(id_column).alias("id"), text.alias("text")).withColumn("key", F.xxhash64("text"))
    entries = staged(texts.select("id", "key", F.sha2("text", 256).alias("text_sha256")))
    directory = bucket_directory(entries, capacity)
    index = fill_buckets(texts, directory)
    found = directory.locate(entries).join(index, ["bucket", "key", "text_sha256"])
    return found.select(F.col("id").alias(id_column), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their group of equal texts and whether they stay."""
    return mark_exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without exact copies; of each group the smallest doc_id stays.

    Null texts count as empty ones, repeated rows as copies, and one row of
    each group stays.  Extra columns may have any names.
    """
    sha, keep, of = (free_name(docs, n) for n in ("text_sha256", "keep", "of"))
    kept = mark_exact_copies(docs).where("kept").select(F.col("doc_id").alias(keep), F.col("text_sha256").alias(of))
    hashed = docs.withColumn(sha, F.sha2(one_space(whole_text("text")), 256))
    same = F.col("doc_id").eqNullSafe(F.col(keep)) & (F.col(sha) == F.col(of))
    return hashed.join(kept.hint("merge"), same, "left_semi").dropDuplicates(["doc_id", sha]).select(*docs.columns)
