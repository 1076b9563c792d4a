"""Splits documents into shards of near equal bytes by histogram sort."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.columns import free_name, whole_text
from ledgerlens.llm.stages import staged

# The low bits of a key come from the id, so that a large group of equal texts can be split.
ID_BITS = 24
KEY_END = 2 ** 63
# Candidate boundaries of one round, over all splitters.
PROBES = 8192


def text_key(text: Column, row_id: Column) -> Column:
    """A key from 0 to 2**63 - 1 that keeps equal texts next to each other."""
    high = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), ID_BITS + 1), ID_BITS)
    return high.bitwiseOR(F.shiftrightunsigned(F.xxhash64(row_id), 64 - ID_BITS))


def range_of(key: str, splitters: np.ndarray) -> Column:
    """The number of splitters at or below the key."""
    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), side="right").astype(np.int32))
    return place(F.col(key))


def find_splitters(keyed: DataFrame, ranges: int, tolerance: float) -> np.ndarray:
    """Keys that cut ``keyed`` (key, size) into ``ranges`` parts of near equal size.

    Each round counts the exact bytes below evenly spaced candidates between
    the bounds known so far, in all partitions at once, and narrows the bounds
    of every splitter to the two candidates around its target.  It ends when
    each splitter is within ``tolerance`` of a part, or no key is left between.
    """
    low, high = np.zeros(ranges - 1, np.int64), np.full(ranges - 1, KEY_END - 1, np.int64)
    best, miss = high.copy(), np.full(ranges - 1, np.inf)
    while True:
        count = max(4, PROBES // ranges)
        steps = np.arange(count + 1, dtype=object)
        probes = np.unique(np.array([int(a) + (int(b) - int(a)) * s // count for a, b in zip(low, high) for s in steps],
                                    dtype=np.int64))
        sums = {r[0]: r[1] for r in keyed.groupBy(range_of("key", probes)).agg(F.sum("size")).collect()}
        upto = np.cumsum([sums.get(i, 0) for i in range(len(probes) + 1)], dtype=np.float64)
        total, below = upto[-1], upto[:-1]
        target = total / ranges * np.arange(1, ranges)
        after = np.clip(np.searchsorted(below, target), 1, len(probes) - 1)
        for side in (after - 1, after):
            nearer = np.abs(below[side] - target) < miss
            best, miss = np.where(nearer, probes[side], best), np.where(nearer, np.abs(below[side] - target), miss)
        low, high = probes[after - 1], probes[after]
        if total == 0 or np.all((miss <= tolerance * total / ranges) | (high - low <= 1)):
            return np.sort(best)


def shard_by_bytes(documents: DataFrame, shards: int, rows_per_range: int = 500_000, tolerance: float = 0.001,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with size, shard (from 0) and slot (place in the shard, without gaps, from 0).

    Size is the text's UTF-8 bytes plus one; null counts as empty.  Shards hold
    consecutive ranges of a key made of text and id, so equal texts are
    neighbours and a large group of them can still be split.  A shard consists
    of ranges of about ``rows_per_range`` rows, which are sorted on their own.
    After the splitters are known, rows are exchanged once.  Rows that agree in
    text and id can't be split.  Added columns get underscores appended
    if ``documents`` has their names already.
    """
    key, size, part, of, to_shard, start = (free_name(documents, n)
                                            for n in ("sort_key", "size", "key_range", "range", "to_shard", "start"))
    text = whole_text(text_column)
    keyed = documents.withColumn(size, F.octet_length(text).cast("long") + 1).withColumn(key, text_key(text, F.col(id_column)))
    light = staged(keyed.select(F.col(key).alias("key"), F.col(size).alias("size")))
    per_shard = max(1, round(light.count() / shards / rows_per_range))
    splitters = find_splitters(light, shards * per_shard, tolerance)

    found = light.groupBy(range_of("key", splitters).alias("range")).agg(F.count(F.lit(1)).alias("rows"))
    shard = F.floor(F.col("range") / per_shard).cast("int")
    earlier = Window.partitionBy(shard).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(found.select(F.col("range").alias(of), shard.alias(to_shard),
                                 F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias(start)))

    shard_name, slot = free_name(documents, "shard"), free_name(documents, "slot")
    in_range = Window.partitionBy(part).orderBy(key, id_column)
    placed = keyed.withColumn(part, range_of(key, splitters)).withColumn(slot, F.row_number().over(in_range))
    return (placed.join(starts, F.col(part) == F.col(of))
            .select(*documents.columns, size, F.col(to_shard).alias(shard_name),
                    (F.col(start) + F.col(slot) - 1).alias(slot)))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """The shard and place of all documents, with their size and checksum."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = documents.select("doc_id", "text", F.crc32(whole_text("text").cast("binary")).alias("text_crc32"))
    return shard_by_bytes(text, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
