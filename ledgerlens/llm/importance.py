"""Draws documents that resemble a target corpus, by importance weights over hashed word runs.

Each run of words counts in the bucket that the CRC-32 of its text names.  A
bucket's gain is the log ratio of its smoothed shares in the target corpus and
in all documents, and a document's weight is the sum over its runs.  Gumbel
noise turns the largest scores into a draw in proportion to the weights.

Few words make up most of a text.  The frequent words and pairs, the head, are
sent to all tasks with their CRC states.  All other runs, the tail, are hashed
where they stand, from the state of their first words on.  Both give the same
bucket, so the totals are exact whatever the head holds.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.columns import whole_text
from ledgerlens.llm.ranking import numbered
from ledgerlens.llm.stages import staged

# Letters and digits in lower case and all bytes of other characters make up words; the rest separates them.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
# Words of one text that are handled at a time.
BLOCK_BYTES = 1 << 20
# Words longer than this aren't sent to all tasks.
LONGEST_HEAD_WORD = 64
COUNTED_AT_ONCE = 500_000


class WordStates(dict):
    """CRC-32 of words: known ones by look-up, others directly."""

    def __missing__(self, word: bytes) -> int:
        return zlib.crc32(word)


class PairStates(dict):
    """CRC-32 of two words with a space between: known ones by look-up, others from the first word's state on."""

    def __init__(self, known: dict, words: WordStates):
        super().__init__(known)
        self.words = words

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return zlib.crc32(b" " + pair[1], self.words[pair[0]])


class RunBuckets:
    """Buckets of all runs of 1 to ``longest`` words."""

    def __init__(self, head: list[bytes], longest: int, buckets: int):
        self.words = WordStates({w: zlib.crc32(w) for w in head if b" " not in w})
        self.pairs = PairStates({tuple(w.split()): zlib.crc32(w) for w in head if b" " in w}, self.words)
        self.longest, self.buckets = longest, buckets

    def of(self, words: list[bytes], starts: int) -> np.ndarray:
        """Buckets of the runs that begin with one of the first ``starts`` words."""
        states, parts = [*map(self.words.__getitem__, words[:starts])], []
        for length in range(1, self.longest + 1):
            if length == 2:
                states = [*map(self.pairs.__getitem__, zip(words[:starts], words[1:]))]
            elif length > 2:
                states = [zlib.crc32(b" " + last, s) for s, last in zip(states, words[length - 1:])]
            parts.append(np.array(states, np.int64) % self.buckets)
        return np.concatenate(parts)


def word_blocks(text: bytes, longest: int) -> Iterator[tuple[list[bytes], int]]:
    """The words of a text in blocks, each with the words that runs from it reach, and its own number of words."""
    text, carried = text.translate(WORD_BYTES), []
    for start, end in _word_cuts(text):
        words = carried + text[start:end].split()
        own = len(words) if end == len(text) else max(0, len(words) - longest + 1)
        yield words, own
        carried = words[own:]


def _word_cuts(text: bytes) -> Iterator[tuple[int, int]]:
    start = 0
    while start < len(text):
        end = text.find(b" ", start + BLOCK_BYTES)
        end = len(text) if end < 0 else end
        yield start, end
        start = end


def frequent_runs(texts: DataFrame, longest: int, most: int) -> list[bytes]:
    """The ``most`` commonest words and, if runs are longer, pairs of words: at most 2 * 64 * ``most`` bytes.

    Tasks send their own commonest ones, so this may miss a run of medium
    frequency.  Results don't depend on it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                for words, own in word_blocks(text.as_py(), min(longest, 2)):
                    counts.update(words[:own])
                    if longest > 1:
                        counts.update(map(b" ".join, zip(words[:own], words[1:])))
                if len(counts) > COUNTED_AT_ONCE:
                    counts = Counter(dict(counts.most_common(COUNTED_AT_ONCE // 4)))
        top = [(w, n) for w, n in counts.most_common(most) if len(w) <= LONGEST_HEAD_WORD]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())],
                                         ["run", "n"])

    found = texts.select("text").mapInArrow(count, "run binary, n long").groupBy("run").agg(F.sum("n").alias("n"))
    return [bytes(r.run) for r in found.orderBy(F.desc("n"), "run").limit(most).collect()]


def bucket_totals(texts: DataFrame, runs: RunBuckets) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(runs.buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for words, own in word_blocks(text.as_py(), runs.longest):
                    totals += np.bincount(runs.of(words, own), minlength=runs.buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(total, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(runs.buckets, np.int64)
    for r in rows.collect():  # one row per bucket
        totals[r.bucket] = r.n
    return totals


def bucket_gains(of_all: np.ndarray, of_target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in all documents, each count plus one."""
    buckets, all_runs, target_runs = len(of_all), int(of_all.sum()), int(of_target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_runs + buckets) / ((s + 1) * (target_runs + buckets))))
                     for s, t in zip(of_all.tolist(), of_target.tolist())], np.int64)


def weigh(texts: DataFrame, runs: RunBuckets, gains: np.ndarray) -> DataFrame:
    """id, n_words, n_features and weight of each text."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((3, batch.num_rows), np.int64)
            for i, text in enumerate(batch.column(1)):
                for words, own in word_blocks(text.as_py(), runs.longest):
                    found = runs.of(words, own)
                    rows[:, i] += own, len(found), gains[found].sum()
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows)], ["id", "n_words", "n_features", "weight"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(sums, f"id {kind}, n_words long, n_features long, weight long")


def gumbel_noise(id_column: str, seed: int) -> Column:
    """Thousandths of a Gumbel variable that the row's id and ``seed`` decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw_like_target(documents: DataFrame, target: DataFrame, longest: int = 2, buckets: int = 10_000, percent: int = 10,
                     least_words: int = 20, seed: int = 2024, head: int = 20_000, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Draws ``percent`` hundredths of the documents with ``least_words`` words or more, those like ``target`` first.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case; features are runs of 1 to ``longest`` words.  Returns ``id_column``,
    n_words, n_features, weight, score (weight plus noise) and rank, one row
    per input row.  Rank is 1 for the highest score, ties go to the smaller id,
    and rows that aren't drawn have none.

    Null and empty texts have no features and the weight 0.  Rows that repeat
    an id get the same noise and are drawn one by one; a null id counts as an
    empty one and comes last in ties.  An empty target leaves differences
    between frequent and rare buckets alone.  No documents give no rows.
    """
    texts = documents.select(F.col(id_column).alias("id"), whole_text(text_column).cast("binary").alias("text"))
    wanted = target.select(whole_text(text_column).cast("binary").alias("text"))
    runs = RunBuckets(frequent_runs(texts, longest, head), longest, buckets)
    gains = bucket_gains(bucket_totals(texts, runs), bucket_totals(wanted, runs))
    scored = staged(weigh(texts, runs, gains)).withColumn("score", F.col("weight") + gumbel_noise("id", seed))

    long_enough = F.coalesce(F.col("n_words") >= least_words, F.lit(False))
    drawn = scored.where(long_enough).count() * percent // 100
    ranked = numbered(scored.where(long_enough), [F.desc("score"), F.asc_nulls_last("id"), F.desc("n_features")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).withColumnRenamed("id", id_column)


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of all documents, drawn by how much their words resemble those of the benchmark texts."""
    drawn = draw_like_target(spark.read.parquet(f"{data_dir}/documents.parquet"),
                             spark.read.parquet(f"{data_dir}/benchmark.parquet"), longest=1)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
