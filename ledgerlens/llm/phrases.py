"""Phrases of words that stand together far more often than by chance, counted by prefix-free parsing.

Certain words, chosen by hash, end a chunk wherever they occur, so a passage is
cut alike in all documents that hold it.  A chunk also carries the next words,
as many as a phrase can reach.  Distinct chunks form a dictionary with the
number of times each occurs.  Phrases are then counted once per distinct chunk,
times that number; those that begin among the carried words belong to the next
chunk.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.columns import whole_text
from ledgerlens.llm.stages import staged

# A-Z in lower case, and a line feed for each character that ends a piece.
LOWER_PIECES = bytes(range(256)).lower().translate(bytes.maketrans(b".,;:!?\v\f\r", b"\n" * 9))
# One word in so many ends a chunk; a chunk has at most so many words of its own.
TRIGGER = 16
LONGEST_CHUNK = 256
# Bits of the table that tells frequent runs of words from rare ones, and bits of one row of Spark's bitmaps.
BITS = 1 << 26
BITMAP_BITS = 32_768
# A task passes its counts on when it holds so many entries or bytes.
HELD_ENTRIES, HELD_BYTES = 400_000, 1 << 28
# Chunks whose words a task compares at once.
BLOCK_CHUNKS = 4000


def chunks_of(text: bytes, longest: int) -> Iterator[tuple[int, bytes]]:
    """(own words, words joined by one space) of each chunk of a text.

    No chunk crosses punctuation.  Short pieces between punctuation are whole chunks.
    """
    for piece in text.translate(LOWER_PIECES).split(b"\n"):
        words, start, cuts = piece.split(), 0, []
        if len(words) > TRIGGER:
            cuts = [i for i, code in enumerate(map(zlib.crc32, words), 1) if not code % TRIGGER]
        for cut in [*cuts, len(words)]:
            while start < cut:
                end = min(cut, start + LONGEST_CHUNK)
                yield end - start, b" ".join(words[start:end + longest - 1])
                start = end


class HeldCounts:
    """Counts by language and key that a task holds until they grow too large."""

    def __init__(self):
        self.of: defaultdict[str, Counter] = defaultdict(Counter)
        self.bytes = 0

    def full(self, more_bytes: int) -> bool:
        """Whether to pass the counts on, after keys of up to ``more_bytes`` came in."""
        self.bytes += more_bytes
        return self.bytes > HELD_BYTES or sum(map(len, self.of.values())) > HELD_ENTRIES

    def columns(self) -> tuple[pa.Array, list, pa.Array]:
        """Languages, keys and numbers of all counts, which are then forgotten."""
        counts, self.of, self.bytes = self.of, defaultdict(Counter), 0
        return (pa.array([lang for lang, own in counts.items() for _ in range(len(own))], pa.string()),
                [key for own in counts.values() for key in own],
                pa.array([n for own in counts.values() for n in own.values()], pa.int64()))


def chunk_dictionary(texts: DataFrame, longest: int) -> DataFrame:
    """The distinct chunks of all texts: lang, own, chunk and n, how often it occurs."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = HeldCounts()

        def rows() -> pa.RecordBatch:
            langs, keys, n = held.columns()
            return pa.RecordBatch.from_arrays([langs, pa.array([own for own, _ in keys], pa.int32()),
                                               pa.array([chunk for _, chunk in keys], pa.binary()), n], ["lang", "own", "chunk", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.of[lang].update(chunks_of(text.as_py(), longest))
                if held.full(len(text.as_py())):
                    yield rows()
        yield rows()

    return (texts.mapInArrow(parse, "lang string, own int, chunk binary, n long")
            .groupBy("lang", "own", "chunk").agg(F.sum("n").alias("n")))


def frequency_bits(frequent: DataFrame) -> np.ndarray:
    """A table of ``BITS`` bits in which the hash of each frequent run is set; others may be, too."""
    at = F.crc32(F.concat(F.col("lang").cast("binary"), F.col("run"))) % BITS + 1
    rows = (frequent.groupBy(F.bitmap_bucket_number(at).alias("row"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")))
    table = np.zeros((BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for r in rows.collect():  # 8 MB at most
        table[r.row - 1] = np.frombuffer(r.bits, np.uint8)
    return table.ravel()


def count_block(counts: Counter, lang: str, own: np.ndarray, chunks: list[bytes], n: np.ndarray, lengths: range,
                known: np.ndarray | None) -> None:
    """Add the runs of some chunks to ``counts``."""
    words, part = b" ".join(chunks).split(b" "), lengths[0] - 1
    sizes = np.array([c.count(b" ") + 1 for c in chunks])
    row = np.repeat(np.arange(len(chunks)), sizes)
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    wanted, left = place < own[row], sizes[row] - place
    frequent = np.zeros(len(words) + lengths[-1], bool)
    if part:
        codes = map(zlib.crc32, words, repeat(zlib.crc32(lang.encode())))
        for i in range(1, part):
            codes = map(zlib.crc32, map(b" ".__add__, words[i:]), codes)
        at = np.fromiter(codes, np.int64) % BITS
        frequent[:len(at)] = (known[at >> 3] >> (at & 7)) & 1
        wanted &= frequent[:len(words)]
    for length in lengths:
        if part:
            wanted = wanted & frequent[length - part:len(words) + length - part]
        fits = wanted & (left >= length)
        runs = compress(words, fits) if length == 1 else (b" ".join(words[i:i + length]) for i in np.flatnonzero(fits).tolist())
        runs, times = list(runs), n[row[fits]]
        counts.update(compress(runs, times == 1))
        for run, more in zip(compress(runs, times > 1), times[times > 1].tolist()):
            counts[run] += more


def count_runs(dictionary: DataFrame, lengths: range, known: np.ndarray | None = None) -> DataFrame:
    """lang, run, words and f for the runs of these ``lengths``, in words.

    With ``known``, only runs count whose parts of one word less than the
    shortest of them may all be frequent.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = HeldCounts()

        def rows() -> pa.RecordBatch:
            langs, runs, f = held.columns()
            return pa.RecordBatch.from_arrays([langs, pa.array(runs, pa.binary()), f], ["lang", "run", "f"])

        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_CHUNKS):
                part = batch.slice(start, BLOCK_CHUNKS)
                langs = part.column(0).dictionary_encode()
                for code, lang in enumerate(langs.dictionary.to_pylist()):
                    _, own, chunks, n = part.filter(pc.equal(langs.indices, code)).columns
                    count_block(held.of[lang], lang, own.to_numpy(), chunks.to_pylist(), n.to_numpy(), lengths, known)
                if held.full(part.nbytes):
                    yield rows()
        yield rows()

    words = F.regexp_count(F.col("run").cast("string"), F.lit(" ")) + 1
    return (dictionary.mapInArrow(count, "lang string, run binary, f long").groupBy("lang", "run").agg(F.sum("f").alias("f"))
            .select("lang", "run", words.alias("words"), "f"))


def frequent_runs(dictionary: DataFrame, longest: int, least: int) -> DataFrame:
    """lang, phrase, words and f of all runs of up to ``longest`` words that occur ``least`` times or more.

    A run can't be frequent unless all its parts are.  Pairs are therefore
    counted only where the hashes of frequent words allow it, and longer runs
    where those of frequent pairs do.
    """
    tables, known = [], None
    for lengths in (range(1, 2), range(2, 3), range(3, longest + 1)):
        if lengths and lengths[0] <= longest:
            frequent = staged(count_runs(dictionary, lengths, known).where(F.col("f") >= least))
            tables.append(frequent.select("lang", F.col("run").cast("string").alias("phrase"), "words", "f"))
            known = frequency_bits(frequent) if lengths[-1] < longest else None
    return reduce(DataFrame.union, tables)


def weakest_cuts(phrases: DataFrame, runs: DataFrame, totals: DataFrame) -> DataFrame:
    """``phrases`` with the counts l and r of the two parts that best explain them by chance, n and score."""
    cuts = (phrases.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', k - words)")))
    left = runs.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = runs.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    # Integers of up to 38 digits; the division drops the remainder.
    wide = {c: f"cast({c} as decimal(19, 0))" for c in ("a", "n", "l", "r")}
    score = F.expr(f"(1000 * {wide['a']} * {wide['n']}) div ({wide['l']} * {wide['r']})")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang").withColumn("score", score)
    least = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return scored.groupBy("lang", "phrase", "words", "a", "n").agg(least).select(
        "lang", "phrase", "words", "a", "cut.l", "cut.r", "n", "cut.score")


def mine_phrases(documents: DataFrame, longest: int = 5, least: int = 100, absorbed: int = 100, most: int = 2000,
                 lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The ``most`` most cohesive phrases of each language.

    Texts are split at punctuation and line breaks, and the pieces into words
    at spaces and tabs, A-Z in lower case.  A phrase has 2 to ``longest`` words
    and occurs a >= ``least`` times.  Cut into two parts that occur l and r
    times among n words, it scores floor(1000 * a * n / (l * r)); its lowest
    cut counts, the leftmost of equal ones.  A phrase within a longer frequent one
    goes if that has ``absorbed`` hundredths of its occurrences or more.

    Returns lang, rank (from 1, by score and a, then the bytes of the phrase),
    phrase, a, l, r, n and score.  A null language counts as ``und``; null and
    empty texts have no phrases.  All counts are exact and cover all rows,
    repeated ones as well.  An empty table gives no rows.
    """
    texts = documents.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"),
                             whole_text(text_column).cast("binary").alias("text"))
    dictionary = staged(chunk_dictionary(texts, longest))
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("n") * F.col("own")).alias("n"))
    runs = frequent_runs(dictionary, longest, least)
    phrases = runs.where("words > 1").withColumnRenamed("f", "a")

    # The longer phrase with most occurrences has one word more.
    parts = F.explode(F.expr("array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))"))
    within = (phrases.where("words > 2").select("lang", parts.alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    own = phrases.join(within, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a"))).drop("longer")

    place = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.col("phrase").cast("binary"))
    return (weakest_cuts(own, runs, totals).withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 most cohesive phrases of each language in all documents."""
    return mine_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"))
