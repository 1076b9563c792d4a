"""Packs tokenized documents into training sequences by vector best-fit."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.columns import free_name, whole_text
from ledgerlens.llm.stages import staged

# Words whose ids a worker remembers; beyond that it keeps those of the current texts alone.
REMEMBERED_WORDS = 800_000
# A run of Latin letters, then punctuation: the tokenizer always separates the two.
# Only ranges without letters, marks and digits count as punctuation, as those would belong to the run or change it.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=?@\[-^`{}~¡-©«-±´¶-¸»¿×÷‐-‧‰-⁞]*\|?)")

LATIN_1 = [chr(i) for i in range(256)]
IS_LETTER, IS_SPACE = np.array([c.isalpha() for c in LATIN_1]), np.array([c in " \t\n\v\f\r" for c in LATIN_1])


def latin_words(text: str) -> list[bytes] | None:
    """The words of a Latin-1 text in lower case, each cut where letters end; null for other texts.

    The tokenizer separates letters from what follows them as well, and so many
    words with different punctuation have the same parts.
    """
    try:
        data = text.lower().encode("latin-1")
    except UnicodeEncodeError:
        return None
    if b"<|" in data:  # may begin a token with letters and punctuation
        return None
    codes = np.frombuffer(data, np.uint8)
    letter = IS_LETTER[codes]
    cuts = np.flatnonzero(letter[:-1] & ~(letter | IS_SPACE[codes])[1:]) + 1
    return np.insert(codes, cuts, ord(" ")).tobytes().split()


class WordTokenizer:
    """Token ids of whole texts, as little-endian 32-bit bytes.

    Meant for tokenizers that drop white space and never join words across it.
    Each distinct word is then encoded once per worker, which is several times
    faster than encoding every text.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        ends = [i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")]
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[ends] = True
        # Latin words are kept as bytes, words of other texts as strings.
        self.known: dict[str | bytes, bytes] = {"": b""}

    def _encode_plain(self, words: list[str]) -> Iterator[bytes]:
        """The ids of single runs of letters, encoded together; each ends with the first token that ends a word."""
        for first in range(0, len(words), 1000):
            part = words[first:first + 1000]
            encoded = self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0]
            ids = np.array(encoded.ids, dtype="<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            assert len(ends) == len(part), "the tokenizer joins or splits words unexpectedly"
            data, start = ids.tobytes(), 0
            for end in ends.tolist():
                yield data[4 * start:4 * end]
                start = end

    def _encode_each(self, words: list[str]) -> Iterator[bytes]:
        for encoded in self.tokenizer.encode_batch_fast(words, add_special_tokens=False):
            yield np.array(encoded.ids, dtype="<u4").tobytes()

    def learn(self, words: set[str | bytes]) -> None:
        """Make ``known`` hold every given word."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {w: self.known[w] for w in words | {""} if w in self.known}
        new = [w for w in words if w not in self.known]
        latin = {w: w.decode("latin-1") for w in new if isinstance(w, bytes)}
        runs = [w for w, text in latin.items() if text.isalpha()]
        self.known.update(zip(runs, self._encode_plain([latin[w] for w in runs])))
        rest = [w for w, text in latin.items() if not text.isalpha()]
        self.known.update(zip(rest, self._encode_each([latin[w] for w in rest])))
        self._learn_others([w for w in new if isinstance(w, str)])

    def _learn_others(self, new: list[str]) -> None:
        parts = [PLAIN.fullmatch(w) for w in new]
        runs = [r for r in dict.fromkeys(m[1].lower() for m in parts if m) if r not in self.known]
        self.known.update(zip(runs, self._encode_plain(runs)))
        rest = dict.fromkeys([w for w, m in zip(new, parts) if not m] + [m[2] for m in parts if m and m[2]])
        rest = [r for r in rest if r not in self.known]
        self.known.update(zip(rest, self._encode_each(rest)))
        for word, m in zip(new, parts):
            if m:
                self.known[word] = self.known[m[1].lower()] + self.known[m[2]]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        split = [latin_words(t) if t else [] for t in texts]
        split = [t.replace("\n", " ").split(" ") if words is None else words for t, words in zip(texts, split)]
        self.learn(set().union(*split))
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)


def token_pieces(documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int, with_ids: bool = True,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ids and ``end_id``, cut after every ``capacity`` tokens.

    Returns ``id_column``, piece (from 0), start (ids before it), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers) and, if wanted, ids.
    Null and empty texts consist of ``end_id`` alone.  ``tokenizer_path`` is
    read on every node.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    step = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                rows = []
                for row_id, ids in zip(part.column(0).to_pylist(), tokenizer.encode(part.column(1).to_pylist())):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), step)):
                        own = ids[at:at + step]
                        rows.append((row_id, piece, at // 4, len(own) // 4, zlib.crc32(own), own))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                if with_ids:
                    columns[-1] = pa.array([np.frombuffer(r[-1], "<u4").astype(np.int32) for r in rows], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(columns[:len(names)], names)

    id_type = documents.schema[id_column].dataType.simpleString()
    names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    types = [{"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type],
             pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    schema = f"id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    texts = documents.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"))
    return texts.mapInArrow(cut, schema).withColumnRenamed("id", id_column)


def best_fit(lengths: np.ndarray, limits: np.ndarray, weights: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its offset there.

    A piece needs (tokens, 1 document, tokens squared) of a bin's ``limits``.
    Longest first, each goes to an open bin that has room in every respect:
    the one with the least weighted norm of what is left after it (``norm``),
    or with the largest weighted dot product of need and room (``dot``).
    """
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1) / limits
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room, number = np.empty((len(lengths), 3)), np.empty(len(lengths), np.int64)
    opened = used = 0
    smallest = needs.min(axis=0) if len(lengths) else np.zeros(3)
    slack = 1e-12
    for i in np.argsort(-lengths, kind="stable"):
        need, own = needs[i], room[:used]
        fits = np.flatnonzero((own[:, 0] + slack >= need[0]) & (own[:, 1] + slack >= need[1]) & (own[:, 2] + slack >= need[2]))
        if len(fits):
            left = own[fits] - need
            score = (left ** 2) @ weights if rule == "norm" else -(own[fits] * need) @ weights
            at = fits[np.argmin(score)]
        else:
            at, used = used, used + 1
            room[at], number[at] = 1.0, opened
            opened += 1
        bins[i], offsets[i] = number[at], round((1 - room[at, 0]) * limits[0])
        room[at] -= need
        if np.any(room[at] + slack < smallest):  # nothing fits any more
            used -= 1
            room[at], number[at] = room[used], number[used]
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int, most_documents: int | None = None, most_attention: float | None = None,
                weights: tuple[float, float, float] = (1.0, 0.05, 0.05), rule: str = "norm",
                pieces_per_group: int = 20_000) -> DataFrame:
    """``pieces`` (with a column length) with sequence_id and offset.

    A sequence holds at most ``capacity`` tokens, ``most_documents`` pieces and
    an attention cost (sum of squared lengths) of ``most_attention``; the
    defaults for the last two never bind.  Full pieces are sequences of their
    own.  The others are dealt at random into groups of about
    ``pieces_per_group``, each packed in one task, so that a group leaves at
    most a few sequences unfilled.  A piece that breaks a limit on its own
    raises an error.
    """
    limits = np.array([capacity, most_documents or capacity, most_attention or float(capacity) ** 2], float)
    share, key = np.array(weights, float), free_name(pieces, "piece_key")
    pieces = staged(pieces.withColumn(key, F.monotonically_increasing_id()))
    groups = max(1, -(-pieces.count() // pieces_per_group))

    def pack(number: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece", ignore_index=True)
        lengths = group["length"].to_numpy()
        if lengths.max() > limits[0] or float(lengths.max()) ** 2 > limits[2]:
            raise ValueError("a piece is longer than a sequence may be")
        bins, offsets = best_fit(lengths, limits, share, rule)
        return pd.DataFrame({"placed": group["piece"], "sequence_id": bins + (int(number[0]) << 32), "offset": offsets})

    # Only lengths go through the packing; ids are joined to their places afterwards.
    places = (pieces.select(F.col(key).alias("piece"), "length", F.pmod(F.xxhash64(key), F.lit(groups)).alias("group"))
              .groupBy("group").applyInPandas(pack, "placed long, sequence_id long, offset long"))
    return pieces.join(places, F.col(key) == F.col("placed")).drop(key, "placed")


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = 4096,
                   with_ids: bool = True, **limits) -> DataFrame:
    """Whole documents as pieces of at most ``capacity`` tokens with their place in a sequence.

    Returns the columns of ``token_pieces`` and ``pack_pieces``.  Rows that
    repeat an id are packed one by one; an empty table gives no pieces.
    """
    return pack_pieces(token_pieces(documents, tokenizer_path, end_id, capacity, with_ids), capacity, **limits)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, without the ids themselves."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer(), with_ids=False)


def pack_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The corpus as packed pieces with their token ids."""
    return pack_documents(docs, default_tokenizer())
