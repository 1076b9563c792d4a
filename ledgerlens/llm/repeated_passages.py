"""Removes passages that an earlier document has already, byte by byte.

Every string of ``LENGTH`` bytes has an anchor: the least of its q-grams by
hash.  Strings with the same anchor meet in one task, so no suffix has to be
compared with all others.  Neighbouring strings with one anchor form a context.
Whole contexts that an earlier document has are settled by their hash.  Where
only parts agree, as at both ends of a copied passage, the suffixes of the
contexts are sorted by bucket-pointer refinement.  An anchor that very many
documents have is spread over several tasks, each of which gets some of its strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.columns import whole_text
from ledgerlens.llm.stages import staged
from ledgerlens.llm.text_arrays import INVERSE, mix, powers, prefix_hash, span_hash, text_chunks

LENGTH = 50
GRAM = 20
# A scan task passes contexts on when it holds so many.
HELD_CONTEXTS = 500_000
# The same for single strings, which have more buckets than contexts by this factor.
HELD_STRINGS = 1_000_000
STRING_BUCKETS = 4
POSITION = np.uint64(2 ** 31 - 1)
RECORD = np.dtype([("anchor", "<u4"), ("context", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("length", "<i4")])
STRING = np.dtype([("hash", "<u8"), ("doc", "<i8"), ("start", "<i4")])
SPAN = np.dtype([("doc", "<i8"), ("start", "<i4"), ("length", "<i4")])


def packed(records: np.ndarray) -> bytes:
    """Records compressed column by column, each column with its like bytes together."""
    columns = [np.ascontiguousarray(records[n]).view(np.uint8).reshape(len(records), -1).T.tobytes() for n in records.dtype.names]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(columns))


def unpacked(data: bytes, kind: np.dtype) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    records, at = np.empty(len(raw) // kind.itemsize, kind), 0
    for name in kind.names:
        width = kind[name].itemsize
        part = raw[at:at + width * len(records)].reshape(width, -1).T
        records[name] = np.ascontiguousarray(part).view(kind[name]).ravel()
        at += width * len(records)
    return records


def contexts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, context hash, start and length of each context of the texts."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    sums = prefix_hash(data)
    grams = (sums[GRAM:] - sums[:-GRAM]) * powers(INVERSE, len(data) - GRAM + 1)
    # The position in the low bits makes the leftmost of equal q-grams the least.
    least = (grams & ~POSITION) | np.arange(len(grams), dtype=np.uint64)
    covered, wanted = 1, LENGTH - GRAM + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    inside = np.ones(count, bool)
    for end in offsets[1:-1]:
        inside[max(0, end - LENGTH + 1):end] = False
    windows = np.flatnonzero(inside)
    anchors = (least[windows] & POSITION).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (np.diff(anchors) != 0) | (np.diff(windows) != 1)][:len(windows)])
    starts = windows[new]
    lengths = np.diff(np.r_[new, len(windows)]) + LENGTH - 1
    return mix(grams[anchors[new]]), span_hash(sums, starts, starts + lengths), starts, lengths


def first_documents(group: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each row, the smallest document of its group."""
    order = np.argsort(group, kind="stable")
    new = np.flatnonzero(np.r_[True, np.diff(group[order]) != 0][:len(order)])
    lowest = np.minimum.reduceat(doc[order], new) if len(new) else doc[:0]
    result = np.empty_like(doc)
    result[order] = np.repeat(lowest, np.diff(np.r_[new, len(order)]))
    return result


def dealt(records: np.ndarray, bucket: np.ndarray, buckets: int, kind: str) -> list[tuple[str, int, bytes]]:
    """(kind, bucket, records) for each bucket that has records."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    return [(kind, b, packed(records[order[x:y]])) for b, (x, y) in enumerate(zip(cuts[:-1], cuts[1:])) if y > x]


def document_bucket(doc: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(doc.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)


ROWS = "kind string, bucket int, records binary"


def anchor_rows(texts: DataFrame, buckets: int) -> DataFrame:
    """All contexts, dealt by anchor; copies within a scan task are settled there."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0

        def flush() -> pa.RecordBatch:
            anchor, context, doc, start, length = (np.concatenate(c) for c in zip(*parts))
            records = np.empty(len(anchor), RECORD)
            records["anchor"], records["context"], records["doc"] = anchor >> np.uint64(32), context, doc
            records["start"], records["length"] = start, length
            copies = first_documents(context, doc) < doc
            bucket = (anchor[~copies] & np.uint64(2 ** 32 - 1)) % np.uint64(buckets)
            spans = records[copies][list(SPAN.names)].astype(SPAN)
            rows = dealt(records[~copies], bucket.astype(np.int64), buckets, "anchor")
            rows += dealt(spans, document_bucket(spans["doc"], buckets), buckets, "covered")
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int32(), pa.binary()))],
                                              ["kind", "bucket", "records"])

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for first, data, offsets in text_chunks(batch.column(1), 1 << 20):
                anchor, context, start, length = contexts(data, offsets)
                row = np.searchsorted(offsets, start, side="right") - 1
                parts.append((anchor, context, ids[first + row], start - offsets[row], length))
                held += len(anchor)
                if held > HELD_CONTEXTS:
                    yield flush()
                    parts, held = [], 0
        if held:
            yield flush()

    return texts.mapInArrow(scan, ROWS)


def settle_contexts(group: pd.DataFrame, buckets: int, large_anchor: int) -> pd.DataFrame:
    """Spans of contexts that an earlier document has, and the contexts whose suffixes have to be compared.

    In the latter, the field context tells whether the anchor has more than ``large_anchor`` of them.
    """
    records = np.concatenate([unpacked(r, RECORD) for r in group["records"]])
    copies = first_documents(records["context"], records["doc"]) < records["doc"]
    covered, rest = records[copies][list(SPAN.names)].astype(SPAN), records[~copies]
    order = np.lexsort((rest["context"], rest["anchor"]))
    rest = rest[order]
    new = np.r_[True, np.diff(rest["anchor"]) != 0][:len(rest)]
    group_of = np.cumsum(new) - 1
    several = np.zeros(int(new.sum()), bool)
    several[group_of[1:][(np.diff(rest["context"]) != 0) & ~new[1:]]] = True
    rest["context"] = (np.bincount(group_of) > large_anchor)[group_of] if len(rest) else 0
    open_ = rest[several[group_of]] if len(rest) else rest
    rows = dealt(covered, document_bucket(covered["doc"], buckets), buckets, "covered")
    rows += dealt(open_, document_bucket(open_["doc"], buckets), buckets, "open")
    return pd.DataFrame(rows, columns=["kind", "bucket", "records"])


def per_document(group: pd.DataFrame, kind: np.dtype) -> pd.DataFrame:
    """One row per document with its records."""
    records = np.concatenate([unpacked(r, kind) for r in group["records"]])
    records = records[np.lexsort((records["start"], records["doc"]))]
    cuts = np.flatnonzero(np.r_[True, np.diff(records["doc"]) != 0])
    return pd.DataFrame({"id": records["doc"][cuts], "records": [p.tobytes() for p in np.split(records, cuts[1:])]})


def refined_buckets(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """A bucket for each position, equal where the next ``LENGTH`` bytes are equal.

    Starts with buckets of 8 bytes.  The buckets with several members are then
    sorted by the bucket of a later offset, which doubles the depth: the
    buckets of one pass serve as sort keys of the next.
    """
    padded = np.r_[data, np.zeros(LENGTH, np.uint8)]
    gram = np.zeros(len(data), np.uint64)
    for i in range(8):
        gram = (gram << np.uint64(8)) | padded[i:i + len(data)]
    _, bucket = np.unique(gram, return_inverse=True)
    bucket, depth = np.r_[bucket, np.zeros(LENGTH, np.int64)], 8
    while depth < LENGTH:
        step = min(depth, LENGTH - depth)
        sizes = np.bincount(bucket[:len(data)])
        split = np.flatnonzero(sizes[bucket[:len(data)]] > 1)
        pairs = bucket[split] * np.int64(len(bucket) + len(sizes)) + bucket[split + step]
        _, refined = np.unique(pairs, return_inverse=True)
        # Only split buckets get new numbers; the others keep theirs as numbers beyond those.
        after = bucket + len(split)
        after[split] = refined
        _, bucket = np.unique(after, return_inverse=True)
        depth += step
    return bucket[positions]


def common_strings(group: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """Spans of ``LENGTH`` bytes that an earlier document has, among contexts that may have strings in common."""
    bucket, rows = int(group["bucket"].iat[0]), []
    if bucket >= 2 * buckets:
        spans, _ = repeated_strings(np.concatenate([unpacked(r, STRING) for r in group["records"]]))
        rows = dealt(spans, document_bucket(spans["doc"], buckets), buckets, "covered")
    elif bucket >= buckets:
        rows = [("covered", bucket - buckets, r) for r in group["records"]]
    else:
        records = np.concatenate([np.frombuffer(r, SPAN) for r in group["records"]])
        data = np.frombuffer(b"".join(group["bytes"]), np.uint8)
        begins = np.cumsum(records["length"]) - records["length"]
        counts = records["length"] - LENGTH + 1
        row = np.repeat(np.arange(len(records)), counts)
        within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        doc = records["doc"][row]
        copies = first_documents(refined_buckets(data, begins[row] + within), doc) < doc
        spans = np.empty(int(copies.sum()), SPAN)
        spans["doc"], spans["start"], spans["length"] = doc[copies], (records["start"][row] + within)[copies], LENGTH
        rows = dealt(spans, document_bucket(spans["doc"], buckets), buckets, "covered")
    return pd.DataFrame(rows, columns=["kind", "bucket", "records"])


class DealtStrings:
    """Single strings of large anchors, dealt by their hashes.

    Of equal ones only those of the smallest document go on; the others are covered.
    Buckets of covered spans come after those of contexts, and the ones of strings after both.
    """

    def __init__(self, buckets: int):
        self.buckets = buckets
        self.parts: list[np.ndarray] = []
        self.held = 0

    def add(self, doc: int, text: bytes, records: np.ndarray) -> None:
        counts = records["length"].astype(np.int64) - LENGTH + 1
        starts = np.repeat(records["start"] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        strings = np.empty(len(starts), STRING)
        strings["hash"] = span_hash(prefix_hash(np.frombuffer(text, np.uint8)), starts, starts + LENGTH)
        strings["doc"], strings["start"] = doc, starts
        self.parts.append(strings)
        self.held += len(strings)

    def rows(self) -> list[tuple[int, bytes, None]]:
        """(bucket, records, no bytes) of the strings held, which are let go."""
        if not self.held:
            return []
        strings = np.concatenate(self.parts)
        self.parts, self.held = [], 0
        covered, rest = repeated_strings(strings)
        rows = [(self.buckets + b, r, None) for _, b, r in dealt(covered, document_bucket(covered["doc"], self.buckets), self.buckets, "")]
        spread = STRING_BUCKETS * self.buckets
        return rows + [(2 * self.buckets + b, r, None)
                       for _, b, r in dealt(rest, (rest["hash"] % np.uint64(spread)).astype(np.int64), spread, "")]


def repeated_strings(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans of strings that a smaller document has, and the other strings."""
    copies = first_documents(strings["hash"], strings["doc"]) < strings["doc"]
    spans = np.empty(int(copies.sum()), SPAN)
    spans["doc"], spans["start"], spans["length"] = strings["doc"][copies], strings["start"][copies], LENGTH
    return spans, strings[~copies]


def open_contexts(texts: DataFrame, opened: DataFrame, buckets: int) -> DataFrame:
    """The bytes of the contexts to compare, dealt by anchor, and those of large anchors string by string."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces: dict[int, tuple[list, list]] = {}
            strings = DealtStrings(buckets)
            for doc, text, records in zip(batch["id"], batch["text"], batch["records"]):
                text, records = text.encode(), np.frombuffer(records, RECORD)
                large = records["context"] > 0
                # Rows that repeat an id may have other texts than the one with these contexts.
                fits = records["start"].astype(np.int64) + records["length"] <= len(text)
                if (large & fits).any():
                    strings.add(doc, text, records[large & fits])
                    if strings.held > HELD_STRINGS:
                        yield pd.DataFrame(strings.rows(), columns=["bucket", "records", "bytes"])
                for anchor, _, _, start, length in records[~large].tolist():
                    own = pieces.setdefault(anchor % buckets, ([], []))
                    own[0].append((doc, start, length))
                    own[1].append(text[start:start + length])
            rows = [(b, np.array(s, SPAN).tobytes(), b"".join(t)) for b, (s, t) in pieces.items()]
            yield pd.DataFrame([*rows, *strings.rows()], columns=["bucket", "records", "bytes"])

    return texts.join(opened.hint("merge"), "id").mapInPandas(cut, "bucket int, records binary, bytes binary")


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             large_anchor: int = 10_000, documents_per_bucket: int = 1000) -> DataFrame:
    """Documents without the strings of 50 bytes that documents with smaller ids have.

    Each byte that such a string covers is removed; strings may overlap, don't
    cross documents and are judged on the input.  Returns ``id_column``,
    n_bytes, n_removed, n_spans (runs of removed bytes) and kept (the remaining
    bytes, which may end within a character), one row per input row.  Null
    texts are empty.  Rows that repeat an id count as one document, so nothing
    is removed because of a copy under the same id, but spans found in one of
    them apply to all.  Rows without id are returned whole.  An empty table
    gives no rows.

    Anchors with more than ``large_anchor`` different contexts are compared in
    several tasks.  A task handles the contexts of about ``documents_per_bucket``
    documents of usual length at a time.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), whole_text(text_column).alias("text"))
    named = texts.where("id is not null")
    buckets = max(16, named.count() // documents_per_bucket)

    found = staged(anchor_rows(named, buckets))
    settled = staged(found.where("kind = 'anchor'").groupBy("bucket")
                     .applyInPandas(lambda g: settle_contexts(g, buckets, large_anchor), ROWS))
    opened = (settled.where("kind = 'open'").groupBy("bucket")
              .applyInPandas(lambda g: per_document(g, RECORD), "id long, records binary"))
    compared = staged(open_contexts(named, opened, buckets).groupBy("bucket")
                      .applyInPandas(lambda g: common_strings(g, buckets), ROWS))
    covered = (found.union(settled).union(compared).where("kind = 'covered'").groupBy("bucket")
               .applyInPandas(lambda g: per_document(g, SPAN), "id long, records binary"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, records in zip(batch["text"], batch["records"]):
                data = np.frombuffer(text.encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int32)
                if records is not None:
                    spans = np.frombuffer(records, SPAN)
                    spans = spans[spans["start"] + spans["length"] <= len(data)]
                    np.add.at(change, spans["start"], 1)
                    np.add.at(change, spans["start"] + spans["length"], -1)
                gone = np.cumsum(change[:-1]) > 0
                runs = int((gone & ~np.r_[False, gone[:-1]][:len(gone)]).sum())
                rows.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            counts = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"], index=batch.index)
            yield pd.concat([batch[["id"]], counts], axis=1)

    return (texts.join(covered.hint("merge"), "id", "left")
            .mapInPandas(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", id_column))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents, as sizes and a checksum."""
    left = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
