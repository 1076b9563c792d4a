"""Near-duplicate documents by min-max hashing: one pass of a hash function gives two signature values.

Under each permutation of all shingles, two sets share their least element with
a chance of their Jaccard similarity, and their greatest element as well.
Keeping both halves the hash evaluations, and as the two rarely fail together,
an estimate from them varies less.  Bands of values propose candidates, whose
whole shingle sets are then compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.columns import whole_text
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.near_copies import set_hash, similar_edges
from ledgerlens.llm.stages import staged
from ledgerlens.llm.text_arrays import BASE, mix, powers, shingle_sets, text_chunks


def bands_needed(percent: int, rows: int, missed: float) -> int:
    """An even number of bands of ``rows`` values, so that a pair of that similarity shares none with a chance of ``missed``."""
    return 2 * math.ceil(math.log(missed) / math.log(1 - (percent / 100) ** rows) / 2)


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One line of band keys for each shingle set; none is empty.

    Half of the bands hold minima and half maxima of the same permutations, so
    the two values of one permutation never stand in the same band.
    """
    shingles = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    half = bands // 2
    sums = np.zeros((2, half, len(sets)), np.uint64)
    seeds = mix(np.arange(1, 2 * half * rows + 1, dtype=np.uint64)).reshape(2, half, rows)
    weights = powers(BASE, rows)
    for band in range(half):
        for row in range(rows):
            # Shingles are well mixed hashes, so an odd factor permutes them well enough.
            placed = (shingles ^ seeds[0, band, row]) * (seeds[1, band, row] | np.uint64(1))
            sums[0, band] += np.minimum.reduceat(placed, starts) * weights[row]
            sums[1, band] += np.maximum.reduceat(placed, starts) * weights[row]
    numbers = np.arange(bands, dtype=np.uint64)[:, None]
    return mix(sums.reshape(bands, len(sets)) * BASE + numbers).T


def signature_rows(texts: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """(id, size, node, bands) per document; a node is the hash of a shingle set, whose bands each task sends once."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                sets = list(shingle_sets(data, offsets, words))
                nodes = [set_hash(s) if len(s) else None for s in sets]
                new = list({n: i for i, n in enumerate(nodes) if n is not None and n not in seen}.values())
                seen.update(nodes[i] for i in new)
                keys: list = [None] * len(sets)
                if new:
                    for i, own in zip(new, band_keys([sets[i] for i in new], bands, rows).view(np.int64)):
                        keys[i] = own
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))], ["id", "size", "node", "bands"])

    return texts.mapInArrow(sign, f"id {texts.schema['id'].dataType.simpleString()}, size long, node long, bands array<long>")


def candidate_edges(classes: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all nodes with a common band key: each of them with the smallest one."""
    keys = classes.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    return keys.join(shared.drop("high"), "key").where("node <> low").select(F.col("node").alias("a"), F.col("low").alias("b"))


def group_similar_documents(documents: DataFrame, words: int = 5, percent: int = 80, rows: int = 8, missed: float = 1e-6,
                            id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of near copies of each document and whether it stays.

    A document's set holds its distinct shingles of ``words`` words (runs
    without white space, A-Z in lower case); with fewer words, all of them make
    one shingle.  Two documents are linked if their sets' Jaccard similarity is
    at least ``percent`` hundredths, judged on whole sets.  A pair at that very
    limit goes unseen with a chance of ``missed``, more similar ones with less.

    Returns ``id_column``, n_shingles, component_id (the smallest id that links
    lead to) and kept (true where both agree), one row per input row.  Null
    texts, empty ones and those without words are linked with nothing and stay.
    Rows that repeat an id are all returned; a row without id is grouped only
    with rows of the same set.  An empty table gives no rows.
    """
    texts = documents.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"))
    signed = staged(signature_rows(texts, words, bands_needed(percent, rows, missed), rows))
    classes = staged(signed.where("node is not null").groupBy("node")
                     .agg(F.min("id").alias("first_id"), F.first("size").alias("size"),
                          F.first("bands", ignorenulls=True).alias("bands")))

    clusters = connected_components(candidate_edges(classes)).withColumnRenamed("component", "cluster")
    members = staged(clusters.join(classes, "node").select("cluster", "node", "size", F.col("first_id").alias("id")))
    linked = connected_components(similar_edges(texts, members, words, percent))

    firsts = classes.select("node", "first_id")
    roots = firsts.join(linked, "node").groupBy("component").agg(F.min("first_id").alias("root"))
    named = (firsts.join(linked, "node", "left").join(roots, "component", "left")
             .select("node", F.coalesce("root", "first_id").alias("root")))
    component = F.coalesce("root", "id")
    return (signed.select("id", "size", "node").join(named, "node", "left")
            .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept")))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their group of near copies: three-word shingles, similarity 0.85 or more."""
    return group_similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=85)
