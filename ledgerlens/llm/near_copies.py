"""Near-duplicate documents: an exact Jaccard join on word shingles by vertical partitioning.

The global order of shingles (by hash) is cut into fragments.  Two documents
whose sets differ in at most d shingles agree on all but d fragments, so they
meet in the exchange if each sends its d + 1 largest fragments.  Documents that
meet are then compared in blocks: overlaps are counted fragment by fragment and
summed per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.columns import free_name, whole_text
from ledgerlens.llm.stages import staged
from ledgerlens.llm.text_arrays import BASE, mix, shingle_sets, text_chunks

# Sizes of sets are divided into classes by this ratio; each class has its own fragments.
CLASS_RATIO = 1.4
# Fragments per class, relative to the fewest that the method needs.
SPARE_FRAGMENTS = 1.3
# Documents of one block and about how many shingles they have together, so that blocks of long texts hold fewer.
BLOCK = 256
BLOCK_SHINGLES = 1 << 20
# When overlaps are counted: shingles sorted at once, and distinct ones of one fragment.
SORTED_AT_ONCE = 1 << 20
FRAGMENT = 4096


def size_class(size: int) -> int:
    return int(np.log(size) / np.log(CLASS_RATIO) + 1e-9)


def largest_of(size_class_: int) -> int:
    """The largest set size of a class."""
    size = int(CLASS_RATIO ** (size_class_ + 1)) + 2
    while size_class(size) > size_class_:
        size -= 1
    return size


def most_different(sizes_sum: int, percent: int) -> int:
    """The most shingles in which two sets of that many together may differ."""
    return sizes_sum * (100 - percent) // (100 + percent)


def set_hash(shingles: np.ndarray) -> int:
    """A signed 64-bit name for a shingle set."""
    return int(mix(shingles.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


class FragmentKeys:
    """The keys under which a shingle set meets all sets that are similar enough."""

    def __init__(self, percent: int):
        self.percent = percent
        self.classes: dict[int, tuple[int, int]] = {}

    def of(self, shingles: np.ndarray) -> np.ndarray:
        size, keys = len(shingles), []
        largest_partner = 100 * size // self.percent
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(mix(shingles + BASE), out=sums[1:])
        for c in range(size_class(size), size_class(largest_partner) + 1):
            if c not in self.classes:
                top = largest_of(c)
                self.classes[c] = top, int(most_different(2 * top, self.percent) * SPARE_FRAGMENTS) + 1
            top, fragments = self.classes[c]
            different = most_different(size + min(top, largest_partner), self.percent)
            at = ((shingles >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
            cuts = np.searchsorted(at, np.arange(fragments + 1, dtype=np.uint64))
            content = mix((sums[cuts[1:]] - sums[cuts[:-1]]) * BASE
                          + np.arange(fragments, dtype=np.uint64) + np.uint64((c + 1) << 40))
            # Both documents of a pair rank a common fragment alike, so the largest common one is sent by both.
            largest = np.lexsort((content, cuts[:-1] - cuts[1:]))[:different + 1]
            keys.append(content[largest])
        return np.concatenate(keys)


def star(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per distinct key its smallest node, and edges from the key's other nodes to it."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    first = np.r_[True, keys[1:] != keys[:-1]][:len(keys)]
    lowest = nodes[first][np.cumsum(first) - 1]
    other = nodes != lowest
    edges = np.unique(np.stack([nodes[other], lowest[other]], axis=1), axis=0)
    return keys[first], nodes[first], edges


def shingle_rows(documents: DataFrame, words: int, percent: int, buckets: int) -> DataFrame:
    """Two kinds of rows: (id, size, node) per document, and (bucket, records) with keys to exchange.

    A node is the hash of a shingle set.  Each scan task sends a key once, for
    its smallest node, and links its other nodes to that one itself.
    """
    id_type = documents.schema["id"].dataType

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments, seen, keys, nodes, held = FragmentKeys(percent), set(), [], [], 0

        def flush() -> pa.RecordBatch:
            key, node, edges = star(np.concatenate(keys), np.concatenate(nodes))
            cuts = np.searchsorted(key, np.array([(b << 64) // buckets for b in range(buckets)], np.uint64))
            parts = np.split(np.stack([key, node], axis=1), cuts[1:])
            rows = [(b, p.tobytes()) for b, p in enumerate(parts) if len(p)] + [(-1, edges.tobytes())] * bool(len(edges))
            empty = [pa.nulls(len(rows), t) for t in (arrow_id, pa.int64(), pa.int64())]
            return pa.RecordBatch.from_arrays([*empty, pa.array([r[0] for r in rows], pa.int32()),
                                               pa.array([r[1] for r in rows], pa.binary())], names)

        for batch in batches:
            arrow_id = batch.schema.field(0).type
            for first, data, offsets in text_chunks(batch.column(1)):
                sizes, own = [], []
                for shingles in shingle_sets(data, offsets, words):
                    node = set_hash(shingles) if len(shingles) else None
                    sizes.append(len(shingles))
                    own.append(node)
                    if node is not None and node not in seen:
                        seen.add(node)
                        keys.append(fragments.of(shingles))
                        nodes.append(np.full(len(keys[-1]), node, np.int64).view(np.uint64))
                        held += len(keys[-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sizes)), pa.array(sizes, pa.int64()), pa.array(own, pa.int64()),
                     pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.binary())], names)
                if held > 500_000:
                    yield flush()
                    keys, nodes, held = [], [], 0
        if held:
            yield flush()

    names = ["id", "size", "node", "bucket", "records"]
    return documents.mapInArrow(scan, f"id {id_type.simpleString()}, size long, node long, bucket int, records binary")


def meeting_edges(rows: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all nodes with a common key."""
    def meet(group: pd.DataFrame) -> pd.DataFrame:
        pairs = np.concatenate([np.frombuffer(r, np.uint64) for r in group["records"]]).reshape(-1, 2)
        edges = pairs if group["bucket"].iat[0] < 0 else star(pairs[:, 0], pairs[:, 1])[2]
        return pd.DataFrame(edges.view(np.int64), columns=["a", "b"])

    # Edges found in scan tasks need no common task.
    task = F.when(F.col("bucket") < 0, F.xxhash64("records")).otherwise(F.col("bucket"))
    return (rows.where("bucket is not null").select("bucket", "records", task.alias("task"))
            .groupBy("task").applyInPandas(meet, "a long, b long"))


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles every two of the sorted ``sets`` share, counted by ranges of hashes to bound memory."""
    common = np.zeros((len(sets), len(sets)), np.float32)
    ranges = sum(map(len, sets)) // SORTED_AT_ONCE + 1
    limits = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
    cuts = [np.r_[0, np.searchsorted(s, limits), len(s)] for s in sets]
    for r in range(ranges):
        own = [s[c[r]:c[r + 1]] for s, c in zip(sets, cuts)]
        owners = np.repeat(np.arange(len(sets)), [len(s) for s in own])
        _, place, counts = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        rank = np.cumsum(counts > 1) - 1
        shared = counts[place] > 1
        place, owners = rank[place[shared]], owners[shared]
        order = np.argsort(place, kind="stable")
        place, owners = place[order], owners[order]
        for start in range(0, int(place[-1]) + 1 if len(place) else 0, FRAGMENT):
            a, b = np.searchsorted(place, [start, start + FRAGMENT])
            part = np.zeros((len(sets), FRAGMENT), np.float32)
            part[owners[a:b], place[a:b] - start] = 1
            common += part @ part.T
    return common


def links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the position of the first set that it is connected with through similar ones."""
    sizes = np.array([len(s) for s in sets], np.float64)
    common = common_shingles(sets).astype(np.float64)
    similar = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(similar, True)
    label = np.arange(len(sets))
    while True:
        lower = np.where(similar, label[None, :], len(sets)).min(axis=1)
        lower = lower[lower]
        if np.array_equal(lower, label):
            return label
        label = lower


def similar_edges(documents: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges (a, b) that connect the similar nodes of each cluster.

    ``members`` has cluster, node, the set's size and the id of one document
    with that set.  Clusters with many documents or long ones are divided into
    blocks, and every two blocks are compared in a task of their own.
    """
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("size") / BLOCK_SHINGLES))
    sizes = members.groupBy("cluster").agg(blocks.cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    with_other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (members.join(sizes, "cluster").withColumn("own", own).withColumn("other", with_other)
             .where("own <> other or blocks = 1")
             .select("cluster", "node", "id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    # Texts are exchanged at every size: the list of members grows with them.
    texts = staged(documents.join(members.select("id", "node").hint("merge"), "id"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets = []
        for _, data, offsets in text_chunks(pa.array(group["text"], pa.string())):
            sets.extend(shingle_sets(data, offsets, words))
        node = group["node"].to_numpy()
        # An id that stands for several texts brings them all; only the one that was asked for counts.
        asked = [i for i, s in enumerate(sets) if len(s) and set_hash(s) == node[i]]
        sets, nodes = [sets[i] for i in asked], node[asked]
        if len(sets) < 2:
            return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
        label = links(sets, percent)
        linked = label != np.arange(len(sets))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[label[linked]]})

    return (dealt.join(texts.drop("id"), "node").select("cluster", "i", "j", "node", "text")
            .groupBy("cluster", "i", "j").applyInPandas(compare, "a long, b long"))


def group_near_copies(documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The group of near copies of each document.

    A document's set holds its distinct shingles of ``words`` words (runs
    without white space, A-Z in lower case); with fewer words, all of them make
    one shingle.  Two documents are linked if their sets' Jaccard similarity is
    at least ``percent`` hundredths.  No link is missed; sets and shingles are
    told apart by 64-bit hashes.

    Returns ``id_column``, n_shingles and component_id, the smallest id that
    links lead to, one row per input row.  Null texts, empty ones and those
    without words are linked with nothing.  A row without id is grouped only
    with rows of the same set.
    """
    texts = documents.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"))
    buckets = max(16, texts.count() // 4000)
    rows = staged(shingle_rows(texts, words, percent, buckets))
    own = rows.where("bucket is null").select("id", "size", "node")
    classes = staged(own.where("node is not null").groupBy("node")
                     .agg(F.min("id").alias("first_id"), F.first("size").alias("size")))

    clusters = connected_components(meeting_edges(rows)).withColumnRenamed("component", "cluster")
    members = staged(clusters.join(classes, "node").select("cluster", "node", "size", F.col("first_id").alias("id")))
    linked = connected_components(similar_edges(texts, members, words, percent))

    roots = classes.join(linked, "node").groupBy("component").agg(F.min("first_id").alias("root"))
    named = (classes.join(linked, "node", "left").join(roots, "component", "left")
             .select("node", F.coalesce("root", "first_id").alias("root")))
    return (own.join(named, "node", "left")
            .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                    F.coalesce("root", "id").alias("component_id")))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their group: three-word shingles, similarity 0.9 or more."""
    return group_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=90)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id.

    Documents without words all stay.  Extra columns may have any names.
    """
    keep = free_name(docs, "keep")
    first = group_near_copies(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    kept = first.withColumnRenamed("doc_id", keep)
    return docs.join(kept.hint("merge"), F.col("doc_id").eqNullSafe(F.col(keep)), "left_semi")
