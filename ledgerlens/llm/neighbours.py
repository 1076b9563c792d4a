"""Approximate nearest neighbours by robust-pruned directed graphs, one per shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.stages import staged

# Edges per vertex, vertices a search keeps, and how much longer a detour may be before an edge is kept.
DEGREE = 24
BEAM = 64
RELAXED = 1.2
# Vertices that a search expands at once, and queries searched together.
AT_ONCE = 4
BATCH = 512


def distances(vectors: np.ndarray, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Squared distance of each query to its row of ids; infinite for id -1."""
    found = 2 - 2 * np.einsum("qd,qkd->qk", queries, vectors[ids], optimize=True)
    return np.where(ids < 0, np.inf, found)


def beam_search(vectors: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``BEAM`` nearest vertices that a greedy walk from ``entry`` finds for each query, nearest first.

    Each step expands the nearest vertices that aren't expanded yet.  Missing
    ones have the id -1.
    """
    count, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((count, len(vectors) + 1), bool)
    seen[:, -1] = True
    beam = np.full((count, BEAM), -1)
    beam[:, 0], seen[:, entry] = entry, True
    near = distances(vectors, queries, beam)
    done = beam < 0
    while not done.all():
        waiting = np.where(done, np.inf, near)
        next_ = np.argpartition(waiting, AT_ONCE, axis=1)[:, :AT_ONCE]
        expand = np.where(np.take_along_axis(done, next_, 1), -1, np.take_along_axis(beam, next_, 1))
        np.put_along_axis(done, next_, True, 1)
        new = np.where(expand[:, :, None] < 0, -1, edges[expand]).reshape(count, -1)
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new = np.where(seen[rows, new], -1, new)
        seen[rows, new] = True
        ids = np.concatenate([beam, new], axis=1)
        far = np.concatenate([near, distances(vectors, queries, new)], axis=1)
        best = np.argsort(far, axis=1, kind="stable")[:, :BEAM]
        beam, near = np.take_along_axis(ids, best, 1), np.take_along_axis(far, best, 1)
        done = np.take_along_axis(np.concatenate([done, new < 0], axis=1), best, 1) | (beam < 0)
    return beam, near


def robust_prune(vectors: np.ndarray, candidates: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours per row of candidates.

    The nearest candidate stays and removes those to which it is a good step on
    the way: nearer to them than the row's own vertex is, by ``RELAXED``.
    """
    order = np.argsort(near, axis=1, kind="stable")
    candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
    own = vectors[candidates]
    between = 2 - 2 * own @ own.transpose(0, 2, 1)
    alive, rows = np.isfinite(near), np.arange(len(candidates))
    kept = np.full((len(candidates), DEGREE), -1)
    for k in range(DEGREE):
        first = np.argmax(alive, axis=1)
        some = alive[rows, first]
        if not some.any():
            break
        kept[some, k] = candidates[rows, first][some]
        alive &= RELAXED ** 2 * between[rows, first] > near
        alive[rows, first] = False
    return kept


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges (-1: none) and the entry of a graph over unit vectors.

    Vertices are added in growing batches: a search in the graph so far
    proposes neighbours, pruning chooses among them, and the chosen ones get an
    edge back.  A second pass over all vertices improves early edges.
    """
    count = len(vectors)
    edges = np.full((count, DEGREE), -1)
    entry = int(np.argmax(vectors @ vectors.mean(axis=0)))
    order = np.random.default_rng(7).permutation(count)
    order = np.r_[entry, order[order != entry]]
    for again in (False, True):
        start = 0 if again else 1
        while start < count:
            batch = order[start:start + (BATCH if again else min(BATCH, max(1, start // 2)))]
            start += len(batch)
            found, near = beam_search(vectors, edges, entry, vectors[batch])
            found = np.concatenate([found, edges[batch]], axis=1)
            found[:, BEAM:][(found[:, BEAM:, None] == found[:, None, :BEAM]).any(axis=2)] = -1
            found[found == batch[:, None]] = -1
            edges[batch] = robust_prune(vectors, found, distances(vectors, vectors[batch], found))
            add_back(vectors, edges, batch)
    return edges, entry


def add_back(vectors: np.ndarray, edges: np.ndarray, batch: np.ndarray) -> None:
    """Give each neighbour of ``batch`` an edge back, and prune those that then have too many."""
    to, back = edges[batch].ravel(), np.repeat(batch, DEGREE)
    to, back = to[to >= 0], back[to >= 0]
    order = np.argsort(to, kind="stable")
    to, back = to[order], back[order]
    targets, first, counts = np.unique(to, return_index=True, return_counts=True)
    new = np.full((len(targets), min(int(counts.max(initial=0)), BEAM)), -1)
    place = np.arange(len(to)) - np.repeat(first, counts)
    fits = place < new.shape[1]
    new[np.repeat(np.arange(len(targets)), counts)[fits], place[fits]] = back[fits]
    old = edges[targets]
    new[(new[:, :, None] == old[:, None, :]).any(axis=2)] = -1
    both = np.concatenate([old, new], axis=1)
    edges[targets] = robust_prune(vectors, both, distances(vectors, vectors[targets], both))


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector as doubles, dims) of the vectors with a direction: finite, complete and not zero."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
            .where(F.col("vector").isNotNull() & F.col("id").isNotNull())
            .where(finite & F.exists("vector", lambda x: x != 0)).withColumn("dims", F.size("vector")))


def build_index(usable: DataFrame, shard_size: int, neighbours: int) -> tuple[DataFrame, int]:
    """One row per shard with its vectors, their ids and the graph, and the number of shards.

    Equal vectors are one vertex, which holds the smallest ids: no query can
    return more of them than it returns rows.
    """
    shards = max(1, -(-usable.count() // shard_size))
    copies = Window.partitionBy("vector").orderBy("id")
    vertices = (usable.withColumn("place", F.row_number().over(copies)).where(F.col("place") <= neighbours + 1)
                .groupBy("vector").agg(F.min("dims").alias("dims"), F.sort_array(F.collect_list("id")).alias("ids"))
                .withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")))

    def index(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("ids", key=lambda ids: ids.map(lambda x: x[0]), ignore_index=True)
        vectors = np.stack(group["vector"].to_list())
        ids = np.full((len(group), neighbours + 1), -1, np.int64)
        for row, own in zip(ids, group["ids"]):
            row[:len(own)] = own
        edges, entry = build_graph(unit(vectors).astype(np.float32))
        return pd.DataFrame([{"dims": key[0], "shard": key[1], "vectors": vectors.tobytes(), "ids": ids.tobytes(),
                              "edges": edges.astype(np.int32).tobytes(), "entry": entry}])

    schema = "dims int, shard int, vectors binary, ids binary, edges binary, entry int"
    return staged(vertices.repartition(shards, "dims", "shard").groupBy("dims", "shard").applyInPandas(index, schema)), shards


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled ** 2).sum(axis=1, keepdims=True))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 5, shard_size: int = 4000,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each row of ``queries``, the nearest rows of ``vectors`` by cosine that the graphs find.

    Returns query_id, rank (from 1), ``id_column`` and score (the cosine in
    double precision), nearest first, ties to the smaller id.  A query never
    finds its own id.  Vectors that are null or zero, or hold null or
    non-finite components, take no part, and vectors of different lengths don't
    meet.  Every shard is searched for every query, in blocks of queries.  Rows that repeat an id are candidates of
    their own.
    """
    index, shards = build_index(usable_vectors(vectors, id_column, vector_column), shard_size, neighbours)
    asked = usable_vectors(queries, id_column, vector_column)
    blocks = max(1, -(-asked.count() // 2048))

    def block(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{"dims": key[0], "query_ids": group["id"].to_numpy(np.int64).tobytes(),
                              "queries": np.stack(group["vector"].to_list()).tobytes()}])

    asked = staged(asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).groupBy("dims", "block")
                   .applyInPandas(block, "dims int, query_ids binary, queries binary"))

    def search(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups:
            for row in group.itertuples():
                yield search_shard(row, neighbours)

    # Each shard needs a copy of all queries, far more than their stored size shows, so neither side is broadcast.
    copies = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    pairs = (copies.repartition(shards, "dims", "shard")
             .join(index.repartition(shards, "dims", "shard").hint("merge"), ["dims", "shard"]))
    found = pairs.mapInPandas(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))


def search_shard(row, neighbours: int) -> pd.DataFrame:
    """The nearest ids of one shard for a block of queries."""
    vectors = np.frombuffer(row.vectors).reshape(-1, row.dims)
    ids = np.frombuffer(row.ids, np.int64).reshape(len(vectors), -1)
    edges = np.frombuffer(row.edges, np.int32).reshape(len(vectors), -1)
    queries, query_ids = np.frombuffer(row.queries).reshape(-1, row.dims), np.frombuffer(row.query_ids, np.int64)
    units, unit_queries, parts = unit(vectors), unit(queries), []
    short = units.astype(np.float32)
    for a in range(0, len(queries), BATCH):
        own, own_ids = unit_queries[a:a + BATCH], query_ids[a:a + BATCH]
        beam, _ = beam_search(short, edges, row.entry, own.astype(np.float32))
        score = np.where(beam < 0, -np.inf, np.einsum("qd,qkd->qk", own, units[beam]))
        found = ids[beam]
        score = np.repeat(score[:, :, None], found.shape[2], axis=2)
        score[(found < 0) | (found == own_ids[:, None, None])] = -np.inf
        score, found = score.reshape(len(own), -1), found.reshape(len(own), -1)
        best = np.lexsort((found, -score), axis=1)[:, :neighbours]
        score, found = np.take_along_axis(score, best, 1), np.take_along_axis(found, best, 1)
        part = pd.DataFrame({"query_id": np.repeat(own_ids, found.shape[1]), "id": found.ravel(), "score": score.ravel()})
        parts.append(part[np.isfinite(part["score"])])
    return pd.concat(parts)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
