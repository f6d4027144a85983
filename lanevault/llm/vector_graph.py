"""Approximate nearest neighbours by cosine, with robust-pruned directed graphs.

The vectors are dealt into shards that fit into one task each. In every shard a
graph is grown in batches: a greedy search on the graph so far proposes
neighbours for the new vectors, and pruning drops those that a kept neighbour
already leads to, unless they are clearly nearer to the vector itself. The few
edges left point in all directions, so that a beam search started at the middle
reaches any vector in few steps.

Every query is searched in every shard, in blocks. Equal vectors are indexed
once, with the ids that an answer could need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanevault.config import shared_dir

SHARD_ROWS = 16_000
QUERY_BLOCK = 1000
DEGREE = 32
BEAM = 64
#: How much nearer a kept neighbour must be to a candidate than the vector itself is, to replace it.
RELAX = 1.2
#: Vectors searched or inserted at once.
BATCH = 256


def _distances(vectors: np.ndarray, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Squared distances of unit vectors: each point to its own row of ``ids``; infinite where an id is -1."""
    near = np.einsum("bd,bcd->bc", points, vectors[ids])
    return np.where(ids < 0, np.inf, np.maximum(2 - 2 * near, 0)).astype(np.float32)


def beam_search(vectors: np.ndarray, edges: np.ndarray, start: int, points: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Ids and squared distances of the nearest vectors found for each point, nearest first, padded with -1."""
    rows = np.arange(len(points))
    seen = np.zeros((len(points), len(vectors) + 1), bool)  # the last column stands for -1
    seen[:, [start, -1]] = True
    ids = np.full((len(points), beam), -1)
    ids[:, 0] = start
    distances = _distances(vectors, points, ids)
    open_ = ids >= 0
    while open_.any():
        best = np.argmax(open_, axis=1)  # the nearest one not yet followed
        following = np.where(open_[rows, best], ids[rows, best], -1)
        open_[rows, best] = False
        new = np.where(following[:, None] < 0, -1, edges[following])
        new = np.where(seen[rows[:, None], new], -1, new)
        seen[rows[:, None], new] = True
        ids = np.concatenate([ids, new], axis=1)
        distances = np.concatenate([distances, _distances(vectors, points, new)], axis=1)
        open_ = np.concatenate([open_, new >= 0], axis=1)
        order = np.argsort(distances, axis=1, kind="stable")[:, :beam]
        ids, distances, open_ = (np.take_along_axis(x, order, axis=1) for x in (ids, distances, open_))
    return ids, distances


def robust_prune(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours out of each row of ``candidates`` for the vectors with ids ``points``."""
    candidates = np.where(candidates == points[:, None], -1, candidates)
    distances = _distances(vectors, vectors[points], candidates)
    order = np.argsort(distances, axis=1, kind="stable")
    candidates, distances = (np.take_along_axis(x, order, axis=1) for x in (candidates, distances))
    found = vectors[candidates]
    between = np.maximum(2 - 2 * np.matmul(found, found.transpose(0, 2, 1)), 0)
    left = candidates >= 0
    rows = np.arange(len(points))
    kept = np.full((len(points), DEGREE), -1)
    for k in range(DEGREE):
        nearest = np.argmax(left, axis=1)
        some = left[rows, nearest]
        if not some.any():
            break
        kept[:, k] = np.where(some, candidates[rows, nearest], -1)
        replaced = RELAX**2 * between[rows, nearest] <= distances
        left &= ~(replaced & some[:, None])
        left[rows, nearest] = False
    return kept


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Each unit vector's outgoing edges, padded with -1, and the vector at which searches start."""
    n = len(vectors)
    edges = np.full((n, DEGREE), -1)
    start = int(np.argmax(vectors @ vectors.mean(axis=0)))
    order = np.random.default_rng(n).permutation(n)
    order = np.concatenate([[start], order[order != start]])
    done = 1
    while done < n:
        new = order[done : done + min(done, BATCH)]
        done += len(new)
        found, _ = beam_search(vectors, edges, start, vectors[new])
        edges[new] = robust_prune(vectors, new, found)
        sources, targets = np.repeat(new, DEGREE), edges[new].ravel()
        sources, targets = sources[targets >= 0], targets[targets >= 0]
        lengths = 1 - np.einsum("nd,nd->n", vectors[sources], vectors[targets])
        by_target = np.lexsort((lengths, targets))
        sources, targets = sources[by_target], targets[by_target]
        changed, firsts, counts = np.unique(targets, return_index=True, return_counts=True)
        place = np.arange(len(targets)) - np.repeat(firsts, counts)
        incoming = np.full((len(changed), DEGREE), -1)
        near = place < DEGREE
        incoming[np.repeat(np.arange(len(changed)), counts)[near], place[near]] = sources[near]
        for k in range(0, len(changed), BATCH):
            part = changed[k : k + BATCH]
            edges[part] = robust_prune(vectors, part, np.concatenate([edges[part], incoming[k : k + BATCH]], axis=1))
    return edges, start


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _build_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(rows["vec"].to_numpy()).astype(np.float64)
    edges, start = build_graph(_unit(vectors))
    ids = rows["ids"].tolist()
    row = (*key, vectors.tobytes(), edges.astype(np.int32).tobytes(), start, np.concatenate(ids), np.cumsum([0, *map(len, ids)]))
    return pd.DataFrame([row], columns=["dims", "shard", "vectors", "edges", "start", "ids", "offsets"])


def _search_shard(neighbours: int):
    def nearest(index: pd.Series, queries: pd.DataFrame) -> Iterator[tuple[int, int, float]]:
        vectors = np.frombuffer(index["vectors"]).reshape(-1, index["dims"])
        edges = np.frombuffer(index["edges"], np.int32).reshape(-1, DEGREE)
        units, lengths = _unit(vectors), np.linalg.norm(vectors, axis=1)
        points = np.stack(queries["vec"].to_numpy()).astype(np.float64)
        for k in range(0, len(points), BATCH):
            found, _ = beam_search(units, edges, index["start"], _unit(points[k : k + BATCH]))
            for name, point, near in zip(queries["query_id"].iloc[k : k + BATCH], points[k : k + BATCH], found):
                near = near[near >= 0]
                scores = vectors[near] @ point / (lengths[near] * np.linalg.norm(point))
                answers = [
                    (-score, other)
                    for score, item in zip(scores.tolist(), near.tolist())
                    for other in index["ids"][index["offsets"][item] : index["offsets"][item + 1]]
                    if other != name
                ]
                yield from ((name, other, -score) for score, other in sorted(answers)[:neighbours])

    def run(_: tuple, index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = list(nearest(index.iloc[0], queries)) if len(index) and len(queries) else []
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return run


def usable(vectors: DataFrame) -> DataFrame:
    """The rows of ``(vec_id, vec)`` that have a direction: no null, zero or non-finite vector."""
    finite = F.forall("vec", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vec", lambda x: x != 0))


def build_index(vectors: DataFrame, neighbours: int) -> DataFrame:
    """One row per shard of ``vectors(vec_id, vec)`` with its graph, for up to ``neighbours`` answers per query."""
    shared_dir(vectors.sparkSession)
    same = Window.partitionBy("vec").orderBy("vec_id")
    first = usable(vectors).withColumn("n", F.row_number().over(same)).where(F.col("n") <= neighbours + 1)
    distinct = first.groupBy("vec").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).checkpoint()
    shards = max(1, -(-distinct.count() // SHARD_ROWS))
    dealt = distinct.select("vec", "ids", F.size("vec").alias("dims"), F.pmod(F.xxhash64("vec"), F.lit(shards)).alias("shard"))
    kinds = "dims int, shard long, vectors binary, edges binary, start long, ids array<long>, offsets array<long>"
    return dealt.groupBy("dims", "shard").applyInPandas(_build_shard, kinds).checkpoint()


def search(index: DataFrame, queries: DataFrame, neighbours: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the nearest vectors found for ``queries(vec_id, vec)``.

    The score is the cosine in double precision; equal scores are ranked by
    vec_id. A query's own id is never an answer. Queries without a direction,
    and those of a length that the index lacks, have no rows.
    """
    asked = usable(queries).select(F.col("vec_id").alias("query_id"), "vec", F.size("vec").alias("dims"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    asked = asked.join(index.select("dims", "shard").toDF("dims", "shard"), "dims")
    held = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    by = ["dims", "shard", "block"]
    found = held.groupBy(*by).cogroup(asked.groupBy(*by)).applyInPandas(_search_shard(neighbours), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
