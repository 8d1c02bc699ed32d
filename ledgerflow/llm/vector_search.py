"""Nearest neighbours by inner product over learned partitions.

A sample of the vectors is linked into a neighbour graph, whose nodes are split into parts of equal
size with few links between them. A softmax classifier then learns which part a vector belongs to.
It puts every row into its most probable part, and sends each query to its most probable ones,
where it is compared with every vector in double precision. How many parts a query visits is chosen
on the sample, for the wanted recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import written

SAMPLE_ROWS = 8_000
PARTS = 32
NEIGHBOURS = 12
TOP = 20
RECALL = 0.95
#: Most candidates and queries that meet in one task; larger parts are compared in several.
BLOCK_ROWS = 20_000
BLOCK_QUERIES = 5_000


@dataclass(frozen=True)
class Router:
    weights: np.ndarray  # one column per part
    offsets: np.ndarray
    visits: int

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """The parts of each vector, most probable first."""
        return np.argsort(-(vectors @ self.weights + self.offsets), axis=1, kind="stable")


def neighbour_graph(vectors: np.ndarray, count: int = NEIGHBOURS) -> np.ndarray:
    """The nearest other rows of each row."""
    near = []
    for i in range(0, len(vectors), 200):
        scores = vectors[i:i + 200] @ vectors.T
        scores[np.arange(len(scores)), np.arange(i, i + len(scores))] = -np.inf
        near.append(np.argpartition(-scores, count - 1, axis=1)[:, :count].astype(np.int32))
    return np.concatenate(near)


def balanced_partition(vectors: np.ndarray, near: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Parts of equal size, improved by moving nodes to where most of their neighbours are.

    The start halves the vectors again and again along the direction in which they differ most.
    """
    groups = [np.arange(len(vectors))]
    while len(groups) < parts:
        groups.sort(key=len)
        largest = groups.pop()
        centred = vectors[largest] - vectors[largest].mean(0)
        direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = largest[np.argsort(centred @ direction, kind="stable")]
        groups += [order[:len(order) // 2], order[len(order) // 2:]]
    part = np.zeros(len(vectors), np.int64)
    for i, group in enumerate(groups):
        part[group] = i
    room = int(np.ceil(1.1 * len(vectors) / parts))
    sizes, rows = np.bincount(part, minlength=parts), np.arange(len(vectors))
    sources, targets = np.repeat(rows, near.shape[1]), near.ravel()
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts), np.int32)
        np.add.at(votes, (sources, part[targets]), 1)
        np.add.at(votes, (targets, part[sources]), 1)
        best = votes.argmax(1)
        gain = votes[rows, best] - votes[rows, part]
        for i in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain > 0)]:
            if sizes[best[i]] < room:
                sizes[part[i]] -= 1
                sizes[best[i]] += 1
                part[i] = best[i]
    return part


def fit_router(vectors: np.ndarray, parts: int = PARTS, recall: float = RECALL, steps: int = 300) -> Router:
    """The classifier, and the number of parts to visit for `recall` of the sample's nearest rows."""
    n, width = vectors.shape
    parts = min(parts, n // (4 * TOP))
    if parts < 2:
        return Router(np.zeros((width, 1)), np.zeros(1), 1)
    near = neighbour_graph(vectors)
    part = balanced_partition(vectors, near, parts)
    scale = np.sqrt((vectors ** 2).sum(1).mean())
    inputs, wanted = vectors / scale, np.eye(parts)[part]
    weights, offsets = np.zeros((width, parts)), np.zeros(parts)
    first, second = np.zeros((width + 1, parts)), np.zeros((width + 1, parts))
    for step in range(1, steps + 1):  # Adam on the cross-entropy of all rows
        scores = inputs @ weights + offsets
        chances = np.exp(scores - scores.max(1, keepdims=True))
        miss = (chances / chances.sum(1, keepdims=True) - wanted) / n
        gradient = np.vstack([inputs.T @ miss + 1e-5 * weights, miss.sum(0)])
        first += 0.1 * (gradient - first)
        second += 0.001 * (gradient ** 2 - second)
        move = 0.1 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-10)
        weights, offsets = weights - move[:-1], offsets - move[-1]
    router = Router(weights / scale, offsets, 1)
    order = router.order(vectors)
    visit = np.argsort(order, axis=1)  # visit[i, p]: when a query i comes to part p
    queries = np.arange(0, n, max(1, n // 2000))
    wide = neighbour_graph(vectors, TOP)[queries]
    needed = visit[queries[:, None], order[wide, 0]].ravel()
    return Router(weights / scale, offsets, int(np.quantile(needed, recall, method="higher")) + 1)


def usable(vector):
    """Whether a vector takes part: no null or non-finite component, and not all zero."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
            top: int = TOP) -> pd.DataFrame:
    """The `top` rows of largest inner product for each query but itself, ties to the smaller id."""
    found = []
    for i in range(0, len(queries), 500):
        scores = queries[i:i + 500] @ rows.T
        for query, key, own in zip(queries[i:i + 500], query_ids[i:i + 500], scores):
            own[ids == key] = -np.inf
            limit = np.partition(own, -top)[-top] if len(own) > top else -np.inf
            # A matrix product rounds by position; equal vectors must get equal scores.
            close = np.flatnonzero((own >= limit - 1e-9 * max(1.0, abs(limit))) & (own > -np.inf)
                                   if np.isfinite(limit) else own > -np.inf)
            exact = (rows[close] * query).sum(1)
            order = np.lexsort((ids[close], -exact))[:top]
            found.append(pd.DataFrame({"query_id": key, "vec_id": ids[close][order], "score": exact[order]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def search_vectors(vectors: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding",
                   top: int = TOP, sample_rows: int = SAMPLE_ROWS, recall: float = RECALL) -> DataFrame:
    """For each row for which the condition `is_query` holds, its nearest other rows.

    Returns query_id, rank (from 1), vec_id, score. The router is fitted on `sample_rows` vectors,
    chosen by a hash of their ids; every row is indexed. Rows without an id, or whose vector is
    null, zero, of a width other than most or has a null or non-finite component, take no part.
    Rows that share an id count as one. Without usable rows the result is empty.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where(F.col("id").isNotNull() & usable(F.col("vector"))))
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    rows = rows.where(F.size("vector") == (width["width"] if width else 0))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toPandas()["vector"]
    router = fit_router(np.stack(sample.to_list()) if len(sample) else np.zeros((0, 1)), recall=recall)
    shared = vectors.sparkSession.sparkContext.broadcast(router)  # a few numbers per part

    def route(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.order(np.stack(batch.to_list()))[:, :shared.value.visits].tolist())

    routed = written(rows.withColumn("parts", F.pandas_udf(route, "array<int>")("vector")), "routed-vectors")
    asked = routed.where("asks").select("id", "vector", F.explode("parts").alias("part"))
    held = routed.select("id", "vector", F.col("parts")[0].alias("part"))
    blocks = (held.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("row_blocks"))  # one row per part
              .join(asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("query_blocks")),
                    "part"))
    row_block = F.pmod(F.xxhash64("id"), "row_blocks").cast("int")
    query_block = F.pmod(F.xxhash64("id"), "query_blocks").cast("int")
    held = (held.join(F.broadcast(blocks), "part").withColumn("row_block", row_block)
            .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1))))
    asked = (asked.join(F.broadcast(blocks), "part").withColumn("query_block", query_block)
             .withColumn("row_block", F.explode(F.sequence(F.lit(0), F.col("row_blocks") - 1))))
    key = ["part", "row_block", "query_block"]

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        left, right = left.drop_duplicates("query_id"), right.drop_duplicates("id")
        return nearest(np.stack(left["query"].to_list()), left["query_id"].to_numpy(),
                       np.stack(right["vector"].to_list()), right["id"].to_numpy(), top)

    asked = asked.select(F.col("id").alias("query_id"), F.col("vector").alias("query"),
                         *[F.col(c).alias(f"query_{c}") for c in key])
    found = (asked.groupBy(*[f"query_{c}" for c in key]).cogroup(held.groupBy(*key))
             .applyInPandas(compare, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))
