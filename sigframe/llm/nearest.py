"""Approximate nearest neighbours by inner product with vantage-point trees.

The vectors are dealt into shards of random rows.  Each shard becomes one
vantage-point tree, and every query searches every shard of its own
dimension; the shards' answers are merged by score.

A vantage-point tree needs a metric, which the inner product is not.  Every
vector x therefore gets one more component, sqrt(M^2 - |x|^2), where M is the
largest norm of the table, and every query gets a zero there.  Then
``distance^2 = |q|^2 + M^2 - 2 q.x``: the nearest point has the largest
inner product.

A subtree is skipped when the triangle inequality puts all of it further away
than the k-th best point found.  ``slack`` multiplies that lower bound: 1
keeps the search exact, larger values skip more and may miss neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEAF_SIZE = 128
ROWS_FACTOR = 256


class VantageTree:
    """A vantage-point tree over the distinct vectors of one shard."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, max_norm: float):
        order = np.argsort(ids, kind="stable")
        vectors, ids = vectors[order] + 0.0, ids[order]
        rows = np.ascontiguousarray(vectors).view(f"V{vectors.shape[1] * 8}").ravel()
        _, first, member = np.unique(rows, return_index=True, return_inverse=True)
        # Distinct vectors, ordered by their smallest id so that ties fall right.
        by_id = np.argsort(first)
        rank = np.empty_like(by_id)
        rank[by_id] = np.arange(len(by_id))
        self.points = vectors[first[by_id]]
        grouped = np.argsort(rank[member], kind="stable")
        self.ids = ids[grouped]
        self.starts = np.searchsorted(rank[member][grouped], np.arange(len(by_id) + 1))
        self.max_norm2 = max_norm * max_norm
        norms = np.einsum("ij,ij->i", self.points, self.points)
        self.lift = np.sqrt(np.maximum(self.max_norm2 - norms, 0.0))
        self.root = self._build(np.arange(len(self.points)))

    def _build(self, members: np.ndarray):
        if len(members) <= LEAF_SIZE:
            return np.sort(members)
        vantage = members[len(members) // 2]
        gaps = np.sqrt(np.sum((self.points[members] - self.points[vantage]) ** 2, axis=1)
                       + (self.lift[members] - self.lift[vantage]) ** 2)
        order = np.argsort(gaps, kind="stable")
        half = len(order) // 2
        near, far = order[:half], order[half:]
        return (vantage,
                (gaps[near[0]], gaps[near[-1]], self._build(members[near])),
                (gaps[far[0]], gaps[far[-1]], self._build(members[far])))

    def search(self, queries: np.ndarray, k: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
        """Scores and indexes of the ``k`` best distinct vectors of each query; -1 pads."""
        self.queries, self.k, self.slack = queries, k, slack
        self.base = np.einsum("ij,ij->i", queries, queries) + self.max_norm2
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), -1, dtype=np.int64)
        self._visit(self.root, np.arange(len(queries)))
        return self.scores, self.found

    def _visit(self, node, who: np.ndarray) -> None:
        if not len(who):
            return
        if isinstance(node, np.ndarray):
            self._scan(node, who)
            return
        vantage, near, far = node
        gaps = np.sqrt(np.maximum(self.base[who] - 2 * self.queries[who] @ self.points[vantage], 0.0))
        bounds = [np.maximum(np.maximum(low - gaps, gaps - high), 0.0) for low, high, _ in (near, far)]
        near_first = bounds[0] <= bounds[1]
        self._visit(near[2], who[near_first])
        self._visit(far[2], who[~near_first])
        for (_, _, child), bound, rest in ((near, bounds[0], ~near_first), (far, bounds[1], near_first)):
            # The small allowance keeps points at exactly the k-th distance.
            reach = np.sqrt(np.maximum(self.base[who] - 2 * self.scores[who, -1], 0.0)) * (1 + 1e-9) + 1e-9
            self._visit(child, who[rest & (bound * self.slack <= reach)])

    def _scan(self, members: np.ndarray, who: np.ndarray) -> None:
        scores = self.queries[who] @ self.points[members].T
        better = (scores >= self.scores[who, -1:]).any(axis=1)
        who, scores = who[better], scores[better]
        all_scores = np.hstack([self.scores[who], scores])
        all_found = np.hstack([self.found[who], np.broadcast_to(members, scores.shape)])
        best = np.lexsort((all_found, -all_scores), axis=1)[:, :self.k]
        self.scores[who] = np.take_along_axis(all_scores, best, axis=1)
        self.found[who] = np.take_along_axis(all_found, best, axis=1)

    def answers(self, queries: np.ndarray, own: np.ndarray, k: int, slack: float) -> pa.RecordBatch:
        """Up to ``k`` neighbours of each query in this shard, the query's own row left out."""
        _, found = self.search(queries, k + 1, slack)
        query_ids, vec_ids, scores = [], [], []
        for i, hits in enumerate(found):
            hits = hits[hits >= 0]
            exact = (self.points[hits] * queries[i]).sum(axis=1)
            left = k
            for score in np.unique(exact)[::-1]:
                # Different vectors can tie, so their ids are ordered together before the cut.
                same = np.sort(np.concatenate([self.ids[self.starts[hit]:self.starts[hit + 1]][:k + 1]
                                               for hit in hits[exact == score]]))
                same = same[same != own[i]][:left]
                query_ids += [own[i]] * len(same)
                vec_ids += same.tolist()
                scores += [score] * len(same)
                left -= len(same)
                if not left:
                    break
        return pa.RecordBatch.from_arrays(
            [pa.array(query_ids, pa.int64()), pa.array(vec_ids, pa.int64()), pa.array(scores, pa.float64())],
            names=["query_id", "vec_id", "score"])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(
        batch.num_rows, -1).astype(np.float64)


def _shard_searcher(k: int, slack: float, max_norm: float) -> Callable:
    """Search each shard as its rows stream by: first its vectors, then its queries.

    A task holds one shard and one batch of queries, however many queries there are.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, vectors, ids, tree = None, [], [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                             for c in ("dim", "shard", "is_query")], axis=1)
            cuts = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(keys)]):
                part, (dim, number, is_query) = batch.slice(lo, hi - lo), keys[lo]
                if shard != (dim, number):
                    shard, vectors, ids, tree = (dim, number), [], [], None
                if not is_query:
                    vectors.append(_matrix(part))
                    ids.append(part.column("id").to_numpy())
                elif vectors:
                    tree = tree or VantageTree(np.concatenate(vectors), np.concatenate(ids), max_norm)
                    yield tree.answers(_matrix(part), part.column("id").to_numpy(), k, slack)

    return search


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``vector``, ``dim`` of the rows that can be compared.

    Rows with a null id and vectors that are null, empty, all zero, or hold a
    null or non-finite component are left out.
    """
    v = F.col("vector")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & v.isNotNull() & (F.size(v) > 0))
            .where(~F.coalesce(bad, F.lit(True)) & F.exists(v, lambda x: x != 0))
            .withColumn("dim", F.size(v)))


def nearest_by_inner_product(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id",
                             vector_col: str = "embedding", k: int = 20, slack: float = 1.0) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query.

    Both inputs have ``id_col`` and ``vector_col``; a query is never its own
    neighbour, and vectors of another length than the query's are no
    candidates.  Equal scores rank by smaller id.  Repeated rows of ``vectors``
    count each; a repeated query is asked once, and with the smallest vector if
    rows of one id differ.
    Returns query_id, rank (from 1), ``id_col`` and score; no rows for empty
    inputs.  The number of shards grows with the square root of the table, so
    that both a shard's memory and the copies of a query stay moderate.
    """
    data = usable_vectors(vectors, id_col, vector_col)
    norm2 = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    rows, max_norm2 = data.agg(F.count("*"), F.max(norm2)).first()
    shards = int(np.ceil(np.sqrt(max(rows, 1) / ROWS_FACTOR)))
    stream = data.withColumn("is_query", F.lit(0)).withColumn(
        "shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    distinct = usable_vectors(queries, id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = distinct.withColumns({"dim": F.size("vector"), "is_query": F.lit(1)}).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    hits = (stream.unionByName(asked).repartition(shards, "dim", "shard")
            .sortWithinPartitions("dim", "shard", "is_query")
            .mapInArrow(_shard_searcher(k, slack, float(np.sqrt(max_norm2 or 0.0))),
                        "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("vec_id").alias(id_col), "score"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours of every twentieth embedding among all embeddings."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_by_inner_product(vectors, vectors.where(F.col("vec_id") % 20 == 0), slack=1.3)
