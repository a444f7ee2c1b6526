"""Exact top-k inner products, longest vectors first.

Candidates are kept by descending length.  A query is done with a run of them
once its length times theirs cannot reach its k-th best score.  For the others
the first coordinates after a rotation onto the principal axes give a partial
sum, and the Cauchy-Schwarz bound on the rest tells which products to compute.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuepanel.llm.storage import stored

RESULT = "query_id long, vec_id long, score long"


class QueryBlock:
    """Some queries with their best candidates so far; ``seeds`` are long candidates that give the first thresholds."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, seed_ids: np.ndarray, seeds: np.ndarray, k: int, lead: int = 16) -> None:
        self.ids, self.x, self.k, self.lead = ids, x, k, lead
        self.axes = np.linalg.svd(seeds.T @ seeds)[0]
        self.turned = x @ self.axes
        self.length = np.linalg.norm(x, axis=1)
        self.rest = np.linalg.norm(self.turned[:, lead:], axis=1)
        self.least = np.full(len(ids), -np.inf)
        if len(seeds) > k:
            scores = np.where(ids[:, None] == seed_ids[None, :], -np.inf, x @ seeds.T)
            self.least = np.partition(scores, len(seeds) - k, axis=1)[:, len(seeds) - k]

    def best(self, query: np.ndarray, vec: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best of each query, ties to the smaller id."""
        order = np.lexsort((vec, -score, query))
        query, vec, score = query[order], vec[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        return query[rank < self.k], vec[rank < self.k], score[rank < self.k]

    def search(self, runs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best candidates among runs of ids and vectors."""
        top = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        least = self.least.copy()
        for ids, c in runs:
            length = np.linalg.norm(c, axis=1)
            margin = 1 + 1e-9 * self.length * length.max()  # for rounding; scores are whole numbers
            active = np.flatnonzero(self.length * length.max() + margin >= least)
            if not len(active):
                continue
            turned = c @ self.axes
            bound = self.turned[active, :self.lead] @ turned[:, :self.lead].T
            bound += self.rest[active][:, None] * np.linalg.norm(turned[:, self.lead:], axis=1)[None, :]
            i, j = np.nonzero(bound >= (least - margin)[active][:, None])
            i = active[i]
            other = self.ids[i] != ids[j]
            i, j = i[other], j[other]
            score = np.concatenate([np.einsum("ij,ij->i", self.x[i[a:a + 50_000]], c[j[a:a + 50_000]]) for a in range(0, len(i), 50_000)] or [np.zeros(0)])
            good = score >= least[i]
            top = self.best(*(np.concatenate(p) for p in zip(top, (i[good], ids[j][good], score[good]))))
            full = np.flatnonzero(np.bincount(top[0], minlength=len(least)) == self.k)
            last = np.searchsorted(top[0], full, side="right") - 1
            least[full] = np.maximum(least[full], top[2][last])
        return self.ids[top[0]], top[1], top[2]


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id, v, size, length``: components as ``floor(scale * x)``, without vectors that hold null or non-finite ones."""
    sound = F.forall("e", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("e"))
            .where(sound & (F.size("e") > 0) & F.col("vec_id").isNotNull())
            .select("vec_id", F.transform("e", lambda x: F.floor(x * scale).cast("double")).alias("v"), F.size("e").alias("size"))
            .withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))))


def top_products(vectors: DataFrame, queries: str, k: int = 10, scale: int = 1024, at_once: int = 8192, seeds: int = 2048) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row where ``queries`` holds, its ``k`` highest integer inner products.

    Ties go to the smaller id; a query has fewer rows if there are fewer others.
    Candidates need the query's number of components; rows with the query's own id
    are no candidates.  Rows without an id or with unsound vectors take no part.
    Queries are searched in blocks of about ``at_once``, each against all rows.
    """
    spark = vectors.sparkSession
    rows = stored(whole_vectors(vectors, scale).repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length")), "by-length")
    results = [spark.createDataFrame([], RESULT)]
    asked = rows.where(queries)
    for size, count in [tuple(r) for r in asked.groupBy("size").count().collect()]:
        same = rows.where(F.col("size") == size)
        first = same.orderBy(F.desc("length"), "vec_id").limit(seeds).select("vec_id", "v").collect()
        seed_ids, seed_x = np.array([r[0] for r in first]), np.array([r[1] for r in first])
        blocks = -(-count // at_once)
        for b in range(blocks):
            part = asked.where((F.col("size") == size) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b)).select("vec_id", "v").distinct().collect()
            if part:
                block = spark.sparkContext.broadcast(QueryBlock(np.array([r[0] for r in part]), np.array([r[1] for r in part]), seed_ids, seed_x, k))
                results.append(stored(same.select("vec_id", "v").mapInArrow(_searcher(block, size), RESULT), "best-products"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searcher(block, size: int, run: int = 1024):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for at in range(0, batch.num_rows, run):
                part = batch.slice(at, run)
                yield part.column(0).to_numpy(), part.column(1).flatten().to_numpy().reshape(-1, size)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, vec, score = block.value.search(runs(batches))
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(vec, pa.int64()), pa.array(score.astype(np.int64))], ["query_id", "vec_id", "score"])

    return search
