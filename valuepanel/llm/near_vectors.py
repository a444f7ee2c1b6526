"""Link nearly parallel vectors of the same label by a subspace pigeonhole join.

Unit vectors with a cosine of at least ``c`` are at most ``sqrt(2 - 2c)`` apart.
After a fixed rotation they are split into blocks; in one block at least, the
squared distance is within the block's share of that budget.  Each block is
range-joined on a grid over its first coordinates: a vector is at home in one
cell and visits every other cell that its budget reaches.  All candidates are
verified with the whole vectors, and a link counts in the first block whose
budget it keeps, so that no link counts twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuepanel.llm.components import connected_components
from valuepanel.llm.storage import stored

SLACK = 1e-9  # for rounding in squared distances of unit vectors


def rotation(size: int) -> np.ndarray:
    """The same orthogonal matrix for every task."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def block_bounds(size: int, blocks: int) -> list[tuple[int, int]]:
    at = np.linspace(0, size, min(blocks, size) + 1).astype(int).tolist()
    return list(zip(at, at[1:]))


def cell_visits(vectors: DataFrame, budget: float, blocks: int, axes: int) -> DataFrame:
    """``id, n, unit, label, size, block, cell, home`` for every cell that a vector is in or reaches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            for size, part in rows.groupby(rows["v"].map(len)):
                x = np.stack(part["v"].to_numpy()).astype(np.float64)
                x /= np.abs(x).max(axis=1, keepdims=True)
                x = x / np.linalg.norm(x, axis=1, keepdims=True) @ rotation(size)
                raw = np.array([u.tobytes() for u in x], object)
                bounds = block_bounds(size, blocks)
                reach = budget / len(bounds) + SLACK
                width = 3 * reach ** 0.5
                for block, (lo, hi) in enumerate(bounds):
                    at = x[:, lo:min(hi, lo + axes)] / width
                    home = np.floor(at).astype(int)
                    for step in product((-1, 0, 1), repeat=at.shape[1]):
                        move = np.array(step)
                        gap = np.where(move < 0, at - home, np.where(move > 0, home + 1 - at, 0.0)) * width
                        keep = (gap ** 2).sum(axis=1) <= reach
                        if keep.any():
                            cells = [",".join(map(str, c)) for c in (home + move)[keep].tolist()]
                            yield pa.RecordBatch.from_pydict({
                                "id": pa.array(part["id"][keep], pa.int64()), "n": pa.array(part["n"][keep], pa.int64()),
                                "unit": pa.array(raw[keep], pa.binary()), "label": pa.array(part["label"][keep], pa.string()),
                                "size": pa.array([size] * len(cells), pa.int32()), "block": pa.array([block] * len(cells), pa.int32()),
                                "cell": pa.array(cells), "home": pa.array([not any(step)] * len(cells))})

    return vectors.select("id", "n", "label", "v").mapInArrow(
        run, "id long, n long, unit binary, label string, size int, block int, cell string, home boolean")


def _linked(rows: pd.DataFrame, budget: float, blocks: int, cosine: float) -> pd.DataFrame:
    """Links between the vectors at home and the others of one cell: their number, and the smallest id each one reaches here."""
    block, size = int(rows["block"].iloc[0]), int(rows["size"].iloc[0])
    x = np.frombuffer(b"".join(rows["unit"]), np.float64).reshape(-1, size)
    ids, n = rows["id"].to_numpy(), rows["n"].to_numpy()
    left, right = np.flatnonzero(rows["as_home"]), np.flatnonzero(~rows["as_home"])
    found = x[left] @ x[right].T >= cosine
    found &= ids[left][:, None] != ids[right][None, :]
    if found.any():
        bounds = block_bounds(size, blocks)
        reach = budget / len(bounds) + SLACK
        for b, (lo, hi) in enumerate(bounds[:block + 1]):
            p, q = x[left, lo:hi], x[right, lo:hi]
            near = (p ** 2).sum(1)[:, None] + (q ** 2).sum(1)[None, :] - 2 * p @ q.T <= reach
            found &= near if b == block else ~near
    i, j = np.nonzero(found)
    if not len(i):
        return pd.DataFrame({"id": [], "links": [], "root": []}).astype("int64")
    low = ids.copy()
    i, j = left[i], right[j]
    while True:
        before = low.copy()
        np.minimum.at(low, i, low[j])
        np.minimum.at(low, j, low[i])
        if (before == low).all():
            break
    links = np.bincount(i, n[j], len(ids)).astype(np.int64)
    touched = np.union1d(i, j)
    return pd.DataFrame({"id": ids[touched], "links": links[touched], "root": low[touched]})


def link_vectors(vectors: DataFrame, cosine: float = 0.98, blocks: int = 4, axes: int = 2, most: int = 1500) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Equal vectors of a label are compared once and counted as often as they occur.
    A cell with more than ``most`` vectors is compared in parts of about that size.
    Vectors that are null, empty, zero or hold null or non-finite components, and
    those without a label, link with nothing; vectors of different lengths do not
    link.  Repeated rows link with each other.  Other columns are ignored.
    """
    budget = 2 - 2 * cosine
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("v"))
    sound = (F.col("label").isNotNull() & (F.size("v") > 0) & F.exists("v", lambda x: x != 0)
             & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    keyed = rows.withColumn("key", F.when(F.coalesce(sound, F.lit(False)), F.sha2(F.concat_ws(",", "label", F.col("v").cast("string")), 256)))
    distinct = stored(keyed.where("key is not null").groupBy("key")
                      .agg(F.min("vec_id").alias("id"), F.count("*").alias("n"), F.first("label").alias("label"), F.first("v").alias("v")), "vectors")
    visits = stored(cell_visits(distinct, budget, blocks, axes), "cell-visits")
    cell = ["label", "size", "block", "cell"]
    parts = visits.groupBy(*cell).agg(F.ceil(F.count("*") / most).cast("int").alias("parts"), F.max("home").alias("_any")).where("_any").drop("_any")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    sized = visits.join(parts, cell)
    at_home = sized.where("home").select("*", own.alias("p"), F.lit(True).alias("as_home")).select("*", every.alias("q"))
    others = sized.select("*", own.alias("q"), F.lit(False).alias("as_home")).select("*", every.alias("p"))
    found = stored(at_home.unionByName(others).drop("home", "parts").groupBy(*cell, "p", "q")
                   .applyInPandas(lambda x: _linked(x, budget, blocks, cosine), "id long, links long, root long"), "vector-links")
    total = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    per_key = distinct.select("key", "id", "n").join(total, "id", "left").join(groups, "id", "left")
    component = F.coalesce("component", "id", "vec_id")
    return (keyed.select("vec_id", "key").join(per_key, "key", "left")
            .select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("n", F.lit(1)) - 1).cast("long").alias("n_links"),
                    component.alias("component_id"), (F.col("vec_id") == component).alias("kept")))
