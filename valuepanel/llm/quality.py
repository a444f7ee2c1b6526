"""Score text quality with random-indexing word vectors and a small neural network.

Every symbol (a word, a run of signs, or a mark for capitals and repetition)
falls into one of a fixed number of slots.  A slot's vector is its own random
index vector plus what its neighbours' index vectors add over the whole corpus.
A document is the mean of its symbols' vectors; a two-layer network with a
temperature fitted on rows it did not learn from turns that into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuepanel.llm.labelled import labelled_sample
from valuepanel.llm.workers import returning_memory

SLOTS, SIZE = 2048, 64
SYMBOL = re.compile(r"\w+|[^\w\s]+")
CAPITALS, AGAIN = 0, 1  # slots of the two marks


class Slots(dict):
    """Slots of symbols, computed on first use; emptied at 100,000 symbols."""

    def __missing__(self, word: str) -> int:
        slot = CAPITALS if len(word) > 1 and word.isupper() else 2 + crc32(word.lower().encode()) % (SLOTS - 2)
        if len(word) <= 64:
            if len(self) >= 100_000:
                self.clear()
            self[word] = slot
        return slot


def slots_of(text: str | None, slots: Slots) -> np.ndarray:
    found = np.array([slots[w] for w in SYMBOL.findall(text or "")], np.int64)
    again = np.flatnonzero(found[1:] == found[:-1]) + 1
    found[again[found[again] != CAPITALS]] = AGAIN
    return found


def index_vectors() -> np.ndarray:
    """Sparse random vectors, the same everywhere."""
    rng = np.random.default_rng(7)
    return rng.choice([-1.0, 0.0, 1.0], (SLOTS, SIZE), p=[0.15, 0.7, 0.15])


def slot_vectors(docs: DataFrame) -> np.ndarray:
    """One vector for each slot, from all texts; tasks send one row for each slot."""
    columns = [f"v{i}" for i in range(SIZE)]

    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, pairs = Slots(), np.zeros(SLOTS * SLOTS, np.int64)
        waiting, held = [], 0

        def add() -> None:
            nonlocal held
            if waiting:
                np.add(pairs, np.bincount(np.concatenate(waiting), minlength=len(pairs)), out=pairs)
            waiting.clear()
            held = 0

        for batch in batches:
            for text in batch.column(0):
                s = slots_of(text.as_py(), slots)
                if len(s) > 1:
                    waiting.append(s[:-1] * SLOTS + s[1:])
                    held += len(s)
                    if held > 500_000:
                        add()
        add()
        table = pairs.reshape(SLOTS, SLOTS)
        own = index_vectors()
        sums = np.concatenate([(table[at:at + 256] + table[:, at:at + 256].T).astype(float) @ own for at in range(0, SLOTS, 256)])
        counts = table.sum(axis=0) + table.sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLOTS)), pa.array(counts.astype(float)), *map(pa.array, sums.T)], ["slot", "n", *columns])

    rows = (docs.select("text").mapInArrow(run, "slot long, n double, " + ", ".join(f"{c} double" for c in columns))
            .groupBy("slot").agg(*[F.sum(c).alias(c) for c in ["n", *columns]]).orderBy("slot").collect())
    own = index_vectors()
    if not rows:
        return own
    table = np.array(rows, float)
    n, sums = table[:, 1:2], table[:, 2:]
    return own + sums / np.maximum(n, 1) - sums.sum(axis=0) / max(n.sum(), 1)


def pooled(text: str | None, slots: Slots, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of a text, with its length and the shares of the two marks; zeros for an empty text."""
    s = slots_of(text, slots)
    out = np.zeros(SIZE + 3)
    if len(s):
        counts = np.bincount(s, minlength=SLOTS)
        used = np.flatnonzero(counts)
        out[:SIZE] = counts[used] @ vectors[used] / len(s)
        out[SIZE:] = np.log1p(len(s)), counts[CAPITALS] / len(s), counts[AGAIN] / len(s)
    return out


class Network:
    """Two layers on standardised inputs; ``temperature`` divides the output before the logistic function."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 1500) -> None:
        rng = np.random.default_rng(11)
        self.temperature = 1.0
        self.mean, self.scale = (x.mean(axis=0), x.std(axis=0) + 1e-6) if len(x) else (np.zeros(SIZE + 3), np.ones(SIZE + 3))
        self.weights = [rng.standard_normal((SIZE + 3, hidden)) / 8, np.zeros(hidden), rng.standard_normal(hidden) / 6, np.zeros(1)]
        if len(set(y.tolist())) < 2:  # nothing to tell apart: the share of ones
            self.weights[2][:] = 0
            self.weights[3][:] = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
            return
        held = np.arange(len(x)) % 5 == 0
        z, t = self.standard(x[~held]), y[~held]
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            i = rng.integers(0, len(z), 256)
            a, b, c, d = self.weights
            h = np.tanh(z[i] @ a + b)
            error = (1 / (1 + np.exp(-np.clip(h @ c + d, -30, 30))) - t[i]) / len(i)
            back = error[:, None] * c * (1 - h * h)
            slopes = [z[i].T @ back + 1e-4 * a, back.sum(axis=0), h.T @ error + 1e-4 * c, np.array([error.sum()])]
            for w, g, m, v in zip(self.weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.005 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        out, t = self.output(x[held]), y[held]
        grid = np.geomspace(0.3, 10, 60)
        loss = [np.logaddexp(0, np.where(t == 1, -out, out) / g).mean() for g in grid]
        self.temperature = float(grid[int(np.argmin(loss))])

    def standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def output(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh(self.standard(x) @ a + b) @ c + d

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.output(x) / self.temperature, -30, 30)))


def score_quality(docs: DataFrame, labels: DataFrame, train: str = "true", label: str = "quality", most: int = 10_000) -> DataFrame:
    """``docs`` with ``quality_score``, the probability that ``label`` is 1.

    Learns from about ``most`` labelled documents for which ``train`` holds; the
    word vectors cover all texts.  Only the text is an input.  Null texts count as
    empty; repeated rows score alike; without labels every score is one half.
    """
    vectors = slot_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    @returning_memory
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = Slots()
        for batch in batches:
            x = [pooled(t.as_py(), slots, shared.value).tolist() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), batch.column(1)], ["x", "label"])

    sample = sorted(map(tuple, labelled_sample(docs, labels, label, train, most).mapInArrow(features, "x array<double>, label int").collect()))
    order = np.random.default_rng(3).permutation(len(sample))
    x = np.array([sample[i][0] for i in order], float).reshape(-1, SIZE + 3)
    network = docs.sparkSession.sparkContext.broadcast(Network(x, np.array([sample[i][1] for i in order], float)))

    @F.pandas_udf("double")
    @returning_memory
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        slots = Slots()
        for texts in batches:
            x = np.array([pooled(t, slots, shared.value) for t in texts]).reshape(-1, SIZE + 3)
            yield pd.Series(network.value.probability(x))

    return docs.withColumn("quality_score", score("text"))
