"""Find near-copies of texts by weighted MinHash over word shingles.

A text is a multiset of runs of five words.  For every run, Poisson processes
over the axis of its count, cut into intervals that double in size, throw points
onto the signature's places; a point counts if it lies below the run's count in
the text, and each place keeps its earliest point.  Two texts agree in a place
with a probability equal to their weighted Jaccard similarity.  Bands of places
bring likely copies together, and each pair is verified on the whole multisets.

Where many texts meet without being one group, as those of one template do, a
second search covers all their pairs: similar texts share one of their rarest
shingles, so only texts that do are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuepanel.llm.components import connected_components
from valuepanel.llm.storage import stored
from valuepanel.llm.workers import returning_memory

WORD = re.compile(r"\w+")
MIX = np.uint64(0x9E3779B97F4A7C15)
SLOTS = 2 ** 20  # in which shingles are counted to tell rare ones
BLOCK = 4_096  # texts that share a shingle are compared in blocks of about this size


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def salt(number: int) -> np.uint64:
    """The ``number``-th multiple of the mixing constant, in 64 bits."""
    return np.uint64(number * int(MIX) % 2 ** 64)


class WordHashes(dict):
    """Hashes of words, computed on first use; emptied at 100,000 words."""

    def __missing__(self, word: str) -> int:
        from xxhash import xxh3_64_intdigest

        found = xxh3_64_intdigest(word)
        if len(self) >= 100_000:
            self.clear()
        self[word] = found
        return found


def shingles(text: str | None, hashes: WordHashes, words: int = 5) -> np.ndarray:
    """Sorted hashes of all runs of ``words`` lower-cased words, repeated ones too; a shorter text is one run."""
    h = np.array([hashes[w] for w in WORD.findall((text or "").lower())], np.uint64)
    if not len(h):
        return h
    runs = np.zeros(max(1, len(h) - words + 1), np.uint64)
    for i in range(min(words, len(h))):
        runs = mixed(runs + h[i:i + len(runs)] + MIX)
    return np.sort(runs)


def signatures(texts: list[np.ndarray], places: int) -> np.ndarray:
    """Weighted MinHash of multisets given as sorted hashes; one row for each, its places as point hashes."""
    owner, key, low, high, count = [], [], [], [], []
    for i, runs in enumerate(texts):
        kinds, n = np.unique(runs, return_counts=True)
        level = 0
        while len(kinds):
            start, end = (0, 1) if level == 0 else (2 ** (level - 1), 2 ** level)
            kinds, n = kinds[n > start], n[n > start]
            owner.append(np.full(len(kinds), i))
            key.append(mixed(kinds + salt(level + 1)))
            low.append(np.full(len(kinds), start))
            high.append(np.full(len(kinds), end))
            count.append(n)
            level += 1
    first = np.full((len(texts), places), np.inf)
    point = np.zeros((len(texts), places), np.uint64)
    if not owner:
        return point
    owner, key, low, high, count = (np.concatenate(x) for x in (owner, key, low, high, count))
    time, step = np.zeros(len(owner)), 0
    while len(owner):
        step += 1
        h = mixed(key + salt(step))
        place = (mixed(h) >> np.uint64(32)).astype(np.int64) % places
        time = time - np.log(((h >> np.uint64(11)).astype(float) + 1) / 2.0 ** 53) / (high - low)
        height = low + (mixed(h + MIX) >> np.uint64(11)).astype(float) / 2.0 ** 53 * (high - low)
        good = np.flatnonzero((height < count) & (time < first[owner, place]))
        good = good[np.argsort(-time[good], kind="stable")]  # the earliest is written last
        first[owner[good], place[good]] = time[good]
        point[owner[good], place[good]] = h[good]
        on = time < first.max(axis=1)[owner]
        owner, key, low, high, count, time = (x[on] for x in (owner, key, low, high, count, time))
    return point


def banded(docs: DataFrame, bands: int, rows: int, words: int) -> DataFrame:
    """``doc_id, text_key, runs, bands`` for every text with a word; ``runs`` are its shingles, shortened to 32 bits."""

    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                runs = [shingles(t.as_py(), hashes, words) for t in batch.column(1)]
                keep = [i for i, r in enumerate(runs) if len(r)]
                runs = [runs[i] for i in keep]
                if keep:
                    marks = signatures(runs, bands * rows).reshape(len(runs), bands, rows)
                    keys = np.arange(bands, dtype=np.uint64)[None, :] * np.ones((len(runs), 1), np.uint64)
                    for i in range(rows):
                        keys = mixed(keys + marks[:, :, i] + MIX)
                    text_key = [bytes(mixed(np.array([len(r), int(mixed(r * MIX + np.arange(len(r), dtype=np.uint64)).sum()), int(r.sum())], np.uint64))) for r in runs]
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(keep)), pa.array(text_key, pa.binary()),
                        pa.array([(r >> np.uint64(32)).astype(np.uint32).tobytes() for r in runs], pa.binary()),
                        pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))], ["doc_id", "text_key", "runs", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, text_key binary, runs binary, bands array<long>")


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two multisets."""
    both = np.concatenate([a, b])
    kinds, at = np.unique(both, return_inverse=True)
    x, y = np.bincount(at[:len(a)], minlength=len(kinds)), np.bincount(at[len(a):], minlength=len(kinds))
    return float(np.minimum(x, y).sum() / max(np.maximum(x, y).sum(), 1))


def members(runs: np.ndarray) -> np.ndarray:
    """Numbers for a sorted multiset's members; each repetition of a run has its own."""
    repeated = np.arange(len(runs)) - np.searchsorted(runs, runs)
    return mixed(runs.astype(np.uint64) + (repeated.astype(np.uint64) << np.uint64(32)) + MIX)


def sharing_rare_shingles(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of ``texts`` (``id, component, runs``) of two components; none that reaches ``similarity`` is left out.

    All texts order their shingles alike, rare ones first.  If the first one that
    two texts share stands too late in either, too few follow for the similarity.
    """

    @returning_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for runs in batch.column(0):
                n += np.bincount((members(np.frombuffer(runs.as_py(), np.uint32)) % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        slots = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(n[slots])], ["slot", "n"])

    crowd = np.ones(SLOTS, np.int64)
    for slot, n in texts.select("runs").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1").toLocalIterator():
        crowd[slot] = n
    shared = texts.sparkSession.sparkContext.broadcast(crowd)

    @returning_memory
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crowd = shared.value
        for batch in batches:
            columns = [[] for _ in names]
            for i, runs in enumerate(batch.column(2)):
                found = members(np.frombuffer(runs.as_py(), np.uint32))
                size, n = len(found), crowd[(found % np.uint64(SLOTS)).astype(np.int64)]
                order = np.lexsort((found, n))[:int(size - size * similarity + 1e-6) + 1]
                for column, x in zip(columns, (np.full(len(order), i), np.full(len(order), size), size - np.arange(len(order)),
                                               found[order].view(np.int64), -(-n[order] // BLOCK))):
                    column.append(x)
            if columns[0]:
                at, *rest = (np.concatenate(c) for c in columns)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)), *map(pa.array, rest)],
                                                 ["id", "component", *names[1:]])

    names = ["at", "size", "left", "shingle", "blocks"]
    rare = stored(texts.select("id", "component", "runs").mapInArrow(rarest, "id long, component long, size long, left long, shingle long, blocks long"), "rare-shingles")
    need = similarity / (1 + similarity)  # the share of both sizes that similar texts have in common
    own, other = F.pmod(F.xxhash64("id"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    short = rare.where(F.col("left") >= F.col("size") * 2 * need - 1e-6).select("shingle", own.alias("block"), other.alias("block2"), *[F.col(c).alias(f"{c}1") for c in ("id", "component", "size", "left")])
    long = rare.select("shingle", other.alias("block"), own.alias("block2"), *[F.col(c).alias(f"{c}2") for c in ("id", "component", "size", "left")])
    return (short.join(long, ["shingle", "block", "block2"])
            .where("component1 <> component2 and (size1 < size2 or size1 = size2 and id1 < id2)")
            .where(F.least("left1", "left2") >= (F.col("size1") + F.col("size2")) * need - 1e-6)
            .select(F.least("id1", "id2").alias("a"), F.greatest("id1", "id2").alias("b")).distinct())


def verified(pairs: DataFrame, runs: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (``a, b``) whose texts, by their ``id, runs``, reach ``similarity``."""

    @returning_memory
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [overlap(np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32)) >= similarity - 1e-12
                    for x, y in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(good, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])

    return (pairs.join(runs.toDF("a", "x"), "a").join(runs.toDF("b", "y"), "b").select("a", "b", "x", "y")
            .where(F.octet_length("x").between(F.octet_length("y") * similarity - 1, F.octet_length("y") / similarity + 1))
            .mapInArrow(verify, "a long, b long"))


def near_copies(docs: DataFrame, similarity: float = 0.8, words: int = 5, bands: int = 32, rows: int = 5) -> DataFrame:
    """``doc_id, component_id, kept`` for every row: groups of texts linked by a similarity of ``similarity`` or more.

    Texts with equal shingles are compared once.  In each band's bucket, every text
    is first compared with two others chosen by a hash that differs from band to
    band, which joins most groups and covers buckets of up to three texts.  Texts
    of larger buckets that are not one group by then are searched for all pairs
    between groups.
    Null texts and texts without a word link with nothing; so do rows without an
    id.  ``component_id`` is the group's smallest id, and ``kept`` marks its rows.
    """
    texts = stored(banded(docs.where("doc_id is not null"), bands, rows, words), "shingles")
    same = texts.groupBy("text_key").agg(F.min("doc_id").alias("id"))
    groups = stored(texts.select("doc_id", "text_key").join(same, "text_key").select("doc_id", "id"), "equal-texts")
    unique = texts.join(groups.where("doc_id = id").select("doc_id").distinct(), "doc_id", "left_semi")
    entries = unique.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band")).distinct()
    order = F.xxhash64("id", "band")
    ends = entries.groupBy("band").agg(F.min_by("id", order).alias("first"), F.max_by("id", order).alias("last"), F.count("*").alias("n")).where("n > 1")
    met = stored(entries.join(ends, "band"), "buckets")
    pairs = (met.select("id", F.explode(F.array("first", "last")).alias("other")).where("id <> other")
             .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())
    runs = unique.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("id"), "runs")
    linked = connected_components(verified(pairs, runs, similarity).unionByName(groups.select(F.col("id").alias("a"), F.col("doc_id").alias("b")).where("a <> b")))
    placed = met.where("n > 3").select("band", "id").join(linked, "id", "left").select("band", "id", F.coalesce("component", "id").alias("component"))
    mixed_buckets = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    left = stored(placed.join(mixed_buckets, "band").select("id", "component").distinct().join(runs, "id"), "texts-to-search")
    if not left.isEmpty():
        more = verified(sharing_rare_shingles(left, similarity), left.select("id", "runs"), similarity)
        linked = connected_components(more.unionByName(linked.toDF("a", "b")))
    component = F.coalesce("component", "doc_id")
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id")).join(linked.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def without_copies(docs: DataFrame, similarity: float = 0.8, words: int = 5) -> DataFrame:
    """``docs`` with one row of each group of near-copies, that of the smallest id.

    Rows repeated with their id and text leave one; rows without an id all stay.
    """
    gone = near_copies(docs, similarity, words).where("not kept").select("doc_id").distinct()
    left = docs.join(gone, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
    place = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(0)))
    return left.withColumn("_place", place).where("_place = 1 or doc_id is null").drop("_place")
