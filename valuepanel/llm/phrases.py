"""Mine word pairs and triples that occur together far more often than apart.

Each task counts its phrases of one to three words in a trie over word numbers whose
leaves are hash tables.  A table that grows too large bursts into one table for each
next word.  When the trie holds too many phrases, its largest subtrees leave whole, as
sorted runs of phrases with their counts.  The runs are cut by a hash of each phrase's
first two words, compressed and dealt out, and the task that gets a set of prefixes
merges its runs.  However often a phrase occurs, a run holds it once.  Only phrases that
reach the minimum count go on to the scores, which exact decimals compute.

``spark.sql.shuffle.partitions`` is the number of prefix sets; the distinct phrases of one
must fit in a Python worker, at about 30 bytes each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuepanel.llm.storage import stored

BITS = 21  # of a word's number: a trie knows up to two million words
MASK = (1 << BITS) - 1
AT_ONCE = 500_000  # words counted together
BREAKS = b".,;:!?\n\x0b\x0c\r"
PIECES = bytes.maketrans(BREAKS, b"\n" * len(BREAKS))
MERGE_AT = 4_000_000  # phrases of runs that wait to be merged
RUNS = "part int, lang string, words binary, phrases binary"
COUNTS = "lang string, first binary, second binary, third binary, count long"


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words of a text, with a line feed between pieces that no phrase crosses."""
    return text.lower().translate(PIECES).replace(b"\n", b" . ").split()


class PhraseTrie:
    """Counts of phrases of up to three numbered words.

    A phrase is one integer of three word numbers, zero for none, so integers sort as
    phrases do.  ``tables`` maps a prefix, of one word or of two once it has burst, to a
    hash table of the counts below it.
    """

    def __init__(self, burst: int = 50_000) -> None:
        self.burst = burst
        self.tables: dict[int, dict[int, int]] = {}
        self.deep: set[int] = set()  # first words whose table has burst
        self.size = 0

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Add counts of distinct phrases in ascending order."""
        first = phrases >> 2 * BITS
        edges = [0, *(np.flatnonzero(np.diff(first)) + 1).tolist(), len(phrases)]
        keys, values = phrases.tolist(), counts.tolist()
        for a, b in zip(edges, edges[1:]):
            if a == b:
                continue
            word = keys[a] >> 2 * BITS
            if word not in self.deep:
                table = self.tables.setdefault(word << BITS, {})
                before = len(table)
                for k, v in zip(keys[a:b], values[a:b]):
                    table[k] = table.get(k, 0) + v
                self.size += len(table) - before
                if len(table) > self.burst:
                    self.deep.add(word)
                    for k, v in self.tables.pop(word << BITS).items():
                        self.tables.setdefault(k >> BITS, {})[k] = v
                continue
            for k, v in zip(keys[a:b], values[a:b]):
                table = self.tables.setdefault(k >> BITS, {})
                before = len(table)
                table[k] = table.get(k, 0) + v
                self.size += len(table) - before

    def spill(self, keep: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Remove the largest subtrees whole until at most ``keep`` phrases are left; each leaves as a sorted run."""
        for prefix in sorted(self.tables, key=lambda p: -len(self.tables[p])):
            if self.size <= keep:
                break
            table = self.tables.pop(prefix)
            self.size -= len(table)
            keys = np.fromiter(table.keys(), np.int64, len(table))
            order = keys.argsort()
            yield keys[order], np.fromiter(table.values(), np.int64, len(table))[order]


def phrase_codes(ids: np.ndarray) -> np.ndarray:
    """All phrases of one to three words in a row of word numbers; 0 stands between pieces."""
    one = ids[ids > 0]
    a, b = ids[:-1], ids[1:]
    pair = (a > 0) & (b > 0)
    two = (a[pair] << 2 * BITS) | (b[pair] << BITS)
    triple = pair[:-1] & pair[1:]
    three = (ids[:-2][triple] << 2 * BITS) | (ids[1:-1][triple] << BITS) | ids[2:][triple]
    return np.concatenate([one << 2 * BITS, two, three])


class Counter:
    """Counts the phrases of one language within a task."""

    def __init__(self) -> None:
        self.restart()

    def restart(self) -> None:
        self.numbers: dict[bytes, int] = {b".": 0}
        self.trie = PhraseTrie()
        self.held: list[int] = []
        self.words = 0  # counted, but not yet sent

    def read(self, text: bytes) -> None:
        numbers = self.numbers
        self.held += [numbers.setdefault(w, len(numbers)) for w in words_of(text)]
        self.held.append(0)

    def count(self) -> None:
        ids = np.array(self.held, np.int64)
        self.held = []
        self.words += int(np.count_nonzero(ids))
        if len(ids) > 2:
            self.trie.add(*np.unique(phrase_codes(ids), return_counts=True))
        elif ids.any():
            self.trie.add(ids[ids > 0] << 2 * BITS, np.ones(1, np.int64))


def packed_run(codes: np.ndarray, counts: np.ndarray, vocabulary: np.ndarray) -> tuple[bytes, bytes]:
    """A run's words, and its phrases as places among them with their counts, both compressed."""
    pack = zstandard.ZstdCompressor(level=1).compress
    ids = np.stack([codes >> 2 * BITS, codes >> BITS & MASK, codes & MASK])
    used, places = np.unique(ids, return_inverse=True)  # 0, no word, need not occur
    places = places.reshape(3, -1) + int(used[0] != 0)
    words = b" ".join(vocabulary[used[used > 0]].tolist())
    return pack(words), pack(counts.astype("<i8").tobytes() + places.astype("<i4").tobytes())


def phrase_runs(docs: DataFrame, parts: int, most: int = 1_500_000) -> DataFrame:
    """Counts of phrases from each task of ``docs`` (``lang``, ``text`` as binary), as packed runs for ``parts`` sets of prefixes.

    A phrase without words holds the number of all words.  ``most`` bounds the phrases that a
    task keeps; beyond it half of them leave.
    """
    schema = pa.schema([("part", pa.int32()), ("lang", pa.string()), ("words", pa.binary()), ("phrases", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, Counter] = {}

        def sent(lang: str, keep: int) -> Iterator[pa.RecordBatch]:
            counter = counters[lang]
            runs = [*counter.trie.spill(keep), (np.zeros(1, np.int64), np.array([counter.words]))]
            counter.words = 0
            codes, counts = (np.concatenate(x) for x in zip(*runs))
            vocabulary = np.array(list(counter.numbers), object)
            digests = np.array([0, *map(zlib.crc32, vocabulary[1:])], np.int64)
            part = (digests[codes >> 2 * BITS] * 31 + digests[codes >> BITS & MASK]) % parts
            order = np.lexsort((codes, part))
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            rows = [(i, lang, *packed_run(codes[order[a:b]], counts[order[a:b]], vocabulary))
                    for i, (a, b) in enumerate(zip(edges.tolist(), edges[1:].tolist())) if a < b]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        def counted(lang: str) -> Iterator[pa.RecordBatch]:
            counters[lang].count()
            while sum(c.trie.size for c in counters.values()) > most:
                largest = max(counters, key=lambda x: counters[x].trie.size)
                yield from sent(largest, counters[largest].trie.size // 2)
            if len(counters[lang].numbers) > MASK - 2 * AT_ONCE:
                yield from sent(lang, 0)
                counters[lang].restart()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counter = counters.setdefault(lang, Counter())
                counter.read(text.as_py() or b"")
                if len(counter.held) >= AT_ONCE:
                    yield from counted(lang)
        for lang in counters:
            yield from counted(lang)
            yield from sent(lang, 0)

    return docs.mapInArrow(run, RUNS)


class MergedRuns:
    """Sums of one language's phrases over runs that share a set of prefixes."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.runs: list[pa.Table] = []
        self.waiting = 0

    def add(self, words: bytes, phrases: bytes) -> None:
        plain, numbers = zstandard.ZstdDecompressor().decompress, self.numbers
        known = np.array([-1, *[numbers.setdefault(w, len(numbers)) for w in plain(words).split()]], np.int32)
        data = plain(phrases)
        counts = np.frombuffer(data, "<i8", len(data) // 20)
        ids = np.frombuffer(data, "<i4", offset=8 * len(counts)).reshape(3, -1)
        self.runs.append(pa.table([*(known[x] for x in ids), counts], names=["first", "second", "third", "count"]))
        self.waiting += len(counts)
        if self.waiting > MERGE_AT:
            self.merge()

    def merge(self) -> pa.Table:
        keys = ["first", "second", "third"]
        sums = pa.concat_tables(self.runs).group_by(keys, use_threads=False).aggregate([("count", "sum")])
        self.runs, self.waiting = [sums.rename_columns([*keys, "count"])], 0
        return self.runs[0]

    def frequent(self, lang: str, least: int) -> Iterator[pa.RecordBatch]:
        table = self.merge()
        table = table.filter(pc.or_(pc.greater_equal(table["count"], least), pc.less(table["first"], 0)))
        words = pa.array([*self.numbers, None], pa.binary())
        for batch in table.to_batches(100_000):
            named = [words.take(pa.array(np.where(ids < 0, len(words) - 1, ids))) for ids in (c.to_numpy() for c in batch.columns[:3])]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * batch.num_rows, pa.string()), *named, batch.column(3)],
                                             ["lang", "first", "second", "third", "count"])


def merged_runs(runs: DataFrame, parts: int, least: int) -> DataFrame:
    """Phrases that reach ``least`` over all runs; the count of all words always stays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[str, MergedRuns] = {}
        for batch in batches:
            for i, lang in enumerate(batch.column(0).to_pylist()):
                merged.setdefault(lang, MergedRuns()).add(batch.column(1)[i].as_py(), batch.column(2)[i].as_py())
        for lang in list(merged):
            yield from merged.pop(lang).frequent(lang, least)

    return runs.repartitionById(parts, "part").select("lang", "words", "phrases").mapInArrow(run, COUNTS)


def frequent_phrases(docs: DataFrame, least: int = 10, most: int = 1_500_000) -> DataFrame:
    """``lang, first, second, third, count`` of phrases that occur at least ``least`` times.

    Words are text, null where a phrase is shorter; the row without words counts all of
    the language's words.  A null language is ``und``; a null text has no words.
    """
    source = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = merged_runs(phrase_runs(source, parts, most), parts, least)
    return merged.select("lang", *[F.col(c).cast("string").alias(c) for c in ("first", "second", "third")], "count")


def exact_score(a: str, left: str, right: str) -> Column:
    """``floor(1,000,000 a a / (left right))`` in exact decimals, for counts below 10 ** 15."""
    a, left, right = (f"cast({c} as decimal(15,0))" for c in (a, left, right))
    return F.expr(f"({a} * {a} * cast(1000000 as decimal(7,0))) div ({left} * {right})")


def collocations(docs: DataFrame, least: int = 10, inside: int = 50, top: int = 2_000) -> DataFrame:
    """The ``top`` phrases of two or three words in each language that stick together most.

    ``docs`` holds ``lang`` and ``text``.  A phrase that occurs ``a`` times, at least
    ``least``, is cut in two where its score ``a a / (l r)`` is lowest, ``l`` and ``r`` being
    the counts of both parts; on a tie the first cut counts.  A phrase is dropped where a
    longer one around it has at least ``inside`` percent of its count.  ``n`` is the number
    of words in the language.  Equal scores go by count, then by phrase.  An empty table
    gives no rows; repeated rows count again; other columns are ignored.
    """
    counts = stored(frequent_phrases(docs, least), "phrase-counts")
    size = F.when(F.col("first").isNull(), 0).when(F.col("second").isNull(), 1).when(F.col("third").isNull(), 2).otherwise(3)
    words = counts.where(size == 1)
    pairs = counts.where(size == 2).withColumnRenamed("count", "a")
    triples = counts.where(size == 3).withColumnRenamed("count", "a")

    def word(name: str, count: str) -> DataFrame:
        return words.select("lang", F.col("first").alias(name), F.col("count").alias(count))

    def pair(one: str, two: str, count: str) -> DataFrame:
        return pairs.select("lang", F.col("first").alias(one), F.col("second").alias(two), F.col("a").alias(count))

    around = (triples.select("lang", "a", F.explode(F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))).alias("p"))
              .groupBy("lang", "p.first", "p.second").agg(F.max("a").alias("_longer")))
    two = (pairs.join(around, ["lang", "first", "second"], "left").where(F.coalesce(100 * F.col("_longer") < inside * F.col("a"), F.lit(True)))
           .join(word("first", "l"), ["lang", "first"]).join(word("second", "r"), ["lang", "second"])
           .withColumn("score", exact_score("a", "l", "r")))
    three = (triples.join(pair("second", "third", "_r1"), ["lang", "second", "third"]).join(pair("first", "second", "_l2"), ["lang", "first", "second"])
             .join(word("first", "_l1"), ["lang", "first"]).join(word("third", "_r2"), ["lang", "third"])
             .withColumns({"_s1": exact_score("a", "_l1", "_r1"), "_s2": exact_score("a", "_l2", "_r2")}))
    early = F.col("_s1") <= F.col("_s2")
    three = three.withColumns({"l": F.when(early, F.col("_l1")).otherwise(F.col("_l2")), "r": F.when(early, F.col("_r1")).otherwise(F.col("_r2")),
                               "score": F.least("_s1", "_s2")})
    found = [x.select("lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), "a", "l", "r", "score") for x in (two, three)]
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = found[0].unionByName(found[1]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    total = counts.where(size == 0).select("lang", F.col("count").alias("n"))
    return best.join(total, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
