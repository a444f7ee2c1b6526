"""Byte-level BPE: merge distinct words with Spark's higher-order functions.

Words are the matches of the vocabulary's split pattern.  A fold over a word's
bytes joins, step by step, the neighbouring pieces of lowest rank, looked up in
a table of pairs.  The most frequent words of the corpus, up to a fixed
number, are merged once and travel to the tasks.  All others are merged beside
the text that holds them, once for each text, so that no text is shuffled.
"""

from __future__ import annotations

import base64
import hashlib
import json
import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuepanel.llm.storage import stored
from valuepanel.llm.workers import returning_memory

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
TRAVELLING = 600_000  # most words that travel to the tasks with their ids
LONG = 200  # bytes above which a word is merged with a priority queue, as the fold's time grows with the square of the length
SLOTS = 131_071  # a prime; of the table of pairs, so that a lookup passes few entries
PIECE = 1 << 20  # added to the ids of pieces, to tell them from the ranks of pairs
EDGE = 2 * PIECE - 1  # stands before and after a word and pairs with nothing
RARE = 1 << 31  # added to a word's place among the rare words of its text, in place of ids


def read_ranks(path: str) -> dict[bytes, int]:
    """Pieces and ranks of a vocabulary file with lines of base64 and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def running(sizes: np.ndarray) -> np.ndarray:
    """Where each of some parts laid out one after another starts, and the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def laid_out(data: np.ndarray, bounds: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts ``at`` of ``data``, which lie between every two bounds, one after another, and their own bounds."""
    sizes = np.diff(bounds)[at]
    out = running(sizes)
    return data[np.repeat(bounds[at] - out[:-1], sizes) + np.arange(out[-1])], out


def parts_of(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Parts of texts, the number of the part in each place, and how many places each text has.

    A part begins with its text or with a space before a word, where a match of the pattern always begins.
    """
    split = pc.split_pattern(texts, " ")
    coded = split.flatten().dictionary_encode()
    names, at = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
    starts = running(split.value_lengths().to_numpy())[:-1]
    first = np.zeros(len(at), bool)
    first[starts] = True
    blank = np.array([not name or name[0].isspace() for name in names], bool)
    begins = np.flatnonzero(first | ~blank[at])
    ends = np.append(begins[1:], len(at))
    out, first = at[begins].astype(np.int64), first[begins]
    joined = np.flatnonzero(first | (ends - begins > 1))
    out[joined] = len(names) + np.arange(len(joined))
    parts = [" " + name for name in names]
    for i in joined.tolist():
        parts.append(" " * (not first[i]) + " ".join([names[k] for k in at[begins[i]:ends[i]].tolist()]))
    return parts, out, np.diff(np.append(np.flatnonzero(first), len(out)))


def word_counts(docs: DataFrame, at_once: int = 100_000) -> DataFrame:
    """``word, n`` over all texts."""
    split = regex.compile(PATTERN).findall

    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: Counter[str] = Counter()

        def out() -> pa.RecordBatch:
            words: Counter[str] = Counter()
            for part, n in parts.items():
                for word in split(part):
                    words[word] += n
            return pa.RecordBatch.from_arrays([pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], ["word", "n"])

        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
            names, at, _ = parts_of(batch.column(0).fill_null(""))
            for name, n in zip(names, np.bincount(at, minlength=len(names)).tolist()):
                if n:
                    parts[name] += n
            if len(parts) > at_once:
                yield out()
                parts.clear()
        if parts:
            yield out()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def pair_table(spark: SparkSession, ranks: dict[bytes, int]) -> DataFrame:
    """One row with an array ``pairs``: for each slot, pairs of pieces whose bytes together are a piece, with that piece's rank."""
    slots: list[dict[int, int]] = [{} for _ in range(SLOTS)]
    for piece, rank in ranks.items():
        for cut in range(1, len(piece)):
            left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
            if left is not None and right is not None:
                pair = (left + PIECE << 21) + right + PIECE
                slots[pair % SLOTS][pair] = rank
    column = pa.array([[list(slot.items()) for slot in slots]], pa.list_(pa.map_(pa.int64(), pa.int64())))
    return stored(spark.createDataFrame(pa.table({"pairs": column})), "pairs")


def merged(rows: DataFrame, column: str, table: DataFrame) -> DataFrame:
    """``rows`` with the words in ``column``, given as ``in_bytes``, after all merges by a :func:`pair_table`.

    The fold's state holds pieces and, behind each, the rank of its pair with the next one.
    Each step joins the pair of lowest rank, the leftmost first, until no pair has a rank.
    The table is a subquery, as Spark keeps the text of plans, with all their literals, on the driver.
    """

    def let(value: Column, use: Callable[[Column], Column]) -> Column:
        return F.get(F.transform(F.array(value), use), F.lit(0))

    def merge(table: Column, word: Column) -> Column:
        def rank(left: Column, right: Column) -> Column:
            return let(F.shiftleft(left, 21) + right, lambda pair: F.get(table, (pair % SLOTS).cast("int"))[pair])

        def joined(state: Column, piece: Column, at: Column) -> Column:
            return F.concat(F.slice(state, F.lit(1), at - 3),
                            F.array(rank(F.get(state, at - 4), piece), piece, rank(piece, F.get(state, at + 2))),
                            F.slice(state, at + 3, F.size(state)))

        def step(state: Column, _: Column) -> Column:
            return let(F.array_min(state), lambda least: F.when(least >= PIECE, state).otherwise(
                let(F.array_position(state, least).cast("int"), lambda at: joined(state, least + PIECE, at))))

        start = F.flatten(F.transform(word, lambda piece, i: F.array(piece, rank(piece, F.get(word, i + 1)))))
        return F.aggregate(word, start, step)

    words = let(F.col("_pairs"), lambda t: F.transform(column, lambda word: merge(t, word))).alias(column)
    return rows.select("*", table.scalar().alias("_pairs")).select(*[words if c == column else c for c in rows.columns])


def in_bytes(words: list[str], rows: np.ndarray, ranks: dict[bytes, int]) -> pa.ListArray:
    """Each row's words, of which ``rows`` has the numbers, a word as its bytes' pieces between two edges."""
    data = [w.encode() for w in words]
    bounds = running(np.fromiter(map(len, data), np.int64, len(data)) + 2)
    flat, inside = np.full(bounds[-1], EDGE), np.ones(bounds[-1], bool)
    inside[bounds[:-1]] = inside[bounds[1:] - 1] = False
    flat[inside] = np.array([ranks[bytes((b,))] + PIECE for b in range(256)])[np.frombuffer(b"".join(data), np.uint8)]
    listed = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat))
    return pa.ListArray.from_arrays(pa.array(running(rows), pa.int32()), listed)


def ids_of(rows: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all merged words, one word after another, and where each word's start."""
    words = rows.flatten()
    state = words.flatten().fill_null(0).to_numpy()
    pieces = (state >= PIECE) & (state < EDGE)
    return (state[pieces] - PIECE).astype("<u4"), running(pieces)[running(words.value_lengths().to_numpy())]


def binaries(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The ids between every two bounds as one binary."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids)])


def fill(texts: pa.Array, rows: pa.ListArray) -> pa.Array:
    """Texts of ids with the merged rare words of each row in their places."""
    numbers = np.frombuffer(b"".join(texts.to_pylist()), "<u4")
    tokens = running(pc.binary_length(texts).to_numpy() // 4)
    ids, bounds = ids_of(rows)
    at = np.flatnonzero(numbers >= RARE)
    word = numbers[at].astype(np.int64) - RARE + running(rows.value_lengths().to_numpy())[np.searchsorted(tokens, at, "right") - 1]
    sizes = np.ones(len(numbers), np.int64)
    sizes[at] = np.diff(bounds)[word]
    places, out = running(sizes), np.repeat(numbers, sizes)
    out[np.repeat(numbers >= RARE, sizes)] = laid_out(ids, bounds, word)[0]
    return binaries(out, places[tokens])


def hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


class Words:
    """Frequent words with their ids, in columns, as a dictionary of them would fill a worker's memory.

    A word is found by its hash and then compared; of words with equal hashes only one is found.
    """

    def __init__(self, words: pa.Table | None) -> None:
        """``words`` has the columns ``word``, ``ids`` and ``hash``."""
        self.table = words
        self.order: np.ndarray | None = None

    def ids(self, words: list[str]) -> list[bytes | None]:
        """Each word's ids, or null for a word that is not here."""
        if not words or self.table is None or not self.table.num_rows:
            return [None] * len(words)
        if self.order is None:  # once in each worker
            self.table = self.table.combine_chunks()
            keys = self.table["hash"].to_numpy().view(np.uint64)
            self.order = keys.argsort().astype(np.int32)
            self.keys = keys[self.order]
        at = self.order[np.minimum(np.searchsorted(self.keys, hashes(words)), len(self.keys) - 1)]
        found = self.table.select(["word", "ids"]).take(pa.array(at))
        same = pc.equal(found["word"], pa.array(words, found["word"].type))
        return pc.if_else(same, found["ids"], None).to_numpy().tolist()


def frequent_words(docs: DataFrame, ranks: dict[bytes, int], table: DataFrame, travelling: int) -> Words:
    """Ids of the words that occur most often, at most ``travelling`` of them."""
    grade = F.floor(F.log2("n") * 4)  # exact for small counts; a few hundred at most
    counts = stored(word_counts(docs).where((F.col("n") > 1) & (F.octet_length("word") <= LONG)), "words")
    least = math.inf
    for value, words in sorted(counts.groupBy(grade).count().collect(), reverse=True):
        travelling -= words
        if travelling < 0:
            break
        least = value
    if least == math.inf:
        return Words(None)

    @returning_memory
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), in_bytes(batch.column(0).to_pylist(), np.ones(batch.num_rows, int), ranks)], ["word", "parts"])

    @returning_memory
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = hashes(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), binaries(*ids_of(batch.column(1))), pa.array(words.view(np.int64))], ["word", "ids", "hash"])

    words = counts.where(grade >= least).select("word").repartition(12).mapInArrow(spread, "word string, parts array<array<bigint>>")
    return Words(merged(words, "parts", table).mapInArrow(packed, "word string, ids binary, hash long").toArrow())


class Speller:
    """Ids of texts by their parts; parts without rare words are remembered."""

    def __init__(self, known: Words, ranks: dict[bytes, int], at_once: int = 50_000) -> None:
        self.split, self.known, self.ranks, self.at_once = regex.compile(PATTERN).findall, known, ranks, at_once
        self.memo: dict[str, bytes] = {}
        self.queue = None

    def long_word(self, word: str) -> bytes:
        from tiktoken import Encoding

        self.queue = self.queue or Encoding("ranks", pat_str=r"(?s).+", mergeable_ranks=self.ranks, special_tokens={})
        return np.array(self.queue._encode_single_piece(word.encode()), "<u4").tobytes()

    def texts(self, texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
        """Ids of each text, with ``RARE`` and a place for each of its rare words, and these words ``in_bytes``."""
        parts, at, places = parts_of(texts)
        if len(self.memo) > self.at_once:  # keep what occurs again
            self.memo = {part: self.memo[part] for part in parts if part in self.memo}
        new = list(dict.fromkeys(filterfalse(self.memo.__contains__, parts)))
        whole = self.known.ids(new)  # most parts are single words
        self.memo.update((part, ids) for part, ids in zip(new, whole) if ids is not None)
        several = [(part, self.split(part)) for part, ids in zip(new, whole) if ids is None]
        words = list({word for _, own in several for word in own})
        ids, rare = {}, {}
        for word, known in zip(words, self.known.ids(words)):
            if known is None and len(word.encode()) > LONG:
                known = self.long_word(word)
            elif known is None:
                known = (RARE + rare.setdefault(word, len(rare))).to_bytes(4, "little")
            ids[word] = known
        spelled = {part: b"".join([ids[word] for word in own]) for part, own in several}
        self.memo.update((part, spelled.pop(part)) for part, own in several if rare.keys().isdisjoint(own))
        data = [spelled[part] if part in spelled else self.memo[part] for part in parts]
        numbers, bounds = laid_out(np.frombuffer(b"".join(data), "<u4"), running(np.fromiter(map(len, data), np.int64, len(data)) // 4), at)
        bounds = bounds[running(places)]

        # a rare word's number in all texts becomes its place among those of its own text
        found = np.flatnonzero(numbers >= RARE)
        row = np.searchsorted(bounds, found, "right") - 1
        used, which = np.unique(row * max(len(rare), 1) + numbers[found] - RARE, return_inverse=True)
        row, word = np.divmod(used, max(len(rare), 1))
        numbers[found] = RARE + (np.arange(len(used)) - np.searchsorted(row, row))[which]
        names = list(rare)
        return binaries(numbers, bounds), in_bytes([names[i] for i in word.tolist()], np.bincount(row, minlength=len(texts)), self.ranks)


def encode(docs: DataFrame, ranks: dict[bytes, int], travelling: int = TRAVELLING) -> DataFrame:
    """``doc_id, ids`` as little-endian unsigned 32-bit numbers in one binary, for every row.

    Null and empty texts have no ids; repeated rows are each encoded; an empty
    table gives an empty result; other columns are ignored.  Words over
    ``LONG`` bytes are merged with a priority queue, to the same ids.
    """
    table = pair_table(docs.sparkSession, ranks)
    model = docs.sparkSession.sparkContext.broadcast((frequent_words(docs, ranks, table, travelling), ranks))

    @returning_memory
    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, ranks = model.value
        speller = Speller(words, ranks)
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *speller.texts(batch.column(1).fill_null(""))], ["doc_id", "ids", "rare"])

    @returning_memory
    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
            yield pa.RecordBatch.from_arrays([batch.column(0), fill(batch.column(1), batch.column(2))], ["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(spelled, "doc_id long, ids binary, rare array<array<bigint>>")
    return merged(texts, "rare", table).mapInArrow(filled, "doc_id long, ids binary")


class Strings:
    """The byte string of each id, laid out for many ids at a time."""

    def __init__(self, strings: dict[int, bytes]) -> None:
        listed = [strings.get(i, b"") for i in range(max(strings) + 1)]
        self.data, self.bounds = np.frombuffer(b"".join(listed), np.uint8), running(np.array([len(x) for x in listed]))

    def of(self, ids: bytes) -> bytes:
        return laid_out(self.data, self.bounds, np.frombuffer(ids, "<u4"))[0].tobytes()


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``: the pieces of its ids, one after another."""
    pieces = encoded.sparkSession.sparkContext.broadcast(Strings({rank: piece for piece, rank in ranks.items()}))

    @F.pandas_udf("binary")
    def joined(ids):
        return ids.map(pieces.value.of)

    return encoded.withColumn("decoded", joined("ids"))


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every text; returns the number of ids and digests of the ids and of the decoded bytes."""
    ranks = read_ranks(ranks_path)
    decimal = docs.sparkSession.sparkContext.broadcast(Strings({i: b"%d," % i for i in ranks.values()}))

    @F.pandas_udf("string")
    def digest(ids):
        return ids.map(lambda x: hashlib.sha256(decimal.value.of(x)[:-1]).hexdigest())

    return decode(encode(docs, ranks), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), digest("ids").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
