"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents become token pieces of at most ``capacity`` tokens.  Only the
histogram of piece lengths (at most ``capacity`` rows) reaches the driver.
There a configuration linear program - how often to use each way of filling a
sequence so that every length is covered - is solved by multiplicative
weights: each step prices the lengths by how little they are covered so far,
and a knapsack dynamic program finds the most valuable filling at these prices.
The solution is rounded down and the remaining pieces go where they fit best.
The plan says, for the k-th piece of each length, which sequence and offset it
takes; Spark numbers the pieces and looks their places up.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, compress, filterfalse
from operator import not_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuepanel.llm.storage import stored
from valuepanel.llm.workers import returning_memory

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long")
LAYOUT = PIECES + ", sequence_id long, offset long"


class WordIds(dict):
    """Token ids of space-free words as little-endian bytes, each word learned once.

    The tokenizer never joins text across white space, nor across the parts that its own
    pattern finds in lower-case words, so the ids of a text are those of its parts in order.
    ``Word,`` and ``word`` thus share a part, and new parts are tokenised many at a time: each
    ends with a token that is marked as an end.  Words with letters outside the Latin scripts or
    with control characters go to the tokenizer whole, as lower case may depend on their
    neighbours.  Above ``limit`` words, those that the next texts do not use are forgotten; above
    ``limit`` parts, all parts are.
    """

    def __init__(self, tokenizer_path: str, limit: int = 300_000) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.encode_special_tokens = True
        self.limit = limit
        self.parts: dict[str, bytes] = {}
        steps = json.loads(self.tokenizer.to_str())
        normal, split = steps["normalizer"], steps["pre_tokenizer"]
        kinds = [x["type"] for s in (normal, split) for x in (s or {}).get("normalizers") or (s or {}).get("pretokenizers") or []]
        suffix = steps["model"].get("end_of_word_suffix")
        known = suffix and kinds == ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"] and split["pretokenizers"][0]["invert"]
        self.find = regex.compile(split["pretokenizers"][0]["pattern"]["Regex"]).findall if known else None
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if known:
            self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn_parts(self, parts: list[str]) -> None:
        for at in range(0, len(parts), 1_000):
            some = parts[at:at + 1_000]
            ids = self.encode(" ".join(some))
            ends = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            data = ids.tobytes()
            if len(ends) == len(some):
                self.parts.update(zip(some, [data[a:b] for a, b in zip([0, *ends], ends)]))
            else:
                self.parts.update((part, self.encode(part).tobytes()) for part in some)

    def learn(self, words: list[str]) -> None:
        parts = self.parts
        latin = [word for word in words if word.isprintable() and (word.isascii() or max(word) < "\u0250")] if self.find else []
        lower = [word.lower() for word in latin]
        letters = [word.isalpha() for word in lower]
        single = list(compress(lower, letters))
        mixed = [self.find(word) for word in lower if not word.isalpha()]
        if len(parts) > self.limit:
            parts.clear()
        self.learn_parts(list(dict.fromkeys(filterfalse(parts.__contains__, chain(single, chain.from_iterable(mixed))))))
        self.update(zip(compress(latin, letters), map(parts.__getitem__, single)))
        self.update(zip(compress(latin, map(not_, letters)), [b"".join(map(parts.__getitem__, found)) for found in mixed]))
        if len(latin) < len(words):
            self.update((word, self.encode(word).tobytes()) for word in words if word not in self)

    def forget(self) -> None:
        """Leave nothing but the tokenizer."""
        self.clear()
        self.parts.clear()

    def texts(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        split = pc.split_pattern(pa.array([text.replace("\n", " ") for text in texts], pa.string()), " ")
        places = split.flatten().dictionary_encode()
        words, at = places.dictionary.to_numpy(zero_copy_only=False).tolist(), places.indices.to_numpy()
        if len(self) > self.limit:
            again = {word: self[word] for word in words if word in self}
            self.clear()
            self.update(again)
        new = [word for word in words if word not in self]
        self.learn(new)
        ids = list(map(self.__getitem__, words))
        for word in new:
            if len(word) > 64:
                del self[word]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts, ends = np.cumsum(sizes) - sizes, np.concatenate([[0], np.cumsum(sizes[at])])
        data = np.frombuffer(b"".join(ids), "<u4")[np.repeat(starts[at] - ends[:-1], sizes[at]) + np.arange(ends[-1])].tobytes()
        bounds = (4 * ends[split.offsets.to_numpy()]).tolist()
        return [data[a:b] for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=2)
def word_ids(tokenizer_path: str) -> WordIds:
    """The memo of this Python worker; the tokenizer is kept from task to task, the words are not."""
    return WordIds(tokenizer_path)


def encoded(batch: pa.RecordBatch, memo: WordIds, size: int = 500) -> Iterator[tuple[int | None, bytes]]:
    """Each row's id and the token ids of its text, ``size`` texts at a time; a null text counts as empty."""
    for at in range(0, batch.num_rows, size):
        ids, texts = (c.to_pylist() for c in batch.slice(at, size).columns)
        yield from zip(ids, memo.texts([text or "" for text in texts]))


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                     with_ids: bool = False) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens; each document ends with ``end_id``.

    A null text counts as empty and gives one piece holding only ``end_id``.
    ``with_ids`` adds the piece's token ids as an array column ``ids``.
    """
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity

    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        memo = word_ids(tokenizer_path)
        for batch in (whole.slice(at, 1_000) for whole in batches for at in range(0, whole.num_rows, 1_000)):
            rows, ids = [], []
            for doc_id, data in encoded(batch, memo):
                data += end
                for piece, at in enumerate(range(0, len(data), step)):
                    part = data[at:at + step]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    if with_ids:
                        ids.append(part)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            if with_ids and rows:
                ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype("i4")
                columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<i4")))
            if rows:
                yield pa.RecordBatch.from_arrays(columns, names)
        memo.forget()  # idle workers stay beside the tasks of later steps

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES + ", ids array<int>" * with_ids)


@dataclass
class PackingPlan:
    """Places of pieces: the pieces numbered ``first .. first+count-1`` of ``length``
    go to sequences ``sequence, sequence+1, ...`` at ``offset``."""

    length: np.ndarray
    first: np.ndarray
    count: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (self.length << 44) + self.first
        at = np.searchsorted(key, (length << 44) + number, side="right") - 1
        return self.sequence[at] + number - self.first[at], self.offset[at]


def best_filling(price: np.ndarray, size: int) -> np.ndarray:
    """Unbounded knapsack: how often each size 1..``size`` is used in the filling of highest total price."""
    value = np.zeros(size + 1)
    chosen = np.zeros(size + 1, int)
    for room in range(1, size + 1):
        gain = price[1:room + 1] + value[room - 1::-1] if room > 1 else price[1:2] + value[:1]
        best = int(gain.argmax())
        if gain[best] > value[room - 1]:
            value[room], chosen[room] = gain[best], best + 1
        else:
            value[room] = value[room - 1]
    used = np.zeros(size + 1, int)
    room = size
    while room > 0:
        if chosen[room]:
            used[chosen[room]] += 1
            room -= chosen[room]
        else:
            room -= 1
    return used


def configuration_program(need: np.ndarray, rounds: int = 8) -> list[tuple[float, np.ndarray]]:
    """Fractional use of fillings that covers ``need[s]`` items of every size ``s``.

    Multiplicative weights: a size's weight falls as it gets covered, so the
    next filling serves the sizes that lag.  Every step covers one size of the
    filling fully; the fillings are averaged once every size was covered
    ``rounds`` times.
    """
    size = len(need) - 1
    wanted = need > 0
    covered = np.zeros(size + 1)
    rate = np.log(wanted.sum() + 1) / rounds + 0.05
    use: dict[bytes, float] = {}
    while wanted.any() and covered[wanted].min() < rounds:
        lag = covered[wanted].min()
        price = np.where(wanted, np.exp(-rate * (covered - lag)) / np.maximum(need, 1), 0.0)
        # a full sequence is worth more than a gap: weigh by size as well
        filling = best_filling(price * np.arange(size + 1), size)
        at = filling > 0
        times = (need[at] / filling[at]).min()
        covered[at] += times * filling[at] / need[at]
        key = filling.astype("i2").tobytes()
        use[key] = use.get(key, 0.0) + times
        if len(use) > 40 * size:
            break
    scale = max(covered[wanted].min(), 1.0) if wanted.any() else 1.0
    return [(times / scale, np.frombuffer(key, "i2").astype(int)) for key, times in use.items()]


def plan_packing(histogram: dict[int, int], capacity: int = 4096) -> PackingPlan:
    """Places for every piece of a length histogram, in as few sequences as found.

    Rounding lengths up keeps the program small but parts pieces that fit exactly, so
    plain best fit over the same histogram is tried as well.
    """
    plans = [fill_sequences(histogram, capacity, unit) for unit in (16, 0)]
    return min(plans, key=lambda plan: plan.sequences)


def fill_sequences(histogram: dict[int, int], capacity: int, unit: int, sand: int = 64) -> PackingPlan:
    """Places by the configuration program, or by best fit alone if ``unit`` is 0.

    The program works on lengths rounded up to ``unit`` tokens.  The last piece of
    a filling is chosen to use up what rounding left, and pieces shorter than
    ``sand`` are kept back for the remaining gaps.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    taken = np.zeros(capacity + 1, np.int64)
    places: list[tuple[int, int, int, int, int]] = []
    open_bins: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room: first sequence, count
    rooms: list[int] = []  # rooms with open bins, ascending
    sequences = 0

    def leave(room: int, first: int, count: int) -> None:
        if room:
            if not open_bins[room]:
                rooms.insert(bisect_left(rooms, room), room)
            open_bins[room].append((first, count))

    def put(length: int, count: int, sequence: int, room: int) -> None:
        places.append((length, int(taken[length]), count, sequence, capacity - room))
        taken[length] += count
        left[length] -= count

    rounded = -(-np.arange(capacity + 1) // max(unit, 1))

    def needed() -> np.ndarray:
        return np.bincount(rounded[sand:], left[sand:], minlength=capacity // max(unit, 1) + 1).astype(np.int64)

    need = needed()
    solution = configuration_program(need) if unit and capacity % unit == 0 and need.any() else []
    for times, filling in sorted(solution, key=lambda x: (-x[0], x[1].tobytes())):
        at = np.flatnonzero(filling)
        need = needed()
        bins = min(int(times), int((need[at] // filling[at]).min()))
        if bins <= 0:
            continue
        groups = [(sequences, bins, capacity)]
        sequences += bins
        sizes = at[::-1].repeat(filling[at[::-1]]).tolist()
        for slot, size in enumerate(sizes):
            parts = []
            for first, count, room in groups:
                # the last piece may be as long as the room that rounding left
                length = room if slot == len(sizes) - 1 else size * unit
                while count:
                    while length and not left[length]:
                        length -= 1
                    if not length:
                        parts.append((first, count, room))
                        break
                    k = min(count, int(left[length]))
                    put(length, k, first, room)
                    parts.append((first, k, room - length))
                    first, count = first + k, count - k
            groups = parts
        for first, count, room in groups:
            leave(room, first, count)

    # what is left, longest first, each into the smallest gap that holds it
    for length in np.flatnonzero(left)[::-1].tolist():
        while left[length]:
            i = bisect_left(rooms, length)
            if i < len(rooms):
                room = rooms[i]
                first, count = open_bins[room].pop()
                if not open_bins[room]:
                    rooms.pop(i)
                k = min(count, int(left[length]))
                put(length, k, first, room)
                if k < count:
                    leave(room, first + k, count - k)
                leave(room - length, first, k)
            else:
                each = capacity // length
                bins, each = (int(left[length]) // each, each) if left[length] >= each else (1, int(left[length]))
                for i in range(each):
                    put(length, bins, sequences, capacity - i * length)
                leave(capacity - each * length, sequences, bins)
                sequences += bins
    table = np.array(sorted(places), np.int64).reshape(-1, 5)
    return PackingPlan(*table.T, sequences=sequences)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with a ``length`` of 1 to ``capacity``.

    Pieces are numbered within their length in salted groups, so a length that
    many copies share is spread over tasks.  Repeated rows each get a place.
    """
    spark = pieces.sparkSession
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [c for c in ("doc_id", "piece", "start", "ids_crc32") if c in pieces.columns]
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(salts)))
    cells = salted.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    histogram = {r[0]: r[1] for r in cells.groupBy("length").agg(F.sum("_n")).collect()}
    plan = spark.sparkContext.broadcast(plan_packing(histogram, capacity))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = cells.select("length", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("length", "_salt").orderBy(*order)
    numbered = (salted.withColumn("_k", F.row_number().over(within) - 1)
                .join(bases, ["length", "_salt"])
                .select(*pieces.columns, (F.col("_k") + F.col("_base")).cast("long").alias("_number")))

    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sequence, offset = plan.value.place(batch.column(batch.schema.get_field_index("length")).to_numpy(),
                                                    batch.column(batch.num_columns - 1).to_numpy())
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                                 [*batch.schema.names[:-1], "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(run, kinds + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                   with_ids: bool = False) -> DataFrame:
    """Tokenise documents (``doc_id``, ``text``) and place every piece in a sequence.

    Null and empty texts give one piece with the end token; a null ``doc_id`` is
    kept; an empty table gives an empty layout; other columns are ignored.
    """
    return pack(stored(tokenized_pieces(docs, tokenizer_path, capacity, end_id, with_ids), "token-pieces"), capacity)
