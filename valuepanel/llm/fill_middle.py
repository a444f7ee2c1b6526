"""Move the middle of a text to its end, so that a model learns to fill gaps.

A text is kept as frames: pieces of about ``FRAME_UNITS`` units, each compressed
on its own with zstandard, with the number of units and characters before it.  A
unit is a run of letters A-Z and a-z, or any other single character.  A cut after
the k-th unit then needs one frame decompressed; all other frames move to their
new place as they are.  Digests and restored texts are streamed frame by frame,
so no step holds more than one text's compressed frames and one plain frame.

Stored frames can be cut anew for every epoch with another ``seed``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME_UNITS = 8_192
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FRAMED = "doc_id long, n long, marked boolean, frames array<struct<units:long,chars:long,data:binary>>"
FILLED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>"
DIGESTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
OUT_BYTES = 8_000_000  # of an Arrow batch that a task returns


def unit_starts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places in a UTF-8 text at which a unit begins, and at which a character begins."""
    codes = np.frombuffer(text, np.uint8)
    letter = (codes | 32) - np.uint8(97) < 26
    char = codes & 0xC0 != 0x80
    inside = np.zeros(len(codes), bool)
    inside[1:] = letter[1:] & letter[:-1]
    return np.flatnonzero(char & ~inside), char


def cut_frames(text: bytes, size: int = FRAME_UNITS) -> tuple[int, list[tuple[int, int, bytes]]]:
    """The number of units of a text, and its frames: units and characters before each, and its plain bytes."""
    starts, char = unit_starts(text)
    edges = [*starts[::size].tolist(), len(text)]
    frames, chars = [], 0
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        frames.append((i * size, chars, text[a:b]))
        chars += int(np.count_nonzero(char[a:b]))
    return len(starts), frames


def batches_of(rows: Iterator[tuple], schema: pa.Schema, weight) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about ``OUT_BYTES``, by each row's ``weight`` in bytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + weight(row)
        if size >= OUT_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of Arrow batches as tuples of Python values, one row at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(c[i].as_py() for c in batch.columns)


def framed(docs: DataFrame, size: int = FRAME_UNITS) -> DataFrame:
    """Texts (``doc_id``, ``text``) as compressed frames.

    A null text counts as empty, which has no frames.  ``marked`` texts already hold one
    of the marks and are never rearranged.  Repeated rows and null ids are kept;
    other columns are ignored.
    """
    frame = pa.list_(pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("marked", pa.bool_()), ("frames", frame)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress

        def rows() -> Iterator[tuple]:
            for doc_id, text in rows_of(batches):
                text = text or b""
                n, frames = cut_frames(text, size)
                yield (doc_id, n, any(m in text for m in (PREFIX, SUFFIX, MIDDLE)),
                       [{"units": u, "chars": c, "data": pack(part)} for u, c, part in frames])

        return batches_of(rows(), schema, lambda r: sum(len(f["data"]) for f in r[3]))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, FRAMED)


class Cut:
    """The three parts of a framed text as lists of frames; only the frames that hold a cut are decompressed."""

    def __init__(self, frames: list[dict], first: int, second: int) -> None:
        self.pack, self.plain = zstandard.ZstdCompressor(level=1).compress, zstandard.ZstdDecompressor().decompress
        self.frames = frames
        a, b = self.place(first), self.place(second)
        self.chars = a[2], b[2] - a[2]
        self.parts = self.between((0, 0, 0), a), self.between(a, b), self.between(b, (len(frames), 0, 0))

    def place(self, unit: int) -> tuple[int, int, int]:
        """Frame, byte within the frame, and characters before the place after ``unit`` units."""
        at = int(np.searchsorted([f["units"] for f in self.frames], unit, side="right")) - 1
        frame = self.frames[at]
        skip = unit - frame["units"]
        if not skip:
            return at, 0, frame["chars"]
        text = self.plain(frame["data"])
        starts, char = unit_starts(text)
        byte = int(starts[skip]) if skip < len(starts) else len(text)
        return at, byte, frame["chars"] + int(np.count_nonzero(char[:byte]))

    def between(self, a: tuple[int, int, int], b: tuple[int, int, int]) -> list[bytes]:
        out = []
        for i in range(a[0], b[0] + (b[1] > 0)):
            data = self.frames[i]["data"]
            start, end = a[1] if i == a[0] else 0, b[1] if i == b[0] else None
            if start or end is not None:
                part = self.plain(data)[start:end]
                data = self.pack(part) if part else b""
            if data:
                out.append(data)
        return out


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the document alone; a null id counts as empty."""
    key = f"{seed}:{'' if doc_id is None else doc_id}"
    digest = hashlib.sha256(key.encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def fill_in_middle(frames: DataFrame, seed: int = 1, rearranged: int = 90, suffix_first: int = 20) -> DataFrame:
    """Rearranged texts, again as compressed frames, with their ``form``.

    ``rearranged`` percent of the texts are cut at two random units, and of these
    ``suffix_first`` percent begin with the suffix (``spm``), the others with the prefix
    (``psm``).  Each part follows its mark in a frame of its own.  Empty and marked
    texts stay ``plain``, with null part lengths.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output", pa.list_(pa.binary()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = [zstandard.ZstdCompressor(level=1).compress(m) for m in (PREFIX, SUFFIX, MIDDLE)]

        def rows() -> Iterator[tuple]:
            for doc_id, n, marked, parts in rows_of(batches):
                h1, h2, h3, h4 = draws(doc_id, seed)
                if not n or marked or h3 % 100 >= rearranged:
                    yield doc_id, n, "plain", None, None, [f["data"] for f in parts]
                    continue
                cut = Cut(parts, *sorted((h1 % (n + 1), h2 % (n + 1))))
                prefix, middle, suffix = cut.parts
                prefix, suffix = [marks[0], *prefix], [marks[1], *suffix]
                form = "spm" if h4 % 100 < suffix_first else "psm"
                first, second = (suffix, prefix) if form == "spm" else (prefix, suffix)
                yield doc_id, n, form, *cut.chars, [*first, *second, marks[2], *middle]

        return batches_of(rows(), schema, lambda r: sum(map(len, r[5])))

    return frames.select("doc_id", "n", "marked", "frames").mapInArrow(run, FILLED)


def restored(output: list[bytes], form: str) -> Iterator[bytes]:
    """The original text of a rearranged one, piece by piece: the marks say where its parts begin."""
    plain = zstandard.ZstdDecompressor().decompress
    if form == "plain":
        yield from map(plain, output)
        return
    small = [i for i, frame in enumerate(output) if len(frame) < 32]  # a mark's frame has under 20 bytes
    found = {text: i for i in reversed(small) if (text := plain(output[i])) in (PREFIX, SUFFIX, MIDDLE)}
    edges = sorted([*found.values(), len(output)])
    for mark in (PREFIX, MIDDLE, SUFFIX):
        start = found[mark]
        yield from map(plain, output[start + 1:edges[edges.index(start) + 1]])


def text_digests(filled: DataFrame) -> DataFrame:
    """SHA-256 of every rearranged text, and of the original restored from it, both streamed over its frames."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output_sha256", pa.string()), ("restored_sha256", pa.string())])

    def digest(pieces: Iterator[bytes]) -> str:
        total = hashlib.sha256()
        for piece in pieces:
            total.update(piece)
        return total.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = zstandard.ZstdDecompressor().decompress
        rows = ((*row, digest(map(plain, output)), digest(restored(output, row[2]))) for *row, output in rows_of(batches))
        return batches_of(rows, schema, lambda r: 200)

    return filled.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output").mapInArrow(run, DIGESTS)


def filled_texts(filled: DataFrame) -> DataFrame:
    """Rearranged texts as plain text in ``output``."""
    @F.udf("binary", useArrow=True)
    def joined(frames: list[bytes]) -> bytes:
        plain = zstandard.ZstdDecompressor().decompress
        return b"".join(map(plain, frames))

    return filled.withColumn("output", joined("output").cast("string"))
