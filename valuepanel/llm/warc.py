"""Write web archives, and turn archives that are one gzip stream into ones with a member for each record.

A monolithic archive can only be read from its start.  The normaliser inflates
such a stream once, writes every record as a gzip member of its own, and keeps a
side table of offsets, so that any record can be read alone.  Files are reached
through the file system of their address, from whichever executor runs the task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuepanel.llm.storage import stored
from valuepanel.session import new_output_path

INDEX = "file string, offset long, size long, record_id string"
LIMIT = 1 << 20


def opened(address: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of an address; a bare path is a local one."""
    return fs.FileSystem.from_uri(address if ":/" in address else f"file://{address}")


def one_line(value: str | None) -> str:
    return " ".join((value or "").split())


def record(row: dict) -> bytes:
    """A WARC/1.1 response or revisit record; a revisit holds the response's headers without its payload."""
    payload = (row["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    body = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:uuid:{uuid5(NAMESPACE_URL, 'page:%s' % row['page_id'])}>", f"WARC-Target-URI: {one_line(row['url'])}",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{row['digest']}", f"Page-ID: {'' if row['page_id'] is None else row['page_id']}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"Refers-To-Page-ID: {row['refers_to']}",
                 f"WARC-Refers-To: <urn:uuid:{uuid5(NAMESPACE_URL, 'page:%s' % row['refers_to'])}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def headers(block: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])}


def records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records of an inflated archive, one at a time."""
    held = bytearray()
    for chunk in chunks:
        held += chunk
        while (end := held.find(b"\r\n\r\n")) >= 0:
            size = end + 4 + int(headers(bytes(held[:end]))["content-length"]) + 4
            if len(held) < size:
                break
            yield bytes(held[:size])
            del held[:size]
    if held:
        raise ValueError("the archive ends within a record")


def inflated(stream) -> Iterator[bytes]:
    """Content of a gzip file with any number of members."""
    inflate = zlib.decompressobj(31)
    while data := stream.read(LIMIT):
        while data:
            yield inflate.decompress(data)
            data = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(31)


def member(data: bytes) -> bytes:
    deflate = zlib.compressobj(6, wbits=31)
    return deflate.compress(data) + deflate.flush()


def with_revisits(pages: DataFrame, least: int = 1000) -> DataFrame:
    """Pages with ``digest`` and ``refers_to``: the largest ``page_id`` with an equal payload of ``least`` bytes or more."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    first = (rows.where(F.octet_length("html") >= least).groupBy("digest").agg(F.max("page_id").alias("_first"), F.count("*").alias("_n"))
             .where("_n > 1").drop("_n"))
    return (rows.join(first, "digest", "left")
            .select("page_id", "url", "html", "digest", F.when(F.col("page_id") != F.col("_first"), F.col("_first")).alias("refers_to")))


def write_monolithic(pages: DataFrame, folder: str) -> DataFrame:
    """Write each partition's records as one gzip stream; returns the ``file`` addresses.

    Files of failed or repeated tasks stay unlisted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, deflate = None, zlib.compressobj(6, wbits=31)
        for batch in batches:
            for row in (r for at in range(0, batch.num_rows, 100) for r in batch.slice(at, 100).to_pylist()):
                if out is None:
                    address = f"{folder}/{uuid4().hex}.warc.gz"
                    system, path = opened(address)
                    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
                    out = system.open_output_stream(path, compression=None)
                out.write(deflate.compress(record(row)))
        if out is not None:
            out.write(deflate.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [address]})

    return stored(pages.mapInArrow(run, "file string"), "archives")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite gzip archives (``file``) with one member for each record; returns the index ``file, offset, size, record_id``.

    Each archive is read once, as a stream, by one task; next to each new
    archive lies its index as lines of offset, size and record id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                system, path = opened(source)
                address = f"{folder}/{uuid4().hex}.warc.gz"
                target, new = opened(address)
                target.create_dir(new.rsplit("/", 1)[0], recursive=True)
                rows, offset = [], 0
                with (system.open_input_stream(path, compression=None) as stream, target.open_output_stream(new, compression=None) as out,
                      target.open_output_stream(new + ".idx", compression=None) as index):
                    for whole in records(inflated(stream)):
                        data = member(whole)
                        out.write(data)
                        rows.append((address, offset, len(data), headers(whole[:whole.index(b"\r\n\r\n")])["warc-record-id"]))
                        index.write("{}\t{}\t{}\n".format(*rows[-1][1:]).encode())
                        offset += len(data)
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["file", "offset", "size", "record_id"])
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["file", "offset", "size", "record_id"])

    files = archives.repartition(max(1, archives.count()))
    return stored(files.mapInArrow(run, INDEX), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """Read each indexed record by its offset: its page, type, digest, payload size and payload (null for revisits)."""
    names = ["page_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def parsed(data: bytes) -> tuple:
        whole = zlib.decompress(data, 31)
        end = whole.index(b"\r\n\r\n")
        head, body = headers(whole[:end]), whole[end + 4:-4]
        http_end = body.index(b"\r\n\r\n")
        revisit = head["warc-type"] == "revisit"
        return (int(head["page-id"]) if head["page-id"] else None, head["warc-type"], int(head["refers-to-page-id"]) if revisit else None,
                head["warc-payload-digest"].removeprefix("sha1:"), int(headers(body[:http_end])["content-length"]), None if revisit else body[http_end + 4:])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        address, stream = None, None
        for batch in batches:
            rows, held = [], 0
            for row in batch.to_pylist():
                if row["file"] != address:
                    if stream:
                        stream.close()
                    address = row["file"]
                    system, path = opened(address)
                    stream = system.open_input_file(path)
                stream.seek(row["offset"])
                rows.append(parsed(stream.read(row["size"])))
                held += len(rows[-1][-1] or b"")
                if held > 16 * LIMIT:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return index.mapInArrow(run, "page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``page_id, url, html``, normalise the archives and read every record back.

    Null html is an empty payload, a null url an empty one.  Repeated rows get a
    record each.  A response's size and digest come from the payload read back.
    """
    folder = new_output_path(pages.sparkSession, "warc")
    index = normalise(write_monolithic(with_revisits(pages), f"{folder}/monolithic"), f"{folder}/records")
    full = F.col("payload")
    return read_records(index).select(
        "page_id", F.coalesce(F.octet_length(full).cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1(full), "payload_digest").alias("payload_digest"), "record_type", "refers_to")
