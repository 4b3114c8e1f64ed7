"""Write web pages to WARC files that share a Zstandard dictionary per file, and read them back.

Each file begins with a skippable frame that holds a dictionary built from the file's own
records. Every record is a frame of its own after it, so that a reader can start at any
record. Pages with equal payloads are stored once: the others are revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKIPPABLE = 0x184D2A5D
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLAIN = "".join(map(chr, range(0x21, 0x7F))).replace("%", "")


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One response record, or a revisit that has only the headers of the response it stands for."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=PLAIN),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Profile": REVISIT if revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def record_dictionary(records: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    """A dictionary from evenly spaced parts of the records; of the plain records if they are too few to train on."""
    budget = 64 * size
    part = max(256, budget // len(records))
    samples = [r[:part] for r in records[:: max(1, len(records) * part // budget)]]
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[:size], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def archive_bytes(records: list[bytes], dictionary_size: int) -> bytes:
    """The whole archive: the dictionary in a skippable frame, then a frame for each record."""
    shared = record_dictionary(records, dictionary_size)
    packer = zstandard.ZstdCompressor(level=3, dict_data=shared)
    raw = shared.as_bytes()
    return struct.pack("<II", SKIPPABLE, len(raw)) + raw + b"".join(map(packer.compress, records))


def read_records(source: io.RawIOBase | pa.NativeFile) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """Headers, payload length and payload (empty for revisits) of each record, one record in memory at a time."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != SKIPPABLE:
        raise ValueError("the archive does not begin with a dictionary")
    opener = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read(size)))
    with io.BufferedReader(opener.stream_reader(source, read_across_frames=True), 1 << 20) as stream:
        while stream.readline():
            head = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(stream.readline, b"\r\n"))
            body = stream.read(int(head["Content-Length"]))
            http, _, payload = body.partition(b"\r\n\r\n")
            stream.read(4)
            yield head, int(http.rpartition(b"Content-Length: ")[2]), payload


def write_archives(pages: DataFrame, folder: str, archive_size: int = 32 << 20, dictionary_size: int = 1 << 16, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) and return the list of archives: path, records.

    Of rows with equal payloads, that with the largest page_id is the response (of exact repeats,
    one), and the others revisit it. A null html is an empty payload. An archive is closed once it
    holds ``archive_size`` bytes of records. ``folder`` is on storage that all executors share; the
    list, in its ``list`` folder, names only archives of tasks that succeeded.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        records: list[bytes] = []
        held = 0

        def close() -> pa.RecordBatch:
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                out.write(archive_bytes(records, dictionary_size))
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([len(records)], pa.int64())], ["path", "records"])

        for batch in batches:
            for page_id, url, html, refers_to, revisit in zip(*batch.columns, strict=True):
                records.append(warc_record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), revisit.as_py(), date))
                held += len(records[-1])
                if held >= archive_size:
                    yield close()
                    records, held = [], 0
        if records:
            yield close()

    slim = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    keyed = slim.withColumn("_payload", F.sha1(F.coalesce("html", F.lit("")).cast("binary"))).withColumn("_id", F.coalesce("page_id", F.lit(-(1 << 63))))
    by_id = keyed.groupBy("_payload", "_id").agg(F.count(F.lit(1)).alias("_rows"))
    latest = by_id.groupBy("_payload").agg(F.max("_id").alias("_latest"), F.sum("_rows").alias("_all")).where("_all > 1")
    repeated = by_id.join(latest, "_payload").select("_payload", "_id", "_latest")
    # Rows are dealt by payload and id, so that a payload of very many pages does not meet in one task.
    order = Window.partitionBy("_payload", "_id").orderBy("url")
    dealt = keyed.withColumn("_copy", F.row_number().over(order)).join(repeated, ["_payload", "_id"], "left")
    revisit = F.coalesce((F.col("_latest") != F.col("_id")) | (F.col("_copy") > 1), F.lit(False))
    refers_to = F.when(revisit & (F.col("_latest") > -(1 << 63)), F.col("_latest"))
    dealt = dealt.select("page_id", "url", "html", refers_to.alias("refers_to"), revisit.alias("revisit"))
    dealt.mapInArrow(write, "path string, records long").write.parquet(f"{folder}/list")
    return pages.sparkSession.read.parquet(f"{folder}/list")


def read_archives(archives: DataFrame, with_html: bool = True) -> DataFrame:
    """Every record of the listed archives, with the length and digest of its full payload.

    Columns: page_id, url, payload_bytes, payload_digest, record_type, refers_to, and html (null
    for revisits). A payload that does not match its digest is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (x.as_py() for batch in batches for x in batch.column(0)):
            store, place = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with store.open_input_stream(place, compression=None) as source:
                for head, size, payload in read_records(source):
                    digest, response = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"] == "response"
                    if response and (len(payload) != size or sha1_base32(payload) != digest):
                        raise ValueError(f"damaged record {head['WARC-Record-ID']} in {path}")
                    page_id, url, refers_to = (head.get(k) for k in ("Page-ID", "WARC-Target-URI", "Refers-To-Page-ID"))
                    row = (page_id and int(page_id), url if url is None else unquote(url), size, digest, head["WARC-Type"], refers_to and int(refers_to))
                    rows.append((*row, payload.decode() if response else None) if with_html else row)
                    held += len(payload)
                    if held > 16 << 20 or len(rows) >= 10_000:
                        yield from pa.Table.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema).to_batches()
                        rows, held = [], 0
            yield from pa.Table.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema).to_batches()

    kinds = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}
    schema = pa.schema(kinds | ({"html": pa.string()} if with_html else {}))
    columns = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return archives.select("path").repartition("path").mapInArrow(read, columns + (", html string" if with_html else ""))
