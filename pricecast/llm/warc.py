"""Web archives whose records are compressed one by one with a shared dictionary."""
from __future__ import annotations

import hashlib
import io
import itertools
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from pricecast.llm.staging import open_folder, stage

SKIPPABLE = 0x184D2A5D  # frame type that holds the dictionary of a .warc.zst file
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SAMPLE_BYTES = 8_000_000


def train_dictionary(samples: list[bytes], size: int = 65_536) -> bytes:
    """A Zstandard dictionary for records like ``samples``; their first bytes as they are if too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def archive_frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """File content: a skippable frame with the dictionary, then one frame per record.

    The dictionary comes from the first ``SAMPLE_BYTES`` of records, up to 100,000 bytes of each.
    """
    waiting, size = [], 0
    for record in records:
        waiting.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    raw = train_dictionary([r[:100_000] for r in waiting])
    yield struct.pack("<II", SKIPPABLE, len(raw)) + raw
    writer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(raw))
    for record in waiting:
        yield writer.compress(record)
    for record in records:
        yield writer.compress(record)


def read_archive(file: io.RawIOBase) -> Iterator[bytes]:
    """Records of a file that ``archive_frames`` made, one at a time."""
    kind, size = struct.unpack("<II", file.read(8))
    if kind != SKIPPABLE:
        raise ValueError("the archive does not begin with a dictionary frame")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(size)))
    rest = b""
    while chunk := rest or file.read(1 << 20):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not chunk:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(chunk))
            chunk = b"" if frame.eof else file.read(1 << 20)
        rest = frame.unused_data
        yield b"".join(parts)


def _record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """A WARC/1.1 record: the HTTP response, or for a revisit its headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    uri = " ".join((url or "").split())
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Target-URI: {uri}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        lines[2:2] = [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])


def _page(uri: str | None) -> int | None:
    value = (uri or "None").rpartition(":")[2].rstrip(">")
    return None if value == "None" else int(value)


def parse_record(record: bytes) -> dict:
    """Fields of one record; a response's size and digest are those of the payload it holds."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    revisit = warc["WARC-Type"] == "revisit"
    return {"page_id": _page(warc["WARC-Record-ID"]), "url": warc["WARC-Target-URI"],
            "payload_bytes": int(_headers(http)["Content-Length"]) if revisit else len(payload),
            "payload_digest": warc["WARC-Payload-Digest"].partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest(),
            "record_type": warc["WARC-Type"], "refers_to": _page(warc.get("WARC-Refers-To")), "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives in ``folder``; returns a row per file: ``path``, ``records``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest page_id is stored and the others are revisit records that refer to
    it. A null html is an empty payload and a null url an empty one. Rows that
    repeat the smallest page_id are stored too; a payload of which no page has an
    id is stored each time. A repeated task writes under another name, and only
    files in the returned table count.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload").cast("long")})
    copied = (rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        store.create_dir(root, recursive=True)
        count = 0

        def records() -> Iterator[bytes]:
            nonlocal count
            for batch in batches:
                for row in range(batch.num_rows):
                    page_id, url, body, digest, size, first = (batch.column(c)[row].as_py() for c in ("page_id", "url", "payload", "digest", "size", "first"))
                    count += 1
                    yield _record(page_id, url, body, size, digest, first, first is not None and page_id != first)

        rows = records()
        one = next(rows, None)
        if one is None:
            return
        path = f"{root}/pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}.warc.zst"
        with store.open_output_stream(path) as file:
            for frame in archive_frames(itertools.chain([one], rows)):
                file.write(frame)
        yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([count])})

    return stage(rows.join(copied, "digest", "left").mapInArrow(write, "path string, records bigint"), "archives")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Records of the ``files`` that ``write_archives`` returned: ids, url, sizes, digests, type, reference and stored payload."""
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    schema = pa.schema(list(zip(names, types)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(path) as file:
                    for record in read_archive(file):
                        rows.append(parse_record(record))
                        size += len(record)
                        if size > 16_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    n_files = max(1, files.count())
    return files.repartition(min(n_files, 10_000), "path").mapInArrow(
        read, "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary")
