"""Web archives (WARC) compressed with Zstandard: writing and reading.

An archive starts with a skippable frame that holds a compression dictionary,
and then has one Zstandard frame for each record.  Records can be decoded one
after another in the memory of one record.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard as zstd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqprep.llm.batches import open_path, slices, spread
from seqprep.session import job_dir

DICTIONARY_MAGIC = b"\x5D\x2A\x4D\x18"
FRAME_MAGIC = b"\x28\xB5\x2F\xFD"
DICTIONARY_BYTES = 1 << 15
SAMPLE_BYTES = 1 << 20
READ_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Stated on each record when the pages come without a time of capture.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


class ArchiveError(ValueError):
    """The archive breaks the format: a bad header, length, digest or a cut-off end."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One record.  A revisit keeps the HTTP header, with the full payload's length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {UNKNOWN_DATE}"]
    if url:
        lines.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archive(out, records: Iterator[bytes]) -> int:
    """Write records to a binary file object; return their number.

    The dictionary is trained on the first records, up to ``SAMPLE_BYTES``; an
    archive with too few records to train one has none.
    """
    sample, size, n = [], 0, 0
    for r in records:
        sample.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    try:
        dictionary = zstd.train_dictionary(DICTIONARY_BYTES, [r[:1 << 16] for r in sample])
        raw = dictionary.as_bytes()
        out.write(DICTIONARY_MAGIC + struct.pack("<I", len(raw)) + raw)
        compressor = zstd.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    except zstd.ZstdError:
        compressor = zstd.ZstdCompressor(write_checksum=True)
    for part in (sample, records):
        for r in part:
            out.write(compressor.compress(r))
            n += 1
    return n


def frames(source) -> Iterator[bytes]:
    """The content of each frame of an archive, decoded with the dictionary from its first frame."""
    held = source.read(8)
    if not held:
        return
    dictionary = None
    if held[:4] == DICTIONARY_MAGIC:
        size = struct.unpack("<I", held[4:].ljust(4, b"\0"))[0]
        raw = source.read(size)
        if len(held) < 8 or len(raw) < size:
            raise ArchiveError("the archive ends inside its dictionary")
        if raw[:4] == FRAME_MAGIC:
            raw = zstd.ZstdDecompressor().decompressobj().decompress(raw)
        dictionary, held = zstd.ZstdCompressionDict(raw), b""
    decompressor = zstd.ZstdDecompressor(dict_data=dictionary) if dictionary else zstd.ZstdDecompressor()
    while True:
        held = held or source.read(READ_BYTES)
        if not held:
            return
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not held and not (held := source.read(READ_BYTES)):
                raise ArchiveError("the archive ends inside a record")
            try:
                parts.append(frame.decompress(held))
            except zstd.ZstdError as e:
                raise ArchiveError(f"damaged frame: {e}") from e
            held = b""
        held = frame.unused_data
        yield b"".join(parts)


def _headers(block: bytes) -> dict[str, str]:
    out = {}
    for line in block.decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon:
            raise ArchiveError(f"a header line without a colon: {line[:80]!r}")
        out[name.strip().lower()] = value.strip()
    return out


def parse_record(record: bytes) -> dict:
    """Fields of one record, after checking its headers, lengths and digest."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not gap or not version.startswith(b"WARC/1."):
        raise ArchiveError(f"not a record: {record[:40]!r}")
    h = _headers(lines)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(h)
    if missing:
        raise ArchiveError(f"missing headers: {', '.join(sorted(missing))}")
    if not h["content-length"].isdigit() or len(rest) != int(h["content-length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ArchiveError(f"{h['warc-record-id']}: {len(rest)} bytes don't fit the length {h['content-length']}")
    block = memoryview(rest)[:-4]
    payload, size = block, len(block)
    if h.get("content-type", "").startswith("application/http"):
        http, _, _ = rest.partition(b"\r\n\r\n")
        payload = block[len(http) + 4:]
        stated = _headers(http.partition(b"\r\n")[2]).get("content-length") if b"\r\n" in http else None
        size = len(payload) if stated is None else int(stated) if stated.isdigit() else -1
        if h["warc-type"] != "revisit" and size != len(payload):
            raise ArchiveError(f"{h['warc-record-id']}: {len(payload)} bytes of payload, {stated} stated")
    digest = h.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if h["warc-type"] != "revisit" and digest and digest != payload_digest(payload):
        raise ArchiveError(f"{h['warc-record-id']}: the payload doesn't have the stated digest")
    return {"record_id": h["warc-record-id"].strip("<>"), "record_type": h["warc-type"], "url": h.get("warc-target-uri"),
            "payload_bytes": size, "payload_digest": digest, "refers_to": h["warc-refers-to"].strip("<>") if "warc-refers-to" in h else None,
            "payload": bytes(payload)}


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages with ``payload``, its hex SHA-1 and ``refers_to``, the smallest page_id that has the same payload.

    ``refers_to`` is null on that page itself, on payloads under ``min_bytes``
    and on pages without an id.  Groups are found on digests alone; each page
    then takes its decision by its own key, so a payload that very many pages
    share burdens no single task.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    pages = pages.withColumn("sha1", F.sha1(F.col("payload").cast("binary")))
    keys = pages.where(F.octet_length("payload") >= min_bytes).select("page_id", "sha1")
    first = keys.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last")
    later = keys.join(first.drop("last"), "sha1").where("refers_to < page_id").distinct()
    return pages.join(later, ["page_id", "sha1"], "left")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write one record per page; return the list of archives (path, n_records, bytes).

    ``pages`` needs ``page_id``, ``url`` and ``html``; a null html is an empty
    payload.  Each task writes one archive under a name of its own; only those
    of tasks that succeeded are listed.
    """
    def run(batches):
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.warc.zst"
        fs, inner = open_path(path)
        fs.create_dir(os.path.dirname(inner), recursive=True)

        def records():
            for batch in batches:
                for part in slices(batch, "payload"):
                    for p in part.to_pylist():
                        refers = None if p["refers_to"] is None else f"urn:page:{p['refers_to']}"
                        digest = base64.b32encode(bytes.fromhex(p["sha1"])).decode()
                        yield record_bytes(f"urn:page:{'' if p['page_id'] is None else p['page_id']}", p["url"], p["payload"].encode(), digest, refers)

        with fs.open_output_stream(inner) as out:
            n = write_archive(out, records())
            size = out.tell()
        if n:
            yield pa.RecordBatch.from_pylist([{"path": path, "n_records": n, "bytes": size}])
        else:
            fs.delete_file(inner)

    mark_revisits(pages, min_bytes).mapInArrow(run, "path string, n_records long, bytes long").write.parquet(f"{folder}/list")
    return pages.sparkSession.read.parquet(f"{folder}/list")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives in the column ``path``; raises ArchiveError on any damage."""
    names = ["record_id", "record_type", "url", "payload_bytes", "payload_digest", "refers_to", "payload"][:6 + with_payload]
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])

    def run(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                fs, inner = open_path(path)
                rows, size = [], 0
                with fs.open_input_stream(inner) as source:
                    for frame in frames(source):
                        rows.append(parse_record(frame))
                        size += len(rows[-1]["payload"] if with_payload else rows[-1].pop("payload")[:0]) + 200
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    spark_schema = ", ".join(f"{n} {({'payload_bytes': 'long', 'payload': 'binary'}).get(n, 'string')}" for n in names)
    return spread(archives.select("path"), "path").mapInArrow(run, spark_schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every raw page, storing equal payloads once, and list the records read back from the archives."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    records = read_archives(write_archives(pages, job_dir(spark, "web-archives")), with_payload=False)
    number = lambda c: F.expr(f"try_cast(substring_index({c}, ':', -1) as long)")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          number("refers_to").alias("refers_to"), "url")
