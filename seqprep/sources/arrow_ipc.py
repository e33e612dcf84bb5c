"""A Spark data source for corpora delivered as Arrow IPC files without a key.

Accepts both framings, the stream format (schema, then record-batch
messages) and the file format (the same messages between marks, and a footer).
Planning reads the headers of messages and seeks past their bodies, so it moves
little data however large or remote the files are.  Consecutive batches are grouped into partitions of
about ``rows_per_partition`` rows, so one large file is read by several
tasks.  ``sample_id`` is the 0-based row ordinal over files sorted by name,
then stored order.  Integer ids of any width become ``int``; null arrays and
null elements are kept.

Where a saved dataset folder has a ``state.json`` that lists its data files,
those are read, in that order.  JSON files are never data.  A
damaged or cut-off file is an error that names the file; a stream must end
with its end mark, as one without it may have lost rows.
"""

from __future__ import annotations

import json
import struct
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "sample_id long, input_ids array<int>, length int"
FILE_MAGIC = b"ARROW1"
MESSAGE_MARK = b"\xff\xff\xff\xff"
# Numbers of fields in the format's Message and RecordBatch tables, and of the header type
HEADER_TYPE, HEADER, BODY_LENGTH, BATCH_ROWS, RECORD_BATCH = 1, 2, 3, 0, 3
END_MARKS = (b"\xff\xff\xff\xff\0\0\0\0", b"\0\0\0\0")


class ArrowCorpusError(ValueError):
    """A corpus file that is damaged or cut off."""


@dataclass
class BatchRange(InputPartition):
    path: str
    framing: str  # "file" or "stream"
    batches: list  # where their messages start
    first_row: int


def _filesystem(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _list_files(root: str) -> list[str]:
    from pyarrow import fs

    filesystem, base = _filesystem(root)
    info = filesystem.get_file_info(fs.FileSelector(base, recursive=True))
    names = sorted(i.path for i in info if i.type == fs.FileType.File and not i.base_name.startswith((".", "_")) and i.extension != "json")
    for state in (i.path for i in info if i.path == f"{base.rstrip('/')}/state.json"):
        with filesystem.open_input_stream(state) as f:
            listed = json.loads(f.read()).get("_data_files")
        names = [f"{base.rstrip('/')}/{d['filename']}" for d in listed] if listed else names
    scheme, found, rest = root.partition("://")
    if not found:
        return names
    # object stores list "bucket/key"; others list paths on the host that the URI names
    host = "" if names and names[0].startswith(rest.split("/")[0] + "/") else rest.split("/")[0]
    return [f"{scheme}://{host}{n}" for n in names]


def _open(path: str):
    if "://" in path:
        filesystem, p = _filesystem(path)
        return filesystem.open_input_file(p)
    return pa.memory_map(path, "r")


def _framing(f) -> str:
    head = f.read(6)
    f.seek(0)
    return "file" if head == FILE_MAGIC else "stream"


def _batch_layout(path: str) -> tuple[str, list[tuple[int, int]]]:
    """``(framing, [(message offset, n_rows), ...])`` from metadata only; raises ArrowCorpusError on damage."""
    try:
        return _read_layout(path)
    except (EOFError, OSError, pa.ArrowInvalid) as e:
        raise ArrowCorpusError(f"{path}: {e}") from e


def _field(table: bytes, at: int, number: int, kind: str, default: int = 0) -> int:
    """A field of the FlatBuffers table at ``at``; for an offset, where it points."""
    index = at - struct.unpack_from("<i", table, at)[0]
    entry = 4 + 2 * number
    start = struct.unpack_from("<H", table, index + entry)[0] if entry < struct.unpack_from("<H", table, index)[0] else 0
    if not start:
        return default
    value = struct.unpack_from(kind, table, at + start)[0]
    return at + start + value if kind == "<I" else value


def _read_layout(path: str) -> tuple[str, list[tuple[int, int]]]:
    with _open(path) as f:
        framing = _framing(f)
        f.seek(0, 2)
        size, offset, out = f.tell(), 0, []
        if framing == "file":
            f.seek(size - len(FILE_MAGIC))
            if f.read(len(FILE_MAGIC)) != FILE_MAGIC:
                raise EOFError("the file's end is missing")
            offset = 8
        while True:
            f.seek(offset)
            mark = f.read(8)
            if mark in END_MARKS:
                return framing, out
            if len(mark) < 8:
                raise EOFError("the end mark is missing")
            # files of before 2019 have no mark of four bytes before the header's length
            start = 8 if mark[:4] == MESSAGE_MARK else 4
            length = struct.unpack("<i", mark[start - 4:start])[0]
            f.seek(offset + start)
            header = f.read(length)
            if length <= 0 or len(header) < length:
                raise EOFError("a message is cut off")
            message = struct.unpack_from("<I", header)[0]
            end = offset + start + length + _field(header, message, BODY_LENGTH, "<q")
            if end > size:
                raise EOFError("a record batch is cut off")
            if _field(header, message, HEADER_TYPE, "<B") == RECORD_BATCH:
                out.append((offset, _field(header, _field(header, message, HEADER, "<I"), BATCH_ROWS, "<q")))
            offset = end


def _normalise(batch: pa.RecordBatch, first_row: int) -> pa.RecordBatch:
    ids = batch.column(batch.schema.get_field_index("input_ids"))
    ids = pc.cast(ids, pa.list_(pa.int32()))
    length = batch.column(batch.schema.get_field_index("length"))
    length = pc.cast(length, pa.int32())
    sid = pa.array(range(first_row, first_row + batch.num_rows), type=pa.int64())
    return pa.RecordBatch.from_arrays([sid, ids, length], names=["sample_id", "input_ids", "length"])


class ArrowCorpusReader(DataSourceReader):
    def __init__(self, options: dict):
        path = options["path"]
        # Spark also writes local paths as file:/folder, which Arrow does not take
        self.path = path if "://" in path else path.removeprefix("file:")
        self.rows_per_partition = int(options.get("rowsPerPartition", 100_000))

    def partitions(self) -> list[BatchRange]:
        parts: list[BatchRange] = []
        row = 0
        for path in _list_files(self.path):
            framing, layout = _batch_layout(path)
            group, start, n = [], row, 0
            for loc, rows in layout:
                if group and n + rows > self.rows_per_partition:
                    parts.append(BatchRange(path, framing, group, start))
                    group, start, n = [], start + n, 0
                group.append(loc)
                n += rows
            if group:
                parts.append(BatchRange(path, framing, group, start))
            row = start + n
        return parts or [BatchRange("", "none", [], 0)]

    def read(self, partition: BatchRange):
        if partition.framing == "none":
            return
        row = partition.first_row
        with _open(partition.path) as f:
            schema = (pa.ipc.open_file if partition.framing == "file" else pa.ipc.open_stream)(f).schema
            for offset in partition.batches:
                f.seek(offset)
                b = pa.ipc.read_record_batch(pa.ipc.read_message(f), schema)
                yield _normalise(b, row)
                row += b.num_rows


class ArrowCorpusSource(DataSource):
    """``spark.read.format("arrow_corpus").load(path)``: Arrow IPC files as samples."""

    @classmethod
    def name(cls) -> str:
        return "arrow_corpus"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ArrowCorpusReader:
        return ArrowCorpusReader(self.options)


def scan_arrow_corpus(spark: SparkSession, path: str, rows_per_partition: int = 100_000) -> DataFrame:
    """Read a folder of Arrow IPC files (either framing) as ``(sample_id, input_ids, length)``."""
    from seqprep.session import ship_package

    ship_package()
    spark.dataSource.register(ArrowCorpusSource)
    return spark.read.format("arrow_corpus").option("rowsPerPartition", rows_per_partition).load(path)
