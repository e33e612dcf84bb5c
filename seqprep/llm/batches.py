"""Row-by-row text jobs on Arrow batches, and files that tasks write to the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20


def free_name(taken: list[str], name: str) -> str:
    """``name``, with as many underscores as it takes to clash with no column (names ignore case)."""
    lower = {c.lower() for c in taken}
    while name.lower() in lower:
        name += "_"
    return name


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` bytes of text each; one long text stays whole."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start, total = 0, 0
    for i, n in enumerate(sizes):
        if i > start and total + n > limit:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    if start < len(sizes):
        yield batch.slice(start)


def annotate(docs: DataFrame, column: str, work: Callable[[], Callable[[pa.Array], pa.Array]],
             result: T.DataType, name: str, keep: list[str] | None = None) -> DataFrame:
    """Add the column ``name`` of type ``result``, computed from the text column alone.

    ``work`` runs once in each task and returns the function that turns a text
    array into a result array of the same length.  ``keep`` names the input
    columns to return (all by default).  No shuffle; memory is bounded by one
    slice of text.
    """
    keep = docs.columns if keep is None else keep
    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField(name, result)])
    docs = docs.select(*[f"`{c}`" for c in dict.fromkeys([*keep, column])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f = work()
        for batch in batches:
            for part in slices(batch, column):
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), f(part.column(column))], [*keep, name])

    return docs.mapInArrow(run, schema)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal out a short list of heavy work items; the stated number of partitions keeps Spark from merging them."""
    spark = rows.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(n, *keys)


def open_path(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and inner path of a URI or local path, as Spark names shared folders."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)
