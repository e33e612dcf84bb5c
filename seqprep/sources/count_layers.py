"""Token pair counts kept in layers, so that a delivery adds its changes and rewrites little.

A layer is a folder ``<start>-<end>-<id>`` with the signed counts that the cells
delivered in that span brought, in microseconds since 1970.  The first one
starts at 0 and has no lower bound.  A layer counts once it is complete, and
where layers overlap only the widest one does.  So an update or merge that stops
halfway changes nothing and can be run again.  One update runs at a time.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqprep.operators.count_model import count_changes
from seqprep.sources.shards import _exists


class Layer(NamedTuple):
    start: int
    end: int
    size: int
    path: str


class CountLayers:
    """Counts of adjacent ids over each cell's latest version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def layers(self) -> list[Layer]:
        """The layers that count, in order of time; their number grows with the logarithm of the table."""
        if not _exists(self.spark, self.path):
            return []
        root = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        files = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = []
        for status in files.listStatus(root):
            path = f"{self.path}/{status.getPath().getName()}"
            if _exists(self.spark, f"{path}/_SUCCESS"):
                start, end, _ = status.getPath().getName().split("-", 2)
                found.append(Layer(int(start), int(end), files.getContentSummary(status.getPath()).getLength(), path))
        current: list[Layer] = []
        for layer in sorted(found, key=lambda x: (x.start, -x.end)):
            if not current or layer.start >= current[-1].end:
                current.append(layer)
        return current

    def update(self, versions: DataFrame, until: int) -> None:
        """Take in all versions delivered before ``until`` that are not counted yet.

        ``versions`` holds every version of every cell, as :func:`count_changes`
        takes them.  Those that later ones replace are read from it again, so no
        copy of the cells is kept.  A version that arrives with a time already
        counted is not seen.
        """
        layers = self.layers()
        start = layers[-1].end if layers else 0
        if until > start:
            self._write(count_changes(versions, start if layers else None, until), start, until)
            self._merge()

    def _write(self, counts: DataFrame, start: int, end: int) -> None:
        counts.where("count <> 0").write.option("compression", "zstd").parquet(f"{self.path}/{start}-{end}-{uuid.uuid4().hex[:12]}")

    def _merge(self) -> None:
        """Merge the newest layers while the next older one is no larger than they are together.

        Each layer is then larger than all newer ones, and a count is rewritten
        only when it moves to a layer of about twice the size.
        """
        layers = self.layers()
        newest = [layers.pop()]
        while layers and layers[-1].size <= sum(x.size for x in newest):
            newest.append(layers.pop())
        if len(newest) > 1:
            self._write(self._sum(newest), newest[-1].start, newest[0].end)

    def _sum(self, layers: list[Layer]) -> DataFrame:
        rows = self.spark.read.schema("context int, token_id int, count long").parquet(*[x.path for x in layers])
        return rows.groupBy("context", "token_id").agg(F.sum("count").alias("count"))

    def read(self) -> DataFrame:
        """``(context, token_id, count)`` of all pairs that occur."""
        return self._sum(self.layers()).where("count <> 0")
