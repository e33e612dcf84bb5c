"""Stored tables that deliveries update by key, rewriting only the parts they change.

Layout under the table's folder::

    data/version=<n>/part=<p>/     the rows of part p as of update n
    changes/version=<n>/           what update n added, replaced or removed
    parts/version=<n>/             for each part, the update that wrote it last

A part is a function of the key, so a delivery touches only the parts its keys
fall into; the others keep their files.  The list of parts is one small file,
written last.  Until it is there readers see the table as it was, so an update
that stops halfway does no harm and can be run again.  One update runs at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqprep.operators.cells import upsert_latest
from seqprep.sources.shards import _exists

BUCKETS = 64


def hash_part(key: list[str], buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("string")


class KeyedTable:
    """A table keyed by ``key`` in which the row with the greatest ``order`` wins."""

    def __init__(self, spark: SparkSession, path: str, key: list[str], order: str, part: Column | None = None):
        self.spark, self.path, self.key, self.order = spark, path, key, order
        self.part = hash_part(key) if part is None else part

    def parts(self) -> dict[str, int]:
        """The update that wrote each part; one entry per part."""
        if not _exists(self.spark, f"{self.path}/parts"):
            return {}
        lists = self.spark.read.schema("part string, written int, version int").parquet(f"{self.path}/parts")
        newest = lists.agg(F.max("version")).first()[0]
        return {r.part: r.written for r in lists.where(F.col("version") == newest).collect() if r.part is not None}

    def read(self, only: list[str] | None = None) -> DataFrame:
        """The current rows, of all parts or only some."""
        written = {p: n for p, n in self.parts().items() if only is None or p in only}
        if not written:
            raise ValueError(f"no rows stored in {self.path}")
        return self._read(written)

    def _read(self, written: dict[str, int]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/data/version={n}/part={p}" for p, n in sorted(written.items())])

    def _write(self, rows: DataFrame, version: int) -> dict[str, int]:
        """Write whole parts, one file each, and return those that have rows."""
        data = f"{self.path}/data/version={version}"
        rows.repartition("part").write.option("compression", "zstd").partitionBy("part").parquet(data)
        found = self.spark.read.schema("part string").parquet(data).distinct().collect()
        return {r.part: version for r in found}

    def _publish(self, written: dict[str, int], version: int) -> None:
        lists = self.spark.createDataFrame(sorted(written.items()) or [(None, version)], "part string, written int")
        lists.coalesce(1).write.parquet(f"{self.path}/parts/version={version}")

    def upsert(self, rows: DataFrame, keep: Column | None = None, content: list[str] | None = None) -> DataFrame:
        """Merge a delivery and return its changes: the new rows with ``status`` and ``part``.

        ``status`` is ``added``, ``replaced`` or ``removed``.  Rows that aren't
        newer than the stored one change nothing, so the same delivery can come
        twice.  Where ``keep`` is false the key's stored row is removed.  With
        ``content``, a newer row that is equal in these columns changes nothing
        either.  Both forget the newer ``order``, so with them deliveries must
        come in order.
        """
        written = self.parts()
        version = max(written.values(), default=-1) + 1
        while _exists(self.spark, f"{self.path}/data/version={version}") or _exists(self.spark, f"{self.path}/changes/version={version}"):
            version += 1  # what a stopped update left is never read
        kept = F.lit(True) if keep is None else F.coalesce(keep, F.lit(False))
        latest = upsert_latest(rows, rows, self.key, self.order).withColumns({"part": self.part, "_kept": kept})
        if not written:
            self._publish(self._write(latest.where("_kept").drop("_kept"), version), version)
            return self.read().withColumns({"part": self.part, "status": F.lit("added")}) if self.parts() else latest.limit(0).withColumn("status", F.lit("added"))

        changes = f"{self.path}/changes/version={version}"
        touched = [r.part for r in latest.select("part").distinct().collect() if r.part in written]
        if not touched:
            latest.where("_kept").drop("_kept").withColumn("status", F.lit("added")).write.parquet(changes)
        else:
            known = self._read({p: written[p] for p in touched}).select(
                *self.key, F.col(self.order).alias("_order"), F.struct(*(content or self.key)).alias("_old"))
            differs = ~F.struct(*content).eqNullSafe(F.col("_old")) if content else F.lit(True)
            newer = F.col(self.order) > F.col("_order")
            status = F.when(F.col("_order").isNull(), F.when(F.col("_kept"), "added")).when(newer & ~F.col("_kept"), "removed").when(newer & differs, "replaced")
            found = latest.join(known, self.key, "left").withColumn("status", status).where("status is not null")
            found.drop("_order", "_old", "_kept").write.parquet(changes)
        changed = self.spark.read.parquet(changes)
        again = [r.part for r in changed.select("part").distinct().collect()]
        if not again:
            return changed
        new = changed.where("status <> 'removed'").drop("status")
        old = {p: written[p] for p in again if p in written}
        if old:
            rest = self._read(old).join(changed.select(*self.key), self.key, "left_anti").withColumn("part", self.part)
            new = new.unionByName(rest)
        self._publish({p: n for p, n in written.items() if p not in again} | self._write(new, version), version)
        return changed
