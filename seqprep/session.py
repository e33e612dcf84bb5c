"""Session helpers: where jobs put the files they write, and code shipping."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage that every executor sees.
    Only a local session without the setting gets a fresh folder of its own,
    which is then recorded as the session's checkpoint directory.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    sc_dir = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    base = sc_dir or conf_dir
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job outputs"
        )
    base = tempfile.mkdtemp(prefix="seqprep-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    path = f"{shared_dir(spark)}/seqprep-out/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def ship_package() -> None:
    """Pickle this package's functions by value, so Python workers need no install."""
    import seqprep
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(seqprep)
    except ValueError:
        pass
