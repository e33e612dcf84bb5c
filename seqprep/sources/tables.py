"""Reading the input tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from seqprep.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table as Parquet under its declared schema.

    The schema is declared, not inferred, so planning reads no data and a
    file with other columns or types fails at once.  Spark reads file
    columns as nullable; the jobs check the values they rely on.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))
