"""Questions about any span of deliveries, answered from one small summary per delivered file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqprep.session import job_dir
from seqprep.sources.tables import read_table

#: Sizes of the sketches: about 0.8% standard error for distinct counts, and 0.3% of the rank for quantiles.
HLL_LOG_K = 14
KLL_K = 1000
QUANTILES = (0.5, 0.9, 0.99)


def file_summaries(rows: DataFrame) -> DataFrame:
    """One row per source_file: its month, exact row counts, and sketches of cells, token ids and array sizes.

    Copies of a row count once.  Every delivered version counts, also one that a
    later delivery replaces, so summaries never change once they are written.
    """
    narrow = rows.select("source_file", "cell_id", "delivered_at", F.size("input_ids").alias("size"))
    narrow = narrow.withColumn("size", F.when(F.col("size") >= 0, F.col("size"))).dropDuplicates(["source_file", "cell_id", "delivered_at"])
    cells = narrow.groupBy("source_file").agg(
        F.trunc(F.min("delivered_at"), "month").alias("month"), F.count("*").alias("n_rows"), F.count("size").alias("n"),
        F.hll_sketch_agg("cell_id", F.lit(HLL_LOG_K)).alias("cells"), F.kll_sketch_agg_bigint(F.col("size").cast("long"), F.lit(KLL_K)).alias("sizes"))
    ids = rows.select("source_file", F.explode_outer("input_ids").alias("id"))  # a file without ids has an empty sketch
    return cells.join(ids.groupBy("source_file").agg(F.hll_sketch_agg("id", F.lit(HLL_LOG_K)).alias("tokens")), "source_file")


def add_summaries(rows: DataFrame, path: str) -> None:
    """Store the summaries of newly delivered files beside those that are there already."""
    file_summaries(rows).write.mode("append").partitionBy("month").parquet(path)


def _merged(summaries: DataFrame, by: list[str]) -> DataFrame:
    return summaries.groupBy(*by).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n").alias("n"), F.hll_union_agg("cells").alias("cells"),
        F.hll_union_agg("tokens").alias("tokens"), F.kll_merge_agg_bigint("sizes").alias("sizes"))


def span_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Rows, distinct cells and ids, and size quantiles of each span of months, from stored summaries alone."""
    months = _merged(spark.read.parquet(path).withColumn("month", F.col("month").cast("date")), ["month"])
    # one entry per calendar month of the data
    known = [r.month for r in months.select("month").distinct().orderBy("month").collect()]
    ends = F.array(*[F.lit(m) for m in known]).cast("array<date>")
    spans = months.withColumn("first_month", F.explode(F.filter(ends, lambda m: m <= F.col("month"))))
    spans = spans.withColumn("last_month", F.explode(F.filter(ends, lambda m: m >= F.col("month"))))
    merged = _merged(spans, ["first_month", "last_month"])
    quantile = lambda q: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint("sizes", F.lit(q))).cast("int").alias(f"p{round(100 * q)}")
    return merged.select("first_month", "last_month", "n_rows", "n", F.hll_sketch_estimate("cells").alias("est_cells"),
                         F.hll_sketch_estimate("tokens").alias("est_tokens"), *[quantile(q) for q in QUANTILES])


def profile_delivery_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size quantiles and gene coverage of every span of delivery months."""
    path = f"{job_dir(spark, 'delivery_spans')}/summaries"
    add_summaries(read_table(spark, tables_dir, "cell_corpus"), path)
    return span_profiles(spark, path)
