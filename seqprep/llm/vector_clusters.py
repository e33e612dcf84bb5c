"""K-means clusters of embedding vectors in exact integer arithmetic.

Vectors become whole numbers, so sums don't depend on the order of rows, and
reruns on any cluster give the same clusters.  The centroids of a round stand in
the query as literal arrays: Spark's own array functions find each vector's
nearest one, and column sums move them.  Only sums reach the driver, one row
per cluster.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqprep.session import job_dir

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
SCALE = 256
SEED = 2


def integer_vectors(rows: DataFrame, column: str, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, each component times ``scale`` and rounded down; other vectors are left out.

    A vector stays if it has exactly ``dimensions`` components and all are finite.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = rows.where((F.size(column) == dimensions) & finite)
    return kept.select("vec_id", F.transform(column, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def nearest(vector: str, centroids: list[list[int]]) -> Column:
    """``struct(distance, cluster)`` of the nearest centroid by squared distance; ties go to the lower number."""
    def distance(centroid: Column) -> Column:
        squares = F.zip_with(vector, centroid, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x)

    literal = F.lit(centroids).cast("array<array<long>>")
    return F.array_min(F.transform(literal, lambda c, i: F.struct(distance(c).alias("distance"), i.alias("cluster"))))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [list(r.vector) for r in vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()]


def moved_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid as the mean of its nearest vectors, rounded down; one without vectors stays."""
    n = len(centroids[0])
    near = vectors.select(nearest("vector", centroids).alias("near"), "vector")
    sums = near.groupBy("near.cluster").agg(F.count("*").alias("n"), *[F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(n)])
    moved = {r.cluster: [r[f"s{i}"] // r.n for i in range(n)] for r in sums.collect()}
    return [moved.get(i, c) for i, c in enumerate(centroids)]


def cluster_vectors(rows: DataFrame, column: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = SEED) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every usable vector, and the centroids.

    ``rows`` needs ``vec_id`` and the vector column.  Null vectors, other
    lengths, and vectors with null or non-finite components are left out.
    Repeated rows count each; rows without an id are clustered, but start no
    cluster before rows with one.  Fewer vectors than clusters give fewer
    clusters, and none give no rows.  Squared distances must fit 64 bits, or
    Spark reports an overflow.
    """
    spark = rows.sparkSession
    folder = job_dir(spark, "vector-clusters")
    integer_vectors(rows, column, dimensions, scale).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    centroids = first_centroids(vectors, clusters, seed)
    if not centroids:
        return vectors.selectExpr("vec_id", "0 cluster", "0L distance"), []
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    near = vectors.select("vec_id", nearest("vector", centroids).alias("near"))
    near.select("vec_id", "near.cluster", "near.distance").write.parquet(f"{folder}/clusters")
    return spark.read.parquet(f"{folder}/clusters"), centroids


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster and distance of every embedding, with the spread of its cluster and of all, and its centroid's digest."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids)]
    spread = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    table = [(i, spread.get(i, 0), sum(spread.values()), digest) for i, digest in digests]
    # one row per cluster
    table = F.broadcast(spark.createDataFrame(table, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"))
    return found.join(table, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
