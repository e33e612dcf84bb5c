"""Integer k-means against plain Python."""

import hashlib
import math
import random

from seqprep.llm import vector_clusters as vc

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, rounds, dimensions):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted((r for r in kept if r[0] is not None), key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else c for i, c in enumerate(centroids)]
    return sorted((-1 if i is None else i, near(v)[1], near(v)[0]) for i, v in kept), centroids


def test_clusters_match_plain_python(spark):
    rng = random.Random(1)
    # multiples of 1/256, so that floats hold them exactly; few values, so that distances tie
    vector = lambda: [rng.randrange(-3, 4) / 256 for _ in range(4)]
    rows = [(i, vector()) for i in range(200)]
    rows += [rows[3], rows[3], (None, vector()), (300, None), (301, []), (302, [0.1] * 3), (303, [0.1] * 5), (304, [0.1, None, 0.1, 0.1]),
             (305, [0.1, float("nan"), 0.0, 0.0]), (306, [float("-inf"), 0.0, 0.0, 0.0]), (307, [1e6, 0.0, -1e6, 0.5])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    found, centroids = vc.cluster_vectors(docs, clusters=12, rounds=3, dimensions=4)
    got = sorted((-1 if r.vec_id is None else r.vec_id, r.cluster, r.distance) for r in found.collect())
    assert (got, centroids) == plain_clusters(rows, 12, 3, 4)


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.5, 0.5], ""), (2, [-0.5, 0.5], "")], SCHEMA)
    found, centroids = vc.cluster_vectors(two, dimensions=2)
    assert len(centroids) == 2 and {r.distance for r in found.collect()} == {0}
    found, centroids = vc.cluster_vectors(two.where("vec_id > 9"), dimensions=2)
    assert found.columns == ["vec_id", "cluster", "distance"] and found.collect() == centroids == []


def test_query_columns(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(64)], "") for i in range(60)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = vc.clustered_embeddings(spark, str(tmp_path)).collect()
    want, centroids = plain_clusters([(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tmp_path}/embeddings.parquet").collect()], 40, 5, 64)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == want
    for r in got:
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster) and r.inertia == sum(d for *_, d in want)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
