"""Centroid clusters against a plain Python version on made-up vectors."""

import hashlib
import math
import random

import numpy as np

from cellforge.llm.centroids import Centroids, clustered_vectors, nearest


def plain_clusters(vectors, clusters=16, rounds=3):
    """The same rule over Python's own integers."""
    kept = {k: [math.floor(64 * x) for x in v] for k, v in vectors if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    names = sorted(kept, key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())[:clusters]
    centroids = [kept[k] for k in names]

    def assign():
        return {k: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for k, v in kept.items()}

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            mine = [kept[k] for k, (_, c) in found.items() if c == n]
            if mine:
                centroids[n] = [sum(xs) // len(mine) for xs in zip(*mine)]
    return assign(), centroids


def made_vectors():
    dice = random.Random(8)
    out = [(k, [dice.choice((-1.0, 0.25, 1.0)) * (k % 5) + dice.random() for _ in range(64)]) for k in range(400)]
    out += [(400 + k, [0.5] * 64) for k in range(200)]
    return out + [(900, None), (901, []), (902, [0.1] * 63), (903, [0.1] * 63 + [None]), (904, [math.nan] * 64), (905, [0.1] * 63 + [math.inf])]


def test_nearest_centroid_matches_all_distances():
    dice = np.random.default_rng(4)
    vectors, centroids = dice.integers(-3, 4, (700, 6)), dice.integers(-3, 4, (40, 6))
    found, distance = nearest(vectors, centroids)
    every = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (found == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_clusters_match_plain_python(spark, tmp_path):
    vectors = made_vectors()
    frame = spark.createDataFrame([(k, v, k) for k, v in vectors], "vec_id bigint, embedding array<double>, cluster int").repartition(5)
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    want, centroids = plain_clusters(vectors)
    rows = {row["vec_id"]: row for row in clustered_vectors(spark, str(tmp_path)).collect()}
    assert {k: (row["distance"], row["cluster"]) for k, row in rows.items()} == want
    for row in rows.values():
        assert row["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[row["cluster"]])).encode()).hexdigest()
        assert row["cluster_inertia"] == sum(d for d, c in want.values() if c == row["cluster"])
        assert row["inertia"] == sum(d for d, _ in want.values())


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [1e30] * 64), (1, [1e30] * 64), (None, [0.0] * 64)], "vec_id bigint, embedding array<double>")
    assert sorted(row["distance"] for row in Centroids(frame).assigned().collect()) == [0, 0, 0]
    assert Centroids(frame.where("vec_id > 5")).assigned().count() == 0
