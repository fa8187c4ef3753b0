import hashlib
import math
import random

from ledgerspark.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string, ids int"


def frame(spark, vectors):
    """The vectors as a table whose further columns have names that the operator uses."""
    return spark.createDataFrame([(i, v, "c", None, 1) for i, v in vectors], SCHEMA).repartition(4)


def plainly(vectors, k, rounds, width, scale=1024, seed=3):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in vectors
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        own = [[] for _ in centroids]
        for _, v in kept:
            own[nearest(v)[1]].append(v)
        centroids = [[sum(p) // len(vs) for p in zip(*vs, strict=True)] if vs else c for vs, c in zip(own, centroids, strict=True)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    per = {n: sum(d for _, c, d in found if c == n) for n in range(k)}
    return sorted((i, c, d, per[c], sum(per.values()), centroids[c]) for i, c, d in found)


def test_clusters_equal_a_plain_calculation(spark):
    dice = random.Random(5)
    halves = [dice.choice([-0.5, 0.25, 0.125, 3.0]) for _ in range(40)]
    vectors = [(i, [dice.choice(halves) + dice.randint(-3, 3) / 4096 for _ in range(4)]) for i in range(400)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(300)]  # copies, all at one distance
    vectors += [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [1.0, None, 1.0, 1.0]), (2004, [math.nan] * 4),
                (2005, [math.inf, 0.0, 0.0, 0.0]), (2006, [0.0, 0.0, 0.0, -math.inf]), (2007, [90000.0] * 4)]
    for k, rounds in ((8, 10), (3, 0), (1, 2)):
        found = cluster_vectors(frame(spark, vectors), k=k, rounds=rounds, width=4).collect()
        assert sorted(tuple(r) for r in found) == plainly(vectors, k, rounds, 4)


def test_fewer_vectors_than_clusters_and_repeated_rows(spark):
    vectors = [(1, [0.0, 0.0]), (1, [0.0, 0.0]), (2, [1.0, -1.0])]
    found = cluster_vectors(frame(spark, vectors), width=2).collect()
    assert sorted((r.vec_id, r.distance, r.inertia) for r in found) == [(1, 0, 0), (1, 0, 0), (2, 0, 0)]
    assert len({r.cluster for r in found}) == 2  # of equal centroids the smaller number takes both rows


def test_nothing_to_cluster(spark):
    for vectors in ([], [(1, None)]):
        assert cluster_vectors(frame(spark, vectors), width=2).collect() == []
