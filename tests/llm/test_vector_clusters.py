import hashlib
import math

import numpy as np

from emberlake.llm.vector_clusters import Grid, Intervals, cluster_vectors, squared_distances


def plain_clusters(vectors: dict, clusters: int, rounds: int, scale: int = 64) -> dict:
    """Cluster and distance of each id, with every distance computed."""
    whole = {i: [math.floor(scale * x) for x in v] for i, v in vectors.items()}
    order = sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [whole[i] for i in order[:clusters]]

    def assign():
        far = {i: [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for i, v in whole.items()}
        return {i: (d.index(min(d)), min(d)) for i, d in far.items()}

    for _ in range(rounds):
        members = [[whole[i] for i, (c, _) in assign().items() if c == k] for k in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return assign(), centroids


def test_clusters_equal_plain_ones(spark):
    rng = np.random.default_rng(3)
    middles = rng.normal(0, 0.3, (5, 6))
    rows = [(i, (middles[i % 5] + rng.normal(0, 0.1, 6)).tolist(), "x") for i in range(600)]
    rows += [(1000 + i, rows[0][1], "x") for i in range(150)]  # copies of one vector
    odd = [(2000, None), (2001, []), (2002, [0.1] * 5), (2003, [0.1] * 5 + [None]), (2004, [math.nan] * 6), (2005, [math.inf] * 6)]
    # Extra columns may bear the names that the operator uses itself.
    df = spark.createDataFrame(rows + [(*r, "x") for r in odd], "vec_id long, embedding array<double>, cluster string")
    got = cluster_vectors(df.repartition(5), clusters=7, rounds=3, dims=6).collect()
    want, centroids = plain_clusters({i: v for i, v, _ in rows}, 7, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want and len(got) == len(want)
    for r in got:
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)
        assert r.inertia == sum(d for _, d in want.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_intervals_hold_the_distance_and_spare_most_vectors():
    rng = np.random.default_rng(4)
    middles = rng.integers(-60, 60, (8, 9))
    v = middles[rng.integers(0, 8, 3000)] + rng.integers(-5, 6, (3000, 9))
    v[0] = 10_000  # an outlier widens the last cells only
    grid = Grid.spread(v.min(0), v.max(0), v.mean(0), v.std(0))
    table, exact = Intervals(grid, middles), squared_distances(v, middles)
    cells = grid.cells(v)
    near = sum(table.near[b][cells[:, b]] for b in range(cells.shape[1]))
    far = sum(table.far[b][cells[:, b]] for b in range(cells.shape[1]))
    assert (near <= exact).all() and (exact <= far).all()
    fetched = []
    nearest = table.nearest(cells, lambda rows: fetched.extend(rows) or v[rows])
    assert (nearest == exact.argmin(1)).all()
    assert len(fetched) < len(v) / 2


def test_few_or_no_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    assert cluster_vectors(spark.createDataFrame([], kind)).collect() == []
    two = spark.createDataFrame([(1, [0.5, 0.5]), (None, [0.1, -0.2])], kind)
    assert {(r.vec_id, r.distance) for r in cluster_vectors(two, dims=2).collect()} == {(1, 0), (None, 0)}
    equal = spark.createDataFrame([(i, [0.5, 0.5]) for i in range(5)], kind)
    assert {r.cluster for r in cluster_vectors(equal, clusters=3, dims=2).collect()} == {0}
