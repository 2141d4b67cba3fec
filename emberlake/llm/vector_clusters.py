"""Centroid clustering that looks at coarse vectors first (a VA-file).

Vectors are clustered on whole numbers: each component becomes
``floor(scale * x)``, so sums, means and distances are exact and do not depend on
the order of rows.  Every dimension is cut into 16 cells that hold about equally
many values, and a vector is stored twice: as its cells, half a byte a dimension,
and in full.  For a set of centroids, lookup tables say how near and how far any
value of a cell can be.  Their sums give an interval of distances per centroid, and
only where the interval of another centroid overlaps the best one is the full vector
read and measured.  Means need every vector once; from then on a round only
corrects them by the vectors that changed their cluster.

Defined cases: vectors of another length, and those with a null or non-finite
component, are left out.  Ties go to the centroid with the smaller number.  With
fewer vectors than clusters each vector starts one.  Repeated rows count each, and
null ids start a cluster last.  An empty table gives no rows.  Components of
``2**27`` or more raise an error, as their distances would not fit a long.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.session import run_folder

CELLS = 16  #: per dimension; two dimensions share a byte
LARGEST = 1 << 27
ROWS = 4096  #: vectors at once

CLUSTERS = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def whole_vectors(ids: pa.Array, vectors: pa.Array, dims: int, scale: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and whole-number components of the vectors that count."""
    right = pc.fill_null(pc.equal(pc.list_value_length(vectors), dims), False)
    ids, vectors = ids.filter(right), vectors.filter(right)
    values = pc.fill_null(pc.list_flatten(vectors).cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
    values = values.reshape(-1, dims)
    finite = np.isfinite(values).all(1)
    whole = np.floor(scale * values[finite])
    if len(whole) and np.abs(whole).max() >= LARGEST:
        raise ValueError(f"components must stay below {LARGEST} once scaled")
    return ids.filter(pa.array(finite)), whole.astype(np.int64)


def _rows_as_binary(values: np.ndarray) -> pa.Array:
    width = values.shape[1] * values.itemsize
    data = pa.py_buffer(np.ascontiguousarray(values).tobytes())
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(values), [None, data]).cast(pa.binary())


def _from_binary(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


@dataclass
class Grid:
    """The cells of every dimension: ``low`` and ``high``, both (dimension, cell),
    are the least and the greatest value that a cell holds."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def spread(cls, least, most, mean, deviation) -> Grid:
        """Cells that normally distributed values would fill evenly."""
        steps = np.array([NormalDist().inv_cdf(i / CELLS) for i in range(1, CELLS)])
        inner = np.rint(np.asarray(mean)[:, None] + np.asarray(deviation)[:, None] * steps).astype(np.int64)
        least, most = np.asarray(least)[:, None], np.asarray(most)[:, None]
        return cls(np.hstack([np.minimum(least, inner[:, :1]), inner]), np.hstack([inner - 1, np.maximum(most, inner[:, -1:])]))

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cells of each vector, two dimensions a byte."""
        found = np.zeros((len(vectors), len(self.low) + len(self.low) % 2), np.uint8)
        for d, low in enumerate(self.low):
            found[:, d] = np.searchsorted(low[1:], vectors[:, d], side="right")
        return found[:, 0::2] * CELLS + found[:, 1::2]


class Intervals:
    """Distance intervals between stored cells and a set of centroids."""

    def __init__(self, grid: Grid, centroids: np.ndarray):
        low, high, at = grid.low[:, :, None], grid.high[:, :, None], centroids.T[:, None, :]
        self.centroids = centroids
        self.near = self._paired(np.maximum(np.maximum(low - at, at - high), 0) ** 2)
        self.far = self._paired(np.maximum(np.abs(low - at), np.abs(high - at)) ** 2)

    @staticmethod
    def _paired(table: np.ndarray) -> np.ndarray:
        """Per byte of two cells the sum of both dimensions' entries."""
        if len(table) % 2:
            table = np.concatenate([table, np.zeros_like(table[:1])])
        pairs = table[0::2, :, None, :] + table[1::2, None, :, :]
        return pairs.reshape(len(pairs), CELLS * CELLS, -1)

    def candidates(self, cells: np.ndarray) -> np.ndarray:
        """Which centroids may be the nearest, per row of cells."""
        near = sum(self.near[b][cells[:, b]] for b in range(cells.shape[1]))
        far = sum(self.far[b][cells[:, b]] for b in range(cells.shape[1]))
        return near <= far.min(1, keepdims=True)

    def nearest(self, cells: np.ndarray, fetch) -> np.ndarray:
        """The nearest centroid of each row; ``fetch`` returns the full vectors of
        the rows whose intervals overlap."""
        possible = self.candidates(cells)
        nearest = possible.argmax(1)
        open_rows = np.flatnonzero(possible.sum(1) > 1)
        if len(open_rows):
            nearest[open_rows] = squared_distances(fetch(open_rows), self.centroids).argmin(1)
        return nearest


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([((vectors - c) ** 2).sum(1) for c in centroids], 1)


def _spans(dims: int, scale: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, v = whole_vectors(batch.column("vec_id"), batch.column("embedding"), dims, scale)
            if len(v):
                wide = v.astype(np.float64)
                columns = [np.arange(dims), np.full(dims, len(v)), v.min(0), v.max(0), wide.sum(0), (wide * wide).sum(0)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["dim", "n", "least", "most", "total", "squares"])

    return run


def _stored(dims: int, scale: int, grid: Grid):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, v = whole_vectors(batch.column("vec_id"), batch.column("embedding"), dims, scale)
            yield pa.RecordBatch.from_arrays([ids, _rows_as_binary(grid.cells(v)), _rows_as_binary(v)], ["vec_id", "cells", "vector"])

    return run


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def _moves(dims: int, grid: Grid, centroids: np.ndarray, before: np.ndarray | None):
    """Changes of the clusters' sizes and sums from centroids ``before`` (None: no
    vector has a cluster yet) to ``centroids``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, old = Intervals(grid, centroids), None if before is None else Intervals(grid, before)
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), dims), np.int64)
        for batch in _slices(batches):
            cells = _from_binary(batch.column("cells"), np.uint8, (dims + 1) // 2)

            def fetch(rows: np.ndarray) -> np.ndarray:
                return _from_binary(batch.column("vector").take(pa.array(rows)), np.int64, dims)

            to = now.nearest(cells, fetch)
            moved, origin = np.arange(len(to)), None
            if old is not None:
                origin = old.nearest(cells, fetch)
                moved = np.flatnonzero(origin != to)
            if len(moved):
                v = fetch(moved)
                np.add.at(sums, to[moved], v)
                counts += np.bincount(to[moved], minlength=len(centroids))
                if origin is not None:
                    np.subtract.at(sums, origin[moved], v)
                    counts -= np.bincount(origin[moved], minlength=len(centroids))
        cluster, dim = np.divmod(np.arange(sums.size), dims)
        columns = [cluster, dim, np.repeat(counts, dims), sums.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "dim", "n", "total"])

    return run


def _assigned(dims: int, grid: Grid, centroids: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        intervals = Intervals(grid, centroids)
        for batch in _slices(batches):
            vectors = _from_binary(batch.column("vector"), np.int64, dims)
            cluster = intervals.nearest(_from_binary(batch.column("cells"), np.uint8, (dims + 1) // 2), vectors.__getitem__)
            distance = ((vectors - centroids[cluster]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    return run


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: int = 1
) -> DataFrame:
    """Cluster, squared distance and the clusters' inertia of every vector.

    ``vectors`` has the columns ``vec_id`` and ``embedding``.  The first centroids are
    the vectors whose ``seed:vec_id`` has the smallest SHA-256.  Each round assigns
    all vectors and moves every centroid that has any to their mean, rounded down.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    spans = rows.mapInArrow(_spans(dims, scale), "dim long, n long, least long, most long, total double, squares double")
    spans = spans.groupBy("dim").agg(F.sum("n"), F.min("least"), F.max("most"), F.sum("total"), F.sum("squares")).orderBy("dim")
    found = np.array([tuple(r) for r in spans.collect()], np.float64).T  # one column a dimension
    if not found.size:
        return spark.createDataFrame([], CLUSTERS)
    _, n, least, most, total, squares = found
    mean = total / n
    deviation = np.sqrt(np.maximum(squares / n - mean * mean, 0))
    grid = Grid.spread(least.astype(np.int64), most.astype(np.int64), mean, deviation)

    folder = run_folder(spark, "vector-clusters")
    rows.mapInArrow(_stored(dims, scale, grid), "vec_id long, cells binary, vector binary").write.parquet(f"{folder}/vectors")
    stored = spark.read.parquet(f"{folder}/vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = stored.select(drawn.alias("drawn"), "vector").orderBy(F.asc_nulls_last("drawn"), "vector").limit(clusters).collect()
    centroids = np.stack([np.frombuffer(r.vector, np.int64) for r in first])

    before, sizes, sums = None, [0] * len(centroids), [[0] * dims for _ in centroids]
    for _ in range(rounds):
        moves = stored.mapInArrow(_moves(dims, grid, centroids, before), "cluster long, dim long, n long, total long")
        for r in moves.groupBy("cluster", "dim").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            sums[r.cluster][r.dim] += r.total
            sizes[r.cluster] += r.n if r.dim == 0 else 0
        before = centroids
        centroids = np.array([[t // n for t in s] if n else c for s, n, c in zip(sums, sizes, centroids.tolist())], np.int64)

    kinds = "vec_id long, cluster int, distance long"
    stored.mapInArrow(_assigned(dims, grid, centroids), kinds).write.parquet(f"{folder}/clusters")
    assigned = spark.read.parquet(f"{folder}/clusters")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(i, inertia[i], sum(inertia.values()), digests[i]) for i in inertia]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(*[c.split()[0] for c in CLUSTERS.split(", ")])  # a row a cluster
