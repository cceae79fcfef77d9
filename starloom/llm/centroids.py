"""Clusters of vectors around centroids, in exact whole numbers.

Vectors are stored once as codes: each block of dimensions has a dictionary of
the distinct subvectors that occur in it, without loss.  In every round the
distances of these subvectors to the centroids' blocks are computed once, and a
vector's distance is the sum that its codes select.  Codes also count how often
a cluster holds each subvector, which gives the sums for the new centroids.
Vectors never move: a task reads its stored codes and returns sums whose number
depends on clusters and dimensions only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import ship_package
from starloom.session import staged_columns

#: Steps to 1.0 in the whole numbers.
SCALE = 256
#: Whole numbers end here, so that any squared distance of 64 of them fits in 64 bits.
LARGEST = 1 << 26
#: Vectors that share dictionaries.
CHUNK = 1 << 16
#: Two blocks become one if it has fewer distinct subvectors than this share of the vectors.
WORTHWHILE = 0.25


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Components in steps of 1 / SCALE, rounded down."""
    return np.clip(np.floor(SCALE * vectors.astype(np.float64)), -LARGEST, LARGEST).astype(np.int32)


def dictionaries(vectors: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """First dimension, distinct subvectors and each vector's code, for blocks that cover all dimensions.

    Blocks start with one dimension; neighbours are joined while few distinct
    subvectors come of it, as with many equal vectors.
    """
    blocks = []
    for d in range(vectors.shape[1]):
        values, codes = np.unique(vectors[:, d], return_inverse=True)
        blocks.append((d, values[:, None], codes))
    while len(blocks) > 1:
        joined, k = [], 0
        while k < len(blocks):
            if k + 1 < len(blocks):
                (d, left, a), (_, right, b) = blocks[k : k + 2]
                pairs, codes = np.unique(a * len(right) + b, return_inverse=True)
                if len(pairs) < WORTHWHILE * len(vectors):
                    joined.append((d, np.hstack([left[pairs // len(right)], right[pairs % len(right)]]), codes))
                    k += 2
                    continue
            joined.append(blocks[k])
            k += 1
        if len(joined) == len(blocks):
            break
        blocks = joined
    return blocks


def _chunks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[pa.RecordBatch]:
    def stored(ids: list[np.ndarray], vectors: list[np.ndarray]) -> pa.RecordBatch:
        blocks = dictionaries(whole_numbers(np.concatenate(vectors)))
        row = {
            "ids": np.concatenate(ids).astype("<i8").tobytes(),
            "blocks": [
                {"first": d, "width": s.shape[1], "subvectors": s.astype("<i4").tobytes(), "codes": c.astype("<i4").tobytes()}
                for d, s, c in blocks
            ],
        }
        return pa.RecordBatch.from_pylist([row], _STORED)

    ids, vectors, count = [], [], 0
    for batch in batches:
        ids.append(batch.column("vec_id").to_numpy())
        vectors.append(batch.column("vector").flatten().to_numpy().reshape(-1, dimensions))
        count += batch.num_rows
        if count >= CHUNK:
            yield stored(ids, vectors)
            ids, vectors, count = [], [], 0
    if count:
        yield stored(ids, vectors)


_BLOCK = pa.struct([("first", pa.int32()), ("width", pa.int32()), ("subvectors", pa.binary()), ("codes", pa.binary())])
_STORED = pa.schema([("ids", pa.binary()), ("blocks", pa.list_(_BLOCK))])
_STORED_SQL = "ids binary, blocks array<struct<first: int, width: int, subvectors: binary, codes: binary>>"


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """Ids, blocks, nearest centroids and squared distances of each stored chunk."""
    for batch in batches:
        for row in batch.to_pylist():
            ids, total, blocks = np.frombuffer(row["ids"], "<i8"), None, []
            for block in row["blocks"]:
                first, width = block["first"], block["width"]
                subvectors = np.frombuffer(block["subvectors"], "<i4").reshape(-1, width).astype(np.int64)
                codes = np.frombuffer(block["codes"], "<i4")
                partial = np.zeros((len(subvectors), len(centroids)), np.int64)
                for d in range(width):
                    partial += (subvectors[:, d, None] - centroids[None, :, first + d]) ** 2
                total = partial[codes] if total is None else np.add(total, partial[codes], out=total)
                blocks.append((first, subvectors, codes))
            nearest = total.argmin(axis=1)  # the first of equally near ones
            yield ids, blocks, nearest, total[np.arange(len(ids)), nearest]


def _summed(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    clusters, dimensions = centroids.shape
    for _, blocks, nearest, _ in _assigned(batches, centroids):
        sums = np.zeros((clusters, dimensions), np.int64)
        for first, subvectors, codes in blocks:
            held = np.bincount(nearest * len(subvectors) + codes, minlength=clusters * len(subvectors))
            sums[:, first : first + subvectors.shape[1]] = held.reshape(clusters, -1) @ subvectors
        count = np.bincount(nearest, minlength=clusters)
        columns = [np.repeat(np.arange(clusters), dimensions), np.tile(np.arange(dimensions), clusters), sums.ravel(), np.repeat(count, dimensions)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "dimension", "total", "n"])


def _labelled(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for ids, _, nearest, distance in _assigned(batches, centroids):
        columns = [pa.array(ids), pa.array(nearest.astype(np.int32)), pa.array(distance)]
        yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])


def cluster(rows: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2) -> tuple[DataFrame, DataFrame]:
    """Assign vectors to the nearest of ``clusters`` centroids, after ``rounds`` of moving these.

    ``rows`` has ``vec_id`` and ``embedding``.  Returns the vectors (``vec_id``,
    ``cluster``, ``distance``: squared, in steps of 1 / SCALE) and the clusters
    (``cluster``, ``centroid``, ``cluster_inertia``: NULL if empty).

    Vectors of another length and those with a NULL, NaN or infinite component
    have no place and are left out, as are rows without a ``vec_id``.  Equal rows
    count each.  Centroids start as the vectors with the smallest hash of seed and
    ``vec_id``; with fewer vectors there are fewer clusters, and none for an empty
    table.  Equally near centroids: the smaller number.  Components beyond
    LARGEST steps count as LARGEST.
    """
    spark = rows.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") == dimensions) & finite)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = vectors.orderBy(digest, "vec_id", "vector").limit(clusters).collect()
    if not start:
        none = spark.createDataFrame([], "cluster int, centroid array<long>, cluster_inertia long")
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), none
    centroids = whole_numbers(np.array([r["vector"] for r in start], np.float64)).astype(np.int64)
    stored = staged_columns(vectors.mapInArrow(lambda b: _chunks(b, dimensions), _STORED_SQL))

    def moved(now: np.ndarray) -> np.ndarray:
        found = stored.mapInArrow(lambda b: _summed(b, now), "cluster long, dimension long, total long, n long")
        exact = F.sum(F.col("total").cast("decimal(20,0)"))
        new = now.copy()
        for c, d, total, n in found.groupBy("cluster", "dimension").agg(exact, F.sum("n")).collect():
            if n:
                new[c, d] = int(total) // n
        return new

    for _ in range(rounds):
        centroids = moved(centroids)
    last = centroids
    labelled = staged_columns(stored.mapInArrow(lambda b: _labelled(b, last), "vec_id long, cluster int, distance long"))
    inertia = labelled.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    table = spark.createDataFrame([(k, c) for k, c in enumerate(last.tolist())], "cluster int, centroid array<long>")
    return labelled, table.join(inertia, "cluster", "left")
