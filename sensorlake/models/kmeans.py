"""K-means that runs several random initializations (starts) in the same passes over the data.

MLlib runs one start per fit, and fails on data with fewer distinct points than clusters.
Here each task pre-aggregates its points by start and cluster, so only partial sums are shuffled.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sensorlake.sources.partitioned import create_empty_df

# Squared distances below this are rounding error: the point coincides with its centroid.
_CONVERGENCE_TOLERANCE = 1e-20
# Convergence thresholds for the best start's centroid movement and every start's relative cost reduction.
_SETTLED, _MIN_GAIN = 1e-4, 1e-3

_CLUSTER_STATS_FIELDS = {
    "start": "bigint",
    "cluster": "bigint",
    "members": "bigint",
    "lowest_id": "bigint",
    "cost": "double",
    "total": "array<double>",
    "wait": "double",
    "seed": "array<double>",
}


def kmeans(
    points: DataFrame,
    id_col: str,
    vector_col: str,
    num_clusters: int,
    num_starts: int = 8,
) -> DataFrame:
    """Group ``points`` into ``num_clusters`` clusters by ``vector_col``. The input is scanned many times.

    Returns ``id_col``, ``cluster_id`` (zero-based, ordered by each cluster's lowest id) and the
    Euclidean ``distance`` to the cluster mean. Fewer clusters are returned only if there are fewer
    distinct vectors than ``num_clusters``. The result is deterministic.
    """
    output_schema = f"{id_col} bigint, cluster_id int, distance double"
    points = points.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    first_row = points.first()
    if first_row is None:
        return create_empty_df(points.sparkSession, output_schema)

    centroids, cluster_stats = _fit_centroids(
        points, np.zeros((num_starts, num_clusters, len(first_row.vector)))
    )
    means = centroids.copy()
    cluster_ids = np.zeros(num_clusters, np.int32)
    for cluster_id, row in enumerate(
        sorted(cluster_stats, key=lambda row: row.lowest_id)
    ):
        means[row.cluster], cluster_ids[row.cluster] = row.mean, cluster_id

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _batch_to_matrix(batch)
            nearest = _squared_distances(vectors, centroids).argmin(axis=1)
            distance = np.linalg.norm(vectors - means[nearest], axis=1)
            columns = [batch["id"], cluster_ids[nearest], distance]
            yield pa.record_batch(columns, [id_col, "cluster_id", "distance"])

    return points.mapInArrow(assign_clusters, output_schema)


def _fit_centroids(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, list[Row]]:
    """Run Lloyd's algorithm to convergence and return the best start's centroids and cluster stats.

    All but one cluster of each start are initially empty. Empty clusters have their centroids set
    to infinity, and each pass seeds one of them per start.
    """
    previous_costs = np.inf
    for iteration in count():
        stats_by_start = _compute_cluster_stats(points, centroids, iteration)
        new_centroids = np.full_like(centroids, np.inf)
        seeded = False
        for start, cluster_stats in enumerate(stats_by_start):
            for row in cluster_stats:
                new_centroids[start, row.cluster] = row.mean
            empty_clusters = np.flatnonzero(np.isinf(new_centroids[start, :, 0]))
            candidate = min(cluster_stats, key=lambda row: row.wait)
            if len(empty_clusters) and np.isfinite(candidate.wait):
                new_centroids[start, empty_clusters[0]], seeded = candidate.seed, True

        costs = np.array(
            [sum(row.cost for row in cluster_stats) for cluster_stats in stats_by_start]
        )
        best_start = costs.argmin()
        converged = np.allclose(
            new_centroids[best_start], centroids[best_start], rtol=0, atol=_SETTLED
        )
        if (
            converged
            and not seeded
            and (previous_costs - costs <= _MIN_GAIN * costs).all()
        ):
            return centroids[best_start], stats_by_start[best_start]
        centroids, previous_costs = new_centroids, costs


def _compute_cluster_stats(
    points: DataFrame, centroids: np.ndarray, iteration: int
) -> list[list[Row]]:
    """Compute one row of statistics per non-empty cluster for each start, in a single pass.

    Each row includes a candidate ``seed``: the point with the smallest random sampling key (``wait``).
    As in k-means++, points are weighted by their squared distance to the nearest centroid.
    """
    num_starts, _, num_dims = centroids.shape
    hash_multipliers = (
        np.random.default_rng(iteration).integers(2**63, size=num_starts) | 1
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            vectors = _batch_to_matrix(batch)
            rows = []
            for start in range(num_starts):
                squared_distances = _squared_distances(vectors, centroids[start])
                nearest = squared_distances.argmin(axis=1)
                cost = squared_distances.min(axis=1)
                uniform = (batch["hash"].to_numpy() * hash_multipliers[start]).view(
                    np.uint64
                ) / 2.0**64
                sample_keys = np.full(len(ids), np.inf)
                np.divide(
                    -np.log1p(-uniform),
                    cost,
                    out=sample_keys,
                    where=cost > _CONVERGENCE_TOLERANCE,
                )
                for cluster in np.unique(nearest):
                    members = np.flatnonzero(nearest == cluster)
                    seed_index = members[sample_keys[members].argmin()]
                    partial_stats = (
                        len(members),
                        ids[members].min(),
                        cost[members].sum(),
                        vectors[members].sum(axis=0),
                    )
                    rows.append(
                        (
                            start,
                            cluster,
                            *partial_stats,
                            sample_keys[seed_index],
                            vectors[seed_index],
                        )
                    )
            yield pa.record_batch(
                [*map(pa.array, zip(*rows))], [*_CLUSTER_STATS_FIELDS]
            )

    mean_exprs = ", ".join(
        f"sum(total[{dim}]) / sum(members)" for dim in range(num_dims)
    )
    cluster_stats = (
        points.withColumn("hash", F.xxhash64("id"))
        .mapInArrow(
            aggregate_partition,
            ", ".join(
                f"{name} {dtype}" for name, dtype in _CLUSTER_STATS_FIELDS.items()
            ),
        )
        .groupBy("start", "cluster")
        .agg(
            F.min("lowest_id").alias("lowest_id"),
            F.sum("cost").alias("cost"),
            F.expr(f"array({mean_exprs})").alias("mean"),
            F.min("wait").alias("wait"),
            F.min_by("seed", "wait").alias("seed"),
        )
        .collect()
    )
    return [
        [row for row in cluster_stats if row.start == start]
        for start in range(num_starts)
    ]


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(vectors[:, None] - centroids).sum(axis=2)
