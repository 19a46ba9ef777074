"""K-means over standardized features."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    lit,
    struct,
)

from reelmill.operators.scaling import Standardizer
from reelmill.runtime.concurrency import run_concurrently
from reelmill.runtime.scratch import Checkpoint, Measured

_POINTS_PER_TASK = 50_000
_MIN_TASKS = 2

# k-means|| can produce too few centres or an empty cluster, so retries initialize from random distinct points.
_INIT_MODES = ("k-means||", "random", "random", "random", "random")


@dataclass(frozen=True)
class ClusterModel:
    """A fitted standardizer and cluster centres in z-scores, sorted ascending and indexed from 0."""

    standardizer: Standardizer
    centres: Sequence[Sequence[float]]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``z_`` features, the nearest ``cluster`` and the ``squared_distance`` to it.

        Ties go to the lowest cluster index. Uses only column expressions, so it supports streaming DataFrames.
        """
        scored_df = df.withColumns(self.standardizer.z_scores()).withColumn(
            "_nearest", self.nearest()
        )
        return scored_df.select("*", "_nearest.*").drop("_nearest")

    def nearest(self) -> Column:
        """Return ``struct<cluster, squared_distance>`` for the nearest centre. Requires the ``z_`` columns."""
        point = [col(name) for name in self.standardizer.z_scores()]
        deltas = [
            [z - coord for z, coord in zip(point, centre, strict=True)]
            for centre in self.centres
        ]
        distances = array(*[sum(d * d for d in delta) for delta in deltas]).cast(
            "array<double>"
        )
        min_distance = array_min(distances)
        cluster = (array_position(distances, min_distance) - 1).cast("int")
        return struct(cluster.alias("cluster"), min_distance.alias("squared_distance"))

    def centre(self, cluster: Column, *, original_units: bool = False) -> Column:
        """Return the coordinates of a cluster's centre as an array column."""
        centres = (
            map(self.standardizer.restore, self.centres)
            if original_units
            else self.centres
        )
        return _matrix_literal(centres)[cluster]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        return spark.range(1, numPartitions=1).select(
            lit(list(self.standardizer.features)).alias("features"),
            lit(list(self.standardizer.means)).alias("means"),
            lit(list(self.standardizer.deviations)).alias("deviations"),
            _matrix_literal(self.centres).alias("centres"),
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> "ClusterModel":
        """Load a model serialized by ``to_frame``."""
        row = df.first()
        return cls(Standardizer(row.features, row.means, row.deviations), row.centres)


def distinct_points(
    df: DataFrame, features: Sequence[str], *aggregates: Column
) -> Checkpoint:
    """Deduplicate feature vectors, keeping each vector's row count as ``weight``.

    K-means on these weighted points has the same objective as on the original rows. With discrete
    features, the cost of an iteration no longer grows with the table size.
    """
    return Checkpoint(
        df.groupBy(*features).agg(count("*").alias("weight"), *aggregates)
    )


def fit_clusters(
    points: Measured, features: Sequence[str], k_values: Iterable[int], seed: int
) -> dict[int, ClusterModel]:
    """Fit one model per cluster count in ``k_values`` to the output of ``distinct_points``."""
    standardizer = Standardizer.fit_weighted(points.frame, features, "weight")
    # A seeded fit still depends on partitioning and row order, so derive both from the data alone.
    vectors = (
        points.frame.repartition(
            max(_MIN_TASKS, points.rows // _POINTS_PER_TASK), *features
        )
        .sortWithinPartitions(*features)
        .select(
            array_to_vector(array(*standardizer.z_scores().values())).alias("features"),
            "weight",
        )
    )
    fit_tasks = {
        k: partial(_fit_centres, vectors, points.rows, k, seed) for k in k_values
    }
    centres_by_k = run_concurrently(vectors.sparkSession, fit_tasks)
    return {
        k: ClusterModel(standardizer, sorted(centres))
        for k, centres in centres_by_k.items()
    }


def _fit_centres(
    vectors: DataFrame, nb_points: int, k: int, seed: int
) -> list[list[float]]:
    if nb_points <= k:
        return [row.features.tolist() for row in vectors.take(k)]
    for attempt, init_mode in enumerate(_INIT_MODES):
        model = KMeans(
            k=k, seed=seed + attempt, initMode=init_mode, weightCol="weight"
        ).fit(vectors)
        if min(model.summary.clusterSizes) > 0:
            break
    return [centre.tolist() for centre in model.clusterCenters()]


def _matrix_literal(rows: Iterable[Sequence[float]]) -> Column:
    return array(*[lit(list(row)) for row in rows]).cast("array<array<double>>")
