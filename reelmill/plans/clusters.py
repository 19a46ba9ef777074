"""K-means clustering of titles by duration, release year and cast size."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from reelmill.functions.text import list_size, unsigned_number
from reelmill.operators.clustering import ClusterModel, distinct_points, fit_clusters
from reelmill.operators.scaling import Standardizer
from reelmill.plans.cleaning import MOVIE

# Feature columns, default cluster count and default random seed.
FEATURES = ("duration_min", "release_year", "size_cast")
NB_CLUSTERS = 4
SEED = 42

Z_FEATURES = tuple(f"z_{name}" for name in FEATURES)


def with_features(catalog: DataFrame) -> DataFrame:
    """Add ``FEATURES`` as doubles, filling nulls with 0. Titles measured in seasons get 0 minutes."""
    values = (
        col("duration_min"),
        unsigned_number("release_year"),
        list_size("cast_list"),
    )
    return catalog.withColumns(
        {
            name: coalesce(value.cast("double"), lit(0.0))
            for name, value in zip(FEATURES, values, strict=True)
        }
    )


def standardize_features(catalog: DataFrame) -> DataFrame:
    """Add ``Z_FEATURES``: the z-score of each feature, using the sample standard deviation."""
    features = with_features(catalog)
    return features.withColumns(Standardizer.fit(features, FEATURES).z_scores())


def fit_catalog_clusters(
    catalog: DataFrame, k: int = NB_CLUSTERS, seed: int = SEED
) -> ClusterModel:
    """Fit the scaler and ``k`` centroids on the full catalog, for assigning existing or new titles."""
    return fit_clusters(
        distinct_points(with_features(catalog), FEATURES), FEATURES, [k], seed
    )[k]


def cluster_contents(
    catalog: DataFrame, k: int = NB_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Return every title, regardless of type, with its features and k-means ``cluster``."""
    assigned = fit_catalog_clusters(catalog, k, seed).assign(with_features(catalog))
    return assigned.select("show_id", "title", "type", *FEATURES, "cluster")


def cluster_profiles(
    catalog: DataFrame, k: int = NB_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Return each cluster's centroid in original units, size, movie count and title nearest the centroid."""
    points = distinct_points(
        with_features(catalog),
        FEATURES,
        count_if(col("type") == MOVIE).alias("nb_movies"),
        F.min("show_id").alias("show_id"),
    )
    model = fit_clusters(points, FEATURES, [k], seed)[k]
    sort_key = struct("squared_distance", col("show_id").isNull(), "show_id")
    clusters = (
        model.assign(points.frame)
        .groupBy("cluster")
        .agg(
            F.sum("weight").alias("nb_titles"),
            F.sum("nb_movies").alias("nb_movies"),
            min_by("show_id", sort_key).alias("typical_show_id"),
        )
    )
    centroid_cols = _coordinate_columns(
        model.centre(col("cluster"), original_units=True), FEATURES
    )
    return clusters.select(
        "cluster", *centroid_cols, "nb_titles", "nb_movies", "typical_show_id"
    ).orderBy("cluster")


def cluster_count_sweep(
    catalog: DataFrame, k_values: Iterable[int] = range(2, 9), seed: int = SEED
) -> DataFrame:
    """Return every cluster's centroid, size and cost for each of ``k_values``, to help select k."""
    points = distinct_points(with_features(catalog), FEATURES)
    models = fit_clusters(points, FEATURES, k_values, seed)
    z_scores = next(iter(models.values())).standardizer.z_scores()
    nearest_by_k = create_map(
        *[expr for k, model in models.items() for expr in (lit(k), model.nearest())]
    )
    clusters = (
        points.frame.withColumns(z_scores)
        .select("weight", explode(nearest_by_k).alias("k", "nearest"))
        .groupBy("k", col("nearest.cluster").alias("cluster"))
        .agg(
            F.sum("weight").alias("nb_titles"),
            F.sum(col("weight") * col("nearest.squared_distance")).alias("cost"),
        )
    )
    centroid = coalesce(
        *[
            when(col("k") == k, model.centre(col("cluster")))
            for k, model in models.items()
        ]
    )
    profiles = clusters.withColumn("centre", centroid)
    centroid_cols = _coordinate_columns(col("centre"), Z_FEATURES)
    return profiles.select("k", "cluster", *centroid_cols, "nb_titles", "cost").orderBy(
        "k", "cluster"
    )


def _coordinate_columns(point: Column, names: Iterable[str]) -> list[Column]:
    return [point[index].alias(name) for index, name in enumerate(names)]
