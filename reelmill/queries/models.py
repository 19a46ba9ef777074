"""Feature engineering, clustering and prediction queries for the title catalog."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.plans import categories, clusters, durations
from reelmill.queries.inputs import read_catalog, read_shows
from reelmill.queries.shared_sql import CATALOG


def numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each title's duration, release year and cast size as numeric features, defaulting to 0."""
    return clusters.with_features(read_catalog(spark, data_dir)).select(
        "show_id", *clusters.FEATURES
    )


NUMERIC_FEATURES_SQL = f"""
WITH {CATALOG}
SELECT show_id, coalesce(duration_min, 0)::DOUBLE AS duration_min,
       if(regexp_full_match(release_year, '[0-9]+'), try_cast(release_year AS DOUBLE), 0) AS release_year,
       coalesce(len(cast_items), 0)::DOUBLE AS size_cast
FROM catalog
"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the three numeric features to z-scores."""
    return clusters.standardize_features(read_catalog(spark, data_dir)).select(
        "show_id", *clusters.Z_FEATURES
    )


_Z_SCORES = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_samp({name}) OVER (), 0), 0) AS z_{name}"
    for name in clusters.FEATURES
)
STANDARDIZE_FEATURES_SQL = f"SELECT show_id, {_Z_SCORES} FROM ({NUMERIC_FEATURES_SQL})"


def cluster_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each title to one of four clusters based on duration, release year and cast size."""
    return clusters.cluster_contents(read_catalog(spark, data_dir))


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroids, sizes, movie counts and most representative titles of the four clusters."""
    return clusters.cluster_profiles(read_catalog(spark, data_dir))


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare clustering results for k from 2 to 8 to help choose the number of clusters."""
    return clusters.cluster_count_sweep(read_catalog(spark, data_dir))


def duration_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's actual and predicted duration, using category, year and cast size as features."""
    return durations.predict_durations(read_catalog(spark, data_dir)).select(
        "show_id", "duration_min", "predicted_min"
    )


def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's actual and predicted primary category, using cast and other fields as features."""
    predictions = categories.predict_categories(
        read_shows(spark, data_dir, spread=True)
    )
    return predictions.rows.select("show_id", "held_out", "actual", "predicted")


def category_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the category classifier's holdout accuracy with the baseline, per type."""
    return categories.accuracy_by_type(
        categories.predict_categories(read_shows(spark, data_dir, spread=True))
    )
