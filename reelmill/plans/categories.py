"""Primary category classification, used to label uncategorized titles."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    substring,
    transform,
    when,
    xxhash64,
)

from reelmill.functions.dates import decade, exact_year
from reelmill.operators.classification import VotingClassifier
from reelmill.operators.joins import lookup_join, shuffle_join
from reelmill.operators.ranking import first_per_group
from reelmill.plans.cleaning import split_distinct_names
from reelmill.runtime.scratch import Checkpoint, materialize

log = logging.getLogger(__name__)

_MINUTES_PER_BUCKET = 10


@dataclass(frozen=True)
class CategoryPredictions:
    """Category predictions, with model and baseline accuracy on the labelled holdout rows.

    The baseline predicts the most frequent training label for the title's type.
    """

    rows: DataFrame
    accuracy: float | None
    baseline_accuracy: float | None


def predict_categories(
    shows: DataFrame, is_holdout: Column | None = None
) -> CategoryPredictions:
    """Predict each row's first category from its type, cast, countries, decade and duration.

    Rows matching ``is_holdout`` are excluded from training and used for evaluation. The default
    holds out ids ending in 0 or 5, so duplicates of a title stay in the same split.
    """
    is_holdout = (
        substring("show_id", -1, 1).isin("0", "5") if is_holdout is None else is_holdout
    )
    dataset = materialize(
        shows.select(
            monotonically_increasing_id().alias("row"),
            "show_id",
            "type",
            is_holdout.eqNullSafe(True).alias("held_out"),
            nullif(get("listed_in", 0), lit("")).alias("actual"),
            _hashed_features().alias("clues"),
        )
    )
    training = dataset.filter(~col("held_out") & col("actual").isNotNull())
    predictions = VotingClassifier.fit(training, "clues", "actual").predict(
        dataset, "row", "clues", "predicted"
    )
    majority_labels = first_per_group(
        training.groupBy("type", "actual").count(), ["type"], [desc("count"), "actual"]
    )
    baselines = Checkpoint(
        majority_labels.select("type", col("actual").alias("baseline"))
    )

    joined = lookup_join(
        shuffle_join(dataset.drop("clues"), predictions, ["row"], "left"),
        baselines,
        ["type"],
        "left",
    )
    scored = Checkpoint(
        joined.drop("row"),
        accuracy=_accuracy("predicted"),
        baseline_accuracy=_accuracy("baseline"),
    )
    log.info(
        "Holdout accuracy is %(accuracy)s, against %(baseline_accuracy)s for the baseline",
        scored.metrics,
    )
    return CategoryPredictions(scored.frame, **scored.metrics)


def accuracy_by_type(predictions: CategoryPredictions) -> DataFrame:
    """Compute model and baseline holdout accuracy for each title type."""
    return predictions.rows.groupBy("type").agg(
        count_if(_is_scored()).alias("nb_held_out"),
        _accuracy("predicted").alias("accuracy"),
        _accuracy("baseline").alias("baseline_accuracy"),
    )


def _hashed_features() -> Column:
    """Build hashed features, crossed with ``type`` because movies and TV shows have different categories."""

    def hash_names(column: str) -> Column:
        names = coalesce(split_distinct_names(column), array())
        return transform(names, lambda name: xxhash64(lit(column), "type", name))

    scalar_features = array(
        xxhash64(
            lit("minutes"), "type", floor(col("duration_min") / _MINUTES_PER_BUCKET)
        ),
        xxhash64(lit("seasons"), "type", "duration_season"),
        xxhash64(lit("decade"), "type", decade(exact_year("release_year"))),
        # Constant feature, so a title gets a prediction even if its other features are all unseen.
        xxhash64(lit("any title")),
    )
    return concat(hash_names("cast_list"), hash_names("country"), scalar_features)


def _is_scored() -> Column:
    return col("held_out") & col("actual").isNotNull()


def _accuracy(prediction_col: str) -> Column:
    return avg(
        when(_is_scored(), col(prediction_col).eqNullSafe(col("actual")).cast("int"))
    )
