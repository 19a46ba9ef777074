"""A classifier for sparse categorical features whose cardinality grows with the data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, explode, struct

from reelmill.operators.joins import lookup_join
from reelmill.operators.ranking import first_per_group
from reelmill.runtime.scratch import Checkpoint, Measured

# Votes are scaled to integers so that their sum does not depend on row order.
_VOTE_SCALE = 1_000_000


@dataclass(frozen=True)
class VotingClassifier:
    """A weighted voting classifier in which each feature votes for its most frequent training label.

    Votes are weighted by the square of the feature's smoothed precision, so one highly predictive
    feature outweighs several weak ones. The model is a table with one row per feature. Training is
    an aggregation and prediction is a join, so the model never has to fit on one machine.
    """

    rules: Measured

    @classmethod
    def fit(
        cls, examples: DataFrame, features_col: str, label_col: str
    ) -> "VotingClassifier":
        """Train on rows with a feature array in ``features_col`` and a non-null label in ``label_col``.

        Examples are deduplicated first, since duplicates add no evidence.
        """
        occurrences = (
            examples.select(features_col, label_col)
            .distinct()
            .select(explode(features_col), label_col)
            .toDF("clue", "label")
        )
        most_frequent = F.min(struct((-col("count")).alias("minus_count"), "label"))
        precision = -most_frequent["minus_count"] / (F.sum("count") + 1)
        rules = (
            occurrences.groupBy("clue", "label")
            .count()
            .groupBy("clue")
            .agg(
                most_frequent["label"].alias("label"),
                ceil(precision * precision * _VOTE_SCALE).alias("vote"),
            )
        )
        return cls(Checkpoint(rules))

    def predict(
        self, df: DataFrame, key_col: str, features_col: str, prediction_col: str
    ) -> DataFrame:
        """Predict the highest-voted label for each key with a known feature. Ties go to the smallest label."""
        votes = lookup_join(
            df.select(key_col, explode(features_col).alias("clue")),
            self.rules,
            ["clue"],
        )
        vote_totals = votes.groupBy(key_col, "label").agg(F.sum("vote").alias("votes"))
        predictions = first_per_group(vote_totals, [key_col], [desc("votes"), "label"])
        return predictions.select(key_col, col("label").alias(prediction_col))
