"""Least-squares regression with per-group intercepts and shared slopes."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, struct, zeroifnull

from reelmill.operators.joins import lookup_join
from reelmill.runtime.scratch import Checkpoint, Measured

# Singular values below this fraction of the largest are treated as zero.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class GroupedRegression:
    """A fixed-effects model.

    Centering each group on its own means eliminates the intercepts, so fitting takes one
    aggregation and a linear system with one equation per feature, for any number of groups.
    """

    group: str
    slopes: dict[str, float]
    group_means: Measured

    @classmethod
    def fit(
        cls, df: DataFrame, target: str, features: Sequence[str], group_col: str
    ) -> "GroupedRegression":
        """Fit the model on rows with no missing target or features. Null group keys form their own group."""
        products = {
            f"{row}*{column}": (row, column)
            for row in features
            for column in (*features, target)
        }
        moments = (
            df.dropna(subset=[target, *features])
            .groupBy(struct(group_col).alias("_group"))
            .agg(
                avg(target).alias("_target_mean"),
                struct(*[avg(name).alias(name) for name in features]).alias(
                    "_feature_means"
                ),
                *[
                    (count("*") * covar_pop(*pair)).alias(name)
                    for name, pair in products.items()
                ],
            )
        )
        checkpoint = Checkpoint(
            moments, **{name: zeroifnull(F.sum(name)) for name in products}
        )
        scatter = np.array([checkpoint.metrics[name] for name in products]).reshape(
            len(features), -1
        )
        slopes = _solve_normal_equations(scatter[:, :-1], scatter[:, -1])
        return cls(
            group_col, dict(zip(features, slopes.tolist(), strict=True)), checkpoint
        )

    def predict(self, df: DataFrame, prediction_col: str) -> DataFrame:
        """Add predictions as ``prediction_col``, which is null for groups not seen during fitting."""
        joined = lookup_join(
            df.withColumn("_group", struct(self.group)),
            self.group_means,
            ["_group"],
            "left",
        )
        effects = (
            slope * (col(name) - col("_feature_means")[name])
            for name, slope in self.slopes.items()
        )
        return joined.select(
            *df.columns, sum(effects, col("_target_mean")).alias(prediction_col)
        )


def _solve_normal_equations(scatter: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Solve the normal equations after rescaling, so the numerical rank does not depend on feature units."""
    scales = np.sqrt(np.diag(scatter))
    scales[scales == 0] = 1.0
    solution, *_ = np.linalg.lstsq(
        scatter / np.outer(scales, scales), products / scales, rcond=_RANK_TOLERANCE
    )
    return solution / scales
