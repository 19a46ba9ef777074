"""Feature scaling with table-wide statistics that are computed once and applied as literals."""

import math
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, sqrt, try_divide, when

_LONG_MAX = 2**63 - 1
_OVERFLOW_SCALE = 2.0**600


def minmax_normalize(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` with ``(x - min) / (max - min)``, or with nulls if it is constant."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low == high:
        return df.withColumn(column, lit(None).cast("double"))
    # Subtract integers before converting to double to avoid losing precision.
    use_long = isinstance(low, int) and high - low <= _LONG_MAX
    offset = col(column).cast("long" if use_long else "double") - lit(low)
    return df.withColumn(
        column, offset / (float(high - low) if use_long else float(high) - float(low))
    )


@dataclass(frozen=True)
class Standardizer:
    """Convert features to z-scores using their means and sample standard deviations."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Standardizer":
        """Compute the mean and standard deviation of each feature in a single pass."""

        def compute_moments(values: list[Column]) -> tuple[list, list]:
            return df.agg(
                array(*map(avg, values)), array(*map(F.stddev, values))
            ).first()

        return cls._from_moments(features, compute_moments)

    @classmethod
    def fit_weighted(
        cls, df: DataFrame, features: Sequence[str], weight_col: str
    ) -> "Standardizer":
        """Fit using ``weight_col`` as a frequency weight: the number of identical rows each row represents."""

        def compute_moments(values: list[Column]) -> tuple[list, list]:
            total_weight = F.sum(weight_col)
            means = _zero_if_missing(
                df.agg(
                    *[F.sum(col(weight_col) * value) / total_weight for value in values]
                ).first()
            )
            stddevs = [
                when(
                    F.min(value) < F.max(value),
                    sqrt(
                        try_divide(
                            F.sum(col(weight_col) * (value - mean) ** 2),
                            total_weight - 1,
                        )
                    ),
                )
                for value, mean in zip(values, means, strict=True)
            ]
            return means, df.agg(*stddevs).first()

        return cls._from_moments(features, compute_moments)

    @classmethod
    def _from_moments(
        cls, features: Sequence[str], compute_moments: Callable
    ) -> "Standardizer":
        """Build a standardizer, scaling down and recomputing any feature whose moments overflow."""

        def compute_with_scales(scales: list[float]) -> list[list[float]]:
            moments = compute_moments(
                [
                    _clamp_to_finite(name) / scale
                    for name, scale in zip(features, scales, strict=True)
                ]
            )
            return [
                [
                    value * scale
                    for value, scale in zip(_zero_if_missing(row), scales, strict=True)
                ]
                for row in moments
            ]

        means, stddevs = compute_with_scales([1.0] * len(features))
        scales = [
            1.0 if math.isfinite(sum(pair)) else _OVERFLOW_SCALE
            for pair in zip(means, stddevs, strict=True)
        ]
        if _OVERFLOW_SCALE in scales:
            means, stddevs = compute_with_scales(scales)
        return cls(list(features), means, stddevs)

    def z_scores(self) -> dict[str, Column]:
        """Return a ``z_<feature>`` expression for each feature. Constant features get a z-score of 0."""
        return {
            f"z_{name}": (
                (_clamp_to_finite(name) - mean) / stddev if stddev else lit(0.0)
            )
            for name, mean, stddev in zip(
                self.features, self.means, self.deviations, strict=True
            )
        }

    def restore(self, point: Sequence[float]) -> list[float]:
        """Convert a point from z-scores back to the original feature units."""
        return [
            mean + z * stddev
            for z, mean, stddev in zip(point, self.means, self.deviations, strict=True)
        ]


def _clamp_to_finite(column: str) -> Column:
    """Clamp positive infinity, which results from parsing an oversized number, to the largest finite double."""
    return when(col(column) == math.inf, sys.float_info.max).otherwise(col(column))


def _zero_if_missing(values: Sequence[float | None]) -> list[float]:
    return [value or 0.0 for value in values]
