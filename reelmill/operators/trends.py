"""Linear trends and running totals for time series pre-aggregated by calendar period.

Series length is bounded by the number of periods, so each series fits in a single task
regardless of table size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    explode,
    inline,
    lead,
    lit,
    max_by,
    month,
    regr_avgx,
    regr_avgy,
    regr_slope,
    sequence,
    struct,
    when,
    year,
    zeroifnull,
)


def with_trend(
    series: DataFrame,
    period_col: str,
    value_col: str,
    trend_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit a least-squares line to each series and add the fitted values as ``trend_col``."""
    lines = series.groupBy(*by).agg(
        _fit_line(col(period_col), col(value_col)).alias("line"),
        collect_list(struct(period_col, value_col)).alias("points"),
    )
    points = lines.select(*by, "line", inline("points"))
    return points.select(
        *by,
        period_col,
        value_col,
        _evaluate_line(col("line"), col(period_col)).alias(trend_col),
    )


def forecast_next(
    series: DataFrame, period_col: str, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Return the latest point of each series with a linear ``forecast`` for the next period.

    ``backtest`` is the prediction for the latest period from a line fitted to earlier periods only.
    """
    x = col(period_col)
    y = col(value_col)
    latest_period = col("latest")
    lines = (
        series.withColumn("latest", F.max(x).over(Window.partitionBy(*by)))
        .groupBy(*by, "latest")
        .agg(
            max_by(y, x).alias(value_col),
            _fit_line(when(x < latest_period, x), y).alias("earlier_line"),
            _fit_line(x, y).alias("line"),
        )
    )
    return lines.select(
        *by,
        latest_period.alias(period_col),
        value_col,
        _evaluate_line(col("earlier_line"), latest_period).alias("backtest"),
        _evaluate_line(col("line"), latest_period + 1).alias("forecast"),
    )


def running_monthly_total(
    series: DataFrame, month_col: str, value_col: str, total_col: str, by: Sequence[str]
) -> DataFrame:
    """Fill missing months in each series with 0 and add the running total as ``total_col``."""
    window = Window.partitionBy(*by).orderBy(month_col)
    month_index = year(month_col) * 12 + month(month_col)
    gap_months = zeroifnull(lead(month_index).over(window) - month_index - 1)
    month_offset = col("step")
    return (
        series.withColumns(
            {total_col: F.sum(value_col).over(window), "gap": gap_months}
        )
        .withColumn("step", explode(sequence(lit(0), "gap")))
        .select(
            *by,
            add_months(month_col, month_offset).alias(month_col),
            when(month_offset == 0, col(value_col)).otherwise(0).alias(value_col),
            total_col,
        )
    )


def _fit_line(x: Column, y: Column) -> Column:
    """Aggregate points into a least-squares line, stored as centroid and slope (0 for a single point)."""
    return struct(
        regr_avgx(y, x).alias("x"),
        regr_avgy(y, x).alias("y"),
        zeroifnull(regr_slope(y, x)).alias("slope"),
    )


def _evaluate_line(line: Column, x: Column) -> Column:
    return line["y"] + line["slope"] * (x - line["x"])
