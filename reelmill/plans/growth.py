"""Catalog growth metrics. Only rows with a valid ``date_added`` are included."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, explode, trunc, year

from reelmill.functions.text import distinct_items
from reelmill.operators.trends import forecast_next, running_monthly_total, with_trend
from reelmill.plans.cleaning import split_distinct_names


def average_annual_releases(shows: DataFrame) -> DataFrame:
    """Compute the mean title count per raw ``release_year`` value, treating null as its own group."""
    yearly_counts = (
        shows.filter(col("date_added").isNotNull()).groupBy("release_year").count()
    )
    return yearly_counts.agg(avg("count").alias("avg_productions"))


def yearly_trend(shows: DataFrame) -> DataFrame:
    """Count additions per year and fit a least-squares trend, excluding years with no additions."""
    additions = _count_additions(shows.select(year("date_added").alias("year")), "year")
    return with_trend(additions, "year", "nb_added", "regression_trend").orderBy("year")


def country_trends(shows: DataFrame) -> DataFrame:
    """Compute ``yearly_trend`` for each type and production country."""
    additions = _count_additions(
        _explode_items_with_year(
            shows, split_distinct_names("country"), "country", "type"
        ),
        "year",
    )
    return with_trend(
        additions, "year", "nb_added", "regression_trend", by=["type", "country"]
    )


def additions_forecast(shows: DataFrame) -> DataFrame:
    """Forecast next year's additions from each category's trend, with a backtest on its latest year."""
    additions = _count_additions(
        _explode_items_with_year(shows, distinct_items("listed_in"), "category"), "year"
    )
    return forecast_next(
        additions, "year", "nb_added", by=["category"]
    ).withColumnRenamed("year", "last_year")


def monthly_growth(shows: DataFrame) -> DataFrame:
    """Compute monthly additions and cumulative catalog size per type, including months with no additions."""
    additions = _count_additions(
        shows.select("type", trunc("date_added", "month").alias("month")), "month"
    )
    return running_monthly_total(
        additions, "month", "nb_added", "catalog_size", by=["type"]
    )


def _explode_items_with_year(
    shows: DataFrame, items: Column, item_col: str, *extra_cols: str
) -> DataFrame:
    return shows.withColumn("year", year("date_added")).select(
        *extra_cols, explode(items).alias(item_col), "year"
    )


def _count_additions(df: DataFrame, period_col: str) -> DataFrame:
    """Count rows grouped by all columns.

    Null periods are dropped after aggregation because filtering first would parse each date twice.
    """
    return (
        df.groupBy(*df.columns)
        .agg(count(period_col).alias("nb_added"))
        .filter(col("nb_added") > 0)
    )
