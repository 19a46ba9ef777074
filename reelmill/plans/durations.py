"""Duration statistics for movies (minutes) and TV shows (seasons)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    get,
    percentile_approx,
    try_divide,
    when,
)

from reelmill.functions.dates import exact_year
from reelmill.functions.text import distinct_items, list_size
from reelmill.operators.quantiles import describe_groups
from reelmill.operators.regression import GroupedRegression
from reelmill.plans.cleaning import MOVIE, filter_types, split_distinct_names

# This accuracy limits the quantile sketch's relative rank error to 0.1%.
_SKETCH_ACCURACY = 1000


def category_duration_profile(catalog: DataFrame) -> DataFrame:
    """Compute the min, max, mean and exact median duration per type and category, in minutes or seasons."""
    duration = when(col("type") == MOVIE, col("duration_min")).otherwise(
        col("duration_season")
    )
    shows = filter_types(catalog).withColumn("length", duration)
    category_durations = shows.select(
        "type", "length", explode(distinct_items("listed_in")).alias("category")
    )
    return describe_groups(category_durations, ["type", "category"], "length").toDF(
        "type",
        "category",
        "nb_titles",
        "min_length",
        "median_length",
        "mean_length",
        "max_length",
    )


def long_movies_per_year(catalog: DataFrame) -> DataFrame:
    """Return movies at or above their release year's median duration, min-max scaled within that year."""
    movies = _filter_movies_with_year(catalog).select(
        "show_id", "release_year", "duration_min"
    )
    # Years have four digits, so there are at most 10,000 rows to broadcast.
    yearly_stats = broadcast(describe_groups(movies, ["release_year"], "duration_min"))
    minutes = col("duration_min")
    return (
        movies.join(yearly_stats, "release_year")
        .filter(minutes >= col("median"))
        .select(
            *movies.columns,
            col("median").alias("median_min"),
            try_divide(minutes - col("min"), col("max") - col("min")).alias(
                "scaled_duration"
            ),
        )
    )


def approximate_duration_quantiles(catalog: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of movie duration per country."""
    movies = filter_types(catalog, [MOVIE]).select(
        "duration_min", explode(split_distinct_names("country")).alias("country")
    )
    country_stats = movies.groupBy("country").agg(
        count("duration_min").alias("nb_movies"),
        percentile_approx("duration_min", [0.1, 0.5, 0.9], _SKETCH_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantiles = [
        col("quantiles")[index].alias(name)
        for index, name in enumerate(["p10", "p50", "p90"])
    ]
    return country_stats.filter(col("nb_movies") > 0).select(
        "country", "nb_movies", *quantiles
    )


def predict_durations(catalog: DataFrame) -> DataFrame:
    """Add ``predicted_min`` to each movie, based on its primary category, release year and cast size.

    The prediction can be used to impute missing durations and detect outliers.
    """
    features = {"category": get("listed_in", 0), "size_cast": list_size("cast_list")}
    movies = _filter_movies_with_year(catalog).withColumns(features)
    model = GroupedRegression.fit(
        movies, "duration_min", ["release_year", "size_cast"], "category"
    )
    return model.predict(movies, "predicted_min")


def _filter_movies_with_year(catalog: DataFrame) -> DataFrame:
    movies = filter_types(catalog, [MOVIE]).withColumn(
        "release_year", exact_year("release_year")
    )
    return movies.filter(col("release_year").isNotNull())
