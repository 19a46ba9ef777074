"""Report jobs that read a directory of CSV files and write result tables to an output directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelmill.plans import (
    actors,
    cleaning,
    clusters,
    collaborations,
    countries,
    genres,
    growth,
    movie_views,
    movies,
)
from reelmill.runtime.scratch import materialize
from reelmill.sinks.results import ResultFolder
from reelmill.sources.csv_files import compute_fingerprint, read_columns
from reelmill.sources.tables import MOVIE_COLUMNS, TITLE_COLUMNS

log = logging.getLogger(__name__)


def run_catalog_report(
    spark: SparkSession, input_dir: str, output_dir: str, *, by_header: bool = False
) -> dict[str, DataFrame]:
    """Write the cleaned catalog, four analyses of its movies and TV shows, and a clustering of all rows.

    Columns are matched by position. Set ``by_header`` to match by name when files have extra columns.
    Returns the result tables keyed by name.
    """
    results = ResultFolder(
        spark, output_dir, f"{compute_fingerprint(spark, input_dir)}_{by_header:d}"
    )
    catalog = results.store(
        "clean_catalog",
        lambda: cleaning.clean_catalog(
            read_columns(spark, input_dir, TITLE_COLUMNS, by_header=by_header)
        ),
    )
    log.info("Schema of the cleaned catalog:\n%s", catalog.schema.treeString())
    shows = cleaning.filter_types(catalog)
    analyses = {
        "top_countries": lambda: countries.top_countries(shows),
        "actor_stats": lambda: actors.actor_stats(shows),
        "actor_pairs_join": lambda: collaborations.top_actor_pairs_by_id(shows),
        "yearly_trend": lambda: growth.yearly_trend(shows),
        "cluster_contents": lambda: clusters.cluster_contents(catalog),
    }
    return {"clean_catalog": catalog, **results.store_all(analyses)}


def run_movie_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    by_header: bool = False,
    paged_ids: bool = False,
) -> dict[str, DataFrame]:
    """Write genre counts, multi-genre movies, top years, the top genre per decade and duplicate titles.

    Also registers the records as SQL views via ``register_movie_views``. Columns are matched by
    position, or by name with ``by_header``. ``paged_ids`` paginates the duplicate ids, for input
    where one title has more ids than fit in a row. Returns the result tables keyed by name.
    """
    results = ResultFolder(
        spark,
        output_dir,
        f"{compute_fingerprint(spark, input_dir)}_{by_header:d}{paged_ids:d}",
    )
    find_duplicates = (
        movies.duplicate_title_pages if paged_ids else movies.duplicate_titles
    )
    records = materialize(
        read_columns(spark, input_dir, MOVIE_COLUMNS, by_header=by_header)
    )
    log.info("Schema of the movies:\n%s", records.schema.treeString())
    movie_views.register_movie_views(records)
    return results.store_all(
        {
            "genre_frequency": lambda: genres.genre_frequency(records),
            "multi_genre_marker": lambda: genres.multi_genre_movies_by_marker(records),
            "top_years": lambda: movies.top_years(records),
            "sql_views": lambda: movie_views.top_genre_per_decade_by_id(spark),
            "duplicate_titles": lambda: find_duplicates(records),
        }
    )
