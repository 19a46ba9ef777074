"""Catalog analytics on Spark. Run with ``python -m reelmill`` or through ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmill.jobs import loads, reports
from reelmill.plans.movie_views import register_movie_views
from reelmill.plans.triplets import random_merge
from reelmill.queries import all_queries
from reelmill.runtime.scratch import clear_scratch
from reelmill.sources.csv_files import read_csv, stream_records
from reelmill.sources.tables import MOVIE_COLUMNS, SCHEMAS, TITLE_COLUMNS, stream_table
from reelmill.streaming import catalog, changes, movies, totals

# Job name -> (job function, supported flags).
_BATCH_JOBS = {
    "catalog-report": (reports.run_catalog_report, ["by_header"]),
    "movie-report": (reports.run_movie_report, ["by_header", "paged_ids"]),
    "catalog-load": (loads.run_catalog_load, ["by_header"]),
    "movie-load": (loads.run_movie_load, ["by_header"]),
}
_FLAG_HELP = {
    "by_header": "find the columns by name, not by position",
    "paged_ids": "store the ids of duplicate titles in pages of bounded size",
}

# Job name -> (job factory, streaming source table, initial snapshot table or None).
_STREAMING_JOBS = {
    "top-countries": (catalog.track_top_countries, "titles", None),
    "actor-stats": (catalog.track_actor_stats, "titles", None),
    "catalog-files": (catalog.ingest_catalog_files, "title_files", None),
    "catalog-upsert": (changes.follow_catalog_changes, "title_feed", "titles"),
    "daily-changes": (changes.track_daily_changes, "title_feed", None),
    "live-categories": (changes.track_live_categories, "title_feed", None),
    "cluster-scoring": (changes.score_changes, "title_feed", "titles"),
    "genre-decades": (movies.track_decade_winners, "movie_files", None),
    "duplicate-titles": (movies.flag_duplicate_titles, "movies", None),
    "totals": (totals.track_totals, "triplet_feed", None),
    "totals-upsert": (totals.follow_entries, "triplet_feed", "triplets_a"),
}
_CSV_COLUMNS = {"title_files": TITLE_COLUMNS, "movie_files": MOVIE_COLUMNS}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, then clean up its intermediate tables."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelmill").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    try:
        args.run(args)
    finally:
        if spark := SparkSession.getActiveSession():
            clear_scratch(spark)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, help_source: Callable | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(help_source or handler)
        )
        subparser.set_defaults(run=handler)
        return subparser

    for name, (job, flags) in _BATCH_JOBS.items():
        batch_parser = add_command(name, _run_batch_job, job)
        batch_parser.add_argument("input_dir", help="folder of CSV files")
        batch_parser.add_argument("output_dir")
        for flag in flags:
            batch_parser.add_argument(
                f"--{flag.replace('_', '-')}",
                action="store_true",
                help=_FLAG_HELP[flag],
            )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=_STREAMING_JOBS)
    stream_parser.add_argument("input_dir", help="folder in which the files arrive")
    stream_parser.add_argument("output_dir")
    stream_parser.add_argument(
        "--start-from", help="Parquet table that the upsert and scoring jobs start from"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=1000)
    stream_parser.add_argument(
        "--by-header",
        action="store_true",
        help=f"in CSV files, {_FLAG_HELP['by_header']}",
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute', and not just catch up",
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data_dir", help="folder of Parquet tables")

    sql_parser = add_command("movie-sql", _run_movie_sql)
    sql_parser.add_argument("input_dir", help="CSV file or folder of movies")
    sql_parser.add_argument("statement")

    merge_parser = add_command("random-merge", _run_random_merge, random_merge)
    merge_parser.add_argument("nb_rows", type=int)
    merge_parser.add_argument("--seed", type=int, default=42)

    for subparser in (query_parser, sql_parser, merge_parser):
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder and do not show it",
        )
    add_command("list", _list_queries)
    return parser


def _run_batch_job(args: argparse.Namespace) -> None:
    job, flags = _BATCH_JOBS[args.command]
    results = job(
        _get_spark_session(),
        args.input_dir,
        args.output_dir,
        **{flag: vars(args)[flag] for flag in flags},
    )
    for name, result in results.items():
        print(name)
        result.show()


def _run_stream(args: argparse.Namespace) -> None:
    """Run a streaming job that updates tables as files arrive in a directory."""
    build_job, source_table, initial_table = _STREAMING_JOBS[args.job]
    if bool(initial_table) != bool(args.start_from):
        raise SystemExit(
            f"{args.job} {'needs' if initial_table else 'takes no'} --start-from"
        )
    spark = _get_spark_session()
    if source_table in _CSV_COLUMNS:
        columns = _CSV_COLUMNS[source_table]
        stream = stream_records(
            spark,
            args.input_dir,
            columns,
            args.files_per_batch,
            by_header=args.by_header,
        )
    else:
        stream = stream_table(spark, args.input_dir, source_table, args.files_per_batch)
    initial_dfs = (
        [spark.read.schema(SCHEMAS[initial_table]).parquet(args.start_from)]
        if initial_table
        else []
    )
    job = build_job(*initial_dfs, stream, args.output_dir)
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up().show()


def _run_query(args: argparse.Namespace) -> None:
    """Run a named query on a directory of Parquet tables."""
    _write_or_show(
        all_queries()[args.name](_get_spark_session(), args.data_dir), args.output
    )


def _run_movie_sql(args: argparse.Namespace) -> None:
    """Run a SQL statement against the movies, movies_with_year and movies_with_genres views."""
    spark = _get_spark_session()
    register_movie_views(read_csv(spark, args.input_dir))
    _write_or_show(spark.sql(args.statement), args.output)


def _run_random_merge(args: argparse.Namespace) -> None:
    _write_or_show(
        random_merge(_get_spark_session(), args.nb_rows, args.seed), args.output
    )


def _list_queries(_args: argparse.Namespace) -> None:
    """List the available queries with their descriptions."""
    for name, query in all_queries().items():
        print(f"{name:30} {_get_doc_summary(query)}")


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("reelmill").getOrCreate()


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()
