"""Run a corpus query on a directory of Parquet tables: ``python -m reelmill.llm QUERY TABLES``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelmill.llm import queries
from reelmill.runtime.scratch import clear_scratch

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_scores,
        queries.texts_without_boilerplate,
        queries.near_duplicate_classes,
        queries.source_mix,
        queries.length_bucket_batches,
        queries.url_verdicts,
        queries.archived_pages,
        queries.approximate_neighbours,
        queries.top_inner_products,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Show or write the query result, then clean up intermediate tables."""
    parser = argparse.ArgumentParser(prog="reelmill.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir", help="folder of Parquet tables")
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder and do not show it",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("reelmill").getOrCreate()
    try:
        result = QUERIES[args.query](spark, args.data_dir)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()
