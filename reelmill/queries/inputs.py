"""Input helpers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.plans.cleaning import clean_catalog, filter_types
from reelmill.runtime.scratch import scratch_folder
from reelmill.sources.deliveries import unpack_deliveries
from reelmill.sources.tables import read_table


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the catalog. Spark prunes any columns that the downstream query does not use."""
    return clean_catalog(read_table(spark, data_dir, "titles"))


def read_shows(
    spark: SparkSession, data_dir: str, *, spread: bool = False
) -> DataFrame:
    """Read and clean the catalog, keeping only movies and TV shows."""
    return filter_types(
        clean_catalog(read_table(spark, data_dir, "titles", spread=spread))
    )


def restore_deliveries(spark: SparkSession, data_dir: str, archive_table: str) -> str:
    """Extract the CSV files in an archive table to a new landing directory and return its path."""
    landing_dir = scratch_folder(spark, "landing")
    unpack_deliveries(read_table(spark, data_dir, archive_table), landing_dir)
    return landing_dir
