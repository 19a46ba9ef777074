"""Find duplicate values and the records that contain them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_list,
    count,
    flatten,
    pmod,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from reelmill.operators.joins import lookup_join
from reelmill.runtime.scratch import Checkpoint

PAGE_SIZE = 10_000


def find_duplicate_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Return duplicate non-null keys with their total (``nb_rows``) and distinct (``nb_variants``) row counts.

    Rows are compared by SHA-256 digest to avoid shuffling their full contents.
    """
    digest = unhex(sha2(to_json(struct(*df.columns)), 256))
    return (
        df.filter(col(key_col).isNotNull())
        .groupBy(key_col, digest.alias("_digest"))
        .agg(count("*").alias("_copies"))
        .groupBy(key_col)
        .agg(F.sum("_copies").alias("nb_rows"), count("*").alias("nb_variants"))
        .filter(col("nb_rows") > 1)
    )


def paginate_duplicate_ids(
    df: DataFrame, value_col: str, id_col: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return duplicate values, including null, with ``nb_rows`` and their IDs split into pages.

    ``entries`` lists each non-null ``id`` in a ``page`` once, with its number of ``copies``.
    IDs are hashed into enough pages to limit each to roughly ``page_size`` entries, so no
    single row or task has to hold the full ID list of a heavily skewed value.
    """
    keyed_df = df.select(struct(value_col).alias("_value"), col(id_col).alias("id"))
    duplicates_df = (
        keyed_df.groupBy("_value")
        .agg(count("*").alias("nb_rows"))
        .filter(col("nb_rows") > 1)
    )
    page = pmod(xxhash64("id"), ceil(col("nb_rows") / page_size))
    entry = when(col("id").isNotNull(), struct("id", "copies"))
    return (
        lookup_join(keyed_df, Checkpoint(duplicates_df), ["_value"])
        .groupBy(col("_value")[value_col].alias(value_col), "nb_rows", "id")
        .agg(count("*").alias("copies"))
        .groupBy(value_col, "nb_rows", page.alias("page"))
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )


def collect_duplicate_ids(df: DataFrame, value_col: str, id_col: str) -> DataFrame:
    """Merge the pages from ``paginate_duplicate_ids`` into one sorted ``ids`` array per value, keeping repeats.

    Only this final step materializes a full list, which is unavoidable because it is a single output cell.
    For more than about ten million IDs per value, use the paginated output instead.
    """
    ids = flatten(
        transform(
            "entries",
            lambda entry: array_repeat(entry["id"], entry["copies"].cast("int")),
        )
    )
    pages_df = paginate_duplicate_ids(df, value_col, id_col)
    return pages_df.groupBy(value_col, "nb_rows").agg(
        sort_array(flatten(collect_list(ids))).alias("ids")
    )
