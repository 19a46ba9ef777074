"""Streaming jobs for the catalog change feed, which contains late, out-of-order and duplicate events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    make_dt_interval,
    when,
)

from reelmill.jobs.upserts import StoredCatalog
from reelmill.operators.clustering import ClusterModel
from reelmill.plans.changes import VERSION_COLUMNS, get_effective_changes, is_delete
from reelmill.plans.cleaning import MOVIE, TV_SHOW, clean_catalog, split_distinct_names
from reelmill.plans.clusters import (
    FEATURES,
    Z_FEATURES,
    fit_catalog_clusters,
    with_features,
)
from reelmill.sinks.tables import StoredTable
from reelmill.streaming.dedup import deduplicate_stream
from reelmill.streaming.job import StreamJob, cached


def follow_catalog_changes(
    titles: DataFrame, changes: DataFrame, output_dir: str
) -> StreamJob:
    """Apply a stream of changes to a ``StoredCatalog`` initialized from ``titles``."""
    catalog = StoredCatalog(changes.sparkSession, output_dir)
    catalog.start_from(titles)
    return StreamJob(
        changes,
        "append",
        output_dir,
        lambda batch, _tag: catalog.apply(batch),
        catalog.read,
    )


def track_daily_changes(
    changes: DataFrame, output_dir: str, late_after_hours: int = 24
) -> StreamJob:
    """Count changes by event date. A late change updates the counts for the day it was made."""
    null_show_id = lit(None).cast("string").alias("show_id")
    is_late = col("received_at") > col("changed_at") + make_dt_interval(
        hours=lit(late_after_hours)
    )
    # Emit two facts per row so that (day, change_id) and (day, show_id) are deduplicated independently.
    day = col("changed_at").cast("date").alias("day")
    change_facts = changes.select(
        day,
        "change_id",
        null_show_id,
        is_delete().alias("is_removal"),
        is_late.alias("is_late"),
    )
    facts = change_facts.unionByName(
        changes.select(day, "show_id"), allowMissingColumns=True
    )
    daily_counts = (
        deduplicate_stream(facts, "day", "change_id", "show_id")
        .groupBy("day")
        .agg(
            count("change_id").alias("nb_changes"),
            count_if("is_removal").alias("nb_removals"),
            count_if("is_late").alias("nb_late"),
            count("show_id").alias("nb_titles"),
        )
    )
    table = StoredTable(
        changes.sparkSession,
        f"{output_dir}/daily_changes",
        daily_counts.schema,
        key="day",
    )
    return StreamJob(daily_counts, "update", output_dir, table.upsert, table.read)


def track_live_categories(changes: DataFrame, output_dir: str) -> StreamJob:
    """Count active titles per type and category.

    Each change retracts its title's previous contribution, so the counts are updated with deltas
    instead of being recomputed from the stored titles.
    """
    spark = changes.sparkSession
    is_live = ~is_delete() & col("type").isin(MOVIE, TV_SHOW)
    title_versions = changes.select(
        "show_id",
        *VERSION_COLUMNS,
        "type",
        when(is_live, split_distinct_names("listed_in")).alias("categories"),
    )
    titles_table = StoredTable(
        spark, f"{output_dir}/titles", title_versions.schema, key="show_id"
    )
    counts_table = StoredTable(
        spark,
        f"{output_dir}/live_categories",
        "type string, category string, nb_titles bigint",
    )

    def write_batch(batch: DataFrame, tag: str) -> None:
        with cached(
            get_effective_changes(
                batch, titles_table.read(batch.select("show_id").distinct())
            )
        ) as effective_changes:
            # Write the counts first: a retry needs the previous title versions to compute the same deltas.
            counts_table.replace(
                _update_category_counts(counts_table.read(), effective_changes), tag
            )
            titles_table.upsert(effective_changes.drop("replaced"), tag)

    return StreamJob(
        title_versions, "append", output_dir, write_batch, counts_table.read
    )


def score_changes(titles: DataFrame, changes: DataFrame, output_dir: str) -> StreamJob:
    """Assign each deduplicated insert and update to the nearest cluster of the raw catalog ``titles``.

    The first run fits and saves the scaling parameters and centroids. Every run scores with the saved
    model, so scoring is consistent across restarts.
    """
    model_table = StoredTable(changes.sparkSession, f"{output_dir}/model")
    if model_table.last_tag() is None:
        model_table.replace(
            fit_catalog_clusters(clean_catalog(titles)).to_frame(changes.sparkSession)
        )
    model = ClusterModel.from_frame(model_table.read())

    features = with_features(clean_catalog(changes.filter(~is_delete()))).select(
        "change_id", "show_id", *FEATURES
    )
    scores = model.assign(deduplicate_stream(features, "change_id")).select(
        "change_id",
        "show_id",
        *Z_FEATURES,
        "cluster",
        model.centre(col("cluster")).alias("centre"),
    )
    scores_table = StoredTable(
        changes.sparkSession, f"{output_dir}/scores", scores.schema
    )
    return StreamJob(
        scores, "append", output_dir, scores_table.append, scores_table.read
    )


def _update_category_counts(
    counts: DataFrame, effective_changes: DataFrame
) -> DataFrame:
    def build_deltas(type_col: str, categories_col: str, delta: int) -> DataFrame:
        return effective_changes.select(type_col, explode(categories_col), lit(delta))

    return (
        counts.union(build_deltas("type", "categories", 1))
        .union(build_deltas("replaced.type", "replaced.categories", -1))
        .groupBy("type", "category")
        .agg(F.sum("nb_titles").alias("nb_titles"))
        .filter(col("nb_titles") > 0)
    )
