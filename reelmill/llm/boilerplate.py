"""Remove boilerplate lines, such as menus, footers and notices, that repeat across a site's pages.

Line frequency is computed per site, so a quotation that appears once on each of many sites is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    get,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from reelmill.llm.columns import as_column, count_at_most, row_struct
from reelmill.operators.joins import lookup_join
from reelmill.runtime.scratch import Checkpoint, materialize

MAX_RATIO = 0.05
MIN_PAGES = 5

_TRIM_CHARS = " \t\r"


def remove_boilerplate(
    pages: DataFrame,
    site: Column | str,
    text: str = "text",
    *,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of the site's pages.

    ``site`` is a column such as a source name, or ``url_host("url")``. A line must also appear on at least
    ``min_pages`` pages, or a small site would lose all its text. Lines are split on LF and compared after
    trimming spaces, tabs and CRs; blank lines are kept. All rows and other columns are preserved, and
    ``lines_removed`` is added, replacing any existing column of that name.

    Each row counts as a page, including duplicates and rows with null text. Null text stays null, and text
    that is entirely boilerplate becomes empty. Pages with a null site are grouped as one site.
    """
    # Wrap the join key in a struct for null-safe equality.
    keyed = pages.select(
        row_struct(),
        struct(as_column(site).alias("name")).alias("site"),
        col(text).alias("text"),
    )
    frequent = _find_frequent_lines(keyed.select("site", "text"), max_ratio, min_pages)
    # Each array is bounded by the site's average lines per page / max_ratio, regardless of its page count.
    by_site = Checkpoint(
        frequent.groupBy("site").agg(
            sort_array(collect_list("line")).alias("boilerplate")
        )
    )

    def is_content(line: Column) -> Column:
        boilerplate_hashes = col("boilerplate")
        line_hash = _line_hash(line)
        return ~get(
            boilerplate_hashes, count_at_most(boilerplate_hashes, line_hash) - 1
        ).eqNullSafe(line_hash)

    split = lookup_join(keyed.drop("text"), by_site, ["site"], "left").withColumn(
        "lines", F.split(col("row")[text], "\n")
    )
    cleaned = split.withColumn("kept", F.filter("lines", is_content))
    removed_count = coalesce(array_size("lines") - array_size("kept"), lit(0))
    row = (
        col("row")
        .withField(f"`{text}`", array_join("kept", "\n"))
        .withField("lines_removed", removed_count)
    )
    return cleaned.select(row.alias("row")).select("row.*")


def _find_frequent_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``site`` and ``line`` hash of each boilerplate line. Only hash counts are shuffled, never text."""
    lines = F.filter(
        F.split("text", "\n"), lambda line: btrim(line, lit(_TRIM_CHARS)) != ""
    )
    line_counts = materialize(
        pages.select(
            "site",
            explode_outer(array_distinct(transform(lines, _line_hash))).alias("line"),
        )
        .groupBy("site", "line")
        .agg(count("line").alias("nb_pages"))
        .filter(col("nb_pages") >= max(min_pages, 1))
    )
    site_totals = Checkpoint(pages.groupBy("site").agg(count("*").alias("site_pages")))
    return lookup_join(line_counts, site_totals, ["site"]).filter(
        col("nb_pages") / col("site_pages") > max_ratio
    )


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_TRIM_CHARS)))
