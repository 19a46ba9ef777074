"""URL allow and block rules, evaluated by sort-based prefix matching that runs entirely in the JVM.

Hosts are keyed in reverse domain notation, so ``org.example.`` is a prefix of the key of every subdomain of
example.org. A first pass finds the rule hosts matching each URL, and a second matches the rule paths for each.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    inline,
    length,
    lit,
    reverse,
    split,
    struct,
    try_element_at,
)

from reelmill.llm.columns import as_column, lower_ascii, url_host, url_path, row_struct
from reelmill.llm.copies import replicate_rows
from reelmill.llm.prefix_sweep import with_matching_prefixes
from reelmill.operators.joins import lookup_join
from reelmill.runtime.scratch import Checkpoint

ALLOW, BLOCK = "allow", "block"

# Separates host and path in a key. Safe because neither can contain it.
_SEPARATOR = "?"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few ``(verdict, host, path)`` rules. Read large rule sets from files instead."""
    rows = array(*[struct(*map(lit, rule)) for rule in rules])
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def evaluate_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url: Column | str = "url",
    page_id: Column | str = "page_id",
    *,
    default: str = ALLOW,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, best matching ``rule`` (host and path) and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns and can be any size. A rule matches URLs on its host
    or any subdomain whose path starts with the rule's path. The longest rule takes precedence; ties prefer the
    longer host, then block over allow. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows are preserved.
    A rule with a null path matches all paths; rules without a host or a valid verdict are ignored.
    Other columns are not read.
    """
    rules = _normalize_rules(rules)
    group_keys = (
        as_column(page_id).alias("page_id"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    urls = pages.groupBy(*group_keys).agg(count("*").alias("copies"))

    rule_hosts = rules.select(
        col("host_key").alias("prefix"), col("host_key").alias("value")
    ).distinct()
    host_matches = with_matching_prefixes(urls, _host_key(col("host")), rule_hosts)
    host_matches = host_matches.select(
        *urls.columns, explode_outer("stack").alias("host_key")
    )

    path_key = concat(coalesce("host_key", lit("")), lit(_SEPARATOR), "path")
    rule_paths = rules.groupBy(path_key.alias("prefix")).agg(
        F.max("precedence").alias("value")
    )
    best_matches = (
        with_matching_prefixes(host_matches, path_key, rule_paths)
        .groupBy(*urls.columns)
        .agg(F.max(try_element_at("stack", lit(-1))).alias("winner"))
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return replicate_rows(best_matches).select(
        "page_id", "host", "path", "winner.rule", verdict
    )


def filter_allowed_pages(
    pages: DataFrame,
    rules: DataFrame,
    url: Column | str = "url",
    *,
    default: str = ALLOW,
) -> DataFrame:
    """Return the rows whose URL is allowed by ``evaluate_url_rules``, with their columns unchanged."""
    keyed_pages = pages.select(
        row_struct(), coalesce(as_column(url), lit("")).alias("url")
    )
    verdicts = evaluate_url_rules(
        keyed_pages.select("url").distinct(), rules, page_id="url", default=default
    )
    blocked_urls = Checkpoint(
        verdicts.filter(col("verdict") == BLOCK).select(col("page_id").alias("url"))
    )
    return lookup_join(keyed_pages, blocked_urls, ["url"], "anti").select("row.*")


def _host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return valid rules as ``host_key``, ``path`` and a ``precedence`` struct (greater means higher priority)."""
    host = lower_ascii("host")
    path = coalesce("path", lit(""))
    rule_name = concat(host, path)
    precedence = struct(
        length(rule_name), length(host), "verdict", rule_name.alias("rule")
    )
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    return valid_rules.select(
        _host_key(host).alias("host_key"),
        path.alias("path"),
        precedence.alias("precedence"),
    )
