"""An exact Jaccard similarity join using prefix filtering (Bayardo, Ma and Srikant, 2007)."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from reelmill.operators.groups import unordered_hash
from reelmill.operators.joins import lookup_join, shuffle_join, tiled_join
from reelmill.runtime.scratch import Checkpoint, Measured, materialize
from reelmill.runtime.settings import HOT_KEY_ROWS, TILE_ROWS

# Columns holding a set's bitmap signature. Each item that also occurs in another set sets one bit.
_WORDS = ("low_bits", "high_bits")
_BITS_PER_WORD = 64


def find_similar_sets(
    df: DataFrame, key: str, item: str, min_overlap: int, min_similarity: float
) -> DataFrame:
    """Return pairs ``key_1 < key_2`` whose item sets meet both thresholds, with ``nb_shared`` and ``similarity``.

    Similar sets must share an item in their prefixes, the rarest items of each. Only prefix items are
    used as join keys, so a very common item generates no candidates but still counts toward the overlap.
    Bitmap signatures (Sandes, Teodoro and Melo, 2020) then prune most candidates during the join.
    Identical sets are deduplicated before comparison. Sets are kept as one row per item and may be any size.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must lie above 0 and at most at 1, not {min_similarity}"
        )
    threshold = Fraction(str(min_similarity))
    entries = materialize(
        df.select(col(key).alias("key"), col(item).alias("item")).dropna().distinct()
    )
    sets = entries.groupBy("key").agg(
        count("*").alias("size"), unordered_hash("item").alias("hash")
    )
    sets = materialize(sets.filter(col("size") >= min_overlap))
    duplicates = _find_duplicate_sets(sets)
    hot_sets = Checkpoint(
        sets.filter(col("size") >= HOT_KEY_ROWS.of(df.sparkSession)).select("key")
    )
    deduped = lookup_join(entries, duplicates, ["key"], "left").filter(
        coalesce("leader", "key") == col("key")
    )
    prefixes = materialize(
        _build_prefixes(
            _with_frequency(deduped.select("key", "item")),
            hot_sets,
            min_overlap,
            threshold,
        )
    )
    distinct_pairs = _find_similar_distinct_sets(
        prefixes, entries, min_overlap, threshold
    )
    self_pairs = duplicates.frame.filter(col("key") == col("leader")).select(
        "leader", "leader", "size", lit(1.0)
    )

    pairs = distinct_pairs.union(self_pairs).withColumn(
        "is_within", col("one") == col("other")
    )
    if duplicates.rows:
        pairs = _expand_duplicate_pairs(
            _expand_duplicate_pairs(pairs, "one", duplicates.frame),
            "other",
            duplicates.frame,
        )
    return pairs.filter(~col("is_within") | (col("one") < col("other"))).select(
        least("one", "other").alias("key_1"),
        greatest("one", "other").alias("key_2"),
        "nb_shared",
        "similarity",
    )


def _find_duplicate_sets(sets: DataFrame) -> Checkpoint:
    """Return each duplicated set's ``key``, ``size`` and canonical key ``leader``, the smallest among its copies."""
    classes = sets.groupBy("hash").agg(
        F.min("key").alias("leader"), count("*").alias("nb_sets")
    )
    duplicate_hashes = Checkpoint(classes.filter(col("nb_sets") > 1))
    return duplicate_hashes.succeed(
        lookup_join(sets, duplicate_hashes, ["hash"]).select("key", "size", "leader")
    )


def _expand_duplicate_pairs(
    pairs: DataFrame, side: str, duplicates: DataFrame
) -> DataFrame:
    """Add a copy of each pair for every duplicate of the canonical set in column ``side``."""
    pairs = materialize(pairs)
    duplicate_keys = duplicates.filter(col("key") != col("leader")).select(
        col("leader").alias(side), "key"
    )
    return pairs.unionByName(
        tiled_join(pairs, duplicate_keys, side)
        .drop(side)
        .withColumnRenamed("key", side)
    )


def _find_similar_distinct_sets(
    prefixes: DataFrame, entries: DataFrame, min_overlap: int, threshold: Fraction
) -> DataFrame:
    """Return the keys ``one`` and ``other`` of each similar pair, with ``nb_shared`` and ``similarity``."""
    overlaps = _count_shared(
        _generate_candidate_pairs(prefixes, min_overlap, threshold), entries
    )
    overlap = col("nb_shared")
    union_size = col("smaller_size") + col("larger_size") - overlap
    is_similar = (overlap >= min_overlap) & (
        overlap * threshold.denominator >= union_size * threshold.numerator
    )
    return overlaps.filter(is_similar).select(
        col("smaller").alias("one"),
        col("larger").alias("other"),
        overlap,
        (overlap / union_size).alias("similarity"),
    )


def _with_frequency(entries: DataFrame) -> DataFrame:
    """Add each item's ``frequency``, the number of sets that contain it.

    Most items are counted with a window. To avoid skew, items with more rows than fit in a tile get
    their count from a lookup join and are also partitioned by set key.
    """
    frequencies = entries.groupBy("item").agg(count("*").alias("frequency"))
    hot_items = Checkpoint(
        frequencies.filter(col("frequency") > TILE_ROWS.of(entries.sparkSession))
    )
    item_window = Window.partitionBy(
        "item", when(col("frequency").isNotNull(), col("key"))
    )
    return lookup_join(entries, hot_items, ["item"], "left").withColumn(
        "frequency", coalesce("frequency", count("*").over(item_window))
    )


def _build_prefixes(
    entries: DataFrame, hot_sets: Measured, min_overlap: int, threshold: Fraction
) -> DataFrame:
    """Return each set's prefix entries, with the set's size and signature.

    Regular sets are sorted row by row. ``hot_sets`` are sorted through a histogram of their item
    frequencies, which stays small regardless of set size.
    """
    if not hot_sets.rows:
        return _apply_prefix_limits(
            _with_signature_bits(entries), min_overlap, threshold
        )
    entries = materialize(entries)
    regular = _with_signature_bits(lookup_join(entries, hot_sets, ["key"], "anti"))
    hot = materialize(lookup_join(entries, hot_sets, ["key"], "semi"))
    words = [bit_or(word).alias(word) for word in _WORDS]
    histogram = (
        _with_signature_bits(hot)
        .groupBy("key", "frequency")
        .agg(count("*").alias("count"), *words)
    )
    limits = Checkpoint(_apply_prefix_limits(histogram, min_overlap, threshold))
    return _apply_prefix_limits(regular, min_overlap, threshold).unionByName(
        lookup_join(hot, limits, ["key", "frequency"])
    )


def _with_signature_bits(entries: DataFrame) -> DataFrame:
    """Add each entry's signature bit and a ``count`` of one, for aggregation per set."""
    bit_index = when(
        col("frequency") > 1,
        pmod(xxhash64("item"), _BITS_PER_WORD * len(_WORDS)).cast("int"),
    )
    bit = call_function("shiftleft", lit(1).cast("long"), bit_index % _BITS_PER_WORD)
    words = [
        when(floor(bit_index / _BITS_PER_WORD) == word_index, bit)
        .otherwise(0)
        .alias(word)
        for word_index, word in enumerate(_WORDS)
    ]
    return entries.select("*", lit(1).alias("count"), *words)


def _apply_prefix_limits(
    df: DataFrame, min_overlap: int, threshold: Fraction
) -> DataFrame:
    """Keep the prefix rows whose items occur in multiple sets, and add each set's size and signature.

    Each row represents ``count`` items with the same frequency. The smaller set of a pair must share a
    larger fraction of its items, so it is joined only on the rows flagged ``in_short_prefix``.
    """
    frequency_window = Window.partitionBy("key").orderBy(desc("frequency"))
    set_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_shared_item = col("frequency") > 1
    totals = {word: bit_or(word).over(set_window) for word in _WORDS} | {
        "nb_shareable": F.sum(when(is_shared_item, col("count"))).over(set_window),
        "size": F.sum("count").over(set_window),
        "from_here_on": F.sum("count").over(frequency_window),
    }

    def is_in_prefix(min_fraction: Fraction) -> Column:
        return (
            col("from_here_on") * min_fraction.denominator
            >= col("size") * min_fraction.numerator
        )

    return (
        df.withColumns(totals)
        .filter(
            is_shared_item
            & (col("from_here_on") >= min_overlap)
            & is_in_prefix(threshold)
        )
        .withColumn("in_short_prefix", is_in_prefix(2 * threshold / (1 + threshold)))
        .drop("count", "from_here_on")
    )


def _generate_candidate_pairs(
    prefixes: DataFrame, min_overlap: int, threshold: Fraction
) -> DataFrame:
    """Return pairs of sets that share a prefix item and whose signatures allow the required overlap."""

    def select_join_side(df: DataFrame, name: str) -> DataFrame:
        stat_cols = [
            col(stat).alias(f"{name}_{stat}")
            for stat in ("size", "nb_shareable", *_WORDS)
        ]
        return df.select("item", col("key").alias(name), *stat_cols)

    def get_overlap_bound(side: str, other_side: str) -> Column:
        """Return an upper bound on the overlap. Each bit set only on ``side`` implies at least one unshared item."""
        unmatched_bits = [
            col(f"{side}_{word}").bitwiseAND(bitwise_not(f"{other_side}_{word}"))
            for word in _WORDS
        ]
        return col(f"{side}_nb_shareable") - sum(map(bit_count, unmatched_bits))

    smaller = select_join_side(prefixes.filter("in_short_prefix"), "smaller")
    larger = select_join_side(prefixes, "larger")
    smaller_size = col("smaller_size")
    larger_size = col("larger_size")
    is_ordered = (smaller_size < larger_size) | (
        (smaller_size == larger_size) & (col("smaller") < col("larger"))
    )
    max_overlap = least(
        get_overlap_bound("smaller", "larger"), get_overlap_bound("larger", "smaller")
    )
    may_be_similar = (
        max_overlap * threshold.denominator
        >= (smaller_size + larger_size - max_overlap) * threshold.numerator
    )
    counts = (
        prefixes.filter(col("frequency") > TILE_ROWS.of(prefixes.sparkSession))
        .groupBy("item")
        .agg(count_if("in_short_prefix").alias("nb_left"), count("*").alias("nb_right"))
    )
    pairs = tiled_join(smaller, larger, "item", counts).filter(
        is_ordered & (max_overlap >= min_overlap) & may_be_similar
    )
    return pairs.select("smaller", "smaller_size", "larger", "larger_size").distinct()


def _count_shared(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the items of each pair's smaller set that occur in the larger. Unpaired sets are not shuffled."""
    candidates = materialize(candidates)
    candidate_keys = Checkpoint(
        candidates.select(explode(array("smaller", "larger")).alias("key")).distinct()
    )
    entries = materialize(
        lookup_join(entries.select("key", "item"), candidate_keys, ["key"], "semi")
    )
    smaller_items = entries.select(col("key").alias("smaller"), "item")
    larger_items = entries.select(col("key").alias("larger"), "item")
    counts = candidates.groupBy("smaller").agg(
        count("*").alias("nb_left"), F.max("smaller_size").alias("nb_right")
    )
    probes = tiled_join(candidates, smaller_items, "smaller", counts)
    matches = shuffle_join(probes, larger_items, ["larger", "item"], "semi")
    return matches.groupBy(*candidates.columns).agg(count("*").alias("nb_shared"))
