"""Association rule mining with FP-Growth."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count_if,
    explode,
    size,
    sort_array,
    try_divide,
)

from reelmill.operators.joins import lookup_join
from reelmill.runtime.scratch import Checkpoint


def association_rules(
    df: DataFrame, items: Column, min_support: float, min_confidence: float
) -> DataFrame:
    """Return all rules ``antecedent -> consequent``, with their ``count``, ``confidence`` and ``lift``.

    ``items`` is an array without duplicates; rows where it is null or empty do not count as baskets.
    Both thresholds are applied to integer counts, so a rule exactly at a threshold is kept.
    """
    baskets = Checkpoint(
        df.select(items.alias("items")), filled=count_if(size("items") > 0)
    )
    num_baskets = baskets.metrics["filled"]
    min_count = max(1, math.ceil(Fraction(str(min_support)) * num_baskets))
    model = FPGrowth(minSupport=(min_count - 0.5) / max(1, num_baskets)).fit(
        baskets.frame.filter(size("items") > 0)
    )
    itemsets = Checkpoint(
        model.freqItemsets.select(sort_array("items").alias("items"), "freq")
    )

    rules = itemsets.frame.select(
        col("freq").alias("count"), "items", explode("items").alias("consequent")
    )
    rules = rules.withColumn("single", array("consequent"))
    rules = rules.withColumn("antecedent", array_except("items", "single"))
    # Every subset of a frequent itemset is also frequent, so both counts are always found.
    rules = lookup_join(
        rules, itemsets.renamed("antecedent", "antecedent_count"), ["antecedent"]
    )
    rules = lookup_join(
        rules, itemsets.renamed("single", "consequent_count"), ["single"]
    )

    threshold = Fraction(str(min_confidence))
    confidence = col("count") / col("antecedent_count")
    return rules.filter(
        col("count") * threshold.denominator
        >= col("antecedent_count") * threshold.numerator
    ).select(
        "antecedent",
        "consequent",
        "count",
        confidence.alias("confidence"),
        try_divide(confidence * num_baskets, col("consequent_count")).alias("lift"),
    )
