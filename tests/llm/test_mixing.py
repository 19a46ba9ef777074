import math
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelmill.llm.columns import word_count
from reelmill.llm.mixing import cyclic_weights, materialize_mix, named_weights, plan_mix
from tests.llm.support import table, with_conflicting_columns
from tests.support import as_multiset, evaluate, physical_plan

SIZE_SCHEMA = "doc_id long, source string, words long"


def collect_targets(plan):
    return {row.source: row.target for row in plan.collect()}


def test_word_count_splits_on_ascii_whitespace(spark):
    assert evaluate(
        spark, word_count, [None, "", " \t\n\v\f\r", " a  b\nc ", "a\u00a0b"]
    ) == [0, 0, 0, 3, 1]


@pytest.mark.usefixtures("either_limits")
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # In code point order the weights are B 1, a 2, b 3, c 1, é 2 and null 3. Capping b and c pushes a over its cap.
    rows = [
        (1, "B", 500),
        (2, "a", 60),
        (3, "b", 10),
        (4, "c", None),
        (5, "é", 230),
        (None, None, 200),
    ]
    plan = plan_mix(table(spark, SIZE_SCHEMA, rows), "words", cyclic_weights([1, 2, 3]))
    remaining = 1000 - 180 - 30
    assert collect_targets(plan) == pytest.approx(
        {
            "B": remaining / 6,
            "a": 180,
            "b": 30,
            "c": 0,
            "é": remaining / 3,
            None: remaining / 2,
        }
    )
    assert as_multiset(
        plan.filter("source IN ('a', 'b', 'c')").select("copies")
    ) == as_multiset([(3,), (3,), (0,)])


def test_caps_targets_for_oversized_total_and_excludes_unweighted_sources(spark):
    docs = table(
        spark,
        SIZE_SCHEMA,
        [(1, "a", 10), (1, "a", 10), (2, "b", 7), (3, "unlisted", 5)],
    )
    plan = plan_mix(
        docs, "words", named_weights({"a": 0.1, "b": 0.7}), total=1e6, max_repeats=2
    )
    assert collect_targets(plan) == {"a": 40, "b": 14, "unlisted": 0}
    assert as_multiset(materialize_mix(plan).select("doc_id", "copy")) == as_multiset(
        [(1, 0), (1, 1)] * 2 + [(2, 0), (2, 1)]
    )


def test_sampling_approximates_targets_and_is_deterministic_per_seed(spark, capsys):
    rows = [
        (doc_id, "hot" if doc_id % 2 else f"s{doc_id % 10}", 1 + doc_id % 97)
        for doc_id in range(30_000)
    ]
    docs = with_conflicting_columns(table(spark, SIZE_SCHEMA, rows))
    plan = plan_mix(docs, "words", cyclic_weights([1, 2, 3]))
    assert plan.columns == [*docs.columns, "size", "source_size", "target", "copies"]
    assert all(
        row.copies - math.floor(row.target / row.source_size) in (0, 1)
        for row in plan.collect()
    )

    mixed = materialize_mix(plan)
    assert dict(mixed.groupBy("source").agg(F.sum("words")).collect()) == pytest.approx(
        collect_targets(plan), rel=0.06
    )
    assert not re.search("Python|Arrow|hashpartitioning", physical_plan(mixed, capsys))

    def collect_copy_counts(df, seed):
        return as_multiset(
            plan_mix(df, "words", cyclic_weights([1, 2, 3]), seed=seed).select(
                "doc_id", "copies"
            )
        )

    assert (
        collect_copy_counts(docs.repartition(5), 0)
        == collect_copy_counts(docs, 0)
        != collect_copy_counts(docs, 1)
    )


def test_resamples_small_sources_and_keeps_first_sample_of_large_sources(spark):
    rows = [
        (doc_id, f"s{doc_id % 12}", 5 + (doc_id * 37 % 41) ** 2)
        for doc_id in range(480)
    ]
    large_source = spark.range(1000, 301_000).select("id", lit("large"), lit(1))
    docs = table(spark, SIZE_SCHEMA, rows).union(large_source)

    def compute_relative_errors(**options):
        plan = plan_mix(
            docs, "words", named_weights({"large": 40}, default=1), **options
        )
        sampled_size = F.sum(col("copies") * col("size"))
        return dict(
            plan.groupBy("source")
            .agg(F.abs(sampled_size / F.max("target") - 1))
            .collect()
        )

    initial_errors = compute_relative_errors(max_draws=1)
    resampled_errors = compute_relative_errors()
    assert max(resampled_errors.values()) < 0.05 and max(initial_errors.values()) > 0.2
    assert all(
        resampled_errors[source] <= initial_errors[source] for source in initial_errors
    )
    assert resampled_errors["large"] == initial_errors["large"] < 0.01
