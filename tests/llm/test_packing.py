import base64
import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array_size

from reelmill.llm.packing import materialize_batches, optimal_boundaries, plan_batches
from reelmill.llm.tokens import (
    DEFAULT_VOCABULARY,
    PRETOKENIZE_PATTERN,
    BytePairTokenizer,
)
from tests.llm.support import TextGenerator, table, with_conflicting_columns
from tests.support import as_multiset

SMALL_LIMITS = {"max_length": 50, "nb_buckets": 4, "token_budget": 200}


def count_padded_tokens(histogram, boundaries):
    return sum(
        count * min(boundary for boundary in boundaries if boundary >= length)
        for length, count in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 1000), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, nb_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = [
        (*bounds, max_length)
        for count in range(nb_buckets)
        for bounds in combinations(shorter_lengths, count)
    ]
    boundaries = optimal_boundaries(histogram, nb_buckets)
    assert len(boundaries) <= nb_buckets
    assert count_padded_tokens(histogram, boundaries) == min(
        count_padded_tokens(histogram, bounds) for bounds in candidates
    )


@pytest.mark.usefixtures("either_limits")
def test_assigns_each_token_once_and_fills_batches_within_budget(spark):
    generator = TextGenerator(1)
    token_counts = [
        (doc_id, 7 if doc_id % 3 else generator.randint(1, 130))
        for doc_id in range(600)
    ]
    token_counts += [(0, 60), (0, 60), (None, 9), (700, 100_000), (701, 0), (702, None)]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, tokens long", token_counts)
    )
    plan = plan_batches(docs, "tokens", **SMALL_LIMITS).collect()

    expected_chunks = [
        (doc_id, start, min(50, (total or 0) - start))
        for doc_id, total in token_counts
        for start in range(0, total or 1, 50)
    ]
    assert as_multiset(row[:3] for row in plan) == as_multiset(expected_chunks)
    assert {row.doc_id for row in plan if row.batch_id is None} == {701, 702}

    batches = defaultdict(list)
    partial_batch_counts = Counter()
    for row in filter(lambda row: row.length, plan):
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for rows in batches.values():
        (padded_length,) = {row.padded_length for row in rows}
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        assert max(row.length for row in rows) <= padded_length <= 200 // len(rows)
        partial_batch_counts[padded_length] += len(rows) < 200 // padded_length
    assert max(partial_batch_counts.values()) == 1

    histogram = Counter(row.length for row in plan if row.length)
    assert sum(row.padded_length or 0 for row in plan) == count_padded_tokens(
        histogram, optimal_boundaries(histogram, 4)
    )
    assert as_multiset(
        plan_batches(docs.repartition(3), "tokens", **SMALL_LIMITS)
    ) == as_multiset(plan)


@pytest.mark.usefixtures("large_table_limits")
def test_shuffles_document_copies_across_batches(spark):
    docs = table(
        spark,
        "doc_id long, tokens long",
        [(doc_id, 50) for doc_id in range(400)] + [(0, 50)] * 19,
    )
    copies = plan_batches(docs, "tokens", **SMALL_LIMITS).filter("doc_id = 0").collect()
    assert sorted(row["copy"] for row in copies) == list(range(20))
    assert len({row.batch_id for row in copies}) > 15


def test_materialized_batches_contain_tokens_and_padding(spark):
    rows = [
        (1, list(range(1, 121))),
        (2, [5, 6]),
        (2, [5, 6]),
        (None, [9]),
        (3, []),
        (4, None),
    ]
    docs = table(spark, "doc_id long, ids array<int>", rows)
    plan = plan_batches(
        docs, array_size("ids"), max_length=50, nb_buckets=2, token_budget=100
    )
    sequences = []
    for batch in materialize_batches(plan, docs, "ids", pad_id=0).collect():
        assert len({len(ids) for ids in batch.input_ids}) == 1
        for doc_id, length, ids in zip(
            batch.doc_ids, batch.lengths, batch.input_ids, strict=True
        ):
            assert not any(ids[length:])
            sequences.append((doc_id, *ids[:length]))
    expected = [
        (doc_id, *ids[start : start + 50])
        for doc_id, ids in rows
        for start in range(0, len(ids or []), 50)
    ]
    assert as_multiset(sequences) == as_multiset(expected)


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError, match="budget"):
        plan_batches(spark.range(1), "id", "id", max_length=10, token_budget=9)


def test_tokenizer_matches_tiktoken_on_full_text(spark):
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY), "rb"
    ) as vocab_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_file)
        }
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    long_text = TextGenerator(2).prose(3000).replace(". ", ".  \n")
    texts = [None, "", "déjà vu 😀  \n\n", "<|endoftext|>", long_text, " " * 2_000_000]
    tokenizer = BytePairTokenizer(spark)
    docs = table(spark, "text string", [(text,) for text in texts])
    *regular_rows, whitespace_row = docs.select(
        tokenizer.encode("text"), tokenizer.count("text")
    ).collect()
    for text, (ids, count) in zip(texts, regular_rows, strict=False):
        assert ids == encoding.encode_ordinary(text or "")
        assert count == len(ids)
    assert encoding.decode(whitespace_row[0]) == texts[-1]
