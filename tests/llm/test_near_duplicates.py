from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.llm import near_duplicates
from reelmill.llm.alignment import find_spanning_edges, within_edit_distance
from reelmill.llm.near_duplicates import (
    BAND_WORDS,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from reelmill.llm.order_minhash import OrderMinHash, word_sequences
from tests.conftest import LARGE_TABLE_LIMITS
from tests.llm.support import TextGenerator, table, with_conflicting_columns
from tests.support import as_multiset, session_settings

TEXT_SCHEMA = "doc_id long, text string"
SEQUENCES = st.lists(st.integers(0, 2), max_size=45)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_classes(texts):
    words = [text.lower().split() for text in texts]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if cluster_ids[a] != cluster_ids[b] and 5 * edit_distance(
            words[a], words[b]
        ) <= max(len(words[a]), len(words[b])):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return [
        (doc_id, cluster_id, cluster_ids.count(cluster_id))
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


@pytest.fixture(scope="module")
def crowded_texts():
    """Return texts and their expected clusters.

    Covers duplicate groups, a chain of edits, and both similar and dissimilar texts that share a passage.
    """
    generator = TextGenerator(1)
    original = generator.words(40)
    passage = generator.words(26)
    chain = [generator.words(40)]
    for _ in range(15):
        chain.append(generator.edited(chain[-1], 3))
    overlapping = [
        passage + generator.words(generator.randint(3, 14)) for _ in range(45)
    ]
    groups = [
        [original] * 5
        + [generator.edited(original, 2) for _ in range(40)]
        + [original[20:] + original[:20]],
        chain,
        overlapping + [generator.edited(words, 1) for words in overlapping[:15]],
        [generator.words(30) for _ in range(10)],
    ]
    texts = [" ".join(words) for group in groups for words in group]
    generator.shuffle(texts)
    return texts, brute_force_classes(texts)


def sketch_match_rate(left, right):
    sketches = OrderMinHash(nb_sketches=1000).describe_texts(
        pa.array([" ".join(left), " ".join(right)])
    )
    return np.equal(*sketches.field("sketches").to_pylist()).mean()


@settings(max_examples=300, deadline=None)
@given(
    SEQUENCES,
    st.lists(st.tuples(SEQUENCES, st.integers(-1, 1)), min_size=1, max_size=4),
)
def test_banded_alignment_matches_full_edit_distance(query, candidates):
    limits = np.array(
        [
            max(edit_distance(query, candidate) + margin, 0)
            for candidate, margin in candidates
        ]
    )
    actual = within_edit_distance(
        np.array(query, np.int64),
        [np.array(candidate, np.int64) for candidate, _ in candidates],
        limits,
    )
    assert list(actual) == [
        edit_distance(query, candidate) <= limit
        for (candidate, _), limit in zip(candidates, limits, strict=True)
    ]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("abc", min_size=1, max_size=16), min_size=1, max_size=25))
def test_length_and_bag_of_words_filters_preserve_edges(strings):
    texts = sorted(map(" ".join, strings), key=len)
    doc_ids = np.arange(len(strings))
    sequences = word_sequences(pa.array(texts))
    edges = find_spanning_edges(
        sequences.values.to_numpy(), sequences.offsets.to_numpy(), doc_ids, doc_ids, 0.8
    )
    assert edges == sorted(
        (cluster_id, doc_id)
        for doc_id, cluster_id, _ in brute_force_classes(texts)
        if cluster_id != doc_id
    )


@settings(deadline=None)
@given(st.lists(st.text("aBé😀\0 \n\t", max_size=12), max_size=6))
def test_word_hashes_match_iff_words_match(texts):
    hashes = word_sequences(pa.array(texts, pa.string())).to_pylist()
    words = [text.lower().split() for text in texts]
    pairs = {
        pair
        for lists in zip(words, hashes, strict=True)
        for pair in zip(*lists, strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_sketches_are_sensitive_to_edits_order_and_repetition():
    words = TextGenerator(2).words(2000)
    assert sketch_match_rate(words, words[:1500]) == pytest.approx(0.75**2, abs=0.05)
    assert sketch_match_rate(words, words[1000:] + words[:1000]) == pytest.approx(
        0.5, abs=0.05
    )
    assert sketch_match_rate(words, words * 4) == pytest.approx(0.25**2, abs=0.03)


@pytest.mark.parametrize(
    "limits", [{}, {BAND_WORDS.key: 1000}, {BAND_WORDS.key: 2500, **LARGE_TABLE_LIMITS}]
)
def test_clusters_match_brute_force(spark, crowded_texts, limits):
    texts, expected = crowded_texts
    with session_settings(spark, limits):
        assert as_multiset(
            find_duplicate_clusters(table(spark, TEXT_SCHEMA, enumerate(texts)))
        ) == as_multiset(expected)


def test_prunes_texts_sharing_only_a_passage_before_pairwise_comparison(
    spark, monkeypatch
):
    generator = TextGenerator(5)
    assign_pairs = near_duplicates._seats_for_all_meetings
    pool_sizes = []
    passage = generator.words(40)
    words = [passage + [generator.word() for _ in range(60)] for _ in range(2000)]
    # Both texts match an earlier text exactly at the similarity threshold.
    # The first shares only the passage's k-mers with its match.
    words.append(
        [
            generator.word() if i >= 40 and i % 3 == 0 else word
            for i, word in enumerate(words[900])
        ]
    )
    words.append(words[1500] + [generator.word() for _ in range(25)])

    def record_pool_sizes(members):
        pool_sizes.extend(
            row["count"] for row in members.groupBy("pool").count().collect()
        )
        return assign_pairs(members)

    monkeypatch.setattr(near_duplicates, "_seats_for_all_meetings", record_pool_sizes)
    with session_settings(spark, {BAND_WORDS.key: 2500}):
        clusters = find_duplicate_clusters(
            table(spark, TEXT_SCHEMA, enumerate(map(" ".join, words)))
        )
    assert as_multiset(clusters.filter("doc_id != class_id")) == as_multiset(
        [(2000, 900, 2), (2001, 1500, 2)]
    )
    # A band holds ten texts. Candidate pools of up to four bands, excluding the cluster
    # that identifies the pool, are too small to be worth pruning.
    assert max(pool_sizes) <= 42


def test_fetches_only_texts_with_matching_sketches_for_alignment(spark, monkeypatch):
    generator = TextGenerator(6)
    original_align = near_duplicates._align
    fetched_ids = []
    words = [generator.words(60) for _ in range(50)]
    words += [generator.edited(words[7], 2), words[8]]

    def record_fetched_ids(texts, assignments, similarity):
        fetched_ids.append(sorted(row.node for row in texts.collect()))
        return original_align(texts, assignments, similarity)

    monkeypatch.setattr(near_duplicates, "_align", record_fetched_ids)
    clusters = find_duplicate_clusters(
        table(spark, TEXT_SCHEMA, enumerate(map(" ".join, words)))
    )
    assert as_multiset(clusters.filter("doc_id != class_id")) == as_multiset(
        [(50, 7, 2), (51, 8, 2)]
    )
    assert fetched_ids == [[7, 50], [7, 50]]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    generator = TextGenerator(3)
    words_a = generator.words(50)
    words_b = generator.words(50)
    long_doc = generator.words(200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One Word"),
        (5, "one\tword "),
        (6, "two words"),
    ]
    rows += [
        (7, "twice"),
        (7, "twice"),
        (None, "twice"),
        (8, " ".join(long_doc)),
        (9, " ".join(generator.edited(long_doc, 300))),
    ]
    rows += [
        (10, " ".join(words_a)),
        (11, " ".join(words_a[:40])),
        (12, " ".join(words_b)),
    ]
    rows += [(13, " ".join(words_b[:39])), (14, " ".join(long_doc[:150_000]))]
    docs = with_conflicting_columns(table(spark, TEXT_SCHEMA, rows))

    cluster_ids = [1, 1, 1, 4, 4, 6, 7, 7, None, 8, 8, 10, 10, 12, 13, 14]
    expected = [
        (row[0], cluster_id, cluster_ids.count(cluster_id))
        for row, cluster_id in zip(rows, cluster_ids, strict=True)
    ]
    assert as_multiset(find_duplicate_clusters(docs)) == as_multiset(expected)

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert as_multiset(deduplicated.select("doc_id", "text")) == as_multiset(
        {row for row in rows if row[0] in cluster_ids}
    )
