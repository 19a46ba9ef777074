"""Text quality scoring with a Naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed word n-grams and word-shape n-grams. Shape features
generalise to out-of-vocabulary words. Each binary feature is scaled by its log-count ratio
between the classes, the vector is L2-normalised, and a linear model with hinge loss is
fitted by dual coordinate descent (Hsieh et al., 2008). Scores depend only on the text.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    count_if,
    explode,
    lit,
    xxhash64,
)

from reelmill.llm import arrays
from reelmill.llm.columns import as_column, row_struct
from reelmill.runtime.scratch import materialize

FEATURE_BITS = 20
NB_FEATURES = 1 << FEATURE_BITS

_WORD_NGRAMS = (1, 2)
_SHAPE_NGRAMS = (1, 2, 3)

# Character classes used in word shapes, one bit each. Non-ASCII bytes have no bit set.
_CHAR_CLASSES = (
    string.punctuation,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
)
_CHAR_CLASS_BITS = np.uint8(
    [
        sum((chr(byte) in chars) << bit for bit, chars in enumerate(_CHAR_CLASSES))
        for byte in range(256)
    ]
)
_PUNCTUATION_BIT = 1

# Chosen so that a text on the positive-class margin scores 0.95.
_SCORE_SLOPE = 3.0
_TOLERANCE = 0.01
_MAX_EPOCHS = 1000


@dataclass(frozen=True)
class QualityModel:
    """A log-count ratio and a weight per hashed n-gram. Takes 8 MiB regardless of training set size."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        (row,) = spark.read.parquet(path).toArrow().to_struct_array()
        return cls(
            row["ratios"].values.to_numpy(),
            row["weights"].values.to_numpy(),
            row["bias"].as_py(),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one Parquet row to a new directory, so later crawls can be scored consistently."""
        spark.createDataFrame(
            pa.table({name: [value] for name, value in vars(self).items()})
        ).write.parquet(path)

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a score from 0 to 1, where 0.5 or more means high quality. Null text is treated as empty.

        Scores rank texts by margin. They are not calibrated probabilities.
        """
        broadcast_params = spark.sparkContext.broadcast(vars(self))

        def quality_score(texts: pa.Array) -> pa.Array:
            return arrays.map_text_slices(
                QualityModel(**broadcast_params.value).score_texts, texts
            )

        return arrow_udf(quality_score, "double")(text)

    def score_texts(self, texts: pa.Array) -> pa.Array:
        features = ngram_features(texts)
        feature_ids = features.values.to_numpy()
        row_indices = arrays.parent_indices(features.offsets.to_numpy())
        values = _normalized_feature_values(self.ratios, feature_ids, row_indices)
        margins = (
            np.bincount(row_indices, values * self.weights[feature_ids], len(texts))
            + self.bias
        )
        return pa.array(0.5 + 0.5 * np.tanh(0.5 * _SCORE_SLOPE * margins))


def fit_quality_model(
    examples: DataFrame,
    text: Column | str = "text",
    label: Column | str = "quality",
    *,
    cost: float = 1.0,
    min_doc_freq: int = 3,
    sample_rows: int = 10_000,
    sample_features: int = 12_000_000,
) -> QualityModel:
    """Train on texts labelled 1 (high quality) or 0. Rows with a null or any other label are ignored.

    Log-count ratios are computed over all examples; n-grams found in fewer than ``min_doc_freq`` examples
    get a ratio of zero. Weights are fitted on a hash-based sample of at most ``sample_rows`` distinct
    examples with at most ``sample_features`` n-grams in total. ``cost`` is the SVM penalty (C) for margin
    violations. Null text is treated as empty. A model trained on a single class always predicts that
    class, and one trained on no examples scores every text 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return arrays.map_text_slices(ngram_features, texts)

    labelled = examples.select(
        as_column(text).alias("text"), as_column(label).cast("int").alias("label")
    )
    features = materialize(
        labelled.filter(col("label").isin(0, 1)).select(
            "label",
            xxhash64("text").alias("draw"),
            arrow_udf(extract_features, "array<int>")("text").alias("features"),
        )
    )
    ratios = _log_count_ratios(features, min_doc_freq)
    vectors, signed_labels = [], []
    for example in _bounded_sample(features, sample_rows, sample_features):
        ids = np.array(example.features, np.int32)
        ids = ids[ratios[ids] != 0]
        vectors.append(
            (
                ids,
                _normalized_feature_values(ratios, ids, np.zeros_like(ids)).astype(
                    np.float32
                ),
            )
        )
        signed_labels.append(2.0 * example.label - 1)
    weights, bias = dual_coordinate_descent(
        vectors, np.array(signed_labels), NB_FEATURES, cost
    )
    return QualityModel(ratios, weights.astype(np.float32), bias)


def filter_high_quality_documents(
    docs: DataFrame, model: QualityModel, text: Column | str = "text"
) -> DataFrame:
    """Return the rows that score at least 0.5, with their columns unchanged."""
    scored = docs.select(
        row_struct(), model.score(docs.sparkSession, text).alias("score")
    )
    return scored.filter(col("score") >= 0.5).select("row.*")


def ngram_features(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hashed n-grams of each text."""
    data, offsets = arrays.string_bytes(texts)
    starts, ends = arrays.word_spans(data, offsets)
    word_offsets = np.searchsorted(starts, offsets)
    word_hashes = arrays.span_hashes(data, starts, ends)
    shape_hashes = _word_shape_hashes(
        data,
        starts,
        ends,
        word_hashes + arrays.parent_indices(word_offsets).astype(np.uint64),
    )

    keys = []
    for tokens, ngram_sizes in (
        (word_hashes, _WORD_NGRAMS),
        (shape_hashes, _SHAPE_NGRAMS),
    ):
        for n in ngram_sizes:
            ngrams, ngram_offsets = arrays.ngram_hashes(tokens, word_offsets, n)
            keys.append(
                (arrays.parent_indices(ngram_offsets) << FEATURE_BITS)
                | (ngrams.view(np.int64) & (NB_FEATURES - 1))
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    feature_offsets = np.searchsorted(keys, np.arange(len(offsets)) << FEATURE_BITS)
    return pa.ListArray.from_arrays(
        feature_offsets.astype(np.int32), (keys & (NB_FEATURES - 1)).astype(np.int32)
    )


def dual_coordinate_descent(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    signed_labels: np.ndarray,
    num_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise ``(|w|^2 + b^2) / 2 + cost * hinge loss`` on sparse vectors.

    Each step sets one example's Lagrange multiplier to its optimum in [0, cost]. As a shrinking heuristic,
    examples that stay at a bound are skipped until the active set converges, and then all are rechecked.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    alphas = np.zeros(len(vectors))
    hessian_diag = [1.0 + values @ values for _, values in vectors]
    rng = np.random.default_rng(0)
    active_indices = all_indices = list(range(len(vectors)))
    for _ in range(_MAX_EPOCHS):
        updated_indices, max_gradient = [], 0.0
        for i in rng.permutation(active_indices):
            ids, values = vectors[i]
            gradient = signed_labels[i] * (weights[ids] @ values + bias) - 1.0
            new_alpha = min(max(alphas[i] - gradient / hessian_diag[i], 0.0), cost)
            if step := (new_alpha - alphas[i]) * signed_labels[i]:
                weights[ids] += step * values
                bias += step
                alphas[i] = new_alpha
                updated_indices.append(i)
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE and active_indices is all_indices:
            break
        active_indices = all_indices if max_gradient < _TOLERANCE else updated_indices
    return weights, float(bias)


def _word_shape_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, doc_word_keys: np.ndarray
) -> np.ndarray:
    """Hash each word's character classes, trailing punctuation and consecutive repeat count (capped at 2)."""
    class_bits = _CHAR_CLASS_BITS[data]
    class_masks = np.bitwise_or.reduceat(class_bits, starts).astype(np.int64)
    trailing_punct = np.where(
        class_bits[ends - 1] == _PUNCTUATION_BIT, data[ends - 1], 0
    ).astype(np.int64)
    repeat_counts = np.minimum(arrays.run_positions(doc_word_keys), 2)
    return arrays.mix64(class_masks << 16 | trailing_punct << 8 | repeat_counts + 1)


def _normalized_feature_values(
    ratios: np.ndarray, feature_ids: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    values = ratios[feature_ids].astype(np.float64)
    return (
        values
        / np.sqrt(np.maximum(np.bincount(row_indices, values * values), 1e-12))[
            row_indices
        ]
    )


def _log_count_ratios(features: DataFrame, min_doc_freq: int) -> np.ndarray:
    """Compute log-count ratios with add-one smoothing. Collects at most ``NB_FEATURES`` rows to the driver."""
    counts = (
        features.select("label", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(
            count_if(col("label") == 1).alias("good"),
            count_if(col("label") == 0).alias("bad"),
        )
        .filter(col("good") + col("bad") >= min_doc_freq)
        .toArrow()
    )
    pos_counts, neg_counts = (counts[name].to_numpy() + 1.0 for name in ("good", "bad"))
    ratios = np.zeros(NB_FEATURES, np.float32)
    ratios[counts["feature"].to_numpy()] = np.log(
        (pos_counts / pos_counts.sum()) / (neg_counts / neg_counts.sum())
    )
    return ratios


def _bounded_sample(
    features: DataFrame, max_rows: int, max_features: int
) -> Iterator[Row]:
    """Sample the examples with the lowest hashes. Sizes are collected first to keep the fetch within the limits."""
    sort_keys = ["draw", "label"]
    sizes = (
        features.select(*sort_keys, array_size("features").alias("size"))
        .distinct()
        .orderBy(sort_keys)
        .take(max_rows)
    )
    cumulative_sizes = accumulate(row.size for row in sizes)
    sampled_hashes = [
        row.draw
        for row, total in zip(sizes, cumulative_sizes, strict=True)
        if total <= max_features
    ]
    is_sampled = col("draw") <= sampled_hashes[-1] if sampled_hashes else lit(False)
    sample = features.filter(is_sampled).dropDuplicates(sort_keys).orderBy(sort_keys)
    return islice(sample.toLocalIterator(prefetchPartitions=True), len(sampled_hashes))
