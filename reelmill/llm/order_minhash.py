"""Order MinHash sketches of word sequences (Marcais et al., 2019).

Each word k-mer is labelled with its occurrence index so that repeats are counted separately. A sketch consists
of the few k-mers that rank lowest under one hash function, in the order they appear in the text. The smaller
the edit distance between two texts, the more likely they are to share a sketch.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from reelmill.llm import arrays

_RANKS_PER_BATCH = 1 << 18
_MAX_RANK = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class OrderMinHash:
    """Computes ``nb_sketches`` sketches per text, each from ``sketch_kmers`` k-mers of ``kmer_words`` words.

    With the defaults, two texts with k-mer Jaccard similarity J and their shared k-mers in the same order share
    at least one sketch with probability ``1 - (1 - J**2)**64``: 0.93 at 0.2, 0.998 at 0.3 and 1 - 1e-8 at 0.5.
    """

    kmer_words: int = 5
    sketch_kmers: int = 2
    nb_sketches: int = 64
    seed: int = 0

    def describe(self, text: Column | str) -> Column:
        """Return a struct with a 128-bit ``digest`` of the text's words, ``nb_words`` and the hashed ``sketches``."""

        def order_minhash(texts: pa.Array) -> pa.Array:
            return arrays.map_text_slices(self.describe_texts, texts)

        return arrow_udf(
            order_minhash, "digest binary, nb_words long, sketches array<long>"
        )(text)

    def describe_texts(self, texts: pa.Array) -> pa.StructArray:
        sequences = word_sequences(texts)
        words = sequences.values.to_numpy()
        offsets = sequences.offsets.to_numpy()
        kmers, kmer_offsets = arrays.ngram_hashes(words, offsets, self.kmer_words)
        occurrence_hashes = hash_occurrences(kmers, kmer_offsets).astype(np.uint32)

        salts = arrays.mix64(
            np.arange(1, self.nb_sketches + 1) + self.seed * self.nb_sketches
        )
        min_kmers = np.zeros(
            (len(texts), self.nb_sketches, self.sketch_kmers), np.uint64
        )
        for text_idx in np.flatnonzero(np.diff(kmer_offsets)):
            kmer_slice = slice(kmer_offsets[text_idx], kmer_offsets[text_idx + 1])
            min_kmers[text_idx] = kmers[kmer_slice][
                self._lowest_positions(occurrence_hashes[kmer_slice], salts)
            ]
        sketches = np.broadcast_to(salts, min_kmers.shape[:2])
        for kmer_idx in range(self.sketch_kmers):
            sketches = arrays.mix64(sketches + min_kmers[:, :, kmer_idx])

        digests = [
            xxhash.xxh3_128_digest(words[start:end])
            for start, end in zip(offsets, offsets[1:], strict=False)
        ]
        sketch_lists = pa.FixedSizeListArray.from_arrays(
            sketches.view(np.int64).ravel(), self.nb_sketches
        )
        columns = [
            pa.array(digests, pa.binary()),
            np.diff(offsets).astype(np.int64),
            sketch_lists.cast(pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(columns, ["digest", "nb_words", "sketches"])

    def _lowest_positions(
        self, occurrence_hashes: np.ndarray, salts: np.ndarray
    ) -> np.ndarray:
        """Return the sorted positions of the lowest-ranked k-mers for each hash function (an odd multiplier)."""
        multipliers = salts.astype(np.uint32) | 1
        positions = np.empty((self.nb_sketches, self.sketch_kmers), np.int64)
        batch_size = max(1, _RANKS_PER_BATCH // len(occurrence_hashes))
        for start in range(0, self.nb_sketches, batch_size):
            ranks = np.multiply.outer(
                multipliers[start : start + batch_size], occurrence_hashes
            )
            for kmer_idx in range(self.sketch_kmers):
                min_positions = positions[start : start + batch_size, kmer_idx] = (
                    ranks.argmin(axis=1)
                )
                ranks[np.arange(len(ranks)), min_positions] = _MAX_RANK
        positions.sort(axis=1)
        return positions


def word_sequences(texts: pa.Array) -> pa.ListArray:
    """Split each text into lower-cased words and return them as non-negative 63-bit hashes."""
    data, offsets = arrays.string_bytes(pc.utf8_lower(texts))
    starts, ends = arrays.word_spans(data, offsets)
    words = (arrays.span_hashes(data, starts, ends) >> np.uint64(1)).view(np.int64)
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), words
    )


def hash_occurrences(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each value with its occurrence index: the number of equal values before it in the same list."""
    values = values.view(np.uint64)
    group_keys = values + arrays.parent_indices(offsets).view(np.uint64)
    order = np.argsort(group_keys, kind="stable")
    occurrences = np.empty(len(values), np.uint64)
    occurrences[order] = arrays.run_positions(group_keys[order])
    return arrays.mix64(values + occurrences)
