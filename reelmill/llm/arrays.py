"""NumPy helpers shared by the executor-side code of several operators.

Nested lists use the Arrow layout: a flat ``values`` array, and ``offsets`` such that list
``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices of this size, since intermediate arrays need about 30 times as much memory.
SLICE_BYTES = 1 << 20

_HASH_BASE = 0x9E3779B97F4A7C15
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_text_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func`` to whole texts, ``SLICE_BYTES`` at a time. Nulls are passed as empty strings."""
    texts = texts.fill_null("")
    results = [
        func(texts[chunk])
        for chunk in slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
    ]
    return pa.concat_arrays(results) if results else func(texts)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_positions(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of consecutive equal values."""
    index = np.arange(len(values))
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return index - np.maximum.accumulate(index * is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to avalanche the bits of 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes, and their offsets. ``strings`` must not contain nulls."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word, splitting the texts on ASCII whitespace."""
    in_word = _IS_WORD_BYTE[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = in_word[boundaries[:-1]]
    return boundaries[:-1][is_word], boundaries[1:][is_word]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each span using prefix sums. Spans must be in ascending order."""
    hashes = np.empty(len(starts), np.uint64)
    for chunk in slice_by_size(np.diff(ends, prepend=0), SLICE_BYTES):
        first = int(starts[chunk][0])
        last = int(ends[chunk][-1])
        powers = np.cumprod(np.full(last - first, _HASH_BASE, np.uint64))
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(powers * data[first:last], out=sums[1:])
        aligned_sums = (
            sums[ends[chunk] - first] - sums[starts[chunk] - first]
        ) * powers[last - 1 - starts[chunk]]
        hashes[chunk] = aligned_sums * np.uint64(pow(_HASH_BASE, first - last, 2**64))
    return mix64(hashes + (ends - starts).astype(np.uint64))


def ngram_hashes(
    tokens: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes and their offsets for lists of token hashes.

    Lists are padded at both ends, so every token appears in ``n`` n-grams regardless of list length.
    """
    ngram_offsets = offsets + (n - 1) * np.arange(len(offsets))
    padded = np.zeros(ngram_offsets[-1] + n - 1, np.uint64)
    padded[np.arange(len(tokens)) + (n - 1) * (parent_indices(offsets) + 1)] = tokens
    hashes = np.full(ngram_offsets[-1], n, np.uint64)
    for i in range(n):
        hashes = hashes * np.uint64(_HASH_BASE) + padded[i : i + len(hashes)]
    return mix64(hashes), ngram_offsets
