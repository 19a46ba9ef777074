"""Bounded edit distance checks and similarity clustering for word sequences."""

from collections.abc import Iterator

import numpy as np

from reelmill.llm import arrays
from reelmill.llm.order_minhash import hash_occurrences

_MATCH_WINDOW = 32
_WORDS_PER_BATCH = 1 << 18
_SEQUENCES_PER_BATCH = 256
_BAG_HASH_BUCKETS = 1 << 20
_COARSE_BUCKETS_PER_WORD = 4
_FLOAT32_MAX_EXACT_INT = 1 << 24
_UNREACHED = -(1 << 40)


def max_edit_distance(longer_length: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return the largest edit count for which ``1 - edits / longer_length`` is at least ``min_similarity``."""
    return np.floor((1 - min_similarity) * longer_length + 1e-9).astype(np.int64)


def within_edit_distance(
    query: np.ndarray, candidates: list[np.ndarray], max_edits: np.ndarray
) -> np.ndarray:
    """Check whether each candidate's Levenshtein distance to ``query`` is at most its ``max_edits``.

    Uses banded diagonal alignment (Ukkonen, 1985), vectorized over all pairs. ``frontier`` holds the furthest
    position in ``query`` reached on each diagonal at the current edit count. The band includes only reachable
    diagonals from which the end is within the remaining edit budget. A fast path accepts many duplicates
    using only the start and end diagonals. Word ids must be non-negative.
    """
    lengths = np.array([len(candidate) for candidate in candidates])
    # Pad with two distinct sentinels so every run of matches stops at the end of either sequence.
    left = np.concatenate([query, np.full(_MATCH_WINDOW, -1)])
    padding = np.full(_MATCH_WINDOW, -2)
    right = np.concatenate(
        [part for candidate in candidates for part in (candidate, padding)]
    )
    starts = arrays.lengths_to_offsets(lengths + _MATCH_WINDOW)[:-1]
    end_diagonals = lengths - len(query)

    is_within = (
        np.array([_single_gap_edit_cost(query, candidate) for candidate in candidates])
        <= max_edits
    )
    active_pairs = np.flatnonzero(~is_within & (np.abs(end_diagonals) <= max_edits))
    frontier = np.zeros((len(active_pairs), 1), np.int64)
    low = 0
    high = 0
    edits = 0
    while len(active_pairs):
        diagonals = np.arange(low, high + 1)
        ends = np.minimum(len(query), lengths[active_pairs, None] - diagonals)
        frontier = np.minimum(frontier, ends)
        _extend_diagonals(
            frontier,
            (frontier >= 0) & (frontier < ends),
            left,
            right,
            starts[active_pairs, None] + diagonals,
        )

        is_aligned = (
            (frontier == len(query)) & (diagonals == end_diagonals[active_pairs, None])
        ).any(axis=1)
        is_within[active_pairs[is_aligned]] = True
        edits += 1
        is_active = ~is_aligned & (max_edits[active_pairs] >= edits)
        active_pairs = active_pairs[is_active]

        prev_frontier = np.full((len(active_pairs), len(diagonals) + 4), _UNREACHED)
        prev_frontier[:, 2:-2] = frontier[is_active]
        next_frontier = np.maximum(
            np.maximum(prev_frontier[:, 1:-1], prev_frontier[:, 2:]) + 1,
            prev_frontier[:, :-2],
        )
        remaining_edits = max_edits[active_pairs] - edits
        first_diagonal = low - 1
        low = max(
            first_diagonal,
            (end_diagonals[active_pairs] - remaining_edits).min(initial=high + 1),
        )
        high = min(
            high + 1, (end_diagonals[active_pairs] + remaining_edits).max(initial=low)
        )
        frontier = next_frontier[:, low - first_diagonal : high - first_diagonal + 1]
    return is_within


def find_spanning_edges(
    words: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    sides: np.ndarray,
    min_similarity: float,
) -> list[tuple[int, int]]:
    """Return label pairs that connect all similar sequences on different ``sides`` without listing every match.

    Sequences must be sorted by ascending length. Alignment is skipped for pairs whose labels are already
    connected, or whose lengths or bags of words alone differ by more than the allowed edit distance.
    """
    lengths = np.diff(offsets)
    max_edits = max_edit_distance(lengths, min_similarity)
    min_overlap = lengths - max_edits
    sequences = np.split(words, offsets[1:-1])
    bags = np.split(
        (hash_occurrences(words, offsets) % np.uint64(_BAG_HASH_BUCKETS)).astype(
            np.int32
        ),
        offsets[1:-1],
    )
    in_query_bag = np.zeros(_BAG_HASH_BUCKETS, np.uint8)

    components = labels.copy()
    for query_idx, all_candidates in _find_candidate_pairs(bags, lengths, min_overlap):
        candidates = all_candidates[
            (components[all_candidates] != components[query_idx])
            & (sides[all_candidates] != sides[query_idx])
        ]
        for batch_slice in arrays.slice_by_size(lengths[candidates], _WORDS_PER_BATCH):
            batch = candidates[batch_slice]
            # Hash collisions can only overestimate the overlap, so there are no false negatives.
            in_query_bag[bags[query_idx]] = 1
            hits = in_query_bag.take(np.concatenate([bags[idx] for idx in batch]))
            in_query_bag[bags[query_idx]] = 0
            overlap = np.add.reduceat(
                hits, arrays.lengths_to_offsets(lengths[batch])[:-1], dtype=np.int32
            )
            batch = batch[
                (overlap >= min_overlap[batch])
                & (components[batch] != components[query_idx])
            ]
            if len(batch):
                matches = batch[
                    within_edit_distance(
                        sequences[query_idx],
                        [sequences[idx] for idx in batch],
                        max_edits[batch],
                    )
                ]
                merged_labels = components[np.append(matches, query_idx)]
                components[np.isin(components, merged_labels)] = merged_labels.min()
    return sorted(
        {
            (int(new), int(old))
            for new, old in zip(components, labels, strict=True)
            if new != old
        }
    )


def _find_candidate_pairs(
    bags: list[np.ndarray], lengths: np.ndarray, min_overlap: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each sequence index with the indices of later sequences that may meet their ``min_overlap`` with it.

    Bags are hashed into a few buckets per word, so one matrix product gives upper bounds on the overlaps for a
    whole block of sequences. Collisions can only overestimate an overlap.
    """
    window_ends = np.searchsorted(min_overlap, lengths, side="right")
    start = np.count_nonzero(lengths == 0)
    while start < len(lengths):
        end = min(
            window_ends[start],
            start + min(_SEQUENCES_PER_BATCH, _WORDS_PER_BATCH // lengths[start] + 1),
        )
        window = slice(start + 1, window_ends[end - 1])
        if len(candidates := np.arange(window.start, window.stop)):
            num_buckets = min(
                _COARSE_BUCKETS_PER_WORD * int(lengths[end - 1]), _BAG_HASH_BUCKETS
            )
            occupancy = np.minimum(_bucket_counts(bags[start:end], num_buckets), 1)
            batch_slices = arrays.slice_by_size(lengths[window], _WORDS_PER_BATCH)
            overlap = np.hstack(
                [
                    occupancy @ _bucket_counts(bags[window][batch_slice], num_buckets).T
                    for batch_slice in batch_slices
                ]
            )
            for query_idx, meets_threshold in enumerate(
                overlap >= np.minimum(min_overlap[window], _FLOAT32_MAX_EXACT_INT),
                start,
            ):
                yield query_idx, candidates[meets_threshold & (candidates > query_idx)]
        start = end


def _bucket_counts(bags: list[np.ndarray], num_buckets: int) -> np.ndarray:
    return np.array(
        [np.bincount(bag % num_buckets, minlength=num_buckets) for bag in bags],
        np.float32,
    )


def _single_gap_edit_cost(left: np.ndarray, right: np.ndarray) -> int:
    """Return the minimum alignment cost with substitutions and at most one gap, an upper bound on edit distance."""
    length = min(len(left), len(right))
    prefix_mismatches = left[:length] != right[:length]
    suffix_mismatches = left[len(left) - length :] != right[len(right) - length :]
    edits_saved = np.cumsum(
        suffix_mismatches.view(np.int8) - prefix_mismatches.view(np.int8)
    ).max(initial=0)
    return (
        abs(len(left) - len(right)) + np.count_nonzero(suffix_mismatches) - edits_saved
    )


def _extend_diagonals(
    frontier: np.ndarray,
    is_active: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    shifts: np.ndarray,
) -> None:
    """Advance the active cells of ``frontier`` in place while ``left[i]`` equals ``right[i + shift]``."""
    rows = frontier.reshape(-1)
    shifts = shifts.reshape(-1)
    matches = left.take(rows, mode="clip") == right.take(rows + shifts, mode="clip")
    cells = np.flatnonzero(is_active.reshape(-1) & matches)
    window_offsets = np.arange(_MATCH_WINDOW)
    while len(cells):
        positions = rows[cells, None] + window_offsets
        mismatches = left[positions] != right[positions + shifts[cells, None]]
        has_mismatch = mismatches.any(axis=1)
        rows[cells] += np.where(has_mismatch, mismatches.argmax(axis=1), _MATCH_WINDOW)
        cells = cells[~has_mismatch]
