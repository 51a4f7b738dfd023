"""Build per-shard suffix arrays and merge their sorted runs across shards."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from haulbook.llm.batches import mark_group_starts, concat_ranges, runs

# Two ranks and a position are packed into 64 bits, so each refinement pass is a plain integer sort.
_POSITION_BITS = 21
MAX_SHARD_BYTES = (1 << _POSITION_BITS) - 1


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the offsets of all suffixes, sorted by their first ``depth`` bytes and then by position.

    Uses prefix doubling (Larsson and Sadakane, "Faster suffix sorting", 2007), where a suffix's
    rank is its group's position in the array. Each pass sorts only the groups that still have ties,
    by the rank of the suffix ``step`` bytes ahead, which doubles the sorted prefix length.
    """
    size = len(text)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes.")
    prefix_length = min(4, depth)
    symbols = np.append(text.astype(np.int64) + 1, np.zeros(prefix_length, np.int64))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys = keys << 9 | symbols[shift : shift + size]

    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size)
    while len(slots):
        keys = np.sort(keys << _POSITION_BITS | suffixes)
        suffix_array[slots] = suffixes = keys & MAX_SHARD_BYTES
        if prefix_length >= depth:
            break
        is_group_start = mark_group_starts(keys >> _POSITION_BITS)
        rank[suffixes] = np.maximum.accumulate(slots * is_group_start) + 1
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        step = min(prefix_length, depth - prefix_length)
        keys = (
            rank[suffixes].astype(np.int64) << _POSITION_BITS
            | rank[np.minimum(suffixes + step, size)]
        )
        prefix_length += step
    return suffix_array


def compute_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) with its predecessor, capped at ``depth``.

    Following Kasai et al. (2001), each match is reused for the next position in text order: if a
    suffix and its predecessor share their first byte and are still adjacent after advancing one
    byte, the LCP there is one byte shorter. Only one pair in each such chain has to be compared.
    """
    size = len(text)
    predecessor = np.full(size, size)
    predecessor[suffix_array[1:]] = suffix_array[:-1]
    is_chained = np.zeros(size, bool)
    is_chained[:-1] = predecessor[1:] == predecessor[:-1] + 1
    is_chained &= text == text.take(predecessor, mode="clip")
    chain_ends = np.flatnonzero(~is_chained)
    match_ends = chain_ends + _count_matching_bytes(
        text, chain_ends, predecessor[chain_ends], depth
    )
    lcp = np.repeat(match_ends, np.diff(chain_ends, prepend=-1)) - np.arange(size)
    return np.minimum(lcp, depth)[suffix_array]


def find_first_occurrences(
    text: np.ndarray, is_start: np.ndarray, length: int
) -> np.ndarray:
    """Return the first valid offset of each distinct ``length``-byte substring, in suffix order."""
    suffix_array = build_suffix_array(text, length)
    substring_ids = np.cumsum(compute_lcp_array(text, suffix_array, length) < length)
    is_valid = is_start[suffix_array]
    return suffix_array[is_valid][mark_group_starts(substring_ids[is_valid])]


def merge_runs(
    text: np.ndarray,
    starts: np.ndarray,
    run_ids: np.ndarray,
    run_keys: np.ndarray,
    length: int,
) -> np.ndarray:
    """Merge sorted runs by key and return a mask of the suffixes not found in an earlier run.

    Suffix ``i`` starts at ``starts[i]`` and belongs to run ``run_ids[i]``. Runs must be grouped by
    key, earliest first. Adjacent runs are merged pairwise until one remains per key: each suffix of
    the later run is looked up in the earlier run by binary search and inserted if it is missing.
    Suffixes are prefixed with their pair id so that a single search covers all pairs.
    """
    first_runs, n_runs = runs(run_keys)
    run_ranks = concat_ranges(np.zeros_like(n_runs), n_runs)[run_ids]
    first_run = np.repeat(first_runs, n_runs)[run_ids]
    group_sizes = np.repeat(n_runs, n_runs)[run_ids]
    windows = sliding_window_view(text, length)

    def build_search_keys(suffixes: np.ndarray, width: int) -> np.ndarray:
        pair_ids = first_run[suffixes] + run_ranks[suffixes] // (2 * width)
        prefixes = pair_ids.astype(">u4").view(np.uint8).reshape(-1, 4)
        return (
            np.hstack([prefixes, windows[starts[suffixes]]])
            .view(f"S{length + 4}")
            .ravel()
        )

    is_new = np.ones(len(starts), bool)
    merged, width = np.arange(len(starts)), 1
    while len(merged := merged[group_sizes[merged] > width]):
        is_later = run_ranks[merged] & width > 0
        earlier = merged[~is_later]
        later = merged[is_later]
        earlier_keys = build_search_keys(earlier, width)
        later_keys = build_search_keys(later, width)
        insertion_points = np.searchsorted(earlier_keys, later_keys)
        is_duplicate = earlier_keys.take(insertion_points, mode="clip") == later_keys
        is_new[later[is_duplicate]] = False
        merged = np.insert(
            earlier, insertion_points[~is_duplicate], later[~is_duplicate]
        )
        width *= 2
    return is_new


def _count_matching_bytes(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Compare pairs of suffixes eight bytes at a time until they differ or ``depth`` is reached."""
    padded = np.append(text, np.zeros(depth + 8, np.uint8))
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    match_lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    for shift in range(0, depth, 8):
        diff_bits = (
            words[left[active_pairs] + shift] ^ words[right[active_pairs] + shift]
        )
        match_lengths[active_pairs] += (
            np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        )
        active_pairs = active_pairs[diff_bits == 0]
    return np.minimum(match_lengths, len(text) - np.maximum(left, right))
