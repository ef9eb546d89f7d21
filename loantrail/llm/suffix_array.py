"""Suffix array and longest common prefix (LCP) array construction for a single shard.

Suffixes are sorted with SA-IS (Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost
Pure Induced-Sorting", 2009). LCP values are computed in text order (Kärkkäinen, Manzini and
Puglisi, "Permuted Longest-Common-Prefix Array", 2009).

Induced sorting starts from the sorted leftmost S-type (LMS) suffixes. These are sorted by prefix if
their first few bytes distinguish them, and otherwise recursively, in linear time on any text.
"""

from __future__ import annotations

import numpy as np

_PENDING = -1

# Per-suffix and average step limits before prefix sorting falls back to recursion.
_MOST_STEPS, _MEAN_STEPS = 128, 8


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes of a byte array, in lexicographic order."""
    text = np.zeros(len(data) + 1, np.uint16)
    text[:-1] = data
    text[:-1] += 1
    return _sort_suffixes(text, data)[1:] if len(data) else np.zeros(0, np.intp)


def compute_permuted_lcp(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, in text order, the LCP length of each suffix and its suffix array predecessor.

    If both are preceded by the same byte, the LCP is one less than at the previous position. Only
    the remaining (irreducible) positions are compared, eight bytes at a time.
    """
    size, words = len(data), read_uint64_windows(data)
    previous = np.empty(size, np.intp)
    previous[suffixes] = np.append(size, suffixes)[:-1]
    is_irreducible = (
        (np.roll(data, 1) != data[previous - 1]) | (previous == 0) | (previous == size)
    )
    is_irreducible[:1] = True

    match_ends = np.zeros(size, np.intp)
    starts = np.flatnonzero(is_irreducible)
    left, right = starts, previous[starts]
    while len(starts):
        diff_bits = words[left] ^ words[right]
        n_matched = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        n_matched = np.minimum(n_matched, size - np.maximum(left, right))
        match_ends[starts] = left + n_matched
        active = np.flatnonzero(n_matched == 8)
        starts = starts[active]
        left = left[active] + 8
        right = right[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1).copy()


def _sort_suffixes(text: np.ndarray, data: np.ndarray | None = None) -> np.ndarray:
    """Sort the suffixes of ``text``, which needs at least two symbols and a unique trailing zero.

    ``data``, if given, holds the bytes that ``text`` encodes and enables the prefix sort fast path.
    """
    is_s_type = _classify_suffix_types(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    if (
        data is not None
        and (seeds := _try_sort_by_prefixes(data, lms_positions[:-1])) is not None
    ):
        return _induced_sort(text, is_s_type, np.append(len(data), seeds))

    initial_order = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    sorted_lms = initial_order[is_lms[initial_order]]
    names = _substring_names(text, lms_positions, np.cumsum(is_lms)[sorted_lms] - 1)
    if names.max() < len(lms_positions) - 1:
        sorted_lms = lms_positions[_sort_suffixes(names)]
    return _induced_sort(text, is_s_type, sorted_lms)


def _try_sort_by_prefixes(data: np.ndarray, starts: np.ndarray) -> np.ndarray | None:
    """Sort suffixes by progressively longer prefixes; return None if ties remain at the limit."""
    words = read_uint64_windows(data)
    order = starts.copy()
    tied = np.arange(len(starts))
    group_ids = np.zeros(len(starts), np.uint64)
    depth, budget = 0, _MEAN_STEPS * len(starts)
    for _ in range(_MOST_STEPS):
        if not 0 < len(tied) <= budget:
            break
        suffixes = order[tied]
        group_bytes = (int(group_ids[-1]).bit_length() + 7) // 8
        keys = words.take(suffixes + depth, mode="clip").byteswap()
        if group_bytes:
            keys = group_ids << (64 - 8 * group_bytes) | keys >> (8 * group_bytes)
        key_order = keys.argsort()
        order[tied], keys = suffixes[key_order], keys[key_order]
        depth = depth + 8 - group_bytes
        budget = budget - len(tied)

        is_group_start = np.append(True, keys[1:] != keys[:-1])
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        tied = tied[is_tied]
        group_ids = np.cumsum(is_group_start[is_tied], dtype=np.uint64)
    return None if len(tied) else order


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Return the S-type mask. Suffixes in a run of equal symbols share the type of the last."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_run = text[run_ends] < text[1:][run_ends]
    return np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)


def _substring_names(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign each LMS substring a dense rank (its SA-IS name), given their sorted order."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    is_new = np.ones(len(starts), bool)
    candidates = np.flatnonzero(lengths[1:] == lengths[:-1])
    offset = 0
    while len(candidates):
        candidates = candidates[
            text[offset:][starts[candidates]] == text[offset:][starts[1:][candidates]]
        ]
        offset += 1
        is_full_match = lengths[candidates] == offset
        is_new[1:][candidates[is_full_match]] = False
        candidates = candidates[~is_full_match]
    ranks = np.cumsum(is_new) - 1
    names = np.empty(len(starts), np.min_scalar_type(ranks[-1]))
    names[order] = ranks
    return names


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Place the LMS seeds at the ends of their buckets, then induce L-type and S-type suffixes."""
    bucket_sizes = np.bincount(text)
    bucket_ends = np.cumsum(bucket_sizes)
    n_l_type = np.bincount(text[~is_s_type], minlength=len(bucket_sizes))
    type_counts = np.column_stack([n_l_type, bucket_sizes - n_l_type]).ravel()
    is_l_slot = np.repeat(np.tile([True, False], len(bucket_sizes)), type_counts)

    # Position zero has no predecessor, so it is a safe placeholder for slots that a pass skips.
    slots = np.where(is_l_slot, _PENDING, 0)
    symbols = text[seeds]
    shifts = bucket_ends - np.cumsum(np.bincount(symbols, minlength=len(bucket_sizes)))
    slots[shifts[symbols] + np.arange(len(seeds))] = seeds
    _induce(slots, text, np.append(False, ~is_s_type[:-1]), bucket_ends - bucket_sizes)

    slots[1:][~is_l_slot[1:]] = _PENDING
    slots = slots[::-1].copy()
    _induce(slots, text, np.append(False, is_s_type[:-1]), len(text) - bucket_ends)
    return slots[::-1]


def _induce(
    slots: np.ndarray,
    text: np.ndarray,
    should_induce: np.ndarray,
    bucket_heads: np.ndarray,
) -> None:
    """Scan the slots, appending the predecessor of each ``should_induce`` suffix to its bucket.

    All slots before the next pending one are final, so they are processed in one vectorised step.
    """
    position, lookahead = 0, 256
    while position < len(slots):
        ready = slots[position : position + lookahead]
        if ready[stop := ready.argmin()] == _PENDING:
            ready = ready[:stop]
        position += len(ready)
        lookahead = 4 * len(ready) + 1024

        suffixes = ready.compress(should_induce.take(ready)) - 1
        symbols = text.take(suffixes)
        order = symbols.argsort(kind="stable")
        symbols = symbols.take(order).astype(np.intp)
        # NumPy keeps the last value assigned to a repeated index. The first update subtracts the
        # rank of each symbol's first suffix; the second moves the head past its last suffix.
        ranks = np.arange(len(symbols))
        bucket_heads[symbols[::-1]] -= ranks[::-1]
        targets = bucket_heads.take(symbols) + ranks
        slots[targets] = suffixes.take(order)
        bucket_heads[symbols] = targets + 1
