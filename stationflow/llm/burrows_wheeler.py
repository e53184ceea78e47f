"""Find long repeated substrings in a block of text using the Burrows-Wheeler transform (BWT)."""

from __future__ import annotations

import numpy as np

from stationflow.llm.arrays import concat_ranges

_SYMBOL_BITS = 9
_FIRST_DEPTH = 4


def find_repeated_positions(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions in ``data`` where a repeated substring of ``length`` bytes starts.

    ``offsets`` mark the text boundaries. A separator after each text prevents substrings within a text from
    matching those that cross a boundary. The result is undefined for substrings that cross a boundary.
    """
    symbols = np.append(
        np.insert(data.astype(np.uint16) + 2, offsets[1:], 1), np.uint16(0)
    )
    suffix_array = build_suffix_array(symbols, length)
    is_match = build_lcp_array(symbols[suffix_array - 1], length) == length
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[suffix_array] = is_match[:-1] | is_match[1:]
    return is_repeated[symbols > 1]


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Build the longest common prefix (LCP) array from the BWT, capped at ``limit`` and with 0 at both ends.

    Uses the breadth-first search of Beller, Gog, Ohlebusch and Schnattinger ("Computing the longest common
    prefix array based on the Burrows-Wheeler transform", 2013). Level ``k`` holds intervals of suffixes that
    share ``k`` symbols. Extending an interval backwards by each preceding symbol gives intervals of level
    ``k + 1``. If one of these ends at an unvisited boundary, the LCP there is exactly ``k``. Values are assigned
    in increasing order, so the search can stop at ``limit``: unvisited entries have an LCP of at least ``limit``.
    """
    size = len(bwt)
    sort_order = np.argsort(bwt, kind="stable").astype(np.int32)
    is_same_symbol = np.diff(bwt[sort_order]) == 0
    # For each row, compute the LF mapping and the previous and next occurrences of its symbol.
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[sort_order] = np.arange(size)
    prev_occurrence[sort_order] = np.append(
        -1, np.where(is_same_symbol, sort_order[:-1], -1)
    )
    next_occurrence[sort_order] = np.append(
        np.where(is_same_symbol, sort_order[1:], size), size
    )

    lcp = np.full(size + 1, limit, np.min_scalar_type(limit))
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for level in range(limit):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # The new intervals are disjoint, so sorting starts and ends independently pairs them correctly.
        first_rows = rows.compress(prev_occurrence.take(rows) < starts.repeat(widths))
        last_rows = rows.compress(next_occurrence.take(rows) >= ends.repeat(widths))
        starts = np.sort(lf_mapping.take(first_rows))
        ends = np.sort(lf_mapping.take(last_rows)) + 1
        is_unvisited = lcp.take(ends) == limit
        starts = starts.compress(is_unvisited)
        ends = ends.compress(is_unvisited)
        if not len(ends):
            break
        lcp[ends] = level
    return lcp


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``symbols`` must end with a unique 0 sentinel.

    Suffixes sharing their first ``depth`` symbols may be in any order, which does not affect searches to that depth.
    """
    size = len(symbols)
    index_bits = size.bit_length()
    padded = np.append(symbols, np.zeros(_FIRST_DEPTH, np.uint16))
    keys = np.zeros(size, np.int64)
    for shift in range(_FIRST_DEPTH):
        keys = keys << _SYMBOL_BITS | padded[shift : shift + size]
    suffix_array, ranks = np.empty((2, size), np.int32)
    rows = suffixes = np.arange(size)
    sorted_depth = _FIRST_DEPTH
    while len(rows):
        keys, suffixes = _sort_key_value_pairs(keys, suffixes, index_bits)
        suffix_array[rows] = suffixes
        if sorted_depth >= depth:
            break
        is_run_start = np.ones(len(rows) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_run_start[1:-1])
        ranks[suffixes] = group_ranks = np.maximum.accumulate(rows * is_run_start[:-1])
        tied_indices = np.flatnonzero(~(is_run_start[:-1] & is_run_start[1:]))
        rows = rows.take(tied_indices)
        suffixes = suffixes.take(tied_indices)
        keys = group_ranks.take(tied_indices) << index_bits | ranks[sorted_depth:].take(
            suffixes
        )
        sorted_depth *= 2
    return suffix_array


def _sort_key_value_pairs(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    if int(keys.max()).bit_length() + value_bits > 63:
        sort_order = np.argsort(keys)
        return keys[sort_order], values[sort_order]
    # Sorting pairs packed into single integers is several times faster than argsort.
    packed = keys << value_bits | values
    packed.sort()
    return packed >> value_bits, packed & (1 << value_bits) - 1
