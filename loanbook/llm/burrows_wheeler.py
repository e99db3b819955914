"""Suffix array and longest common prefix (LCP) array for one shard, using its Burrows-Wheeler transform.

Follows Beller, Gog, Ohlebusch and Schnattinger (2013), "Computing the longest common prefix array
based on the Burrows-Wheeler transform", with LCP values capped at a threshold. Texts are arrays of
symbols below 512, terminated by a unique 0 sentinel.
"""

import numpy as np

from loanbook.llm.arrays import concat_ranges, run_lengths, run_starts

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(symbols)
    keys = np.zeros(size, np.int64)
    for shift in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys[: max(size - shift, 0)] |= symbols[shift:]

    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)
    tied_rows = np.arange(size)
    prefix_length = _SYMBOLS_PER_KEY
    while len(tied_rows):
        order = np.argsort(keys)
        tied_suffixes = suffix_array[tied_rows][order]
        suffix_array[tied_rows] = tied_suffixes
        starts = run_starts(keys[order])
        lengths = run_lengths(starts, len(tied_rows))
        rank[tied_suffixes] = np.repeat(tied_rows[starts], lengths)
        still_tied = np.repeat(lengths > 1, lengths)
        tied_rows = tied_rows[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        keys = rank[tied_suffixes] * size + rank[tied_suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix with its predecessor, capped at ``threshold``.

    Suffixes with a common prefix form an interval of rows. Each pass uses backward search to extend
    the intervals by every symbol that precedes their prefix. A boundary first reached in pass ``n``
    separates suffixes with an LCP of exactly ``n``, and only intervals that reach a new boundary are
    extended further. Boundaries not reached within ``threshold`` passes lie inside a long repeat.
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[order] = np.arange(size)
    same_symbol = np.diff(bwt[order]) == 0
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    prev_occurrence[order[1:][same_symbol]] = order[:-1][same_symbol]
    next_occurrence[order[:-1][same_symbol]] = order[1:][same_symbol]

    lcp = np.full(size + 1, threshold, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(threshold):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # A symbol's first and last occurrences in an interval map to the extended interval's bounds.
        first_rows = rows[prev_occurrence[rows] < np.repeat(starts, widths)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(ends, widths)]
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        is_new_boundary = lcp[ends] == threshold
        starts = starts[is_new_boundary]
        ends = ends[is_new_boundary]
        lcp[ends] = length
    return lcp[:size]
