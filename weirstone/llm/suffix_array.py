"""Suffix array construction by difference cover modulo 3 (Kärkkäinen and Sanders, 2003), and repeat detection."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from weirstone.llm.arrays import concat_ranges
from weirstone.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

PAIR_BATCH_SIZE = 2048


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. Symbols must be at least 1."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    n_mod0 = (size + 2) // 3
    # Positions 1 mod 3 may end with an empty sentinel suffix that separates their triple ranks from those of 2 mod 3.
    sample = np.concatenate([np.arange(1, 3 * n_mod0, 3), np.arange(2, size, 3)])
    order = _sort_sample(text, sample)
    sorted_sample = sample[order]
    rank = np.zeros(size + 3, np.int64)
    rank[sorted_sample] = np.arange(1, len(sample) + 1)
    nonsample = np.arange(0, size, 3)
    nonsample = nonsample[
        np.argsort(_pack_sort_keys(text[nonsample], rank[nonsample + 1]))
    ]
    return _merge_suffixes(text, rank, nonsample, sorted_sample[sorted_sample < size])


def _sort_sample(text: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Sort the sample suffixes by ranking their leading triples, recursing on the ranks if there are ties."""
    triples = _pack_sort_keys(text[sample], text[sample + 1], text[sample + 2])
    order = np.argsort(triples)
    triple_ranks = np.empty(len(sample), np.int64)
    triple_ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) > 0)
    return (
        order
        if triple_ranks[order[-1]] == len(sample)
        else build_suffix_array(triple_ranks)
    )


def _merge_suffixes(
    text: np.ndarray, rank: np.ndarray, nonsample: np.ndarray, sample: np.ndarray
) -> np.ndarray:
    """Merge two sorted suffix lists. Shifting any pair by one or two symbols puts both at ranked positions."""
    positions = np.arange(len(nonsample))
    residues = sample % 3
    for shift in (1, 2):
        suffixes = np.concatenate([nonsample, sample[residues == shift]])
        keys = _pack_sort_keys(
            *(text[step:][suffixes] for step in range(shift)), rank[shift:][suffixes]
        )
        positions += np.searchsorted(keys[len(nonsample) :], keys[: len(nonsample)])
    merged = np.full(len(nonsample) + len(sample), -1)
    merged[positions] = nonsample
    merged[merged < 0] = sample
    return merged


def _pack_sort_keys(keys: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Pack the columns into one integer sort key per row, preserving lexicographic order."""
    for column in columns:
        base = int(column.max()) + 1
        if (int(keys.max()) + 1) * base >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + column
    return keys


def find_window_starts(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted start positions of all repeated windows and of each distinct window's first occurrence.

    A window is ``length`` consecutive bytes within a single text.
    """
    is_valid_start = np.zeros(len(data), bool)
    is_valid_start[
        concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
    ] = True
    suffixes = build_suffix_array(data.astype(np.int64) + 1)
    suffixes = suffixes[is_valid_start[suffixes]]
    # Suffixes with the same prefix are adjacent. Checking its last bytes first cheaply rejects most other pairs.
    left, right = suffixes[:-1], suffixes[1:]
    for position in range(max(length - 3, 0), length):
        matches = data[position:][left] == data[position:][right]
        left, right = left[matches], right[matches]
    matches_next, matches_prev = np.zeros((2, len(data)), bool)
    for start in range(0, len(left), PAIR_BATCH_SIZE):
        prefixes = sliding_window_view(data, length)
        batch = slice(start, start + PAIR_BATCH_SIZE)
        equal = (prefixes[left[batch]] == prefixes[right[batch]]).all(axis=1)
        matches_next[left[batch][equal]] = matches_prev[right[batch][equal]] = True
    first_occurrences = np.minimum.reduceat(
        suffixes, np.flatnonzero(~matches_prev[suffixes])
    )
    return np.flatnonzero(matches_next | matches_prev), np.sort(first_occurrences)
