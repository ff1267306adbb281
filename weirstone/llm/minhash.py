"""Executor-side near-duplicate detection: shingling, MinHash signatures, and pair matching within a posting list."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from weirstone.llm.arrays import (
    GOLDEN,
    between,
    flatten_bytes,
    hash_spans,
    hash_windows,
    is_whitespace,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
    split_batches,
    find_word_spans,
)
from weirstone.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# A set of signature coordinates is stored as a single 64-bit mask.
SIGNATURE_LENGTH = 64
PAIR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts are near-duplicates if their ``words``-word shingle sets have Jaccard similarity >= ``percent``.

    MinHash misses a pair exactly at the threshold with probability below ``miss_chance``, and more similar pairs
    far less often. Each tile holds about ``block_documents`` texts or ``block_shingles`` shingles per side; these
    two settings bound memory usage and do not affect the result.
    """

    percent: int = 80
    words: int = 5
    miss_chance: float = 1e-7
    block_documents: int = 1024
    block_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and self.words > 0 and self.min_matches > 0):
            raise ValueError(
                f"{SIGNATURE_LENGTH} coordinates cannot find the pairs of {self}"
            )

    @property
    def min_matches(self) -> int:
        """The most matching coordinates that can be required within ``miss_chance``, from the binomial CDF."""
        p, n = self.percent / 100, SIGNATURE_LENGTH
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_chance for probability in cdf)


def build_shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text as a flat array with offsets."""
    data, offsets = flatten_bytes(texts)
    starts, ends, word_offsets = find_word_spans(~is_whitespace(data), offsets)
    lowercased = data | (between(data, ord("A"), ord("Z")).view(np.uint8) << 5)
    # Zero-pad each text so that one with too few words still produces a single shingle.
    padded = np.insert(
        hash_spans(lowercased, starts, ends), np.repeat(word_offsets[1:], words - 1), 0
    )
    word_counts = np.diff(word_offsets)
    shingle_offsets = lengths_to_offsets(
        np.maximum(word_counts - words + 1, word_counts > 0)
    )
    padded_starts = word_offsets[:-1] + (words - 1) * np.arange(len(texts))
    hashes = hash_windows(padded, words)[
        concat_ranges(padded_starts, np.diff(shingle_offsets))
    ]
    for start, stop in pairwise(shingle_offsets.tolist()):
        hashes[start:stop].sort()
    distinct_indices = find_run_starts(hashes, parent_indices(shingle_offsets))
    return hashes[distinct_indices], np.searchsorted(distinct_indices, shingle_offsets)


def sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Yield the shingle count, 128-bit shingle set fingerprint and MinHash signature of each keyed text."""
    multipliers = (
        mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64) * GOLDEN) | 1
    )
    for batch in split_batches(batches, "text"):
        hashes, offsets = build_shingle_sets(batch["text"], words)
        non_empty = np.flatnonzero(np.diff(offsets))
        signatures = np.zeros((len(batch), SIGNATURE_LENGTH), np.uint64)
        for coordinate, multiplier in enumerate(multipliers):
            signatures[non_empty, coordinate] = np.minimum.reduceat(
                hashes * multiplier, offsets[non_empty]
            )
        signature_array = pa.FixedSizeListArray.from_arrays(
            signatures.view(np.int64).ravel(), SIGNATURE_LENGTH
        )
        yield pa.record_batch(
            {
                "row_key": batch["row_key"],
                "n_shingles": np.diff(offsets),
                "fingerprint": [
                    xxhash.xxh3_128_digest(hashes[start:stop])
                    for start, stop in pairwise(offsets)
                ],
                "signature": signature_array.cast(pa.list_(pa.int64())),
            }
        )


def find_candidate_pairs(
    tile: pa.RecordBatch, percent: int, min_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that match on at least ``min_matches`` coordinates and share no shorter posting list.

    A tile is a posting list or two blocks of one. ``remaining`` is a bitmask of the coordinates of this list and of
    the document's longer lists. Those lists are never scanned; they are probed by comparing signatures. A pair is
    pruned before probing if it is already in one component, if its set sizes or remaining coordinates rule it out,
    or if both rows have the tile's median value at the coordinate of a shorter list.
    """
    component, size, side = (
        tile[name].to_numpy() for name in ("component", "n_shingles", "side")
    )
    remaining = tile["remaining"].to_numpy().view(np.uint64)
    signatures = tile["signature"].flatten().to_numpy().reshape(-1, SIGNATURE_LENGTH)
    median_mask = (
        _signature_match_mask(signatures, np.sort(signatures, axis=0)[len(tile) // 2])
        & ~remaining
    )
    a = np.flatnonzero(side <= 0)[:, None]
    b = np.flatnonzero(side >= 0)
    should_probe = (
        ((a < b) | (side[b] > 0))
        & (component[a] != component[b])
        & (median_mask[a] & median_mask[b] == 0)
        & (np.bitwise_count(remaining[a] & remaining[b]) >= min_matches)
        & (100 * size[a] >= percent * size[b])
        & (100 * size[b] >= percent * size[a])
    )
    a_indices, b_indices = np.nonzero(should_probe)
    left = a[a_indices, 0]
    right = b[b_indices]
    is_candidate = np.zeros(len(a_indices), bool)
    for start in range(0, len(left), PAIR_BATCH_SIZE):
        chunk = slice(start, start + PAIR_BATCH_SIZE)
        matches = _signature_match_mask(
            signatures[left[chunk]], signatures[right[chunk]]
        )
        is_candidate[chunk] = (np.bitwise_count(matches) >= min_matches) & (
            matches & ~remaining[left[chunk]] == 0
        )
    return left[is_candidate], right[is_candidate]


def _signature_match_mask(
    signatures: np.ndarray, other_signatures: np.ndarray
) -> np.ndarray:
    return np.packbits(signatures == other_signatures, bitorder="little").view("<u8")


def find_verified_components(
    tile: pa.RecordBatch, similarity: SimilaritySettings, min_matches: int
) -> np.ndarray:
    """Return each row's minimum component id after exact Jaccard checks on candidates not already connected."""
    left, right = find_candidate_pairs(tile, similarity.percent, min_matches)
    hashes, offsets = build_shingle_sets(tile["text"], similarity.words)
    vocabulary, shingle_ids = np.unique(hashes, return_inverse=True)
    sizes = np.diff(offsets)
    labels = tile["component"].to_numpy().copy()
    in_row = np.zeros(len(vocabulary), bool)
    for start, stop in pairwise([*find_run_starts(left).tolist(), len(left)]):
        row, candidates = left[start], right[start:stop]
        if not len(candidates := candidates[labels[candidates] != labels[row]]):
            continue
        row_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
        in_row[row_shingles] = True
        hits = in_row[
            shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_row[row_shingles] = False
        overlap = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        if len(
            verified := candidates[
                100 * overlap
                >= similarity.percent * (sizes[row] + sizes[candidates] - overlap)
            ]
        ):
            labels_to_merge = np.append(labels[verified], labels[row])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
