"""Pack documents into training sequences using bounded-space online best-fit bin packing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    struct,
)

from weirstone.llm.arrays import (
    to_binary_array,
    giving_memory_back,
    lengths_to_offsets,
    parent_indices,
    local_indices,
)
from weirstone.llm.corpus import sanitise_text
from weirstone.llm.vocabulary import Tokeniser, Vocabulary
from weirstone.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, sequence_id bigint, offset bigint, ids binary"
# A sequence id uses this many low bits for a per-partition counter, and the high bits for the partition id.
PARTITION_SHIFT = 36


class OpenBins:
    """A pool of at most ``limit`` open bins. Bit n of ``occupied`` is set if some bin has exactly n free slots."""

    def __init__(self, capacity: int, limit: int, first_id: int = 0):
        self.capacity = capacity
        self.limit = limit
        self.next_id = first_id
        self.by_free_space: list[list[int]] = [[] for _ in range(capacity)]
        self.occupied = self.count = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin, and return the bin id and the item's offset within it.

        If no bin fits, open a new one, permanently closing the fullest bin if needed to stay within ``limit``.
        """
        if fit_mask := self.occupied >> size:
            free_space = size + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self.count == self.limit and size < self.capacity:
                self._take(_lowest_set_bit(self.occupied))
            bin_id, free_space = self.next_id, self.capacity
            self.next_id += 1
        if remaining := free_space - size:
            self.by_free_space[remaining].append(bin_id)
            self.occupied |= 1 << remaining
            self.count += 1
        return bin_id, self.capacity - free_space

    def place_all(self, sizes: np.ndarray) -> np.ndarray:
        """Place ``limit`` items at a time, largest first so small ones fill the gaps. Return bin ids and offsets."""
        order = np.lexsort((-sizes, np.arange(len(sizes)) // self.limit))
        placements = np.empty((len(sizes), 2), np.int64)
        placements[order] = [self.place(size) for size in sizes[order].tolist()]
        return placements

    def _take(self, free_space: int) -> int:
        bins = self.by_free_space[free_space]
        if len(bins) == 1:
            self.occupied ^= 1 << free_space
        self.count -= 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    eos_id: int = 0,
    open_bins: int = 16_384,
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence and its token ``ids`` as little-endian uint32.

    ``eos_id`` is appended to each document's tokens, so a null or empty text yields just that token. Only documents
    longer than ``capacity`` are split: the first piece holds the remainder and the rest are full. Every input row is
    packed, including duplicate rows and null ids; other columns are ignored.

    Each partition keeps up to ``open_bins`` sequences open, and no shuffle is needed. A task retried on the same
    rows produces the same packing. Pieces of equal length are placed in input order.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")

    @giving_memory_back
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokeniser = Tokeniser(vocabulary)
        bins = OpenBins(
            capacity, open_bins, TaskContext.get().partitionId() << PARTITION_SHIFT
        )
        for batch in filter(len, batches):
            yield from _pack_batch(batch, tokeniser, bins, eos_id)

    return documents.select(
        col("doc_id").cast("bigint"), sanitise_text().alias("text")
    ).mapInArrow(pack_partition, PIECE_SCHEMA)


def _pack_batch(
    batch: pa.RecordBatch, tokeniser: Tokeniser, bins: OpenBins, eos_id: int
) -> Iterator[pa.RecordBatch]:
    """Assign all pieces of a batch to bins by length, then materialize their token ids one chunk at a time."""
    chunks = list(tokeniser(batch["text"]))
    token_counts = np.concatenate([chunk.counts for chunk in chunks]) + 1
    piece_offsets = lengths_to_offsets(-(-token_counts // bins.capacity))
    rows = parent_indices(piece_offsets)
    piece_indices = local_indices(piece_offsets)
    ends = (token_counts[rows] - 1) % bins.capacity + 1 + piece_indices * bins.capacity
    lengths = np.minimum(ends, bins.capacity)
    sequence_ids, offsets = bins.place_all(lengths).T
    pieces = pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
        }
    )
    next_row = 0
    for chunk in chunks:
        piece_slice = slice(
            piece_offsets[next_row],
            piece_offsets[next_row := next_row + len(chunk.counts)],
        )
        ids = np.insert(chunk.ids(), np.cumsum(chunk.counts), eos_id).astype(
            "<u4", copy=False
        )
        yield pieces[piece_slice].append_column(
            "ids", to_binary_array(ids, lengths_to_offsets(lengths[piece_slice]))
        )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: its concatenated ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .withColumns(
            {
                "doc_ids": col("pieces.doc_id"),
                "offsets": col("pieces.offset"),
                "ids": token_ids,
            }
        )
        .drop("pieces")
    )
