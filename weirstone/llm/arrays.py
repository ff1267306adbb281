"""NumPy helpers with which a task works on a whole batch of texts at once."""

import ctypes
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from weirstone.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# Working arrays take several times the size of their text, so batches are handled in slices that stay in cache.
SLICE_BYTES = 1 << 19
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_FIRST, MIX_SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = (values ^ (values >> 30)) * MIX_FIRST
    values = (values ^ (values >> 27)) * MIX_SECOND
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several items starts when they are laid end to end, and then where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For every element, the number of the item that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def local_indices(offsets: np.ndarray) -> np.ndarray:
    """For every element, its place within the item that holds it."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The rows that differ from the row before in any column, the first row included."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of string or binary values that are not null, without a copy, and the offsets of the values."""
    _, offsets, data = (wide := texts.cast(pa.large_binary())).buffers()
    if not len(wide) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(wide) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values`` between two offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_row_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Ranges of rows that hold up to ``size`` bytes. A longer text is alone in its range."""
    offsets, start = flatten_bytes(texts)[1], 0
    while start < len(texts):
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], text: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches cut along the ``slices`` of one column."""
    for batch in batches:
        yield from (batch[rows] for rows in iter_row_slices(batch[text], size))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Small batches joined until they hold ``size`` bytes."""
    parts, held = [], 0
    for batch in filter(len, batches):
        parts.append(batch)
        if (held := held + batch.nbytes) >= size:
            yield pa.concat_batches(parts)
            parts, held = [], 0
    if parts:
        yield pa.concat_batches(parts)


def find_word_spans(
    in_word: np.ndarray, offsets: np.ndarray, begins_word: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of marked bytes within each text, and the offsets of the texts among those runs."""
    joined = np.zeros(len(in_word) + 1, bool)
    joined[1:-1] = in_word[1:] & in_word[:-1]
    if begins_word is not None:
        joined[:-1] &= ~begins_word
    joined[offsets] = False
    starts = np.flatnonzero(in_word & ~joined[:-1])
    return (
        starts,
        np.flatnonzero(in_word & ~joined[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space, or a control character from tab to carriage return."""
    return (data == 32) | between(data, 9, 13)


def between(data: np.ndarray, low: int, high: int) -> np.ndarray:
    """Which bytes lie from ``low`` to ``high``."""
    return data - np.uint8(low) <= high - low


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all the bytes of each non-empty span, read eight at a time."""
    octets = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )

    def read(at: np.ndarray, end: np.ndarray) -> np.ndarray:
        return octets[at] << (8 * np.maximum(at + 8 - end, 0)).view(np.uint64)

    lengths = ends - starts
    hashes = mix64(read(starts, ends) + lengths.view(np.uint64) * GOLDEN)
    if len(long := np.flatnonzero(lengths > 8)):
        offsets = lengths_to_offsets((lengths[long] - 1) // 8)
        spans = long[parent_indices(offsets)]
        steps = local_indices(offsets) + 1
        rest = mix64(
            read(starts[spans] + 8 * steps, ends[spans])
            + steps.view(np.uint64) * MIX_FIRST
        )
        hashes[long] = mix64(hashes[long] + np.add.reduceat(rest, offsets[:-1]))
    return hashes


def hash_windows(tokens: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` token hashes from each position on, as far as a whole window fits."""
    count = max(len(tokens) - width + 1, 0)
    hashes = tokens[:count].copy()
    for step in range(1, width):
        hashes *= GOLDEN
        hashes += tokens[step : step + count]
    return mix64(hashes)


def valid_window_mask(owners: np.ndarray, width: int) -> np.ndarray:
    """Which of the windows of ``hash_windows`` do not run from one text into the next."""
    return owners[: max(len(owners) - width + 1, 0)] == owners[width - 1 :]


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """One batch for each value of a number column by which the rows are sorted. One group is held at a time."""
    parts, current = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, stop in pairwise([*find_run_starts(keys).tolist(), len(keys)]):
            if parts and keys[start] != current:
                yield pa.concat_batches(parts)
                parts = []
            current = keys[start]
            parts.append(batch.slice(start, stop - start))
    if parts:
        yield pa.concat_batches(parts)


def release_unused_memory() -> None:
    """Return to the system what the allocators of this process have kept."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def giving_memory_back(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a task that needs much memory. Workers are reused, and their allocators would keep it for later stages."""

    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        release_unused_memory()

    return run
