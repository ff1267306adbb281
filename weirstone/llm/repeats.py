"""Remove long duplicate substrings from a corpus using a sharded suffix array.

Suffixes are sharded by anchor: the minimum hash of the fixed-length substrings in their first ``length`` bytes.
Suffixes that share this prefix therefore land in the same shard. A suffix with a unique anchor cannot repeat, so it
is never sorted. Consecutive suffixes in the same shard are shuffled together as one region of text. Each shard is
sorted with the difference-cover algorithm, and adjacent prefixes are compared byte by byte.

In word mode, the symbols are words instead of bytes. Regions and spans are byte ranges in both modes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from weirstone.llm.arrays import (
    GOLDEN,
    MIX_FIRST,
    SLICE_BYTES,
    to_binary_array,
    flatten_bytes,
    groups,
    hash_spans,
    is_whitespace,
    lengths_to_offsets,
    parent_indices,
    local_indices,
    concat_ranges,
    coalesce_batches,
    find_run_starts,
    split_batches,
    find_word_spans,
)
from weirstone.llm.corpus import join_on_row_key, row_key, with_finding
from weirstone.llm.suffix_array import find_window_starts
from weirstone.operators.joins import join_summary
from weirstone.workspace import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
REGION_SPAN_SCHEMA = "digest binary, start long, end long"
# Maximum suffixes per region, so that a long text is distributed across many shards.
REGION_SUFFIXES = 1 << 14
# An anchor in at most this many texts uses the shard of one of them, which keeps near-duplicates in long regions.
MAX_RARE_ANCHOR_TEXTS = 64
HASH_BATCH_SIZE = 1 << 15
SORT_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for repeats of at least ``length`` bytes. Shards over ``shard_bytes`` are split, with the same results.

    With ``in_words``, ``length`` counts whole words of any size, and whitespace differences are ignored.
    """

    length: int = 400
    shard_bytes: int = 2 << 20
    in_words: bool = False


class Bytes:
    """A batch of texts with one symbol per byte. ``offsets`` is measured in symbols and ``byte_offsets`` in bytes."""

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = flatten_bytes(texts)
        self.offsets = self.byte_offsets

    def hashes(self) -> np.ndarray:
        """Return a hash of each symbol that is stable across batches."""
        return self.data

    def ids(self) -> np.ndarray:
        """Return a small integer ID for each symbol. Distinct symbols have distinct IDs within this batch."""
        return self.data

    def byte_ranges(
        self, rows: np.ndarray, first: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the symbol ranges ``[first, stop)`` to byte ranges within the texts at ``rows``."""
        return first, stop


class Words(Bytes):
    """A batch of texts with one symbol per word, split on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        self.starts, self.ends, self.offsets = find_word_spans(
            ~is_whitespace(self.data), self.byte_offsets
        )

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def ids(self) -> np.ndarray:
        words = to_binary_array(
            self.data[~is_whitespace(self.data)],
            lengths_to_offsets(self.ends - self.starts),
        )
        return words.dictionary_encode().indices.to_numpy()

    def byte_ranges(
        self, rows: np.ndarray, first: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        word_offsets = self.offsets[rows]
        byte_offsets = self.byte_offsets[rows]
        return (
            self.starts[word_offsets + first] - byte_offsets,
            self.ends[word_offsets + stop - 1] - byte_offsets,
        )


@dataclass(frozen=True)
class WindowLength:
    """A window length in ``symbols``, where ``unit`` selects bytes or words."""

    symbols: int
    unit: type[Bytes]


def remove_repeats(
    documents: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Add or replace ``spans`` (the maximal repeated byte ranges of ``text``) and ``kept`` (the remaining bytes).

    All occurrences are removed, including overlapping ones within a text. Matches never cross text boundaries.
    ``kept`` is binary because a span may end mid-character. Null text is treated as empty. Duplicate rows count as
    repeats of each other, but no rows are dropped.
    """
    data = _text_bytes()
    spans = find_repeats(documents, settings)
    has_repeats = col("spans").isNotNull()
    cleaned = arrow_udf(_remove_spans, "binary")(when(has_repeats, data), "spans")
    return with_finding(documents, spans, "spans").withColumns(
        {
            "kept": when(has_repeats, cleaned).otherwise(data),
            "spans": coalesce("spans", array().cast(SPANS_TYPE)),
        }
    )


def find_repeats(
    documents: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return the ``spans`` that ``remove_repeats`` removes, materialized as one row per ``row_key`` with repeats."""
    if settings.length < 1:
        raise ValueError("length must be positive")
    if settings.in_words and settings.length < 2:
        raise ValueError("length must be two words or more")
    texts = documents.select(row_key().alias("row_key"), _text_bytes().alias("data"))
    return materialize(
        _merge_spans(
            _find_repeated_spans(texts, settings, choices=max(1, settings.length // 2))
        )
    )


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _window_length(settings: RepeatSettings) -> WindowLength:
    return WindowLength(settings.length, Words if settings.in_words else Bytes)


def _find_repeated_spans(
    texts: DataFrame, settings: RepeatSettings, choices: int
) -> DataFrame:
    """Return ``(row_key, start, end)`` rows covering all repeats, picking each anchor from ``choices`` candidates.

    Regions are deduplicated before sorting. Oversized shards are sorted in parts, and unresolved windows are
    recursively resharded with longer anchors until the anchor is the whole prefix and each shard is one region.
    An oversized shard needs no sorting if every region in it has a duplicate.
    """
    regions = materialize(
        _find_candidate_regions(texts, _window_length(settings), choices)
    )
    region_counts = materialize(
        regions.groupBy("shard", "digest", "size").agg(F.count("*").alias("copies"))
    )
    shards = region_counts.groupBy("shard").agg(
        F.sum("size").alias("load"), F.min("copies").alias("copies")
    )
    all_duplicates = col("copies") > 1
    oversized = materialize(
        shards.filter(
            (col("load") > settings.shard_bytes) & (all_duplicates | lit(choices > 1))
        )
    )
    shards_to_split = oversized.filter(~all_duplicates)

    # After a plain join Spark would optimise away the repartition, and splitting a skewed partition would split shards.
    grouped = join_summary(
        regions, oversized.select("shard"), ["shard"], "anti"
    ).groupBy("shard", "digest")
    distinct_regions = grouped.agg(
        F.count("*").alias("copies"), F.first("data", ignorenulls=True).alias("data")
    )
    partitioned = distinct_regions.repartition("shard").sortWithinPartitions("shard")
    spans = partitioned.mapInArrow(
        partial(_sort_shards, length=_window_length(settings)), REGION_SPAN_SCHEMA
    )
    spans = spans.union(
        region_counts.filter(col("copies") > 1).select("digest", lit(0), "size")
    )
    if not shards_to_split.isEmpty():
        large_shard_regions = join_summary(
            regions, shards_to_split.select("shard", "load"), ["shard"], "inner"
        )
        spans = spans.union(
            _find_large_shard_spans(large_shard_regions, settings, max(1, choices // 8))
        )
    spans_with_offsets = regions.select("row_key", "digest", "offset").join(
        spans, "digest"
    )
    return spans_with_offsets.select("row_key", *_shift_span("offset"))


def _find_large_shard_spans(
    regions: DataFrame, settings: RepeatSettings, choices: int
) -> DataFrame:
    """Return the repeats in the regions of oversized shards as ``(digest, start, end)`` rows.

    Each part of a shard finds its local repeats and emits one occurrence of each distinct window for matching
    across parts. A window that dominates the shard, as in periodic text, is therefore emitted only once per part.
    """
    # Hash partitioning is uneven, so target half the size limit per part.
    part = pmod(
        xxhash64("digest"), ceil(2 * col("load") / max(settings.shard_bytes, 1))
    )
    grouped = regions.groupBy(xxhash64("shard", part).alias("part"), "digest")
    partitioned = grouped.agg(
        F.first("data", ignorenulls=True).alias("data")
    ).repartition("part")
    sort_parts = partial(_find_repeats_in_parts, length=_window_length(settings))
    schema = f"{REGION_SPAN_SCHEMA}, data binary"
    spans = materialize(
        partitioned.sortWithinPartitions("part").mapInArrow(sort_parts, schema)
    )
    span_key = struct("digest", col("start").alias("offset"))
    candidates = spans.filter(isnotnull("data")).select(
        span_key.alias("row_key"), "data"
    )
    cross_part = _find_repeated_spans(candidates, settings, choices).select(
        "row_key.digest", *_shift_span("row_key.offset")
    )
    return spans.filter(isnull("data")).drop("data").union(cross_part)


def _shift_span(offset: str) -> list[Column]:
    return [(col(offset) + col(bound)).alias(bound) for bound in ("start", "end")]


def _find_candidate_regions(
    texts: DataFrame, length: WindowLength, choices: int
) -> DataFrame:
    """Return the text regions whose suffixes have a non-unique anchor, each with its assigned shard."""
    key_field = f"row_key {texts.schema['row_key'].dataType.simpleString()}"
    find_runs = partial(_find_anchor_runs, length=length, choices=choices)
    runs = materialize(
        texts.mapInArrow(
            find_runs, f"{key_field}, anchor bigint, first int, stop int, places int"
        )
    )
    block_hash = xxhash64("row_key", floor(col("first") / REGION_SUFFIXES))
    shard = when(F.count("*") <= MAX_RARE_ANCHOR_TEXTS, F.min(block_hash)).otherwise(
        col("anchor")
    )
    anchors = runs.groupBy("anchor").agg(
        shard.alias("shard"), F.sum("places").alias("places")
    )
    repeated_anchors = materialize(
        anchors.filter(col("places") > 1).select("anchor", "shard")
    )
    sorted_runs = array_sort(collect_set(struct("first", "stop", "shard"))).alias(
        "runs"
    )
    candidates = materialize(
        runs.join(repeated_anchors, "anchor").groupBy("row_key").agg(sorted_runs)
    )
    schema = f"{key_field}, offset bigint, size bigint, shard bigint, digest binary, data binary"
    return join_on_row_key(texts, candidates).mapInArrow(
        partial(_extract_regions, length=length), schema
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans and collect them into a sorted array."""
    window = Window.partitionBy("row_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.distinct()
        .withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("start", F.max(when(col("opens"), col("start"))).over(window))
        .groupBy("row_key", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("row_key")
        .agg(array_sort(collect_list(struct("start", "end"))).alias("spans"))
    )


class AnchorFinder:
    """Finds each suffix's anchor using a rolling hash and a sliding minimum, breaking ties by leftmost position."""

    def __init__(self, length: int, choices: int):
        self.length = length
        self.choices = choices
        self.width = length - choices + 1
        self.places = np.arange(HASH_BATCH_SIZE + length, dtype=np.uint64)
        self.place_mask = np.uint64((1 << len(self.places).bit_length()) - 1)
        self.rising = np.cumprod(np.full(len(self.places), GOLDEN))
        self.falling = np.cumprod(
            np.full(len(self.places), pow(int(GOLDEN), -1, 1 << 64), np.uint64)
        )
        self.rising *= MIX_FIRST

    def changes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes whose anchor position differs from the previous suffix's, and their anchor hashes."""
        suffixes, anchors = [], []
        for start in range(0, len(data) - self.length + 1, HASH_BATCH_SIZE):
            chunk = data[start : start + HASH_BATCH_SIZE + self.length - 1]
            prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum(chunk * self.rising[: len(chunk)], out=prefix_sums[1:])
            count = len(prefix_sums) - self.width
            hashes = (prefix_sums[self.width :] - prefix_sums[:count]) * self.falling[
                :count
            ]
            minima = (hashes & ~self.place_mask) | self.places[:count]
            window_size = 1
            while step := min(window_size, self.choices - window_size):
                minima = np.minimum(minima[:-step], minima[step:])
                window_size = window_size + step
            run_starts = find_run_starts(minima)
            suffixes.append(start + run_starts)
            anchors.append(hashes[minima[run_starts] & self.place_mask])
        return np.concatenate(suffixes), np.concatenate(anchors)


def _find_anchor_runs(
    batches: Iterator[pa.RecordBatch], length: WindowLength, choices: int
) -> Iterator[pa.RecordBatch]:
    """Yield suffix runs ``[first, stop)`` that share an anchor. ``places`` counts its occurrences in the run."""
    finder = AnchorFinder(length.symbols, choices)
    for chunk in split_batches(batches, "data", 8 * SLICE_BYTES):
        texts = length.unit(chunk["data"])
        offsets = texts.offsets
        window_counts = np.maximum(np.diff(offsets) - length.symbols + 1, 0)
        if not window_counts.any():
            continue
        changes, hashes = finder.changes(texts.hashes())
        block_offsets = lengths_to_offsets(-(-window_counts // REGION_SUFFIXES))
        block_starts = offsets[
            parent_indices(block_offsets)
        ] + REGION_SUFFIXES * local_indices(block_offsets)
        bounds = np.unique(
            np.concatenate(
                [changes, block_starts, offsets[:-1] + window_counts, offsets[-1:]]
            )
        )
        rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
        valid = np.flatnonzero(bounds[:-1] - offsets[rows] < window_counts[rows])
        rows = rows[valid]
        anchors = hashes[np.searchsorted(changes, bounds[valid], "right") - 1]
        first = bounds[valid] - offsets[rows]
        stop = bounds[valid + 1] - offsets[rows]
        run_starts = find_run_starts(rows, anchors, first // REGION_SUFFIXES)
        yield pa.record_batch(
            {
                "row_key": chunk["row_key"].take(rows[run_starts]),
                "anchor": anchors[run_starts].view(np.int64),
                "first": first[run_starts].astype(np.int32),
                "stop": np.maximum.reduceat(stop, run_starts).astype(np.int32),
                "places": np.diff(run_starts, append=len(rows)).astype(np.int32),
            }
        )


def _extract_regions(
    batches: Iterator[pa.RecordBatch], length: WindowLength
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs in the same shard and extract their bytes. Duplicates within a batch get null ``data``."""
    for batch in batches:
        seen: set[bytes] = set()
        for chunk in split_batches([batch], "data"):
            texts = length.unit(chunk["data"])
            rows = parent_indices(
                lengths_to_offsets(pc.list_value_length(chunk["runs"]).to_numpy())
            )
            first, stop, shard = (
                field.to_numpy().astype(np.int64)
                for field in chunk["runs"].flatten().flatten()
            )
            segment_ids = np.cumsum(first != np.roll(stop, 1))
            run_starts = find_run_starts(
                rows, shard, segment_ids, first // REGION_SUFFIXES
            )
            stops = np.maximum.reduceat(stop, run_starts) + length.symbols - 1
            starts, ends = texts.byte_ranges(rows[run_starts], first[run_starts], stops)
            sizes = ends - starts
            digests, contents = [], []
            for start, size in zip(
                (texts.byte_offsets[rows[run_starts]] + starts).tolist(),
                sizes.tolist(),
                strict=True,
            ):
                digests.append(
                    xxhash.xxh3_128_digest(
                        content := texts.data[start : start + size].tobytes()
                    )
                )
                contents.append(None if digests[-1] in seen else content)
                seen.add(digests[-1])
            yield pa.record_batch(
                {
                    "row_key": chunk["row_key"].take(rows[run_starts]),
                    "offset": starts,
                    "size": sizes,
                    "shard": shard[run_starts],
                    "digest": digests,
                    "data": pa.array(contents, pa.binary()),
                }
            )


def _sort_shards(
    batches: Iterator[pa.RecordBatch], length: WindowLength
) -> Iterator[pa.RecordBatch]:
    """Yield each region's repeated spans, sorting small shards together and skipping shards of only duplicates."""
    shards_to_sort = (
        shard
        for shard in groups(batches, "shard")
        if shard["copies"].to_numpy().min() == 1
    )
    for regions in coalesce_batches(shards_to_sort, SORT_BATCH_SIZE):
        texts = length.unit(regions["data"])
        repeat_starts, _ = find_window_starts(
            texts.ids(), texts.offsets, length.symbols
        )
        rows, start, end = _merge_consecutive_windows(
            repeat_starts, texts, length.symbols
        )
        yield pa.record_batch(
            {"digest": regions["digest"].take(rows), "start": start, "end": end}
        )


def _find_repeats_in_parts(
    batches: Iterator[pa.RecordBatch], length: WindowLength
) -> Iterator[pa.RecordBatch]:
    """Yield each part's repeated spans with null ``data``, then the first occurrences of its windows with ``data``."""
    for regions in groups(batches, "part"):
        texts = length.unit(regions["data"])
        repeat_starts, first_occurrences = find_window_starts(
            texts.ids(), texts.offsets, length.symbols
        )
        rows, start, end = _merge_consecutive_windows(
            repeat_starts, texts, length.symbols
        )
        nulls = pa.nulls(len(rows), pa.binary())
        yield pa.record_batch(
            {
                "digest": regions["digest"].take(rows),
                "start": start,
                "end": end,
                "data": nulls,
            }
        )
        rows, start, end = _merge_consecutive_windows(
            first_occurrences, texts, length.symbols
        )
        byte_indices = concat_ranges(texts.byte_offsets[rows] + start, end - start)
        contents = to_binary_array(
            texts.data[byte_indices], lengths_to_offsets(end - start)
        )
        yield pa.record_batch(
            {
                "digest": regions["digest"].take(rows),
                "start": start,
                "end": end,
                "data": contents,
            }
        )


def _merge_consecutive_windows(
    starts: np.ndarray, texts: Bytes, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge windows with consecutive starts. Return each span's row index and byte range within that row's text."""
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    run_starts = find_run_starts(rows, starts - np.arange(len(starts)))
    first = starts[run_starts] - texts.offsets[rows[run_starts]]
    return rows[run_starts], *texts.byte_ranges(
        rows[run_starts],
        first,
        first + np.diff(run_starts, append=len(starts)) + length - 1,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, row_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(bound for span in row_spans for bound in span.values()),
            len(text),
        ]
        return b"".join(
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )

    pairs = zip(texts, spans.to_pylist(), strict=True)
    return pa.array(
        [
            remove_from_text(text.as_py(), row_spans) if row_spans else None
            for text, row_spans in pairs
        ],
        pa.binary(),
    )
