"""Detect benchmark items in documents, even when their numbers, names or units have been changed."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_set,
    flatten,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    transform,
    when,
)

from weirstone.llm.corpus import (
    ROW_KEY_SCHEMA,
    bit_mask,
    select_keyed_texts,
    row_key,
    drop_matched_documents,
)
from weirstone.llm.templates import (
    BLOOM_INDEX_BITS,
    LITERAL,
    NAME,
    NUMBER,
    template_windows,
)
from weirstone.workspace import materialize

WINDOW_SCHEMA = f"{ROW_KEY_SCHEMA}, n_words long, place long, level byte, window long, words array<long>, slots array<byte>"
# Windows that occur more often than this in the benchmark are hot keys. This affects the query plan, not the result.
MAX_RARE_WINDOW_ITEMS = 16


@dataclass(frozen=True)
class ContaminationSettings:
    """Thresholds for deciding that a document contains a benchmark item.

    Texts are compared in sliding windows of ``window`` words, and a shorter item forms a single window. Windows with
    fewer than ``min_literals`` distinct non-placeholder words are ignored as too generic. An item has leaked if
    matching windows cover at least ``min_words`` of its words, or at least the fraction ``min_share`` of them.
    """

    window: int = 8
    min_literals: int = 4
    min_words: int = 13
    min_share: float = 0.75

    def is_leak(self, n_matched: Column, n_words: Column) -> Column:
        return (n_matched >= self.min_words) | (n_matched >= self.min_share * n_words)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return ``row_key``, ``item_id``, ``n_matched`` words and ``reparameterised`` for each document-item match.

    Matching ignores case, whitespace and punctuation. Template-only matches count if their slot bindings are
    consistent: each value in the item maps to a single value in the document, and distinct names stay distinct.

    Documents are scanned once and not shuffled. Their windows are prefiltered with a fixed-size Bloom filter, and the
    few remaining candidates are joined with the windows of the benchmark, which may be of any size.
    """
    item_windows = materialize(_build_item_windows(benchmark, settings))
    widths = [
        width for (width,) in item_windows.select(size("slots")).distinct().collect()
    ]
    extract_windows = partial(
        template_windows, widths=widths, filter_words=_build_bloom_filter(item_windows)
    )
    doc_windows = (
        select_keyed_texts(documents)
        .mapInArrow(extract_windows, WINDOW_SCHEMA)
        .select("row_key", "place", "window", "words")
    )
    bindings = F.filter(
        arrays_zip("slots", "item_words", "words"),
        lambda word: word["slots"].between(NUMBER, NAME),
    )
    # Windows with the same offset between document and item positions belong to the same occurrence of the item.
    occurrences = (
        _join_windows(doc_windows, item_windows, settings)
        .groupBy("row_key", "item", "n_words", col("place") - col("item_place"))
        .agg(
            _collect_union(_word_positions()).alias("matched"),
            _collect_union(
                when(col("words") == col("item_words"), _word_positions())
            ).alias("verbatim"),
            _collect_union(bindings).alias("bindings"),
        )
    )
    valid_positions = when(
        _are_bindings_consistent(col("bindings")), col("matched")
    ).otherwise(col("verbatim"))
    n_matched = col("n_matched")
    is_reparameterised = col("n_verbatim") < col("n_matched")
    return (
        occurrences.groupBy("row_key", "item", "n_words")
        .agg(
            size(_collect_union(valid_positions)).alias("n_matched"),
            size(_collect_union(col("verbatim"))).alias("n_verbatim"),
        )
        .filter(settings.is_leak(n_matched, col("n_words")))
        .select(
            "row_key",
            col("item.doc_id").alias("item_id"),
            "n_matched",
            is_reparameterised.alias("reparameterised"),
        )
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, sorted ``item_ids``, and whether any item is ``reparameterised``.

    Null and empty texts on either side match nothing, and neither does an empty benchmark. Duplicate rows are
    preserved and get the same result. An item with a null id still flags a document but is omitted from ``item_ids``.
    Other columns are ignored.
    """
    leaks_by_row = find_contamination(documents, benchmark, settings).groupBy("row_key")
    summary = leaks_by_row.agg(
        array_sort(collect_set("item_id")).alias("ids"),
        F.max("reparameterised").alias("changed"),
    )
    return (
        documents.select(row_key().alias("row_key"))
        .join(materialize(summary), "row_key", "left")
        .select(
            "row_key.doc_id",
            col("ids").isNotNull().alias("contaminated"),
            coalesce("ids", array()).alias("item_ids"),
            coalesce("changed", lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    return drop_matched_documents(
        documents,
        materialize(
            find_contamination(documents, benchmark, settings)
            .select("row_key")
            .distinct()
        ),
    )


def _build_item_windows(
    benchmark: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    texts = select_keyed_texts(
        benchmark.select(col("item_id").alias("doc_id"), "text")
    ).distinct()
    widths = range(min(settings.min_literals, settings.window), settings.window + 1)
    literals = F.filter(
        "words",
        lambda _, i: (col("slots")[i] == LITERAL) | (col("slots")[i] > col("level")),
    )
    return (
        texts.mapInArrow(partial(template_windows, widths=widths), WINDOW_SCHEMA)
        .filter(size("words") == least("n_words", lit(settings.window)))
        .filter(size(array_distinct(literals)) >= settings.min_literals)
        .withColumnsRenamed(
            {"row_key": "item", "place": "item_place", "words": "item_words"}
        )
    )


def _join_windows(
    doc_windows: DataFrame, item_windows: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    """Join on ``window``, returning all matches for every document-item pair that could be a leak.

    A frequent window is a hot key that would pair every document containing it with every item containing it. When an
    item's frequent windows cannot reach the leak threshold alone, they are joined only to documents that match another
    of its windows.
    """
    hot_keys = (
        item_windows.groupBy("window")
        .count()
        .filter(col("count") > MAX_RARE_WINDOW_ITEMS)
    )
    if not hot_keys.count():
        return doc_windows.join(item_windows, "window")
    frequent_windows = item_windows.join(materialize(hot_keys), "window", "semi")
    coverage = frequent_windows.groupBy("item", "n_words").agg(
        size(_collect_union(_word_positions())).alias("n_covered")
    )
    below_threshold = coverage.filter(
        ~settings.is_leak(col("n_covered"), col("n_words"))
    )
    deferred = materialize(frequent_windows.join(below_threshold, "item", "semi"))
    doc_windows = materialize(doc_windows)
    initial_matches = materialize(
        doc_windows.join(
            item_windows.join(deferred, ["item", "window"], "anti"), "window"
        )
    )
    candidate_pairs = initial_matches.select("row_key", "item").distinct()
    return initial_matches.unionByName(
        candidate_pairs.join(deferred, "item").join(doc_windows, ["row_key", "window"])
    )


def _word_positions() -> Column:
    """Return the positions of a window's words within its benchmark item."""
    return sequence("item_place", col("item_place") + size("slots") - 1)


def _build_bloom_filter(item_windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter of window hashes, returned as the indices and values of its non-zero 64-bit words."""
    window_hash = col("window")
    bits = bit_or(bit_mask(window_hash).bitwiseOR(bit_mask(shiftright(window_hash, 6))))
    indices, words = (
        item_windows.groupBy(shiftrightunsigned(window_hash, 64 - BLOOM_INDEX_BITS))
        .agg(bits)
        .toArrow()
        .columns
    )
    return np.stack([indices.to_numpy(), words.to_numpy()])


def _collect_union(arrays: Column) -> Column:
    """Collect the distinct elements of a group's arrays. Here the result is bounded by an item's word count."""
    return array_distinct(flatten(collect_set(arrays)))


def _are_bindings_consistent(bindings: Column) -> Column:
    def all_distinct(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    name_bindings = F.filter(bindings, lambda binding: binding["slots"] == NAME)
    return all_distinct(
        transform(bindings, lambda binding: binding.dropFields("words"))
    ) & all_distinct(name_bindings["words"])
