"""Language detection using naive Bayes over byte n-grams.

N-grams are hashed into a fixed number of buckets, so the model size is independent of the corpus. Each task counts
them with NumPy, which avoids creating a row or string per n-gram, and Spark aggregates the counts.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, lit

from weirstone.sources.catalog import publish_table
from weirstone.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_NGRAM_BYTES = 4
BUCKET_BITS = 17

_BUCKETS = 1 << BUCKET_BITS
_SMOOTHING = 0.02
# Fixed-point scale for log-probabilities. Integer sums are exact, so results do not depend on batching.
_UNITS_PER_NAT = 1 << 16
# The 32-bit golden-ratio constant for multiplicative hashing.
_MULTIPLIER = np.uint32(2654435761)
_CHUNK_BYTES = 1 << 19


def train_detector(
    df: DataFrame,
    text_col: str,
    label_col: str,
    table_name: str,
    *,
    is_distinct: bool = False,
) -> None:
    """Train a detector on labelled texts and save it to ``table_name``, overwriting any existing model.

    Texts are deduplicated per label so that a frequently repeated text does not dominate its language. Set
    ``is_distinct`` to skip that shuffle when the input has no duplicates.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(_BUCKETS + 1, np.int64))
        for batch in batches:
            for language in batch["language"].unique():
                for _, buckets in _iter_ngram_buckets(
                    batch["text"].filter(pc.equal(batch["language"], language))
                ):
                    totals[language.as_py()] += np.bincount(
                        buckets.ravel(), minlength=_BUCKETS + 1
                    )
        for language, counts in totals.items():
            seen = np.flatnonzero(counts[:_BUCKETS])
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(seen)),
                    "bucket": seen,
                    "count": counts[seen],
                }
            )

    examples = df.select(
        col(label_col).alias("language"), _normalise_text(text_col).alias("text")
    ).dropna()
    examples = examples if is_distinct else examples.distinct()
    counts_df = examples.mapInArrow(
        count_ngrams, "language string, bucket bigint, count bigint"
    )
    publish_table(
        counts_df.groupBy("language", "bucket").agg(F.sum("count").alias("count")),
        table_name,
        replace=True,
    )


def detect_language(
    df: DataFrame, text_col: str, table_name: str, max_languages: int = 200
) -> DataFrame:
    """Add ``language`` and ``confidence`` (0 to 1) columns using the detector saved in ``table_name``.

    Both depend only on the row's text. They are null if the text is null or the detector had no training data.
    The model is broadcast at 0.5 MiB per language, so one with more than ``max_languages`` raises ``ValueError``.
    """
    languages, weights = _load_weights(df.sparkSession.table(table_name), max_languages)
    if not languages:
        return df.withColumns(
            {
                "language": lit(None).cast("string"),
                "confidence": lit(None).cast("double"),
            }
        )
    broadcast_weights = df.sparkSession.sparkContext.broadcast(weights)

    @arrow_udf("language string, confidence double")
    def classify(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(languages), len(texts)))
        for text_indices, buckets in _iter_ngram_buckets(texts):
            for score, weight in zip(scores, broadcast_weights.value, strict=True):
                score += np.bincount(
                    text_indices, weight[buckets].sum(axis=0), len(texts)
                )
        # Each byte is counted once per n-gram length, so scale the scores down to avoid overconfidence.
        odds = np.exp(
            (scores - scores.max(axis=0)) / (_UNITS_PER_NAT * MAX_NGRAM_BYTES)
        )
        columns = [
            pa.array(languages).take(scores.argmax(axis=0)),
            pa.array(1 / odds.sum(axis=0)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["language", "confidence"], mask=texts.is_null()
        )

    return df.withColumn("detection", classify(_normalise_text(text_col))).select(
        *df.columns, "detection.*"
    )


def _normalise_text(text_col: str) -> Column:
    """Pad the text with spaces so its first and last words get the same boundary n-grams as other words."""
    return concat(lit(" "), text_col, lit(" "))


def _iter_ngram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, the text index of each byte position and the hash buckets of the n-grams starting there.

    The bucket array has one row per n-gram length. N-grams that overrun their text map to a final sentinel bucket.
    """
    lowered = pc.utf8_lower(texts).cast(pa.large_binary())
    offsets = np.frombuffer(lowered.buffers()[1], np.int64)[lowered.offset :][
        : len(lowered) + 1
    ]
    data = np.pad(np.frombuffer(lowered.buffers()[2], np.uint8), (0, MAX_NGRAM_BYTES))
    for start in range(offsets[0], offsets[-1], _CHUNK_BYTES):
        stop = min(start + _CHUNK_BYTES, offsets[-1])
        text_indices = np.repeat(
            np.arange(len(lowered)), np.diff(offsets.clip(start, stop))
        )
        remaining_bytes = offsets[text_indices + 1] - np.arange(start, stop)
        hashes = np.zeros(stop - start, np.uint32)
        buckets = np.empty((MAX_NGRAM_BYTES, stop - start), np.intp)
        for byte_offset in range(MAX_NGRAM_BYTES):
            hashes = (
                hashes + data[start + byte_offset : stop + byte_offset] + 1
            ) * _MULTIPLIER
            buckets[byte_offset] = np.where(
                remaining_bytes > byte_offset, hashes >> (32 - BUCKET_BITS), _BUCKETS
            )
        yield text_indices, buckets


def _load_weights(
    model_df: DataFrame, max_languages: int
) -> tuple[list[str], np.ndarray]:
    """Return the languages and their per-bucket log-probabilities, assuming a uniform prior over languages."""
    language_rows = (
        model_df.select("language").distinct().limit(max_languages + 1).collect()
    )
    if len(language_rows) > max_languages:
        raise ValueError(f"A detector can tell at most {max_languages} languages apart")
    languages = sorted(row.language for row in language_rows)
    table = model_df.toArrow()
    counts = np.full((len(languages), _BUCKETS), _SMOOTHING)
    indices = (
        pc.index_in(table["language"], pa.array(languages, pa.string())).to_numpy(),
        table["bucket"].to_numpy(),
    )
    counts[indices] += table["count"].to_numpy()
    weights = np.log(counts / counts.sum(axis=1, keepdims=True)) * _UNITS_PER_NAT
    return languages, np.pad(weights.astype(np.int32), ((0, 0), (0, 1)))
