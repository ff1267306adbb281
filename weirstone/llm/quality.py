"""Train a text quality classifier on labelled documents, and score a corpus with it."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from weirstone.llm.arrays import to_binary_array, giving_memory_back, split_batches
from weirstone.llm.corpus import sanitise_text
from weirstone.llm.nbsvm import Classifier, TrainingSettings, fit, extract_features
from weirstone.workspace import materialize


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    training: TrainingSettings = TrainingSettings(),
) -> Classifier:
    """Train a classifier to predict ``labels.quality`` (0 or 1, joined on ``doc_id``) from the text alone.

    Null, unmatched and conflicting labels are ignored, and duplicate rows count once. With no labels, every text
    scores 0.5. Sampling is done on ids, so the corpus is scanned once and never shuffled. Feature extraction runs in
    parallel; coordinate descent is sequential and runs in a single task on an executor.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"), sanitise_text().alias("text")
    )
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy(col("doc_id").cast("bigint").alias("doc_id"))
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
    )
    matched_labels = valid_labels.join(
        texts.select("doc_id").distinct(), "doc_id"
    ).orderBy(xxhash64("doc_id"))
    sample = texts.join(
        broadcast(materialize(matched_labels.limit(training.max_examples))), "doc_id"
    ).select(
        xxhash64("doc_id", "text").alias("turn"),
        (col("quality") == 1).alias("positive"),
        "text",
    )

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            yield batch.drop_columns("text").append_column(
                "features", to_binary_array(*extract_features(batch["text"]))
            )

    @giving_memory_back
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        is_positive = []
        feature_budget = training.max_indicators
        for batch in batches:
            for label, feature_bytes in zip(
                batch["positive"].to_pylist(), batch["features"], strict=True
            ):
                feature_budget -= len(
                    features := np.frombuffer(feature_bytes.as_py(), np.int32)
                )
                if feature_budget >= 0 and len(examples) < training.max_examples:
                    examples.append(features)
                    is_positive.append(label)
        yield pa.record_batch(
            {"model": [fit(examples, np.array(is_positive, bool), training).to_bytes()]}
        )

    featurised = sample.distinct().mapInArrow(
        featurise, "turn bigint, positive boolean, features binary"
    )
    sorted_examples = featurised.repartition(1).sortWithinPartitions("turn")
    model_rows = sorted_examples.mapInArrow(fit_partition, "model binary").collect()
    return (
        Classifier.from_bytes(model_rows[0].model)
        if model_rows
        else fit([], np.zeros(0, bool), training)
    )


def quality_score(model: Classifier, text_column: str = "text") -> Column:
    """Return the probability that the full text has label 1. Scores are deterministic; null is scored as empty text."""
    model_bytes = model.to_bytes()

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            pa.array, map(Classifier.from_bytes(model_bytes).probabilities, batches)
        )

    return score(sanitise_text(text_column))
