"""Data preparation and holdout evaluation for the language detector."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    sha2,
    split,
    substr,
)

from weirstone.functions.text import percent_decode
from weirstone.operators.language import detect_language, train_detector
from weirstone.workspace import materialize

logger = logging.getLogger(__name__)

UNKNOWN_LANGUAGE = "und"


def decode_sentences(bucket: DataFrame, prefix: str = "sentences") -> DataFrame:
    """Percent-decode ``prefix/LABEL/FILE`` objects into ``file_name``, ``updated_at``, ``label`` and ``sentence``."""
    path_parts = split(substr("name", lit(len(prefix) + 2)), "/")
    return bucket.filter(
        col("name").startswith(f"{prefix}/") & (array_size(path_parts) >= 2)
    ).select(
        col("name").alias("file_name"),
        "updated_at",
        path_parts[0].alias("label"),
        percent_decode(col("content")).alias("sentence"),
    )


def evaluate_detector(
    documents: DataFrame, detector: str, holdout_modulus: int = 5
) -> DataFrame:
    """Train ``detector`` on a split of the labelled documents and return its predictions on the holdout set.

    Documents are deduplicated by text before splitting, so duplicates cannot leak into the training set and each
    text is processed only once. A text is held out if its lowest ``doc_id`` is a multiple of ``holdout_modulus``.
    The holdout accuracy is logged.
    """
    labelled = documents.filter(isnotnull("lang") & (col("text") != ""))
    texts = materialize(
        labelled.groupBy("text").agg(
            (F.min("doc_id") % holdout_modulus == 0).alias("is_held_out"),
            collect_set("lang").alias("labels"),
        )
    )
    training_data = texts.filter(~col("is_held_out")).select(
        "text", explode("labels").alias("lang")
    )
    train_detector(training_data, "text", "lang", detector, is_distinct=True)

    digest = sha2("text", 256).alias("digest")
    detected = detect_language(texts.filter("is_held_out"), "text", detector).select(
        digest, "language", "confidence"
    )
    predictions = materialize(
        labelled.select("doc_id", "lang", digest)
        .join(detected, "digest")
        .select("doc_id", "lang", col("language").alias("detected_lang"), "confidence")
        .withColumn("is_correct", col("detected_lang").eqNullSafe(col("lang")))
    )
    holdout_count, accuracy = predictions.agg(
        count("*"), avg(col("is_correct").cast("int"))
    ).first()
    logger.info(
        "%s has an accuracy of %s on %d held-out documents",
        detector,
        accuracy,
        holdout_count,
    )
    return predictions
