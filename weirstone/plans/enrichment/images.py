"""OCR and translation for the images in a bucket.

The OCR model receives an image as the payload and returns ``{"textAnnotations": [{"locale", "description"}, ...]}``.
The first annotation contains the full text.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from weirstone.functions.text import ends_with_any
from weirstone.operators.constraints import REASON, ColumnSpec, TableSpec
from weirstone.operators.inference import answer_distinct, answer_each, parse_response
from weirstone.operators.joins import filter_new_rows
from weirstone.operators.keyed_table import KeyedTable
from weirstone.operators.supplied_model import SuppliedModel
from weirstone.plans.enrichment.translation import translate_foreign
from weirstone.sources.bucket import list_bucket
from weirstone.sources.merge_table import MergeRule, MergeTable
from weirstone.streaming.runner import start_stream
from weirstone.workspace import scratch_scope

IMAGE_SUFFIXES = ("jpg", "png")
IMAGE_TEXT_SPEC = TableSpec(
    (
        ColumnSpec("filename", required=True),
        *map(ColumnSpec, ("original_text", "locale", "translated_text")),
    ),
    primary_key=("filename",),
)

_RECOGNITION_REQUEST = '{"features": [{"type": "TEXT_DETECTION"}]}'
_OUTCOME_MERGE_RULE = MergeRule(
    ("filename",), {"latest": "max"}, "SELECT filename, latest.outcome.* FROM merged"
)


@dataclass(frozen=True)
class ImageReader:
    """Extracts text from images with an OCR model and translates it into the ``target`` language."""

    recogniser: SuppliedModel
    translator: SuppliedModel
    target: str = "fr"

    def read(self, bucket: DataFrame) -> DataFrame:
        """Run OCR and translation, returning one row per image.

        The columns are ``filename``, ``status``, ``locale``, ``original_text``, ``translated_text`` and ``error``.
        ``status`` is 'ok', 'no_text', or 'error' if either model failed. Locale and text are set only for 'ok' rows.
        """
        ocr_results = recognise_text(bucket, self.recogniser).withColumnRenamed(
            "error", "recognition_error"
        )
        texts = ocr_results.select(
            "name", "recognition_error", "locale", "original_text"
        )
        error = coalesce("recognition_error", "error")
        status = (
            when(error.isNotNull(), "error")
            .when(isnull("original_text"), "no_text")
            .otherwise("ok")
        )
        result_cols = ("locale", "original_text", "translated_text")
        return translate_foreign(
            texts, "original_text", "locale", self.target, self.translator
        ).select(
            col("name").alias("filename"),
            status.alias("status"),
            *[when(status == "ok", col(name)).alias(name) for name in result_cols],
            error.alias("error"),
        )


def select_images(bucket: DataFrame) -> DataFrame:
    """Filter to objects whose name has an image suffix. Matching is case-sensitive and does not require a dot."""
    return bucket.filter(ends_with_any(col("name"), IMAGE_SUFFIXES))


def describe_images(bucket: DataFrame) -> DataFrame:
    """Return each image's name, suffix, upload time, size and SHA-256."""
    name = col("name")
    return select_images(bucket).select(
        name.alias("file_name"),
        coalesce(
            *[when(name.endswith(suffix), suffix) for suffix in IMAGE_SUFFIXES]
        ).alias("suffix"),
        "updated_at",
        "size_bytes",
        sha2("content", 256).alias("content_sha256"),
    )


def recognise_text(
    bucket: DataFrame, model: SuppliedModel, *, share_answers: bool = False
) -> DataFrame:
    """Run OCR and return each image's ``name``, model response, ``locale`` and ``original_text``.

    By default, images are scanned once and not shuffled. ``share_answers`` deduplicates identical images before
    inference, at the cost of an extra scan and a shuffle.
    """
    images = select_images(bucket).select("name", "content")
    responses = (answer_distinct if share_answers else answer_each)(
        images, model, lit(_RECOGNITION_REQUEST), "content"
    )
    parsed = parse_response(
        responses, "textAnnotations array<struct<locale: string, description: string>>"
    )
    full_text = get("textAnnotations", 0)
    return parsed.select(
        *responses.columns,
        full_text["locale"].alias("locale"),
        full_text["description"].alias("original_text"),
    )


def append_image_text(
    spark: SparkSession, bucket: DataFrame | str, table: str, reader: ImageReader
) -> DataFrame:
    """Append a row to the existing ``table`` for each image with text. Images already in the table are skipped.

    Returns the ``filename`` and ``reason`` for images that failed inference and for rows that the table rejected.
    These are also stored with the table's other rejected rows.
    """
    if not spark.catalog.tableExists(table):
        raise ValueError(f"Create {table} first")
    target, (objects, with_content) = KeyedTable(spark, table), list_bucket(
        spark, bucket
    )
    results = reader.read(
        with_content(
            filter_new_rows(
                select_images(objects), "name", target.read().select("filename")
            )
        )
    )
    append_results = target.append(
        results.filter(col("status") != "no_text").withColumnRenamed("error", REASON)
    )
    return append_results.filter(isnotnull(REASON)).select("filename", REASON)


@scratch_scope()
def record_new_images(
    spark: SparkSession,
    bucket: DataFrame | str,
    table: str,
    reader: ImageReader,
    *,
    retry_errors: bool = False,
) -> None:
    """Process the images not yet in ``table`` and upsert one ``ImageReader.read`` result for each.

    Pass a folder path to process a real bucket incrementally. With ``retry_errors``, failed images are reprocessed.
    """
    objects, with_content = list_bucket(spark, bucket)
    target = MergeTable(spark, table, _OUTCOME_MERGE_RULE)
    images = select_images(objects)
    if run_count := target.batch_count():
        processed = target.merged().filter(
            isnull("latest.outcome.error") | lit(not retry_errors)
        )
        images = filter_new_rows(images, "name", processed.select("filename"))
    results = reader.read(with_content(images))
    outcome = struct(*results.drop("filename").columns).alias("outcome")
    target.merge(
        results.withColumn("latest", struct(lit(run_count).alias("run"), outcome))
    )


def maintain_image_text(
    bucket: DataFrame,
    table: str,
    reader: ImageReader,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a streaming query that runs ``record_new_images`` on each micro-batch of bucket objects."""

    def process_batch(images: DataFrame, _: int) -> None:
        record_new_images(bucket.sparkSession, images, table, reader)

    return start_stream(
        select_images(bucket).select("name", "content"),
        table,
        process_batch,
        trigger_interval,
    )
