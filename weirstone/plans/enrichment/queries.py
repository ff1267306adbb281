"""Entry points that run the enrichment jobs on a data folder. Stub models are used unless real ones are supplied."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from weirstone.functions.text import escape_count, percent_decode
from weirstone.operators.keyed_table import KeyedTable
from weirstone.operators.language import detect_language, train_detector
from weirstone.operators.supplied_model import RESPONSE_TYPE, SuppliedModel
from weirstone.plans.enrichment import images, languages, speech, stand_ins, translation
from weirstone.plans.enrichment.archive import SpeechArchive, SpeechInputs, SpeechModels
from weirstone.sources.bucket import read_bucket, read_folder, stream_bucket
from weirstone.sources.catalog import publish_json
from weirstone.sources.datasets import read_dataset
from weirstone.workspace import scratch_database, scratch_path, scratch_scope

RECOGNISER = SuppliedModel(stand_ins.text_recogniser)
TRANSLATOR = SuppliedModel(stand_ins.translator)
STRICT_TRANSLATOR = SuppliedModel(stand_ins.strict_translator)
TRANSCRIBER = SuppliedModel(stand_ins.speech_recogniser)
SYNTHESISER = SuppliedModel(stand_ins.speech_synthesiser)
IMAGE_READER = images.ImageReader(RECOGNISER, TRANSLATOR)

DETECTOR_TRAINING_END = datetime(2024, 2, 26, tzinfo=UTC)


def image_object_scan(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List the images in the bucket, or in ``folder`` if given, with their size and content hash."""
    return images.describe_images(
        read_folder(spark, folder) if folder else read_bucket(spark, data_dir)
    )


def image_text_table(
    spark: SparkSession, data_dir: str, reader: images.ImageReader = IMAGE_READER
) -> DataFrame:
    """Build a table of the text extracted from the bucket's images and its translation (French by default)."""
    table = KeyedTable.create(
        spark, _scratch_table_name(spark, "image_text"), images.IMAGE_TEXT_SPEC
    )
    with scratch_scope():
        images.append_image_text(
            spark, read_bucket(spark, data_dir), table.name, reader
        )
    return table.read()


def image_text_stream(
    spark: SparkSession, data_dir: str, reader: images.ImageReader = IMAGE_READER
) -> DataFrame:
    """Process all uploads as a stream and return the result for each image."""
    table = _scratch_table_name(spark, "handled_images")
    images.maintain_image_text(
        stream_bucket(spark, data_dir), table, reader
    ).awaitTermination()
    return spark.table(table).drop("error")


def text_translation(
    spark: SparkSession, data_dir: str, model: SuppliedModel = STRICT_TRANSLATOR
) -> DataFrame:
    """Translate every document into English. Model responses are stored as JSON."""
    table = _scratch_table_name(spark, "translations")
    with scratch_scope():
        translated = _translate_documents(spark, data_dir, model).drop(
            "translated_text"
        )
        stored = translation.parse_translation(publish_json(translated, table))
    return stored.select("doc_id", "source_language", _status(), "translated_text")


def speech_synthesis(
    spark: SparkSession, data_dir: str, model: SuppliedModel = SYNTHESISER
) -> DataFrame:
    """Synthesise speech for every document and return a summary of the stored audio."""
    table = _scratch_table_name(spark, "spoken_documents")
    documents = read_dataset(spark, data_dir, "documents")
    speech.synthesise(documents, "doc_id", "text", model, speech.Voice(), table)
    return speech.summarise_audio(
        spark.table(table).select("doc_id", _status(), "file_name", "audio")
    )


def speech_transcription(
    spark: SparkSession, data_dir: str, model: SuppliedModel = TRANSCRIBER
) -> DataFrame:
    """Transcribe each recording in the bucket. Model responses are stored as JSON."""
    table = _scratch_table_name(spark, "transcripts")
    with scratch_scope():
        transcripts = speech.transcribe(
            read_bucket(spark, data_dir), model, speech.RecordingFormat()
        )
        stored = publish_json(transcripts, table)
    return stored.select("file_name", "request", "status", "transcript", "audio_bytes")


def audio_payload_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the bucket's stored speech responses as audio files, reporting the reason for each failure."""
    return speech.export_audio(
        _responses(read_bucket(spark, data_dir)), folder or scratch_path(spark, "audio")
    )


def speech_language_run(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    synthesiser: SuppliedModel = SYNTHESISER,
    transcriber: SuppliedModel = TRANSCRIBER,
    translator: SuppliedModel = STRICT_TRANSLATOR,
) -> DataFrame:
    """Run synthesis, export, transcription, translation and detection into one folder and summarise its contents."""
    bucket = read_bucket(spark, data_dir)
    archive = SpeechArchive(spark, folder or scratch_path(spark, "speech"))
    sentences = languages.decode_sentences(bucket).withColumnRenamed("sentence", "text")
    inputs = SpeechInputs(
        documents=read_dataset(spark, data_dir, "documents"),
        recordings=bucket,
        responses=_responses(bucket),
        sentences=sentences.filter(~_is_detector_training_row()),
        examples=sentences.filter(_is_detector_training_row()),
    )
    archive.run_all(inputs, SpeechModels(synthesiser, transcriber, translator))
    return archive.summary()


def supplied_model_inference(
    spark: SparkSession,
    data_dir: str,
    recogniser: SuppliedModel = RECOGNISER,
    transcriber: SuppliedModel = TRANSCRIBER,
    translator: SuppliedModel = STRICT_TRANSLATOR,
) -> DataFrame:
    """Run inference on all images, recordings and documents, and return each input's raw response or error."""
    bucket = read_bucket(spark, data_dir)
    transcripts = speech.transcribe(
        bucket, transcriber, speech.RecordingFormat(), share_answers=True
    )
    responses_by_task = {
        "recognition": (
            images.recognise_text(bucket, recogniser, share_answers=True),
            "name",
        ),
        "transcription": (transcripts, "file_name"),
        "translation": (_translate_documents(spark, data_dir, translator), "doc_id"),
    }
    task_results = [
        df.select(
            lit(task).alias("task"),
            col(key).cast("string").alias("input"),
            _status(),
            *RESPONSE_TYPE.names,
        )
        for task, (df, key) in responses_by_task.items()
    ]
    return reduce(DataFrame.unionByName, task_results)


def percent_decode_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent-decode the bucket's sentences and count the escape sequences in each."""
    content = col("content")
    return (
        read_bucket(spark, data_dir)
        .filter(col("name").startswith("sentences/"))
        .select("name", percent_decode(content), escape_count(content))
        .toDF("file_name", "sentence", "escape_count")
    )


def language_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a detector on labelled sentences from before the training cutoff and detect the language of the rest."""
    sentences = languages.decode_sentences(read_bucket(spark, data_dir))
    detector = _scratch_table_name(spark, "detector")
    is_training = _is_detector_training_row()
    train_detector(sentences.filter(is_training), "sentence", "label", detector)
    detected = detect_language(
        sentences.filter(~is_training).select("file_name", "sentence"),
        "sentence",
        detector,
    )
    return publish_json(detected, _scratch_table_name(spark, "detections"))


def language_detection_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detector's predictions on holdout documents, which have no duplicates in the training set."""
    return languages.evaluate_detector(
        read_dataset(spark, data_dir, "documents"),
        _scratch_table_name(spark, "detector"),
    )


def detect_then_translate(
    spark: SparkSession, data_dir: str, model: SuppliedModel = TRANSLATOR
) -> DataFrame:
    """Return the unlabelled sentences in English, translating only those detected as another language."""
    sentences = languages.decode_sentences(read_bucket(spark, data_dir))
    detector = _scratch_table_name(spark, "detector")
    is_unknown = col("label") == languages.UNKNOWN_LANGUAGE
    train_detector(sentences.filter(~is_unknown), "sentence", "label", detector)
    detected = detect_language(
        sentences.filter(is_unknown).select("file_name", "sentence"),
        "sentence",
        detector,
    )
    table = _scratch_table_name(spark, "translations")
    with scratch_scope():
        translated = translation.translate_foreign(
            detected, "sentence", "language", "en", model, send_language=True
        )
        stored = publish_json(translated, table)
    return stored.select(
        "file_name",
        "sentence",
        col("language").alias("source_language"),
        "translated_text",
    )


def _translate_documents(
    spark: SparkSession, data_dir: str, model: SuppliedModel
) -> DataFrame:
    source_lang = coalesce("lang", lit("auto")).alias("source_language")
    documents = read_dataset(spark, data_dir, "documents").select(
        "doc_id", source_lang, "text"
    )
    keep_cols = ["doc_id", "source_language"]
    return translation.translate(
        documents, "text", "en", model, col("source_language"), only=keep_cols
    )


def _responses(bucket: DataFrame) -> DataFrame:
    return bucket.filter(col("name").startswith("responses/"))


def _is_detector_training_row() -> Column:
    return (col("label") != languages.UNKNOWN_LANGUAGE) & (
        col("updated_at") < lit(DETECTOR_TRAINING_END)
    )


def _status() -> Column:
    return when(isnull("error"), "ok").otherwise("error").alias("status")


def _scratch_table_name(spark: SparkSession, name: str) -> str:
    return f"{scratch_database(spark, 'enrichment')}.{name}"
