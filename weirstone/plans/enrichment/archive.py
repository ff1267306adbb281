"""Resumable speech and language jobs that persist their outputs to a folder to avoid repeating costly inference."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, nullif, sha2, when

from weirstone.operators.language import detect_language, train_detector
from weirstone.operators.resumable import RESULTS, ResumableJob
from weirstone.operators.supplied_model import SuppliedModel
from weirstone.plans.enrichment import speech, translation
from weirstone.sources.bucket import list_bucket
from weirstone.sources.journal import RunJournal, Run
from weirstone.workspace import run_concurrently, scratch_database

SYNTHESIS = "speech_synthesis"
EXPORT = "audio_payload_export"
TRANSCRIPTION = "speech_transcription"
TRANSLATION = "text_translation"
DETECTION = "language_detection"
# Text column in each job's results, or None if the job produces no text.
_TEXT_COLUMN_BY_JOB = {
    SYNTHESIS: None,
    EXPORT: None,
    TRANSCRIPTION: "transcript",
    TRANSLATION: "translated_text",
    DETECTION: "text",
}
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


@dataclass(frozen=True)
class SpeechInputs:
    """Input datasets for the speech and language jobs.

    ``documents`` has ``doc_id``, ``text`` and ``lang``. ``recordings`` and ``responses`` are buckets or paths.
    ``sentences`` has ``file_name`` and ``text``. ``examples`` is the training data, with ``text`` and ``label``.
    """

    documents: DataFrame
    recordings: DataFrame | str
    responses: DataFrame | str
    sentences: DataFrame
    examples: DataFrame


@dataclass(frozen=True)
class SpeechModels:
    synthesiser: SuppliedModel
    transcriber: SuppliedModel
    translator: SuppliedModel
    voice: speech.Voice = speech.Voice()
    recording: speech.RecordingFormat = speech.RecordingFormat()
    target_language: str = "en"


@dataclass(frozen=True)
class SpeechArchive:
    """Runs the speech and language jobs, storing each job's output in its own subfolder of ``folder``.

    Responses and detections are stored as gzipped JSON, and audio as Parquet keyed by file name. Rerunning a job
    processes only new or previously failed items. Use a separate folder for each configuration.
    """

    spark: SparkSession
    folder: str

    def run_all(self, inputs: SpeechInputs, models: SpeechModels) -> None:
        """Run all five jobs concurrently."""
        documents = inputs.documents
        source_lang = coalesce("lang", lit("auto"))
        jobs = [
            lambda: self.synthesise(
                documents, "doc_id", "text", models.synthesiser, models.voice
            ),
            lambda: self.export_audio(inputs.responses),
            lambda: self.transcribe(
                inputs.recordings, models.transcriber, models.recording
            ),
            lambda: self.translate(
                documents,
                "doc_id",
                "text",
                models.target_language,
                models.translator,
                source_lang,
            ),
            lambda: self.detect_languages(
                inputs.sentences, "file_name", "text", inputs.examples
            ),
        ]
        run_concurrently(self.spark, lambda job: job(), jobs)

    def synthesise(
        self,
        texts: DataFrame,
        key: str,
        text: str,
        model: SuppliedModel,
        voice: speech.Voice,
    ) -> None:
        """Synthesise speech for each text. Results contain the key, ``file_name``, ``audio`` and ``error``."""

        def process_pending(pending: DataFrame, run: Run) -> None:
            responses = _write_json(
                run,
                "responses",
                speech.request_speech(pending, key, text, model, voice),
            )
            run.write(
                RESULTS, speech.decode_speech(responses, key, voice), compression="zstd"
            )

        self._job(SYNTHESIS).run(texts, key, process_pending)

    def export_audio(self, responses: DataFrame | str) -> None:
        """Decode a bucket of stored responses. See ``speech.decode_responses`` for the result columns."""
        objects, with_content = list_bucket(self.spark, responses)

        def process_pending(pending: DataFrame, run: Run) -> None:
            decoded = speech.decode_responses(with_content(pending))
            run.write(RESULTS, decoded.withColumn("error", nullif("status", lit("ok"))))

        self._job(EXPORT).run(
            _with_file_name(speech.select_responses(objects)),
            "file_name",
            process_pending,
        )

    def transcribe(
        self,
        bucket: DataFrame | str,
        model: SuppliedModel,
        audio_format: speech.RecordingFormat,
    ) -> None:
        """Transcribe the recordings in a bucket. See ``speech.transcribe`` for the result columns."""
        objects, with_content = list_bucket(self.spark, bucket)

        def process_pending(pending: DataFrame, run: Run) -> None:
            _write_json(
                run,
                RESULTS,
                speech.transcribe(with_content(pending), model, audio_format),
            )

        self._job(TRANSCRIPTION).run(
            _with_file_name(audio_format.select(objects)), "file_name", process_pending
        )

    def translate(
        self,
        texts: DataFrame,
        key: str,
        text: str,
        target: str,
        model: SuppliedModel,
        source: Column | None = None,
    ) -> None:
        """Translate each text. Results contain the key, ``source_language``, ``translated_text`` and the response."""
        source_lang = (
            (lit(None) if source is None else source)
            .cast("string")
            .alias("source_language")
        )

        def process_pending(pending: DataFrame, run: Run) -> None:
            keep_cols = [key, "source_language"]
            translated = translation.translate(
                pending, text, target, model, col("source_language"), only=keep_cols
            )
            _write_json(run, RESULTS, translated)

        self._job(TRANSLATION).run(
            texts.select(key, text, source_lang), key, process_pending
        )

    def detect_languages(
        self, texts: DataFrame, key: str, text: str, training_data: DataFrame
    ) -> None:
        """Train a language detector and apply it to each text.

        ``training_data`` must have ``text`` and ``label``. Results include ``language`` and ``confidence``.
        """

        def process_pending(pending: DataFrame, run: Run) -> None:
            detector = f"{scratch_database(self.spark, 'languages')}.detector"
            train_detector(training_data, "text", "label", detector)
            detected = detect_language(pending, "text", detector)
            _write_json(
                run, RESULTS, detected.withColumn("error", lit(None).cast("string"))
            )

        self._job(DETECTION).run(
            texts.select(key, col(text).alias("text")), key, process_pending
        )

    def results(self, job_name: str) -> DataFrame:
        """Return the latest result for each item of a job."""
        return self._job(job_name).results()

    def summary(self) -> DataFrame:
        """Return the ``status``, text, audio hash and detected language per ``item`` for every job that has run."""

        def summarise_job(job_name: str) -> DataFrame:
            job = self._job(job_name)
            results = job.results()

            def col_or_null(name: str | None) -> Column:
                return (
                    col(name) if name in results.columns else lit(None).cast("string")
                )

            return results.select(
                lit(job_name).alias("job_name"),
                col(job.key).cast("string").alias("item"),
                coalesce(
                    col_or_null("status"),
                    when(isnull("error"), "ok").otherwise("error"),
                ).alias("status"),
                col_or_null(_TEXT_COLUMN_BY_JOB[job_name]).alias("output_text"),
                sha2(col_or_null("audio"), 256).alias("audio_sha256"),
                col_or_null("language").alias("language"),
            )

        return reduce(
            DataFrame.unionByName,
            [
                summarise_job(name)
                for name in _TEXT_COLUMN_BY_JOB
                if self._job(name).journal.latest()
            ],
        )

    def _job(self, job_name: str) -> ResumableJob:
        return ResumableJob(RunJournal(self.spark, f"{self.folder}/{job_name}"))


def _write_json(run: Run, name: str, df: DataFrame) -> DataFrame:
    return run.write(name, df, "json", **_FAST_GZIP_OPTIONS)


def _with_file_name(bucket: DataFrame) -> DataFrame:
    return bucket.withColumn("file_name", col("name"))
