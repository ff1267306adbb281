"""Text-to-speech, speech-to-text and audio extraction from stored responses."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    transform,
    try_validate_utf8,
    when,
)

from weirstone.functions.records import json_members
from weirstone.functions.text import decode_base64
from weirstone.operators.inference import answer_distinct, answer_each, parse_response
from weirstone.operators.supplied_model import SuppliedModel
from weirstone.sources.bucket import write_folder
from weirstone.sources.catalog import publish_json, publish_table
from weirstone.workspace import materialize, scratch_scope


@dataclass(frozen=True)
class Voice:
    """Voice and audio encoding settings for speech synthesis."""

    language_code: str = "en-gb"
    name: str = "en-GB-Standard-A"
    gender: str = "FEMALE"
    encoding: str = "MP3"


@dataclass(frozen=True)
class RecordingFormat:
    """Audio format and language of the input recordings. Their file extension is the lowercase encoding."""

    encoding: str = "FLAC"
    sample_rate_hertz: int = 44100
    language_code: str = "fr-FR"

    def select(self, bucket: DataFrame) -> DataFrame:
        return bucket.filter(col("name").endswith(f".{self.encoding.lower()}"))


@scratch_scope()
def synthesise(
    texts: DataFrame,
    key: str,
    text: str,
    model: SuppliedModel,
    voice: Voice,
    table: str,
) -> None:
    """Synthesise speech for each text.

    Writes the key, ``file_name``, ``audio`` and ``error`` to ``table``, since one file per text would create too
    many files at scale. Raw responses are stored as JSON in ``<table>_responses``.
    """
    responses = publish_json(
        request_speech(texts, key, text, model, voice), f"{table}_responses"
    )
    publish_table(decode_speech(responses, key, voice), table, replace=True)


def request_speech(
    texts: DataFrame, key: str, text: str, model: SuppliedModel, voice: Voice
) -> DataFrame:
    """Call the text-to-speech model and return each key with its response, ``{"audioContent": base64}``."""
    request = struct(
        struct(col(text).alias("text")).alias("input"),
        _literal_struct(
            languageCode=voice.language_code, name=voice.name, ssmlGender=voice.gender
        ).alias("voice"),
        _literal_struct(audioEncoding=voice.encoding).alias("audioConfig"),
    )
    return answer_distinct(texts.select(key, text), model, to_json(request), only=[key])


def decode_speech(responses: DataFrame, key: str, voice: Voice) -> DataFrame:
    """Decode each ``request_speech`` response into the key, ``file_name``, ``audio`` and ``error``."""
    decoded = parse_response(responses, "audioContent string").withColumn(
        "audio", decode_base64(col("audioContent"))
    )
    file_name = concat(col(key).cast("string"), lit(f".{voice.encoding.lower()}"))
    error = coalesce("error", when(isnull("audio"), "The response has no valid audio"))
    return decoded.select(
        key,
        when(error.isNull(), file_name).alias("file_name"),
        "audio",
        error.alias("error"),
    )


def transcribe(
    bucket: DataFrame,
    model: SuppliedModel,
    audio_format: RecordingFormat,
    *,
    share_answers: bool = False,
) -> DataFrame:
    """Transcribe the recordings in a bucket, returning one row per recording.

    Each row has ``file_name``, ``request``, ``audio_bytes``, the model response, ``transcript`` and ``status``.

    The model receives the audio as the payload and returns ``{"results": [{"alternatives": [{"transcript"}]}]}``,
    with one result per speech segment. By default, each request includes its file name and no audio is shuffled.
    With ``share_answers``, the file name is omitted and identical recordings are transcribed only once.
    """
    config = _literal_struct(
        encoding=audio_format.encoding,
        sampleRateHertz=audio_format.sample_rate_hertz,
        languageCode=audio_format.language_code,
    )
    request = struct(
        config.alias("config"), struct(col("name").alias("uri")).alias("audio")
    )
    recordings = audio_format.select(bucket).select(
        col("name").alias("file_name"),
        to_json(request).alias("request"),
        col("size_bytes").alias("audio_bytes"),
        "content",
    )
    if share_answers:
        responses = answer_distinct(
            recordings, model, to_json(struct(config.alias("config"))), "content"
        )
    else:
        responses = answer_each(recordings, model, col("request"), "content")
    parsed = parse_response(
        responses,
        "results array<struct<alternatives: array<struct<transcript: string>>>>",
    )
    top_transcripts = transform(
        "results", lambda result: get(result["alternatives"], 0)["transcript"]
    )
    status = (
        when(isnotnull("error"), "error")
        .when(isnull("transcript"), "no_speech")
        .otherwise("ok")
    )
    transcribed = parsed.withColumn(
        "transcript", nullif(array_join(top_transcripts, ""), lit(""))
    )
    return transcribed.withColumn("status", status).drop("results")


def export_audio(
    responses: DataFrame, folder: str, extension: str = "mp3"
) -> DataFrame:
    """Write the audio from each stored response (bucket object ``NAME.json``) to ``folder/NAME.<extension>``.

    Returns ``file_name`` and ``status`` ('ok', 'bad_json', 'no_audio' or 'bad_base64') for every response, and
    ``audio_name``, ``audio_bytes`` and ``audio_sha256`` for those that were written. If a folder name ends in the
    audio extension, its last dot is escaped as %2E to avoid a path collision with an audio file.
    """
    decoded = materialize(decode_responses(responses, extension))
    escaped_name = regexp_replace("audio_name", "%(?=00|25|2E|2F|long)", "%25")
    path = replace(escaped_name, lit(f".{extension}/"), lit(f"%2E{extension}/"))
    write_folder(
        decoded.filter(isnotnull("audio"))
        .select(path, "audio")
        .toDF("name", "content"),
        folder,
    )
    return summarise_audio(decoded)


def select_responses(bucket: DataFrame) -> DataFrame:
    return bucket.filter(col("name").endswith(".json"))


def decode_responses(responses: DataFrame, extension: str = "mp3") -> DataFrame:
    """Decode each stored response into ``file_name``, ``status``, ``audio_name`` and ``audio``."""
    audio_field = col("members")["audioContent"]
    has_audio_string = audio_field["kind"].eqNullSafe("string")
    status = (
        when(isnull("members"), "bad_json")
        .when(~has_audio_string, "no_audio")
        .when(isnull("audio"), "bad_base64")
        .otherwise("ok")
    )
    audio_name = when(
        isnotnull("audio"), regexp_replace("name", r"\.json\z", f".{extension}")
    )
    return (
        select_responses(responses)
        .withColumn(
            "members", json_members(try_validate_utf8(col("content").cast("string")))
        )
        .withColumn("audio", when(has_audio_string, decode_base64(audio_field["text"])))
        .select(
            col("name").alias("file_name"),
            status.alias("status"),
            audio_name.alias("audio_name"),
            "audio",
        )
    )


def summarise_audio(df: DataFrame) -> DataFrame:
    """Replace the ``audio`` column with its size in bytes and its SHA-256."""
    summary_cols = {
        "audio_bytes": octet_length("audio").cast("long"),
        "audio_sha256": sha2("audio", 256),
    }
    return df.withColumns(summary_cols).drop("audio")


def _literal_struct(**values: str | int) -> Column:
    return struct(*[lit(value).alias(name) for name, value in values.items()])
