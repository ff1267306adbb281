"""Independent DuckDB reference queries used to test the enrichment jobs' output with the stub models."""

# The content before the first NUL byte, decoded as UTF-8, or null if it is not valid UTF-8.
_TEXT_PREFIX = (
    "try(decode(unhex(regexp_extract(hex(content), '^([1-9A-F].|0[1-9A-F])*'))))"
)
_IS_IMAGE = "name[-3:] IN ('jpg', 'png')"

IMAGE_OBJECTS = f"""
SELECT
    name AS file_name, name[-3:] AS suffix, updated_at, octet_length(content) AS size_bytes,
    sha256(content) AS content_sha256
FROM bucket_objects WHERE {_IS_IMAGE}"""

HANDLED_IMAGES = f"""
WITH annotated AS (
    SELECT name, legible, [line FOR line IN split(legible, chr(10)) IF contains(line, chr(9))][1] AS annotation
    FROM (SELECT name, {_TEXT_PREFIX} AS legible FROM bucket_objects WHERE {_IS_IMAGE})
)
SELECT
    name AS filename,
    CASE WHEN legible IS NULL THEN 'error' WHEN annotation IS NULL THEN 'no_text' ELSE 'ok' END AS status,
    left(annotation, strpos(annotation, chr(9)) - 1) AS locale,
    substr(annotation, strpos(annotation, chr(9)) + 1) AS original_text,
    if(locale = 'fr', '', '[fr] ') || original_text AS translated_text
FROM annotated"""

IMAGE_TEXTS = f"SELECT filename, original_text, locale, translated_text FROM ({HANDLED_IMAGES}) WHERE status = 'ok'"

TRANSLATED_DOCUMENTS = """
SELECT
    doc_id, coalesce(lang, 'auto') AS source_language, if(text <> '', 'ok', 'error') AS status,
    '[' || source_language || '>en] ' || nullif(text, '') AS translated_text
FROM documents"""

SPOKEN_DOCUMENTS = """
SELECT
    doc_id, if(audio IS NULL, 'error', 'ok') AS status, if(audio IS NULL, NULL, doc_id || '.mp3') AS file_name,
    octet_length(audio) AS audio_bytes, sha256(audio) AS audio_sha256
FROM (
    SELECT doc_id, encode('en-GB-Standard-A' || chr(10) || 'MP3' || chr(10) || nullif(text, '')) AS audio FROM documents
)"""

TRANSCRIPTS = f"""
SELECT
    name AS file_name,
    json_object(
        'config', json_object('encoding', 'FLAC', 'sampleRateHertz', 44100, 'languageCode', 'fr-FR'),
        'audio', json_object('uri', name)
    )::VARCHAR AS request,
    CASE WHEN speech IS NULL THEN 'error' WHEN speech = '' THEN 'no_speech' ELSE 'ok' END AS status,
    nullif(speech, '') AS transcript, octet_length(content) AS audio_bytes
FROM (SELECT *, {_TEXT_PREFIX} AS speech FROM bucket_objects WHERE ends_with(name, '.flac'))"""

EXPORTED_AUDIO = r"""
WITH documents AS (
    SELECT name, try_cast(try(decode(content)) AS JSON) AS document
    FROM bucket_objects WHERE name LIKE 'responses/%.json'
),
judged AS (
    SELECT
        name, regexp_replace(document ->> 'audioContent', '\s', '', 'g') AS packed,
        CASE
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(document, 'audioContent') IS DISTINCT FROM 'VARCHAR' THEN 'no_audio'
            WHEN regexp_full_match(packed, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?') THEN 'ok'
            ELSE 'bad_base64'
        END AS status,
        from_base64(if(status = 'ok', packed, NULL)) AS audio
    FROM documents
)
SELECT
    name AS file_name, status, if(status = 'ok', name[:-6] || '.mp3', NULL) AS audio_name,
    octet_length(audio) AS audio_bytes, sha256(audio) AS audio_sha256
FROM judged"""
