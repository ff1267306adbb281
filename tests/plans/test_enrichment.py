import gzip
import json
import random
import re
from collections import Counter, defaultdict
from urllib.parse import unquote_to_bytes

import pytest

from tests.recording_models import read_request_bodies, recording
from tests.support import (
    assert_matches_sql,
    make_bucket_df,
    case_id,
    configured,
    crash_after_writing,
    deliver,
    executed_plans,
    logged_events,
    collect_records,
    collect_sorted_rows,
    run_sql,
)
from weirstone.operators.keyed_table import KeyedTable
from weirstone.operators.supplied_model import SuppliedModel
from weirstone.plans.enrichment import (
    archive,
    images,
    languages,
    queries,
    speech,
    sql,
    stand_ins,
    translation,
)
from weirstone.sources.bucket import as_bucket, read_folder
from weirstone.workspace import literal_frame


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.image_object_scan, sql.IMAGE_OBJECTS),
        (queries.image_text_table, sql.IMAGE_TEXTS),
        (queries.image_text_stream, sql.HANDLED_IMAGES),
        (queries.text_translation, sql.TRANSLATED_DOCUMENTS),
        (queries.speech_synthesis, sql.SPOKEN_DOCUMENTS),
        (queries.speech_transcription, sql.TRANSCRIPTS),
        (queries.audio_payload_export, sql.EXPORTED_AUDIO),
    ],
    ids=case_id,
)
def test_query_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_inference_returns_response_or_error_for_every_input(spark, data_dir):
    statements = {
        "recognition": sql.HANDLED_IMAGES,
        "transcription": sql.TRANSCRIPTS,
        "translation": sql.TRANSLATED_DOCUMENTS,
    }
    expected = [
        (task, str(next(iter(row.values()))), row["status"] == "error")
        for task, statement in statements.items()
        for row in run_sql(statement, data_dir)
    ]
    results = collect_records(queries.supplied_model_inference(spark, data_dir))
    assert Counter(
        (row["task"], row["input"], row["status"] == "error") for row in results
    ) == Counter(expected)
    assert all((row["error"] is None) != (row["response"] is None) for row in results)


def read_sentences(data_dir):
    objects = run_sql(
        "FROM bucket_objects WHERE starts_with(name, 'sentences/')", data_dir
    )
    for obj in objects:
        obj["label"] = obj["name"].split("/")[1]
        obj["text"] = unquote_to_bytes(obj["content"]).decode(errors="replace")
    return {obj["name"]: obj for obj in objects}


def test_percent_decoding_matches_urllib(spark, data_dir):
    expected = [
        (name, record["text"], len(re.findall(b"%[0-9a-fA-F]{2}", record["content"])))
        for name, record in read_sentences(data_dir).items()
    ]
    assert collect_sorted_rows(
        queries.percent_decode_sentences(spark, data_dir)
    ) == sorted(expected)


def test_language_detection_is_accurate_after_training_cutoff(spark, data_dir):
    sentences = read_sentences(data_dir)
    predictions = collect_records(queries.language_detection(spark, data_dir))
    assert sorted((row["file_name"], row["sentence"]) for row in predictions) == sorted(
        (name, record["text"])
        for name, record in sentences.items()
        if record["label"] == "und"
        or record["updated_at"] >= queries.DETECTOR_TRAINING_END
    )
    assert all(0 <= row["confidence"] <= 1 for row in predictions)
    label_pairs = [
        (sentences[row["file_name"]]["label"], row["language"]) for row in predictions
    ]
    is_correct = [
        label == language for label, language in label_pairs if label != "und"
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_unlabelled_sentences_are_translated_from_detected_language(
    spark, large_data_dir
):
    sentences = read_sentences(large_data_dir)
    labels_by_text = defaultdict(set)
    for record in sentences.values():
        labels_by_text[record["text"]] |= {record["label"]} - {"und"}
    rows = collect_sorted_rows(queries.detect_then_translate(spark, large_data_dir))
    assert [row[0] for row in rows] == sorted(
        name for name, record in sentences.items() if record["label"] == "und"
    )
    for _, sentence, language, english in rows:
        assert english == (
            sentence if language == "en" else f"[{language}>en] {sentence}"
        )
    is_correct = [
        language in labels_by_text[sentence]
        for _, sentence, language, _ in rows
        if labels_by_text[sentence]
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0
    assert {
        language for _, sentence, language, _ in rows if re.search("[ぁ-ヿ]", sentence)
    } == {"ja"}


def test_holdout_has_no_text_leakage_and_meets_accuracy_threshold(spark, data_dir):
    documents = run_sql(
        "FROM documents WHERE lang IS NOT NULL AND text <> '' ORDER BY doc_id DESC",
        data_dir,
    )
    min_id_by_text = {doc["text"]: doc["doc_id"] for doc in documents}
    holdout = {
        doc["doc_id"]: doc["text"]
        for doc in documents
        if min_id_by_text[doc["text"]] % 5 == 0
    }
    predictions = collect_records(queries.language_detection_holdout(spark, data_dir))
    assert sorted(row["doc_id"] for row in predictions) == sorted(holdout)
    distinct_predictions = {
        (holdout[row["doc_id"]], row["detected_lang"], row["confidence"])
        for row in predictions
    }
    assert len(distinct_predictions) == len(set(holdout.values()))
    long_text_is_correct = [
        row["is_correct"] for row in predictions if len(holdout[row["doc_id"]]) >= 200
    ]
    assert sum(long_text_is_correct) >= 0.93 * len(long_text_is_correct) > 0


def test_duplicate_texts_use_same_split_as_first_labelled_document(
    spark, database, caplog
):
    # Synthetic texts in two fictional languages.
    documents = [
        (1, "ab", "abba"),
        (2, "xy", "xyzzy"),
        (10, "ab", "abba"),
        (15, "ab", ""),
        (20, "ab", None),
    ]
    documents += [(3, None, "baba"), (5, "ab", "baba"), (6, "xy", "baba")]
    documents_df = literal_frame(
        spark, documents, "doc_id bigint, lang string, text string"
    )
    with caplog.at_level("INFO", "weirstone"):
        predictions_df = languages.evaluate_detector(
            documents_df, f"{database}.detector"
        )
    assert collect_sorted_rows(predictions_df.drop("confidence")) == [
        (5, "ab", "ab", True),
        (6, "xy", "ab", False),
    ]
    assert "accuracy of 0.5 on 2" in caplog.text


# Synthetic image payloads; one is intentionally invalid UTF-8.
IMAGES = {
    "_french.jpg": b"fr\tBonjour\nen\tlater region\0\xff",
    "regional_png": "fr-FR\tSalut",
    "copy.png": "fr-FR\tSalut",
    "same text.jpg": "\tSalut",
    "blank.png": "",
    "broken.jpg": b"\xff",
    "other.JPG": "de\tNie",
}


@pytest.fixture
def reader(tmp_path):
    recogniser = recording(stand_ins.text_recogniser, tmp_path / "recogniser")
    return images.ImageReader(
        recogniser, recording(stand_ins.translator, tmp_path / "translator")
    )


def test_append_image_text_skips_redundant_model_calls_and_reports_failures(
    spark, database, reader, tmp_path
):
    table = KeyedTable.create(spark, f"{database}.texts", images.IMAGE_TEXT_SPEC)
    table.insert_values([("copy.png",)], ["filename"])
    with executed_plans(spark) as plans:
        rejected_df = images.append_image_text(
            spark, make_bucket_df(spark, IMAGES), table.name, reader
        )
    assert not any(re.search(r"\) Exchange\nInput.*content", plan) for plan in plans)
    assert collect_sorted_rows(table.read()) == [
        ("_french.jpg", "Bonjour", "fr", "Bonjour"),
        ("copy.png", None, None, None),
        ("regional_png", "Salut", "fr-FR", "[fr] Salut"),
        ("same text.jpg", "Salut", "", "[fr] Salut"),
    ]
    reasons = [
        (name, reason.partition(":")[0])
        for name, reason in collect_sorted_rows(rejected_df)
    ]
    assert reasons == [("broken.jpg", "UnicodeDecodeError")]
    assert len(read_request_bodies(tmp_path / "recogniser")) == 5
    assert list(map(json.loads, read_request_bodies(tmp_path / "translator"))) == [
        {"q": "Salut", "target": "fr"}
    ]


def test_written_image_batch_is_not_reprocessed_after_crash(
    spark, database, reader, tmp_path
):
    def upload(contents):
        return as_bucket(
            deliver(make_bucket_df(spark, contents), tmp_path, "bucket_objects")
        )

    with crash_after_writing("handled_parts"):
        images.maintain_image_text(
            upload(IMAGES), f"{database}.handled", reader
        ).awaitTermination()
    stream_df = upload({"new.jpg": "de\t", "copy.png": "sent again"})
    images.maintain_image_text(
        stream_df, f"{database}.handled", reader
    ).awaitTermination()
    statuses = Counter(
        row.status for row in spark.table(f"{database}.handled").collect()
    )
    assert statuses == {"ok": 5, "no_text": 1, "error": 1}
    assert len(read_request_bodies(tmp_path / "recogniser")) == 7


def test_folder_ingestion_includes_hidden_and_empty_images_and_supports_retry(
    spark, database, reader, tmp_path
):
    folder = tmp_path / "bucket"
    table_name = f"{database}.handled"
    (folder / "_tmp").mkdir(parents=True)
    for name, content in {
        "_tmp/a.jpg": "de\tHallo",
        ".b.png": "fr\tOui",
        "empty.jpg": "",
    }.items():
        (folder / name).write_text(content)
    failing_translator = SuppliedModel(
        lambda: lambda requests: [OSError("down")] * len(requests)
    )
    images.record_new_images(
        spark,
        str(folder),
        table_name,
        images.ImageReader(reader.recogniser, failing_translator),
    )
    completed_rows = [
        (".b.png", "ok", "fr", "Oui", "Oui", None),
        ("empty.jpg", "no_text", None, None, None, None),
    ]
    assert collect_sorted_rows(spark.table(table_name)) == sorted(
        [("_tmp/a.jpg", "error", None, None, None, "OSError: down"), *completed_rows]
    )

    with executed_plans(spark) as plans:
        images.record_new_images(
            spark, str(folder), table_name, reader, retry_errors=True
        )
    # The plan lists its operators in execution order.
    [read_plan] = [plan for plan in plans if "read_contents" in plan]
    assert read_plan.rindex("LeftAnti") < read_plan.index("read_contents")
    assert collect_sorted_rows(spark.table(table_name)) == sorted(
        [("_tmp/a.jpg", "ok", "de", "Hallo", "[fr] Hallo", None), *completed_rows]
    )
    assert len(read_request_bodies(tmp_path / "recogniser")) == 4


def test_speech_language_run_returns_results_of_all_five_jobs(spark, data_dir):
    jobs = {
        archive.SYNTHESIS: (sql.SPOKEN_DOCUMENTS, None),
        archive.EXPORT: (sql.EXPORTED_AUDIO, None),
        archive.TRANSCRIPTION: (sql.TRANSCRIPTS, "transcript"),
        archive.TRANSLATION: (sql.TRANSLATED_DOCUMENTS, "translated_text"),
    }
    expected = [
        (
            job,
            str(next(iter(row.values()))),
            row["status"],
            row.get(text_column),
            row.get("audio_sha256"),
            None,
        )
        for job, (statement, text_column) in jobs.items()
        for row in run_sql(statement, data_dir)
    ]
    detections = collect_sorted_rows(
        queries.language_detection(spark, data_dir), "file_name", "sentence", "language"
    )
    expected += [
        (archive.DETECTION, name, "ok", text, None, language)
        for name, text, language in detections
    ]
    assert collect_sorted_rows(queries.speech_language_run(spark, data_dir)) == sorted(
        expected
    )


def test_rerun_processes_only_failed_and_new_items_without_catalog(spark, tmp_path):
    def translate(session, rows):
        speech_archive = archive.SpeechArchive(session, str(tmp_path / "kept"))
        model = recording(stand_ins.strict_translator, tmp_path / "calls")
        speech_archive.translate(
            literal_frame(session, rows, "id int, body string"),
            "id",
            "body",
            "en",
            model,
        )
        return collect_sorted_rows(
            speech_archive.summary(), "item", "status", "output_text"
        )

    failed_rows = [("2", "error", None), ("3", "error", None)]
    assert translate(spark, [(1, "eins"), (2, ""), (3, "")]) == [
        ("1", "ok", "[en] eins"),
        *failed_rows,
    ]
    rerun_rows = translate(
        spark.newSession(), [(1, "eins"), (2, "zwei"), (3, ""), (4, "vier")]
    )
    assert rerun_rows == [
        ("1", "ok", "[en] eins"),
        ("2", "ok", "[en] zwei"),
        failed_rows[1],
        ("4", "ok", "[en] vier"),
    ]
    assert [
        json.loads(body)["q"] for body in read_request_bodies(tmp_path / "calls")
    ] == ["", "", "eins", "vier", "zwei"]


def test_archive_shuffles_texts_once_per_job_and_writes_gzipped_json(spark, tmp_path):
    texts = [random.Random(n).randbytes(2000).hex() for n in range(200)]
    texts_df = literal_frame(spark, enumerate(texts), "id int, body string")
    input_bytes = sum(map(len, texts))
    speech_archive = archive.SpeechArchive(spark, str(tmp_path))
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), logged_events(spark) as events:
        speech_archive.synthesise(
            texts_df, "id", "body", queries.SYNTHESISER, speech.Voice()
        )
        speech_archive.translate(texts_df, "id", "body", "en", queries.TRANSLATOR)
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    assert (
        sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in task_metrics
        )
        < 2.5 * input_bytes
    )
    assert (
        sum(task["Output Metrics"]["Bytes Written"] for task in task_metrics)
        < 5 * input_bytes
    )
    files = tmp_path.glob(f"{archive.TRANSLATION}/*/results/*.json.gz")
    records = [
        json.loads(line)
        for path in files
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]
    assert sorted(record["translated_text"] for record in records) == sorted(
        f"[en] {text}" for text in texts
    )


def test_describe_images_supports_folder_source(spark, tmp_path):
    (tmp_path / "deep er").mkdir()
    for name, content in {
        "deep er/.é.png": b"abc",
        "_empty_jpg": b"",
        "photo.jpeg": b"abc",
    }.items():
        (tmp_path / name).write_bytes(content)
    metadata_df = images.describe_images(read_folder(spark, str(tmp_path)))
    assert [
        (*row[:2], row[3], row[4][:8]) for row in collect_sorted_rows(metadata_df)
    ] == [
        ("_empty_jpg", "jpg", 0, "e3b0c442"),
        ("deep er/.é.png", "png", 3, "ba7816bf"),
    ]


def test_export_audio_writes_only_valid_responses_and_is_idempotent(spark, tmp_path):
    # Synthetic responses; most are intentionally malformed.
    responses = {
        "r/wrapped.json.json": ('{\n"audioContent": "YW\\nJj"\n}\n', "ok"),
        "r/../empty.json": ('{"audioContent": ""}', "ok"),
        "r/unpadded.json": ('{"audioContent": "YQ"}', "bad_base64"),
        "r/number.json": ('{"audioContent": 1234}', "no_audio"),
        "r/nested.json": ('{"error": {"audioContent": "YWJj"}}', "no_audio"),
        "r/trailing.json": ('{"audioContent": "YWJj"}}', "bad_json"),
        "r/list.json": ('[{"audioContent": "YWJj"}]', "bad_json"),
        "r/bytes.json": (b'{"audioContent": "YWJj", "x": "\xff"}', "bad_json"),
    }
    bucket_df = make_bucket_df(
        spark, {name: content for name, (content, _) in responses.items()}
    )
    for _ in range(2):
        report_df = speech.export_audio(bucket_df, str(tmp_path))
        assert dict(collect_sorted_rows(report_df, "file_name", "status")) == {
            name: status for name, (_, status) in responses.items()
        }
        written = {
            str(path.relative_to(tmp_path)): path.read_bytes()
            for path in tmp_path.rglob("*")
            if path.is_file()
        }
        assert written == {"r/wrapped.json.mp3": b"abc", "r/%2E%2E/empty.mp3": b""}


def test_export_audio_handles_duplicate_json_keys_and_unsafe_file_names(
    spark, tmp_path
):
    names = [
        "1",
        "1.mp3/2",
        "1%2Emp3/2",
        "../3",
        "%2E%2E/3",
        "x" * 300,
        "x" * 301,
        "deep/" * 900 + "4",
        "nul\0",
    ]
    responses = {
        f"{name}.json": f'{{"audioContent": 0, "audioContent": "AAA{n}"}}'
        for n, name in enumerate(names)
    }
    report_df = speech.export_audio(make_bucket_df(spark, responses), str(tmp_path))
    assert collect_sorted_rows(report_df, "audio_name", "status") == sorted(
        (f"{name}.mp3", "ok") for name in names
    )
    assert len(
        {path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()}
    ) == len(names)


@pytest.mark.parametrize(("share_answers", "calls"), [(False, 3), (True, 2)])
def test_transcribe_keeps_duplicate_recordings_and_optionally_deduplicates_calls(
    spark, tmp_path, share_answers, calls
):
    bucket_df = make_bucket_df(
        spark, {"a.flac": b"oui\0", "b.flac": b"oui\0", "c.flac": b"", "d.FLAC": b"non"}
    )
    model = recording(stand_ins.speech_recogniser, tmp_path)
    results_df = speech.transcribe(
        bucket_df, model, speech.RecordingFormat(), share_answers=share_answers
    )
    assert collect_sorted_rows(results_df, "status", "transcript") == [
        ("no_speech", None),
        ("ok", "oui"),
        ("ok", "oui"),
    ]
    assert len(read_request_bodies(tmp_path)) == calls


def test_invalid_response_produces_row_level_error(spark):
    echo_model = SuppliedModel(
        lambda: lambda requests: [json.loads(request.body)["q"] for request in requests]
    )
    texts_df = literal_frame(
        spark, [('{"translatedText": "fine"}',), ("{}",), ("<html>",)], "text string"
    )
    results_df = translation.translate(texts_df, "text", "en", echo_model)
    assert collect_sorted_rows(results_df, "translated_text", "error") == [
        (None, "The response has no translation"),
        (None, "The response is not the expected JSON"),
        ("fine", None),
    ]
