import subprocess
import sys
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit, rpad

from tests.recording_models import read_request_bodies, read_calls, recording
from tests.support import configured, collect_sorted_rows
from weirstone.operators import language
from weirstone.operators.inference import answer_distinct, answer_each
from weirstone.operators.supplied_model import SuppliedModel
from weirstone.plans.enrichment import stand_ins
from weirstone.workspace import literal_frame


def test_requests_are_deduplicated_and_not_resent_across_actions(spark, tmp_path):
    model = recording(
        lambda: lambda requests: [repr(tuple(request)) for request in requests],
        tmp_path,
        batch_size=2,
    )
    requests = [("a", b"x")] * 50 + [("a", b""), ("a", None), ("b", b"x"), ("", b"a")]
    requests_df = literal_frame(spark, requests, "body string, image binary")
    responses = answer_distinct(requests_df, model, col("body"), "image")
    for _ in range(2):
        assert collect_sorted_rows(responses, "response") == sorted(
            (repr(request),) for request in requests
        )
    assert (
        len(read_request_bodies(tmp_path)) == 5
        and max(map(len, read_calls(tmp_path))) == 2
    )


def test_key_only_projection_preserves_rows_with_null_or_duplicate_keys(
    spark, tmp_path
):
    model = recording(
        lambda: lambda requests: [request.body.upper() for request in requests],
        tmp_path,
    )
    requests = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "a"),
        (None, "c"),
        (2, "d"),
        (3, "d"),
    ]
    requests_df = literal_frame(spark, requests, "`the.id` int, body string")
    responses = answer_distinct(requests_df, model, col("body"), only=["`the.id`"])
    assert responses.columns == ["the.id", "response", "error", "attempts"]
    assert Counter(collect_sorted_rows(responses)) == Counter(
        (key, body.upper(), None, 1) for key, body in requests
    )
    assert read_request_bodies(tmp_path) == ["a", "b", "c", "d"]


def test_retries_are_bounded_and_errors_are_isolated_per_row(spark, tmp_path):
    def load_model():
        remaining_failures = {"flaky": 2, "poison": 99}

        def model(requests):
            for request in requests:
                remaining_failures[request.body] = (
                    remaining_failures.get(request.body, 0) - 1
                )
            if any(remaining_failures[request.body] >= 0 for request in requests):
                raise ConnectionError("try later")
            return [
                ValueError("no") if request.body == "invalid" else "{}"
                for request in requests
            ]

        return model

    requests_df = literal_frame(
        spark, [("fine",), ("flaky",), ("invalid",), ("poison",)], "body string"
    ).coalesce(1)
    assert collect_sorted_rows(
        answer_each(
            requests_df, recording(load_model, tmp_path, max_attempts=4), col("body")
        )
    ) == [
        ("fine", "{}", None, 5),
        ("flaky", "{}", None, 5),
        ("invalid", None, "ValueError: no", 6),
        ("poison", None, "ConnectionError: try later", 6),
    ]
    assert read_request_bodies(tmp_path).count("poison") == 6


@pytest.mark.parametrize(
    ("failures", "calls", "errors"),
    [(2, 3, 0), (999, 3 + 126, 64)],
    ids=["brief", "lasting"],
)
def test_outage_triggers_one_backoff_sequence_per_batch(
    monkeypatch, failures, calls, errors
):
    delays, batch_sizes = [], []

    def model(requests):
        batch_sizes.append(len(requests))
        return ["{}"] * len(requests) * (len(batch_sizes) > failures)

    monkeypatch.setattr(
        "weirstone.operators.supplied_model.time", SimpleNamespace(sleep=delays.append)
    )
    [responses] = SuppliedModel(lambda: model).answer_batches(
        [(pa.array(["{}"] * 64), pa.nulls(64))]
    )
    assert (delays, len(batch_sizes), responses.field("response").null_count) == (
        [1, 2],
        calls,
        errors,
    )


def test_yields_each_response_batch_before_the_next_model_call():
    batch_sizes = []

    def model(requests):
        batch_sizes.append(len(requests))
        return ["{}"] * len(requests)

    responses = SuppliedModel(lambda: model, batch_size=2).answer_batches(
        [(pa.array(["{}"] * 5), pa.nulls(5))]
    )
    assert [(len(batch), len(batch_sizes)) for batch in responses] == [
        (2, 1),
        (2, 2),
        (1, 3),
    ]


def test_batches_of_large_requests_are_limited_by_byte_size(spark):
    batch_size_model = SuppliedModel(
        lambda: lambda requests: [str(len(requests))] * len(requests)
    )
    large_body = rpad(col("id").cast("string"), 1 << 20, "x")
    batch_sizes = [
        int(size)
        for [size] in collect_sorted_rows(
            answer_each(spark.range(0, 20, 1, 1), batch_size_model, large_body),
            "response",
        )
    ]
    assert len(batch_sizes) == 20 and max(batch_sizes) <= 5
    assert (
        spark.sparkContext.getLocalProperty(
            "spark.sql.execution.arrow.maxBytesPerBatch"
        )
        is None
    )


def test_model_load_error_fails_the_job(spark):
    with pytest.raises(Exception, match="ZeroDivisionError"):
        answer_each(
            spark.range(1), SuppliedModel(lambda: 1 / 0, task_count=1), lit("{}")
        )


def test_executors_do_not_need_the_library_installed(tmp_path):
    pickled_model = cloudpickle.dumps(SuppliedModel(stand_ins.strict_translator))
    script = "import pickle, sys; pickle.load(sys.stdin.buffer).load(); assert 'weirstone' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_model,
        cwd=tmp_path,
        check=True,
        timeout=60,
    )


@pytest.fixture
def detector(spark, database):
    # Synthetic training sentences in two fictional languages.
    examples = [
        ("aba bab abba", "ab"),
        ("xyö zyx ZZY", "xy"),
        (None, "ab"),
        ("qqq", None),
    ]
    training_df = literal_frame(spark, examples, "text string, label string")
    language.train_detector(training_df, "text", "label", f"{database}.d")
    return f"{database}.d"


def test_language_detection_uses_full_text_and_is_independent_of_batching(
    spark, detector
):
    long_text = "abba " * 120_000 + "ZYX " * 400_000
    texts = literal_frame(
        spark,
        enumerate(["bab", None, "", long_text, "ba xy", "XYÖ", "ba xy"]),
        "n int, text string",
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        unbatched_rows = collect_sorted_rows(
            language.detect_language(texts, "text", detector),
            "n",
            "language",
            "confidence",
        )
    batched_df = language.detect_language(texts.coalesce(1), "text", detector)
    assert (
        collect_sorted_rows(batched_df, "n", "language", "confidence") == unbatched_rows
    )
    assert [unbatched_rows[n][1] for n in (0, 1, 3, 5)] == ["ab", None, "xy", "xy"]
    assert (
        unbatched_rows[4][1:] == unbatched_rows[6][1:]
        and 0.5 <= unbatched_rows[2][2] < unbatched_rows[0][2] <= 1
    )


def test_rejects_model_too_large_to_broadcast(spark, detector):
    with pytest.raises(ValueError, match="at most"):
        language.detect_language(
            spark.range(1).selectExpr("'a' AS text"), "text", detector, max_languages=1
        )
