import json

import pytest

from tests.support import (
    assert_matches_sql,
    make_bucket_df,
    crash_after_writing,
    collect_sorted_rows,
)
from weirstone.cli import main
from weirstone.operators.keyed_table import KeyedTable
from weirstone.plans.enrichment import sql as enrichment_sql
from weirstone.plans.enrichment.archive import SYNTHESIS, SpeechArchive
from weirstone.plans.lake import sql as lake_sql
from weirstone.plans.lake.tables import LakeTables
from weirstone.plans.monitoring import sql as monitoring_sql
from weirstone.plans.soccer import sql as soccer_sql
from weirstone.plans.tables import specs
from weirstone.plans.tables import sql as tables_sql
from weirstone.sources.bucket import write_folder
from weirstone.sources.datasets import read_dataset
from weirstone.workspace import literal_frame


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def bucket(data_dir):
    return f"{data_dir}/bucket_objects.parquet"


def run(*words, **options):
    main(
        [
            *words,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


def load_constant_translator():
    return lambda requests: ['{"translatedText": "mine"}'] * len(requests)


def test_list_prints_queries_with_descriptions(capsys):
    run("list")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        "penalties" in descriptions["penalty_success"]
        and not {"read_bucket", "answer_request"} & descriptions.keys()
    )


def test_query_writes_output_and_fails_if_path_exists(spark, data_dir, tmp_path):
    run("query", "penalty_success", data=data_dir, output=tmp_path / "out")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), soccer_sql.PENALTY_SUCCESS, data_dir
    )
    with pytest.raises(Exception, match="already exists"):
        run("query", "penalty_success", data=data_dir, output=tmp_path / "out")


def test_query_accepts_custom_model(spark, data_dir, tmp_path):
    model = f"model={__name__}:load_constant_translator"
    run(
        "query", "text_translation", data=data_dir, model=model, output=tmp_path / "out"
    )
    assert set(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "out")), "translated_text"
        )
    ) == {("mine",)}


def test_explore_prints_result(spark, data_dir, capsys):
    run(
        "explore",
        data=data_dir,
        request=json.dumps({"explore": "events", "measures": ["events.event_count"]}),
    )
    assert (
        f"{read_dataset(spark, data_dir, 'events').count()}|" in capsys.readouterr().out
    )


def test_explore_reuses_cached_result(spark, data_dir, tmp_path):
    request = json.dumps(
        {"explore": "order_items", "measures": ["order_items.item_count"]}
    )
    for _ in range(2):
        run("explore", data=data_dir, request=request, cache=tmp_path)
    assert len([*tmp_path.glob("*/*/rows")]) == 1


def test_match_analysis_resumes_correctly_after_two_failures(
    spark, data_dir, database, tmp_path
):
    inputs = {
        "events": "match_events",
        "matches": "soccer_matches",
        "competitions": "soccer_competitions",
    }
    inputs |= {"players": "soccer_players"}
    for name in inputs.values():
        read_dataset(spark, data_dir, name).write.json(str(tmp_path / name))
    options = {option: tmp_path / name for option, name in inputs.items()} | {
        "tag_names": tmp_path / "tags.csv"
    }

    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run("match-analysis", database=database, **options)
    (tmp_path / "tags.csv").write_text("tag_id,tag_name\n\n101,goal\n")
    with crash_after_writing("tag_names"):
        run("match-analysis", database=database, **options)
    for output in ("first", "second"):
        run("match-analysis", database=database, output=tmp_path / output, **options)
        row_counts = dict(
            collect_sorted_rows(
                spark.read.parquet(str(tmp_path / output)), "output_name", "row_count"
            )
        )
        assert len(row_counts) == 9 and row_counts["tag_names"] == 1
        assert all(
            row_counts[name] == read_dataset(spark, data_dir, name).count()
            for name in inputs.values()
        )
    assert_matches_sql(
        spark.table(f"{database}.shot_distance_histogram"),
        soccer_sql.SHOT_DISTANCE_HISTOGRAM,
        data_dir,
    )
    with pytest.raises(ValueError, match="other files or settings"):
        run(
            "match-analysis",
            "--scales",
            "120",
            "100",
            "80",
            "100",
            database=database,
            **options,
        )


@pytest.mark.parametrize(
    ("file_format", "text"), [("json", '{"n": 1}\n{"n"'), ("csv", "n\n1\n2,3")]
)
def test_load_is_idempotent_for_same_load_id(
    spark, database, tmp_path, capsys, file_format, text
):
    (tmp_path / "rows").write_text(text)
    for _ in range(2):
        run(
            "load",
            path=tmp_path,
            table=f"{database}.numbers",
            format=file_format,
            load_id="monday",
        )
    assert collect_sorted_rows(spark.table(f"{database}.numbers"), "n") == [(1,)]
    assert capsys.readouterr().out.count("malformed") == 2


def test_imported_table_is_backed_up_and_restored(spark, data_dir, bucket, database):
    KeyedTable.create(spark, f"{database}.Customer", specs.CUSTOMER_SPEC)
    run(
        "import-manifest",
        bucket=bucket,
        manifest="import/manifest.json",
        database=database,
    )
    run("back-up", database=database, vault=f"{database}_vault", name="weekly", days=7)
    run("expire-backups", vault=f"{database}_vault")
    run(
        "restore",
        vault=f"{database}_vault",
        name="weekly",
        database=f"{database}_again",
    )
    assert_matches_sql(
        spark.table(f"{database}_again.customer"),
        tables_sql.IMPORTED_CUSTOMERS,
        data_dir,
    )


def test_cells_are_imported(spark, database, tmp_path):
    cell = {
        "family": "Sales",
        "qualifier": "q",
        "ts_micros": 1,
        "export_no": 1,
        "value": "YQ==",
    }
    records = spark.sparkContext.parallelize([(b"row", json.dumps([cell]).encode())], 1)
    records.saveAsSequenceFile(str(tmp_path / "cells"))
    run(
        "import-cells",
        pattern=tmp_path / "cells",
        table=f"{database}.cells",
        families="Sales",
    )
    assert collect_sorted_rows(
        spark.table(f"{database}.cells"), "row_key", "value"
    ) == [("row", b"a")]


def test_traffic_alerts_populate_outbox(spark, data_dir, database):
    run("traffic-alerts", data=data_dir, table=f"{database}.outbox")
    outbox_df = spark.table(f"{database}.outbox").drop("condition")
    assert_matches_sql(outbox_df, monitoring_sql.TRAFFIC_NOTIFICATIONS, data_dir)


def test_alert_delivery_is_idempotent(spark, data_dir, database):
    for _ in range(2):
        run("deliver-alerts", data=data_dir, table=f"{database}.log")
    delivered_df = spark.table(f"{database}.log").select(
        "resource_labels", "opened_at", "closed_at", "close_reason"
    )
    assert_matches_sql(delivered_df, monitoring_sql.TRAFFIC_INCIDENTS, data_dir)


def test_speech_and_language_outputs_are_written_to_specified_folder(spark, tmp_path):
    # Synthetic texts in two fake languages, a stub recording and a fake response.
    texts_df = literal_frame(
        spark,
        [(1, "abba", "ab"), (2, "xyzzy", "xy")],
        "id int, text string, label string",
    )
    texts_df.write.parquet(str(tmp_path / "texts"))
    write_folder(
        make_bucket_df(spark, {"a.flac": "oui", "b.json": '{"audioContent": "YWJj"}'}),
        str(tmp_path / "bucket"),
    )
    archive_dir = tmp_path / "kept"
    module = "weirstone.plans.enrichment.stand_ins"
    text_options = {
        "input": tmp_path / "texts",
        "key": "id",
        "text": "text",
        "folder": archive_dir,
    }
    run("synthesise", model=f"{module}:speech_synthesiser", **text_options)
    run(
        "translate",
        model=f"{module}:translator",
        target="fr",
        source="label",
        **text_options,
    )
    run("detect-language", examples=tmp_path / "texts", **text_options)
    run(
        "transcribe",
        model=f"{module}:speech_recogniser",
        bucket=tmp_path / "bucket",
        folder=archive_dir,
    )
    run("export-audio", bucket=tmp_path / "bucket", folder=tmp_path / "audio")

    archive = SpeechArchive(spark, str(archive_dir))
    assert collect_sorted_rows(
        archive.summary().filter("output_text IS NOT NULL"), "output_text", "language"
    ) == [
        ("[ab>fr] abba", None),
        ("[xy>fr] xyzzy", None),
        ("abba", "ab"),
        ("oui", None),
        ("xyzzy", "xy"),
    ]
    assert collect_sorted_rows(archive.results(SYNTHESIS), "file_name", "audio")[0] == (
        "1.mp3",
        b"en-GB-Standard-A\nMP3\nabba",
    )
    assert (tmp_path / "audio/b.mp3").read_text() == "abc"


def test_image_commands_accept_model_options(spark, data_dir, bucket, database):
    module = "weirstone.plans.enrichment.stand_ins"
    models = {
        "recogniser": f"{module}:text_recogniser",
        "translator": f"{module}:translator",
    }
    run("image-text", bucket=bucket, table=f"{database}.texts", **models)
    assert_matches_sql(
        spark.table(f"{database}.texts"), enrichment_sql.IMAGE_TEXTS, data_dir
    )
    run(
        "record-images",
        "--retry-errors",
        bucket=bucket,
        table=f"{database}.handled",
        **models,
    )
    assert_matches_sql(
        spark.table(f"{database}.handled").drop("error"),
        enrichment_sql.HANDLED_IMAGES,
        data_dir,
    )


def test_discover_lake_catalogs_assets_and_schemas(spark, data_dir, bucket, database):
    run(
        "discover-lake",
        bucket=bucket,
        name="customer-engagements",
        root="lake",
        database=database,
    )
    assert_matches_sql(
        spark.table(f"{database}.assets"), lake_sql.LAKE_ASSETS, data_dir
    )
    assert_matches_sql(
        spark.table(f"{database}.schemas"), lake_sql.LAKE_SCHEMAS, data_dir
    )


def test_lake_is_updated_and_loaded(spark, data_dir, bucket, database, tmp_path):
    run(
        "update-lake",
        bucket=bucket,
        name="customer-engagements",
        root="lake",
        database=database,
    )
    assert_matches_sql(
        spark.table(f"{database}.schemas"), lake_sql.LAKE_SCHEMAS, data_dir
    )
    run("load-lake", bucket=bucket, root="lake", folder=tmp_path)
    assert_matches_sql(
        LakeTables.open(spark, str(tmp_path)).profile(),
        lake_sql.PARTITION_PROFILES,
        data_dir,
    )
