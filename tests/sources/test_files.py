import math
import random
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id, substring_index

from tests.support import (
    assert_same_rows,
    make_bucket_df,
    configured,
    crash_after_writing,
    make_dataset_df,
    executed_plans,
    get_physical_plan,
    collect_sorted_rows,
)
from weirstone.sources.bucket import open_bucket, read_folder, write_folder
from weirstone.sources.datasets import SCHEMAS, conform_to_schema
from weirstone.sources.folder_lines import FolderLineReader
from weirstone.sources.lines import read_file_lines, object_lines
from weirstone.sources.loads import load_csv, load_ndjson


def test_objects_round_trip_through_folder(spark, tmp_path):
    contents = {
        "a.bin": bytes(range(256)),
        "_b/.c": b"",
        "d e/f=g/100%é": b"x" * 100_000,
    }
    write_folder(make_bucket_df(spark, contents), f"file:{tmp_path}")
    bucket_df = open_bucket(spark, str(tmp_path))
    assert dict(collect_sorted_rows(bucket_df, "name", "content")) == contents
    assert "Python" not in get_physical_plan(bucket_df.select("name", "size_bytes"))


def test_filtered_out_files_are_not_opened(spark, tmp_path):
    write_folder(make_bucket_df(spark, {"kept": "a", "gone": "b"}), str(tmp_path))
    bucket_df = read_folder(spark, str(tmp_path))
    (tmp_path / "gone").unlink()
    assert collect_sorted_rows(bucket_df.filter("name = 'kept'"), "content") == [
        (b"a",)
    ]


def test_file_with_different_content_is_not_overwritten(spark, tmp_path):
    (tmp_path / "a").write_text("mine")
    with pytest.raises(Exception, match="other content"):
        write_folder(make_bucket_df(spark, {"a": "theirs"}), str(tmp_path))
    assert (tmp_path / "a").read_text() == "mine"


def test_line_numbers_are_consistent_across_readers_and_block_sizes(spark, tmp_path):
    rng = random.Random(2)
    files = {
        name: [f"{name}é{i}" * rng.randrange(3) for i in range(300)] for name in "ab"
    }
    files["a"] = [""] * 700 + files["a"]
    contents = {
        name: "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
        for name, lines in files.items()
    }
    expected = [
        (name, line_no, line, header, line == header)
        for name, lines in files.items()
        for header in [next(filter(None, lines))]
        for line_no, line in enumerate(lines, 1)
        if line
    ]
    columns = [
        substring_index("file_name", "/", -1),
        "line_no",
        "line",
        "header",
        "is_header",
    ]
    assert (
        collect_sorted_rows(
            object_lines(make_bucket_df(spark, contents)).select(columns)
        )
        == expected
    )
    write_folder(make_bucket_df(spark, contents), str(tmp_path))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert (
            collect_sorted_rows(read_file_lines(spark, str(tmp_path)).select(columns))
            == expected
        )
    assert (
        collect_sorted_rows(
            read_file_lines(spark, [f"{tmp_path}/*", f"{tmp_path}/a"]).select(columns)
        )
        == expected
    )
    bucket_df = read_folder(spark, str(tmp_path))
    for block_bytes in (7, 500, 10**6):
        assert (
            collect_sorted_rows(
                FolderLineReader(str(tmp_path), block_bytes)(bucket_df).select(columns)
            )
            == expected
        )


def test_folder_read_parallelism_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("weirstone.sources.bucket.PAGE_ENTRIES", 7)
    monkeypatch.setattr("weirstone.sources.bucket.TASK_BYTES", 100)
    write_folder(
        make_bucket_df(
            spark, {"_large": "line\n" * 800} | dict.fromkeys(map(str, range(30)), "")
        ),
        str(tmp_path),
    )
    bucket_df = read_folder(spark, str(tmp_path))
    assert (bucket_df.count(), bucket_df.rdd.getNumPartitions()) == (
        31,
        max(40, spark.sparkContext.defaultParallelism),
    )
    partition_sizes = collect_sorted_rows(
        FolderLineReader(str(tmp_path), 400)(bucket_df)
        .groupBy(spark_partition_id())
        .count(),
        "count",
    )
    assert (
        len(partition_sizes) > 4 and sum(count for (count,) in partition_sizes) == 800
    )


@pytest.mark.parametrize(
    "events",
    [
        [
            {
                "id": 2**63 - 1,
                "event_name": "",
                "event_sec": 0.1 + 0.2,
                "tags": [None, {"id": None}],
                "positions": [],
            },
            *[
                {
                    "id": 1,
                    "event_name": ' "É"\n😀',
                    "event_sec": math.nan,
                    "tags": [],
                    "positions": [{"x": 1}],
                }
            ]
            * 2,
            {
                "id": 2,
                "match_period": "2024-01-01",
                "event_sec": -math.inf,
                "tags": [{"id": 3}, {"id": 1}],
            },
        ],
        [{"id": 1, "tags": [], "positions": [None]}],
        [],
    ],
)
def test_json_load_preserves_edge_case_values(spark, database, tmp_path, events):
    source_df = make_dataset_df(spark, "match_events", events)
    source_df.write.json(str(tmp_path / "events"))
    load = load_ndjson(spark, str(tmp_path / "events"), f"{database}.events")
    assert_same_rows(
        collect_sorted_rows(
            conform_to_schema(load.table.read(), SCHEMAS["match_events"])
        ),
        collect_sorted_rows(source_df),
    )
    assert load.rejects.read().isEmpty()


@pytest.mark.parametrize(
    ("file_format", "lines", "loaded", "refused"),
    # Synthetic lines, some intentionally malformed.
    [
        (
            "json",
            ['{"id": 1}', '{"id": 1}', "", '{"id": null}', "null", "{", "{"],
            3,
            3,
        ),
        ("json", ['{"id": 1}'], 1, 0),
        ("json", ["{"], 0, 1),
        ("json", [], 0, 0),
        ("csv", ["id,name", "1,", "1,", "", "2"], 2, 1),
        ("csv", [], 0, 0),
    ],
)
def test_reject_count_is_logged_without_scanning_rejects_table(
    spark, database, tmp_path, caplog, file_format, lines, loaded, refused
):
    (tmp_path / "lines").write_text("\n".join(lines))
    path, table = str(tmp_path), f"{database}.events"
    with executed_plans(spark) as plans:
        load = (
            load_ndjson(spark, path, table)
            if file_format == "json"
            else load_csv(read_file_lines(spark, path), table)
        )
    assert (load.table.read().count(), load.rejects.read().count()) == (loaded, refused)
    warning = f"{refused} lines could not be loaded into {table}; see {table}_rejects"
    assert caplog.messages == ([warning] if refused else [])
    assert not any(
        f"Scan parquet spark_catalog.{table}_rejects" in plan for plan in plans
    )


def test_json_load_is_idempotent_adds_columns_and_quarantines_bad_lines(
    spark, database, tmp_path
):
    # Synthetic lines, intentionally malformed.
    malformed_lines = ['{"id": 2', '{"id": 3}{"id": 4}', "[]", '[{"id": 5}]', "null"]
    (tmp_path / "first").write_bytes(
        "\n".join(['{"id": 1}', "", *malformed_lines, '{"id": 6}']).encode() + b"\xff"
    )
    (tmp_path / "second").write_text('{"id": 7, "place": {"x": 1}}\n{"id": "eight"}')
    (tmp_path / "third").write_text('{"place": {"y": 1}}')
    with crash_after_writing("events"):
        load_ndjson(spark, str(tmp_path / "first"), f"{database}.events", "first")
    for name in ("first", "second", "first"):
        load = load_ndjson(spark, str(tmp_path / name), f"{database}.events", name)
    assert collect_sorted_rows(load.table.read()) == [(1, None), (7, {"x": 1})]
    rejected_lines = [
        line for (line,) in collect_sorted_rows(load.rejects.read(), "line")
    ]
    assert rejected_lines == sorted([*malformed_lines, '{"id": 6}�', '{"id": "eight"}'])
    with pytest.raises(ValueError, match="nested fields"):
        load_ndjson(spark, str(tmp_path / "third"), f"{database}.events")


def test_csv_schema_is_inferred_across_files_with_different_headers(spark, database):
    files = {
        "a": 'n,price,day,is.new,note\r\n1,2,2024-02-29,true,7\r\n2,3\r\n3,"4,2024-03-01,true,x',
        "b": '\nnote,price,Note,unused\n" a, b",2.5,,\n',
        "empty": "",
    }
    load = load_csv(object_lines(make_bucket_df(spark, files)), f"{database}.visits")
    assert dict(load.table.read().dtypes) == {
        "n": "bigint",
        "price": "double",
        "day": "date",
        "is.new": "boolean",
        "note": "string",
        "Note_2": "string",
        "unused": "string",
    }
    load_csv(
        object_lines(make_bucket_df(spark, {"c": "price,n\n9,9\nfree,10"})),
        f"{database}.visits",
    )
    assert collect_sorted_rows(load.table.read(), "n", "price", "day", "note") == [
        (None, 2.5, None, " a, b"),
        (1, 2.0, date(2024, 2, 29), "7"),
        (9, 9.0, None, None),
    ]
    assert collect_sorted_rows(load.rejects.read(), "file_name", "reason") == [
        ("a", "malformed")
    ] * 2 + [("c", "bad_type")]


def test_type_inference_is_lossless(spark, database):
    header = "store,coupon,visit,flag,pinned,price"
    rows = ["007,1E5,9007199254740993,TRUE,1,19.90", "8,10,2.5,false,2,3"]
    lines_df = object_lines(make_bucket_df(spark, {"a": "\n".join([header, *rows])}))
    load = load_csv(lines_df, f"{database}.visits", as_text=["pinned"])
    assert collect_sorted_rows(load.table.read()) == [
        (*row.split(",")[:-1], float(row.split(",")[-1])) for row in rows
    ]


def test_malformed_json_is_parsed_once_after_schema_inference(
    spark, database, tmp_path
):
    (tmp_path / "rows").write_text('{"id": 1}\n{"id"')
    with executed_plans(spark) as plans:
        load = load_ndjson(spark, str(tmp_path), f"{database}.events")
    assert (
        sum("from_json" in plan for plan in plans)
        == load.table.read().count()
        == load.rejects.read().count()
        == 1
    )


def test_empty_csv_loads_as_empty_table(spark, database):
    assert (
        load_csv(object_lines(make_bucket_df(spark, {"a": ""})), f"{database}.visits")
        .table.read()
        .isEmpty()
    )
