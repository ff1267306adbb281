import pytest

from tests.support import (
    assert_matches_sql,
    at,
    make_bucket_df,
    case_id,
    configured,
    crash_after_writing,
    deliver,
    get_physical_plan,
    collect_sorted_rows,
)
from weirstone.plans.lake import queries, sql, tags
from weirstone.plans.lake.discovery import Lake
from weirstone.plans.lake.runs import run_discovery
from weirstone.plans.lake.tables import LakeTables
from weirstone.sources.bucket import as_bucket, read_folder, write_folder
from weirstone.workspace import literal_frame


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.lake_asset_discovery, sql.LAKE_ASSETS),
        (queries.lake_schema_discovery, sql.LAKE_SCHEMAS),
        (queries.lake_tables_load, sql.PARTITION_PROFILES),
    ],
    ids=case_id,
)
def test_query_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


@pytest.fixture
def lake(database):
    return Lake("test", "lake", database)


def test_asset_discovery_scans_folder_and_overwrites_inventory(
    spark, database, tmp_path
):
    lake = Lake("test", "", database)
    names = ["raw/a/1.csv", "raw/a/x/y/2.csv", "raw/a/3.CSV", "ok/a/4.json"]
    names += ["raw/a/_done", "raw/a/.crc", "raw/loose.csv"]
    write_folder(make_bucket_df(spark, dict.fromkeys(names, "abc")), str(tmp_path))
    lake.discover_assets(make_bucket_df(spark, {"old/a/1.csv": ""}))
    assets_df = lake.discover_assets(read_folder(spark, str(tmp_path)))
    assert collect_sorted_rows(
        assets_df, "zone", "format", "file_count", "total_bytes", "folder_count"
    ) == [
        ("ok", "json", 1, 3, 1),
        ("raw", "csv", 2, 6, 2),
        ("raw", "other", 1, 3, 1),
    ]


def test_schema_discovery_infers_types_from_literal_syntax(spark, lake):
    # Some of these synthetic lines are intentionally malformed.
    json_lines = [
        '{"whole": 1, "mixed": 2, "quoted": "7", "exponent": 1e2, "Whole": [1], "empty": null, "say \\"hi\\"": true}',
        '{"whole": 123456789012345678901234567890, "clash": 1.0}',
        '{"twice": "first", "gone": 1, "twice": 2, "gone": null}',
        '{"whole": "cut',
        '{"whole": "trailing"} x',
        '[{"whole": "in an array"}]',
    ]
    csv_text = '\r\nmixed,clash,whole\r\n"-1.5",true,\r\n1,2\r\n1,"open,3'
    bucket_df = make_bucket_df(
        spark, {"lake/z/d/1.json": "\n".join(json_lines), "lake/z/d/2.csv": csv_text}
    )
    assert collect_sorted_rows(
        lake.discover_schemas(bucket_df), "field_name", "field_type", "value_count"
    ) == [
        ("Whole", "nested", 1),
        ("clash", "string", 2),
        ("exponent", "float", 1),
        ("mixed", "float", 2),
        ("quoted", "string", 1),
        ('say "hi"', "boolean", 1),
        ("twice", "integer", 1),
        ("whole", "integer", 2),
    ]


def test_incremental_discovery_adds_only_new_files_after_crash_or_redelivery(
    spark, lake, tmp_path
):
    def upload(name, updated_at):
        return as_bucket(
            deliver(
                make_bucket_df(spark, {name: "x"}, updated_at),
                tmp_path,
                "bucket_objects",
            )
        )

    with crash_after_writing("files"):
        lake.discover_new_files(upload("lake/z/d/dt=2/a.csv", at(0))).awaitTermination()
    upload("lake/z/d/dt=2/a.csv", at(500))
    upload("lake/z/d/dt=1/late.csv", at(500))
    lake.discover_new_files(
        upload("lake/z/d/dt=1/late.csv", at(119))
    ).awaitTermination()
    assert collect_sorted_rows(
        lake.file_table(spark).read(), "file_name", "due_at"
    ) == [
        ("lake/z/d/dt=1/late.csv", at(120)),
        ("lake/z/d/dt=2/a.csv", at(60)),
    ]


def test_folder_discovery_reads_every_file_once_across_runs(spark, lake, tmp_path):
    folder = tmp_path / "my bucket"
    initial_files = {
        "lake/z/d/100% a+b.csv": "n\n1",
        "lake/z/d/empty.csv": "",
        "lake/z/blank/_tmp/é.json": "?",
    }
    new_files = {
        "lake/z/d/.old/late.json": '{"n": 1.5, "N": true}',
        "lake/y/new/a.csv": "m\nx",
    }
    write_folder(make_bucket_df(spark, initial_files), str(folder))
    first_run_df = run_discovery(spark, lake, str(folder))

    (folder / "lake/z/d/100% a+b.csv").write_text("n\nX")
    write_folder(make_bucket_df(spark, new_files), str(folder))
    tags.attach_tags(
        lake,
        tags.PROTECTED,
        literal_frame(spark, [("y", "Y")], "zone string, value string"),
    )
    with crash_after_writing("file_fields"):
        run_discovery(spark, lake, str(folder))

    def make_fields(**types):
        return [
            {"field_name": name, "field_type": field_type}
            for name, field_type in types.items()
        ]

    assert collect_sorted_rows(run_discovery(spark, lake, str(folder))) == [
        ("y", "new", "Y", 1, 3, 1, make_fields(m="string"), False),
        ("z", "blank", None, 1, 1, 0, [], False),
        ("z", "d", None, 3, 24, 1, make_fields(N="boolean", n="float"), True),
    ]
    assert collect_sorted_rows(first_run_df, "dataset", "new_files", "fields") == [
        ("blank", 1, []),
        ("d", 2, make_fields(n="integer")),
    ]
    assert collect_sorted_rows(lake.file_table(spark).read(), "file_name") == [
        (name,) for name in sorted(initial_files | new_files)
    ]


def test_load_creates_typed_tables_and_is_idempotent(spark, tmp_path):
    # Some of these synthetic lines are intentionally malformed.
    files = {
        "lake/z/d/dt=1/dt=2/a.csv": "n,code,n\n0,007,1\n0,007,1\n1,2\n",
        "lake/z/d/dt=/b.json": '{"n": 2.5, "code": "x", "ok": false, "DT": {"s": ["s"]}}\nnull\n{}',
        "lake/z/d/dt=3.json": '{"code": true}',
        "lake/y/d/c.json": '{"n": 99999999999999999999}\n{"n": -4}',
    }
    LakeTables.load(make_bucket_df(spark, files), "lake", str(tmp_path))
    LakeTables.load(make_bucket_df(spark, files), "lake", str(tmp_path))
    tables = LakeTables.open(spark.newSession(), str(tmp_path))
    assert len([*tmp_path.iterdir()]) == 1
    assert tables.table("z", "d").columns == ["dt", "DT_2", "code", "n", "ok"]
    assert collect_sorted_rows(tables.table("z", "d")) == [
        (None, None, "true", None, None),
        ("", None, None, None, None),
        ("", '{"s":["s"]}', "x", 2.5, False),
        *[("1", None, "007", 1.0, None)] * 2,
    ]
    assert collect_sorted_rows(tables.quarantine(), "line_no", "line") == [
        (2, "null"),
        (4, "1,2"),
    ]
    assert collect_sorted_rows(
        tables.profile().filter("zone = 'y' OR field_name = 'ok' AND dt = ''")
    ) == [
        ("y", "d", None, "n", "integer", 2, 1, -4.0, None),
        ("z", "d", "", "ok", "boolean", 2, 1, None, 0),
    ]
    plan = get_physical_plan(tables.table("y", "d").filter("n < 0").select("n"))
    assert (
        "LessThan(integer_1,0)" in plan
        and "ReadSchema: struct<integer_1:bigint>" in plan
    )


def test_load_writes_small_dataset_to_one_file_and_large_dataset_to_multiple_files(
    spark, tmp_path
):
    partition_dirs = {None: "", "": "dt=/"} | {
        str(day): f"dt={day}/" for day in range(8)
    }
    value_counts = {"large": 11_000, "small": 2}
    files = {
        f"lake/z/{dataset}/{partition_dir}a.json": '{"n": 1}\n' * count
        + '{"n": null}\n\n{}'
        for dataset, count in value_counts.items()
        for partition_dir in partition_dirs.values()
    }
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        tables = LakeTables.load(make_bucket_df(spark, files), "lake", str(tmp_path))
    assert collect_sorted_rows(
        tables.profile(), "dataset", "dt", "row_count", "value_count"
    ) == [
        (dataset, day, count + 2, count)
        for dataset, count in value_counts.items()
        for day in partition_dirs
    ]
    file_counts = {
        name: tables.table("z", name).selectExpr("input_file_name()").distinct().count()
        for name in value_counts
    }
    assert file_counts["small"] == 1 and file_counts["large"] > 1


def test_empty_lake_has_no_tables_or_datasets(spark, lake, tmp_path):
    assert run_discovery(spark, lake, str(tmp_path)).isEmpty()
    assert (
        LakeTables.load(make_bucket_df(spark, {}), "", str(tmp_path))
        .profile()
        .isEmpty()
    )


def test_valid_tags_propagate_to_datasets_and_rejected_tags_have_no_effect(spark, lake):
    def attach(*requests):
        requests_df = literal_frame(spark, requests, "zone string, value string")
        return collect_sorted_rows(tags.attach_tags(lake, tags.PROTECTED, requests_df))

    assert attach(("a", "Y"), ("a", "Y"), ("b", "Y"), ("c", "y"), (None, "N")) == [
        (None, "N", "no_zone"),
        ("c", "y", "not_allowed"),
    ]
    assert attach(("a", "N"), ("b", "N"), ("b", "Y")) == [
        ("b", "N", "conflicting"),
        ("b", "Y", "conflicting"),
    ]
    bucket_df = make_bucket_df(spark, {f"lake/{zone}/d/f": "xy" for zone in "abc"})
    assert collect_sorted_rows(
        tags.list_datasets_with_tag(lake, tags.PROTECTED, bucket_df)
    ) == [
        ("a", "d", "N", 1, 2),
        ("b", "d", "Y", 1, 2),
        ("c", "d", None, 1, 2),
    ]
