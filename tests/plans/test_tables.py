import json

import pytest

from tests.support import (
    assert_matches_sql,
    at,
    make_bucket_df,
    case_id,
    collect_sorted_rows,
)
from weirstone.operators.backups import BackupVault
from weirstone.operators.keyed_table import KeyedTable
from weirstone.plans.tables import (
    csv_imports,
    databases,
    queries,
    specs,
    sql,
    wide_imports,
)
from weirstone.plans.tables.csv_imports import ManifestError
from weirstone.sources.batch_table import BatchTable
from weirstone.sources.bucket import write_folder
from weirstone.sources.catalog import TableExistsError, list_tables
from weirstone.sources.lines import object_lines
from weirstone.workspace import scratch_database


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.csv_autodetect_load, sql.STORE_VISITS),
        (queries.customer_manifest_import, sql.IMPORTED_CUSTOMERS),
        (queries.customer_import_rejects, sql.REJECTED_CUSTOMER_LINES),
        (queries.banking_catalog_build, sql.BANKING_FILE_OUTCOMES),
        (queries.staffing_tables_build, sql.STAFFING_LINE_OUTCOMES),
        (queries.column_constraint_violations, sql.USER_PROFILE_VIOLATIONS),
        (queries.primary_key_violations, sql.DUPLICATE_KEYS),
        (queries.wide_latest_view, sql.LATEST_SESSION_ROWS),
        (queries.wide_cells_upsert_stream, sql.CURRENT_CELLS),
    ],
    ids=case_id,
)
def test_query_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def manifest(table_name="Customer", **type_overrides):
    column_types = {
        "name": "STRING",
        "customer_id": "STRING",
        "location": "STRING",
    } | type_overrides
    columns = [
        {"column_name": name, "type_name": type_name}
        for name, type_name in column_types.items()
        if type_name
    ]
    return json.dumps(
        {
            "tables": [
                {
                    "table_name": table_name,
                    "file_patterns": ["in/*.csv"],
                    "columns": columns,
                }
            ]
        }
    )


# Synthetic customer data with deliberately invalid lines.
CUSTOMER_FILES = {
    "manifest.json": manifest(),
    "in/a.csv": f'"Lee, Ann",a,Rome\r\n\r\n"Open,b,Oslo\r\nBo,B,Bern\r\nCy,c,\r\nDi,{"d" * 37},Kiev\r\nEd,e,Lima',
    "in/b.csv": "Ed,e,Lima\nCy,c,Cork\n",
    "in/deeper/c.csv": "Fay,f,Fez\n",
}


def test_import_retry_is_idempotent_after_failure_before_append(
    spark, database, monkeypatch
):
    bucket_df = make_bucket_df(spark, CUSTOMER_FILES)
    customers = KeyedTable.create(spark, f"{database}.Customer", specs.CUSTOMER_SPEC)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "store", lambda *_: 1 / 0)
        csv_imports.import_manifest(bucket_df, "manifest.json", database)
    for _ in range(2):
        csv_imports.import_manifest(bucket_df, "manifest.json", database)
        assert collect_sorted_rows(customers.read()) == [
            ("B", "Bo", "Bern"),
            ("a", "Lee, Ann", "Rome"),
            ("c", "Cy", "Cork"),
        ]
        assert collect_sorted_rows(
            spark.table(f"{database}.customer_rejects"),
            "file_name",
            "line_no",
            "reason",
        ) == [
            ("in/a.csv", 3, "malformed"),
            ("in/a.csv", 5, "null_value"),
            ("in/a.csv", 6, "too_long"),
            ("in/a.csv", 7, "duplicate_key"),
            ("in/b.csv", 1, "duplicate_key"),
        ]


def test_manifest_import_reads_from_filesystem(spark, database, tmp_path):
    write_folder(make_bucket_df(spark, CUSTOMER_FILES), str(tmp_path))
    customers = KeyedTable.create(spark, f"{database}.Customer", specs.CUSTOMER_SPEC)
    csv_imports.import_manifest_file(spark, str(tmp_path / "manifest.json"), database)
    assert collect_sorted_rows(customers.read(), "customer_id") == [
        ("B",),
        ("a",),
        ("c",),
    ]
    assert collect_sorted_rows(
        spark.table(f"{database}.customer_rejects"), "line_no"
    ) == [(1,), (3,), (5,), (6,), (7,)]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "[]",
        manifest("Supplier"),
        manifest(name="INT64"),
        manifest(location=None),
        manifest(age="INT64"),
    ],
)
def test_manifest_must_match_target_table(spark, database, text):
    customers = KeyedTable.create(spark, f"{database}.Customer", specs.CUSTOMER_SPEC)
    with pytest.raises(ManifestError):
        csv_imports.import_manifest(
            make_bucket_df(spark, CUSTOMER_FILES | {"other.json": text}),
            "other.json",
            database,
        )
    assert customers.read().isEmpty()


def test_upsert_keeps_latest_record_regardless_of_run_order(spark, database):
    older_df = object_lines(
        make_bucket_df(spark, {"z.csv": "a,Old,Rome\nb,Only,Oslo"}, at(0))
    )
    newer_df = object_lines(
        make_bucket_df(
            spark,
            {"x.csv": "a,No,Bern", "y.csv": "a,First,Fez\na,Last,Cork\nb,,Lima"},
            at(1),
        )
    )
    for lines_df in (newer_df, older_df, newer_df):
        csv_imports.upsert_lines(lines_df, f"{database}.customer", specs.CUSTOMER_SPEC)
    customers = collect_sorted_rows(spark.table(f"{database}.customer"))
    assert customers == [("a", "Last", "Cork", "y.csv"), ("b", "Only", "Oslo", "z.csv")]
    assert collect_sorted_rows(spark.table(f"{database}.customer_rejects"), "line") == [
        ("b,,Lima",)
    ]


def test_banking_import_is_atomic_per_file(spark, database):
    files = {
        "a": "1,1,Cash\n+2,1,Loans\n",
        "b": "02,1,Again\n",
        "c": "3,1,\n",
        "d": "4,1,Fine\nx,1,Bad\n",
        "e": "",
    }
    bucket_df = make_bucket_df(
        spark,
        {f"import/category/{name}.csv": content for name, content in files.items()},
    )
    report_df = databases.build_banking_catalog(bucket_df, database)
    assert [row[2:] for row in collect_sorted_rows(report_df)] == [
        (2, 1, 0),
        (1, 1, 0),
        (1, 0, 1),
        (2, 1, 0),
        (0, 0, 0),
    ]
    categories_df = spark.table(f"{database}.category")
    assert categories_df.columns[-2:] == ["portfolio_info", "marketing_budget"]
    assert collect_sorted_rows(categories_df) == [(3, 1, None, None, None)]


def test_staffing_import_keeps_first_valid_record_per_key(spark, database):
    files = {
        "import/departments/b.csv": "7,Late,1,1\n",
        "import/departments/a.csv": "7,Wide,1,32768\n+7,First,,-32768",
    }
    report_df = databases.build_staffing_tables(make_bucket_df(spark, files), database)
    assert [row[-1] for row in collect_sorted_rows(report_df)] == [
        "bad_type",
        None,
        "duplicate_key",
    ]
    departments = KeyedTable(spark, f"{database}.departments")
    assert collect_sorted_rows(departments.read()) == [(7, "First", None, -32768)]
    assert departments.spec.primary_key == ("department_id",)


@pytest.fixture
def cell_files(spark, tmp_path):
    def make_cell(value, family="Sales", qualifier="", ts_micros=1, export_no=1):
        return dict(
            family=family,
            qualifier=qualifier,
            ts_micros=ts_micros,
            export_no=export_no,
            value=value,
        )

    records = [
        (
            "row",
            json.dumps(
                [
                    make_cell("fw=="),
                    make_cell("gA=="),
                    make_cell("/w==", ts_micros=2),
                    make_cell("AA==", family="sales"),
                ]
            ),
        ),
        ("row", json.dumps([make_cell("", ts_micros=2, export_no=2)])),
        # Deliberately truncated JSON record.
        ("cut", '[{"family": "Sales"'),
    ]
    spark.sparkContext.parallelize(records, 2).saveAsSequenceFile(
        str(tmp_path / "export")
    )
    return str(tmp_path / "export" / "part-*")


def test_cell_file_import_is_idempotent(spark, database, cell_files):
    for _ in range(2):
        table = wide_imports.import_cell_files(
            spark, cell_files, f"{database}.history", ["Sales"]
        )
        assert [row.value for row in table.read().orderBy("ts").collect()] == [
            b"\x80",
            b"",
        ]
        rejects_df = BatchTable(spark, f"{database}.history_rejects").read()
        assert collect_sorted_rows(rejects_df, "row_key", "reason") == [
            ("cut", "malformed"),
            ("row", "undeclared_family"),
        ]
    with pytest.raises(ValueError, match="not declared"):
        wide_imports.import_cell_files(
            spark, cell_files, f"{database}.history", ["Sales", "sales"]
        )


def test_restore_verification_drops_source_table_and_backup(
    spark, database, cell_files
):
    backup_store = BackupVault(spark, scratch_database(spark, "vault"))
    restored = wide_imports.verify_backup_restore(
        spark, cell_files, f"{database}.History", ["Sales"], backup_store
    )
    assert (restored.families, collect_sorted_rows(restored.read(), "value")) == (
        ("Sales",),
        [(b"",), (b"\x80",)],
    )
    assert list_tables(spark, database) == [
        "history_7_restored",
        "history_7_restored_parts",
        "history_rejects",
    ]
    assert list_tables(spark, backup_store.database) == []
    with pytest.raises(TableExistsError):
        wide_imports.verify_backup_restore(
            spark, cell_files, f"{database}.History", ["Sales"], backup_store
        )
