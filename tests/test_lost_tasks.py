"""Test task retries by failing every task once after it emits its rows, simulating executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from tests.support import collect_sorted_rows
from weirstone.operators.backups import BackupVault
from weirstone.operators.constraints import ColumnSpec, TableSpec
from weirstone.operators.keyed_table import KeyedTable
from weirstone.sources.bucket import write_folder
from weirstone.sources.merge_table import MergeRule, MergeTable

SIZE = 40


@pytest.fixture
def shaky(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("loss planned by the test")

    return spark.range(0, SIZE, 1, 2).mapInArrow(fail_first_attempt, "id bigint")


def test_backup_row_count_and_checksum_are_correct_after_retry(spark, database, shaky):
    shaky.createTempView(f"{database}_source")
    store = BackupVault(spark, database)
    store.back_up("nightly", [f"{database}_source"])
    assert store.verify("nightly") and collect_sorted_rows(
        store.record("nightly"), "row_count"
    ) == [(SIZE,)]


def test_append_and_merge_write_each_row_exactly_once(spark, database, shaky):
    keyed_table = KeyedTable.create(
        spark,
        f"{database}.ids",
        TableSpec((ColumnSpec("id", "bigint", True),), ("id",)),
    )
    keyed_table.append(shaky)
    merge_table = MergeTable(
        spark, f"{database}.totals", MergeRule(("id",), {"copies": "sum"})
    )
    merge_table.merge(shaky.withColumn("copies", lit(1)))
    assert collect_sorted_rows(keyed_table.read()) == [
        (row_id,) for row_id in range(SIZE)
    ]
    assert collect_sorted_rows(merge_table.read()) == [
        (row_id, 1) for row_id in range(SIZE)
    ]


def test_output_files_are_complete_after_retry(shaky, tmp_path):
    write_folder(
        shaky.selectExpr("string(id) AS name", "binary(string(id)) AS content"),
        str(tmp_path),
    )
    assert {path.name: path.read_text() for path in tmp_path.glob("[!.]*")} == {
        str(n): str(n) for n in range(SIZE)
    }
