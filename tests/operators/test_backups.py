from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import at, collect_sorted_rows
from weirstone.functions.times import HOUR
from weirstone.operators.backups import BackupError, BackupVault
from weirstone.operators.checksums import fingerprint
from weirstone.operators.constraints import ColumnSpec, TableSpec
from weirstone.operators.keyed_table import KeyedTable
from weirstone.operators.wide_table import WideTable
from weirstone.sources.batch_table import BatchTable
from weirstone.sources.catalog import TableExistsError, list_tables
from weirstone.workspace import literal_frame, scratch_database

NAMES_SPEC = TableSpec(
    (ColumnSpec("id", "int", required=True), ColumnSpec("name", max_length=5)), ("id",)
)


@pytest.fixture
def vault(spark):
    return BackupVault(spark, scratch_database(spark, "vault"))


@pytest.fixture
def names(spark, database):
    table = KeyedTable.create(spark, f"{database}.names", NAMES_SPEC)
    table.insert_values([(1, "Ann"), (2, None)])
    return table


def list_backup_files(store, backup_name):
    [backup_table] = store.record(backup_name).select("copy").first()
    return [
        Path(urlparse(uri).path) for uri in store.spark.table(backup_table).inputFiles()
    ]


def test_restores_database_snapshot_with_constraints(spark, database, vault, names):
    spark.sql(f"CREATE TABLE {database}.empty (labels map<string, int>) USING parquet")
    vault.back_up_database("nightly", database)
    names.insert_values([(3, "Later")])

    restored_db = scratch_database(spark, "restored")
    vault.restore_database("nightly", restored_db)
    assert list_tables(spark, restored_db) == ["empty", "names"]
    restored_table = KeyedTable(spark, f"{restored_db}.names")
    assert (
        collect_sorted_rows(restored_table.read()),
        restored_table.spec,
        names.read().count(),
    ) == ([(1, "Ann"), (2, None)], NAMES_SPEC, 3)
    with pytest.raises(TableExistsError):
        vault.restore("nightly", {"names": names.name})
    with pytest.raises(TableExistsError):
        vault.back_up("nightly", [names.name])


def test_restore_preserves_partitions(spark, database, vault):
    source = BatchTable(spark, f"{database}.loaded")
    restored = BatchTable(spark, f"{database}.restored")
    source.append(spark.range(2), "007")
    vault.back_up("nightly", [source.name])
    vault.restore("nightly", {source.name: restored.name})
    assert [
        restored.append(spark.range(2, 3), batch_id) for batch_id in ("007", "008")
    ] == [False, True]
    assert collect_sorted_rows(restored.read()) == [(0,), (1,), (2,)]


def test_backs_up_statically_empty_views(spark, database, vault):
    WideTable.create(spark, f"{database}.cells", ["Sales"])
    spark.sql(f"CREATE VIEW {database}.nothing AS SELECT 1 AS one WHERE false")
    vault.back_up_database("nightly", database)
    assert vault.verify("nightly").keys() == {"cells", "cells_parts", "nothing"}
    assert collect_sorted_rows(vault.record("nightly"), "row_count") == [(0,)] * 3


def test_interrupted_backup_is_not_listed_and_can_be_retried(
    spark, database, vault, names
):
    spark.sql(
        f"CREATE VIEW {database}.broken AS SELECT string(raise_error('planned')) AS value"
    )
    with pytest.raises(Exception, match="planned"):
        vault.back_up_database("nightly", database)
    assert vault.names() == []
    with pytest.raises(BackupError, match="no backup"):
        vault.restore_database("nightly", f"{database}_restored")
    vault.back_up("nightly", [names.name])
    assert vault.names() == ["nightly"]


@pytest.mark.parametrize(
    "damage",
    [Path.unlink, lambda path: path.write_bytes(b"made-up damage")],
    ids=["lost", "cut"],
)
def test_restore_rejects_corrupted_backup(spark, database, vault, names, damage):
    vault.back_up("nightly", [names.name])
    damage(
        max(list_backup_files(vault, "nightly"), key=lambda path: path.stat().st_size)
    )
    with pytest.raises(BackupError, match="damaged"):
        vault.restore("nightly", {names.name: f"{database}.restored"})
    assert not spark.catalog.tableExists(f"{database}.restored")


def test_expired_backups_fail_verification_and_are_deleted(vault, names):
    for name, retention in [("short", HOUR), ("long", 2 * HOUR), ("forever", None)]:
        vault.back_up(name, [names.name], retention, now=at(0))
    files = list_backup_files(vault, "short")
    assert vault.verify("short", now=at(59, 59))
    with pytest.raises(BackupError, match="expired"):
        vault.verify("short", now=at(60))
    assert vault.delete_expired(now=at(60)) == {"short": []}
    assert vault.names() == ["forever", "long"]
    assert (
        files
        and not any(path.exists() for path in files)
        and vault.leftovers().isEmpty()
    )


def test_delete_skips_backup_tables_created_by_another_application(spark, vault, names):
    vault.back_up("old", [names.name])
    [backup_table] = vault.verify("old").values()
    spark.sql(
        f"ALTER TABLE {backup_table} SET TBLPROPERTIES ('weirstone.created_by' = 'an earlier application')"
    )
    assert (vault.delete("old"), vault.names(), spark.table(backup_table).count()) == (
        [backup_table],
        [],
        2,
    )
    [(backup_name, orphaned_table, cleanup_sql)] = collect_sorted_rows(
        vault.leftovers()
    )
    spark.sql(cleanup_sql)
    assert (backup_name, orphaned_table) == (
        "old",
        backup_table,
    ) and vault.leftovers().isEmpty()


def test_checksum_ignores_row_order_but_detects_duplicates_and_null_positions(spark):
    first, second = ("a", None), (None, "a")
    variants = [
        [first, second],
        [second, first],
        [first, first],
        [first],
        [first] * 3,
        [],
    ]
    checksums = [
        fingerprint(literal_frame(spark, rows, "x string, y string"))
        for rows in variants
    ]
    assert checksums[0] == checksums[1] and len(set(checksums)) == 5
