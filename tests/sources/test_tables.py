import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.support import make_failing_df, collect_sorted_rows
from weirstone.sources import catalog
from weirstone.sources.batch_table import BatchTable
from weirstone.sources.merge_table import MergeRule, MergeTable
from weirstone.workspace import literal_frame


def test_publish_is_atomic_and_overwrites_only_with_replace(spark, database):
    table = f"{database}.numbers"
    with pytest.raises(Exception, match="planned"):
        catalog.publish_table(make_failing_df(spark.range(2)), table)
    assert not spark.catalog.tableExists(table)

    catalog.publish_table(spark.range(2), table)
    with pytest.raises(catalog.TableExistsError):
        catalog.publish_table(spark.range(3), table)
    with pytest.raises(ValueError, match="columns"):
        catalog.publish_table(spark.range(3).toDF("other"), table, replace=True)
    with pytest.raises(Exception, match="planned"):
        catalog.publish_table(make_failing_df(spark.range(3)), table, replace=True)
    assert collect_sorted_rows(spark.table(table)) == [(0,), (1,)]

    catalog.publish_table(spark.table(table).filter("id > 0"), table, replace=True)
    assert collect_sorted_rows(spark.table(table)) == [(1,)]


def test_only_tables_owned_by_current_run_are_dropped(spark, database):
    spark.range(1).write.saveAsTable(f"{database}.foreign")
    catalog.create_table(spark, f"{database}.own", "id bigint")
    assert [
        catalog.drop_table_if_owned(spark, f"{database}.{name}")
        for name in ("foreign", "own")
    ] == [False, True]
    assert catalog.list_tables(spark, database) == ["foreign"]


@pytest.mark.parametrize("name", ["", "a b", "a`; SELECT 1", "../a", "a..b"])
def test_invalid_table_identifiers_are_rejected(name):
    with pytest.raises(ValueError):
        catalog.quote_table_name(name)


def test_batch_append_is_idempotent_and_atomic(spark, database):
    table = BatchTable(spark, f"{database}.numbers")
    assert table.append(spark.range(2), "007")
    snapshot_df = table.read()
    with pytest.raises(Exception, match="planned"):
        table.append(make_failing_df(spark.range(5, 9)), "b")
    written = [
        table.append(df, batch_id)
        for df, batch_id in [(spark.range(9), "007"), (spark.range(5, 6), "b")]
    ]
    assert written == [False, True]
    assert table.append(spark.range(0), "empty") and table.batches() == [
        "007",
        "b",
        "empty",
    ]
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(0,), (1,)],
        [(0,), (1,), (5,)],
    )


def test_append_merge_and_read_do_not_list_all_batches(spark, database, monkeypatch):
    monkeypatch.delattr(BatchTable, "batches")
    monkeypatch.setattr("weirstone.sources.merge_table.GRACE_BATCHES", 1)
    table = MergeTable(
        spark, f"{database}.totals", MergeRule(("id",), {"amount": "sum"})
    )
    for _ in range(5):
        table.merge(spark.range(1).withColumn("amount", lit(1)))
    assert (
        collect_sorted_rows(table.read()),
        collect_sorted_rows(table.parts.read()),
    ) == ([(0, 5)], [(0, 1), (0, 4)])


def test_incremental_merge_matches_full_aggregation_and_compacts_parts(spark, database):
    table = MergeTable(
        spark, f"{database}.totals", MergeRule(("key",), {"amount": "sum"})
    )
    rng, expected_totals = random.Random(1), Counter()
    for batch_id in range(18):
        rows = [
            (rng.choice(["a", "b", "", None]), rng.randrange(1, 9))
            for _ in range(batch_id % 5)
        ]
        for _ in range(2 if batch_id in (3, 16) else 1):
            table.merge(
                literal_frame(spark, rows, "key string, amount bigint"), batch_id
            )
        for key, amount in rows:
            expected_totals[key] += amount
        assert dict(collect_sorted_rows(spark.table(table.name))) == expected_totals
    assert set(table.parts.batches()) - set(table.superseded_parts()) == {
        "16",
        "17",
        "18",
    }


def test_superseded_parts_from_current_run_are_dropped_after_grace_period(
    spark, database, monkeypatch
):
    monkeypatch.setattr("weirstone.sources.merge_table.GRACE_BATCHES", 2)
    table = MergeTable(
        spark, f"{database}.totals", MergeRule(("id",), {"amount": "sum"})
    )
    batch_df = spark.range(1).withColumn("amount", lit(1))
    with monkeypatch.context() as previous_run_patch:
        previous_run_patch.setattr(BatchTable, "_own_suffix", "-an_earlier_application")
        table.merge(batch_df)
    for _ in range(4):
        table.merge(batch_df)
    assert table.parts.batches() == ["1", "2", "3", "4", "5"]
    table.merge(batch_df)
    assert (table.parts.batches(), table.superseded_parts()) == (
        ["1", "4", "5", "6"],
        ["1"],
    )
    assert collect_sorted_rows(table.read()) == [(0, 6)]


def test_failed_merge_leaves_table_unchanged(spark, database):
    table = MergeTable(
        spark, f"{database}.totals", MergeRule(("id",), {"amount": "sum"})
    )
    table.merge(spark.range(1).withColumn("amount", lit(1)))
    with pytest.raises(Exception, match="planned"):
        table.merge(make_failing_df(spark.range(4)).withColumn("amount", lit(1)))
    assert (collect_sorted_rows(table.read()), table.batch_count()) == ([(0, 1)], 1)


@pytest.mark.parametrize("batch_id", [0, 3])
def test_batch_from_another_stream_raises_instead_of_being_skipped(
    spark, database, batch_id
):
    table = MergeTable(
        spark, f"{database}.totals", MergeRule(("id",), {"amount": "sum"})
    )
    batch_df = spark.range(1).withColumn("amount", lit(1))
    table.merge(batch_df)
    table.merge(batch_df)
    with pytest.raises(ValueError, match="another stream"):
        table.merge(batch_df, batch_id)
