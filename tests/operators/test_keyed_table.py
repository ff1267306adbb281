import json
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import at, configured, executed_plans, collect_sorted_rows
from weirstone.operators.constraints import (
    ColumnSpec,
    TableSpec,
    find_column_violations,
    count_distinct_rows_per_key,
    find_key_violations,
    profile_columns,
)
from weirstone.operators.keyed_table import ConstraintError, KeyedTable
from weirstone.workspace import literal_frame, scratch_database

REGIONS_SPEC = TableSpec(
    (ColumnSpec("id", "smallint", required=True), ColumnSpec("name", max_length=2)),
    ("id",),
)
ROWS = st.tuples(
    st.sampled_from([*range(12), None, 32768]),
    st.sampled_from([None, "", "😀é", "ab "]),
)


@pytest.fixture
def regions(spark, database):
    return KeyedTable.create(spark, f"{database}.regions", REGIONS_SPEC)


@settings(max_examples=3)
@given(st.lists(st.lists(ROWS, min_size=12), min_size=2, max_size=2))
def test_append_stores_valid_rows_and_records_rejection_reasons(spark, batches):
    table = KeyedTable.create(
        spark, f"{scratch_database(spark, 'test')}.regions", REGIONS_SPEC
    )
    expected_stored, expected_rejected = {}, Counter()

    def get_column_violation(key, name):
        return (
            "null_value"
            if key is None
            else "too_long" if name == "ab " else "bad_type" if key > 32767 else None
        )

    for batch in batches:
        table.append(literal_frame(spark, batch, "id bigint, name string"))
        key_counts = Counter(
            key for key, name in batch if not get_column_violation(key, name)
        )
        existing_keys = set(expected_stored)
        for key, name in batch:
            conflict = (
                "key_exists"
                if key in existing_keys
                else "duplicate_key" if key_counts[key] > 1 else None
            )
            if reason := get_column_violation(key, name) or conflict:
                expected_rejected[key, name, reason] += 1
            else:
                expected_stored[key] = name
    assert collect_sorted_rows(table.read()) == sorted(expected_stored.items())
    rejected = [
        (json.loads(row), reason)
        for row, reason in collect_sorted_rows(table.refused_rows.read())
    ]
    assert (
        Counter((row.get("id"), row.get("name"), reason) for row, reason in rejected)
        == expected_rejected
    )


@pytest.mark.parametrize(
    ("values", "columns"),
    [
        ([(2, "ok"), (1, "no")], None),
        ([(2, "a"), (2, "a")], None),
        ([(2.5, "a")], None),
        ([("a",)], ["name"]),
    ],
)
def test_insert_with_invalid_row_writes_nothing(regions, values, columns):
    regions.insert_values([(1,)], ["id"])
    with pytest.raises(ConstraintError):
        regions.insert_values(values, columns)
    assert collect_sorted_rows(regions.read()) == [(1, None)]


def test_validation_results_are_stable_after_valid_rows_are_written(spark, regions):
    validation_df = regions.append(literal_frame(spark, [(1,), (2,), (2,)], "id int"))
    assert collect_sorted_rows(validation_df) == [
        (1, None),
        (2, "duplicate_key"),
        (2, "duplicate_key"),
    ]


def test_self_referencing_append_validates_pre_write_snapshot(regions):
    regions.insert_values([(1,), (2,)], ["id"])
    assert collect_sorted_rows(
        regions.append(regions.read().selectExpr("id + 1 AS id"))
    ) == [(2, "key_exists"), (3, None)]


def test_small_append_filters_existing_keys_with_broadcast_semi_join(spark, regions):
    regions.insert(spark.range(20_000))
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    ), executed_plans(spark) as plans:
        assert collect_sorted_rows(
            regions.append(spark.range(19_999, 20_001, 1, 1))
        ) == [(19_999, "key_exists"), (20_000, None)]
    assert any("BroadcastHashJoin LeftSemi" in plan for plan in plans)
    assert not any("SortMerge" in plan for plan in plans)


@pytest.mark.parametrize(
    ("order", "first_of_two"), [((), "duplicate_key"), (["name"], None)]
)
def test_key_conflicts_are_joined_to_batch_once_when_broadcast_is_disabled(
    spark, regions, order, first_of_two
):
    regions.insert_values([(1, "EU")])
    expected = [
        *[(None, "", "null_value")] * 2,
        *[(1, None, "key_exists")] * 2,
        (2, "a", first_of_two),
        (2, "b", "duplicate_key"),
        (3, None, None),
        (3, "abc", "too_long"),
        (32768, "", "bad_type"),
    ]
    batch_df = literal_frame(
        spark, [row[:2] for row in expected], "id int, name string"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert regions.append(batch_df.limit(0), order).isEmpty()
        with executed_plans(spark) as plans:
            assert collect_sorted_rows(regions.append(batch_df, order)) == expected
    assert collect_sorted_rows(regions.read()) == [
        (1, "EU"),
        *[(key, name) for key, name, reason in expected if not reason],
    ]
    rejected = [
        (json.loads(row), reason)
        for row, reason in collect_sorted_rows(regions.refused_rows.read())
    ]
    expected_rejected = Counter(row for row in expected if row[2])
    assert (
        Counter((row.get("id"), row.get("name"), reason) for row, reason in rejected)
        == expected_rejected
    )
    assert sum("SortMergeJoin LeftOuter" in plan for plan in plans) == 1


def test_large_append_to_small_table_with_few_conflicts_avoids_shuffle_join(
    spark, regions
):
    regions.insert_values([(-1,), (0,)], ["id"])
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    ), executed_plans(spark) as plans:
        validation_df = regions.append(spark.range(20_000).union(spark.range(1, 2)))
    assert collect_sorted_rows(validation_df.filter("reason IS NOT NULL")) == [
        (0, "key_exists"),
        *[(1, "duplicate_key")] * 2,
    ]
    assert collect_sorted_rows(regions.read(), "id") == [
        (key,) for key in range(-1, 20_000) if key != 1
    ]
    assert not any("SortMerge" in plan for plan in plans)


def test_literal_values_round_trip(spark, database):
    types = {
        "content": "binary",
        "sizes": "array<int>",
        "big": "bigint",
        "seen": "timestamp",
        "note": "string",
    }
    table = KeyedTable.create(
        spark,
        f"{database}.blobs",
        TableSpec(tuple(map(ColumnSpec, types, types.values()))),
    )
    table.insert_values([(b"ab\xff", [1, None], 2**53 + 1, at(0, 1e-6), b"ab")])
    assert collect_sorted_rows(table.read()) == [
        (b"ab\xff", [1, None], 2**53 + 1, at(0, 1e-6), "ab")
    ]


def test_added_column_is_null_in_existing_rows_and_validated_on_insert(spark, regions):
    regions.insert_values([(1, "EU")])
    regions.add_column(ColumnSpec("code", max_length=1))
    reopened = KeyedTable.create(spark, regions.name, REGIONS_SPEC)
    reopened.insert_values([("x", 2)], ["code", "id"])
    assert collect_sorted_rows(reopened.read()) == [(1, "EU", None), (2, None, "x")]
    with pytest.raises(ConstraintError, match="too_long"):
        reopened.insert_values([(3, "xy")], ["id", "code"])
    with pytest.raises(ValueError, match="no columns"):
        reopened.insert_values([(3, "x")], ["id", "cod"])
    with pytest.raises(ValueError, match="required"):
        reopened.add_column(ColumnSpec("size", required=True))


def test_add_primary_key_requires_unique_non_null_values(spark, database):
    table = KeyedTable.create(
        spark, f"{database}.pairs", TableSpec(tuple(map(ColumnSpec, "abc")))
    )
    table.insert_values([("1", "x", None), ("01", "x", "z")])
    for key, violations in [("b", [("x", 2)]), ("c", [(None, 1)])]:
        with pytest.raises(ConstraintError) as exc_info:
            table.add_primary_key(key)
        assert (
            collect_sorted_rows(exc_info.value.violations),
            table.spec.primary_key,
        ) == (violations, ())
    table.add_primary_key("a", "b")
    assert (table.spec.primary_key, table.spec.required) == (("a", "b"), ["a", "b"])


def test_find_column_violations_reports_each_invalid_value(spark):
    df = literal_frame(
        spark,
        [(1, -32769, "é  "), (2, None, ""), (3, 32767, "😀😀")],
        "n int, id int, name string",
    )
    assert collect_sorted_rows(find_column_violations(df, REGIONS_SPEC, ["n"])) == [
        (1, "id", "out_of_range", "-32769"),
        (1, "name", "too_long", "é  "),
        (2, "id", "not_null", None),
    ]


def test_distinct_counts_and_profiles_distinguish_null_from_empty(spark):
    values = [
        (1, None, at()),
        (1, [], at()),
        (1, [], at()),
        (2, ["null"], None),
        (3, [None], at(0, 1e-6)),
    ]
    df = literal_frame(spark, values, "id int, tags array<string>, seen timestamp")
    assert collect_sorted_rows(
        count_distinct_rows_per_key(df, find_key_violations(df, ["id"]), ["id"])
    ) == [(1, 3, 2)]
    assert collect_sorted_rows(profile_columns(df)) == [
        ("id", 5, 0, 3),
        ("seen", 5, 1, 2),
        ("tags", 5, 1, 3),
    ]
    assert collect_sorted_rows(profile_columns(df.select("id").limit(0))) == [
        ("id", 0, 0, 0)
    ]
