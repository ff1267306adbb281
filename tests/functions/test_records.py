import csv
import io
import json
import math
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import DataType

from tests.support import at, evaluate
from weirstone.functions import records

TEXTS = st.text(' ,"\\aés😀\t{}:', max_size=6)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@given(rows=st.lists(st.lists(TEXTS, min_size=1, max_size=4), min_size=30))
def test_csv_fields_round_trip(spark, rows, quoting):
    rows.append(['"' * 100_000, *"x" * 20_000])
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(rows)
    lines = buffer.getvalue().split("\n")[:-1]
    assert evaluate(spark, records.csv_fields, lines) == [
        [field or None for field in row] for row in rows
    ]


def test_csv_fields_returns_null_for_malformed_quoting(spark):
    assert (
        evaluate(
            spark,
            records.csv_fields,
            ['"open', 'a"b', '"a"b', ' "a"', '"a""', 'a,"b" '],
        )
        == [None] * 6
    )


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "smallint",
            {
                "+007": 7,
                "-32768": -32768,
                "32768": None,
                " 7": None,
                "7\n": None,
                "7.0": None,
                "٧": None,
            },
        ),
        (
            "double",
            {
                "1e3": 1000.0,
                "-.5": -0.5,
                "-Infinity": -math.inf,
                "1d": None,
                "0x1p3": None,
                "inf": None,
            },
        ),
        ("boolean", {"true": True, "FALSE": False, "y": None, "1": None}),
        (
            "date",
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "2024": None,
                "2024-02-29 x": None,
            },
        ),
        (
            "timestamp",
            {
                "2024-03-04": at(),
                "2024-03-04 00:00:01.5": at(0, 1.5),
                "2024-03-04T01:00:00+01:00": at(),
            },
        ),
        (
            "timestamp",
            {
                "2024-03-04T00:00:00Z": at(),
                "2024-03-04 00:00:00 UTC": at(),
                "soon": None,
                "": None,
            },
        ),
    ],
)
def test_text_is_parsed_strictly(spark, data_type, cases):
    parsed = evaluate(
        spark, lambda text: records.parse_as(text, DataType.fromDDL(data_type)), cases
    )
    assert parsed == list(cases.values())


JSON_VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(),
    st.floats(allow_nan=False, allow_infinity=False),
    TEXTS | st.sampled_from(["7", "true", "[1]"]),
    st.lists(TEXTS, max_size=2),
    st.dictionaries(TEXTS, TEXTS, max_size=2),
)


@given(st.lists(st.dictionaries(TEXTS, JSON_VALUES, max_size=4), min_size=20))
def test_json_members_preserves_value_types(spark, documents):
    kind_by_type = {
        bool: "boolean",
        int: "integer",
        float: "float",
        str: "string",
        list: "nested",
        dict: "nested",
    }
    parsed = evaluate(spark, records.json_members, map(json.dumps, documents))
    for document, members in zip(documents, map(dict, parsed), strict=True):
        non_null_members = {
            name: value for name, value in document.items() if value is not None
        }
        assert {name: member["kind"] for name, member in members.items()} == {
            name: kind_by_type[type(value)] for name, value in non_null_members.items()
        }
        assert all(
            members[name]["text"] == value
            for name, value in non_null_members.items()
            if isinstance(value, str)
        )


def test_json_members_returns_null_unless_input_is_single_valid_object(spark):
    texts = [None, "", "null", "7", '"a"', "[]", "[{}]", "{", "{'a': 1}", '{"a": NaN}']
    texts += ["{} {}", "{},", "{}}", '{},"a":1', "{},{}", "{}],[{}", '{}],"a":[{}']
    assert evaluate(spark, records.json_members, texts) == [None] * len(texts)
