import re
from datetime import date, timedelta
from decimal import Decimal
from urllib.parse import unquote_to_bytes

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import at, evaluate
from weirstone.functions import text, times


@given(
    st.lists(
        st.lists(st.sampled_from([*b"%%%+ 25cC3aA9eEdD0fF8\n\0\xc3\xa9\xed\xff"])).map(
            bytes
        ),
        min_size=40,
    )
)
def test_percent_decoding_matches_standard_library(spark, payloads):
    payloads += [
        b"a+b%20c 100%",
        b"%2520",
        b"\xc3%A9",
        b"%ED%A0%80",
        b"%%41",
        b"%41" * 50_000,
    ]
    expected_texts = [
        unquote_to_bytes(payload).decode(errors="replace") for payload in payloads
    ]
    assert evaluate(spark, text.percent_decode, payloads, "binary") == expected_texts
    expected_counts = [
        len(re.findall(b"%[0-9a-fA-F]{2}", payload)) for payload in payloads
    ]
    assert evaluate(spark, text.escape_count, payloads, "binary") == expected_counts


@pytest.mark.parametrize(
    ("function", "data_type", "cases"),
    [
        (text.percent_decode, "string", {"caf%C3%a9 é": "café é", "": "", None: None}),
        (
            text.decode_base64,
            "string",
            {"YW\r\n Jj": b"abc", "YQ==": b"a", "": b"", "YQ": None, "Y===": None},
        ),
        (
            text.decode_base64,
            "string",
            {"YQ==YQ==": None, "YW-_": None, "YWé": None, None: None},
        ),
        (
            text.format_dollars,
            "decimal(28,3)",
            {
                Decimal("1234.5"): "$1,234.50",
                Decimal("-7"): "-$7.00",
                Decimal("0.125"): "$0.13",
                Decimal("-0.004"): "$0.00",
                Decimal("12345678901234567890.01"): "$12,345,678,901,234,567,890.01",
                None: None,
            },
        ),
        (
            lambda labels: text.extract_label_value(labels, "zone"),
            "string",
            {
                "zone=a,zone=b=c,zone": "b=c",
                "id=1,zone=": "",
                "ozone=a, zone=b,Zone=c": None,
                "zone=a\n": "a\n",
            },
        ),
        (
            lambda name: text.matches_glob(name, "in (1)/*.c?v"),
            "string",
            {
                "in (1)/.csv": True,
                "in (1)/a/b.csv": False,
                "in (1)/axcsv": False,
                "in (1)/a.csv\n": False,
            },
        ),
        (
            times.utc_date,
            "timestamp",
            {at(0, -0.001): date(2024, 3, 3), at(0): date(2024, 3, 4), None: None},
        ),
        (
            lambda timestamp: times.floor_time(timestamp, times.HOUR),
            "timestamp",
            {
                at(59, 59.9): at(0),
                at(60): at(60),
                at(0, -0.5).replace(year=1969): at(-60).replace(year=1969),
            },
        ),
        (
            lambda day: times.in_year(day, 2018),
            "date",
            {
                date(2017, 12, 31): False,
                date(2018, 1, 1): True,
                date(2018, 12, 31): True,
                date(2019, 1, 1): False,
            },
        ),
    ],
)
def test_edge_cases(spark, function, data_type, cases):
    assert evaluate(spark, function, cases, data_type) == list(cases.values())


def test_count_periods_rejects_partial_periods():
    with pytest.raises(ValueError):
        times.count_periods(timedelta(seconds=90), times.MINUTE)
