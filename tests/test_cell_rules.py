"""Check column functions against hand-computed cases and pure-Python reference implementations."""

import re
import sys
import unicodedata
from bisect import bisect_right
from datetime import date
from fractions import Fraction

import pytest

from permitloom.functions import arrays, contacts, dates, names, numbers, text
from permitloom.operators.segments import qualifies
from tests.helpers import at, configured, evaluate_column_function

CASES = {
    text.area_key: {
        "T.Nagar": "tnagar",
        " Oakfield - A": "oakfield a",
        "Oakfield-A": "oakfielda",
        "Oakfield -": "oakfield ",
        "Mill\xa0\tEnd_2²": "mill end_2²",
        "GRU\N{COMBINING DIAERESIS}NAU": "grunau",
        "GRÜNAU": "grünau",
        "İΣ": "iς",
        "---": "",
        None: "",
    },
    text.clean: {
        " NaN ": None,
        "None": None,
        "nULL\xa0": None,
        "\n": None,
        " n/a ": "n/a",
    },
    text.is_blank: {
        None: True,
        "": True,
        " \x85\t": True,
        "nan": False,
        "\N{ZERO WIDTH SPACE}": False,
    },
    text.permit_key: {" bp/1\n": "BP/1", "pending": None, "²": None, None: None},
    numbers.first_digits: {
        "012 x": "012",
        "1,200": "1",
        "-5": "5",
        "Ten": "0",
        " ": "0",
        None: "",
    },
    numbers.first_number: {
        "12.0": 12,
        None: 0,
        "0" * 99 + "9" * 15: 10**15 - 1,
        "1" * 16: None,
    },
    contacts.checked_email: {"a@b": None, " a@b.c ": "a@b.c", ".@": ".@", None: None},
    contacts.dialable_number: {
        "+91 98-76": "+919876",
        " 9876.0\n": "9876",
        "1.0.0": "10",
        "x": "",
    },
    contacts.phone_key: {
        "+999 10357-76889": "1035776889",
        "1035776889.0": "1035776889",
        "103577688": None,
        "91 0000000000": None,
    },
    contacts.architect_text: {
        ("Anand", "nan", "a@b.c"): "Anand  a@b.c",
        (None, " 1 Road ", "NULL"): "1 Road",
        (None, None, None): "",
    },
    dates.creation_time: {
        "2024-1-5 3:4:5": "2024-01-05T03:04:05+05:30",
        "2024-1-5": "2024-01-05",
        "2024-01-05 24:00:00": "2024-01-05 24:00:00",
        "2024-01-05\n": "2024-01-05\n",
        "n/a": "n/a",
        None: "",
    },
    dates.permit_date: {
        "05-01-2024": "2024-01-05",
        "31-02-2024": "31-02-2024",
        "5-1-2024": "5-1-2024",
        " 05-01-2024": "05-01-2024",
        "None": None,
    },
    dates.application_date: {
        "5/1/2024": "2024-01-05",
        "2024-1-5": "2024-1-5",
        "5/1/24": "5/1/24",
    },
    qualifies: {
        (None, "Small shop"): True,
        (" ", None): False,
        ("nan", None): True,
        ("", "school  building"): False,
        (None, "KALYANA Mandapam"): True,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_functions_return_expected_values(spark, function, ansi):
    cases = CASES[function]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(zip(cases, evaluate_column_function(spark, function, cases))) == cases
        )


def test_lead_names(spark):
    long_name = "Ravi and all the family of the late Selvam"
    cases = {
        ("Ravi", "Ann"): ("applicant", "Ravi", "Digital Lead"),
        (" Ravi K \xa0Anand", "Ann"): ("applicant", "Ravi", "K Anand"),
        ("Short Pvt Ltd", "Ann"): ("applicant", "Short", "Pvt Ltd"),
        ("x" * 40, "Ann"): ("applicant", "x" * 40, "Digital Lead"),
        (long_name, "Ann"): ("cut", long_name[:40], "Digital Lead"),
        (long_name + " & co.", "Ann B C"): ("owner", "Ann", "B C"),
        (" ", "w" * 41): ("owner", "w" * 41, "Digital Lead"),
        (" ", "w" * 41 + " Long"): ("owner", "w" * 40, "Long"),
        (None, ""): ("owner", "Digital", "Lead"),
    }
    actual = [
        tuple(name.values())
        for name in evaluate_column_function(spark, names.lead_name, cases)
    ]
    assert dict(zip(cases, actual)) == cases


def test_whitespace_chars_match_unicode_definition():
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITESPACE_CHARS) == whitespace - set(separators)


def test_trimming_and_cleaning_match_python(spark):
    affixes = [
        "",
        "!",
        "~",
        "~~",
        "\x00",
        "\x7f",
        "à",
        "…",
        "NaN",
        "nul",
        *text.WHITESPACE_CHARS,
    ]
    values = [
        prefix + middle + suffix
        for prefix in affixes
        for middle in ("", "l", "None")
        for suffix in affixes
    ]
    trimmed = [value.strip(text.WHITESPACE_CHARS) for value in values]
    assert evaluate_column_function(spark, text.trim, values) == trimmed
    assert evaluate_column_function(spark, text.is_blank, values) == [
        value == "" for value in trimmed
    ]
    cleaned = [
        None if value.lower() in ("", "nan", "none", "null") else value
        for value in trimmed
    ]
    assert evaluate_column_function(spark, text.clean, values) == cleaned


@pytest.mark.parametrize(
    "parts", [[], [""], ["ab", "b"], ["a.b", "^]-", "&&\\", "é\n "]]
)
def test_contains_any_matches_literal_substrings(spark, parts):
    values = ["", "a", "ba", "axb", "xa.b", "a]b", "^]-", "&&\\", "&\\", "é\n ", "é\n"]
    actual = evaluate_column_function(
        spark, lambda col: text.contains_any(col, parts), values
    )
    assert actual == [any(part in value for part in parts) for value in values]


def test_area_key_matches_python_on_unicode_3_2_characters(spark):
    characters = map(chr, range(0x20, 0x3100))
    assigned_chars = [
        char for char in characters if unicodedata.ucd_3_2_0.category(char) != "Cn"
    ]
    areas = [f"{char}a{char} b{char}" for char in assigned_chars]
    expected = [
        re.sub(r"\s+", " ", re.sub(r"[^\w\s]", "", area.strip().lower()))
        for area in areas
    ]
    assert evaluate_column_function(spark, text.area_key, areas) == expected


def test_binary_search_matches_bisect_right(spark):
    cases = [
        ([index // 2 * 2 for index in range(size)], value)
        for size in range(35)
        for value in range(-1, size + 1)
    ]
    expected = [bisect_right(sorted_values, value) for sorted_values, value in cases]
    assert evaluate_column_function(spark, arrays.count_up_to, [*cases, (None, 1)]) == [
        *expected,
        0,
    ]


def test_percentage_rounds_half_to_even(spark):
    cases = [(part, total) for total in range(161) for part in range(total + 1)]
    expected = [
        float(round(Fraction(100 * part, total or 1), 1)) for part, total in cases
    ]
    assert evaluate_column_function(spark, numbers.percentage, cases) == expected


@pytest.mark.parametrize("zone", ["Pacific/Apia", "Asia/Kathmandu", "America/New_York"])
def test_date_functions_are_independent_of_session_time_zone(spark, zone):
    timestamps = [at("2023-12-31T23:59:59.999999"), at("1969-12-31T23:59:59.5")]
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate_column_function(spark, dates.utc_month, timestamps) == [
            "2023-12",
            "1969-12",
        ]
        assert evaluate_column_function(spark, dates.utc_day, timestamps) == [
            date(2023, 12, 31),
            date(1969, 12, 31),
        ]
        assert evaluate_column_function(spark, dates.utc_hour, timestamps)[0] == at(
            "2023-12-31T23:00"
        )
        assert evaluate_column_function(spark, dates.permit_date, ["30-12-2011"]) == [
            "2011-12-30"
        ]
        dst_gap_result = evaluate_column_function(
            spark, dates.creation_time, ["2024-3-10 2:30:00"]
        )
        assert dst_gap_result == ["2024-03-10T02:30:00+05:30"]
