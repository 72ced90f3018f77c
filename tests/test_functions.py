"""Tests for the column parsing and normalisation functions. The malformed inputs are synthetic."""

import contextlib
import datetime
import itertools

import pytest
from pyspark.sql import functions as F

from mealmart.functions import csv_text, dates, numbers, text
from mealmart.operators.frames import create_local_df

RUN_DATE = datetime.date(2024, 12, 31)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, configure, request):
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_cases(func, cases, input_type="string"):
        df = create_local_df(spark, [[value] for value in cases], f"value {input_type}")
        results = [row[0] for row in df.select(func(F.col("value"))).collect()]
        assert results == list(cases.values())

    return assert_cases


def test_trimming_removes_ascii_spaces_only(check):
    check(text.upper_trimmed, {" veg ": "VEG", "\t é ": "\t É", " a": " A", "  ": ""})
    check(text.lower_trimmed, {" A@É.COM": "a@é.com", None: None})


def test_blank_codes_use_default(check):
    cases = {None: "INR", "": "INR", "  ": "INR", " usd ": "USD", "\t": "\t"}
    check(lambda code: text.normalise_code_or_default(code, "INR"), cases)


def test_tags_are_distinct_and_not_empty(check):
    check(
        text.tags, {" Pie , Soup,,Pie,pie": ["Pie", "Soup", "pie"], " , ": [], None: []}
    )


def test_words_ignore_case_and_punctuation(check):
    check(
        text.words,
        {"\tSautéed duck, [6 PCS]": ["SAUTÉED", "DUCK", "6", "PCS"], None: []},
    )


def test_integer_from_digits(check):
    cases = {
        "₹ 1,200": 1200,
        "1K+ votes": 1,
        "300 for 2": 3002,
        "12001 to 24000": 1200124000,
        "24001 to 48000": None,
        "Not enough votes": None,
        "2147483647": 2147483647,
        "2147483648": None,
        "9" * 30: None,
        "0" * 30 + "7": 7,
        "٤": None,
        None: None,
    }
    check(numbers.integer_from_digits, cases)


def test_decimal_from_digits(check):
    cases = {
        "4.5 ★": 4.5,
        "4.": 4.0,
        ".5": 0.5,
        "4,1": 41.0,
        "4.2.1": None,
        "--": None,
        "": None,
    }
    check(numbers.decimal_from_digits, cases)


def test_null_and_negative_numbers_use_default(check):
    check(
        lambda number: numbers.non_negative_or_default(number, 1),
        {None: 1, -3: 1, 0: 0, 7: 7},
        "int",
    )


def test_price_cleaning_preserves_magnitude(check):
    cases = {
        None: 0.0,
        -12.5: 12.5,
        1e7: 1e7,
        5e-4: 5e-4,
        float("nan"): None,
        float("-inf"): None,
    }
    check(numbers.usable_price, cases, "double")


def test_stated_income(check):
    cases = {
        "₹ 31,500": 31500,
        "12001 to 24000": 18000.5,
        " Under Rs.12000": 6000,
        "Above 48000": 48000,
        "1.5 2.5 99": 2,
        "No Earnings ": 0,
        "n/a": None,
        None: None,
    }
    check(numbers.stated_income, cases)


def test_only_valid_iso_dates_are_parsed(check):
    invalid_dates = [
        "2023-02-29",
        "2024-1-5",
        " 2024-01-15",
        "2024-01-15\n",
        "2024-01-15 10:00:00",
    ]
    cases = {
        "2024-02-29": datetime.date(2024, 2, 29),
        **dict.fromkeys([None, "", "  "], RUN_DATE),
        **dict.fromkeys([*invalid_dates, "15/01/2024", "0000-01-01", "\t"]),
    }
    check(lambda date_col: dates.parse_date_or_default(date_col, RUN_DATE), cases)


def test_strict_date_rejects_malformed_variants(check):
    def parse_iso_date(date_str):
        with contextlib.suppress(ValueError):
            parsed = datetime.date.fromisoformat(date_str)
            return parsed if str(parsed) == date_str else None

    variants = set()
    for positions in itertools.combinations(range(10), 2):
        for replacements in itertools.product(["", *"03-+ \tTé"], repeat=2):
            edits = dict(zip(positions, replacements, strict=True))
            variants.add(
                "".join(edits.get(n, char) for n, char in enumerate("2020-11-15"))
            )
    check(
        dates.strict_date, {date_str: parse_iso_date(date_str) for date_str in variants}
    )


def test_field_count_respects_quoting(check):
    cases = {
        "": 1,
        "a,,": 3,
        '"a,b",c': 2,
        '"a\\",b",c': 2,
        'a"b,c"d': 2,
        'a,"b,c': 2,
        ' "a,b"': 2,
    }
    check(csv_text.field_count, cases)


def test_detects_unclosed_quotes(check):
    check(csv_text.has_open_quote, dict.fromkeys(['a,"b', '"', 'a,"b\\"'], True))
    check(csv_text.has_open_quote, dict.fromkeys(['a,"b"', 'a,b"', '"a,",b'], False))


def test_fast_path_validation_rejects_malformed_records(spark):
    rows = [["".join(chars)] for chars in itertools.product('1-.,"\\', repeat=6)]
    line = F.col("line")
    number = csv_text.parse_fields_as_struct(line, ["text", "number"])["number"]
    for dtype in ("int", "double"):
        accepted_df = create_local_df(spark, rows, "line string").where(
            csv_text.is_simple_valid_record(line, ["string", dtype])
        )
        cast_failed = number.isNotNull() & csv_text.cast_field(number, dtype).isNull()
        is_malformed = (
            csv_text.has_open_quote(line)
            | (csv_text.field_count(line) != 2)
            | cast_failed
        )
        assert (
            accepted_df.count() > 1000
            and accepted_df.where(is_malformed).collect() == []
        )


def test_cast_field_parses_numbers_strictly(check):
    int_cases = {
        "+7": 7,
        "-7": -7,
        " 2": None,
        "315.5": None,
        "4000000000": None,
        "1,040": None,
    }
    check(lambda field: csv_text.cast_field(field, "int"), int_cases)
    double_cases = {
        "2.5e2": 250,
        "-.5": -0.5,
        "₹240.0": None,
        "1f": None,
        "NaN": None,
        " 1": None,
    }
    check(lambda field: csv_text.cast_field(field, "double"), double_cases)
