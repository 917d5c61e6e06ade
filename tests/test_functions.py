"""Tests for the shared column expressions, on inputs where they differ from Spark's built-in functions."""

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, split

from cohortforge.functions import casts, documents, stages, text, times
from cohortforge.plans.extraction.queries import parse_model_replies
from cohortforge.session import REQUIRED_SETTINGS, changed_settings
from tests.support import add_rows, assert_same_rows


@pytest.fixture
def check(spark):
    """Return a helper that asserts ``column_fn`` maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases, data_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        )
        assert (
            dict(input_df.select("value", column_fn(col("value"))).collect()) == cases
        )

    return assert_cases


def test_strict_number_accepts_only_finite_decimal_numbers(check):
    accepted = {
        "4.2": 4.2,
        "+.8": 0.8,
        "7.": 7.0,
        "-1e3": -1000.0,
        " 5.1  ": 5.1,
        "1.2E+1": 12.0,
        "007": 7.0,
    }
    rejected = [
        "3+",
        "2d",
        "1f",
        "NaN",
        "Infinity",
        "1e999",
        "1,250",
        "1_000",
        "0x1p1",
        ".",
        "1e",
        "1\n",
        "٣",
        "",
    ]
    check(casts.strict_number, accepted | dict.fromkeys([*rejected, None]))


def test_strict_date_accepts_only_valid_iso_dates(check):
    rejected = [
        "2025-02-29",
        "2025",
        "2025-1-1",
        " 2025-01-01",
        "2025-01-01T00",
        "0000-01-01",
        "2025-01-01\n",
        None,
    ]
    check(
        casts.strict_date, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(rejected)
    )


def test_strict_timestamp_accepts_only_valid_second_precision_values(check):
    timestamp = datetime(2025, 3, 9, 2, 30, 1)
    rejected = [
        f"2025-03-09{suffix}"
        for suffix in (
            "",
            " 24:00:00",
            " 23:59:60",
            " 02:30",
            " 02:30:01.5",
            "T02:30:01Z",
        )
    ]
    check(
        casts.strict_timestamp,
        {str(timestamp): timestamp, timestamp.isoformat(): timestamp}
        | dict.fromkeys(rejected),
    )


def test_parse_json_document_requires_exactly_one_value(check):
    valid = ['{"a": 1}', " \n[1]\t", "null", '"x"', '{"a": 1, "a": 2}']
    invalid = [
        '{"a": 1} thanks',
        "{} {}",
        "{},1",
        "{}]",
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        "",
        None,
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    check(lambda value: documents.parse_json_document(value).isNotNull(), cases)


def test_json_types(check):
    cases = {
        '"1"': "string",
        "1": "number",
        "1.5e300": "number",
        "true": "boolean",
        "null": "null",
        "{": None,
    }
    cases |= {"[]": "array", '[1, "a"]': "array", "{}": "object"}
    check(
        lambda value: documents.json_type(documents.parse_json_document(value)), cases
    )


def test_non_string_fields_are_serialized_as_compact_json(check):
    values = [3, 2.0, 10**25, True, ["é", None], {"z": {"y": 'a"b\n'}, "a": 1}]
    cases = {
        json.dumps({"k": v}, indent=2): json.dumps(
            v, separators=(",", ":"), ensure_ascii=False
        )
        for v in values
    }
    cases |= {'{"k": " a "}': " a ", '{"k": null}': None, '{"K": "a"}': None}
    check(lambda value: documents.extract_text_fields(value, ["k"])["k"], cases)


def test_number_literals_and_non_bmp_characters_are_preserved(check):
    literals = [
        "0.0001",
        "1E400",
        "-0",
        "1.50",
        '["𠮷é",1e-7,"2.0"]',
        '{"😀":["\\\\uD842\\\\uDFB7","\\"1.0\\\\"]}',
    ]
    cases = {
        f'{{"k": {value}, "items": [{value}, null]}}': (value, [value, None])
        for value in literals
    }
    cases['{"k": ["\\ud842\\udfb7"], "items": 0.5}'] = ('["𠮷"]', None)
    cases['{"k": "\\u005cuD842\\\\uDFB7 \\"1.0\\"", "items": [""]}'] = (
        '\\uD842\\uDFB7 "1.0"',
        [""],
    )
    check(lambda value: documents.extract_text_fields(value, ["k"], ["items"]), cases)


def test_duplicate_json_keys_parse_with_required_settings_disabled(spark, data_dir):
    add_rows(
        data_dir,
        "model_replies",
        [("N1", datetime(2026, 1, 5), '{"primary_site":"lung","x":1,"x":2}')],
    )
    with changed_settings(spark, dict.fromkeys(REQUIRED_SETTINGS, "false")):
        assert_same_rows(
            parse_model_replies(spark, data_dir).select("is_parsed", "primary_site"),
            [(True, "lung")],
        )


def test_array_field_type_mismatch_does_not_affect_later_fields(check):
    non_array_values = ["a", "", 1, True, {"k": "inner", "items": ["x"]}]
    cases = {
        json.dumps({"items": value, "k": "outer"}): ("outer", None)
        for value in non_array_values
    }
    check(lambda value: documents.extract_text_fields(value, ["k"], ["items"]), cases)


def test_whole_phrases_respect_unicode_word_boundaries(check):
    pattern = text.whole_phrase_pattern(["lung", "lung (left)", "a]^&&-\\", "é"])
    matches = {
        "a lung.": "lung",
        "lung (left)": "lung (left)",
        "lung (left)x": "lung",
        "_lung_": "lung",
        "😀é": "é",
    }
    matches["x a]^&&-\\"] = "a]^&&-\\"
    non_matches = ["lungs", "élung", "𝒜lung", "lung𝒜", "2lung", "", None]
    check(
        lambda value: text.first_match(value, pattern),
        matches | dict.fromkeys(non_matches),
    )
    check(
        lambda value: text.first_match(value, text.whole_phrase_pattern([])),
        {"lung": None, "": None},
    )


def test_whitespace_and_case_normalization(check):
    check(
        text.strip_white_space,
        {"\t\r\n a b  ": "a b", " \n": "", "é😀 ": "é😀", None: None},
    )
    check(text.folded, {" ŒSOPHAGUS ": "œsophagus", "\tA": "\ta", "  ": None})
    check(
        lambda value: text.to_folded_set(split(value, ",")),
        {"b, B ,,a": ["a", "b"], "": [], None: None},
    )


def test_stage_ranks(check):
    check(
        stages.stage_rank,
        {"I": 1, "IIB": 4, "IV": 8, "iv": None, "IIIC": None, None: None},
    )
    check(stages.stage_of_rank, {1: "I", 8: "IV", None: None}, "int")


def test_whole_seconds_between_floors_positive_and_negative_durations(check):
    start = datetime(2025, 3, 9, 1, 59, 59)
    cases = {
        start + timedelta(seconds=offset): offset // 1
        for offset in (0, 0.999999, 1, -0.000001, -1, -1.5, 7200)
    }
    check(
        lambda end: times.whole_seconds_between(times.wall_clock(start), end),
        cases,
        "timestamp_ntz",
    )


def test_clock_intervals_are_start_inclusive_and_end_exclusive(check):
    cases = {
        datetime(2025, 3, 9, 2, 0): datetime(2025, 3, 9, 2, 5),
        datetime(2025, 3, 9, 2, 4, 59, 999999): datetime(2025, 3, 9, 2, 5),
        datetime(1969, 12, 31, 23, 57): datetime(1970, 1, 1),
    }
    check(
        lambda timestamp: times.clock_interval_end(timestamp, 5), cases, "timestamp_ntz"
    )
