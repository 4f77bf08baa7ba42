"""Tests for column expressions. The malformed JSON documents are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType

from starmart.frames import local_frame
from starmart.functions import documents, geography, money, names, text, times
from starmart.session import session_settings
from tests.support import parse_instant, collect_sorted_rows


def value():
    return F.col("value")


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(expression, values, data_type="string"):
        df = local_frame(
            spark, enumerate(values), f"position int, value {data_type}"
        ).repartition(1)
        return [
            result
            for _, result in collect_sorted_rows(
                df.select("position", expression.alias("result"))
            )
        ]

    return evaluate_expression


@pytest.fixture(scope="module")
def check(evaluate):
    def assert_expression_results(expression, cases, data_type="string"):
        assert dict(zip(cases, evaluate(expression, cases, data_type))) == cases

    return assert_expression_results


def test_normalize_label_uppercases_and_trims_only_spaces(check):
    cases = {
        " on time ": "ON TIME",
        "arrived\t": "ARRIVED\t",
        "\xa0é": "\xa0É",
        "иван": "ИВАН",
        "  ": "",
        None: None,
    }
    check(text.normalize_label(value()), cases)


def test_case_conversion_is_locale_independent(spark, check):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        check(text.normalize_label(value()), {"maría silva": "MARÍA SILVA"})
        check(text.lower(value()), {"MARÍA SILVA": "maría silva"})
    finally:
        locale.setDefault(original_locale)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_money_rounds_half_away_from_zero_and_returns_null_on_overflow(
    spark, check, ansi
):
    cases = {
        "100.005": "100.01",
        "-100.005": "-100.01",
        "99.994": "99.99",
        "99999999.994": "99999999.99",
    }
    decimal_cases = {
        Decimal(raw): Decimal(rounded) for raw, rounded in cases.items()
    } | {Decimal("99999999.995"): None}
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        check(money.cast_money(value()), decimal_cases, "decimal(12,3)")


def test_naive_timestamps_are_utc_even_in_session_dst_gap(check):
    dst_gap_time = "2020-03-08 02:30:00.000001"
    offset_cases = {
        "2017-07-01 12:00:00+03": parse_instant("2017-07-01 09:00"),
        "2017-07-01T12:00:00.5Z": parse_instant("2017-07-01 12:00:00.5"),
    }
    naive_cases = {
        dst_gap_time: parse_instant(dst_gap_time),
        "1960-01-02": parse_instant("1960-01-02"),
        None: None,
    }
    check(times.cast_timestamp(value(), StringType()), offset_cases | naive_cases)
    check(
        times.cast_timestamp(value().cast("timestamp_ntz"), TimestampNTZType()),
        naive_cases,
    )


def test_minutes_between_is_signed_and_fractional(check):
    cases = {
        parse_instant("2020-01-01 00:01:30"): 1.5,
        parse_instant("2019-12-31 23:58"): -2.0,
        None: None,
    }
    check(
        times.minutes_between(F.lit(parse_instant("2020-01-01")), value()),
        cases,
        "timestamp",
    )


def test_date_keys_use_utc_date(check):
    cases = {
        parse_instant("2017-08-01 01:30+03"): 20170731,
        parse_instant("2016-03-05"): 20160305,
        parse_instant("1969-12-31 23:59:59.999999"): 19691231,
    }
    check(times.date_key(times.utc_day(value())), cases, "timestamp")


def test_calendar_names_are_padded(check):
    check(
        times.day_name(value()),
        {date(2016, 1, 1): "Friday   ", date(2020, 9, 2): "Wednesday"},
        "date",
    )
    check(
        times.month_name(value()),
        {date(2016, 5, 1): "May      ", date(2020, 9, 2): "September"},
        "date",
    )
    check(
        times.weekend_flag(value()),
        {date(2016, 1, 1): False, date(2016, 1, 3): True, None: False},
        "date",
    )


def test_json_validation_is_strict(check):
    valid = [
        "1",
        '"a"',
        " null\n",
        "[]",
        '{"a": "b"}',
        '{"a": 1, "a": 2}',
        '{"a": "\\u00e9"}',
        "-0.5e+3",
    ]
    invalid = [
        "",
        " ",
        "1 2",
        "1,2",
        "1]",
        "01",
        "1.",
        "NaN",
        "True",
        "[1,]",
        "{'a': 1}",
        '{"a": "b"}x',
        '{"a": "\t"}',
    ]
    check(
        documents.is_valid_json(value()),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False) | {None: None},
    )


def _is_parseable_json(document):
    try:
        json.loads(document)
    except ValueError:
        return False
    return True


_TOKENS = st.sampled_from(
    [
        *'[]{},:"\\ \t0-.e',
        "1",
        "null",
        '"a"',
        '"a":',
        '{"a": "b"',
        '{"a": "b"}',
        "[1]",
        ",0]",
    ]
)


@given(st.lists(st.lists(_TOKENS, max_size=6).map("".join), min_size=200, max_size=200))
@settings(max_examples=15, deadline=None, derandomize=True)
def test_json_validation_matches_standard_library(evaluate, texts):
    assert evaluate(documents.is_valid_json(value()), texts) == [
        _is_parseable_json(document) for document in texts
    ]


def test_json_fields_are_extracted_as_strings(check):
    cases = {
        '{"phone": "1", "phone": "2"}': "2",
        '{"phone": "1", "phone": null}': None,
        '{"phone": 999007587647}': "999007587647",
        '{"phone": {"a": [1, true]}}': '{"a":[1,true]}',
        '{"phone": " \\u0040 "}': " @ ",
        '{"ph\\u006fne": "1", "other": {"phone": "2"}}': "1",
        '{"note": "phone", "phone": ""}': "",
        '{"phone": 79161234567.0}': "79161234567.0",
        '{"phone": 12345678901234567890.5}': "12345678901234567890.5",
        '{"phone": [ 1e400, "a b" ]}': '[1e400,"a b"]',
        '{"phone": "null", "other": 1}': "null",
        '{"Phone": "1"}': None,
        '[{"phone": "1"}]': None,
    }
    check(documents.extract_json_fields(value(), ["phone"])["phone"], cases)


def test_localized_text_is_parsed_as_json_only_with_leading_brace(check):
    cases = {
        '{"en": "Jet", "ru": "x"}': "Jet",
        "Prop": "Prop",
        '{"ru": "x"}': None,
        '{"en": "Jet"} x': None,
    }
    check(
        documents.extract_localized_text(value()),
        cases | {' {"en": "y"}': ' {"en": "y"}', "": "", None: None},
    )


def test_great_circle_distance_requires_valid_points(evaluate):
    distance = geography.great_circle_km(
        geography.parse_point(F.lit("(0,0)")), geography.parse_point(value())
    )
    quarter_circle_km = pytest.approx(10007.543, abs=0.001)
    assert evaluate(distance, ["( 90 , 0 )", "(0,-90.0)", "(0,0)"]) == [
        quarter_circle_km,
        quarter_circle_km,
        0,
    ]
    assert (
        evaluate(distance, ["(0,91)", "(1e1,2)", "(1,2)\n", "1,2", None]) == [None] * 5
    )


def test_tokenize_name_returns_sorted_transliterated_tokens(check):
    expected_tokens = ["IVAN", "PETROV"]
    cases = {
        "Petrov,\tÍvan": expected_tokens,
        "иван петров": expected_tokens,
        "Ivan (infant) d'Petrov": expected_tokens,
        "Жуков": ["ZHUKOV"],
        " - ": [],
    }
    check(names.tokenize_name(value()), cases)


def test_variant_hashes_overlap_for_one_typo_but_not_two(evaluate):
    similar = [
        "MARIA NOVAK",
        "NOVAK MARA",
        "MARIA NOVAKA",
        "MARIA NOWAK",
        "MAIRA NOVAK",
    ]
    different = ["MARA NOWAK", "PETRA NOVAK", "NOVAK"]
    original_hashes, *candidate_hashes = evaluate(
        names.hash_typo_variants(names.tokenize_name(value())),
        ["Maria Novak", *similar, *different],
    )
    assert [
        bool(set(original_hashes) & set(hashes)) for hashes in candidate_hashes
    ] == [True] * len(similar) + [False] * len(different)
