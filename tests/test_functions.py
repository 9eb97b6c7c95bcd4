"""Tests for column expressions: elapsed time, null handling and CSV parsing."""

import csv
import io
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from duecourse.functions import parsing, times, values
from tests.support import at, make_df, setting


def evaluate_expression(spark, expression, cases, **columns):
    """Evaluate the expression for each test case and return the results in input order."""
    rows = [
        (n, *(case if isinstance(case, tuple) else [case]))
        for n, case in enumerate(cases)
    ]
    result_df = make_df(spark, {"n": "bigint", **columns}, rows).select(
        "n", expression.alias("result")
    )
    return result_df.toArrow().sort_by("n")["result"].to_pylist()


def parse_strings(spark, parser, cases):
    return dict(
        zip(
            cases,
            evaluate_expression(spark, parser(F.col("text")), cases, text="string"),
        )
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_elapsed_days_are_floored_regardless_of_session_time_zone(spark, zone):
    cases = {
        (at("2024-01-05"), at("2024-01-05 23:59:59.999999")): 0,
        (at("2024-01-05 23:00"), at("2024-01-06 01:00")): 0,
        (at("2024-01-05 01:00"), at("2024-01-05")): -1,
        (at("2024-01-06"), at("2024-01-05")): -1,
        (at("2024-03-09 02:30"), at("2024-03-10 02:30")): 1,
        (at("2024-11-02 12:00"), at("2024-11-03 11:30")): 0,
        (at("0001-01-01"), at("9999-12-31 23:59:59.999999")): 3_652_058,
        (None, at("2024-01-05")): None,
    }
    with setting(spark, "spark.sql.session.timeZone", zone):
        days = times.elapsed_days("a", "b")
        actual = evaluate_expression(
            spark, days, cases, a="timestamp_ntz", b="timestamp_ntz"
        )
    assert actual == list(cases.values())


def test_date_range_includes_full_start_and_end_days(spark):
    cases = {
        at("2024-01-04 23:59:59.999999"): False,
        at("2024-01-05"): True,
        at("2024-02-04 23:59:59.999999"): True,
        at("2024-02-05"): False,
        None: None,
    }
    in_range = times.is_between_dates("t", date(2024, 1, 5), date(2024, 2, 4))
    assert evaluate_expression(spark, in_range, cases, t="timestamp_ntz") == list(
        cases.values()
    )


def test_safe_divide_to_flag_and_clip_handle_missing_values(spark):
    cases = [2.0, 0.0, -4.0, None]
    assert evaluate_expression(
        spark, values.safe_divide(F.lit(1), "x"), cases, x="double"
    ) == [0.5, 0, -0.25, 0]
    assert evaluate_expression(
        spark, values.to_flag(F.col("x") > 0), cases, x="double"
    ) == [1, 0, 0, 0]
    clipped = evaluate_expression(
        spark, values.clip("x", 0.0, 1.0), [*cases, float("nan")], x="double"
    )
    assert clipped == [1.0, 0.0, 0.0, None, None]


def test_split_cells_handles_quoting_and_malformed_lines(spark):
    # Synthetic lines, deliberately malformed for this test.
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","""",""': ["a,b", '"', ""],
        'a"b,c\\,"d\\"': ['a"b', "c\\", "d\\"],
        ' "a,b" ': [' "a', 'b" '],
        '"never closed,b': None,
        '"a"b,c': None,
        '"a" ,c': None,
        '"a""': None,
    }
    assert parse_strings(spark, parsing.split_cells, cases) == cases


def test_split_cells_round_trips_random_values(spark):
    rng = random.Random(1)
    rows = [
        [
            "".join(rng.choices('a,"\\ é😀 ', k=rng.choice([0, 1, 3, 8])))
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    rows.append(['","' * 50_000, "end"])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    lines = buffer.getvalue().split("\n")[:-1]
    assert (
        evaluate_expression(
            spark, parsing.split_cells(F.col("line")), lines, line="string"
        )
        == rows
    )


def test_only_exact_missing_tokens_become_null(spark):
    cases = dict.fromkeys(parsing.MISSING_TOKENS) | {
        text: text for text in (" NA", "na", " ", "0")
    }
    assert len(parsing.MISSING_TOKENS) == 19
    assert parse_strings(spark, parsing.unless_missing, cases) == cases


def test_parse_long(spark):
    cases = {" 7 ": 7, "-7.00 ": -7, "+7.": 7, "7e2": 700, "70E-1": 7, ".0": 0}
    cases |= {"9007199254740993.0": 2**53 + 1, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys(
        ["1.5", str(2**63), "1e30", "1e999999999999", "--", "1,000", ".", "٣"]
    )
    cases |= dict.fromkeys(["1.00000000000000000000001", "1e-40", "1.2.3", "\t7"])
    assert parse_strings(spark, parsing.parse_long, cases) == cases


def test_parse_double(spark):
    cases = {" 1.5 ": 1.5, ".5": 0.5, "5.": 5.0, "-1E3": -1000.0}
    cases |= dict.fromkeys(
        ["inf", "Infinity", " NaN", "1d", "0x1p3", "12,480.50", "e5", "1e999"]
    )
    assert parse_strings(spark, parsing.parse_double, cases) == cases


def test_detects_and_parses_date_formats(spark):
    cases = {
        "2024-03-25": ("iso", at("2024-03-25")),
        " 2024-03-10T2:30 ": ("iso", at("2024-03-10 02:30")),
        "2024/3/25 09:05:30.25": ("year_first", at("2024-03-25 09:05:30.250")),
        "05/03/2024": ("month_first", at("2024-05-03")),
        "25/03/2024 9:05": ("day_first", at("2024-03-25 09:05")),
        "29 FEB 2024": ("day_name", at("2024-02-29")),
        "dec 5, 2024T23:59:59.999999": ("name_day", at("2024-12-05 23:59:59.999999")),
        "20240325 10:00": ("compact", at("2024-03-25 10:00")),
    }
    out_of_range = [
        "2023-02-29",
        "02/30/2024",
        "13/13/2024",
        "0000-01-01",
        "2024-03-25 24:00",
    ]
    malformed = [
        "2024-3-25",
        "240325",
        "5 Foo 2024",
        "2024-03-25 10:00Z",
        "2024-03-25 10",
        "--",
    ]
    cases |= dict.fromkeys([*out_of_range, *malformed, None], (None, None))
    formats = parse_strings(spark, parsing.date_form, cases)
    parsed = parse_strings(spark, parsing.parse_time, cases)
    assert {text: (formats[text], parsed[text]) for text in cases} == cases


def test_day_first_parsing_falls_back_to_month_first(spark):
    cases = {
        "05/03/2024": at("2024-03-05"),
        "03/25/2024": at("2024-03-25"),
        "30/02/2024": None,
    }
    actual = parse_strings(
        spark,
        parsing.get_type_parser("timestamp_ntz", parsing.DAY_FIRST_FORMATS),
        cases,
    )
    assert actual == cases
