"""Tests for column expressions."""

import math

import pytest

from tests.builders import at
from tests.support import collect_rows
from wardway.functions import clock, names, numbers
from wardway.operators.relational import create_local_df


def evaluate(spark, data_type, cases, expression):
    df = create_local_df(spark, [(value,) for value in cases], f"x {data_type}")
    return dict(collect_rows(df.select("x", expression)))


def test_clean_name_removes_token_and_adjacent_characters(spark):
    cases = {
        "Site Elm 2": "ELM 2",
        "elm 2 site": "ELM 2",
        "site-elm": "ELM",
        "Elm Site Bay": "ELMBAY",
        "Offsites": "OFF",
        "Site": "",
        "sitesite": "ITE",
        "a\tsite\nb": "AB",
        " café ": " CAFÉ ",
        None: None,
    }
    assert evaluate(spark, "string", cases, names.clean_name("x", "SITE")) == cases


def test_clean_name_matches_token_literally(spark):
    cases = {"St. Ann ward": "WARD", "Sty Ann ward": "STY ANN WARD"}
    assert evaluate(spark, "string", cases, names.clean_name("x", "st. ann")) == cases


def test_title_case_splits_words_on_non_alphanumerics_except_apostrophes(spark):
    cases = {
        "ELM 2C X-RAY": "Elm 2c X-Ray",
        "MOTHER/BABY": "Mother/Baby",
        "WOMEN'S  RÉÉDUCATION (É)": "Women's  Rééducation (É)",
        "": "",
        None: None,
    }
    assert evaluate(spark, "string", cases, names.title_case("x")) == cases


def test_round_half_even_tolerates_floating_point_error(spark):
    cases = {
        6.25: 6.2,
        6.35: 6.4,
        6.25 + 5e-10: 6.2,
        6.35 - 5e-10: 6.4,
        6.25 + 1e-8: 6.3,
        0.04: 0.0,
        math.inf: math.inf,
        None: None,
    }
    assert evaluate(spark, "double", cases, numbers.round_half_even("x")) == cases


@pytest.mark.parametrize(
    "start, end, seconds, minutes, legacy",
    [
        ("10:00", "10:00:45.9", 45, 0, 45),
        ("10:01:59.9", "10:00", -119, -1, -1),
        ("10:00", "11:30", 5400, 90, 1),
        ("2017-09-01 10:00", "2017-09-03 11:00", 176400, 2940, 2),
        ("2018-03-11 01:50", "2018-03-11 02:10", 1200, 20, 20),
        ("2017-11-05 00:50", "2017-11-05 02:10", 4800, 80, 1),
    ],
)
def test_durations_use_wall_clock_time_and_truncate_toward_zero(
    spark, start, end, seconds, minutes, legacy
):
    df = create_local_df(
        spark, [(at(start), at(end))], "a timestamp_ntz, b timestamp_ntz"
    )
    duration_funcs = (clock.whole_seconds, clock.whole_minutes, clock.legacy_length)
    assert collect_rows(df.select([f("a", "b") for f in duration_funcs])) == [
        (seconds, minutes, legacy)
    ]


def test_floor_time_ignores_session_time_zone_dst_gap(spark):
    cases = {
        at("2018-03-11 02:45:01.5"): at("2018-03-11 02:30"),
        at("2018-03-11 02:00"): at("2018-03-11 02:00"),
        at("1969-12-31 23:59:59.5"): at("1969-12-31 23:30"),
    }
    assert evaluate(spark, "timestamp_ntz", cases, clock.floor_time("x", 1800)) == cases
