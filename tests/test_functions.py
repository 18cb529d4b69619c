"""Edge case tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyline.functions import calendar, text, urls
from tallyline.functions.profiles import AgeGroups, gender_label
from tests.building import make_timestamp, make_date


def assert_evaluates_to(build, data_type, expression, cases):
    assert dict(zip(cases, build.evaluate(data_type, cases, expression))) == cases


def test_weeks_start_on_monday(build):
    cases = {
        make_timestamp("11-12 23:59:59"): make_date("11-06"),
        make_timestamp("11-13"): make_date("11-13"),
        None: None,
    }
    assert_evaluates_to(build, "timestamp_ntz", calendar.week_start, cases)


def test_month_name_is_english_and_propagates_null(build):
    cases = {
        make_timestamp("01-31 23:59:59"): "January",
        make_timestamp("12-01"): "December",
        None: None,
    }
    assert_evaluates_to(build, "timestamp_ntz", calendar.month_name, cases)


def test_seconds_round_down_and_ignore_daylight_saving(build):
    start = calendar.time_literal(make_timestamp("10-01 01:00"))
    cases = {
        make_timestamp("10-01 04:00"): 10_800,
        make_timestamp("10-01 01:00:01.999"): 1,
        None: None,
    }
    assert_evaluates_to(
        build, "timestamp_ntz", lambda end: calendar.seconds_between(start, end), cases
    )


def test_age_group_boundaries(build):
    bucket_by_age = {
        -1: 0,
        13: 0,
        14: 1,
        20: 1,
        21: 2,
        34: 2,
        35: 3,
        59: 3,
        60: 4,
        200: 4,
    }
    cases = {age: AgeGroups.labels[bucket] for age, bucket in bucket_by_age.items()}
    assert_evaluates_to(build, "int", AgeGroups().label, {**cases, None: None})
    assert_evaluates_to(
        build,
        "int",
        AgeGroups((18,), ("minor", "adult")).label,
        {17: "minor", 18: "adult"},
    )


@pytest.mark.parametrize(
    "bounds, labels", [((18,), ("a",)), ((30, 18), ("a", "b", "c"))]
)
def test_age_groups_reject_invalid_bounds_or_labels(bounds, labels):
    with pytest.raises(ValueError):
        AgeGroups(bounds, labels)


def test_gender_label_defaults_to_female_for_non_male_codes(build):
    assert_evaluates_to(
        build,
        "int",
        gender_label,
        {1: "male", 0: "female", 2: "female", None: "female"},
    )


def test_integer_parsing_is_strict(build):
    invalid = dict.fromkeys(
        ["", "+1", " 1", "1\n", "1.0", "٣", "2147483648", "-", None]
    )
    valid = {"-2147483648": -(2**31), "0" * 30 + "7": 7}
    assert_evaluates_to(
        build, "string", lambda value: text.parse_integer(value, "int"), invalid | valid
    )
    assert_evaluates_to(
        build, "string", text.parse_count, {"007": 7, "-1": None, "1234567890": None}
    )


def test_invalid_dates_and_timestamps_parse_to_null(build):
    invalid = ["2023-02-29 00:00:00", "0000-01-01 00:00:00", "2023-01-01 24:00:00"]
    invalid += [
        "2023-01-01 23:59:60",
        "2023-1-01 00:00:00",
        "2023-01-01T00:00:00",
        "2023-01-01",
    ]
    valid = {
        "2023-10-01 02:30:00": make_timestamp("10-01 02:30"),
        "0001-01-01 00:00:00": datetime.min,
    }
    parsed = build.evaluate(
        "string", [*invalid, *valid], lambda v: text.parse_time(v).cast("string")
    )
    assert parsed == [None] * len(invalid) + [
        str(timestamp) for timestamp in valid.values()
    ]
    cases = {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2023-02-01 x": None}
    assert_evaluates_to(build, "string", text.parse_date, cases)


def test_parses_playing_time_to_seconds(build):
    cases = {
        "36:19": 2179,
        "0:00": 0,
        "100:99": 6099,
        "1000:00": None,
        "5:7": None,
        "-": None,
    }
    assert_evaluates_to(build, "string", text.parse_clock_seconds, cases)


def test_percentages_round_half_to_even(build):
    fractions = [[1, 128], [3, 128], [7, 100], [0, 5], [5, 2], [1, 0], [29, 2_000_000]]
    expected = [
        "0.7812%",
        "2.3438%",
        "7.0000%",
        "0.0000%",
        "250.0000%",
        "n/a",
        "0.0014%",
    ]
    actual = build.evaluate(
        "array<long>", fractions, lambda pair: text.format_percent(pair[0], pair[1])
    )
    assert actual == expected


def test_substring_predicates(build):
    cases = {"ab": True, "Ab": False, "a": False, None: False}
    assert_evaluates_to(
        build, "string", lambda value: text.contains_all(value, "ab"), cases
    )
    assert_evaluates_to(
        build,
        "string",
        lambda value: text.contains_any(value, [19, 20]),
        {"x20": True, "2": False},
    )


def test_templates_accept_only_known_fields(build):
    assert_evaluates_to(
        build,
        "int",
        lambda n: text.render_template("{{{n}}} is 100% {n}", {"n": n}),
        {3: "{3} is 100% 3"},
    )
    for template in ("{other}", "{n:>5}"):
        with pytest.raises(ValueError):
            text.render_template(template, {"n": F.lit(1)})


def test_page_keys_and_absolute_urls(build):
    assert_evaluates_to(
        build,
        "string",
        urls.page_key,
        {"a/b.html?x=1": "b.html?x=1", "a/": "", "plain": "plain"},
    )
    cases = {
        "/a": "site/a",
        "http://b/c": "http://b/c",
        "https://b": "https://b",
        "HTTP://b": "siteHTTP://b",
    }
    assert_evaluates_to(
        build, "string", lambda href: urls.absolute_url(href, "site"), cases
    )


def test_file_name_encoding_round_trips_and_avoids_hidden_names(build):
    inputs = ["", "%", ".", "..", "_x", "a/b", "a b+c", "a%20b", "é?&=*:~", "\n"]
    file_names = build.evaluate("string", inputs, urls.to_file_name)
    assert not any(name[0] in "._" or set(name) & set("/*:~ ") for name in file_names)
    assert build.evaluate("string", file_names, urls.from_file_name) == inputs
    assert_evaluates_to(
        build, "string", urls.from_file_name, {"100%.html": "100%.html", "a+b": "a+b"}
    )
