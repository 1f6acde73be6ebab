from datetime import datetime, timedelta, timezone

import pytest

from forgetide import WindowSpec
from forgetide.config import HOUR, duration_seconds
from forgetide.functions import text, time
from forgetide.functions.codec import may_contain_any
from forgetide.schemas import BINARY, LONG, STRING, TIMESTAMP_NTZ, make_schema
from tests.support import at, create_df


def evaluate(spark, expression, values, data_type=STRING):
    return [
        row[0]
        for row in create_df(
            spark, [(value,) for value in values], make_schema(x=data_type)
        )
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize(
    "written, seconds",
    [("1 minute", 60), (" 2 Hours ", 7200), ("1 day 30 seconds", 86430)],
)
def test_parses_duration_strings(written, seconds):
    assert duration_seconds(written) == seconds


@pytest.mark.parametrize(
    "settings",
    [
        {"duration": '"5 minutes"'},
        {"duration": "-5 minutes"},
        {"duration": "1 month"},
        {"slide": "0 seconds"},
        {"slide": "6 minutes"},
        {"watermark": "soon"},
    ],
)
def test_rejects_invalid_window_settings(settings):
    with pytest.raises(ValueError):
        WindowSpec(**settings)


def test_equivalent_windows_have_same_shape():
    assert WindowSpec("300 seconds", "60 seconds", "1 hour").shape == WindowSpec().shape


def test_parses_only_strict_utc_timestamps(spark):
    valid = [
        "2024-01-01T12:00:30Z",
        "2024-02-29T23:59:59Z",
        "2024-03-10T02:30:00Z",
        "1969-12-31T23:59:59Z",
    ]
    invalid = [
        None,
        "",
        "2024-01-01T12:00:30.5Z",
        "2024-01-01T12:00:30+02:00",
        "2024-01-01T12:00:30",
        "2024-01-01 12:00:30Z",
        " 2024-01-01T12:00:30Z",
        "2024-01-01T12:00:30Z\n",
        "2023-02-29T12:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T23:59:60Z",
        "0000-01-01T00:00:00Z",
        "２０２４-01-01T12:00:30Z",
    ]
    parsed = evaluate(spark, time.parse_event_time("x"), valid + invalid)
    assert parsed == [datetime.fromisoformat(value[:-1]) for value in valid] + [
        None
    ] * len(invalid)


def test_time_arithmetic_ignores_session_timezone_dst_gap(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 15)

    def evaluate_in_gap(expression):
        return evaluate(spark, expression, [dst_gap_time], TIMESTAMP_NTZ)[0]

    assert evaluate_in_gap(time.floor_time("x", HOUR)) == datetime(2024, 3, 10, 2)
    assert evaluate_in_gap(time.add_seconds("x", -HOUR)) == datetime(
        2024, 3, 10, 1, 30, 15
    )
    assert (
        evaluate_in_gap(time.epoch_seconds("x"))
        == dst_gap_time.replace(tzinfo=timezone.utc).timestamp()
    )
    assert (
        evaluate_in_gap(time.from_stream_time(time.to_stream_time("x"))) == dst_gap_time
    )
    assert (
        evaluate_in_gap(
            time.seconds_between(
                "x", time.time_literal(dst_gap_time - timedelta(seconds=1.25))
            )
        )
        == -1.25
    )


def test_time_literal_converts_aware_datetime_to_utc(spark):
    noon_in_helsinki = at("12:00").replace(tzinfo=timezone(timedelta(hours=2)))
    assert evaluate(spark, time.time_literal(noon_in_helsinki), [""]) == [at("10:00")]


def test_formats_counts_and_clock_times(spark):
    assert evaluate(spark, text.format_count("x"), [0, 7, 1_234_567], LONG) == [
        "0",
        "7",
        "1,234,567",
    ]
    assert evaluate(
        spark, time.format_clock_time("x"), [at("17:05:09"), None], TIMESTAMP_NTZ
    ) == ["17:05:09", "N/A"]


def test_owner_ends_at_the_first_slash(spark):
    assert evaluate(spark, text.owner_of("x"), ["a/b/c", "solo", "/x", ""]) == [
        "a",
        "solo",
        "",
        "",
    ]


def test_search_uses_regex_unless_literal(spark):
    names = ["a/nextxjs", "a/NEXT.js", "a/next\njs"]
    assert evaluate(spark, text.matches_search("x", "next.js"), names) == [
        True,
        True,
        False,
    ]
    assert evaluate(
        spark, text.matches_search("x", "next.js", literal=True), names
    ) == [False, True, False]


def test_search_is_unicode_case_insensitive_but_accent_sensitive(spark):
    assert evaluate(
        spark, text.matches_search("x", "école"), ["ÉCOLE/x", "ecole/x"]
    ) == [True, False]


def test_prefilter_keeps_unicode_escaped_values(spark):
    values = [b'"Watch"', b'"\\u0057atch"', b'"Fork"', b'"Push"']
    assert evaluate(spark, may_contain_any("x", "Watch", "Fork"), values, BINARY) == [
        True,
        True,
        True,
        False,
    ]
