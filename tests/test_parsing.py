"""Tests for the log parser. All malformed lines here are synthetic."""

from datetime import UTC, date, datetime, timedelta, timezone
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, raise_error

from logwright.formats import LOOSE, TIMED, TIMED_OR_EXTENDED, LineFormat
from logwright.functions.clock import MONTHS
from logwright.operators.mixed_formats import parse_mixed_lines, with_format
from logwright.operators.parsing import (
    REQUEST_COLUMNS,
    dead_letters_of,
    dead_letter_may_collide,
    parse_lines,
)
from tests.samples import DAY, at, line, make_lines_df, write_log_file, rows, values

MISMATCH = "pattern_mismatch"
NOT_FLOAT = "invalid_field:response_time_not_float"

# The timed format, wrapped in a group to bypass the fast path so every line is fully validated.
TIMED_WITHOUT_FAST_PATH = LineFormat("timed", f"(?:{TIMED.pattern})")


def parse(spark, raw_lines, *columns, line_format=TIMED, **options) -> list:
    parsed_df = parse_lines(
        make_lines_df(spark, list(raw_lines)), line_format, **options
    )
    results = [row[1:] for row in rows(parsed_df, "line_id", *columns)]
    return results if len(columns) > 1 else [value for value, in results]


def assert_cases(spark, cases: dict, column: str, **options) -> None:
    assert dict(zip(cases, parse(spark, cases, column, **options))) == cases


def test_parses_line_into_typed_columns(spark):
    assert parse(spark, [line()], "rejection_reason", *REQUEST_COLUMNS) == [
        (
            None,
            "10.0.0.1",
            at(10, 15, 32),
            "GET",
            "/api/items",
            200,
            "2xx",
            512,
            123.0,
            at(10),
        )
    ]


def test_preserves_text_fields_verbatim(spark):
    raw_lines = [
        line("2001:db8::1", method="brew", target="/A/?b?c"),
        line("not-an-address", method="ÜBER_1", target="?x=1"),
        "\t" + line("[x]", target='/a"%20]').replace(" ", "\xa0 ") + "\u3000",
    ]
    assert parse(spark, raw_lines, "ip", "method", "endpoint") == [
        ("2001:db8::1", "brew", "/A/"),
        ("not-an-address", "ÜBER_1", ""),
        ("[x]", "GET", '/a"%20]'),
    ]


def test_windows_align_to_local_time_of_each_line(spark):
    offsets = {"-0800": at(18), "+0530": at(4, 30), "-03:30": at(13, 30), "Z": at(10)}
    cases = {
        line(time=f"15/Jan/2024:10:15:32 {tz}"): start for tz, start in offsets.items()
    }
    cases[line(time="31/Dec/1969:23:59:59 Z")] = datetime(1969, 12, 31, 23, tzinfo=UTC)
    assert_cases(spark, cases, "window_start")


def test_multi_hour_windows_include_start_and_exclude_end(spark):
    times = {
        "11:59:59 +0530": at(0, 30),
        "12:00:00 +0530": at(6, 30),
        "05:59:59 Z": at(0),
    }
    cases = {line(time=f"15/Jan/2024:{time}"): start for time, start in times.items()}
    assert_cases(spark, cases, "window_start", window_hours=6)


def test_timed_format_rejection_reasons(spark):
    unparseable = (
        "32/Jue/2025:25:61:00",
        "31/Feb/2024:10:15:32 +0000",
        "15/Jan/2024:10:15:32",
    )
    cases = {
        None: "empty_line",
        " \t\u2003": "empty_line",
        line().replace("- -", "- alex"): MISMATCH,
        line(size="-"): MISMATCH,
        line(seconds=""): MISMATCH,
        line(seconds='"-" "curl/8.0"'): MISMATCH,
        line(seconds="-0.5"): MISMATCH,
        line(seconds="1e3"): MISMATCH,
        line(status=20): MISMATCH,
        line() + line(): MISMATCH,
        line(status=100): None,
        line(status=599): None,
        line(status="099"): "invalid_field:status=099",
        line(status=600): "invalid_field:status=600",
        line(status="２００"): "invalid_field:status_not_integer=２００",
        line(seconds="1.2.3"): NOT_FLOAT,
        line(seconds="92233720368547.75807"): None,
        line(seconds="92233720368547.75808"): NOT_FLOAT,
        line(size=2**63 - 1): None,
        line(size=2**63): f"invalid_field:bytes_not_integer={2**63}",
    } | {
        line(time=time): f"invalid_field:unparseable_timestamp={time}"
        for time in unparseable
    }
    assert_cases(spark, cases, "rejection_reason")


def test_loose_format_applies_all_field_validations_in_order(spark):
    cases = {
        line(
            status="OK", seconds="x", time="?", size="-"
        ): "invalid_field:status_not_integer=OK",
        line(status="200.0"): "invalid_field:status_not_integer=200.0",
        line(status="200\x01"): "invalid_field:status_not_integer=200\x01",
        line(status=20, seconds="x", time="?", size="-"): "invalid_field:status=20",
        line(seconds="nan", time="?", size="-"): NOT_FLOAT,
        line(seconds="1d"): NOT_FLOAT,
        line(seconds="1e999999999999"): NOT_FLOAT,
        line(
            seconds="-1e-9", time="?", size="-"
        ): "invalid_field:negative_response_time",
        line(time="?", size="-"): "invalid_field:unparseable_timestamp=?",
        line(size="-"): "invalid_field:bytes_not_integer=-",
        line(status="+0200", size=-1, seconds="1e-999999999"): None,
    }
    assert_cases(spark, cases, "rejection_reason", line_format=LOOSE)


def test_rejected_lines_have_null_request_columns(spark):
    raw_lines = [line(status=999), line(size=2**64), "garbage"]
    assert (
        parse(spark, raw_lines, *REQUEST_COLUMNS)
        == [(None,) * len(REQUEST_COLUMNS)] * 3
    )


def test_dead_letters_keep_whitespace_and_are_truncated_after_validation(spark):
    raw_lines = [None, " \t", "🎁" * 600, line(target="/" + "p" * 600, status=999)]
    dead_letters_df = dead_letters_of(parse_lines(make_lines_df(spark, raw_lines)))
    assert rows(dead_letters_df, "line_id", "raw_line", "rejection_reason") == [
        (0, "", "empty_line"),
        (1, " \t", "empty_line"),
        (2, "🎁" * 500, MISMATCH),
        (3, raw_lines[3][:500], "invalid_field:status=999"),
    ]


def test_invalid_utf8_rejects_only_the_affected_line(archive):
    write_log_file(
        archive, DAY, line(target="/é").encode("latin-1") + b"\n" + line().encode()
    )
    parsed_df = parse_lines(archive.read())
    assert values(parsed_df, "rejection_reason") == [None, MISMATCH]
    assert values(dead_letters_of(parsed_df), "raw_line") == [line(target="/\ufffd")]


def test_accepts_only_valid_calendar_dates(spark):
    def expected_ts(year: int, month: int, day: int) -> datetime | None:
        try:
            return at(day=date(year, month, day))
        except ValueError:
            return None

    dates = [
        (y, m, d)
        for y in (0, 1, 1582, 2023, 2024)
        for m in range(1, 13)
        for d in range(33)
    ]
    dates += [(year, 2, 29) for year in range(10_000)]
    cases = {
        line(time=f"{day:02}/{MONTHS[month - 1]}/{year:04}:00:00:00 Z"): expected_ts(
            year, month, day
        )
        for year, month, day in dates
    }
    assert_cases(spark, cases, "timestamp")


def test_timestamp_and_utc_offset_edge_cases(spark):
    times = {
        "15/jAN/2024:1:2:3\t\xa0Z": at(1, 2, 3),
        "15/Jan/2024:18:00:00 +1800": at(0),
        "15/Jan/2024:18:00:00 +18:01": None,
        "15/Jan/2024:18:00:00 +0060": None,
        "15/Jan/2024:18:00:00 +1:00": None,
        "15/Jan/2024:18:00:00 +01": None,
        "15/Jan/2024:24:00:00 Z": None,
        "15/Jan/2024:23:59:60 Z": None,
        "15/Jan/2024:23:59:59 z": None,
        "15/Jan/24:23:59:59 Z": None,
        " 15/Jan/2024:23:59:59 Z": None,
    }
    assert_cases(
        spark, {line(time=time): ts for time, ts in times.items()}, "timestamp"
    )


_DIGITS = st.text("0123456789005", min_size=1, max_size=30)
_SECONDS = st.one_of(
    st.builds("{}.{}".format, st.integers(0, 10**7), _DIGITS),
    st.builds(
        "0.{:05}5{}".format, st.integers(0, 999), st.sampled_from(["", "0" * 25 + "1"])
    ),
    st.builds("{}e{}".format, st.integers(0, 99_999), st.integers(-12, 3)),
)


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(_SECONDS, min_size=100, max_size=150))
def test_latency_rounds_exact_value_half_to_even(spark, seconds):
    expected_ms = [round(Fraction(text) * 100_000) / 100 for text in seconds]
    raw_lines = [line(seconds=text) for text in seconds]
    assert parse(spark, raw_lines, "response_time_ms", line_format=LOOSE) == expected_ms


_VISIBLE_ASCII = st.text([chr(code) for code in range(33, 127)], min_size=1, max_size=8)
_TIMEZONES = st.integers(-18 * 60, 18 * 60).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)
_LINES = st.builds(
    line,
    _VISIBLE_ASCII,
    st.datetimes(datetime(1000, 1, 2), datetime(9999, 12, 30), timezones=_TIMEZONES),
    st.sampled_from(["GET", "X", "OPTIONS"]),
    _VISIBLE_ASCII,
    st.integers(90, 610),
    st.integers(0, 10**19),
    _SECONDS,
)


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(_LINES, min_size=40, max_size=60))
def test_fast_path_matches_full_validation(spark, raw_lines):
    columns = ("rejection_reason", *REQUEST_COLUMNS)
    assert not TIMED_WITHOUT_FAST_PATH.accepts_plain_lines
    expected = parse(spark, raw_lines, *columns, line_format=TIMED_WITHOUT_FAST_PATH)
    assert parse(spark, raw_lines, *columns) == expected


def test_verbose_pattern_supports_reordered_fields_and_extra_groups(spark):
    pattern = r"""^ (?P<status>\d+) (?P<separator>[ #;]) (?P<ip>[^;]+) (?P=separator)  # comment (x)
                  (?P<method>\w+) ; (?P<endpoint>[^;]*) ; (?P<bytes>\d+) \  (extra)? ;
                  (?P<response_time>[\d.]+) ; (?P<timestamp>.+) $"""
    text = "404;a b;PUT;/x y?z;7 ;.5;15/Jan/2024:10:15:32 Z"
    parsed = parse(
        spark, [text], *REQUEST_COLUMNS, line_format=LineFormat("own", pattern, True)
    )
    assert parsed == [
        ("a b", at(10, 15, 32), "PUT", "/x y", 404, "4xx", 7, 500.0, at(10))
    ]


def test_translates_python_regex_syntax_to_java(spark):
    tagged_format = LineFormat("tagged", r"{[^}[\]]{,5}} " + TIMED.pattern)
    cases = {"{web} " + line(): None, "{} " + line(): None, "{a[b} " + line(): MISMATCH}
    assert_cases(spark, cases, "rejection_reason", line_format=tagged_format)


def test_rejects_invalid_patterns():
    with pytest.raises(ValueError, match="lacks the fields bytes"):
        LineFormat("own", TIMED.pattern.replace("?P<bytes>", ""))
    with pytest.raises(ValueError, match="malformed"):
        LineFormat("own", TIMED.pattern + "(")


def test_extended_format_drops_referrer_and_user_agent(spark):
    raw_lines = [line(), line(seconds='"-" "agent/1.0 (x)" 0.123')]
    timed, extended = parse(
        spark, raw_lines, *REQUEST_COLUMNS, line_format=TIMED_OR_EXTENDED
    )
    assert timed == extended and timed[0] == "10.0.0.1"


def test_detects_format_from_line_structure_only(spark):
    cases = {
        None: "empty",
        line(status=999): "timed",
        line(seconds='"" "" 1'): "extended",
        line(size="-", seconds='"-" "a b"'): "combined",
        line(seconds="").replace("- -", "id ann"): "common",
        " {not json} ": "json",
        "{": "unknown",
    }
    detected = rows(
        with_format(make_lines_df(spark, list(cases))), "line_id", "log_format"
    )
    assert [name for _, name in detected] == list(cases.values())


def test_json_timestamps_accept_iso_8601_formats_with_offset(spark):
    times = {
        "2024-01-15T10:15:32.999Z": at(10, 15, 32),
        "2024-01-15T10:15+01": at(9, 15),
        "20240115T101532-0330": at(13, 45, 32),
        "2024-13-15T10:15:32Z": None,
        "2024-01-15T10:1532Z": None,
        "202401-15T10:15:32Z": None,
        "2024-01-15T10:15:32": None,
        "15/Jan/2024:10:15:32 Z": None,
    }
    request = r'"client":"a\nb","request":{"method":"GET","target":"\/"}'
    raw_lines = [
        f'{{"time":"{time}",{request},"status":200,"bytes":1,"seconds":1}}'
        for time in times
    ]
    parsed_df = parse_mixed_lines(make_lines_df(spark, raw_lines))
    assert [time for _, time in rows(parsed_df, "line_id", "timestamp")] == list(
        times.values()
    )
    requests_df = parsed_df.filter(isnull("rejection_reason"))
    assert set(rows(requests_df, "ip", "endpoint")) == {("a\nb", "/")}


def test_rejects_trailing_content_after_json_object(spark):
    request = (
        '"request":{"method":"GET","target":"/"},"status":200,"bytes":1,"seconds":1'
    )
    valid_json = f'{{"time":"2024-01-15T10:15:32Z","client":"a",{request}}}'
    suffixes = [
        "",
        ",null] junk }",
        ',{"client":"x"}] }',
        "] }",
        " {}",
        f",{valid_json}",
    ]
    parsed_df = parse_mixed_lines(
        make_lines_df(spark, [valid_json + suffix for suffix in suffixes])
    )
    reasons = [reason for _, reason in rows(parsed_df, "line_id", "rejection_reason")]
    assert reasons == [None] + ["pattern_mismatch"] * 5


def test_only_truncated_or_utf8_repaired_dead_letters_may_collide(spark):
    unique = [None, b"", b"\x00\x7f", b"x" * 499, "caf\xe9 \U0001f600".encode()]
    ambiguous = [b"x" * 500, b"\x80", b"caf\xc3", b"a\xed\xa0\x80b", "\ufffd".encode()]
    lines_df = spark.createDataFrame(
        [*enumerate(ambiguous + unique)], "line_id INT, raw_line BINARY"
    )
    lines_df = lines_df.withColumn("raw_line", col("raw_line").cast("string"))
    assert values(lines_df.filter(dead_letter_may_collide()), "line_id") == [
        *range(len(ambiguous))
    ]
    assert lines_df.filter(~dead_letter_may_collide()).count() == len(unique)


def test_collision_check_skips_utf8_repair_for_ascii_lines(spark, monkeypatch):
    monkeypatch.setattr(
        F, "make_valid_utf8", lambda text: raise_error(text).cast("string")
    )
    lines_df = make_lines_df(spark, [line(), None, "x" * 500])
    assert values(lines_df.filter(dead_letter_may_collide()), "line_id") == [2]
