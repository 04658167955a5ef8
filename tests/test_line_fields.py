"""Per-line field rules: hand-derived edge cases and properties."""

from __future__ import annotations

import time

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logpulse.functions.lines import request_endpoint
from logpulse.operators.parsing import drop_undated, parse_lines, strip_lines
from logpulse.schema import REQUEST_COLUMNS
from tests import plain_rules

# Made-up log line for the tests (private address, invented path).
BASE = '10.0.0.1 - - [2024-01-07 10:00:00] "GET /a HTTP/1.1" 200 512'
BASE_ROW = ("10.0.0.1", "2024-01-07 10:00:00", "GET", "/a", "HTTP/1.1", 200, 512, "Sun")


def _replace(row, **changes):
    out = dict(zip(REQUEST_COLUMNS, row))
    out.update(changes)
    return tuple(out[c] for c in REQUEST_COLUMNS)


CASES = [
    ("base", BASE, BASE_ROW),
    ("dotted name", BASE.replace("10.0.0.1", "www.example.com"), _replace(BASE_ROW, host="www.example.com")),
    ("localhost", BASE.replace("10.0.0.1", "localhost"), _replace(BASE_ROW, host="")),
    ("ipv6", BASE.replace("10.0.0.1", "2001:db8::1"), _replace(BASE_ROW, host="")),
    ("short suffix", BASE.replace("10.0.0.1", "a.b"), _replace(BASE_ROW, host="")),
    ("two after dot", BASE.replace("10.0.0.1", "a.bc"), _replace(BASE_ROW, host="a.bc")),
    ("dot first", BASE.replace("10.0.0.1", ".abc"), _replace(BASE_ROW, host="")),
    ("no protocol", BASE.replace('"GET /a HTTP/1.1"', '"GET /a"'), _replace(BASE_ROW, protocol="")),
    ("query kept", BASE.replace("/a ", "/A?x=%20 "), _replace(BASE_ROW, endpoint="/A?x=%20")),
    ("four tokens", BASE.replace('"GET /a HTTP/1.1"', '"GET /a b HTTP/1.1"'), _replace(BASE_ROW, method="", endpoint="", protocol="")),
    ("dash request", BASE.replace('"GET /a HTTP/1.1"', '"-"'), _replace(BASE_ROW, method="", endpoint="", protocol="")),
    ("user field wins", BASE.replace("- - [", "- 123 ["), _replace(BASE_ROW, status=123)),
    ("ends after status", BASE[: -len(" 512")], _replace(BASE_ROW, status=None, content_size=200)),
    ("size dash", BASE.replace(" 512", " -"), _replace(BASE_ROW, content_size=None)),
    ("size overflow", BASE.replace(" 512", " 3000000000"), _replace(BASE_ROW, content_size=None)),
    ("size max", BASE.replace(" 512", " 2147483647"), _replace(BASE_ROW, content_size=2147483647)),
    ("leading zeros", BASE.replace(" 512", " 000512"), _replace(BASE_ROW, content_size=512)),
    ("trailing fields", BASE + ' "-" "curl/8.0"', _replace(BASE_ROW, content_size=None)),
    ("size before final LF", BASE + "\n", BASE_ROW),
    ("size before U+2028", BASE + "\u2028", BASE_ROW),
    ("size before two LFs", BASE + "\n\n", _replace(BASE_ROW, content_size=None)),
    ("unstripped", " " + BASE + "\t", _replace(BASE_ROW, host="", content_size=None)),
    ("apache time", BASE.replace("[2024-01-07 10:00:00]", "[07/Jan/2024:10:00:00 +0000]"), None),
    ("zone suffix", BASE.replace("10:00:00]", "10:00:00 +0000]"), None),
    ("feb 30", BASE.replace("2024-01-07", "2024-02-30"), None),
    ("hour 24", BASE.replace("10:00:00", "24:00:00"), None),
    ("second 60", BASE.replace("10:00:00", "10:00:60"), None),
    ("tab separator", BASE.replace("07 10:", "07\t10:"), None),
    ("leap day", BASE.replace("2024-01-07", "2024-02-29"), _replace(BASE_ROW, timestamp="2024-02-29 10:00:00", day_of_week="Thu")),
    ("empty", "", None),
    ("end marker", "Bye....", None),
    ("bare time", "[2024-01-07 10:00:00]", ("", "2024-01-07 10:00:00", "", "", "", None, None, "Sun")),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_cases(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(i, c[1]) for i, c in enumerate(CASES)], "line_id long, line string")
        got = {r["line_id"]: tuple(r)[1:] for r in parse_lines(df, keep=["line_id"]).collect()}
        kept = {r["line_id"] for r in drop_undated(parse_lines(df, keep=["line_id"])).collect()}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    for i, (name, line, expected) in enumerate(CASES):
        if expected is None:
            assert i not in kept, name
            assert got[i][7] is None, name
        else:
            assert got[i] == expected, name
        assert got[i] == plain_rules.parse(line), name


def test_strip_unicode_spaces(spark):
    lines = ["\u3000\t x y \u2003\x0b", "\u200bx\ufeff", " \x85 ", "a\xa0b"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")
    got = [r["line"] for r in strip_lines(df).orderBy("line_id").collect()]
    assert got == ["x y", "\u200bx\ufeff", "", "a\xa0b"]


_alphabet = st.sampled_from(
    list(' \t\x0b"[]-:.|/0123456789aGET\u3000\u2028\x85é数') + ["HTTP/1.1", "2024-01-07", "10:00:00", " || "]
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(_alphabet, max_size=30).map("".join), min_size=1, max_size=20))
def test_parse_never_fails_and_matches_plain_rules(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")
    got = {r["line_id"]: tuple(r)[1:] for r in parse_lines(df, keep=["line_id"]).collect()}
    for i, line in enumerate(lines):
        assert got[i] == plain_rules.parse(line)
    stripped = [r["line"] for r in strip_lines(df).orderBy("line_id").collect()]
    assert stripped == [plain_rules.strip(s) for s in lines]


def test_requests_without_a_closing_quote_take_linear_time(spark):
    rows = [(f'h.example [2026-03-01 10:00:00] "GET /{"a" * 200_000}',), (f'"{"b" * 200_000} {"c" * 200_000}',)] * 5
    start = time.perf_counter()
    got = spark.createDataFrame(rows, "line string").select(request_endpoint("line")).collect()
    assert {r[0] for r in got} == {""} and time.perf_counter() - start < 20
