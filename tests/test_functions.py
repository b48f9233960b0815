import csv
import json
from datetime import datetime, timedelta, timezone
from fractions import Fraction
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reqgauge.functions import clock, exact, parsing
from tests.support import collect_tuples


def evaluate(spark, function, inputs, schema="text string"):
    input_df = spark.createDataFrame(
        [row if isinstance(row, tuple) else (row,) for row in inputs], schema
    )
    return [
        value
        for (value,) in collect_tuples(
            input_df.select(function(*map(F.col, input_df.columns)))
        )
    ]


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    ratios = list(product(range(-25, 26), range(1, 9)))
    expected = [
        int(abs(Fraction(a, b)) + Fraction(1, 2)) * (1 if a > 0 else -1)
        for a, b in ratios
    ]
    actual = evaluate(
        spark,
        lambda *_: exact.rounded_ratio("a", "b", decimals=0),
        [*ratios, (1, 0)],
        "a long, b long",
    )
    assert actual == [*expected, None]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.integers(-(2**63), 2**63 - 1) | st.sampled_from([2**63 - 1, -(2**63)]),
        min_size=1,
    )
)
def test_wide_sum_is_exact_beyond_64_bits(spark, numbers):
    assert evaluate(
        spark, lambda _: exact.wide_sum("value", bits=64), numbers, "value long"
    ) == [sum(numbers)]


def test_csv_fields_match_stdlib_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('a,"\\', repeat=length)
    ]
    assert evaluate(spark, parsing.csv_fields, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_csv_fields_handle_long_values_and_special_characters(spark):
    fields = ['"' * 50_000, "x," * 50_000, "  \U0001f9f6\u0085", ""] + ["y"] * 5_000
    quoted = ",".join('"{}"'.format(field.replace('"', '""')) for field in fields)
    assert evaluate(spark, parsing.csv_fields, [quoted]) == [fields]


def test_integer_parsing_is_strict(spark):
    valid = {
        " 12 ": 12,
        "+200": 200,
        "0200": 200,
        "-0": 0,
        "2147483647": 2**31 - 1,
        "0" * 30 + "7": 7,
    }
    invalid = [
        "",
        " ",
        "12.0",
        "1e3",
        "1_000",
        "\t1",
        "1\n",
        "- 1",
        "١",
        "2147483648",
        "0x10",
    ]
    assert evaluate(spark, parsing.parse_integer, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_timestamp_parsing_is_strict_and_rounds_half_up_to_milliseconds(spark):
    valid = {
        "2024-1-1 0:0:0.5": datetime(2024, 1, 1, 0, 0, 0, 500_000),
        "2024-01-01 23:59:59.9995": datetime(2024, 1, 2),
        "2024-02-29 00:00:00.000499": datetime(2024, 2, 29),
        "2024-03-10 02:30:00.000": datetime(2024, 3, 10, 2, 30),
        "1969-12-31 23:59:59.9985": datetime(1969, 12, 31, 23, 59, 59, 999_000),
    }
    invalid = [
        "2024-01-01 00:00:00",
        "2024-01-01T00:00:00.0",
        "2024-01-01 00:00:00.1234567",
        "2023-02-29 00:00:00.0",
    ]
    invalid += [
        "2024-01-01 24:00:00.0",
        "2024-01-01 00:00:60.0",
        " 2024-01-01 00:00:00.0",
        "2024-01-01 00:00:00.0Z",
    ]
    invalid += ["0000-01-01 00:00:00.0", "24-01-01 00:00:00.0", ""]
    assert evaluate(spark, parsing.parse_request_time, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_json_object_matches_dict_semantics(spark):
    cases = [
        (list("ab"), list("123")),
        (list("abab"), ["1", "", '"\\']),
        ([], ["1"]),
        (["", ""], ["1", "2"]),
    ]
    json_strings = evaluate(
        spark, parsing.json_object, cases, "names array<string>, texts array<string>"
    )
    assert [json.loads(text) for text in json_strings] == [
        dict(zip(*case)) for case in cases
    ]


def test_json_field_parsing_accepts_only_string_fields_of_single_object(spark):
    cases = {
        '{"a": "\\u00e9\\ud83e\\uddf6"}': "é\U0001f9f6",
        '{"a": ""}': "",
        '{"a": "null"}': "null",
        '{"a": "x", "a": "y"}': "y",
        **dict.fromkeys(
            [
                '{"a": 1}',
                '{"a": null}',
                '{"A": "x"}',
                '[{"a": "x"}]',
                "{'a': 'x'}",
                '{"a": "x"',
                "",
            ]
        ),
        **dict.fromkeys(
            [
                '{"a": "x"} tail',
                '{"a": "x"}, {"a": "y"}',
                '{"b": {"a": "x"}}',
                "null",
                '"a"',
            ]
        ),
        **dict.fromkeys(['{"a": "x"}] junk', '{"a": "x"}]', '{"a": "x", "b": NaN}']),
    }
    actual = evaluate(
        spark,
        lambda text: F.get(parsing.parse_json_string_fields(text, ["a"]), 0)["a"],
        cases,
    )
    assert actual == list(cases.values())


def test_is_json_accepts_only_single_standard_json_value(spark):
    valid = [
        " [] \r\n\t",
        "null",
        "-0.5e+10",
        '"\\ud83e"',
        '{"a": 1, "a": [true, {}]}',
        '""',
        "1" * 400,
    ]
    invalid = [
        "",
        " ",
        "1 2",
        "1,2",
        "[1,]",
        "{'a': 1}",
        "{a: 1}",
        "NaN",
        "01",
        "+1",
        "1.",
        "tru",
        "[1]]",
        '"\n"',
    ]
    invalid += [
        '["\\x"]',
        '{"a": "\t"}',
        "[1] // note",
        '1,"x"]',
        "\ufeff1",
        "[",
        '"',
        None,
    ]
    assert evaluate(spark, parsing.is_json, valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_route_normalization_replaces_only_fully_numeric_segments(spark):
    cases = {
        "/a/v2/7/81?x=1?y": "/a/v2/{id}/{id}",
        "7/a7/7a/7/": "{id}/a7/7a/{id}/",
        "/7\n": "/7\n",
        "?7": "",
    }
    assert evaluate(spark, parsing.route_of, cases) == list(cases.values())


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    def derive_time_fields(time):
        start = clock.period_start(clock.period_index_col(time, clock.HOUR), clock.HOUR)
        elapsed_minutes = clock.elapsed(
            clock.timestamp_lit(datetime(2024, 3, 10, 2)), time, clock.MINUTE
        )
        return F.struct(
            clock.minute_label(time),
            start,
            clock.truncate_to_period("time", clock.HOUR),
            elapsed_minutes,
        )

    (actual,) = evaluate(
        spark,
        derive_time_fields,
        [datetime(2024, 3, 10, 2, 30, 59)],
        "time timestamp_ntz",
    )
    assert tuple(actual) == (
        "2024-03-10 02:30:00",
        datetime(2024, 3, 10, 2),
        datetime(2024, 3, 10, 2),
        30,
    )


def test_timezone_aware_datetime_converts_to_naive_utc():
    assert clock.to_naive_utc(
        datetime(2024, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    ) == datetime(2024, 1, 1)
