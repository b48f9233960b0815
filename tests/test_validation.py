from datetime import datetime

import pytest

from reqgauge.operators.validation import validate_logs
from reqgauge.schemas import REQUEST_SCHEMA
from tests.support import HEADER, make_csv_line, collect_tuples, values

INVALID_INTEGER_ERROR = (
    "Data type parsing error: invalid literal for int() with base 10: '{}'"
)
INVALID_TIMESTAMP_ERROR = "Data type parsing error: time data '{}' does not match format '%Y-%m-%d %H:%M:%S.%f'"

# Synthetic CSV lines, each mapped to its first validation failure (None if the line is valid).
EXPECTED_REJECTION_REASONS = {
    make_csv_line(): None,
    make_csv_line(ip="", endpoint=" ", rows_scanned="", joins_count=""): None,
    make_csv_line(ip="x" * 45, endpoint="\U0001f9f6" * 255): None,
    "": "Invalid column count",
    "a,b,c,d,e,f": "Invalid column count",
    make_csv_line() + ",": "Invalid column count",
    make_csv_line(endpoint='"torn'): "Invalid column count",
    make_csv_line(endpoint="", status=999): "Missing endpoint",
    make_csv_line(endpoint='""'): "Missing endpoint",
    HEADER: INVALID_INTEGER_ERROR.format("status"),
    make_csv_line(status=" +0201", execution_time="x"): "Invalid status code: 201",
    make_csv_line(status="9" * 200): INVALID_INTEGER_ERROR.format("9" * 200)[:100],
    make_csv_line(execution_time=""): INVALID_INTEGER_ERROR.format(""),
    make_csv_line(
        execution_time=-1, rows_scanned="?", timestamp="bad"
    ): "Negative execution_time",
    make_csv_line(rows_scanned=" ", joins_count=-1): INVALID_INTEGER_ERROR.format(" "),
    make_csv_line(rows_scanned=-5, joins_count="?"): "Negative rows_scanned",
    make_csv_line(joins_count="it's"): INVALID_INTEGER_ERROR.format("it's"),
    make_csv_line(joins_count=-1, timestamp="bad"): "Negative joins_count",
    make_csv_line(timestamp="bad", ip="x" * 46): INVALID_TIMESTAMP_ERROR.format("bad"),
    make_csv_line(timestamp="2024-01-01 00:00:00"): INVALID_TIMESTAMP_ERROR.format(
        "2024-01-01 00:00:00"
    )[:100],
    make_csv_line(ip="x" * 46, endpoint="x" * 256): "Constraint violation: ip",
    make_csv_line(endpoint="x" * 256): "Constraint violation: endpoint",
}


def create_lines_df(spark, *lines):
    return spark.createDataFrame([(line,) for line in lines], "line_text string")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rejection_reason_is_first_failed_rule(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    assert (
        dict(
            collect_tuples(
                validate_logs(create_lines_df(spark, *EXPECTED_REJECTION_REASONS)),
                "line_text",
                "reason",
            )
        )
        == EXPECTED_REJECTION_REASONS
    )


def test_valid_records_are_cast_without_trimming(spark):
    edge_case_line = make_csv_line(
        ip="",
        endpoint='" /a,""b"" "',
        status="0200",
        timestamp="2024-1-1 23:59:59.9996",
        rows_scanned="",
    )
    parsed_rows = collect_tuples(
        validate_logs(create_lines_df(spark, edge_case_line)), *REQUEST_SCHEMA
    )
    assert parsed_rows == [("", ' /a,"b" ', 200, datetime(2024, 1, 2), 10, None, 1)]


def test_bulk_load_allows_empty_endpoint(spark):
    assert values(
        validate_logs(
            create_lines_df(spark, make_csv_line(endpoint="")), require_endpoint=False
        ),
        "reason",
    ) == [None]
