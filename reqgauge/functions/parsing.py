"""Strict parsers for log text. Invalid input becomes null instead of being coerced or raising an error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reqgauge.functions.clock import MILLISECOND, period_index_col, period_start

_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_TIMESTAMP = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\.[0-9]{1,6}\z"

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_TEXT}"?+)?+[^,]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"?+(.*)\z'
_SIMPLE_FIELD = r'(?:"[^",]*+"|[^",]*+)'
_SIMPLY_QUOTED_LINE = rf"\A{_SIMPLE_FIELD}(?:,{_SIMPLE_FIELD})*+\z"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NUMERIC_SEGMENT = r"(?<![^/])[0-9]+(?![^/])"


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields. An empty line yields an empty array.

    `from_csv` is unsuitable because it drops extra fields, which quarantined records must preserve.
    A quote opens quoting only at the start of a field, and an unterminated quote runs to the end of the line.
    """
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1
    )
    return (
        F.when(line == "", F.array().cast("array<string>"))
        .when(~line.contains('"'), F.split(line, ","))
        .when(
            line.rlike(_SIMPLY_QUOTED_LINE), F.split(F.replace(line, F.lit('"')), ",")
        )
        .otherwise(F.transform(fields, _unquote_field))
    )


def _unquote_field(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer from an optional sign and ASCII digits, allowing surrounding spaces."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_request_time(text: Column) -> Column:
    """Parse a valid `yyyy-M-d H:m:s.f` timestamp with 1 to 6 fractional digits, rounding half up to milliseconds."""
    timestamp = F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))
    return period_start(
        period_index_col(timestamp + F.lit(MILLISECOND / 2), MILLISECOND), MILLISECOND
    )


def json_object(names: Column, values: Column) -> Column:
    """Zip two arrays into a JSON object string, stopping at the shorter one. Duplicate keys keep their last value."""
    keys = F.slice(names, 1, F.size(values))
    entries = F.transform(
        keys,
        lambda name, index: F.struct(name.alias("name"), values[index].alias("value")),
    )
    deduplicated_entries = F.filter(
        entries,
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, F.size(values)), entry["name"]
        ),
    )
    return F.to_json(F.map_from_entries(deduplicated_entries))


def is_json(text: Column) -> Column:
    """Return whether `text` is exactly one standard JSON value, ignoring surrounding whitespace.

    Spark's parsers stop after the first value. To detect trailing content, the text is parsed as the first element
    of an array whose second element must be a sentinel. The sentinel is the text's own hash, so it cannot occur
    in the text.
    """
    sentinel = F.md5(text)
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        _STRICT_JSON,
    )
    return F.slice(parsed, 2, 2).eqNullSafe(F.array(sentinel))


def parse_json_string_fields(text: Column, names: Sequence[str]) -> Column:
    """Parse the named JSON fields into a single-struct array, or an empty array unless `text` is exactly one object.

    Fields that are not JSON strings become null, so the number 200 is not coerced to the string "200".
    """

    def extract_strings(fields: Column) -> Column:
        is_string = {
            name: F.schema_of_variant(fields[name]) == "STRING" for name in names
        }
        return F.struct(
            *[
                F.when(is_string[name], fields[name].cast("string")).alias(name)
                for name in names
            ]
        )

    # Wrap the text in brackets so an array containing an object is not mistaken for the object itself.
    schema = "array<struct<{}>>".format(
        ", ".join(f"`{name}`: variant" for name in names)
    )
    objects = F.from_json(
        F.concat(F.lit("["), F.when(is_json(text), text), F.lit("]")), schema
    )
    return F.transform(
        F.flatten(F.filter(F.array(objects), lambda parsed: F.size(parsed) == 1)),
        extract_strings,
    )


def route_of(endpoint: Column) -> Column:
    """Normalize a path by stripping its query string and replacing each numeric segment with `{id}`."""
    return F.regexp_replace(
        F.substring_index(endpoint, "?", 1), _NUMERIC_SEGMENT, "{id}"
    )
