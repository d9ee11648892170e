"""Strict decoding of JSON objects from feed frames, topic payloads and raw lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tradewatch.functions.literals import identifier, text
from tradewatch.functions.messages import (
    TRADE_FIELDS,
    has_no_trailing_content,
    preserve_number_text,
)
from tradewatch.functions.values import parse_number, decode_utf8
from tradewatch.operators.columns import compute_once

# These fields are parsed as numbers, so their original formatting need not be preserved.
_NUMBER_FIELDS = ("price", "volume", "last_size", "frame_id")

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', '_malformed'
)"""


def decode_objects(
    rows: DataFrame, column: str, fields: Sequence[str] = ()
) -> DataFrame:
    """Parse the JSON in `column`, adding `is_object` and the top-level `fields` as strings.

    The fields are null unless the input is exactly one valid JSON object. Numeric literals in
    string fields keep their original formatting.
    """
    schema = text(
        ", ".join(f"{identifier(field)} string" for field in (*fields, "_malformed"))
    )
    source = preserve_number_text(
        column, [field for field in fields if field not in _NUMBER_FIELDS]
    )
    parsed = rows.selectExpr(
        "*", f"from_json({source}, {schema}, {_STRICT_JSON_OPTIONS}) AS _json"
    )
    is_valid = f"_json IS NOT NULL AND _json._malformed IS NULL AND {has_no_trailing_content(column)}"
    field_exprs = {
        field: f"IF(is_object, _json.{identifier(field)}, NULL)" for field in fields
    }
    validated = parsed.selectExpr("*", f"{is_valid} AS is_object")
    return compute_once(validated, is_object="is_object", **field_exprs).drop("_json")


def decode_records(
    records: DataFrame, fields: Sequence[str] = TRADE_FIELDS
) -> DataFrame:
    """Add `message` (null unless `payload` is valid UTF-8), `is_object` and the `fields`."""
    messages = records.selectExpr("*", f"{decode_utf8('payload')} AS message")
    return decode_objects(messages, "message", fields)


def decode_lines(lines: DataFrame, id_column: str | None = None) -> DataFrame:
    """Parse each raw `line_text`, adding `is_object` and the five trade fields as strings.

    `id_column` names an optional message ID field to extract as a bigint.
    """
    if id_column is None:
        return decode_objects(lines, "line_text", TRADE_FIELDS)
    decoded = decode_objects(lines, "line_text", (*TRADE_FIELDS, id_column))
    return decoded.withColumn(id_column, decoded[id_column].try_cast("bigint"))


def cast_numeric_fields(trades: DataFrame) -> DataFrame:
    """Cast `price` and `volume` from strings to doubles without validating their values."""
    return compute_once(
        trades, price=parse_number("price"), volume=parse_number("volume")
    )
