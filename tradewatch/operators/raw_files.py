"""Parse and profile raw zone files, given as rows of `object_key`, `modified_at` and `body`."""

from pyspark.sql import DataFrame

from tradewatch.functions.literals import text
from tradewatch.functions.messages import STRING_MARKER, mark_strings
from tradewatch.functions.values import is_non_blank
from tradewatch.operators.columns import aggregate
from tradewatch.operators.decoding import decode_lines, decode_objects
from tradewatch.operators.validation import (
    DEFAULT_RULES,
    ValidationRules,
    enforce_types,
)

_LINES = "split(body, " + text(r"\r?\n") + ")"


def split_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its 1-based `line_number` and its `line_text`."""
    lines = files.selectExpr(
        "* EXCEPT (body)", f"posexplode({_LINES}) AS (_index, line_text)"
    )
    return lines.filter(is_non_blank("line_text")).selectExpr(
        "* EXCEPT (_index)", "_index + 1L AS line_number"
    )


def audit_files(files: DataFrame, rules: ValidationRules = DEFAULT_RULES) -> DataFrame:
    """Report each file's corrupt, rejected and clean line counts and its clean lines' time range."""
    sized_files = files.selectExpr(
        "object_key", "bigint(octet_length(body)) AS size_bytes", "body"
    )
    lines = sized_files.selectExpr(
        "object_key", "size_bytes", f"explode({_LINES}) AS line_text"
    )
    validated = enforce_types(decode_lines(lines)).selectExpr(
        "*",
        f"{is_non_blank('line_text')} AS is_filled",
        f"({rules.all_hold()}) IS TRUE AS is_clean",
    )
    return aggregate(
        validated,
        ["object_key", "size_bytes"],
        line_count="count_if(is_filled)",
        corrupt_lines="count_if(is_filled AND NOT is_object)",
        rejected_lines="count_if(is_object AND NOT is_clean)",
        clean_lines="count_if(is_clean)",
        first_ts="min(ts) FILTER (WHERE is_clean)",
        last_ts="max(ts) FILTER (WHERE is_clean)",
    )


def infer_fields(lines: DataFrame) -> DataFrame:
    """Infer the name and type of every top-level field of the JSON objects in `line_text`."""
    objects = decode_objects(lines, "line_text").filter("is_object")
    fields_expr = f"from_json({mark_strings('line_text')}, 'map<string,string>')"
    # The parsed map retains duplicate keys, so keep only the last occurrence of each.
    entries = (
        objects.selectExpr(f"{fields_expr} AS fields")
        .selectExpr("fields", "reverse(map_keys(fields)) AS backwards")
        .selectExpr("backwards", "posexplode(fields) AS (position, key, value)")
        .filter("position = size(backwards) - array_position(backwards, key)")
    )
    field_types = entries.selectExpr(
        f"substring(key, {len(STRING_MARKER) + 1}) AS field_name",
        f"""CASE
            WHEN value IS NULL THEN NULL
            WHEN startswith(value, {text(STRING_MARKER)}) THEN 'string'
            WHEN startswith(value, '{{') THEN 'struct'
            WHEN startswith(value, '[') THEN 'array'
            WHEN value IN ('true', 'false') THEN 'boolean'
            WHEN contains(value, '.') OR try_cast(value AS BIGINT) IS NULL THEN 'double'
            ELSE 'bigint'
        END AS kind""",
    )
    return aggregate(
        aggregate(field_types, ["field_name", "kind"], size="count(*)"),
        ["field_name"],
        inferred_type="""CASE
            WHEN count(kind) = 1 THEN max(kind)
            WHEN every(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string'
        END""",
        line_count="sum(size)",
        null_count="sum(IF(kind IS NULL, size, 0))",
        string_count="sum(IF(kind = 'string', size, 0))",
    )
