"""SQL expressions for trade messages, which are UTF-8 JSON objects with five fields."""

import re
from collections.abc import Iterable, Sequence

from tradewatch.functions.clock import period_index
from tradewatch.functions.literals import identifier, text

TRADE_FIELDS = ("symbol", "price", "volume", "side", "timestamp")

STRING_MARKER = "~"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_JSON_NUMBER = r"(?<=[:\s])(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}])"


def encode_message(fields: Iterable[str] = TRADE_FIELDS) -> str:
    """Serialize the given columns as a UTF-8 JSON object, with keys in the given order."""
    return f"CAST(to_json(struct({', '.join(map(identifier, fields))})) AS BINARY)"


def has_no_trailing_content(message: str) -> str:
    """Given text that starts with a valid JSON object, check that only whitespace follows it.

    `from_json` stops after the first value and ignores trailing content. The fast path checks that
    the only closing brace is the last character. Otherwise, the text is wrapped in an array with
    its own hash as a sentinel. Trailing content either invalidates the array or displaces the
    sentinel from the second position.
    """
    is_flat = f"octet_length(substring_index({message}, '}}', 1)) + 1 = octet_length({message})"
    sentinel = f"string(hash({message}))"
    second_element = (
        f"get_json_object(concat('[', {message}, ',', {sentinel}, ']'), '$[1]')"
    )
    return f"({is_flat} OR {second_element} <=> {sentinel})"


def mark_strings(message: str) -> str:
    """Prefix every key and string value in valid JSON with `STRING_MARKER`.

    Spark parses `0` and `"0"` to the same string. The marker distinguishes them.
    """
    replacement = f'"{STRING_MARKER}$1"'
    return f"regexp_replace({message}, {text(_JSON_STRING)}, {text(replacement)})"


def preserve_number_text(message: str, string_fields: Sequence[str]) -> str:
    """Quote the numbers in `message` if any of `string_fields` may contain an unquoted number.

    Spark would otherwise reformat the number. Quoting does not affect whether the JSON is valid.
    Keys can contain Unicode escapes, so an escape is treated as a possible field match.
    """
    if not string_fields:
        return message
    names_pattern = "|".join(map(re.escape, string_fields))
    unquoted_pattern = text(rf'"(?:{names_pattern})"\s*+:\s*+[-\d]')
    escape_prefix = text("\\u00")
    token_pattern = text(f"{_JSON_STRING}|{_JSON_NUMBER}")
    replacement = text('"$1$2"')
    needs_quoting = (
        f"{message} RLIKE {unquoted_pattern} OR contains({message}, {escape_prefix})"
    )
    return f"IF({needs_quoting}, regexp_replace({message}, {token_pattern}, {replacement}), {message})"


def batch_label(prefix: str, flushed_at: str) -> str:
    """Build the file name of a raw batch: `<prefix>/batch_<epoch seconds>.json`."""
    return f"concat({text(prefix + '/batch_')}, string({period_index(flushed_at, 1)}), '.json')"
