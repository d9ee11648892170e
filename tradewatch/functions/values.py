"""Parse numbers and timestamps from untrusted strings. Invalid values become null."""

from tradewatch.functions.literals import text

# Spark's casts also accept NaN, hexadecimal floats, year-only strings and time-only strings
# (which default to today's date). These patterns exclude those formats.
_NON_NUMERIC_PATTERN = r"[^0-9.eE +-]"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_END_ANCHOR = r"\z"


def parse_number(value: str) -> str:
    """Parse a decimal string as a finite double, allowing a sign, exponent and surrounding spaces."""
    parsed = f"IF({value} RLIKE {text(_NON_NUMERIC_PATTERN)}, NULL, try_cast({value} AS DOUBLE))"
    return f"nullif(nullif({parsed}, double('inf')), double('-inf'))"


def parse_timestamp(value: str) -> str:
    """Parse an ISO 8601 string, truncated to microseconds. Time and zone default to midnight and UTC."""
    with_timezone = f"""CASE
        WHEN {value} RLIKE {text(_DATE_PATTERN + _TIME_PATTERN + _TIMEZONE_PATTERN + _END_ANCHOR)} THEN {value}
        WHEN {value} RLIKE {text(_DATE_PATTERN + _TIME_PATTERN + _END_ANCHOR)} THEN concat({value}, 'Z')
        WHEN {value} RLIKE {text(_DATE_PATTERN + _END_ANCHOR)} THEN concat({value}, 'T00:00:00Z')
    END"""
    return f"try_cast({with_timezone} AS TIMESTAMP)"


def decode_utf8(payload: str) -> str:
    """Decode a binary payload, returning null if it is not valid UTF-8."""
    return f"try_validate_utf8(CAST({payload} AS STRING))"


def is_non_blank(line: str) -> str:
    """Build a predicate that is true if `line` contains a non-whitespace character."""
    return f"{line} RLIKE " + text(r"\S")
