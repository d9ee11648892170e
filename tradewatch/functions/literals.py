"""Convert Python values and names to safely quoted Spark SQL literals and identifiers."""

import json
import math
from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column name, which may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build a string literal, escaping `${` to prevent Spark variable substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def number(value: float) -> str:
    """Build a double literal with full 64-bit precision."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def nested_literal(value: list | tuple | dict, data_type: str) -> str:
    """Build a nested literal that Catalyst constant-folds into one value, regardless of its size."""
    return f"from_json({text(json.dumps(value, separators=(',', ':')))}, {text(data_type)})"


def is_in(value: str, labels: Iterable[str]) -> str:
    """Build a predicate that is true if `value` exactly matches one of `labels`."""
    in_list = ", ".join(map(text, labels))
    return f"{value} IN ({in_list})" if in_list else "false"


def label_index(value: str, labels: Iterable[str]) -> str:
    """Return the zero-based index of `value` in `labels`, or the label count if null or unknown."""
    cases = [f"WHEN {text(label)} THEN {index}" for index, label in enumerate(labels)]
    return f"CASE {value} {' '.join(cases)} ELSE {len(cases)} END" if cases else "0"
