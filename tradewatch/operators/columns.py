"""Helpers for building DataFrames from SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.functions.literals import identifier, text


def compute_once(
    rows: DataFrame, keep: Sequence[str] | None = None, /, **columns: str
) -> DataFrame:
    """Add or replace columns whose expressions are too expensive to evaluate twice.

    Catalyst pushes a filter below a plain projection by copying the projected expression into
    every predicate, which would parse a message once per rule. A generator blocks this pushdown,
    so the columns are produced by a single-row `inline`. Filters on other columns are still
    pushed down to the scan. All other columns are retained unless `keep` lists a subset.
    """
    passthrough_columns = [
        identifier(name) for name in keep or rows.columns if name not in columns
    ]
    fields = ", ".join(f"{text(name)}, {expr}" for name, expr in columns.items())
    return rows.selectExpr(
        *passthrough_columns, f"inline(array(named_struct({fields})))"
    )


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by the `keys` expressions and compute `measures`, each aliased to its keyword."""
    return rows.groupBy(*map(F.expr, keys)).agg(*alias_columns(**measures))


def alias_columns(**columns: str) -> list:
    """Convert SQL expressions to columns, each aliased to its keyword."""
    return [F.expr(f"{expr} AS {identifier(name)}") for name, expr in columns.items()]
