"""Exact and approximate quantiles of large datasets, without sorting or collecting the values."""

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from tradewatch.bounded import fetch
from tradewatch.functions.literals import number, text
from tradewatch.operators.columns import aggregate

# The first pass bins by natural logarithm, since the range is unknown; later bins are equal-width.
BINS_PER_MAGNITUDE = 24
BINS = 4096

Group = int | str


def quantile_rank(quantile: float, count: int) -> int:
    """Return the 1-based ascending rank of a quantile: `quantile * count`, rounded up."""
    return max(1, math.ceil(Fraction(str(quantile)) * count))


@dataclass(frozen=True)
class _Bracket:
    """A search interval: the target has `rank` among the `size` values in [`low`, `high`]."""

    low: float
    high: float
    size: int
    rank: int

    def holds(self, value: str) -> str:
        return f"{value} >= {number(self.low)} AND {value} <= {number(self.high)}"

    def finer_bin(self, value: str) -> str:
        """Build the SQL that bins a value within the bracket. The endpoints never share a bin."""
        if self.size <= BINS:
            return value
        return f"floor(({value} - {number(self.low)}) / {number(self.high - self.low)} * {BINS})"


def _initial_bin_expr(near: tuple[float, float] | None) -> str:
    """Build the SQL that bins any double: equal-width within `near`, logarithmic elsewhere."""
    magnitude = (
        f"floor(ln(abs(_value)) * {BINS_PER_MAGNITUDE}) + {1000 * BINS_PER_MAGNITUDE}D"
    )
    coarse = f"IF(_value = 0, 0D, signum(_value) * ({magnitude}))"
    if near is None:
        return coarse
    fine = f"coalesce(width_bucket(_value, {number(near[0])}, {number(near[1])}, {BINS}), 0)"
    return f"{coarse} * {BINS + 2} + {fine}"


def _histograms(values: DataFrame, bin_expr: str) -> dict[Group, list]:
    """Collect each group's bins as (min, max, count) tuples in ascending order."""
    bins = aggregate(
        values,
        ["_group", f"{bin_expr} AS _bin"],
        low="min(_value)",
        high="max(_value)",
        size="count(*)",
    )
    histograms = defaultdict(list)
    for group, _, low, high, size in fetch(bins, "histogram bins"):
        histograms[group].append((low, high, size))
    return {group: sorted(histogram) for group, histogram in histograms.items()}


def _case_by_group(expressions: dict[Group, str]) -> str:
    cases = " ".join(
        f"WHEN {text(group) if isinstance(group, str) else group} THEN {expression}"
        for group, expression in expressions.items()
    )
    return f"CASE _group {cases} END"


def _find_bracket(histogram: list, rank: int) -> _Bracket:
    for low, high, size in histogram:
        if rank <= size:
            return _Bracket(low, high, size, rank)
        rank -= size
    raise RuntimeError("The values changed between two passes over them.")


def exact_quantiles(
    rows: DataFrame,
    value: str,
    quantile: float,
    by: str = "0",
    near: tuple[float, float] | None = None,
) -> dict[Group, float]:
    """Return the observed value at `quantile_rank` for each of a few groups, ignoring null and NaN.

    A histogram locates the bin containing the rank, and that bin is split until it has one distinct
    value. Each pass is a plain aggregation whose size depends on neither the row count nor ties.
    Millions of rows take two passes and a trillion take four, so cache `rows` first.
    `near` is a hint for the range of the result. It saves a pass if correct, and is harmless
    otherwise.
    """
    values = rows.selectExpr(f"{by} AS _group", f"{value} AS _value").filter(
        "_value <= double('inf')"
    )
    brackets = {
        group: _find_bracket(
            histogram, quantile_rank(quantile, sum(size for *_, size in histogram))
        )
        for group, histogram in _histograms(values, _initial_bin_expr(near)).items()
    }
    while unresolved := {group: b for group, b in brackets.items() if b.low < b.high}:
        histograms = _histograms(
            values.filter(
                _case_by_group(
                    {group: b.holds("_value") for group, b in unresolved.items()}
                )
            ),
            _case_by_group(
                {group: b.finer_bin("_value") for group, b in unresolved.items()}
            ),
        )
        for group, bracket in unresolved.items():
            brackets[group] = _find_bracket(histograms.get(group, []), bracket.rank)
    return {group: bracket.low for group, bracket in brackets.items()}


def coalesce_to_parallelism(rows: DataFrame) -> DataFrame:
    """Cap the partition count of `rows` at the cluster's parallelism, without a shuffle.

    Every partition yields a sketch and one task merges them all, so the partition count must scale
    with cluster size rather than data size.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.coalesce(max(shuffle_partitions, spark.sparkContext.defaultParallelism))


def compute_quantiles(
    rows: DataFrame, value: str, quantile: float, relative_error: float, by: str = "0"
) -> dict[Group, float]:
    """Return an observed value within `relative_error` of the quantile's rank for each group.

    Intended for a small number of groups. `relative_error` is a fraction of the group's size, and
    any value above 0 takes a single pass. The sketch is given half of the tolerance, because its
    actual error tends to reach the configured bound.
    """
    if relative_error == 0:
        return exact_quantiles(rows, value, quantile, by)
    estimate = f"percentile_approx({value}, {number(quantile)}, {math.ceil(2 / relative_error)})"
    grouped = coalesce_to_parallelism(rows).selectExpr("*", f"{by} AS _group")
    return dict(fetch(aggregate(grouped, ["_group"], estimate=estimate), "groups"))
