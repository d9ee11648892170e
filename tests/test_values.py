from datetime import UTC, datetime

import pytest

from tests.comparing import collect_rows
from tradewatch.functions import clock, literals
from tradewatch.functions.values import parse_timestamp, parse_number


def evaluate(spark, expression, values, data_type="string"):
    input_df = spark.createDataFrame(
        list(enumerate(values)), f"position int, value {data_type}"
    )
    result_df = input_df.selectExpr("position", f"{expression} AS result").orderBy(
        "position"
    )
    return [row["result"] for row in collect_rows(result_df)]


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "1": 1,
        " 1.5 ": 1.5,
        "+2.": 2,
        "-.5": -0.5,
        "1e3": 1000,
        "2.5E-08": 2.5e-8,
        "0": 0,
    }
    invalid = [
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "1,5",
        "$1",
        "1.5d",
        "0x1p3",
        "1 2",
        "e",
    ]
    invalid += ["", " ", None]
    expected = list(valid.values()) + [None] * len(invalid)
    assert evaluate(spark, parse_number("value"), [*valid, *invalid]) == expected


def test_parse_timestamp_defaults_to_utc(spark):
    valid = {
        "2025-03-09": (2025, 3, 9),
        "2025-03-09 02:30:00": (2025, 3, 9, 2, 30),
        "2025-03-09T23:59:59.123456789Z": (2025, 3, 9, 23, 59, 59, 123456),
        "2025-03-10T01:30:00+02:00": (2025, 3, 9, 23, 30),
        "2024-02-29T20:00:00.5-08:00": (2024, 3, 1, 4, 0, 0, 500000),
    }
    invalid = [
        "2025-02-30",
        "2025-03-09T24:00:00Z",
        "0000-01-01",
        "2025",
        "10:00:00",
        "1741000000",
    ]
    invalid += ["now", "epoch", "2025-03-09\n", "", None]
    expected = [datetime(*parts, tzinfo=UTC) for parts in valid.values()] + [
        None
    ] * len(invalid)
    assert evaluate(spark, parse_timestamp("value"), [*valid, *invalid]) == expected


def test_date_parts_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime.fromtimestamp(s, UTC) for s in (-604801, -0.5, 0, 86399.9, 1741478400)
    ]
    extractors = (clock.utc_date, clock.hour_of_day, clock.day_of_week)
    part_exprs = ", ".join(extract("value") for extract in extractors)
    actual = evaluate(spark, f"struct({part_exprs})", timestamps, "timestamp")
    expected = [(ts.date(), ts.hour, ts.isoweekday() % 7 + 1) for ts in timestamps]
    assert [tuple(row.values()) for row in actual] == expected


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash", "${spark.master}", 'é\n"%_', ""]
)
def test_string_literals_round_trip(spark, value):
    array_literal = literals.nested_literal([value], "array<string>")
    actual = spark.range(1).selectExpr(literals.text(value), array_literal).first()
    assert tuple(actual) == (value, [value])


def test_numeric_literals_round_trip(spark):
    values = [0.1 + 0.2, -1e-300, 1.7976931348623157e308, float("inf")]
    assert (
        list(spark.range(1).selectExpr(*map(literals.number, values)).first()) == values
    )
