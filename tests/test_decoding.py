"""Tests for JSON decoding. All payloads are synthetic, and many are intentionally malformed."""

import json
import random

from tests.builders import ticker
from tests.comparing import assert_same_rows, collect_rows
from tradewatch.operators import frames, raw_files
from tradewatch.operators.decoding import decode_objects


def make_string_df(spark, values, column):
    return spark.createDataFrame([(value,) for value in values], f"{column} string")


def is_single_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_object_detection_matches_strict_json_parser(spark):
    rng = random.Random(3)
    seeds = [
        '{"a":"x\\"y","b":{"q":[1,true,null]},"c":-2.5e3}',
        '{"a":[1,2], "z":"\\u00e9"} ',
    ]
    seeds.append("{}")
    samples = {
        '{"a":NaN}',
        '{"z":Infinity}',
        '{"a":1}]',
        '{"a":1},{"a":2}',
        "{}//",
        "\ufeff{}",
    }
    for _ in range(6000):
        chars = list(rng.choice(seeds))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", *"{}[]\",:\\ 'x0\t"])
        samples.add("".join(chars))
    for fields in ((), ("a", "b")):
        decoded = collect_rows(
            decode_objects(make_string_df(spark, samples, "text"), "text", fields)
        )
        assert [
            row
            for row in decoded
            if row["is_object"] != is_single_json_object(row["text"])
        ] == []


def test_extracts_last_value_of_case_sensitive_top_level_key(spark):
    expected = {
        '{"a": "first", "a": "last"}': "last",
        '{"a": 1, "a": null}': None,
        '{"A": 1, "b": {"a": 2}}': None,
        '{"a": true}': "true",
        '{"a": [1, "x"]}': '[1,"x"]',
        '{"\\u0061": "escaped"}': "escaped",
        '{"a": "kept"} trailing': None,
    }
    decoded = decode_objects(make_string_df(spark, expected, "text"), "text", ["a"])
    assert_same_rows(decoded.select("text", "a"), list(expected.items()))


def test_numeric_literals_in_string_fields_are_preserved_verbatim(spark):
    literals = [
        "1741000000.123",
        "1e400",
        "-1.50",
        "12E-1",
        "123456789012345678901234567890",
    ]
    payloads = [
        ticker(time="X", price=2.50, note='"time": 1').replace('"X"', n)
        for n in literals
    ]
    payloads.append(ticker(side="X").replace('"side": "X"', '"\\u0073ide"\t:\n1.0e1 '))
    actual = frames.classify_frames(make_string_df(spark, payloads, "payload")).select(
        "price", "side", "timestamp"
    )
    expected = [(2.5, "buy", literal) for literal in literals]
    assert_same_rows(actual, [*expected, (100.5, "1.0e1", "2025-03-03T00:00:00Z")])


def test_classifies_frames_by_first_matching_outcome(spark):
    expected = {
        ticker(): ("trade", None),
        ticker(price="0", last_size=-3, side=" ", time="soon"): ("trade", None),
        ticker(price="0.0", note='"price":0'): ("trade", None),
        ticker(price=0): ("missing_field", "price"),
        ticker(last_size="X").replace('"X"', "-0.000e5"): (
            "missing_field",
            "last_size",
        ),
        ticker(price="n/a", time=0): ("missing_field", "time"),
        ticker(time="X").replace('"X"', "0.00"): ("missing_field", "time"),
        ticker(price="X", time=5).replace('"X"', "0e3"): ("missing_field", "price"),
        ticker(product_id=..., side=""): ("missing_field", "product_id"),
        ticker(price=True, last_size="x"): ("bad_number", "price"),
        ticker(last_size="NaN"): ("bad_number", "last_size"),
        ticker(type="Ticker", price=None): ("not_ticker", None),
        ticker(type=...): ("not_ticker", None),
        ticker()[:-1]: ("malformed", None),
        f"[{ticker()}]": ("malformed", None),
        None: ("malformed", None),
    }
    actual = frames.classify_frames(make_string_df(spark, expected, "payload"))
    expected_rows = [(payload, *outcome) for payload, outcome in expected.items()]
    assert_same_rows(actual.select("payload", "outcome", "field_name"), expected_rows)


def test_infers_field_types_from_non_null_values(spark):
    lines = [
        '{"whole": 1, "mixed": 2, "huge": 9223372036854775808, "flag": true, "none": null}',
        '{"whole": -9223372036854775808, "mixed": 1e3, "list": [], "object": {"x": 1, "x": 2}}',
        '{"quoted": "5", "odd": 1, "twice": "text", "twice": 1.0, "": "{", "say \\"hi\\"": 1}',
        '{"odd": false, "flag": null}',
        '{"broken": 1',
    ]
    assert_same_rows(
        raw_files.infer_fields(make_string_df(spark, lines, "line_text")),
        [
            ("whole", "bigint", 2, 0, 0),
            ("mixed", "double", 2, 0, 0),
            ("huge", "double", 1, 0, 0),
            ("flag", "boolean", 2, 1, 0),
            ("none", "string", 1, 1, 0),
            ("list", "array", 1, 0, 0),
            ("object", "struct", 1, 0, 0),
            ("quoted", "string", 1, 0, 1),
            ("odd", "string", 2, 0, 0),
            ("twice", "double", 1, 0, 0),
            ("", "string", 1, 0, 1),
            ('say "hi"', "bigint", 1, 0, 0),
        ],
    )
