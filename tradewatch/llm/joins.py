"""Skew-resistant joins and grouping operations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tradewatch.bounded import MAX_BROADCAST_ROWS
from tradewatch.operators.columns import alias_columns
from tradewatch.workspace import materialize

TILE_KEYS = ("group", "low", "high")


def store(rows: DataFrame, **metrics: str) -> tuple[DataFrame, dict]:
    """Materialize `rows` to shared storage, observing the count (as `rows`) and any `metrics`."""
    observation = Observation()
    return (
        materialize(
            rows.observe(observation, *alias_columns(rows="count(1)", **metrics))
        ),
        observation.get,
    )


def prepare_join_side(rows: DataFrame) -> DataFrame:
    """Materialize narrow, fixed-width rows and add a broadcast hint if the row count allows."""
    materialized, metrics = store(rows)
    return (
        F.broadcast(materialized)
        if metrics["rows"] <= MAX_BROADCAST_ROWS
        else materialized
    )


def _null_safe_join(
    rows: DataFrame, others: DataFrame, keys: tuple[Column, ...], how: str
) -> DataFrame:
    others = prepare_join_side(others)
    conditions = [
        key.eqNullSafe(others[name])
        for key, name in zip(keys, others.columns, strict=True)
    ]
    return rows.join(others, conditions, how)


def only(rows: DataFrame, included_keys: DataFrame, *keys: Column) -> DataFrame:
    """Keep rows whose `keys` match a row of `included_keys`, using a null-safe semi join."""
    return _null_safe_join(rows, included_keys, keys, "left_semi")


def anti_join(rows: DataFrame, excluded_keys: DataFrame, *keys: Column) -> DataFrame:
    """Drop rows whose `keys` match a row of `excluded_keys`, using a null-safe anti join."""
    return _null_safe_join(rows, excluded_keys, keys, "left_anti")


def lookup_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join `rows` with `lookup`, which has one narrow row per `key`, avoiding skew.

    The `size` column of `lookup` holds the row count per key. A small lookup is broadcast whole.
    Otherwise, hot keys are broadcast and the rest use a shuffle join. A key is hot if it has more
    than 1 / `MAX_BROADCAST_ROWS` of all rows, so the hot keys always fit the broadcast limit.
    """
    lookup, metrics = store(lookup, size="sum(size)")
    if metrics["rows"] <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), key)
    is_hot = F.col("size") > metrics["size"] / MAX_BROADCAST_ROWS
    hot_keys = F.broadcast(lookup.filter(is_hot))
    cold_joined = rows.join(hot_keys, key, "left_anti").join(
        lookup.filter(~is_hot), key
    )
    return rows.join(hot_keys, key).unionByName(cold_joined)


def top_n_per_key(
    rows: DataFrame, key: str, count: int, *order: Column | str
) -> DataFrame:
    """Return the top `count` rows per key. Limits up to 1,000 also apply before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    ranked = rows.select(F.struct("*").alias("row"), row_number.alias("place"))
    return ranked.filter(F.col("place") <= count).select("row.*")


def copies(
    rows: DataFrame, select_original: Callable[[str], Column] = F.min
) -> DataFrame:
    """Return rows (`id`, `digest`) with a duplicate digest, plus its `original` id and `size`."""
    rows = rows.select("id", "digest")
    groups = rows.groupBy("digest").agg(
        select_original("id").alias("original"), F.count("*").alias("size")
    )
    return lookup_join(rows, groups.filter("size > 1"), "digest")


def draw(*keys: Column | str) -> Column:
    """Hash `keys` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def assign_tiles(members: DataFrame, weight: str, capacity: int) -> DataFrame:
    """Assign each group's members (`group`, `id`, `settled`) to tiles of bounded weight.

    Members are hashed into blocks with a total weight of about `capacity`. A tile (`TILE_KEYS`)
    holds blocks `low` and `high` and covers the pairs with one member in each. Every pair belongs
    to exactly one tile, except that `settled` blocks are never paired with each other. Even in a
    very large group, settled members are therefore replicated only once per unsettled block.
    """
    sizes = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.expr(f"sum({weight}) <= {capacity} AS whole"),
        F.expr(f"ceil(sum(if(settled, 0, {weight})) / {capacity}) AS open_blocks"),
        F.expr(f"ceil(sum(if(settled, {weight}, 0)) / {capacity}) AS settled_blocks"),
    )
    block = """CASE WHEN whole THEN 0
                    WHEN settled THEN open_blocks + pmod(xxhash64(id), settled_blocks)
                    ELSE pmod(xxhash64(id), open_blocks) END"""
    paired_blocks = (
        "sequence(0, if(whole, 0, open_blocks + if(settled, 0, settled_blocks) - 1))"
    )
    return (
        lookup_join(members, sizes.filter("open_blocks > 0 AND size > 1"), "group")
        .selectExpr("*", f"{block} AS block", f"explode({paired_blocks}) AS partner")
        .select(
            *members.columns,
            "block",
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
        )
    )
