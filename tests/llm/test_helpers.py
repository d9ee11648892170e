import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import brute_force_components
from tradewatch.llm import components, joins
from tradewatch.llm.arrays import balanced_slices
from tradewatch.llm.neighbour_graph import shard_of
from tradewatch.llm.word_cache import WordCache


def test_slices_are_balanced_and_cover_all_items():
    sizes = [10] * 95 + [0, 0, 500] + [10] * 5
    batches = list(balanced_slices(sizes, 400))
    assert [size for batch in batches for size in sizes[batch]] == sizes
    assert all(sum(sizes[batch][:-1]) <= 400 for batch in batches)
    assert list(balanced_slices([], 5)) == [] and list(balanced_slices([0, 0], 5)) == [
        slice(0, 2)
    ]


@pytest.mark.parametrize("capacity", [1, 10_000])
def test_word_cache_results_are_independent_of_capacity(capacity):
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return {"length": pc.utf8_length(words)}

    cache = WordCache(compute_lengths, capacity)
    for words in (["a", "bb", "a"], [], ["ccc", "bb"], ["a", "ccc", ""]):
        actual = cache.results(pa.array(words, pa.string()))
        assert actual["length"].to_pylist() == list(map(len, words))
    assert capacity == 1 or cache_misses == ["a", "bb", "ccc", ""]


def test_shard_assignment_matches_between_spark_and_numpy(spark):
    ids = [0, 1, -1, 12_345, 2**63 - 1, -(2**63)]
    shards_df = spark.createDataFrame([(n,) for n in ids], "id long").select(
        shard_of(F.col("id"), 16)
    )
    assert [row[0] for row in shards_df.collect()] == shard_of(
        np.array(ids), 16
    ).tolist()


def test_only_hot_keys_are_broadcast_above_row_limit(spark, spread_out, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    df = spark.range(300).selectExpr("id", "if(id % 3 = 0, -1, id % 50) AS key")
    joined_df = joins.lookup_join(
        df, df.groupBy("key").agg(F.count("*").alias("size")), "key"
    )
    key_counts = Counter(row.key for row in df.collect())
    assert sorted(joined_df.collect()) == sorted(
        (r.key, r.id, key_counts[r.key]) for r in df.collect()
    )
    unmatched_df = joins.anti_join(df, spark.range(10, 300), df["id"])
    assert sorted(row.id for row in unmatched_df.collect()) == list(range(10))
    assert (
        "Broadcast" not in unmatched_df._jdf.queryExecution().executedPlan().toString()
    )


def test_tiles_are_bounded_and_cover_each_unsettled_pair_once(spark):
    members_df = spark.range(130).selectExpr(
        "id DIV 125 AS `group`", "id", "id % 5 > 0 AS settled"
    )
    rows_by_tile = defaultdict(list)
    for row in joins.assign_tiles(members_df, "1", 10).collect():
        rows_by_tile[row.group, row.low, row.high].append(row)
    pair_counts = Counter(
        (min(a.id, b.id), max(a.id, b.id))
        for (_, low, high), rows in rows_by_tile.items()
        for a, b in combinations(rows, 2)
        if (low == high or a.block != b.block) and not (a.settled and b.settled)
    )
    same_group_pairs = [
        p for p in combinations(range(130), 2) if p[0] // 125 == p[1] // 125
    ]
    assert pair_counts == Counter(
        (a, b) for a, b in same_group_pairs if a % 5 == 0 or b % 5 == 0
    )
    assert max(map(len, rows_by_tile.values())) < 40


def test_connected_components_handles_long_chains_and_star_graphs(
    spark, spread_out, setting, monkeypatch
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 50)
    chain = random.Random(1).sample(range(-100, 200), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((9999, n) for n in range(1000, 1300)),
        (5000, 5000),
    ]
    actual = components.connected_components(
        spark.createDataFrame(edges * 2, components.EDGE_SCHEMA)
    ).collect()
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        (n, root) for n, root in expected.items() if n != root
    )
