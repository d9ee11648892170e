import numpy as np
import pytest

from tests.llm.corpora import (
    collect_by_key,
    make_embeddings_df,
    brute_force_components,
    with_conflicting_columns,
)
from tradewatch.llm import embedding_duplicates, graph_search, queries
from tradewatch.llm.embedding_duplicates import group_near_vectors
from tradewatch.llm.graph_search import nearest_neighbours, search
from tradewatch.llm.neighbour_graph import build_graph
from tradewatch.llm.vectors import deduplicate_vectors

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [float("nan"), 1.0],
    [float("inf"), 1.0],
]


def cosine_similarities(left, right):
    left, right = (np.array(side, np.float64) for side in (left, right))
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def brute_force_groups(vectors):
    adjacency = (cosine_similarities(vectors, vectors) >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = brute_force_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    return {n: (n, adjacency[n].sum(), root, root == n) for n, root in roots.items()}


def test_groups_larger_than_window_keep_all_edges(
    spark, spread_out, setting, monkeypatch
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", 32)
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((500, 24))
    near_duplicates = base_vectors[:100] + 0.3 * rng.standard_normal((100, 24))
    dense_cluster = base_vectors[100] + rng.uniform(
        0.02, 0.35, (200, 1)
    ) * rng.standard_normal((200, 24))
    duplicates = [
        *[dense_cluster[0]] * 300,
        *[base_vectors[200]] * 3,
        *(4 * base_vectors[-2:]),
    ]
    vectors = rng.permutation(
        np.vstack([base_vectors, near_duplicates, dense_cluster, duplicates])
    ).astype(np.float32)
    actual = collect_by_key(
        group_near_vectors(make_embeddings_df(spark, vectors), window=16), "vec_id"
    )
    assert actual == brute_force_groups(vectors)


def test_window_spans_partition_boundaries(spark, spread_out):
    angles = np.radians(np.arange(0, 340, 17))
    vectors = np.column_stack((np.cos(angles), np.sin(angles)))
    actual = collect_by_key(
        group_near_vectors(make_embeddings_df(spark, vectors, "double")), "vec_id"
    )
    assert actual == brute_force_groups(vectors)


def test_finds_pairs_in_dense_cluster_below_similarity_threshold(
    spark, spread_out, monkeypatch
):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", 256)
    rng = np.random.default_rng(3)

    def rotate_randomly(unit_vectors, cosine):
        orthogonal = rng.standard_normal(unit_vectors.shape)
        orthogonal -= unit_vectors * np.sum(
            orthogonal * unit_vectors, axis=1, keepdims=True
        )
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal

    dense_cluster = rotate_randomly(np.full((2500, 64), 1 / 8), np.sqrt(0.88))
    near_duplicates = rotate_randomly(np.tile(dense_cluster[-1], (400, 1)), 0.9999)
    vectors = rng.permutation(
        np.vstack(
            [
                dense_cluster,
                rotate_randomly(dense_cluster[-300:], 0.955),
                near_duplicates,
            ]
        )
    )
    actual = collect_by_key(
        group_near_vectors(make_embeddings_df(spark, vectors, "double"), window=16),
        "vec_id",
    )
    assert actual == brute_force_groups(vectors)


def test_window_spans_partitions_smaller_than_window(spark, spread_out, setting):
    setting("spark.sql.shuffle.partitions", "12")
    rng = np.random.default_rng(4)
    base_vectors = rng.standard_normal((60, 24))
    vectors = np.vstack(
        [base_vectors, base_vectors + 0.25 * rng.standard_normal(base_vectors.shape)]
    )
    actual = collect_by_key(
        group_near_vectors(make_embeddings_df(spark, vectors, "double")), "vec_id"
    )
    assert actual == brute_force_groups(vectors)


def test_grouping_handles_invalid_and_extreme_vectors(spark):
    df = make_embeddings_df(
        spark,
        [*INVALID_VECTORS, *INVALID_VECTORS, [1e200, 0.0], [1e-200], [0.0, 1.0]],
        "double",
    )
    df = df.union(df.filter("vec_id > 12")).union(df.selectExpr("NULL", "embedding"))
    actual = collect_by_key(
        group_near_vectors(with_conflicting_columns(df, "id", "vector", "kept")),
        "vec_id",
    )
    assert actual == {n: (n, 0, n, True) for n in range(15)} | {
        12: (12, 1, 12, True),
        13: (13, 1, 12, False),
    }


def test_ranks_all_neighbours_in_small_input_with_invalid_and_duplicate_vectors(spark):
    vectors = [
        *INVALID_VECTORS,
        [1.0, 0.0],
        [0.0, 2.0],
        [1.0, 0.0],
        [0.0, -1.0],
        [-3.0, 0.0],
    ]
    df = with_conflicting_columns(
        make_embeddings_df(spark, vectors), "id", "score", "rank"
    )
    actual = nearest_neighbours(
        df.union(df), df.filter("vec_id IN (0, 2, 4, 8)")
    ).collect()
    expected = [(8, 1, 6, 1), (8, 2, 7, 0), (8, 3, 9, 0), (8, 4, 10, -1)]
    assert sorted(row[:4] for row in actual) == expected


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]]])
def test_handles_empty_and_single_vector_input(spark, vectors):
    df = make_embeddings_df(spark, vectors)
    assert group_near_vectors(df).collect() == [(0, 0, 0, True)] * len(vectors)
    assert nearest_neighbours(df, df).collect() == []


def test_recall_with_large_duplicate_groups(spark, spread_out, monkeypatch):
    monkeypatch.setattr(graph_search, "QUERIES_PER_WAVE", 100)
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((3000, 48))
    dense_cluster = base_vectors[0] + 0.1 * rng.standard_normal((800, 48))
    vectors = rng.permutation(
        np.vstack([base_vectors, dense_cluster, [base_vectors[1]] * 1900])
    ).astype(np.float32)
    df = make_embeddings_df(spark, vectors)
    actual = sorted(nearest_neighbours(df, df.filter("vec_id % 20 = 0")).collect())
    exact_scores = cosine_similarities(vectors[::20], vectors)
    exact_scores[np.arange(len(exact_scores)), np.arange(0, len(vectors), 20)] = -2
    expected = np.argsort(-exact_scores.round(12), axis=1, kind="stable")[:, :5]
    assert [row.rank for row in actual] == [1, 2, 3, 4, 5] * len(exact_scores)
    assert all(
        abs(row.score - exact_scores[row.query_id // 20, row.vec_id]) < 1e-14
        for row in actual
    )
    assert (
        np.mean([row.vec_id in expected[row.query_id // 20] for row in actual]) >= 0.97
    )


def test_beam_widens_until_external_queries_reach_min_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((600, 8))
    query_vectors = rng.standard_normal((40, 8))
    graph = build_graph(
        deduplicate_vectors(make_embeddings_df(spark, vectors, "double")), degree=8
    )
    queries_df = make_embeddings_df(spark, [*query_vectors, None, [1.0] * 9], "double")
    queries_df = queries_df.selectExpr(
        "vec_id AS query_id", "embedding AS vector", "NULL AS entry"
    )
    actual = search(graph, queries_df, k=3, beam=3, min_recall=0.99).collect()
    expected = np.argsort(-cosine_similarities(query_vectors, vectors), axis=1)[:, :3]
    recall = np.mean([row.id in expected[row.query_id] for row in actual])
    assert (
        len(actual) == 120
        and recall >= 0.99
        and actual[0].recall == pytest.approx(recall)
    )


def test_queries_match_brute_force_on_sample_data(spark, sample_dir):
    rows = queries.read(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    vectors = [row.embedding for row in rows]
    groups = collect_by_key(
        queries.near_duplicate_embeddings(spark, sample_dir), "vec_id"
    )
    assert groups == brute_force_groups(vectors)
    expected = np.argsort(-cosine_similarities(vectors, vectors), axis=1)[:, 1:6]
    actual = queries.embedding_neighbours(spark, sample_dir).collect()
    assert (
        sum(row.vec_id in expected[row.query_id] for row in actual)
        >= 0.95 * expected[::50].size
    )
