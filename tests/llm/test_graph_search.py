from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpora import make_embeddings_df
from tradewatch.llm import graph_search
from tradewatch.llm.neighbour_graph import build_graph
from tradewatch.llm.vectors import deduplicate_vectors


def test_falls_back_to_exact_search_when_max_beam_misses_recall(
    spark, spread_out, monkeypatch
):
    monkeypatch.setattr(graph_search, "MAX_BEAM", 3)
    monkeypatch.setattr(graph_search, "QUERIES_PER_WAVE", 15)
    rng = np.random.default_rng(5)
    base_vectors = rng.standard_normal((150, 8))
    query_vectors = rng.standard_normal((40, 8))
    vectors = np.vstack([base_vectors, 2 * base_vectors])
    graph = build_graph(
        deduplicate_vectors(make_embeddings_df(spark, vectors, "double")),
        max_iterations=0,
    )
    disconnected_graph = replace(
        graph, nodes=graph.nodes.withColumn("links", F.expr("array(id ^ 1)"))
    )
    queries_df = make_embeddings_df(spark, query_vectors, "double")
    queries_df = queries_df.selectExpr(
        "vec_id AS query_id", "embedding AS vector", "NULL AS entry"
    )
    actual = graph_search.search(
        disconnected_graph, queries_df, k=3, beam=3, audit_size=10
    ).collect()

    nearest_ids = np.argsort(
        -query_vectors @ base_vectors.T / np.linalg.norm(base_vectors, axis=1), axis=1
    )[:, :2]
    expected = [
        (query_id, node_id)
        for query_id, (first, second) in enumerate(nearest_ids.tolist())
        for node_id in (first, first + len(base_vectors), second)
    ]
    assert sorted(row[:2] for row in actual) == sorted(expected)
    assert {row.recall for row in actual} == {1}
