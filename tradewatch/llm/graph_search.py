"""Approximate nearest neighbours by cosine similarity, using greedy beam search over a k-NN graph.

All queries advance together. Each hop expands the nodes newly added to a query's beam, scores the
candidates on the shards that hold their vectors, and keeps the highest scoring. The graph is
partitioned once and cached, so a hop shuffles only scoring requests and their results. Neither the
graph nor the queries are broadcast, and scores are exact cosine similarities of the original
vectors. If recall is still too low at the maximum beam width, the search falls back to brute force.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewatch.bounded import fetch
from tradewatch.llm.arrays import (
    balanced_slices,
    group_by_shard,
    nest,
    numbers,
    lengths_to_offsets,
    run_indices,
    positions_in_run,
    run_offsets,
    unnest,
)
from tradewatch.llm.iteration import AdvanceFn, generations, pinned
from tradewatch.llm.joins import top_n_per_key, store
from tradewatch.llm.neighbour_graph import (
    MIN_SHARDS,
    Graph,
    top_k_per_group,
    build_graph,
    shard_of,
)
from tradewatch.llm.tasks import Batches, Columns, map_batches, map_cogroups
from tradewatch.llm.vectors import (
    IS_VALID_VECTOR,
    deduplicate_vectors,
    normalize_vectors,
)
from tradewatch.workspace import materialize

# A query stops after this many consecutive hops with no change to its top k.
EARLY_STOPPING_PATIENCE = 2
ENTRY_POINTS = 8
MAX_BEAM = 4096

# Target queries per task: a block for merging beams, a wave for scoring against one graph shard.
QUERIES_PER_BLOCK = 256
QUERIES_PER_WAVE = 100_000

_MAX_IDS_PER_BATCH = 500_000
_ROUNDING_TOLERANCE = 1e-12
_CANDIDATES_SCHEMA = (
    "shard long, query array<long>, id array<long>, score array<double>"
)


@dataclass(frozen=True)
class _BeamSearchHop:
    """Executor-side steps of one beam search hop."""

    k: int
    beam: int
    width: int
    shards: int
    blocks: int
    waves: int

    def route(self, batches: Batches) -> Iterator[Columns]:
        """Split each query's `reached` nodes into one scoring request per shard."""
        for batch in batches:
            for chunk in balanced_slices(
                numbers(batch["reached"].value_lengths()), _MAX_IDS_PER_BATCH
            ):
                ids, offsets = unnest(batch[chunk]["reached"])
                keys = run_indices(offsets) * self.shards + shard_of(ids, self.shards)
                order = np.argsort(keys)
                offsets = run_offsets(keys[order])
                query_indices, shards = np.divmod(
                    keys[order][offsets[:-1]], self.shards
                )
                requests = (
                    batch[chunk]
                    .select(["query_id", "vector", "floor"])
                    .take(query_indices)
                )
                yield {name: requests[name] for name in requests.column_names} | {
                    "shard": shards,
                    "wave": shard_of(numbers(requests["query_id"]), self.waves),
                    "reached": nest(ids[order], offsets),
                }

    def score(self, nodes: pa.Table, requests: pa.Table) -> Iterator[Columns]:
        """Score one shard's requested nodes and yield those that meet the beam's score threshold."""
        if not len(requests):
            return
        nodes = nodes.sort_by("id")
        node_vectors, query_vectors = (
            normalize_vectors(table["vector"], self.width)
            for table in (nodes, requests)
        )
        ids, offsets = unnest(requests["reached"])
        node_indices = np.searchsorted(numbers(nodes["id"]), ids)
        scores = np.empty(len(ids))
        for query_vector, (start, stop) in zip(query_vectors, pairwise(offsets)):
            scores[start:stop] = np.einsum(
                "ij,j->i", node_vectors[node_indices[start:stop]], query_vector
            )
        is_candidate = scores >= numbers(requests["floor"])[run_indices(offsets)]
        query_ids = numbers(requests["query_id"])[run_indices(offsets)[is_candidate]]
        blocks = shard_of(query_ids, self.blocks)
        yield group_by_shard(
            blocks, query=query_ids, id=ids[is_candidate], score=scores[is_candidate]
        )

    def merge(self, beams: pa.Table, candidates: pa.Table) -> Iterator[Columns]:
        """Merge the top candidates into each query's beam. New nodes form its next `frontier`."""
        beams = beams.sort_by("query_id")
        beam_query_ids, (existing_ids, offsets) = numbers(beams["query_id"]), unnest(
            beams["ids"]
        )
        query_ids = np.concatenate(
            (beam_query_ids[run_indices(offsets)], unnest(candidates["query"])[0])
        )
        ids = np.concatenate((existing_ids, unnest(candidates["id"])[0]))
        scores = np.concatenate(
            (unnest(beams["scores"])[0], unnest(candidates["score"])[0])
        )
        top_indices = top_k_per_group(query_ids, ids, scores, self.beam)
        offsets = np.append(
            np.searchsorted(query_ids[top_indices], beam_query_ids), len(top_indices)
        )
        is_new = top_indices >= len(existing_ids)
        query_indices = run_indices(offsets)
        idle_hops = numbers(beams["idle"]) + 1
        idle_hops[query_indices[is_new & (positions_in_run(offsets) < self.k)]] = 0
        in_frontier = is_new & (idle_hops[query_indices] < EARLY_STOPPING_PATIENCE)
        yield {name: beams[name] for name in ("shard", "query_id", "vector")} | {
            "ids": nest(ids[top_indices], offsets),
            "scores": nest(scores[top_indices], offsets),
            "frontier": nest(
                ids[top_indices[in_frontier]], lengths_to_offsets(in_frontier)[offsets]
            ),
            "idle": idle_hops,
        }


@contextmanager
def _prepare_search_tables(
    graph: Graph, waves: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Cache the links partitioned by node, and a copy of the vectors per wave partitioned by shard."""
    links = graph.nodes.selectExpr("id", "array_append(links, id) AS links")
    wave_expr = f"explode(sequence(0L, {waves - 1})) AS wave"
    vectors = graph.nodes.selectExpr("shard", wave_expr, "id", "vector")
    with (
        pinned(links, graph.shards, "id") as links,
        pinned(vectors, graph.shards * waves, "shard", "wave") as vectors,
    ):
        yield links, vectors


def _run_beam_search(
    links: DataFrame,
    vectors: DataFrame,
    beams: DataFrame,
    hop: _BeamSearchHop,
    advance: AdvanceFn,
) -> DataFrame:
    """Run hops until every frontier is empty, checkpointing each hop to shared storage."""
    vector_field = f"vector {dict(beams.dtypes)['vector']}"
    requests_schema = f"""shard long, wave long, query_id long, {vector_field}, floor double,
        reached array<long>"""
    beams_schema = f"""shard long, query_id long, {vector_field}, ids array<long>, scores array<double>,
        frontier array<long>, idle long"""
    while True:
        reached = (
            beams.select("query_id", F.explode("frontier").alias("id"))
            .join(links, "id")
            .groupBy("query_id")
            .agg(F.flatten(F.collect_list("links")).alias("reached"))
            .join(beams, "query_id")
            .selectExpr(
                "query_id",
                "vector",
                f"coalesce(get(scores, {hop.beam - 1}), -2) AS floor",
                "array_except(reached, ids) AS reached",
            )
        )
        requests = map_batches(reached, hop.route, requests_schema)
        candidates = map_cogroups(
            vectors, requests, ["shard", "wave"], hop.score, _CANDIDATES_SCHEMA
        )
        merged = map_cogroups(beams, candidates, ["shard"], hop.merge, beams_schema)
        beams, metrics = advance(merged, frontier="sum(size(frontier))")
        if not metrics["frontier"]:
            return beams


def _brute_force_search(
    vectors: DataFrame, beams: DataFrame, hop: _BeamSearchHop
) -> DataFrame:
    """Scan every shard and return the `ids` and `scores` of each query's exact nearest neighbours.

    Each shard returns only nodes that score at least as high as the query's current k-th result.
    """

    def scan_shard(nodes: pa.Table, requests: pa.Table) -> Iterator[Columns]:
        if not (len(nodes) and len(requests)):
            return
        ids = numbers(nodes["id"])
        node_vectors = normalize_vectors(nodes["vector"], hop.width)
        shard_k = min(hop.k, len(ids))
        for chunk in balanced_slices(
            np.full(len(requests), len(ids)), _MAX_IDS_PER_BATCH
        ):
            batch = requests[chunk]
            query_vectors = normalize_vectors(batch["vector"], hop.width)
            similarities = query_vectors @ node_vectors.T
            thresholds = np.maximum(
                np.partition(similarities, -shard_k)[:, -shard_k],
                numbers(batch["floor"]),
            )
            query_indices, node_indices = np.nonzero(
                similarities >= thresholds[:, None] - _ROUNDING_TOLERANCE
            )
            # Rescore each pair: matmul rounding depends on position, so tied scores could differ.
            scores = np.einsum(
                "ij,ij->i", node_vectors[node_indices], query_vectors[query_indices]
            )
            top_indices = top_k_per_group(
                query_indices, ids[node_indices], scores, shard_k
            )
            query_ids = numbers(batch["query_id"])[query_indices]
            yield {
                "query_id": query_ids[top_indices],
                "id": ids[node_indices[top_indices]],
                "score": scores[top_indices],
            }

    requests = beams.select(
        F.expr(f"explode(sequence(0L, {hop.shards - 1})) AS shard"),
        shard_of(F.col("query_id"), hop.waves).alias("wave"),
        "query_id",
        "vector",
        F.expr(f"coalesce(get(scores, {hop.k - 1}), -2) AS floor"),
    )
    schema = "query_id long, id long, score double"
    candidates = map_cogroups(vectors, requests, ["shard", "wave"], scan_shard, schema)
    return (
        top_n_per_key(candidates, "query_id", hop.k, F.desc("score"), "id")
        .groupBy("query_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(-score AS distance, id, score))) AS best"
            )
        )
        .selectExpr("query_id", "best.id AS ids", "best.score AS scores")
    )


def exact_scores(graph: Graph, queries: pa.Table, k: int) -> dict[int, list[float]]:
    """Compute the top `k` cosine similarities per query by brute force. `queries` must be small."""
    width = graph.width
    query_ids = numbers(queries["query_id"])
    query_vectors = normalize_vectors(queries["vector"], width)

    def scan_partition(batches: Batches) -> Iterator[Columns]:
        top_scores = np.empty((len(query_vectors), 0))
        for batch in batches:
            top_scores = np.hstack(
                (
                    top_scores,
                    query_vectors @ normalize_vectors(batch["vector"], width).T,
                )
            )
            top_scores = np.partition(top_scores, -min(k, top_scores.shape[1]), axis=1)[
                :, -k:
            ]
        yield {
            "query_id": np.repeat(query_ids, top_scores.shape[1]),
            "score": top_scores.ravel(),
        }

    scores = map_batches(
        graph.nodes.select("vector"), scan_partition, "query_id long, score double"
    )
    top_scores = top_n_per_key(scores, "query_id", k, F.desc("score")).groupBy(
        "query_id"
    )
    return dict(
        fetch(top_scores.agg(F.collect_list("score")), "audited queries", len(queries))
    )


def _recall(
    beams: DataFrame, ground_truth: dict[int, list[float]], num_seeded: int
) -> float:
    """Compute recall against `ground_truth`, excluding the `num_seeded` supplied entry nodes."""
    audit_sample = beams.filter(F.col("query_id").isin(list(ground_truth))).select(
        "query_id", "scores"
    )
    num_expected = sum(map(len, ground_truth.values()))
    num_found = sum(
        score >= min(ground_truth[query_id]) - _ROUNDING_TOLERANCE
        for query_id, scores in fetch(
            audit_sample, "audited queries", len(ground_truth)
        )
        for score in scores[: len(ground_truth[query_id])]
    )
    return 1 - (num_expected - num_found) / max(num_expected - num_seeded, 1)


def _with_initial_frontier(graph: Graph, queries: DataFrame) -> DataFrame:
    """Add each query's initial `frontier`: its `entry` node if set, else nodes from random shards."""
    shard_entry_points = graph.nodes.groupBy("shard").agg(F.min("id").alias("door"))
    shards = [
        F.pmod(F.xxhash64("query_id", F.lit(seed)), graph.shards)
        for seed in range(ENTRY_POINTS)
    ]
    sampled_entry_points = (
        queries.filter("entry IS NULL")
        .select("query_id", F.explode(F.array(*shards)).alias("shard"))
        .join(shard_entry_points, "shard")
        .groupBy("query_id")
        .agg(F.collect_set("door").alias("doors"))
    )
    fallback_node = graph.nodes.select(F.min("id")).scalar()
    frontier = F.coalesce("doors", F.array(F.coalesce("entry", fallback_node)))
    return (
        queries.join(sampled_entry_points, "query_id", "left")
        .withColumn("frontier", frontier)
        .drop("doors")
    )


def search(
    graph: Graph,
    queries: DataFrame,
    k: int,
    beam: int = 256,
    min_recall: float = 0.95,
    audit_size: int = 256,
) -> DataFrame:
    """Find the approximate `k` nearest nodes for each of `queries` (`query_id`, `vector`, `entry`).

    `entry` is the start node, such as the query's own node, or null for random entry points. Recall
    is measured against brute force on at most `audit_size` queries. While it is below `min_recall`,
    the beam width is doubled and all queries resume. If `MAX_BEAM` is not enough, every query is
    compared with every node, shard by shard, and the result is exact.

    Returns `query_id`, the node's `id`, its `score` and the measured `recall`. Ties are broken by
    ascending id. Queries with a null id, an invalid vector or more dimensions than the graph are
    dropped. Queries are deduplicated by id.
    """
    is_valid = (
        f"query_id IS NOT NULL AND size(vector) <= {graph.width} AND {IS_VALID_VECTOR}"
    )
    queries = queries.selectExpr(
        "bigint(query_id) AS query_id", "vector", "bigint(entry) AS entry"
    )
    queries = top_n_per_key(queries.filter(is_valid), "query_id", 1, "vector", "entry")
    queries, metrics = store(_with_initial_frontier(graph, queries))
    if not (metrics["rows"] and graph.count):
        return queries.limit(0).selectExpr(
            "query_id", "0L AS id", "0D AS score", "1D AS recall"
        )

    audit_sample = queries.orderBy(F.xxhash64("query_id")).limit(audit_size).toArrow()
    ground_truth = exact_scores(graph, audit_sample, k)
    num_seeded = len(audit_sample) - audit_sample["entry"].null_count
    blocks = max(MIN_SHARDS, math.ceil(metrics["rows"] / QUERIES_PER_BLOCK))
    waves = math.ceil(metrics["rows"] / QUERIES_PER_WAVE)
    hop = _BeamSearchHop(k, max(beam, k), graph.width, graph.shards, blocks, waves)
    beams = queries.withColumn("shard", shard_of(F.col("query_id"), blocks)).selectExpr(
        "* EXCEPT (entry)",
        "cast(array() AS array<long>) AS ids",
        "cast(array() AS array<double>) AS scores",
        "0L AS idle",
    )
    top_k_expr = f"inline(slice(arrays_zip(ids, scores), 1, {k})) AS (id, score)"
    with (
        _prepare_search_tables(graph, waves) as (links, vectors),
        generations(beams.sparkSession) as advance,
    ):
        while True:
            beams = _run_beam_search(links, vectors, beams, hop, advance)
            recall = _recall(beams, ground_truth, num_seeded)
            if recall >= min_recall or hop.beam >= min(MAX_BEAM, graph.count):
                break
            hop = replace(hop, beam=2 * hop.beam)
            beams = beams.withColumns(
                {"frontier": F.col("ids"), "idle": F.lit(0).cast("long")}
            )
        if recall < min_recall:
            beams, _ = advance(
                _brute_force_search(vectors, beams, hop), rows="count(1)"
            )
            recall = _recall(beams, ground_truth, num_seeded)
        return materialize(
            beams.selectExpr("query_id", top_k_expr, f"{recall!r}D AS recall")
        )


def nearest_neighbours(
    embeddings: DataFrame, query_ids: DataFrame, k: int = 5
) -> DataFrame:
    """Find the `k` nearest other rows of (`vec_id`, `embedding`) for each `vec_id` in `query_ids`.

    All rows are indexed with `build_graph`, and each query starts its `search` at its own node.
    Duplicate vectors are indexed and searched once.

    Returns `query_id`, 1-based `rank`, `vec_id`, `score` (double-precision cosine similarity) and
    the measured `recall`. Ties are broken by ascending id, and a query returns all other rows if
    there are fewer than `k`. Invalid vectors are excluded from both queries and results; see
    `deduplicate_vectors`, which also covers null and duplicate ids. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    vectors = deduplicate_vectors(embeddings)
    graph = build_graph(vectors)
    valid_rows = vectors.rows.filter("node IS NOT NULL")
    requested_ids = query_ids.select(F.col("vec_id").cast("long").alias("id"))
    query_nodes = materialize(
        valid_rows.join(requested_ids, "id", "left_semi").toDF("asker", "query_id")
    )
    start_nodes = graph.nodes.selectExpr("id AS query_id", "vector", "id AS entry")
    # Fetch k + 1 nodes and k + 1 rows per node, since one result may be the query itself.
    neighbour_nodes = search(
        graph,
        start_nodes.join(query_nodes.select("query_id").distinct(), "query_id"),
        k + 1,
    )
    neighbour_rows = neighbour_nodes.join(
        top_n_per_key(valid_rows, "node", k + 1, "id").toDF("vec_id", "id"), "id"
    )
    rank = F.row_number().over(
        Window.partitionBy("asker").orderBy(F.desc("score"), "vec_id")
    )
    return (
        query_nodes.join(materialize(neighbour_rows), "query_id")
        .filter("asker != vec_id")
        .select(
            F.col("asker").alias("query_id"),
            rank.alias("rank"),
            "vec_id",
            "score",
            "recall",
        )
        .filter(F.col("rank") <= k)
    )
