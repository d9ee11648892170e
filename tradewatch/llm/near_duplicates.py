"""Groups near-duplicate documents using MinHash LSH with Bayesian verification.

Documents with identical shingle sets collapse into one node. Nodes become candidates if their
signatures share a band. Candidates are compared in tiles of bounded size, first by signature only;
text is joined in just for documents with a remaining candidate pair. Each tile emits only enough
edges to connect its verified matches, never all pairs.

The first pass processes each document about once and connects most of every group. The second pass
takes the buckets that still span several components and tests every cross-component pair, so that
no bucket is capped and no candidate is skipped.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.llm import shingles
from tradewatch.llm.arrays import group_by_shard, numbers, unnest
from tradewatch.llm.components import EDGE_SCHEMA, connected_components
from tradewatch.llm.joins import (
    TILE_KEYS,
    copies,
    top_n_per_key,
    lookup_join,
    only,
    store,
    assign_tiles,
    anti_join,
)
from tradewatch.llm.shingles import SimilarityConfig
from tradewatch.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    small_transfers,
    split_text_batches,
    sanitize_text,
)
from tradewatch.workspace import materialize

# Approximate maximum number of documents per block. Blocks of long documents hold fewer.
BLOCK_DOCUMENTS = 512
SHINGLES_PER_SHARD = 2_000_000

_WEIGHT_EXPR = "greatest(n_shingles / 1024, 1)"
_SKETCH_SCHEMA = (
    "id long, text_hash long, n_shingles long, digest binary, signature binary"
)
_CANDIDATES_SCHEMA = (
    "group long, low long, high long, id long, label long, place long, partners binary"
)


def _shared_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (`id`, `bucket`) rows for non-singleton LSH buckets, with the min id as `group`."""
    band_bytes = similarity.rows * shingles.SIGNATURE_TYPE.itemsize
    band_hashes = ", ".join(
        f"xxhash64({band}, substring(signature, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(similarity.bands)
    )
    members = nodes.selectExpr("id", f"explode(array({band_hashes})) AS bucket")
    buckets = members.groupBy("bucket").agg(
        F.min("id").alias("group"), F.count("*").alias("size")
    )
    return lookup_join(members, buckets.filter("size > 1"), "bucket").drop("size")


def _verify_candidate_edges(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune each tile's candidates by signature, then join the text and verify the rest exactly."""
    candidates = map_groups(
        tiles,
        TILE_KEYS,
        lambda tile: shingles.prune_candidates(tile, similarity),
        _CANDIDATES_SCHEMA,
    )
    with_texts = candidates.join(texts, "id")
    return map_groups(
        with_texts,
        TILE_KEYS,
        lambda tile: shingles.verify_candidates(tile, similarity),
        EDGE_SCHEMA,
    )


def _build_initial_tiles(buckets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build first-pass tiles, grouping documents by the minimum id across all their buckets.

    A group too large for one tile is hash-partitioned twice with different salts. The two
    partitionings overlap at random, which connects a very large group of duplicates at twice the
    cost of reading it.
    """
    assignments = buckets.groupBy("id").agg(F.min("group").alias("group"))
    members = materialize(assignments.join(nodes, "id"))
    groups = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.expr(f"ceil(sum({_WEIGHT_EXPR}) / {BLOCK_DOCUMENTS}) AS blocks"),
    )
    blocks_expr = (
        "array(pmod(xxhash64(id, 0), blocks), blocks + pmod(xxhash64(id, 1), blocks))"
    )
    return (
        lookup_join(members, groups.filter("size > 1"), "group")
        .select(
            *members.columns,
            F.expr(f"explode(if(blocks > 1, {blocks_expr}, array(0L))) AS block"),
        )
        .selectExpr("*", "block AS low", "block AS high", "id AS label")
    )


def _count_exclusive_shingles(
    texts: DataFrame, num_shards: int, width: int
) -> DataFrame:
    """Count the shingles of each `id` that occur nowhere else in `texts`, as column `private`."""

    def shard_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            shingle_sets = shingles.shingle_sets(batch["text"], width)
            ids = np.repeat(numbers(batch["id"]), list(map(len, shingle_sets)))
            hashes, first_idx, freqs = np.unique(
                np.concatenate(shingle_sets), True, return_counts=True
            )
            hashes = hashes.view(np.int64)
            yield group_by_shard(
                hashes % num_shards, hash=hashes, id=ids[first_idx], alone=freqs == 1
            )

    def count_exclusive(shard: pa.RecordBatch) -> Iterator[Columns]:
        hashes, ids, unique_in_batch = (
            unnest(shard[name])[0] for name in ("hash", "id", "alone")
        )
        _, first_idx, freqs = np.unique(hashes, True, return_counts=True)
        ids, exclusive_counts = np.unique(
            ids[first_idx[unique_in_batch[first_idx] & (freqs == 1)]],
            return_counts=True,
        )
        yield {"id": ids, "private": exclusive_counts}

    schema = "shard long, hash array<long>, id array<long>, alone array<boolean>"
    counts = map_groups(
        map_batches(texts, shard_shingles, schema),
        ["shard"],
        count_exclusive,
        "id long, private long",
    )
    return counts.groupBy("id").agg(F.sum("private").alias("private"))


def _prune_unmatchable_docs(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune oversized groups, such as documents that share only a licence or a footer.

    A document cannot be a near-duplicate if too many of its shingles are exclusive to it. Counting
    those takes one pass, whereas pairwise comparison is quadratic in the group size.
    """
    groups = members.groupBy("group").agg(F.count("*").alias("size"))
    large_group_docs = lookup_join(
        members, groups.filter(F.col("size") > BLOCK_DOCUMENTS), "group"
    )
    large_group_docs, totals = store(
        large_group_docs.select("group", "id", "n_shingles"), shingles="sum(n_shingles)"
    )
    if not totals["rows"]:
        return members
    exclusive_counts = _count_exclusive_shingles(
        only(texts, large_group_docs.select("id"), texts["id"]),
        math.ceil(totals["shingles"] / SHINGLES_PER_SHARD),
        similarity.shingle_words,
    )
    unmatchable = large_group_docs.join(exclusive_counts, "id").filter(
        f"100 * (n_shingles - private) < {similarity.percent} * n_shingles"
    )
    return anti_join(
        members, unmatchable.select("group", "id"), members["group"], members["id"]
    )


def _find_unresolved_members(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, grouped by each bucket's largest component.

    Members of that component are flagged `settled`: they need not be compared with each other.
    """
    labelled = buckets.join(components, "id", "left")
    labelled = materialize(
        labelled.selectExpr("bucket", "id", "coalesce(parent, id) AS label")
    )
    unresolved_buckets = (
        labelled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max("count").alias("largest"),
            F.min_by("label", F.struct(-F.col("count"), "label")).alias("group"),
        )
        .filter("size > largest")
    )
    members = (
        lookup_join(labelled, unresolved_buckets, "bucket")
        .select("group", "id", "label")
        .distinct()
    )
    return members.withColumn("settled", F.col("label") == F.col("group"))


def _near_duplicate_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected components of `nodes` as edges to each component's minimum id.

    The nodes must have distinct shingle sets.
    """
    buckets = materialize(_shared_buckets(nodes, similarity))
    texts = only(texts, buckets.select("id").distinct(), texts["id"])
    texts = materialize(top_n_per_key(texts, "id", 1, "text_hash").drop("text_hash"))
    components = connected_components(
        _verify_candidate_edges(_build_initial_tiles(buckets, nodes), texts, similarity)
    )
    members, totals = store(
        _find_unresolved_members(buckets, components).join(nodes, "id")
    )
    if not totals["rows"]:
        return components
    tiles = assign_tiles(
        _prune_unmatchable_docs(members, texts, similarity),
        _WEIGHT_EXPR,
        BLOCK_DOCUMENTS,
    )
    edges, totals = store(_verify_candidate_edges(tiles, texts, similarity))
    return (
        connected_components(components.unionByName(edges))
        if totals["rows"]
        else components
    )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document (`doc_id`, `text`) to a connected component of near-duplicates.

    Returns a row per document: `doc_id`, `n_shingles` (see `shingles.shingle_sets`),
    `component_id` (the component's minimum id) and `kept` (whether the document has that id).
    Every edge is verified on the full shingle sets, and the similarity threshold is inclusive.

    A null or blank text has no shingles and matches nothing. Rows with the same id are
    deduplicated, keeping the text with the smallest hash. Rows with a null id are dropped, and
    other columns are ignored.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("id"),
        sanitize_text(),
        F.xxhash64("text").alias("text_hash"),
    )
    sketches = map_batches(
        texts,
        lambda batches: shingles.compute_sketches(batches, similarity),
        _SKETCH_SCHEMA,
    )
    with small_transfers(docs.sparkSession):
        sketches = materialize(
            top_n_per_key(sketches, "id", 1, "text_hash").drop("text_hash")
        )
    non_empty = sketches.filter("n_shingles > 0")
    exact_duplicates = materialize(
        copies(non_empty).filter("id != original").select("id", "original")
    )
    nodes = anti_join(non_empty, exact_duplicates.select("id"), non_empty["id"]).drop(
        "digest"
    )
    components = _near_duplicate_components(nodes, texts, similarity).toDF(
        "node", "parent"
    )
    return (
        sketches.join(exact_duplicates, "id", "left")
        .withColumn("node", F.coalesce("original", "id"))
        .join(components, "node", "left")
        .selectExpr(
            "id AS doc_id", "n_shingles", "coalesce(parent, node) AS component_id"
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per `group_near_duplicates` group, plus all rows with a null id."""
    dropped_ids = (
        group_near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    retained_docs = anti_join(docs, dropped_ids, docs["doc_id"])
    ids = (
        docs.groupBy("doc_id")
        .count()
        .filter("count > 1 AND doc_id IS NOT NULL")
        .select("doc_id")
    )
    duplicate_ids, totals = store(ids)
    if not totals["rows"]:
        return retained_docs
    deduplicated = top_n_per_key(
        only(retained_docs, duplicate_ids, docs["doc_id"]),
        "doc_id",
        1,
        F.xxhash64("text"),
    )
    return anti_join(retained_docs, duplicate_ids, docs["doc_id"]).unionByName(
        deduplicated
    )
