"""Clusters near-duplicate embeddings by cosine similarity using multi-pass sorted LSH.

In each pass, a vector's LSH key is the sign bits of its random projections. Similar vectors share
long key prefixes, so sorting by key places them within a small window of each other (Charikar,
"Similarity Estimation Techniques from Rounding Algorithms", 2002). If a prefix range holds more
vectors than fit in a window, all of its pairs are compared in tiles.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.bounded import fetch
from tradewatch.llm.arrays import nest, numbers
from tradewatch.llm.components import EDGE_SCHEMA, connected_components, to_star_edges
from tradewatch.llm.joins import TILE_KEYS, lookup_join, store, assign_tiles
from tradewatch.llm.tasks import Batches, Columns, map_batches, map_groups
from tradewatch.llm.vectors import Vectors, deduplicate_vectors, normalize_vectors
from tradewatch.workspace import materialize

KEY_BITS = 64
BLOCK_VECTORS = 1024

# Bounds the size of a sort, which holds one copy of the vectors per pass.
PASSES_PER_SORT = 8


def prefix_bits(count: int, window: int) -> int:
    """Return the key prefix length at which a range averages at most half a window of vectors."""
    return math.ceil(math.log2(2 * count / window)) if count > window else 0


def passes_needed(
    count: int, window: int, threshold: float, miss_probability: float
) -> int:
    """Return the passes needed to miss a pair at the threshold with at most `miss_probability`.

    A pair is missed if it shares no prefix range in any pass. The probability that a bit matches
    depends only on the angle between the two vectors, not on the distribution of the data.
    """
    collision_prob = (1 - math.acos(threshold) / math.pi) ** prefix_bits(count, window)
    return (
        1
        if collision_prob >= 1
        else math.ceil(math.log(miss_probability) / math.log(1 - collision_prob))
    )


def _with_lsh_keys(vectors: Vectors, pass_ids: tuple[int, ...], seed: int) -> DataFrame:
    """Return one row per vector and `pass` (an index into `pass_ids`), with its LSH `key`."""
    width = vectors.width

    def compute_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rngs = (np.random.default_rng((seed, pass_id)) for pass_id in pass_ids)
        projections = [rng.standard_normal((width, KEY_BITS)) for rng in rngs]
        for batch in batches:
            unit_vectors = normalize_vectors(batch, width)
            bits = np.hstack(
                [np.packbits(unit_vectors @ proj > 0, axis=1) for proj in projections]
            )
            keys = bits.view(">i8").astype(np.int64).ravel()
            yield nest(keys, np.arange(len(batch) + 1) * len(pass_ids))

    # Marked nondeterministic only to stop Catalyst from re-evaluating the UDF in a filter.
    keys = F.arrow_udf(compute_keys, "array<long>").asNondeterministic()("vector")
    keyed = vectors.nodes.select("id", "vector", keys.alias("keys"))
    return keyed.select("id", "vector", F.posexplode("keys").alias("pass", "key"))


def _sliding_window_edges(
    rows: pa.RecordBatch, first: int, window: int, width: int, threshold: float
) -> Iterator[Columns]:
    """Match each row from `first` on against its `window` predecessors and yield spanning edges."""
    ids = numbers(rows["id"])
    unit_vectors = normalize_vectors(rows["vector"], width)
    for start in range(first, len(rows), window):
        window_start = max(start - window, 0)
        cosines = (
            unit_vectors[start : start + window]
            @ unit_vectors[window_start : start + window].T
        )
        later, earlier = np.nonzero(cosines >= threshold)
        later = later + start
        earlier = earlier + window_start
        in_window = (earlier < later) & (later - earlier <= window)
        if in_window.any():
            yield to_star_edges(ids[later[in_window]], ids[earlier[in_window]])


def _complete_boundary_windows(boundary_rows: DataFrame, window: int) -> DataFrame:
    """Copy each partition's tail to every boundary within a window, even past small partitions."""
    heads = boundary_rows.filter("place >= 0")
    sizes = sorted(fetch(heads.groupBy("seam").count(), "sorted ranges"))
    boundary_map = []
    for next_index, (partition_id, _) in enumerate(sizes, 1):
        gap = 0
        for target_id, size in sizes[next_index : next_index + window]:
            boundary_map.append(
                {"seam": partition_id + 1, "reached": target_id, "gap": gap}
            )
            if (gap := gap + size) >= window:
                break
    schema = pa.schema(dict.fromkeys(("seam", "reached", "gap"), pa.int64()))
    boundary_map = boundary_rows.sparkSession.createDataFrame(
        pa.Table.from_pylist(boundary_map, schema)
    )
    tails = boundary_rows.filter("place < 0").join(F.broadcast(boundary_map), "seam")
    return heads.unionByName(
        tails.selectExpr("id", "vector", "reached AS seam", "place - gap AS place")
    )


def _sorted_neighbourhood_edges(
    keyed: DataFrame, window: int, width: int, threshold: float
) -> DataFrame:
    """Sort several passes together and find edges with a sliding window.

    Ties on the key are broken by id, so a dense cluster is spread across partitions. Each partition
    also emits its first and last rows, so windows that cross a partition boundary (`seam`) can be
    compared in a second step.
    """

    def to_boundary_rows(
        rows: pa.RecordBatch, boundary_id: int, offset: int
    ) -> Columns:
        return {
            "id": rows["id"],
            "parent": pa.nulls(len(rows)),
            "seam": np.full(len(rows), boundary_id),
            "place": offset + np.arange(len(rows)),
            "vector": rows["vector"],
        }

    def scan_partition(batches: Batches) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        lookback = []
        rows_seen = 0
        for batch in batches:
            if rows_seen < window:
                yield to_boundary_rows(
                    batch[: window - rows_seen], partition_id, rows_seen
                )
            rows = pa.concat_batches([*lookback, batch])
            for edges in _sliding_window_edges(
                rows, len(rows) - len(batch), window, width, threshold
            ):
                yield edges | dict.fromkeys(
                    ("seam", "place", "vector"), pa.nulls(len(edges["id"]))
                )
            lookback = [rows[-window:]]
            rows_seen = rows_seen + len(batch)
        for rows in lookback:
            yield to_boundary_rows(rows, partition_id + 1, -len(rows))

    def scan_boundary(rows: pa.RecordBatch) -> Iterator[Columns]:
        first = np.count_nonzero(numbers(rows["place"]) < 0)
        return _sliding_window_edges(
            rows.sort_by("place"), first, window, width, threshold
        )

    sort_keys = ("pass", "key", "id")
    sorted_df = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = (
        f"{EDGE_SCHEMA}, seam long, place long, vector {dict(keyed.dtypes)['vector']}"
    )
    scanned = materialize(map_batches(sorted_df, scan_partition, schema))
    boundary_rows = _complete_boundary_windows(
        scanned.filter("seam IS NOT NULL").drop("parent"), window
    )
    boundary_edges = map_groups(boundary_rows, ["seam"], scan_boundary, EDGE_SCHEMA)
    return (
        scanned.filter("seam IS NULL")
        .select("id", "parent")
        .unionByName(boundary_edges)
    )


def _find_oversized_ranges(
    vectors: Vectors, num_passes: int, window: int, seed: int
) -> DataFrame:
    """Return the `id`s in each prefix range (`group`), in any pass, too large for one window."""
    bits = prefix_bits(vectors.count, window)
    group_expr = (
        f"shiftleft(bigint(pass), {bits}) + shiftrightunsigned(key, {KEY_BITS - bits})"
    )
    keyed = _with_lsh_keys(vectors, tuple(range(num_passes)), seed)
    ranges = materialize(keyed.selectExpr("id", f"{group_expr} AS `group`"))
    sizes = ranges.groupBy("group").agg(F.count("*").alias("size"))
    return lookup_join(ranges, sizes.filter(F.col("size") > window + 1), "group").drop(
        "size"
    )


def _link_oversized_ranges(
    links: DataFrame, crowded: DataFrame, vectors: Vectors, threshold: float
) -> DataFrame:
    """Merge the components in `links` using all matching pairs in the oversized ranges `crowded`.

    Pairs within a range's largest component are already connected and can be skipped, which avoids
    quadratic cost on a dense cluster of near-duplicates.
    """

    def find_tile_edges(tile: pa.RecordBatch) -> Iterator[Columns]:
        unit_vectors = normalize_vectors(tile["vector"], width)
        blocks = numbers(tile["block"])
        low, high = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        roots = numbers(tile["root"])
        roots_differ = roots[low, None] != roots[high]
        left, right = np.nonzero(
            (unit_vectors[low] @ unit_vectors[high].T >= threshold) & roots_differ
        )
        if len(left):
            yield to_star_edges(roots[low[left]], roots[high[right]])

    width = vectors.width
    members = crowded.join(links, "id", "left")
    members, metrics = store(
        members.selectExpr("id", "`group`", "coalesce(parent, id) AS root")
    )
    if not metrics["rows"]:
        return links
    component_sizes = members.groupBy("group", "root").count()
    largest_components = component_sizes.groupBy("group").agg(
        F.sum("count").alias("size"),
        F.max(F.struct("count", "root"))["root"].alias("largest"),
    )
    members = materialize(
        lookup_join(members, largest_components, "group").selectExpr(
            "id", "`group`", "root", "root = largest AS settled"
        )
    )
    tiles = assign_tiles(members, "1", BLOCK_VECTORS).join(
        vectors.nodes.select("id", "vector"), "id"
    )
    new_edges, metrics = store(
        map_groups(tiles, TILE_KEYS, find_tile_edges, EDGE_SCHEMA)
    )
    return (
        connected_components(links.unionByName(new_edges)) if metrics["rows"] else links
    )


def _mark_core_members(members: DataFrame, threshold: float) -> DataFrame:
    """Mark members of large groups `settled` if within half the threshold angle of the centroid.

    By the triangle inequality, every pair of these core members meets the threshold.
    """
    sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    large_groups = lookup_join(
        members, sizes.filter(F.col("size") > BLOCK_VECTORS), "group"
    )
    centroids = (
        large_groups.select("group", F.posexplode("vector").alias("axis", "value"))
        .groupBy("group", "axis")
        .agg(F.struct("axis", F.avg("value").alias("value")).alias("entry"))
        .groupBy("group")
        .agg(F.sort_array(F.collect_list("entry"))["value"].alias("mean"))
    )

    def dot_expr(left: str, right: str) -> str:
        products = f"zip_with({left}, {right}, (x, y) -> coalesce(double(x) * y, 0))"
        return f"aggregate({products}, 0D, (total, product) -> total + product)"

    norm_product = (
        f"sqrt({dot_expr('vector', 'vector')}) * sqrt({dot_expr('mean', 'mean')})"
    )
    cosine = f"try_divide({dot_expr('vector', 'mean')}, {norm_product})"
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    is_core = f"mean IS NOT NULL AND coalesce({cosine} BETWEEN {min_cosine!r}D AND 1.000001, false)"
    return members.join(materialize(centroids), "group", "left").select(
        *members.columns, F.expr(is_core).alias("settled")
    )


def _count_edges(members: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return each member's `group` and exact degree in it, weighting neighbours by `copies`."""

    def count_tile_edges(tile: pa.RecordBatch) -> Iterator[Columns]:
        unit_vectors = normalize_vectors(tile["vector"], width)
        blocks = numbers(tile["block"])
        weights = numbers(tile["copies"])
        is_core = numbers(tile["settled"])
        low, high = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        adjacency = (unit_vectors[low] @ unit_vectors[high].T >= threshold) & ~np.outer(
            is_core[low], is_core[high]
        )
        if tile["low"][0] == tile["high"][0]:
            adjacency = np.triu(adjacency, 1)
        degrees = np.zeros(len(tile), np.int64)
        degrees[low] += adjacency @ weights[high]
        degrees[high] += weights[low] @ adjacency
        yield {"id": tile["id"], "group": tile["group"], "links": degrees}

    members = materialize(_mark_core_members(materialize(members), threshold))
    schema = "id long, group long, links long"
    tile_counts = map_groups(
        assign_tiles(members, "1", BLOCK_VECTORS), TILE_KEYS, count_tile_edges, schema
    )
    core_members = members.filter("settled")
    core_sizes = core_members.groupBy("group").agg(
        F.count("*").alias("size"), F.sum("copies").alias("rows")
    )
    core_counts = lookup_join(core_members, core_sizes, "group").selectExpr(
        "id", "`group`", "`rows` - copies AS links"
    )
    return (
        tile_counts.unionByName(core_counts)
        .groupBy("id", "group")
        .agg(F.sum("links").alias("links"))
    )


def group_near_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    window: int = 256,
    miss_probability: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Cluster vectors (`vec_id`, `embedding`) linked by a cosine of at least `threshold`.

    Cosines are computed in double precision. Each pass compares every vector with its `window`
    predecessors, and with its whole prefix range if that exceeds a window. An edge is therefore
    missed with at most `miss_probability` regardless of skew; see `passes_needed`. An oversized
    range of unconnected vectors has quadratic cost, distributed across tiles. Edges from all passes
    are merged into connected components, then counted exactly within each one, also in tiles.

    Returns one row per vector: `vec_id`, `n_links` (number of direct neighbours), `component_id`
    (the component's smallest id) and `kept` (whether the vector has that id). Identical vectors are
    always linked, and invalid vectors never are. See `deduplicate_vectors` for the handling of
    invalid vectors and of null and duplicate ids. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < miss_probability < 1 and window >= 1):
        raise ValueError(
            "threshold and miss_probability must lie in (0, 1), and window above 0."
        )
    vectors = deduplicate_vectors(embeddings)
    num_passes = passes_needed(vectors.count, window, threshold, miss_probability)
    keyed_dfs = (
        _with_lsh_keys(vectors, pass_ids, seed)
        for pass_ids in batched(range(num_passes), PASSES_PER_SORT)
    )
    edge_dfs = (
        _sorted_neighbourhood_edges(keyed, window, vectors.width, threshold)
        for keyed in keyed_dfs
    )
    components = connected_components(reduce(DataFrame.unionByName, edge_dfs))
    if vectors.count > window:
        oversized_ranges = _find_oversized_ranges(vectors, num_passes, window, seed)
        components = _link_oversized_ranges(
            components, oversized_ranges, vectors, threshold
        )
    members = components.selectExpr(
        "explode(array(id, parent)) AS id", "parent AS `group`"
    )
    edge_counts = _count_edges(
        members.distinct().join(vectors.nodes, "id"), vectors.width, threshold
    )
    linked_nodes = (
        vectors.nodes.join(edge_counts, "id", "left")
        .filter("copies > 1 OR links IS NOT NULL")
        .selectExpr("id AS node", "`group`", "coalesce(links, 0) + copies - 1 AS links")
    )
    return (
        vectors.rows.withColumn("node", F.coalesce("node", "id"))
        .join(materialize(linked_nodes), "node", "left")
        .selectExpr(
            "id AS vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(`group`, node) AS component_id",
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
