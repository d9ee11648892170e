"""Connected components of a graph stored as a distributed edge list."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.arrays import numbers
from tradewatch.llm.tasks import Batches, Columns, map_batches
from tradewatch.workspace import materialize

EDGE_SCHEMA = "id long, parent long"
LINKS_AT_ONCE = 1_000_000


def to_star_edges(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Reduce edges to a star forest in which each id points to the minimum id in its component."""
    ids, endpoints = np.unique(np.concatenate((left, right)), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = ids[parents] != ids
    return {"id": ids[is_child], "parent": ids[parents][is_child]}


def _contract_edges(batches: Batches) -> Iterator[Columns]:
    """Contract edges in bounded chunks. The input must be sorted by id."""
    edge_buffer = [np.empty((2, 0), np.int64)]
    buffered_count = 0
    for batch in batches:
        edge_buffer.append(np.stack((numbers(batch["id"]), numbers(batch["parent"]))))
        buffered_count += batch.num_rows
        if buffered_count >= LINKS_AT_ONCE:
            edges = np.stack(tuple(to_star_edges(*np.hstack(edge_buffer)).values()))
            # Carry over the largest id, which may have more edges in the next batch.
            edge_buffer, buffered_count = [edges[:, -1:]], 0
            yield {"id": edges[0, :-1], "parent": edges[1, :-1]}
    yield to_star_edges(*np.hstack(edge_buffer))


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if no id has multiple parents, or both a parent and a child."""
    endpoints = links.selectExpr(
        "stack(2, id, 1, 0, parent, 0, 1) AS (id, as_child, as_parent)"
    )
    role_counts = endpoints.groupBy("id").agg(
        (F.sum("as_child") + F.max("as_parent")).alias("roles")
    )
    return role_counts.filter("roles > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Given (`id`, `parent`) edges, return each id with its component's minimum id as `parent`.

    The minimum id itself gets no row. Each iteration contracts the edges within each partition,
    then repoints them from parent to grandparent (pointer jumping), halving path lengths. Edges are
    partitioned by their larger endpoint to avoid skew at the root of a very large component.
    """
    links = links.select(F.greatest("id", "parent"), F.least("id", "parent")).toDF(
        "id", "parent"
    )
    while True:
        sorted_edges = links.repartition("id").sortWithinPartitions("id")
        links = materialize(map_batches(sorted_edges, _contract_edges, EDGE_SCHEMA))
        if _is_star_forest(links):
            return links
        grandparents = (
            links.groupBy("id").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        links = links.join(materialize(grandparents), "parent", "left").select(
            "id", F.coalesce("grandparent", "parent").alias("parent")
        )
