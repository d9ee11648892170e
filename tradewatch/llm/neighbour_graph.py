"""Builds a graph of nearest neighbours by NN-descent (Dong, Charikar and Li, WWW 2011).

A neighbour of a neighbour is likely to be a neighbour. Each iteration joins every node's
neighbourhood with the vectors of its members, introduces those members to each other, and keeps
each node's best acquaintances. Nodes are hashed into shards of bounded size. A vector travels to a
shard once, however many neighbourhoods there need it, and as one byte per component.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.arrays import (
    group_by_shard,
    unpack_matrix,
    nest,
    numbers,
    run_indices,
    pack_matrix,
    positions_in_run,
    run_offsets,
    unnest,
)
from tradewatch.llm.iteration import generations
from tradewatch.llm.joins import top_n_per_key
from tradewatch.llm.tasks import Batches, Columns, map_batches, map_cogroups
from tradewatch.llm.vectors import Vectors, normalize_vectors
from tradewatch.workspace import materialize

# A shard holds about this many vector components. Small graphs still get several shards.
SHARD_COMPONENTS = 4096 * 64
MIN_SHARDS = 16

# Of the members of a neighbourhood, each is offered this many of its nearest others.
CANDIDATES_PER_MEMBER = 3

# Random links that each node keeps, so that a search can leave a closed cluster.
LONG_RANGE_LINKS = 4

_NO_SCORE_FLOOR = -2.0
_NEIGHBOURHOODS_PER_BATCH = 128
_NODES_SCHEMA = """shard long, id long, code binary, floor float, neighbours array<long>,
    scores array<float>, fresh array<boolean>, changes int"""
_MEMBERS_SCHEMA = (
    "shard long, centre array<long>, member array<long>, fresh array<boolean>"
)
_CANDIDATES_SCHEMA = (
    "shard long, node array<long>, other array<long>, score array<float>"
)


@dataclass(frozen=True)
class Graph:
    """A search index: each node's `shard`, `id`, `vector` and the ids that it `links` to."""

    nodes: DataFrame
    count: int
    width: int
    shards: int


def shard_of(ids, shards: int):
    """The shards of `ids`, which may be an array or a column: both give the same numbers."""
    prime = 2**31 - 1
    return (ids % prime + prime) % prime * 1_103_515_245 % prime % shards


def top_k_per_group(
    owner: np.ndarray, other: np.ndarray, score: np.ndarray, count: int
) -> np.ndarray:
    """The places of each owner's `count` best others, by owner, falling score and rising other.

    Of a pair that occurs more than once, the first occurrence counts.
    """
    order = np.lexsort((other, owner))
    order = order[run_offsets(owner[order], other[order])[:-1]]
    order = order[np.lexsort((-score[order], owner[order]))]
    return order[positions_in_run(run_offsets(owner[order])) < count]


@dataclass(frozen=True)
class _NNDescent:
    """The steps of one iteration, as they run inside tasks."""

    degree: int
    width: int
    shards: int

    def unlinked(self, batches: Batches) -> Iterator[Columns]:
        """Nodes with a compact code of their vector and no neighbours yet."""
        for batch in batches:
            units = normalize_vectors(batch["vector"], self.width)
            ids = numbers(batch["id"])
            codes = np.rint(
                127 * units / np.abs(units).max(axis=1, keepdims=True)
            ).astype(np.int8)
            yield dict.fromkeys(("neighbours", "scores", "fresh"), [[]] * len(ids)) | {
                "shard": shard_of(ids, self.shards),
                "id": ids,
                "code": pack_matrix(codes),
                "floor": np.full(len(ids), _NO_SCORE_FLOOR, np.float32),
                "changes": np.zeros(len(ids), np.int32),
            }

    def neighbourhoods(self, batches: Batches) -> Iterator[Columns]:
        """Each link makes either end a member of the other's neighbourhood."""
        for batch in batches:
            (targets, offsets), fresh = (
                unnest(batch["neighbours"]),
                unnest(batch["fresh"])[0],
            )
            sources = numbers(batch["id"])[run_indices(offsets)]
            # A hub has countless links towards it. A task passes on a few; the shard cuts again.
            towards = np.lexsort((~fresh, targets))
            share = max(2, 4 * self.degree // self.shards)
            towards = towards[positions_in_run(run_offsets(targets[towards])) < share]
            centres = np.concatenate((sources, targets[towards]))
            yield group_by_shard(
                shard_of(centres, self.shards),
                centre=centres,
                member=np.concatenate((targets, sources[towards])),
                fresh=np.concatenate((fresh, fresh[towards])),
            )

    def introduce(
        self, members: pa.Table, codes: pa.Table, count: int
    ) -> Iterator[Columns]:
        """Offer each member the `count` nearest in each neighbourhood, if they beat its worst.

        Two members are compared only if one of them is fresh, as the others have met before.
        """
        codes = codes.sort_by("id")
        ids = numbers(codes["id"])
        floors = numbers(codes["floor"])
        matrix = unpack_matrix(codes["code"], np.int8)
        scales = np.einsum("ij,ij->i", matrix, matrix, dtype=np.float32) ** -0.5
        centre, member, fresh = (
            unnest(members[name])[0] for name in ("centre", "member", "fresh")
        )
        order = np.argsort(~fresh, kind="stable")
        lots = shard_of(centre ^ member, 2**30) + 2**30 * fresh
        chosen = order[
            top_k_per_group(centre[order], member[order], lots[order], 2 * self.degree)
        ]
        offsets = run_offsets(centre[chosen])
        seats = np.full((len(offsets) - 1, np.diff(offsets).max()), -1)
        is_stale = np.ones(seats.shape, bool)
        seats[run_indices(offsets), positions_in_run(offsets)] = np.searchsorted(
            ids, member[chosen]
        )
        is_stale[run_indices(offsets), positions_in_run(offsets)] = ~fresh[chosen]

        offers = []
        itself = np.eye(seats.shape[1], dtype=bool)
        for start in range(0, len(seats), _NEIGHBOURHOODS_PER_BATCH):
            rows, stale = (
                a[start : start + _NEIGHBOURHOODS_PER_BATCH] for a in (seats, is_stale)
            )
            gathered = matrix[rows].astype(np.float32)
            products = (
                gathered @ gathered.transpose(0, 2, 1).copy() * scales[rows][:, None]
            )
            products[
                stale[:, :, None] & stale[:, None] | (rows < 0)[:, None] | itself
            ] = -np.inf
            for _ in range(min(count, seats.shape[1])):
                nearest = products.argmax(axis=2, keepdims=True)
                scores = np.take_along_axis(products, nearest, 2)[..., 0] * scales[rows]
                np.put_along_axis(products, nearest, -np.inf, 2)
                better = (rows >= 0) & (scores > floors[rows])
                others = np.take_along_axis(rows, nearest[..., 0], 1)
                offers.append((ids[rows[better]], ids[others[better]], scores[better]))
        node, other, score = map(np.concatenate, zip(*offers))
        best = top_k_per_group(node, other, score, max(count, self.degree // 4))
        node = node[best]
        other = other[best]
        score = score[best]
        yield group_by_shard(
            shard_of(node, self.shards), node=node, other=other, score=score
        )

    def accept(self, nodes: pa.Table, offers: pa.Table) -> Iterator[Columns]:
        """Keep the best of each node's neighbours and the offers to it."""
        nodes = nodes.sort_by("id")
        ids, (known, offsets) = numbers(nodes["id"]), unnest(nodes["neighbours"])
        node = np.concatenate((ids[run_indices(offsets)], unnest(offers["node"])[0]))
        other = np.concatenate((known, unnest(offers["other"])[0]))
        score = np.concatenate((unnest(nodes["scores"])[0], unnest(offers["score"])[0]))
        best = top_k_per_group(node, other, score, self.degree)
        offsets = np.append(np.searchsorted(node[best], ids), len(best))
        fresh = best >= len(known)
        is_full = np.diff(offsets) == self.degree
        floors = np.full(len(ids), _NO_SCORE_FLOOR, np.float32)
        floors[is_full] = score[best[offsets[1:][is_full] - 1]]
        yield {name: nodes[name] for name in ("shard", "id", "code")} | {
            "floor": floors,
            "neighbours": nest(other[best], offsets),
            "scores": nest(score[best], offsets),
            "fresh": nest(fresh, offsets),
            "changes": np.bincount(run_indices(offsets)[fresh], minlength=len(ids)),
        }


def _iterate(
    nodes: DataFrame, members: DataFrame, descent: _NNDescent, count: int
) -> DataFrame:
    """The nodes after the `members` of each neighbourhood have met."""
    wanted = members.select(
        "shard", F.explode(F.array_distinct("member")).alias("id")
    ).distinct()
    codes = wanted.join(nodes.select("id", "code", "floor"), "id")
    introduce = partial(descent.introduce, count=count)
    offers = map_cogroups(members, codes, ["shard"], introduce, _CANDIDATES_SCHEMA)
    return map_cogroups(nodes, offers, ["shard"], descent.accept, _NODES_SCHEMA)


def _random_neighbourhoods(nodes: DataFrame, groups: int, shards: int) -> DataFrame:
    """Two unrelated divisions of the nodes into `groups`, which together connect them all."""
    centres = F.array(
        *(F.pmod(F.xxhash64("id", F.lit(n)), groups) + n * groups for n in (0, 1))
    )
    return nodes.select("id", F.explode(centres).alias("group")).select(
        shard_of(F.col("group"), shards).alias("shard"),
        F.array("group").alias("centre"),
        F.array("id").alias("member"),
        F.array(F.lit(True)).alias("fresh"),
    )


def _build_search_links(nodes: DataFrame, far: DataFrame, degree: int) -> DataFrame:
    """Each node's `links`: its neighbours, the nearest nodes that chose it, and its `far` ones."""
    chosen = nodes.selectExpr(
        "id AS chooser", "inline(arrays_zip(neighbours, scores)) AS (id, score)"
    )
    return (
        top_n_per_key(chosen, "id", degree, F.desc("score"), "chooser")
        .groupBy("id")
        .agg(F.collect_list("chooser").alias("links"))
        .unionByName(nodes.selectExpr("id", "neighbours AS links"))
        .unionByName(far)
        .groupBy("id")
        .agg(F.array_distinct(F.flatten(F.collect_list("links"))).alias("links"))
    )


def build_graph(
    vectors: Vectors,
    degree: int = 32,
    min_change: float = 0.2,
    max_iterations: int = 20,
) -> Graph:
    """Index all `vectors`, giving each its `degree` nearest neighbours as far as they are found.

    The descent starts from random neighbours. It stops when an iteration replaces less than
    `min_change` of all links, or after `max_iterations`; a search makes up for the rest. Every
    iteration is written to the shared folder. In the index, a node also links to the `degree`
    nearest of the nodes that chose it, and to a few random ones.
    """
    shards = max(
        MIN_SHARDS, math.ceil(vectors.count * vectors.width / SHARD_COMPONENTS)
    )
    descent = _NNDescent(degree, vectors.width, shards)
    nodes = map_batches(vectors.nodes, descent.unlinked, _NODES_SCHEMA)
    members = _random_neighbourhoods(
        vectors.nodes, math.ceil(vectors.count / degree) or 1, shards
    )
    changes = "coalesce(sum(changes), 0)"
    with generations(nodes.sparkSession) as advance:
        nodes, _ = advance(_iterate(nodes, members, descent, degree), changes=changes)
        far = nodes.selectExpr(
            "id", f"slice(reverse(neighbours), 1, {LONG_RANGE_LINKS}) AS links"
        )
        far = materialize(far)
        for _ in range(max_iterations):
            lists = nodes.select("id", "neighbours", "fresh")
            members = map_batches(lists, descent.neighbourhoods, _MEMBERS_SCHEMA)
            nodes, totals = advance(
                _iterate(nodes, members, descent, CANDIDATES_PER_MEMBER),
                changes=changes,
            )
            if totals["changes"] <= min_change * degree * vectors.count:
                break
        index = vectors.nodes.join(
            _build_search_links(nodes, far, degree), "id"
        ).select(shard_of(F.col("id"), shards).alias("shard"), "id", "vector", "links")
        return Graph(materialize(index), vectors.count, vectors.width, shards)
