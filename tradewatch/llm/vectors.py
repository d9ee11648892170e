"""Vector validation, deduplication and normalisation shared by the embedding operators."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.arrays import Values, run_indices, positions_in_run, unnest
from tradewatch.llm.joins import copies, top_n_per_key, store
from tradewatch.workspace import materialize

# Spark orders NaN above infinity, and a null component makes the first predicate null.
IS_VALID_VECTOR = (
    "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
)


@dataclass(frozen=True)
class Vectors:
    """Deduplicated embeddings: identical vectors share one node, keyed by their smallest id."""

    rows: DataFrame
    """Maps each `id` to its `node`, which is null if the vector is invalid."""
    nodes: DataFrame
    """Each node's `id`, `vector` and number of `copies`."""
    count: int
    width: int


def deduplicate_vectors(embeddings: DataFrame) -> Vectors:
    """Deduplicate (`vec_id`, `embedding`) rows so downstream steps see only distinct vectors.

    A vector is invalid if it is null, empty or all zeros, or has a null or non-finite component.
    Shorter vectors are treated as zero-padded to the largest dimension. For duplicate ids, the
    vector with the smallest hash is kept. Rows with a null id are dropped.
    """
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    df = embeddings.filter(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    )
    digest_sql = "struct(xxhash64(vector) AS first, xxhash64(1, vector) AS second)"
    df = df.selectExpr("*", f"if({IS_VALID_VECTOR}, {digest_sql}, NULL) AS digest")
    df = materialize(top_n_per_key(df, "id", 1, F.col("digest").asc_nulls_last()))
    duplicates = copies(df.filter("digest IS NOT NULL")).drop("digest")
    node_sql = "if(digest IS NULL, NULL, coalesce(original, id))"
    df, stats = store(
        df.join(duplicates, "id", "left").selectExpr(
            "id",
            f"{node_sql} AS node",
            f"if(id = {node_sql}, vector, NULL) AS vector",
            "coalesce(size, 1) AS copies",
        ),
        nodes="count(vector)",
        width="coalesce(max(array_size(vector)), 1)",
    )
    nodes = df.filter("id = node").drop("node")
    return Vectors(df.select("id", "node"), nodes, stats["nodes"], stats["width"])


def normalize_vectors(vectors: Values, width: int) -> np.ndarray:
    """L2-normalise valid vectors into float64 rows, so dot products are cosine similarities."""
    values, offsets = unnest(vectors)
    if len(values) == len(vectors) * width:
        matrix = values.reshape(-1, width).astype(np.float64)
    else:
        matrix = np.zeros((len(vectors), width))
        matrix[run_indices(offsets), positions_in_run(offsets)] = values
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
