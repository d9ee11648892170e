"""The quality filter's document classifier: text feature extraction and logistic regression."""

import math
import operator
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.arrays import numbers, unnest
from tradewatch.llm.joins import draw, store
from tradewatch.llm.tasks import Columns, with_text_metrics

# Features are averaged over blocks so that they are comparable across text lengths.
BLOCK_BYTES = 8192

# Byte classes whose relative frequencies are used as features. All other bytes count as symbols.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:",
    b"!?",
    bytes(range(128, 256)),
)
_BYTE_CLASS_TABLE = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
NUM_FEATURES = 2 * (len(_BYTE_CLASSES) + 1) + 7


def _block_features(block: bytes, compressor: zstandard.ZstdCompressor) -> np.ndarray:
    words = block.split() or [b""]
    lines = block.splitlines()
    class_ids = np.frombuffer(block.translate(_BYTE_CLASS_TABLE), np.uint8)
    class_ratios = np.bincount(class_ids, minlength=len(_BYTE_CLASSES) + 1) / len(block)
    num_distinct_words = len(set(words))
    text_stats = (
        math.log(len(block)),
        math.log(len(block) / len(words)),
        num_distinct_words / len(words),
        math.log(num_distinct_words + 1) / math.log(len(words) + 1),
        sum(map(operator.eq, words, words[1:])) / len(words),
        len(set(lines)) / len(lines),
        min(len(compressor.compress(block)) / len(block), 1),
    )
    return np.concatenate((class_ratios, np.sqrt(class_ratios), text_stats))


def _extract_features(texts: pa.Array) -> Columns:
    compressor = zstandard.ZstdCompressor(level=1)
    features = []
    for text in texts.cast(pa.binary()).to_pylist():
        if not text or text.isspace():
            features.append(None)
            continue
        num_blocks = math.ceil(len(text) / BLOCK_BYTES)
        blocks = (
            text[len(text) * i // num_blocks : len(text) * (i + 1) // num_blocks]
            for i in range(num_blocks)
        )
        total = sum(_block_features(block, compressor) for block in blocks)
        features.append((total / num_blocks).astype(np.float32))
    return {"features": features}


def with_features(docs_df: DataFrame) -> DataFrame:
    """Add `features` (character distribution, word length and repetition), null for blank texts."""
    return with_text_metrics(docs_df, _extract_features, "features array<float>")


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit by Newton's method on standardised features, with a standard normal prior per weight."""
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    design_matrix = np.column_stack(((features - mean) / scale, np.ones(len(features))))
    weights = np.zeros(NUM_FEATURES + 1)
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(design_matrix @ weights / 2)
        hessian = (design_matrix.T * (probs * (1 - probs))) @ design_matrix + np.eye(
            NUM_FEATURES + 1
        )
        step = np.linalg.solve(hessian, design_matrix.T @ (probs - labels) + weights)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    coefficients = weights[:-1] / scale
    return np.append(coefficients, weights[-1] - coefficients @ mean)


def fit_classifier(examples_df: DataFrame, sample_size: int) -> list[float]:
    """Fit on (`doc_id`, `features`, `is_good`) and return the feature weights, then the intercept.

    At most `sample_size` examples are used, sampled by a hash of their values. If there are no
    examples, all weights are 0.
    """
    hashed_df = examples_df.select(
        "features", "is_good", draw(*examples_df.columns).alias("draw")
    )
    hashed_df, totals = store(hashed_df)
    fraction = 1.5 * sample_size / max(totals["rows"], 1)
    sample = (
        hashed_df.filter(F.col("draw") < fraction)
        .orderBy("draw")
        .limit(sample_size)
        .toArrow()
    )
    if not sample.num_rows:
        return [0.0] * (NUM_FEATURES + 1)
    features = (
        unnest(sample["features"])[0].reshape(-1, NUM_FEATURES).astype(np.float64)
    )
    return _fit_logistic_regression(features, numbers(sample["is_good"])).tolist()


def log_odds(weights: Sequence[float]) -> Column:
    """Return the classifier's log odds that a document is good, given its `features` column."""
    terms = [
        f"{weight!r}D * features[{index}]" for index, weight in enumerate(weights[:-1])
    ]
    return F.expr(" + ".join((*terms, f"{weights[-1]!r}D")))
