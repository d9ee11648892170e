"""Word shingling, MinHash signatures, and executor-side candidate pair pruning and verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tradewatch.llm.arrays import (
    unpack_matrix,
    numbers,
    lengths_to_offsets,
    run_indices,
    pack_matrix,
)
from tradewatch.llm.components import to_star_edges
from tradewatch.llm.tasks import Batches, Columns, split_text_batches

SIGNATURE_TYPE = np.dtype("<u2")

_SHINGLES_PER_BATCH = 1024
_ODD_64 = np.uint64(0x9E3779B97F4A7C15)
_ODD_32 = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two documents are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent`. A pair is an LSH candidate if its signatures match in all
    `rows` of one of the `bands`; the defaults miss 3 in a million pairs at 80%, and far fewer above
    it. Signatures are then compared `batch` values at a time. A pair is pruned once its posterior
    probability of reaching `percent` falls below that batch's share of `miss_probability`.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5
    batch: int = 32
    miss_probability: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.rows, self.batch) < 1:
            raise ValueError("shingle_words, bands, rows and batch must be at least 1.")
        if not (0 < self.percent <= 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "percent must lie in (0, 100] and miss_probability in (0, 1)."
            )

    @cached_property
    def multipliers(self) -> np.ndarray:
        """One odd multiplier per signature value, each defining a permutation of shingle hashes."""
        rng = np.random.default_rng(self.seed)
        return rng.integers(2**32, size=self.bands * self.rows, dtype=np.uint32) | 1

    @cached_property
    def checkpoints(self) -> list[tuple[slice, int]]:
        """Each signature batch's slice and the minimum cumulative matches needed to avoid pruning.

        After m matches in n values, the posterior similarity under a uniform prior is
        Beta(m + 1, n - m + 1). Its mass above t is the probability of at most m successes in n + 1
        trials at rate t (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing", 2012).
        """
        t = self.percent / 100
        signature_length = self.bands * self.rows
        bounds = [*range(0, signature_length, self.batch), signature_length]
        batch_miss_probability = self.miss_probability / (len(bounds) - 1)
        checkpoints = []
        for start, n in pairwise(bounds):
            binomial_pmf = (
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches = sum(
                posterior < batch_miss_probability
                for posterior in accumulate(binomial_pmf)
            )
            checkpoints.append((slice(start, n), min_matches))
        return checkpoints


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `shingle_size`-word shingles.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_size`
    words produces a single shingle, and a text with no words produces none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    is_word = numbers(pc.binary_length(tokens.flatten())) > 0
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_hashes = word_hashes[numbers(encoded.indices)[is_word]]
    offsets = lengths_to_offsets(is_word)[numbers(tokens.offsets)]

    # Zero-pad each text so that shingles do not cross into the next one.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], shingle_size - 1), 0)
    hashes = np.zeros(max(len(padded) - shingle_size + 1, 0), np.uint64)
    for position in range(shingle_size):
        hashes += padded[position : position + len(hashes)]
        hashes *= _ODD_64
        hashes ^= hashes >> 29
    hash_sets = []
    for row, (start, stop) in enumerate(pairwise(offsets.tolist())):
        offset = start + row * (shingle_size - 1)
        shingles = np.sort(
            hashes[offset : offset + max(stop - start - shingle_size + 1, stop > start)]
        )
        hash_sets.append(
            np.concatenate((shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]))
        )
    return hash_sets


def minhash_signatures(
    hash_sets: list[np.ndarray], config: SimilarityConfig
) -> np.ndarray:
    """Return one signature row per shingle set: 16 bits of its minimum hash per permutation."""
    min_hashes = np.full(
        (len(hash_sets), len(config.multipliers)), 2**32 - 1, np.uint32
    )
    for row, shingles in zip(min_hashes, hash_sets):
        hashes = (shingles >> 32).astype(np.uint32)[:, None] | 1
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            permuted = hashes[start : start + _SHINGLES_PER_BATCH] * config.multipliers
            np.minimum(row, permuted.min(axis=0), out=row)
    return (min_hashes * _ODD_32 >> 16).astype(SIGNATURE_TYPE)


def compute_sketches(batches: Batches, config: SimilarityConfig) -> Iterator[Columns]:
    """Yield each document's shingle count, 128-bit shingle set digest and MinHash signature."""
    for batch in split_text_batches(batches, 1024 * 1024):
        hash_sets = shingle_sets(batch["text"], config.shingle_words)
        yield {
            "id": batch["id"],
            "text_hash": batch["text_hash"],
            "n_shingles": list(map(len, hash_sets)),
            "digest": list(map(xxhash.xxh3_128_digest, hash_sets)),
            "signature": pack_matrix(minhash_signatures(hash_sets, config)),
        }


def prune_candidates(
    tile: pa.RecordBatch, config: SimilarityConfig
) -> Iterator[Columns]:
    """Prune a tile's LSH candidate pairs by comparing signatures one batch of values at a time.

    Yields the documents in the remaining pairs, each with its index in the tile (`place`) and a
    bitmap of its higher-indexed candidates (`partners`). Skips pairs already in the same component.
    """
    tile = tile.sort_by("id")
    signatures = unpack_matrix(tile["signature"], SIGNATURE_TYPE)
    sizes, labels, blocks = (
        numbers(tile[name]) for name in ("n_shingles", "label", "block")
    )
    is_diagonal = tile["low"][0] == tile["high"][0]
    powers = np.cumprod([_ODD_64] * config.rows)
    band_hashes = signatures.reshape(len(tile), config.bands, config.rows) @ powers
    pair_mask = np.zeros((len(tile), len(tile)), bool)
    for row in range(len(tile) - 1):
        later_rows = slice(row + 1, None)
        min_sizes = np.minimum(sizes[later_rows], sizes[row])
        max_sizes = np.maximum(sizes[later_rows], sizes[row])
        is_eligible = (labels[later_rows] != labels[row]) & (
            is_diagonal | (blocks[later_rows] != blocks[row])
        )
        candidates = (
            row
            + 1
            + np.flatnonzero(
                is_eligible & (100 * min_sizes >= config.percent * max_sizes)
            )
        )
        candidates = candidates[
            (band_hashes[candidates] == band_hashes[row]).any(axis=1)
        ]
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in config.checkpoints:
            if len(candidates):
                matches += (
                    signatures[candidates, batch] == signatures[row, batch]
                ).sum(axis=1)
                candidates = candidates[matches >= min_matches]
                matches = matches[matches >= min_matches]
        pair_mask[row, candidates] = True
    paired_rows = np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1))
    if len(paired_rows):
        column_names = ("group", "low", "high", "id", "label")
        yield {name: numbers(tile[name])[paired_rows] for name in column_names} | {
            "place": paired_rows,
            "partners": pack_matrix(np.packbits(pair_mask[paired_rows], axis=1)),
        }


def _meets_jaccard_threshold(
    shingles: np.ndarray, candidate_sets: list[np.ndarray], percent: int
) -> np.ndarray:
    offsets = lengths_to_offsets(list(map(len, candidate_sets)))
    candidate_hashes = np.concatenate(candidate_sets)
    is_shared = (
        shingles[
            np.minimum(np.searchsorted(shingles, candidate_hashes), len(shingles) - 1)
        ]
        == candidate_hashes
    )
    intersection_sizes = np.bincount(
        run_indices(offsets)[is_shared], minlength=len(candidate_sets)
    )
    return 100 * intersection_sizes >= percent * (
        len(shingles) + np.diff(offsets) - intersection_sizes
    )


def verify_candidates(
    tile: pa.RecordBatch, config: SimilarityConfig
) -> Iterator[Columns]:
    """Verify a tile's candidates by exact Jaccard similarity and yield edges spanning the matches.

    Candidates are checked in batches of increasing size, skipping any that are already connected.
    """
    hash_sets = shingle_sets(tile["text"], config.shingle_words)
    pair_mask = np.unpackbits(unpack_matrix(tile["partners"], np.uint8), axis=1)
    pair_mask = pair_mask[:, numbers(tile["place"])]
    labels = numbers(tile["label"])
    merged_labels = labels.copy()
    for row, shingles in enumerate(hash_sets):
        pending = np.flatnonzero(pair_mask[row])
        batch_size = 2
        while len(pending := pending[merged_labels[pending] != merged_labels[row]]):
            batch, pending, batch_size = (
                pending[:batch_size],
                pending[batch_size:],
                8 * batch_size,
            )
            matched = batch[
                _meets_jaccard_threshold(
                    shingles, [hash_sets[index] for index in batch], config.percent
                )
            ]
            for label in set(merged_labels[matched].tolist()):
                merged_labels[merged_labels == label] = merged_labels[row]
    yield to_star_edges(labels, merged_labels)
