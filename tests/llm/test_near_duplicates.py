import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents_df,
    brute_force_components,
    with_conflicting_columns,
    words,
)
from tradewatch.llm import near_duplicates, queries
from tradewatch.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tradewatch.llm.shingles import SimilarityConfig, shingle_sets, minhash_signatures


def brute_force_groups(texts: dict[int, str | None], shingle_size: int) -> dict:
    shingles = {}
    for n, text in texts.items():
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingles[n] = {tuple(tokens[start : start + shingle_size]) for start in starts}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (intersection_size := len(shingles[a] & shingles[b]))
        and 100 * intersection_size
        >= 80 * (len(shingles[a]) + len(shingles[b]) - intersection_size)
    ]
    roots = brute_force_components(shingles, edges)
    return {n: (n, len(shingles[n]), roots[n], roots[n] == n) for n in shingles}


def apply_random_edits(
    original: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = rng.choice(("one", "two", f"word{rng.random()}"))
    return edited


def test_minhash_signatures_estimate_jaccard_similarity():
    pairs = [
        [" ".join(f"{n}w{k}" for k in range(a, a + 90)) for a in (0, 10)]
        for n in range(400)
    ]
    signatures = minhash_signatures(
        shingle_sets(pa.array(sum(pairs, [])), 1), SimilarityConfig()
    )
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert abs(
        match_rates.mean() - 0.8
    ) < 0.01 and match_rates.std() < 1.15 * math.sqrt(0.16 / 160)


def test_pruning_thresholds_match_posterior_probability():
    config = SimilarityConfig(miss_probability=1e-3)
    grid = np.linspace(0, 1, 200_001)
    for batch, min_matches in config.checkpoints:
        densities = [
            grid**m * (1 - grid) ** (batch.stop - m)
            for m in (min_matches - 1, min_matches)
        ]
        pruned_posterior, retained_posterior = (
            density[grid >= 0.8].sum() / density.sum() for density in densities
        )
        assert pruned_posterior < 1e-3 / len(config.checkpoints) <= retained_posterior


def test_handles_edge_case_texts_threshold_boundaries_and_transitive_matches(spark):
    rng, long_doc = random.Random(0), words(1, 40_000)
    unique_words = [f"w{n}" for n in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b",
        "a\nB",
        "b a",
        "É x",
        "é x",
        "a\u00a0b",
    ]
    texts += [
        " ".join(unique_words[:43]),
        " ".join(unique_words[:53]),
        " ".join(unique_words[:34]),
    ]
    texts += [
        " ".join(unique_words[start : start + 100]) for start in range(100, 300, 8)
    ]
    texts += map(
        " ".join,
        (
            long_doc,
            apply_random_edits(long_doc, 300, rng),
            long_doc[:20_000] + words(2, 20_000),
        ),
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "id", "kept", "signature"
    )
    actual = collect_by_key(
        group_near_duplicates(docs, SimilarityConfig(shingle_words=4)), "doc_id"
    )
    assert actual == brute_force_groups(dict(enumerate(texts)), 4)


def test_skewed_buckets_keep_all_edges(spark, spread_out, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 16)
    rng = random.Random(1)
    original = words(3, 120)
    footer = words(4, 60)
    texts = [apply_random_edits(original, rng.randint(1, 5), rng) for _ in range(250)]
    texts += [words(100 + n, rng.randint(4, 25)) + footer for n in range(150)]
    texts += [words(5, 30)] * 200
    rng.shuffle(texts)
    texts = [" ".join(text) for text in texts]
    actual = collect_by_key(
        group_near_duplicates(make_documents_df(spark, texts)), "doc_id"
    )
    assert actual == brute_force_groups(dict(enumerate(texts)), 5)


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (3, "a b"),
        (2, "A b"),
        (2, "A b"),
        (4, None),
        (5, None),
        (None, "a b"),
        (None, "a b"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "row", "place"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        None,
        2,
        4,
        5,
    ]


def test_handles_empty_input(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(
        queries.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    actual = collect_by_key(
        queries.near_duplicate_documents(spark, sample_dir), "doc_id"
    )
    assert actual == brute_force_groups(texts, 4)
