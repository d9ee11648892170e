import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    collect_by_key,
    generate_text,
    with_conflicting_columns,
    words,
)
from tradewatch.llm import queries
from tradewatch.llm.quality import drop_rejected, score_quality, extract_host_and_path

DOCS_SCHEMA = "doc_id long, text string, url string"
LABELS_SCHEMA = "doc_id long, quality int"
BORDERLINE_TEXT = "Click here"


def generate_spam(seed: int) -> str:
    """Generate one of three kinds of synthetic spam, depending on the seed."""
    spam_words = words(seed, 60)
    return (
        "!! ".join(spam_words).upper(),
        "$$$ ".join(spam_words),
        f"{spam_words[0]} " * 60,
    )[seed % 3]


def run_quality_scoring(spark, rows, labels):
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "host", "path", "features", "quality"
    )
    return docs, score_quality(
        docs,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        *extract_host_and_path("url"),
    )


@pytest.fixture(scope="module")
def sites(spark):
    """Return scores of probe documents (mostly borderline text) on synthetic sites, keyed by host/path."""
    rng, rows, labels = random.Random(0), [], []
    good_rates = {"good/a": 1, "good/b": 0.95, "bad/a": 0, "bad/b": 0.05}
    good_rates |= {"mixed/a": 0.9, "mixed/b": 0.1}
    for site, good_rate in good_rates.items():
        for _ in range(60):
            n, is_good = len(rows), rng.random() < good_rate
            rows.append(
                (
                    n,
                    generate_text(n, 80) if is_good else generate_spam(n),
                    f"https://{site}/{n}",
                )
            )
            labels += [(n, int(is_good))] * (n % 2)
    for n in range(1000, 1020):
        rows.append((n, BORDERLINE_TEXT, f"https://other/a/{n}"))
        labels.append((n, n % 2))
    probes = {
        site: BORDERLINE_TEXT for site in (*good_rates, "good/new", "bad/new", "new/a")
    }
    probes |= {"bad/a/prose": generate_text(7, 20_000), "good/a/junk": generate_spam(3)}
    rows += [
        (-n, text, f"https://{site}/x")
        for n, (site, text) in enumerate(probes.items(), 1)
    ]
    scores_by_id = collect_by_key(run_quality_scoring(spark, rows, labels)[1], "doc_id")
    return {site: scores_by_id[-n] for n, site in enumerate(probes, 1)}


def test_path_prior_decides_borderline_documents(sites):
    assert 0.3 < sites["good/a"].doc_score == sites["bad/a"].doc_score < 0.7
    assert sites["good/a"].kept and sites["mixed/a"].kept
    assert not sites["bad/a"].kept and not sites["mixed/b"].kept


def test_sparse_site_priors_shrink_to_parent_prior(sites):
    assert sites["good/new"].path_prior == pytest.approx(sites["good/new"].host_prior)
    assert sites["good/new"].host_prior > 0.9 and sites["bad/new"].host_prior < 0.1
    assert sites["new/a"].quality == pytest.approx(sites["new/a"].doc_score)


def test_confident_document_score_overrides_site_prior(sites):
    assert sites["bad/a/prose"].kept and not sites["good/a/junk"].kept


def test_handles_null_blank_and_duplicate_rows(spark):
    rows = [
        (n, generate_spam(n) if n % 2 else generate_text(n, 50), None)
        for n in range(40)
    ]
    labels = [(n, 1 - n % 2) for n in range(30)] + [
        (0, 1),
        (31, None),
        (None, 1),
        (777, 0),
    ]
    rejected_rows = [
        (50, None, "x"),
        (51, "", None),
        (52, " \n", None),
        (None, generate_spam(1), None),
    ]
    accepted_rows = [rows[0], (None, generate_text(1, 50), None)]
    docs, scores = run_quality_scoring(
        spark, rows + rejected_rows + accepted_rows, labels
    )
    assert (
        scores.count() == 46
        and scores.filter("doc_id >= 50 AND quality = 0").count() == 3
    )
    filtered_df = drop_rejected(docs, scores)
    assert filtered_df.columns == docs.columns
    assert Counter(row[:3] for row in filtered_df.collect()) == Counter(
        rows[::2] + accepted_rows
    )


def test_handles_empty_labels_or_documents(spark):
    _, scores = run_quality_scoring(
        spark, [(1, "some text", None), (2, None, None)], []
    )
    assert {row.doc_id: row.quality for row in scores.collect()} == {1: 1.0, 2: 0.0}
    assert run_quality_scoring(spark, [], [(1, 1)])[1].collect() == []


def test_predicts_held_out_labels_on_sample_data(spark, sample_dir):
    docs, labels = (
        queries.read(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scores = score_quality(
        docs, labels.filter("doc_id % 3 > 0"), *queries.DOCUMENT_SITE
    )
    held_out_df = scores.select("doc_id", "kept").join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    assert held_out_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.97
