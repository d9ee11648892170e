"""A quality filter that combines a per-document classifier score with site-level priors.

It uses a hierarchical empirical Bayes model. The rate of good documents under a path follows a
beta distribution centred on the host's rate, which in turn follows one centred on the corpus rate.
Prior strengths are estimated from the corpus by the method of moments. Sites with few documents
are therefore shrunk towards the parent level, while large sites are dominated by their own data.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.joins import lookup_join, store, anti_join
from tradewatch.llm.quality_features import fit_classifier, log_odds, with_features
from tradewatch.llm.tasks import small_transfers
from tradewatch.workspace import materialize

# Clip priors this far from 0 and 1 so that strong document-level evidence always overrides them.
PRIOR_BOUND = 0.01
MAX_PRIOR_STRENGTH = 1e6


@dataclass(frozen=True)
class Priors:
    """The corpus-wide rate of good documents and each level's prior strength as a pseudo-count."""

    rate: float
    host_strength: float
    path_strength: float


def extract_host_and_path(url_col: str) -> tuple[Column, Column]:
    """Extract the host and top-level directory from a URL column, for corpora that have one."""
    pattern = r"://([^/?#]*)(/[^/?#]*/)?"
    return F.lower(F.regexp_extract(url_col, pattern, 1)), F.regexp_extract(
        url_col, pattern, 2
    )


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _prior_log_odds(rate: Column) -> Column:
    rate = F.least(F.greatest(rate, F.lit(PRIOR_BOUND)), F.lit(1 - PRIOR_BOUND))
    return F.log(rate / (1 - rate))


def _estimate_prior_strength(
    between: float, freedom: float, weight: float, variance: float
) -> float:
    """Estimate the strength of a beta prior from the overdispersion between groups.

    With intraclass correlation r, the between-group sum of squares `between` has expectation
    variance * (freedom + r * (weight - freedom)), and the strength is 1 / r - 1.
    """
    excess = between - freedom * variance
    max_excess = (weight - freedom) * variance
    if excess <= 1e-9 or max_excess <= 1e-9:
        return MAX_PRIOR_STRENGTH
    return min(max(max_excess / excess - 1, 1.0), MAX_PRIOR_STRENGTH)


def _estimate_priors(path_totals: dict, host_totals: dict) -> Priors:
    num_docs = path_totals["documents"]
    if not num_docs:
        return Priors(0.5, MAX_PRIOR_STRENGTH, MAX_PRIOR_STRENGTH)
    corpus_fit = path_totals["good"] ** 2 / num_docs
    host_strength = _estimate_prior_strength(
        between=host_totals["fit"] - corpus_fit,
        freedom=host_totals["rows"] - 1,
        weight=num_docs - host_totals["squared_sizes"] / num_docs,
        variance=(path_totals["squares"] - corpus_fit) / max(num_docs - 1, 1),
    )
    path_strength = _estimate_prior_strength(
        between=path_totals["fit"] - host_totals["fit"],
        freedom=path_totals["rows"] - host_totals["rows"],
        weight=num_docs - host_totals["typical_path_sizes"],
        variance=(path_totals["squares"] - host_totals["fit"])
        / max(num_docs - host_totals["rows"], 1),
    )
    return Priors(path_totals["good"] / num_docs, host_strength, path_strength)


def _compute_site_stats(scored_df: DataFrame) -> tuple[DataFrame, Priors]:
    """Return per-path stats (`size`, expected `good`, leave-one-out `host_prior`) and the priors."""
    paths_df, path_totals = store(
        scored_df.groupBy("host", "path").agg(
            F.count("*").alias("documents"),
            F.sum("doc_score").alias("good"),
            F.sum(F.col("doc_score") ** 2).alias("squares"),
        ),
        documents="sum(documents)",
        good="sum(good)",
        squares="sum(squares)",
        fit="sum(good * good / documents)",
    )
    hosts_df, host_totals = store(
        paths_df.groupBy("host").agg(
            F.count("*").alias("size"),
            F.sum("documents").alias("host_documents"),
            F.sum("good").alias("host_good"),
            F.sum(F.col("documents") ** 2).alias("squared_sizes"),
        ),
        fit="sum(host_good * host_good / host_documents)",
        squared_sizes="sum(pow(host_documents, 2))",
        typical_path_sizes="sum(squared_sizes / host_documents)",
    )
    priors = _estimate_priors(path_totals, host_totals)
    smoothed_good = (
        F.col("host_good") - F.col("good") + priors.host_strength * priors.rate
    )
    smoothed_total = F.col("host_documents") - F.col("documents") + priors.host_strength
    site_stats_df = lookup_join(paths_df, hosts_df, "host").select(
        "path",
        F.col("documents").alias("size"),
        "good",
        (smoothed_good / smoothed_total).alias("host_prior"),
    )
    return site_stats_df, priors


def score_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
    sample_size: int = 20_000,
) -> DataFrame:
    """Score the quality of documents (`doc_id`, `text`) grouped by `host` and then by `path`.

    The document classifier is fitted on at most `sample_size` documents with a `quality` of 0 or 1
    in `labels_df`. Site statistics cover all documents and are pre-aggregated before any shuffle.

    Returns one row per input row:
    - `doc_id`, plus `text_hash` to distinguish rows with duplicate or null ids;
    - `doc_score`, the probability that the document is good based on its text alone;
    - `host_prior`, the host's posterior given its other paths;
    - `path_prior`, the path's posterior given `host_prior` and the path's other documents;
    - `quality`, the probability after replacing the corpus prior with `path_prior`;
    - `kept`, whether `quality` is at least `threshold`.

    Null, empty or blank texts have quality 0. Null hosts are grouped together, as are null paths.
    Duplicate rows are each counted, and null labels are ignored. If there are no labels, every
    non-blank text has quality 1. Other columns are ignored.
    """
    host_key = F.xxhash64(host)
    keyed_df = docs_df.select(
        "doc_id",
        "text",
        F.xxhash64("text").alias("text_hash"),
        host_key.alias("host"),
        F.xxhash64(host_key, path).alias("path"),
    )
    with small_transfers(docs_df.sparkSession):
        features_df = materialize(with_features(keyed_df).drop("text"))
    valid_labels_df = labels_df.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "quality = 1 AS is_good"
    )
    examples_df = features_df.filter("features IS NOT NULL").select(
        "doc_id", "features"
    )
    weights = fit_classifier(
        examples_df.join(valid_labels_df.distinct(), "doc_id"), sample_size
    )
    doc_log_odds = log_odds(weights) if any(weights) else F.lit(float("inf"))
    scored_df = features_df.withColumn(
        "evidence",
        F.when(F.col("features").isNotNull(), doc_log_odds).otherwise(float("-inf")),
    ).withColumn("doc_score", _sigmoid(F.col("evidence")))

    site_stats_df, priors = _compute_site_stats(scored_df)
    smoothed_good = (
        F.col("good") - F.col("doc_score") + priors.path_strength * F.col("host_prior")
    )
    prior_shift = _prior_log_odds(F.col("path_prior")) - _prior_log_odds(
        F.lit(priors.rate)
    )
    return (
        lookup_join(scored_df, site_stats_df, "path")
        .withColumn(
            "path_prior", smoothed_good / (F.col("size") - 1 + priors.path_strength)
        )
        .withColumn("quality", _sigmoid(F.col("evidence") + prior_shift))
        .select(
            "doc_id", "text_hash", "doc_score", "host_prior", "path_prior", "quality"
        )
        .withColumn("kept", F.col("quality") >= threshold)
    )


def drop_rejected(docs_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Drop documents rejected in `scores_df` (from `score_quality`), leaving the rest unchanged."""
    rejected_df = scores_df.filter("NOT kept").select("doc_id", "text_hash").distinct()
    return anti_join(
        docs_df, rejected_df, docs_df["doc_id"], F.xxhash64(docs_df["text"])
    )
