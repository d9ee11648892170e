"""Classify URLs as allowed or blocked by rules, falling back to models trained on rule matches.

Two character-level Markov models are trained, one on allowed URLs and one on blocked URLs. Each
interpolates all context lengths with Witten-Bell smoothing, so rarely observed contexts get less
weight. Only DataFrame operations are used; no Python runs on the executors.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewatch.llm.joins import draw, lookup_join, store
from tradewatch.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Rule:
    """An allow or block rule matching a host and its subdomains, with `path` as a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}.")

    @property
    def name(self) -> str:
        """The rule's display name, such as `example.org/news/`."""
        return self.host + self.path


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each page's `page_id`, `url`, `host`, `path`, and matching `rule` and `ruling`.

    The host extends from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path
    extends from there to the next `?` or `#`. Both are empty if the URL is null or has no `://`.
    The longest matching rule takes precedence; ties go to block rules.
    """
    url, url_pattern = (
        F.coalesce(F.col("url").cast("string"), F.lit("")),
        "://([^/?#]*)([^?#]*)",
    )
    raw_host = F.regexp_extract(url, url_pattern, 1)
    parsed = pages.select(
        "page_id",
        url.alias("url"),
        F.translate(raw_host, string.ascii_uppercase, string.ascii_lowercase).alias(
            "host"
        ),
        F.regexp_extract(url, url_pattern, 2).alias("path"),
    )
    host = F.concat(F.lit("."), "host")
    path = F.col("path")
    outcomes = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW, rule.name)
    ):
        outcome = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("ruling")
        )
        is_match = host.endswith(f".{rule.host}") & path.startswith(rule.path)
        outcomes.append(F.when(is_match, outcome))
    no_rule = F.lit(None).cast("struct<rule: string, ruling: string>")
    return parsed.withColumn("fit", F.coalesce(*outcomes, no_rule)).select(
        *parsed.columns, "fit.*"
    )


def _char_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Explode URLs into n-grams of length `order + 1`, one per character and end marker."""
    padded = F.concat(F.lit(_START * order), "url", F.lit(_END))
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    return urls.select("row", "taught", F.explode(ngrams).alias("gram"))


def _interpolation_weights(suffixes: DataFrame) -> DataFrame:
    """Compute each model's discounted probability (`own`) and backoff weight (`rest`) per suffix.

    A window partition has one row per character following a context, so its size is bounded by
    the alphabet.
    """
    suffix_counts = suffixes.groupBy("suffix").agg(
        F.count("*").alias("size"),
        *(F.sum(model).alias(model) for model in (ALLOW, BLOCK)),
    )
    window = Window.partitionBy(F.expr("left(suffix, length(suffix) - 1)"))
    weights = []
    for model in (ALLOW, BLOCK):
        num_types = F.count_if(F.col(model) > 0).over(window)
        total = F.sum(model).over(window) + num_types
        weights.append(
            F.coalesce(F.try_divide(model, total), F.lit(0.0)).alias(f"{model}_own")
        )
        weights.append(
            F.coalesce(F.try_divide(num_types, total), F.lit(1.0)).alias(
                f"{model}_rest"
            )
        )
    return suffix_counts.select("suffix", "size", *weights)


def _log_likelihood_ratios(ngrams: DataFrame, order: int) -> DataFrame:
    """Return each distinct n-gram's count (`size`) and allow-to-block log-likelihood ratio."""
    counts = materialize(
        ngrams.groupBy("gram").agg(
            F.count("*").alias("uses"),
            *(
                F.count_if(F.col("taught") == model).alias(model)
                for model in (ALLOW, BLOCK)
            ),
        )
    )
    suffixes = counts.selectExpr(
        "*", f"explode(sequence(0, {order})) AS depth"
    ).withColumn("suffix", F.expr("right(gram, depth + 1)"))

    def probability_sql(model: str) -> str:
        interpolated = f"{_UNSEEN_CHAR_PROBABILITY}D"
        for depth in range(order + 1):
            prob, backoff = (
                f"max(if(depth = {depth}, {model}_{n}, NULL))" for n in ("own", "rest")
            )
            interpolated = f"({prob} + {backoff} * {interpolated})"
        return interpolated

    return (
        lookup_join(
            suffixes.drop(ALLOW, BLOCK), _interpolation_weights(suffixes), "suffix"
        )
        .groupBy("gram")
        .agg(
            F.max("uses").alias("size"),
            F.expr(
                f"ln({probability_sql(ALLOW)}) - ln({probability_sql(BLOCK)}) AS log_ratio"
            ),
        )
    )


def _calibrated_probability(scored: DataFrame) -> Column:
    """Convert `score` to an allow probability, calibrated on held-out, rule-labelled URLs.

    The two classes' scores are modelled as Gaussians with a pooled variance, which gives a logistic
    curve. If either class has no held-out URLs, the raw score is used as the log odds.
    """
    held_out = scored.filter("ruling IS NOT NULL AND taught IS NULL").groupBy("ruling")
    moments = held_out.agg(F.count("*"), F.avg("score"), F.var_pop("score")).take(2)
    slope, intercept = 1.0, 0.0
    if len(moments) == 2:
        (_, n_allow, allow_mean, allow_var), (_, n_block, block_mean, block_var) = (
            sorted(moments)
        )
        pooled_var = (n_allow * allow_var + n_block * block_var) / (n_allow + n_block)
        slope = max(allow_mean - block_mean, 0.0) / max(pooled_var, _MIN_VARIANCE)
        intercept = math.log(n_allow / n_block) - slope * (allow_mean + block_mean) / 2
    return 1 / (1 + F.exp(-(slope * F.col("score") + intercept)))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    order: int = 4,
    min_probability: float = 0.5,
    held_out_share: float = 0.2,
) -> DataFrame:
    """Classify each `url` in `pages` by rule (see `apply_rules`), falling back to the models.

    The models use up to `order` characters of context. They are trained on the URLs that match a
    rule, except for a `held_out_share` fraction reserved for calibration.

    Returns one row per page: `page_id`, `host`, `path`, `rule` (or null), `verdict`, `score` (the
    mean log-likelihood ratio per character) and `allow_chance`. A URL that matches no rule is
    blocked if `allow_chance` is below `min_probability`.

    Null URLs are treated as empty. If either model has no training examples, `allow_chance` is
    null and unmatched URLs are allowed. Rows are not deduplicated, null ids are preserved, and
    other columns are ignored.
    """
    urls, train_counts = store(
        apply_rules(pages, rules).select(
            "*",
            F.when(draw("url") >= held_out_share, F.col("ruling")).alias("taught"),
            F.monotonically_increasing_id().alias("row"),
        ),
        **{model: f"count_if(taught = '{model}')" for model in (ALLOW, BLOCK)},
    )
    ngrams = _char_ngrams(urls, order)
    ratios = lookup_join(
        ngrams.drop("taught"), _log_likelihood_ratios(ngrams, order), "gram"
    )
    scores = ratios.groupBy("row").agg(F.avg("log_ratio").alias("score"))
    scored = materialize(urls.drop("url").join(scores, "row"))
    has_both_classes = train_counts[ALLOW] and train_counts[BLOCK]
    allow_prob = (
        _calibrated_probability(scored)
        if has_both_classes
        else F.lit(None).cast("double")
    )
    prediction = F.when(allow_prob < min_probability, BLOCK).otherwise(ALLOW)
    return scored.select(
        *(
            "page_id",
            "host",
            "path",
            "rule",
            F.coalesce("ruling", prediction).alias("verdict"),
        ),
        *("score", allow_prob.alias("allow_chance")),
    )
