import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from tests.llm.corpora import collect_by_key, with_conflicting_columns, words
from tradewatch.llm import queries
from tradewatch.llm.joins import draw
from tradewatch.llm.url_filter import ALLOW, BLOCK, Rule, apply_rules, filter_urls

# All URLs in this module are synthetic.
RULES = (Rule(ALLOW, "good.example"), Rule(BLOCK, "bad.example"))


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def log_likelihood(url, examples, order):
    """Compute the mean per-character log-likelihood using Witten-Bell interpolation."""

    def extract_ngrams(text):
        padded = "\x02" * order + text + "\x03"
        return [(padded[n - order : n], padded[n]) for n in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, character in (
        ngram for example in examples for ngram in extract_ngrams(example)
    ):
        for depth in range(order + 1):
            counts_by_context[context[order - depth :]][character] += 1
    total = 0.0
    for context, character in extract_ngrams(url):
        prob = 1 / 256
        for depth in range(order + 1):
            if counts := counts_by_context[context[order - depth :]]:
                prob = (counts[character] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        total += math.log(prob)
    return total / (len(url) + 1)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "HTTPS://WWW.Example.ORG/en/12?x=/es/": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
        ),
        "http://example.org/en/2#a": ("example.org", "/en/2", "org/"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://example.org?/es/": ("example.org", "", None),
        "http://com/de/x://y": ("com", "/de/x://y", "com/de/"),
        "http://a.com:80/fr/": ("a.com:80", "/fr/", None),
        "http://É.com/FR/\nx": ("É.com", "/FR/\nx", None),
        "example.org/es/": ("", "", None),
        None: ("", "", None),
    }
    actual = collect_by_key(
        apply_rules(make_pages_df(spark, cases), queries.URL_RULES), "page_id"
    )
    assert [actual[n][2:5] for n in range(len(cases))] == list(cases.values())
    tied_rules = (Rule(ALLOW, "a.b", "/"), Rule(BLOCK, "b", "/cd"))
    assert (
        apply_rules(make_pages_df(spark, ["x://a.b/cd"]), tied_rules).first().ruling
        == BLOCK
    )


def test_scores_match_reference_ngram_model(spark):
    allowed = [f"https://good.example/{word}" for word in words(1, 25)] * 2
    blocked = [f"http://bad.example/{n * 7919}.php" for n in range(25)]
    urls = [*allowed, *blocked, "", None, "http://ü.example/😀\n"]
    urls.append("http://long.example/" + "ab" * 20_000)
    pages = with_conflicting_columns(
        make_pages_df(spark, urls), "host", "gram", "row", "score"
    )
    actual = collect_by_key(
        filter_urls(pages, RULES, order=3, held_out_share=0), "page_id"
    )
    for n, url in enumerate(urls):
        expected = log_likelihood(url or "", allowed, 3) - log_likelihood(
            url or "", blocked, 3
        )
        assert actual[n].score == pytest.approx(expected)


def test_unmatched_urls_are_classified_by_ngram_model(spark):
    def make_article_url(host, n):
        return f"https://{host}/articles/{'-'.join(words(n, 3))}.html"

    def make_spam_url(host, n):
        return f"http://casino{n}.{host}/WIN.php?id={n * 104_729}&bonus={n}"

    urls = [make_article_url("good.example", n) for n in range(150)]
    urls += [make_spam_url("bad.example", n) for n in range(150)] + [
        make_spam_url("good.example", 1)
    ]
    urls += [
        make_url("new.example", n)
        for n in range(500, 520)
        for make_url in (make_article_url, make_spam_url)
    ]
    result = filter_urls(make_pages_df(spark, urls), RULES)
    verdicts = [row.verdict for row in result.orderBy("page_id").collect()]
    assert verdicts == [ALLOW] * 150 + [BLOCK] * 150 + [ALLOW] + [ALLOW, BLOCK] * 20


def test_falls_back_to_rules_when_a_class_has_no_examples(spark):
    rows = [(None, "http://bad.example/"), (1, "http://other/"), (1, "http://other/")]
    actual = filter_urls(
        spark.createDataFrame(rows, "page_id long, url string"), RULES
    ).collect()
    verdicts = Counter((row.page_id, row.verdict, row.allow_chance) for row in actual)
    assert verdicts == {(None, BLOCK, None): 1, (1, ALLOW, None): 2}
    assert filter_urls(make_pages_df(spark, []), []).collect() == []


def test_predicts_held_out_rule_labels_on_large_sample(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    held_out_df = queries.read(spark, data_dir, "pages").filter(draw("url") < 0.2)
    matched_df = queries.url_verdicts(spark, data_dir).filter("rule IS NOT NULL")
    is_correct = "(allow_chance >= 0.5) = (verdict = 'allow')"
    assert (
        matched_df.join(held_out_df, "page_id")
        .selectExpr(f"avg(int({is_correct}))")
        .first()[0]
        > 0.95
    )
