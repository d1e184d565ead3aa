"""Tests for URL rules and the language model's log-likelihood ratio. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest

from priceloom.llm import corpus, queries
from priceloom.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    classify_urls,
    log_likelihood_ratios,
)
from tests.llm.helpers import (
    assert_built_in_only,
    collect_by_key,
    make_df,
    read_sample_rows,
    with_clashing_columns,
)

PAGE_SCHEMA = "page_id LONG, url STRING"


def reference_log_ratio(labeled_urls, url, max_order, min_context_count):
    def extract_ngrams(text):
        padded = "\x02" * max_order + text + "\x03"
        return [
            [(padded[i - k : i], padded[i]) for k in range(max_order + 1)]
            for i in range(max_order, len(padded))
        ]

    counts = defaultdict(Counter)
    for text, verdict in labeled_urls:
        for context, character in (
            ngram for ngrams in extract_ngrams(text) for ngram in ngrams
        ):
            counts[verdict, context][character] += 1

    def log_probability(ngrams, verdict):
        probability = 1 / 256
        for context, character in ngrams:
            char_counts = counts[verdict, context]
            if (
                char_counts
                and counts[ALLOW, context].total() + counts[BLOCK, context].total()
                >= min_context_count
            ):
                probability = (
                    char_counts[character] + len(char_counts) * probability
                ) / (char_counts.total() + len(char_counts))
        return math.log(probability)

    return sum(
        log_probability(ngrams, BLOCK) - log_probability(ngrams, ALLOW)
        for ngrams in extract_ngrams(url)
    ) / len(extract_ngrams(url))


def test_ratios_match_reference_witten_bell_model(spark, as_if_large):
    rng = random.Random(7)
    alphabets = {ALLOW: "abc/", BLOCK: "bx😀/"}
    labeled_urls = [
        ("".join(rng.choices(alphabet, k=12)), verdict)
        for verdict, alphabet in alphabets.items()
        for _ in range(30)
    ]
    urls = ["abcabc", "x😀bx", "unseen\n", "", labeled_urls[0][0], "ab/" * 5000]
    model = fit_url_model(
        make_df(spark, labeled_urls, "url STRING, verdict STRING"),
        max_order=3,
        min_context_count=3,
    )
    ratios = dict(
        log_likelihood_ratios(
            make_df(spark, enumerate(urls), PAGE_SCHEMA), model, "page_id"
        ).collect()
    )
    assert ratios == pytest.approx(
        {n: reference_log_ratio(labeled_urls, url, 3, 3) for n, url in enumerate(urls)},
        abs=1e-5,
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.COM/en/X?q=/#": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            BLOCK,
        ),
        "http://x.www.example.com/en/#a?b": (
            "x.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "x://net/fr/y://z\n": ("net", "/fr/y://z\n", "net/fr/", BLOCK),
        "http://example.com?/en/": ("example.com", "", None),
        "http://É.com:80/": ("É.com:80", "/", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = [*enumerate(cases), *enumerate(cases), (None, "http://a.com/")]
    result = classify_urls(
        with_clashing_columns(make_df(spark, rows, PAGE_SCHEMA)), corpus.URL_RULES
    ).collect()
    expected = dict(enumerate(cases.values())) | {None: ("a.com", "/", "com/", ALLOW)}
    assert len(result) == len(rows) and len(set(result)) == len(expected)
    for row in result:
        assert row[1 : 1 + len(expected[row.page_id])] == expected[
            row.page_id
        ] and row.verdict in (ALLOW, BLOCK)


def test_unmatched_urls_get_the_verdict_of_similar_labeled_urls(spark):
    rng = random.Random(8)
    words = {
        ALLOW: ["library", "science", "history", "garden"],
        BLOCK: ["jackpot", "xxbet", "pillz", "w1n-cash"],
    }

    def make_url(verdict, domain):
        return f"https://{rng.choice(words[verdict])}.{domain}/{rng.choice(words[verdict])}/{rng.randrange(999)}"

    expected = [ALLOW, BLOCK] * 20
    urls = [make_url(verdict, "open.test") for verdict in expected] + [
        make_url(v, f"{v}.test") for v in words for _ in range(150)
    ]
    rules = [Rule(verdict, f"{verdict}.test", "/") for verdict in words]
    result = collect_by_key(
        classify_urls(make_df(spark, enumerate(urls), PAGE_SCHEMA), rules), "page_id"
    )
    assert [
        (result[n]["rule"], result[n]["verdict"]) for n in range(len(expected))
    ] == [(None, v) for v in expected]


def test_defaults_to_allow_when_no_url_matches_a_rule(spark):
    assert (
        classify_urls(make_df(spark, [(1, "http://a.org/")], PAGE_SCHEMA), [])
        .first()
        .verdict
        == ALLOW
    )
    assert classify_urls(make_df(spark, [], PAGE_SCHEMA), corpus.URL_RULES).isEmpty()


def test_classifies_every_sample_page(spark, medium_dir):
    result = queries.url_verdicts(spark, medium_dir)
    assert_built_in_only(result)
    report = collect_by_key(result, "page_id")
    assert len(report) == len(read_sample_rows(medium_dir, "pages"))
    matched_rows = [row for row in report.values() if row["rule"]]
    assert sum(
        (row["block_probability"] > 0.5) == (row["verdict"] == BLOCK)
        for row in matched_rows
    ) > 0.8 * len(matched_rows)
