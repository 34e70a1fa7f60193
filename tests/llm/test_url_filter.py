"""Test URL filter rules and the classifier's held-out accuracy. All URLs are synthetic."""

import random

import pytest

from segmill.llm.queries import URL_RULES, classify_pages
from segmill.llm.url_filter import Rule, UrlClassifier, classify_urls
from segmill.runtime import create_local_df
from tests.llm.support import generate_text
from tests.support import get_physical_plan


def make_examples_table(spark, seeds):
    def make_example(seed):
        rng, (site, page) = random.Random(seed), generate_text(seed, 2).split()
        keyword = rng.choice(
            ["casino", "pills", "adtrack"]
            if seed % 3 == 0
            else ["news", "wiki", "shop"]
        )
        return (
            f"https://{site}-{keyword}.test/{page}"
            if seed % 2
            else f"http://{site}.test/{keyword}/{page}"
        ), seed % 3 == 0

    return create_local_df(
        spark,
        [*map(make_example, seeds), ("http://unlabelled.test/", None)],
        "url string, blocked boolean",
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return UrlClassifier.fit(make_examples_table(spark, range(900)), most_examples=600)


def test_classifies_unseen_urls_by_host_and_path(spark, classifier):
    classified_df = classify_urls(
        make_examples_table(spark, range(1000, 1400)).dropna(), [], classifier
    )
    assert "Exchange" not in get_physical_plan(classified_df)
    assert classified_df.filter("blocked = (verdict = 'block')").count() >= 392


def test_longest_matching_rule_overrides_classifier(spark):
    cases = [
        ("http://casino.COM/x?q=1", "casino.com", "/x", "com/", "allow"),
        (
            "https://a.example.com/en/1#top",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "https://m.WWW.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://net/fr/a\nb://c", "net", "/fr/a\nb://c", "net/fr/", "block"),
        ("http://news.com?next=/en/", "news.com", "", None, "allow"),
        ("http://É-casino.net:80/es/", "É-casino.net:80", "/es/", None, "block"),
        (
            "http://wiki.org/" + "wiki" * 100_000,
            "wiki.org",
            "/" + "wiki" * 100_000,
            None,
            "allow",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = create_local_df(
        spark,
        [(page_id, case[0]) for page_id, case in enumerate(cases)],
        "page_id bigint, url string",
    )
    classified_df = classify_pages(
        pages_df, make_examples_table(spark, range(600))
    ).drop("block_probability")
    assert sorted(classified_df.collect()) == [
        (page_id, *case[1:]) for page_id, case in enumerate(cases)
    ]


def test_blocks_on_tied_rules_keeps_duplicates_and_overwrites_conflicting_columns(
    spark, classifier
):
    urls_df = create_local_df(
        spark,
        [("http://a.test/b", 1, None, 7)] * 2,
        "url string, host int, verdict int, other int",
    )
    classified_df = classify_urls(
        urls_df, [Rule("allow", "a.test"), Rule("block", "a.test")], classifier
    )
    assert (
        classified_df.select("host", "verdict", "other").collect()
        == [("a.test", "block", 7)] * 2
    )


def test_untrained_classifier_allows_by_default_and_empty_input_returns_no_rows(spark):
    untrained_classifier = UrlClassifier.fit(make_examples_table(spark, []))
    classified_df = classify_urls(
        make_examples_table(spark, range(6)), URL_RULES, untrained_classifier
    )
    assert classified_df.select(
        "block_probability", "verdict"
    ).distinct().collect() == [(0.5, "allow")]
    assert (
        classify_urls(
            make_examples_table(spark, []).limit(0), URL_RULES, untrained_classifier
        ).collect()
        == []
    )
