"""All URLs in this file are fictitious test data."""

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import prose, with_conflicting_columns
from tidelog.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls, train_url_model
from tidelog.session import create_local_dataframe

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
]


def make_pages(spark, urls):
    return with_conflicting_columns(
        create_local_dataframe(spark, enumerate(urls), "page_id long, url string")
    )


def labelled_url(no: int) -> tuple[str, bool]:
    site, folder, page = prose(no, 3).lower().strip(".").split()
    spam_urls = {
        0: f"https://{site}casino.example/{folder}",
        1: f"http://{site}.example/buy-pills/{page}",
    }
    return (
        spam_urls.get(no % 10, f"https://{site}.example/{folder}/{page}"),
        no % 10 in spam_urls,
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, False),
        ("https://a.example/", None),
        *[labelled_url(0)] * 50,
    ]
    return train_url_model(
        create_local_dataframe(
            spark,
            [*map(labelled_url, range(300)), *edge_case_rows],
            LABELLED_URLS_SCHEMA,
        )
    )


def test_model_classifies_unseen_hosts_and_paths(spark, model):
    urls, labels = zip(*map(labelled_url, range(1000, 1500)))
    predictions = (
        classify_urls(make_pages(spark, urls), model).sort("page_id").collect()
    )
    assert (
        sum(
            (row.verdict == BLOCK) != is_spam
            for row, is_spam in zip(predictions, labels)
        )
        <= 5
    )


def test_parses_urls_and_applies_longest_matching_rule(spark, model):
    cases = {
        "x://WWW.Example.COM/en/A?b=/#c": (
            "www.example.com",
            "/en/A",
            str(RULES[2]),
            ALLOW,
        ),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://bacasino.example.com/": ("bacasino.example.com", "/", "com/", ALLOW),
        "x://Ä.example/a\nb/c://d": ("Ä.example", "/a\nb/c://d", None, ALLOW),
        "http://bacasino.example?q=/en/": ("bacasino.example", "", None, BLOCK),
        "http://a.example/"
        + "ba" * 200_000: ("a.example", "/" + "ba" * 200_000, None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    actual = collect_sorted_rows(
        classify_urls(make_pages(spark, cases), model, RULES).drop("block_score")
    )
    assert actual == [
        (page_id, *expected) for page_id, expected in enumerate(cases.values())
    ]


def test_untrained_model_allows_all_urls_and_preserves_rows(spark):
    untrained_model = train_url_model(
        create_local_dataframe(spark, [], LABELLED_URLS_SCHEMA)
    )
    rows = [(None, "http://casino.example/")] * 2
    duplicates_df = create_local_dataframe(spark, rows, "page_id long, url string")
    assert (
        collect_sorted_rows(
            classify_urls(duplicates_df, untrained_model).select("verdict")
        )
        == [(ALLOW,)] * 2
    )
    assert classify_urls(make_pages(spark, []), untrained_model, RULES).count() == 0
