"""Test URL parsing, rule matching and classification of unseen sites. All URLs are synthetic."""

import re

import pytest

from heftcast.llm.queries import URL_RULES
from heftcast.llm.url_filter import Rule, fit_url_model, classify_urls
from heftcast.session import create_local_df
from tests.llm.corpus import generate_text
from tests.support import get_physical_plan

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def labelled_url(seed):
    site, page = generate_text(seed, 2).split()
    urls = [
        f"{site}-casino.test/{page}",
        f"{site}.test/pills/{page}",
        f"{site}.test/news/{page}",
    ]
    return f"https://{urls[min(seed % 4, 2)]}", seed % 4 < 2


def classify_test_urls(spark, model, urls, rules=()):
    pages_df = create_local_df(spark, list(enumerate(urls)), "page_id long, url string")
    pages_df = pages_df.selectExpr(
        "*", "1 AS host", "2 AS features", "3 AS key"
    ).repartition(2)
    return classify_urls(pages_df, model, rules).orderBy("page_id")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *map(labelled_url, range(160)),
        labelled_url(0),
        (None, True),
        ("http://a.test", None),
    ]
    return fit_url_model(create_local_df(spark, rows, LABELLED_URLS_SCHEMA))


def test_classifies_unseen_sites_by_host_and_path(spark, model):
    urls, expected_blocked = zip(*map(labelled_url, range(500, 580)))
    result_df = classify_test_urls(spark, model, urls)
    assert (
        tuple(row.verdict == "block" for row in result_df.collect()) == expected_blocked
    )
    assert not re.search("Python|Arrow|Join", get_physical_plan(result_df))


def test_parses_urls_and_applies_longest_matching_rule(spark, model):
    expected = {
        "https://Casino.COM/x?y#z": ("casino.com", "/x", "com/"),
        "http://example.com/en/1": ("example.com", "/en/1", "example.com/en/"),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com": ("example.com", "", None),
        "http://a.net?to=/es/": ("a.net", "", None),
        "http://a.net:80/es/": ("a.net:80", "/es/", None),
        "://Ä.net/fr/x://y\n": ("Ä.net", "/fr/x://y\n", "net/fr/"),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
        f"http://a.net/es/{'é' * 200_000}": (
            "a.net",
            f"/es/{'é' * 200_000}",
            "net/es/",
        ),
    }
    rows = classify_test_urls(spark, model, expected, URL_RULES).collect()
    assert [(row.host, row.path, row.rule) for row in rows] == list(expected.values())
    assert [row.verdict for row in rows[:3]] == ["allow", "block", "allow"]
    assert rows[0].block_probability > 0.5 and all(row.verdict for row in rows)


def test_model_fit_without_labels_allows_all_urls(spark):
    untrained_model = fit_url_model(create_local_df(spark, [], LABELLED_URLS_SCHEMA))
    assert (
        classify_test_urls(spark, untrained_model, ["http://casino.test/"] * 2)
        .filter("verdict = 'allow'")
        .count()
        == 2
    )
    assert classify_test_urls(spark, untrained_model, []).isEmpty()


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError):
        Rule("maybe", "example.com")
