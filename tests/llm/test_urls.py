"""All URLs in these tests are synthetic."""

import re

import pytest

from skytally.llm.queries import URL_RULES
from skytally.llm.web.urls import UrlModel, UrlRule, fit_url_model, with_url_verdicts
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.inspecting import get_query_plan
from tests.llm.corpus import prose, with_conflicting_columns

BLOCK_ALL_MODEL = UrlModel(5.0, [0.0] * 8)


def pages(spark, urls):
    return make_df(spark, "url string", [(url,) for url in urls]).coalesce(2)


def make_labelled_urls(spark, rows):
    return make_df(spark, "url string, blocked boolean", rows).coalesce(2)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/fr/" + "é" * 200_000
    expected = [
        (
            "https://Blog.EXAMPLE.org/es/1?x=/de/#y",
            "blog.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("x://org/", "org", "/", "org/", "allow"),
        ("http://example.org?to=http://a.com/fr/", "example.org", "", None, "block"),
        ("http://example.org:80/", "example.org:80", "/", None, "block"),
        ("http://É.a.com/de/\nx", "É.a.com", "/de/\nx", "com/de/", "block"),
        ("http://a.com" + long_path, "a.com", long_path, "com/fr/", "allow"),
        ("file:///fr/", "", "/fr/", None, "block"),
        ("example.org/", "", "", None, "block"),
        ("", "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    input_df = with_conflicting_columns(
        pages(spark, [row[0] for row in expected]), "host", "Verdict"
    )
    verdicts_df = with_url_verdicts(input_df, BLOCK_ALL_MODEL, URL_RULES).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert_rows_equal(verdicts_df, expected)
    assert not re.search("Python|Arrow|Exchange", get_query_plan(verdicts_df, "simple"))


def test_block_rule_wins_ties_and_invalid_verdict_is_rejected(spark):
    rules = [UrlRule("allow", "a.com", "/"), UrlRule("block", "com", "/xy")]
    verdicts_df = with_url_verdicts(
        pages(spark, ["http://a.com/xy"]), UrlModel(-5.0, [0.0]), rules
    )
    assert_rows_equal(verdicts_df.select("rule", "verdict"), [("com/xy", "block")])
    with pytest.raises(ValueError, match="allow or block"):
        UrlRule("maybe", "com")


def test_model_blocks_unseen_hosts_similar_to_blocked_hosts(spark):
    def make_url(seed, prefix=""):
        return f"https://{prefix}{prose(seed, 1).strip('.,')}.example.com/en/{seed}"

    training_rows = [(make_url(seed), False) for seed in range(300)]
    training_rows += [
        (make_url(seed, prefix), True)
        for seed in range(300, 330)
        for prefix in ("casino-", "cheap-pills.")
    ]
    training_rows += [(None, True), (make_url(0), None), training_rows[0]]
    model = fit_url_model(
        make_labelled_urls(spark, training_rows), max_examples_per_label=200
    )
    expected = [(make_url(seed), "allow") for seed in range(500, 560)]
    expected += [
        (make_url(600, "casino-royal."), "block"),
        (make_url(601, "cheap-pillsnow."), "block"),
    ]
    assert_rows_equal(
        with_url_verdicts(pages(spark, dict(expected)), model).select("url", "verdict"),
        expected,
    )


def test_handles_empty_training_data_and_empty_input(spark):
    untrained_model = fit_url_model(make_labelled_urls(spark, []))
    assert_rows_equal(
        with_url_verdicts(pages(spark, ["http://a.com/"]), untrained_model).select(
            "verdict"
        ),
        [("allow",)],
    )
    assert with_url_verdicts(pages(spark, []), untrained_model).collect() == []
