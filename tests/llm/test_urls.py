"""Tests for URL rules and path templates. All URLs are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from marketlake.llm import jobs, urls
from marketlake.llm.urls import UrlRule
from tests.llm.corpus import (
    collect_by_id,
    get_executed_plan,
    generate_words,
    with_conflicting_columns,
)
from tests.support import rows

RULES = list(map(UrlRule.parse, jobs.URL_RULES))


def make_pages_df(spark, *labelled_urls: tuple[str | None, bool | None]):
    records = [(page_id, *page) for page_id, page in enumerate(labelled_urls)]
    return spark.createDataFrame(records, "page_id long, url string, bad boolean")


def classify_urls(pages_df, rules=(), training_df=None):
    templates = urls.learn_templates(training_df or pages_df, F.col("bad"))
    return urls.with_url_verdicts(pages_df, rules, templates)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "HTTP://A.Example.COM/en/X?q=/#f": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "x://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://example.com?to=x://net/es/": ("example.com", "", None, "allow"),
        "x://net/es/a\nb#c": ("net", "/es/a\nb", "net/es/", "block"),
        "x://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
        "x://h.org" + "/ab" * 100_000: ("h.org", "/ab" * 100_000, None, "allow"),
    }
    pages_df = make_pages_df(spark, *[(url, None) for url in [*expected] * 2])
    result_df = classify_urls(
        with_conflicting_columns(pages_df, "host", "shape", "template", "rule"), RULES
    )
    actual = collect_by_id(result_df, "host", "path", "rule", "verdict", key="page_id")
    assert actual == [*expected.values()] * 2


def test_block_rule_takes_precedence_at_equal_length(spark):
    rules = [UrlRule("allow", "a.org", "/"), UrlRule("block", "org", "/ab")]
    assert rows(
        classify_urls(make_pages_df(spark, ("x://a.org/abc", None)), rules), "verdict"
    ) == [("block",)]
    with pytest.raises(ValueError, match="allow or block"):
        urls._match_longest_rule(F.lit(""), F.lit(""), [UrlRule("deny", "org", "/")])


def test_merges_variable_and_similar_paths_and_blocks_bad_templates(spark):
    slugs = sorted(set(generate_words(30, 1)))
    labelled_urls = [
        (f"x://a.org/{section}/{n}", n == 0)
        for section in ("news", "sport")
        for n in range(30)
    ]
    labelled_urls += [(f"x://b.org/tag/{slug}/page/2", True) for slug in slugs]
    labelled_urls += [(f"x://b.org/post/{slug}", False) for slug in slugs * 3]
    labelled_urls += [
        (f"x://b.org/file/{n:032x}.pdf", None) for n in range(10**30, 10**30 + 9)
    ]
    labelled_urls += [
        ("x://b.org/tag/unlabelled/page/9/", None),
        ("x://c.org/once", True),
    ]
    counts_df = (
        classify_urls(make_pages_df(spark, *labelled_urls))
        .groupBy("host", "template", "verdict")
        .count()
    )
    assert rows(counts_df) == [
        ("a.org", "/*/{n}", "allow", 60),
        ("b.org", "/file/{id}.pdf", "allow", 9),
        ("b.org", "/post/*", "allow", 3 * len(slugs)),
        ("b.org", "/tag/*/page/{n}", "block", len(slugs) + 1),
        ("c.org", "/*", "allow", 1),
    ]


@pytest.mark.parametrize("depth", [4, 2_000])
def test_distinguishes_bad_path_from_sibling_at_any_depth(spark, depth):
    url_prefix = "x://a.org/en" + "/12" * (depth - 1)
    template_prefix = "/en" + "/{n}" * (depth - 1)
    labelled_urls = [(f"{url_prefix}/news/{slug}", False) for slug in "abcdefghij" * 3]
    labelled_urls += [(f"{url_prefix}/promo/{slug}", True) for slug in "abcdefghij"]
    labelled_urls += [(f"{url_prefix}/news/{slug}/win", True) for slug in "klmnopqr"]
    labelled_urls += [(f"{url_prefix}/news/{slug}/print", False) for slug in "klmnopqr"]
    assert rows(
        classify_urls(make_pages_df(spark, *labelled_urls))
        .groupBy("template", "verdict")
        .count()
    ) == [
        (f"{template_prefix}/news/*", "allow", 30),
        (f"{template_prefix}/news/*/print", "allow", 8),
        (f"{template_prefix}/news/*/win", "block", 8),
        (f"{template_prefix}/promo/*", "block", 10),
    ]


def test_bad_share_is_smoothed_and_rule_overrides_template_verdict(spark):
    training_df = make_pages_df(
        spark, *[("x://a.com/x", True)] * 6, *[("x://b.org/y", False)] * 6
    )
    unlabelled_df = make_pages_df(
        spark, ("x://a.com/x", None), ("x://a.com/unseen", None)
    )
    actual = collect_by_id(
        classify_urls(unlabelled_df, RULES, training_df),
        "verdict",
        "bad_share",
        key="page_id",
    )
    host_prior = (6 + 4 * 0.5) / (6 + 4)
    assert actual == [
        ("allow", pytest.approx((6 + 4 * host_prior) / (6 + 4))),
        ("allow", None),
    ]


def test_weak_labels(spark):
    cases = [("x://casino-win.org/", None), ("x://roads.org/", "plain")]
    cases += [(None, "a### b$$$"), (None, None)]
    pages_df = spark.createDataFrame(
        [(n, *case) for n, case in enumerate(cases)], "n int, u string, h string"
    )
    labels_df = pages_df.withColumn(
        "bad", urls.is_likely_unwanted(F.col("u"), F.col("h"))
    )
    assert collect_by_id(labels_df, "bad", key="n") == [True, False, True, None]


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(make_pages_df(spark)).collect() == []


def test_report_classifies_every_page_without_python_udfs(spark, corpus):
    report_df = jobs.judge_urls(spark, corpus)
    assert rows(report_df, "page_id") == rows(
        spark.read.parquet(f"{corpus}/pages.parquet"), "page_id"
    )
    assert rows(report_df.select("verdict").distinct()) == [("allow",), ("block",)]
    assert not any(
        operator in get_executed_plan(report_df)
        for operator in ("Python", "Pandas", "InArrow")
    )
