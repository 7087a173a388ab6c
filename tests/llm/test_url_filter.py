"""Tests for URL rule matching against a brute-force reference and rule propagation across synthetic sites."""

import random
import re
from urllib.parse import urljoin

from pyspark.sql import functions as F

from feedmart.llm.queries import URL_RULES, read_table, url_filter_results
from feedmart.llm.url_filter import evaluate_urls, create_rule_table
from feedmart.llm.urls import resolve_url
from feedmart.operators.frames import create_local_df
from tests.llm import corpora
from tests.llm.corpora import collect_sorted_by_id, numbered


def pages(spark, rows):
    return create_local_df(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "page_id long, url string, html string",
    )


def make_canonical_link(target: str) -> str:
    return f'<head><LINK href="{target}" rel="canonical"></head>'


def make_meta_refresh(target: str) -> str:
    return f"<meta http-equiv=refresh content='0; URL={target}'>"


def assert_verdict_matches_rules(row, url: str | None) -> None:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = {
        domain + prefix: action
        for action, domain, prefix in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    }
    rule = max(matching_rules, key=len, default=None)
    assert (row.host, row.path, row.rule) == (host, path, rule)
    assert row.verdict == matching_rules.get(rule, row.verdict) in ("allow", "block")


def test_direct_rules_match_brute_force(spark):
    rng = random.Random(0)
    parts = [
        ["http://", "HTTPS://", "://", "", "a://b://"],
        ["", "www.", "A.b.", "É", "user@", "."],
        [
            "example.NET",
            "example.com",
            "myexample.com",
            "net",
            "org",
            "x.org",
            "planet",
            "example.net:80",
            "",
        ],
        ["", "/", "/en/", "/en", "/EN/", "/de/x", "/fr/\n"],
        ["", "?to=http://a.net/", "#/en/"],
    ]
    urls = [None, "", *("".join(map(rng.choice, parts)) for _ in range(1500))]
    result_df = evaluate_urls(
        pages(spark, [(url, None) for url in urls]), create_rule_table(spark, URL_RULES)
    )
    for row, url in zip(collect_sorted_by_id(result_df), urls, strict=True):
        assert_verdict_matches_rules(row, url)
    assert not corpora.uses_python_udf(result_df)


def test_query_matches_brute_force_on_sample_data(spark, sample_folder):
    crawled_pages = collect_sorted_by_id(read_table(spark, sample_folder, "pages"))
    for row, page in zip(
        collect_sorted_by_id(url_filter_results(spark, sample_folder)),
        crawled_pages,
        strict=True,
    ):
        assert_verdict_matches_rules(row, page.url)


def test_verdicts_propagate_to_aliases_and_explicit_allows_take_precedence(spark):
    redirect_chain = [
        (f"http://hop.test/{n}", make_meta_refresh(f"{n + 1}"), "block", "net/")
        for n in range(6)
    ]
    cases = [
        *redirect_chain,
        (
            "https://HOP.test:443/6#top",
            "x" * 2_000_000 + make_canonical_link("//never.crawled.net/"),
            "block",
            "net/",
        ),
        ("http://short.test/a", "", "block", "example.com/de/"),
        ("http://login@spam.net:8080/", None, "block", "net/"),
        (
            "http://spam.net/copy",
            make_canonical_link("http://mirror.test/?a=1&amp;b=2"),
            "block",
            None,
        ),
        (
            "http://example.net/en/story",
            make_canonical_link("http://spam.net/copy"),
            "allow",
            None,
        ),
        ("http://mirror.test/?a=1&b=2", "", "allow", "example.net/en/"),
        (
            "http://quiet.test/",
            f"<!-- {make_canonical_link('http://a.net/')} --><a href='http://a.net/'>",
            "allow",
            None,
        ),
        ("http://loop.test/a", make_meta_refresh("b"), "allow", None),
        ("http://loop.test/b", make_meta_refresh("a"), "allow", None),
        ("http://tie.test/", "", "allow", None),
        ("http://tie.test/", "", "allow", None),
        (None, make_canonical_link("http://a.net/"), "allow", None),
    ]
    edge_case_rules = [
        ("block", "tie.test", "/"),
        ("allow", "tie.test", "/"),
        ("block", None, "/"),
    ]
    rules = create_rule_table(spark, [*URL_RULES, *edge_case_rules])
    redirects = create_local_df(
        spark,
        [("http://short.test/a", "http://example.com/de/a")],
        "url string, target string",
    )
    result_df = evaluate_urls(
        corpora.with_clashing_columns(pages(spark, [case[:2] for case in cases])),
        rules,
        redirects,
    )
    assert [
        (row.url, row.verdict, row.alias_rule)
        for row in collect_sorted_by_id(result_df)
    ] == [(c[0], *c[2:]) for c in cases]
    corpora.assert_other_columns_preserved(
        result_df, ["host", "path", "rule", "verdict"]
    )


def test_relative_url_resolution_matches_urljoin(spark):
    base = "http://a.test/b/c/d?q"
    references = [
        "g",
        "./g",
        "g/",
        "/g",
        "//g.test/h",
        "?y",
        "g?y/../x",
        "..",
        "../g",
        "../../../g",
        "g/./h/../i",
        ".",
    ]
    rows = collect_sorted_by_id(
        numbered(spark, references).select(
            "doc_id", resolve_url(F.lit(base), F.col("text"))
        )
    )
    assert [f"http{row[1]}" for row in rows] == [
        urljoin(base, reference) for reference in references
    ]


def test_empty_tables(spark):
    assert (
        evaluate_urls(pages(spark, []), create_rule_table(spark, URL_RULES)).collect()
        == []
    )
    assert (
        evaluate_urls(
            pages(spark, [("http://a.net/", "")]), create_rule_table(spark, [])
        )
        .first()
        .verdict
        == "allow"
    )
