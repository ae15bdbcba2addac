"""Tests for URL filters against brute-force rule matching. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from snapmart.llm import queries
from snapmart.llm.statements import statement
from snapmart.llm.url_filters import (
    index_rules,
    classify_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from tests.llm.corpus import run_sql, table, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows

SITES_SCHEMA = "host string, path string, verdict string"
PATTERNS_SCHEMA = "pattern string, verdict string"
PAGES_SCHEMA = "page_id long, url string"

CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "a.net/": ("", "", None, "allow"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://a.net?x=/": ("a.net", "", None, "allow"),
    "http://a.net:80/": ("a.net:80", "/", None, "allow"),
    "http://planet/": ("planet", "/", None, "allow"),
    "HTTP://Ä.Example.NET/en/X?q#f": (
        "Ä.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "x://a.org/go/://b.net/": ("a.org", "/go/://b.net/", None, "allow"),
    "://a\n.example.com/de/\n": (
        "a\n.example.com",
        "/de/\n",
        "example.com/de/",
        "block",
    ),
    "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
    "http://Casino-win.test/": ("casino-win.test", "/", None, "block"),
    "http://alphabets.test/#casino": ("alphabets.test", "/", None, "allow"),
}


def test_url_filter_job_handles_edge_case_urls(spark, tmp_path):
    table(spark, PAGES_SCHEMA, enumerate(CASES)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    actual = sorted(collect_rows(queries.url_filter(spark, str(tmp_path))))
    assert [row[1:5] for row in actual] == list(CASES.values())
    assert_same_rows(
        actual, collect_rows(run_sql(statement("url_verdicts"), str(tmp_path), "pages"))
    )


def test_url_filter_job_matches_reference_sql(spark, larger_sample_dir):
    expected = run_sql(statement("url_verdicts"), larger_sample_dir, "pages")
    assert_same_rows(
        collect_rows(queries.url_filter(spark, larger_sample_dir)),
        collect_rows(expected),
    )


def matches_pattern(pattern, url):
    wildcard_regexes = {"*": ".*", "^": "([^a-z0-9]|$)"}
    body = "".join(wildcard_regexes.get(c, re.escape(c)) for c in pattern.strip("|"))
    host_anchor = r"^//([^/?]*\.)?" if pattern.startswith("||") else ""
    return re.search(
        host_anchor + body + "$" * pattern.endswith("|"),
        url.removeprefix("http:"),
        re.I,
    )


def test_indexed_matching_equals_brute_force(any_spark):
    rng = random.Random(6)
    parts = ["ad", "ads", "Bad", "b", "x1"]

    def generate_text(separators, count):
        return "".join(rng.choice(parts) + rng.choice(separators) for _ in range(count))

    urls = [
        f"http://{generate_text('.-', 2)}test/{generate_text('/._?', 3)}{generate_text([''], 1)}"
        for _ in range(300)
    ]
    urls += urls[:1] * 150
    prefixes = ["", "^", "/", "||"]
    separators = ["", *"/.^*"]
    patterns = {
        rng.choice(prefixes)
        + generate_text(separators, 3)
        + rng.choice(["", "", "|"]): verdict
        for verdict in ["allow", "block"] * 150
    }

    def reference_classify(url):
        matches = (
            (len(p), verdict, p)
            for p, verdict in patterns.items()
            if matches_pattern(p, url)
        )
        return max(matches, default=(0, "allow", None))[1:]

    rules = compile_pattern_rules(
        table(any_spark, PATTERNS_SCHEMA, [*patterns.items(), (None, "block")])
    )
    classified_df = classify_urls(
        table(any_spark, PAGES_SCHEMA, enumerate(urls)), rules
    )
    expected = [(url, *reference_classify(url)) for url in urls]
    assert len({pattern for _, _, pattern in expected}) > 20
    assert_same_rows(
        collect_rows(classified_df.select("url", "verdict", "pattern")), expected
    )


def test_indexes_rule_by_rarest_complete_token(spark):
    site_rules = compile_site_rules(
        table(spark, SITES_SCHEMA, [("shop.example.test", "/offers/new", "block")])
    )
    pattern_rules = compile_pattern_rules(
        table(spark, PATTERNS_SCHEMA, [("banner*", "block")])
    )
    url_tokens = ["example"] * 5 + ["test"] * 9 + ["shop"] * 2 + ["offers"] * 3
    index_df = index_rules(
        site_rules.union(pattern_rules), table(spark, "token string", zip(url_tokens))
    ).frame
    assert sorted(collect_rows(index_df.select("name", "token"))) == [
        ("banner*", ""),
        ("shop.example.test/offers/new", "shop"),
    ]


def test_handles_ties_null_paths_extra_columns_and_empty_inputs(spark):
    sites = [("A.test", None, "allow"), ("a.test", "", "block")]
    rules = compile_site_rules(table(spark, SITES_SCHEMA, sites * 2))
    pages = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [(None, "http://a.test"), (1, "http://a.tests")])
    )
    classified_df = classify_urls(pages, rules)
    assert_same_rows(
        collect_rows(classified_df.select("page_id", "rule", "verdict", "token")),
        [(None, "a.test", "block", "extra"), (1, None, "allow", "extra")],
    )
    assert classify_urls(pages.where(F.lit(False)), rules).count() == 0
    unmatched_df = classify_urls(pages, rules.where(F.lit(False)), default="block")
    assert collect_rows(unmatched_df.select("verdict")) == [("block",)] * 2


def test_unknown_verdict_raises(spark):
    with pytest.raises(Exception, match="allow or block, not maybe"):
        compile_site_rules(
            table(spark, SITES_SCHEMA, [("a.test", "/", "maybe")])
        ).collect()
