"""Tests for URL rule matching against a brute-force reference."""

import random
import re

import pytest

from skywx.llm.queries import URL_RULES
from skywx.llm.url_filter import judge_urls, create_rule_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import create_df, with_clashing_columns


def pages(spark, rows):
    return with_clashing_columns(create_df(spark, rows, page_id="int64", url="string"))


def test_parses_and_classifies_known_urls(spark):
    deep_host = "a." * 5000 + "example.org"
    long_path = "/es/" + "x" * 100_000
    cases = {
        "https://WWW.Example.ORG/es/x?q=1": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/1234#top": (
            "example.org",
            "/en/1234",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://É.com/de/a\nb://c": ("É.com", "/de/a\nb://c", "com/de/", "block"),
        f"http://{deep_host}{long_path}": (
            deep_host,
            long_path,
            "example.org/es/",
            "block",
        ),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), *[(None, url) for url in cases] * 2]
    verdicts_df = judge_urls(pages(spark, rows), create_rule_table(spark, URL_RULES))
    assert_same_rows(
        verdicts_df, [(page_id, *cases[url], url) for page_id, url in rows]
    )


@pytest.mark.parametrize("prefix_bytes", [4, 1])
def test_many_rules_with_ties_and_colliding_prefixes(spark, prefix_bytes):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    def match_brute_force(url):
        host, path = re.search("://([^/]*)(.*)", url).groups()
        matching_rules = [
            (v, h, p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
            default=None,
        )
        return (
            (best_rule[1] + best_rule[2], best_rule[0])
            if best_rule
            else (None, "block")
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(400)
    ]
    urls = ["http://" + "".join(generate_host_and_path()) for _ in range(1000)]
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", "/"),
        (None, "a", "/xx"),
        ("maybe", "a", "/xy"),
    ]
    rules_df = create_df(
        spark, rules + invalid_rules, verdict="string", host="string", path="string"
    )
    verdicts_df = judge_urls(
        pages(spark, enumerate(urls)),
        with_clashing_columns(rules_df),
        "block",
        prefix_bytes,
    )
    assert_same_rows(
        verdicts_df.select("page_id", "rule", "verdict"),
        [(n, *match_brute_force(u)) for n, u in enumerate(urls)],
    )


def test_uses_default_verdict_without_rules(spark):
    verdicts_df = judge_urls(
        pages(spark, [(1, "http://example.org/")]), create_rule_table(spark, [])
    )
    assert_same_rows(verdicts_df.select("rule", "verdict"), [(None, "allow")])
