"""Tests for URL classification, using hand-written cases and a regex reference implementation. All URLs are fake."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.urls import Rule, TermBlocklist, classify_urls
from tests.comparison import assert_same_rows
from tests.llm.corpus import stored_rows, table

CASES = [
    (
        "https://A.Example.NET/en/casino?x#y",
        "a.example.net",
        "/en/casino",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("https://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("https://example.net?/en/", "example.net", "", None, "allow"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://planet/", "planet", "/", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://ÉCOLE.org/fr/a\nb", "École.org", "/fr/a\nb", "org/fr/", "allow"),
    (
        "x://example.com/de/?to=http://example.org/fr/",
        "example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    ("http://big-CASINO7.example.com/", "big-casino7.example.com", "/", None, "block"),
    ("http://example.com/?q=%63asino", "example.com", "/", None, "block"),
    (
        "http://essex.example.com/alphabet",
        "essex.example.com",
        "/alphabet",
        None,
        "allow",
    ),
    ("http://example.com/poker/poker", "example.com", "/poker/poker", None, "allow"),
    ("http://example.com/poker/bonus", "example.com", "/poker/bonus", None, "block"),
    ("http://example.com/free-bonus", "example.com", "/free-bonus", None, "allow"),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_rules_take_precedence_over_term_blocklist(spark):
    pages_df = table(
        spark, "pages", [(page_id, case[0], None) for page_id, case in enumerate(CASES)]
    )
    verdicts_df = classify_urls(pages_df, queries.URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert_same_rows(
        verdicts_df, [(page_id, *case[1:]) for page_id, case in enumerate(CASES)]
    )


def test_block_rule_takes_precedence_when_rule_lengths_tie(spark):
    rules = [Rule("allow", "a.org", "/"), Rule("block", "org", "/xy")]
    pages_df = table(spark, "pages", [(1, "http://a.org/xy", None)])
    assert_same_rows(
        classify_urls(pages_df, rules, TermBlocklist((), {})).select("rule", "verdict"),
        [("org/xy", "block")],
    )


def test_every_page_is_classified(spark, corpus_dir):
    verdicts_df = (
        queries.url_verdicts(spark, corpus_dir)
        .filter("verdict IN ('allow', 'block')")
        .select("page_id")
    )
    assert_same_rows(verdicts_df, [row[:1] for row in stored_rows(corpus_dir, "pages")])


@settings(deadline=None, database=None)
@given(st.text("abAé-1/", max_size=14))
def test_automaton_counts_match_regex_tokenization(url):
    soft_weights = {"a": 0.5, "aba": 1.0, "b": 1.0}
    words = re.findall(r"[^\W\d]+", url.lower())
    (hits,) = TermBlocklist(["ab"], soft_weights).counter()(pa.array([url])).to_pylist()
    weights = [weight for term, weight in soft_weights.items() if term in words]
    assert hits == {
        "strict_hits": words.count("ab"),
        "soft_terms": len(weights),
        "soft_weight": sum(weights),
    }
