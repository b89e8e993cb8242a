import random
import re
from urllib.parse import unquote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetvitals.llm.corpus import read_corpus
from fleetvitals.llm.queries import SITE_RULES, url_verdicts
from fleetvitals.llm.url_filter import (
    SPAM_AND_ADULT_BLOCKLIST,
    SiteRule,
    TermMatcher,
    TermBlocklist,
    classify_urls,
)
from tests.comparison import assert_rows
from tests.llm.corpora import PAGES_SCHEMA, with_conflicting_columns

# All URLs in this module are synthetic.


def make_pages_df(spark, urls):
    return spark.createDataFrame(
        [(page_id, url, None) for page_id, url in enumerate(urls)], PAGES_SCHEMA
    )


def test_longest_matching_site_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.NET/en/porn?x#y": (
            "a.example.net",
            "/en/porn",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "x://Ö.org/fr/a://b": ("Ö.org", "/fr/a://b", "org/fr/", "allow"),
        "http://example.com/de/\n#z": (
            "example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "example.net/a": ("", "", None, "allow"),
    }
    classified_df = classify_urls(make_pages_df(spark, cases), SITE_RULES)
    assert_rows(
        classified_df.select(classified_df.columns[:5]),
        [(page_id, *row) for page_id, row in enumerate(cases.values())],
    )


def test_rule_ties_prefer_longer_host_then_block_rule(spark):
    rules = [SiteRule("b", "/xy", False), SiteRule("a.b", "/", True)]
    rules += [SiteRule("c", "/", True), SiteRule("c", "/", False)]
    classified_df = classify_urls(make_pages_df(spark, ["s://a.b/xy", "s://c/"]), rules)
    assert_rows(
        classified_df.select("rule", "verdict"), [("a.b/", "allow"), ("c/", "block")]
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    blocklist = TermBlocklist(
        frozenset({"warez"}), {"casino": 5.0, "bet": 1.0, "bonus": 1.0, "free": 0.5}
    )
    cases = {
        "http://a.example/W%41REZ1": "block",
        "http://softwarez.example/": "allow",
        "http://casino.example/casino/casino": "allow",
        "http://freecasino.example/": "block",
        "http://bet.example/?q=bonus": "block",
        "http://bet.example/free": "allow",
        "http://alphabet.example/bonus": "allow",
    }
    classified_df = classify_urls(make_pages_df(spark, cases), vocabulary=blocklist)
    assert_rows(classified_df.select("page_id", "verdict"), enumerate(cases.values()))


def test_spelling_variants_count_as_one_term(spark):
    classified_df = classify_urls(
        make_pages_df(
            spark,
            [
                "https://bank.example/loans/loan-calculator",
                "https://casinos.example/bets",
            ],
        )
    )
    assert_rows(
        classified_df.select("verdict", "soft_terms"),
        [("allow", ["loan"]), ("block", ["bet", "casino"])],
    )


def reference_url_verdict(page_id: int, url: str | None) -> tuple:
    """Classify a URL by brute force, checking every site rule and every spelling in each alphabetic token."""
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host, blocklist = host.encode().lower().decode(), SPAM_AND_ADULT_BLOCKLIST
    matching_rules = [
        rule
        for rule in SITE_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    spellings = {
        term: term for term in (*blocklist.strict, *blocklist.soft)
    } | blocklist.spellings
    terms_pattern = f"(?:{'|'.join(spellings)})*"
    tokens = re.findall(r"[^\W\d_]+", unquote(url or "").casefold())
    terms = {
        term
        for spelling, term in spellings.items()
        for token in tokens
        if re.fullmatch(terms_pattern + spelling + terms_pattern, token)
    }
    strict = sorted(terms & blocklist.strict)
    soft = sorted(terms - blocklist.strict)
    allow = (
        rule.allow
        if rule
        else not strict
        and (len(soft) < 2 or sum(map(blocklist.soft.get, soft)) < blocklist.limit)
    )
    return (
        page_id,
        host,
        path,
        rule and rule.host + rule.path,
        "allow" if allow else "block",
        strict,
        soft,
    )


def test_sample_and_random_url_verdicts_match_brute_force(
    spark, sample_corpus, ask_corpus
):
    rng = random.Random(0)
    fragments = [
        "/",
        "-",
        ".net/",
        ".org/fr/",
        "s",
        "Bet",
        "loan",
        "free",
        "casino",
        "p%6Frn",
        "es",
    ]
    urls = [
        row.url
        for row in read_corpus(spark, sample_corpus, "pages").select("url").collect()
    ]
    urls += ["http://" + "".join(rng.choices(fragments, k=7)) for _ in range(1000)]
    expected = [reference_url_verdict(page_id, url) for page_id, url in enumerate(urls)]
    assert_rows(ask_corpus(url_verdicts, pages=make_pages_df(spark, urls)), expected)


@settings(database=None, deadline=None)
@given(
    st.text("ab-", max_size=14),
    st.sets(st.text("ab", min_size=1, max_size=3), max_size=4),
)
def test_terms_match_only_in_tokens_composed_entirely_of_terms(text, terms):
    terms_pattern = f"(?:{'|'.join(terms)})*"
    expected = {
        term
        for term in terms
        for token in text.split("-")
        if re.fullmatch(terms_pattern + term + terms_pattern, token)
    }
    assert TermMatcher(list(terms)).terms_in(text) == expected


@pytest.mark.parametrize("n_rows", [5, 0])
def test_handles_edge_case_rows_and_empty_input(spark, n_rows):
    long_url = "http://a.example/" + "x-" * 200_000 + "viagra"
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, long_url, None),
        (2, long_url, None),
        (2, "xxx", None),
    ][:n_rows]
    classified_df = classify_urls(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA)), SITE_RULES
    )
    expected = [
        (None, "", "allow"),
        (1, "", "allow"),
        *[(2, "a.example", "block")] * 2,
        (2, "", "block"),
    ]
    assert_rows(classified_df.select("page_id", "host", "verdict"), expected[:n_rows])
