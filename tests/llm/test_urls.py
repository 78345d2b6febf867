"""Tests for URL rule matching, precedence and indexing."""

import random
from fnmatch import fnmatchcase

from tallyweir.llm.plans import SITE_RULES
from tallyweir.llm.urls import index_rules, classify_urls
from tests.llm.corpus import (
    get_executed_plan,
    has_python_operator,
    with_clashing_columns,
)

RULE_SCHEMA = "pattern string, verdict string"


def pages(spark, urls):
    urls_df = spark.createDataFrame([(url,) for url in urls], "url string")
    return with_clashing_columns(urls_df, "host", "verdict", "token")


def test_applies_site_and_unanchored_rules_and_handles_malformed_urls(spark):
    long_path = "/es/" + "x/" * 50_000
    cases = {
        "https://WWW.Example.ORG/es/1?x=/en/#y": (
            "www.example.org",
            "/es/1",
            "||example.org/es/",
            "block",
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "||example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "||org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "||org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "||org/", "allow"),
        "http://casino.org/": ("casino.org", "/", "||org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://a.net/x.com/de/": ("a.net", "/x.com/de/", None, "allow"),
        "x://É\n.com/de/?u=http://org/": ("É\n.com", "/de/", "||com/de/", "block"),
        "http://a.net/Casino-night": ("a.net", "/Casino-night", "^casino^", "block"),
        "http://casinos.net/": ("casinos.net", "/", None, "allow"),
        "http://tie.net/": ("tie.net", "/", "^tie^", "block"),
        f"http://example.org{long_path}": (
            "example.org",
            long_path,
            "||example.org/es/",
            "block",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [(f"||{rule}", verdict) for rule, verdict in SITE_RULES.items()] * 2
    rules += [("^casino^", "block"), ("^tie^", "allow"), ("^tie^", "block")]
    rules += [(None, "block"), ("", "block"), ("*", None)]
    classified_df = classify_urls(
        pages(spark, [*cases, *cases]), spark.createDataFrame(rules, RULE_SCHEMA)
    )
    rows = classified_df.collect()
    assert {
        row.url: (row.host, row.path, row.pattern, row.verdict) for row in rows
    } == cases
    assert len(rows) == 2 * len(cases) and {row.token for row in rows} == {"kept"}
    assert not has_python_operator(classified_df)


def test_token_index_matches_brute_force(spark):
    rng = random.Random(1)
    patterns = {
        "".join(rng.choices(["ab", "b", "c", "/", ".", "-", "*"], k=5))
        for _ in range(150)
    }
    addresses = [
        "".join(rng.choices(["ab", "b", "c", "/", ".", "-"], k=7)) for _ in range(300)
    ]
    rules_df = spark.createDataFrame(
        [(pattern, "block") for pattern in patterns], RULE_SCHEMA
    )
    for row in classify_urls(
        pages(spark, [f"x://{address}" for address in addresses]), rules_df
    ).collect():
        matching_patterns = [
            pattern for pattern in patterns if fnmatchcase(row.url[4:], f"*{pattern}*")
        ]
        assert row.pattern == max(
            matching_patterns, key=lambda pattern: (len(pattern), pattern), default=None
        )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = spark.createDataFrame(
        [("example",)] * 3 + [("org",)] * 2 + [("en",)], "token string"
    )
    rules_df = spark.createDataFrame(
        [("||example.org/en/1", "block"), ("*track*", "block")], RULE_SCHEMA
    )
    token_by_pattern = dict(
        index_rules(rules_df, tokens_df).select("pattern", "token").collect()
    )
    assert token_by_pattern == {"||example.org/en/1": "en", "*track*": ""}


def test_hot_url_triggers_adaptive_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    skewed_df = session.range(9000).selectExpr(
        "xxhash64(id) AS page_id", "'http://a.org/' || least(id, 100) AS url"
    )
    classified_df = classify_urls(
        skewed_df, session.createDataFrame([("||org/", "block")], RULE_SCHEMA)
    )
    assert [row.verdict for row in classified_df.collect()] == ["block"] * 9000
    assert "skew=true" in get_executed_plan(classified_df)


def test_default_verdict_applies_without_rules(spark):
    classified_df = classify_urls(
        pages(spark, ["http://a.org/"]),
        spark.createDataFrame([], RULE_SCHEMA),
        default="block",
    )
    assert [(row.pattern, row.verdict) for row in classified_df.collect()] == [
        (None, "block")
    ]
