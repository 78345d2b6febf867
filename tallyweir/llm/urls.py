"""URL filtering with pattern rules, each indexed by its rarest literal token.

URLs are tokenized and joined to the rule index on token, so regular expressions are evaluated only for
a few candidate rules. The cost per URL is therefore nearly independent of the number of rules.

Patterns are matched against the concatenated host and path, using an Adblock-style syntax:

- `||example.org/es/` is a site rule. It matches that host and its subdomains with the given path prefix.
- `^casino^` is a generic rule. It matches anywhere, case-insensitively.
- `*` matches any characters, and `^` matches the start, the end or a character other than an ASCII letter or digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    substr,
    when,
)

from tallyweir.llm.frames import ascii_lower, broadcast_if_light
from tallyweir.session import materialize

SITE_RULE_PREFIX = "||"

# Keywords that indicate gambling, adult, pill-selling, spam and advertising sites.
UNWANTED_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "adult",
    "porn",
    "xxx",
    "escort",
    "pills",
    "viagra",
    "spam",
    "warez",
    "ads",
)

# Catch-all token added to every URL. Rules with no complete literal token are indexed under it.
_ANY_TOKEN = ""
_URL_PARTS = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add `host`, `path`, the highest-precedence matching `pattern` and its `verdict` to rows with a `url`.

    `rules` has `pattern` and `verdict` columns. Site rules take precedence over generic rules, then longer patterns
    over shorter ones, then "block" over "allow". If no rule matches, the pattern is null and the verdict is `default`.

    The host follows the first `://` and is ASCII-lowercased. A null URL, or one without `://`, has an
    empty host and path. Rules with a null or empty pattern or a null verdict are ignored. All rows are
    returned, including duplicates, and the four new columns replace any existing ones of the same name.
    """
    url = coalesce("url", lit(""))
    parts = {
        "host": ascii_lower(regexp_extract(url, _URL_PARTS, 1)),
        "path": regexp_extract(url, _URL_PARTS, 2),
    }
    parsed = pages.drop("pattern", "verdict").withColumns(parts)
    host_and_path = concat("host", "path")
    tokens = parsed.select("host", "path", _explode_tokens(host_and_path, "[a-z0-9]+"))

    candidates = tokens.join(broadcast_if_light(index_rules(rules, tokens)), "token")
    precedence = struct(
        "is_site", length("pattern"), col("verdict") == "block", "pattern", "verdict"
    )
    # Materialize so both sides of the final join are plain shuffles, letting Spark split partitions skewed by hot URLs.
    verdicts = materialize(
        candidates.where(regexp_like(host_and_path, col("regex")))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("rule"))
        .select("host", "path", "rule.pattern", "rule.verdict")
    )
    return parsed.join(verdicts, ["host", "path"], "left").withColumn(
        "verdict", coalesce("verdict", lit(default))
    )


def index_rules(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each rule with its `regex` and the `token` from its pattern that is least frequent in `tokens`."""
    pattern = col("pattern")
    is_site = pattern.startswith(SITE_RULE_PREFIX)
    # A literal at an unanchored end or next to a wildcard may match only part of a URL token.
    whole_token_regex = r"(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])"
    rule_tokens = rules.where((pattern != "") & col("verdict").isNotNull()).select(
        "pattern", "verdict", _explode_tokens(pattern, whole_token_regex)
    )
    counts = (
        tokens.join(broadcast_if_light(rule_tokens.select("token").distinct()), "token")
        .groupBy("token")
        .count()
    )
    sort_key = struct(
        col("token") == _ANY_TOKEN, coalesce("count", lit(0)), -length("token"), "token"
    )
    return (
        rule_tokens.join(counts, "token", "left")
        .groupBy("pattern", "verdict")
        .agg(min_by("token", sort_key).alias("token"))
        .withColumns({"is_site": is_site, "regex": _pattern_to_regex(pattern, is_site)})
    )


def _explode_tokens(text: Column, token_regex: str) -> Column:
    tokens = regexp_extract_all(ascii_lower(text), lit(token_regex), 0)
    return explode(array_union(tokens, array(lit(_ANY_TOKEN)))).alias("token")


def _pattern_to_regex(pattern: Column, is_site: Column) -> Column:
    body = when(is_site, substr(pattern, lit(len(SITE_RULE_PREFIX) + 1))).otherwise(
        pattern
    )
    body = regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    body = regexp_replace(
        replace(body, lit("^"), lit(r"(?:\A|\P{Alnum}|\z)")), r"\*+", ".*"
    )
    return concat(when(is_site, r"(?s)\A(?:[^/]*\.)?").otherwise("(?si)"), body)
