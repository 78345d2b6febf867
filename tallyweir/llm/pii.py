"""Pseudonymize text by replacing personally identifiable information (PII) with realistic surrogates.

An entity is a kind and a normalized value: `+1 (262) 555-0100` and `262-555-0100` are the same phone number,
and `Anna Schmidt`, `Ms. Schmidt` and a later `Schmidt` share one family name. An entity gets the same surrogate
throughout the corpus, matching the format and case of each mention. See `entities` for the detection rules.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substr,
    upper,
    when,
    zip_with,
)

from tallyweir.functions.columns import with_expensive_column
from tallyweir.llm.entities import (
    ENTITY_MARKERS,
    ENTITY_PATTERNS,
    GIVEN_NAMES,
    TITLES,
    WORD_END,
    WORD_START,
    any_of,
    person_pattern,
)
from tallyweir.llm.surrogates import assign_surrogates
from tallyweir.session import materialize

_NUMBER_KINDS = ("card", "phone", "ssn")
# Most text is plain words followed by whitespace, where no entity pattern can start, so reject those first.
_NOT_PLAIN_WORD = r"(?!\p{Lu}?+\p{Ll}*+[.,]?+\s(?![=:]))"
_STRUCTURED_PII_PATTERN = _NOT_PLAIN_WORD + any_of(
    f"(?:{spec.lead})(?:{spec.value})" for spec in ENTITY_PATTERNS
)


def replace_personal_data(
    docs: DataFrame,
    key: str,
    given_names: Mapping[tuple[str, str], str] = GIVEN_NAMES,
    report: str | None = "entities",
) -> DataFrame:
    """Replace the PII in `text`, and list each mention's `kind` and `surrogate` in the column named by `report`.

    Keep `key` secret: anyone who has it can verify guesses of the original values. `given_names` must list at
    least two names for each script and gender. With `report=None`, no column is added.

    Rows without PII, including null or empty texts, pass through unchanged and are not shuffled. Every row is
    returned regardless of its id, and identical texts give identical results. Other columns are preserved,
    except that the report overwrites an existing column of the same name.
    """
    if not key:
        raise ValueError("key must not be empty")
    name_lists = [names.split() for names in given_names.values()]
    person_regex = person_pattern(
        [re.escape(name) for names in name_lists for name in names]
    )
    rows = docs.select(struct("*").alias("row"))
    text = coalesce("row.text", lit(""))
    has_marker = reduce(or_, map(text.contains, ENTITY_MARKERS))
    has_pii = has_marker & text.rlike(
        WORD_START + _STRUCTURED_PII_PATTERN + WORD_END
    ) | text.rlike(person_regex)

    extracted = materialize(_extract_mentions(rows.where(has_pii), person_regex))
    mentions = materialize(
        _parse_mentions(
            extracted.select("row_no", posexplode("mentions").alias("place", "mention"))
        )
    )
    surrogates = materialize(assign_surrogates(mentions, key, name_lists))
    replacement = struct(
        "place", struct("kind", _format_surrogate().alias("surrogate")).alias("entity")
    )
    entities_by_row = (
        mentions.join(surrogates, ["kind", "value"])
        .groupBy("row_no")
        .agg(sort_array(collect_list(replacement))["entity"].alias("entities"))
    )
    new_text = _interleave(col("gaps"), col("entities.surrogate"))
    pseudonymized = (
        extracted.join(entities_by_row, "row_no", "left")
        .withColumn("entities", coalesce("entities", array()))
        .select(col("row").withField("text", new_text).alias("row"), "entities")
    )
    result = pseudonymized.unionByName(
        rows.where(~has_pii).withColumn("entities", array())
    )
    if report:
        result = result.withColumn("row", col("row").withField(report, col("entities")))
    return result.select("row.*")


def _extract_mentions(rows: DataFrame, person_regex: str) -> DataFrame:
    """Split each text into `mentions` and the `gaps` around them.

    Once a person's name is detected, every occurrence of any of its words in that text counts as a mention.
    Initials are left unchanged, since a single letter is often an ordinary word.
    """
    text = col("row.text")
    person_names = array_join(regexp_extract_all(text, lit(person_regex), 0), " ")
    name_words = array_except(
        regexp_extract_all(person_names, lit("[^ .]{2,}"), 0), lit(list(TITLES))
    )
    alternatives = concat_ws(
        "|", lit(_STRUCTURED_PII_PATTERN), sort_array(name_words, asc=False)
    )
    pattern = concat(lit(f"{WORD_START}(?:"), alternatives, lit(f"){WORD_END}"))
    return with_expensive_column(rows, "pattern", pattern).select(
        monotonically_increasing_id().alias("row_no"),
        col("row").withField("text", lit("")).alias("row"),
        regexp_extract_all(text, col("pattern"), 0).alias("mentions"),
        split(text, col("pattern")).alias("gaps"),
    )


def _parse_mentions(mentions: DataFrame) -> DataFrame:
    """Parse each mention into its `kind`, preserved prefix (`lead`), remaining `body` and normalized `value`."""
    mention = col("mention")

    def match_entity(kind: str, pattern: str) -> Column:
        parsed = struct(
            lit(kind).alias("kind"), regexp_extract(mention, pattern, 1).alias("lead")
        )
        return when(mention.rlike(pattern), parsed)

    matches = [
        match_entity(spec.kind, rf"\A({spec.lead})(?:{spec.value})\z")
        for spec in ENTITY_PATTERNS
    ]
    return (
        with_expensive_column(
            mentions, "form", coalesce(*matches, match_entity("name", "()"))
        )
        .select(
            "row_no",
            "place",
            "form.*",
            substr(mention, length("form.lead") + 1).alias("body"),
        )
        .withColumn(
            "value",
            lower(array_join(regexp_extract_all("body", _value_char_pattern(), 0), "")),
        )
    )


def _value_char_pattern() -> Column:
    """Return a regex for the characters of `body` that belong to the value. All others are formatting."""
    kind = col("kind")
    return (
        when(kind.isin(*_NUMBER_KINDS), r"\d")
        .when(kind == "iban", r"\p{Alnum}")
        .otherwise("(?s).")
    )


def _format_surrogate() -> Column:
    """Format the surrogate with the prefix, separators and capitalization of the original mention."""

    def match_case(new: Column, old: Column) -> Column:
        return when(old != lower(old), upper(new)).otherwise(new)

    characters = zip_with(
        split("surrogate", ""),
        regexp_extract_all("body", _value_char_pattern(), 0),
        match_case,
    )
    return concat("lead", _interleave(split("body", _value_char_pattern()), characters))


def _interleave(gaps: Column, values: Column) -> Column:
    return array_join(
        zip_with(gaps, values, lambda gap, value: concat_ws("", gap, value)), ""
    )
