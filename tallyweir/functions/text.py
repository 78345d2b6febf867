"""Column expressions for names and identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    length,
    lit,
    nullif,
    regexp_replace,
    sha2,
    translate,
    when,
)

# All Unicode whitespace characters; the ideographic space has the highest code point.
WHITESPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)

UUID_PATTERN = "[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. `trim` would remove only spaces."""
    return btrim(text, lit(WHITESPACE))


def has_valid_length(text: Column | str, max_length: int) -> Column:
    """Return whether the text has 1 to `max_length` code points."""
    return length(text).between(1, max_length)


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def canonical_uuid(text: Column) -> Column:
    """Return the lowercased text if it is a hyphenated UUID, otherwise null."""
    return when(text.rlike(rf"\A{UUID_PATTERN}\z"), lower_hex(text))


def lower_hex(text: Column) -> Column:
    """Lowercase the hexadecimal digits in the text."""
    return translate(text, "ABCDEF", "abcdef")


def deterministic_uuid(*parts: Column | str) -> Column:
    """Derive a version 8 UUID from `parts` alone, so a retried task generates the same value."""
    digest = sha2(concat_ws("/", *parts), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )
