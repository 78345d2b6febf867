"""Keyed pseudonymization: each entity gets a unique surrogate of the same kind and format."""

from __future__ import annotations

import hashlib
import hmac
import json
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    from_json,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    reverse,
    sha2,
    split,
    substr,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from tallyweir.llm.entities import CHARACTER_CLASSES, GENDERED_ENDINGS, any_of
from tallyweir.session import materialize, materialize_with_count

MAX_ATTEMPTS = 100

# Short names and addresses have few same-length surrogates, so candidates are lengthened after this many collisions.
_ATTEMPTS_PER_LENGTH = 3


def assign_surrogates(
    entities: DataFrame, key: str, given_names: list[list[str]]
) -> DataFrame:
    """Assign a `surrogate` to each distinct pair of `kind` and lowercase `value`.

    A known given name maps to another name in its list through a keyed rotation. All other surrogates are derived
    from an HMAC of the value, retrying on a collision with a real value or another entity's surrogate, so the
    mapping stays one-to-one. If a kind has no unused values left, this raises rather than merging two entities.
    """
    entities, pending_count = materialize_with_count(
        entities.select("kind", "value").distinct()
    )
    rotation = _build_name_rotation(given_names, key)
    rotated = when(
        col("kind") == "name", try_element_at(_literal_map(rotation), "value")
    )
    is_reserved = (col("kind") == "name") & col("surrogate").isin(list(rotation))
    pending = entities
    used = entities.where(rotated.isNull()).toDF("kind", "surrogate")
    assignments = []
    for attempt in range(MAX_ATTEMPTS):
        candidates = _generate_candidates(pending, key, attempt).where(
            rotated.isNotNull() | ~is_reserved
        )
        unused = candidates.withColumn(
            "surrogate", coalesce(rotated, "surrogate")
        ).join(used, used.columns, "left_anti")
        assigned, count = materialize_with_count(
            unused.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        )
        assignments.append(assigned)
        pending_count -= count
        if not pending_count:
            return reduce(DataFrame.unionByName, assignments)
        pending = materialize(pending.join(assigned, ["kind", "value"], "left_anti"))
        used = used.unionByName(assigned.drop("value"))
    raise RuntimeError(
        f"{pending_count} entities found no free surrogate in {MAX_ATTEMPTS} attempts"
    )


def keyed_digest(message: Column, key: str) -> Column:
    """Return the hex HMAC-SHA-256 of `message`, using the SHA-256 digest of `key` as the HMAC key."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def _build_name_rotation(given_names: list[list[str]], key: str) -> dict[str, str]:
    rotation = {}
    for names in given_names:
        shuffled = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        rotation |= zip(shuffled, shuffled[1:] + shuffled[:1], strict=True)
    return rotation


def _generate_candidates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    kind, value = col("kind"), col("value")
    suffix = (
        when(kind == "email", regexp_extract(value, r"\.[^.]+$", 0))
        .when(
            kind == "name",
            regexp_extract(value, rf"(?<=..){any_of(GENDERED_ENDINGS)}$", 0),
        )
        .otherwise("")
    )
    padding = when(
        kind.isin("email", "name", "secret"), "ba" * (attempt // _ATTEMPTS_PER_LENGTH)
    ).otherwise("")
    is_hex = kind.isin("ipv6", "mac") | (kind == "secret") & value.rlike("^[0-9a-f]+$")
    scrambled_df = entities.withColumns(
        {
            "seed": keyed_digest(concat_ws(":", kind, lit(str(attempt)), value), key),
            "shape": concat(padding, left(value, length(value) - length(suffix))),
        }
    ).withColumn("scrambled", _scramble_characters(col("shape"), is_hex))

    # Preserve a card's first digit, which identifies its network. Keep IP addresses in the unicast range.
    card = concat(left(value, lit(1)), substr("scrambled", lit(3)))
    ip_address = concat_ws(
        ".",
        1 + _seeded_random_int(lit(0), lit(223)),
        *(_seeded_random_int(lit(n), lit(256)) for n in (1, 2, 3)),
    )
    country = left(value, lit(2))
    account = substr("scrambled", lit(5))
    surrogate = (
        when(kind == "card", concat(card, _luhn_digit(card)))
        .when(
            kind == "iban",
            concat(country, _iban_check_digits(country, account), account),
        )
        .when(kind == "ip", ip_address)
        .otherwise(concat("scrambled", suffix))
    )
    return scrambled_df.select("kind", "value", surrogate.alias("surrogate"))


def _scramble_characters(template: Column, is_hex: Column) -> Column:
    """Replace each letter and digit with one from its character class. Unclassified letters become Latin consonants."""
    classes = _literal_map(
        {
            member: alphabet
            for alphabet, extras in CHARACTER_CLASSES
            for member in alphabet + extras
        }
    )

    def replace_character(character: Column, position: Column) -> Column:
        choices = coalesce(
            when(is_hex & (character >= "a"), "abcdef"),
            try_element_at(classes, character),
            when(character.rlike(r"\p{L}"), classes["b"]),
        )
        return coalesce(
            substr(choices, 1 + _seeded_random_int(position, length(choices)), lit(1)),
            character,
        )

    return array_join(transform(split(template, ""), replace_character), "")


def _seeded_random_int(position: Column, upper_bound: Column) -> Column:
    return pmod(xxhash64("seed", position), upper_bound).cast("int")


def _luhn_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        transform(split(reverse(digits), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )
    return pmod(-total, lit(10)).cast("string")


def _iban_check_digits(country: Column, account: Column) -> Column:
    """Compute the IBAN check digits using ISO 7064 MOD 97-10, with letters mapped to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return lpad((98 - remainder).cast("string"), 2, "0")


def _literal_map(mapping: dict[str, str]) -> Column:
    return from_json(lit(json.dumps(mapping)), "map<string, string>")
