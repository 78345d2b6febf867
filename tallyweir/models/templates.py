"""Log template mining.

Numbers, ids and paths are masked with a regex, which reduces most lines to a few masked messages (shapes).
These are grouped into families by level, logger and first token. A token is part of the template
if most lines in its family have it at the same offset from the start or from the end.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    left,
    length,
    lit,
    map_from_entries,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from tallyweir.functions.times import timestamp_literal
from tallyweir.operators.logs import parse_lines
from tallyweir.session import materialize

WILDCARD = "<*>"

# Matches an absolute path, a hexadecimal id or UUID containing a digit, or a number.
VARIABLE_PATTERN = (
    r"(?i)(?<!\w)/[\w./-]+|(?<![\w-])[a-f-]*+\d[0-9a-f-]*+(?![\w.])|\d+(?:\.\d+|\.\z)?"
)


def mine_log_templates(
    logs: DataFrame, new_since: datetime, rare_below: float = 0.001
) -> DataFrame:
    """Return the line count, share, first and last timestamps and an example per level, logger and `template`.

    A template `is_new` if it first appears at or after `new_since`, and `is_rare` if its share is below
    `rare_below`. Lines without the standard log prefix, such as tracebacks, are mined whole and have no level,
    logger or timestamps. Each `line_id` is counted once; `cut_lines` is the number of truncated lines.
    """
    lines = parse_lines(logs.dropna(subset="line").distinct()).withColumn(
        "text", coalesce("message", "line")
    )
    masked = lines.groupBy(
        "level",
        "logger",
        regexp_replace("text", VARIABLE_PATTERN, WILDCARD).alias("shape"),
    ).agg(
        count("*").alias("lines"),
        F.min("logged_at").alias("first_seen"),
        F.max("logged_at").alias("last_seen"),
        F.min("text").alias("example"),
    )
    shapes = materialize(
        _merge_truncated_shapes(materialize(masked), rare_below)
        .withColumn("words", split(trim("shape"), r"\s+"))
        .withColumn(
            "family", struct("level", "logger", col("words")[0].alias("first_word"))
        )
    )
    total_lines = shapes.agg(F.sum("lines")).scalar()
    # If a pattern matches only one shape, use that shape as the template: extra wildcards would lose information.
    single_shape = when(F.min("shape") == F.max("shape"), F.min("shape"))
    return (
        shapes.join(materialize(_find_constant_tokens(shapes)), "family")
        .withColumn("pattern", _build_template(col("words"), col("fixed")))
        .groupBy("level", "logger", "pattern")
        .agg(
            coalesce(single_shape, "pattern").alias("template"),
            F.sum("lines").alias("lines"),
            F.sum("cut_lines").alias("cut_lines"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max(struct("lines", "example"))["example"].alias("example"),
        )
        .drop("pattern")
        .withColumn("share", col("lines") / total_lines)
        .withColumn(
            "is_new",
            coalesce(col("first_seen") >= timestamp_literal(new_since), lit(False)),
        )
        .withColumn("is_rare", col("share") < rare_below)
    )


def _merge_truncated_shapes(shapes: DataFrame, rare_below: float) -> DataFrame:
    """Map rare prefixes of a common shape to that shape, so truncated lines aren't flagged as new or rare."""
    is_common = col("lines") >= shapes.agg(F.sum("lines")).scalar() * rare_below
    flagged_shapes = shapes.withColumn("is_common", is_common)
    # The explode is bounded: at most 1 / rare_below shapes are common, and only rare shapes' lengths yield prefixes.
    rare_lengths = (
        flagged_shapes.where("NOT is_common").agg(collect_set(length("shape"))).scalar()
    )
    prefixes = (
        flagged_shapes.where("is_common")
        .withColumn(
            "lengths", array_intersect(sequence(lit(0), length("shape")), rare_lengths)
        )
        .withColumn("length", explode("lengths"))
        .groupBy(
            struct("level", "logger", left("shape", "length").alias("shape")).alias(
                "start"
            )
        )
        .agg(F.max(struct("lines", "shape"))["shape"].alias("whole"))
    )
    full_shape = when(~col("is_common"), col("whole"))
    return (
        flagged_shapes.withColumn("start", struct("level", "logger", "shape"))
        .join(prefixes, "start", "left")
        .withColumn(
            "cut_lines", when(full_shape.isNotNull(), col("lines")).otherwise(0)
        )
        .withColumn("shape", coalesce(full_shape, "shape"))
        .drop("start", "whole", "is_common")
    )


def _find_constant_tokens(shapes: DataFrame) -> DataFrame:
    """Return a map from position to majority token for each family. Negative positions count from the end.

    A position has at most one majority token, so a map's size is at most twice the family's maximum token count.
    """
    family_sizes = materialize(
        shapes.groupBy("family").agg(F.sum("lines").alias("family_lines"))
    )
    tokens = shapes.selectExpr(
        "family", "lines", "size(words) AS length", "posexplode(words) AS (index, word)"
    )
    return (
        tokens.withColumn(
            "place", explode(array("index", col("index") - col("length")))
        )
        .groupBy("family", "place", "word")
        .agg(F.sum("lines").alias("lines"))
        .join(family_sizes, "family")
        .where(col("lines") * 2 > col("family_lines"))
        .groupBy("family")
        .agg(map_from_entries(collect_list(struct("place", "word"))).alias("fixed"))
    )


def _build_template(tokens: Column, constant_tokens: Column) -> Column:
    """Join tokens into a template, replacing each run of variable tokens with a single wildcard."""

    def mask_variable_token(token: Column, index: Column) -> Column:
        expected_tokens = (
            try_element_at(constant_tokens, position)
            for position in (index, index - size(tokens))
        )
        return when(token.isin(*expected_tokens), token).otherwise(WILDCARD)

    masked = array_join(transform(tokens, mask_variable_token), " ")
    return regexp_replace(masked, r"(?<!\S)<\*> (?=<\*>(?!\S))", "")
