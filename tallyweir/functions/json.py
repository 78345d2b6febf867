"""Strict, typed access to JSON text.

`from_json` and `get_json_object` coerce `1` to `"1"` and can't distinguish a null from a missing key.
Validation needs both distinctions, so documents are parsed into Spark's variant type.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    md5,
    octet_length,
    regexp_replace,
    schema_of_variant,
    substring,
    substring_index,
    try_element_at,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

from tallyweir.functions.columns import with_expensive_column

# Maps the three-letter prefix of each `schema_of_variant` type name to its JSON type.
JSON_TYPES = {
    "ARR": "array",
    "BIG": "number",
    "BOO": "boolean",
    "DEC": "number",
    "DOU": "number",
    "OBJ": "object",
    "STR": "string",
    "VOI": "null",
}

# Numbers that may lose precision as a double: those with an exponent, and decimals with more than 15 digits.
_PRECISION_SENSITIVE_NUMBER = r"-?\d[\d.]*+[eE][+-]?\d++|-?(?=[\d.]{17})\d++\.\d++"
_UP_TO_PRECISION_SENSITIVE_NUMBER = rf'(?s)\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!{_PRECISION_SENSITIVE_NUMBER})-?[\d.]++)*+)'


@dataclass(frozen=True, eq=False)
class JsonValue:
    """The value at a path in a parsed JSON document. Typed accessors return null on a type mismatch."""

    document: Column
    path: str = "$"

    def __getitem__(self, key: str) -> JsonValue:
        if key.isascii() and key.isidentifier():
            return JsonValue(self.document, f"{self.path}.{key}")
        return JsonValue(try_element_at(self.members(), lit(key)))

    def read_as(self, sql_type: str) -> Column:
        """Cast the value to a Spark type, returning null if the cast fails."""
        return try_variant_get(self.document, self.path, sql_type)

    def is_present(self) -> Column:
        """Return whether the path exists. A JSON null counts as present."""
        return self.read_as("variant").isNotNull()

    def is_object(self) -> Column:
        """Return whether the value is a JSON object. The result is never null."""
        return self.read_as("struct<>").isNotNull()

    def json_type(self) -> Column:
        """Return the value's JSON type name, or null if the path doesn't exist."""
        type_map = expr(
            "map("
            + ", ".join(f"'{prefix}', '{name}'" for prefix, name in JSON_TYPES.items())
            + ")"
        )
        return try_element_at(
            type_map, substring(schema_of_variant(self.read_as("variant")), 1, 3)
        )

    def string(self) -> Column:
        """Return the unescaped text of a JSON string. Reading as binary rules out all other JSON types."""
        return self.read_as("binary").cast("string")

    def number(self, sql_type: str = "double") -> Column:
        """Return the value of a JSON number. Numeric strings return null."""
        return when(self.json_type() == "number", self.read_as(sql_type))

    def elements(self) -> Column:
        """Return the elements of a JSON array as variants."""
        return self.read_as("array<variant>")

    def members(self) -> Column:
        """Return the members of a JSON object as a map from key to variant."""
        return self.read_as("map<string,variant>")


def parse_object(
    df: DataFrame, column: str, only_if: Column | None = None
) -> tuple[DataFrame, JsonValue]:
    """Parse a JSON column once per row and return the DataFrame with a helper column, plus the root value.

    If `only_if` is given, only matching rows are parsed. The root is an object if and only if the
    whole text is a single JSON object. Spark's parser stops after the first value, so it accepts
    `{} junk`. Text that may have trailing content is therefore wrapped as `[text, checksum]` for
    parsing, and unwrapped only if the second element matches the checksum.
    """
    text = col(column)
    ends_at_first_brace = octet_length(
        substring_index(text, "}", 1)
    ) + 1 == octet_length(text)
    checksum = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    safe_text = when(ends_at_first_brace, text).otherwise(wrapped)
    parsed = col("_json")
    unwrapped = when(
        try_variant_get(parsed, "$[1]", "bigint") == checksum,
        variant_get(parsed, "$[0]", "variant"),
    )
    df = with_expensive_column(
        df,
        "_json",
        try_parse_json(safe_text if only_if is None else when(only_if, safe_text)),
    )
    return df.withColumn("_json", unwrapped.otherwise(parsed)), JsonValue(parsed)


def number_escape_marker(text: Column) -> Column:
    """Return a marker that can't occur in the JSON text, or null if no number needs escaping."""
    return when(text.rlike(r"[:,\[]\s*+-?\d(?:[\d.]{16}|[\d.]*+[eE])"), md5(text))


def escape_numbers(text: Column, marker: Column) -> Column:
    """Escape precision-sensitive numbers in valid JSON as marker-prefixed strings, which `from_json` keeps verbatim."""
    replacement = concat(lit('$1"'), marker, lit('$2"'))
    return when(marker.isNull(), text).otherwise(
        regexp_replace(
            text,
            lit(f"{_UP_TO_PRECISION_SENSITIVE_NUMBER}({_PRECISION_SENSITIVE_NUMBER})"),
            replacement,
        )
    )


def unescape_numbers(text: Column, marker: Column) -> Column:
    """Reverse `escape_numbers` on any fragment of its output."""
    pattern = concat(lit('"'), marker, lit('([^"]*)"'))
    return when(marker.isNull(), text).otherwise(
        regexp_replace(text, pattern, lit("$1"))
    )


def may_contain_string(column: str, *values: str) -> Column:
    """Build a cheap prefilter that is false only if no key or string in the JSON text equals any of `values`."""
    substrings = [*(f'"{value}"' for value in values), "\\"]
    return reduce(or_, map(col(column).contains, substrings))
