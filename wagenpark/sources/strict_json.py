"""Strict JSON parsing that preserves values verbatim, using Spark's built-in parser.

`from_json` alone is unsuitable for a landing zone for two reasons. First, it ignores trailing content and returns
partial results for corrupt records, so the input is wrapped in an envelope that only parses correctly around exactly
one valid value. Second, it reformats decimals and nested values that are read as strings, so in the few inputs that
contain them, these are first quoted as JSON strings to preserve their original text.
"""

import json
from collections.abc import Iterable
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# The envelope's key and last element. It is random, so no input can close the envelope or inject another.
_SENTINEL = f"_seal_{uuid4().hex}"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damaged",
}

_NEEDS_QUOTING_PATTERN = r'"\s*+:\s*+(?:[\[{]|-0|-?\d++[.eE])'
# Matches a bracket, a number, or everything up to the next of these, including string literals.
_TOKEN_PATTERN = r'[\[\]{}]|[-\d][-+.\deE]*+|(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{}\d-]++)++'


def object_type(field_names: Iterable[str] | None) -> DataType:
    """Return the type for reading a JSON object as strings: a struct of the named fields, or a map for `None`.

    Both support `value[name]`. Naming the fields lets the parser skip the others.
    """
    if field_names is None:
        return MapType(StringType(), StringType())
    return StructType(
        [StructField(name, StringType()) for name in dict.fromkeys(field_names)]
    )


def with_parsed_json(
    df: DataFrame, output_col: str, json_col: Column, data_type: DataType
) -> DataFrame:
    """Add `output_col` with `json_col` parsed as `data_type`, or null unless it is one valid value of that type."""
    envelope, content = _envelope_and_content(data_type)
    # Exploding a single-element array stops Spark from inlining the parse into every filter that uses its result.
    envelope_df = df.withColumn("_text", json_col).withColumn(
        "_envelope", F.explode(F.array(envelope))
    )
    return envelope_df.withColumn(output_col, F.explode(F.array(content))).drop(
        "_text", "_envelope"
    )


@cache
def _envelope_and_content(data_type: DataType) -> tuple[Column, Column]:
    """Build the expressions that parse `_text` in an envelope and extract the validated value from `_envelope`."""
    schema = StructType().add(_SENTINEL, ArrayType(data_type)).add("_damaged", "string")
    sentinel_item, path = _sentinel_value(data_type)

    def parse_envelope(json_col: Column) -> Column:
        prefix = F.lit(f'{{"{_SENTINEL}":[')
        suffix = F.lit(f",{json.dumps(sentinel_item)}]}}")
        return F.from_json(F.concat(prefix, json_col, suffix), schema, _JSON_OPTIONS)

    json_col = F.col("_text")
    items = F.col("_envelope")[_SENTINEL]
    sentinel = items
    for key in (1, *path):
        sentinel = F.get(sentinel, key) if isinstance(key, int) else sentinel[key]
    is_valid = (
        F.isnull("_envelope._damaged") & (F.size(items) == 2) & (sentinel == _SENTINEL)
    )
    verbatim = F.when(
        json_col.rlike(_NEEDS_QUOTING_PATTERN),
        parse_envelope(_quote_json_values(json_col, len(path)))[_SENTINEL],
    ).otherwise(items)
    return parse_envelope(json_col), F.when(is_valid, F.get(verbatim, 0))


def _sentinel_value(data_type: DataType) -> tuple[object, tuple[int | str, ...]]:
    """Return a value of `data_type` containing only the sentinel, and the path to the sentinel within it."""
    if isinstance(data_type, StringType):
        return _SENTINEL, ()
    if isinstance(data_type, ArrayType):
        element, path = _sentinel_value(data_type.elementType)
        return [element], (0, *path)
    key = data_type.names[0] if isinstance(data_type, StructType) else ""
    return {key: _SENTINEL}, (key,)


def _quote_json_values(json_col: Column, depth: int) -> Column:
    """Rewrite valid JSON so that each number, array and object at nesting level `depth` becomes a verbatim string."""

    def quote_if(condition: Column) -> Column:
        return F.when(condition, '"').otherwise("")

    def append_token(acc: Column, token: Column) -> Column:
        is_opening = token.isin("[", "{")
        is_closing = token.isin("]", "}")
        level = acc["level"] + is_opening.cast("int")
        is_number = (level == depth) & token.rlike(r"^[-\d]")
        encoded = F.to_json(F.array(token))
        rewritten = F.concat(
            acc["text"],
            quote_if(is_number | (is_opening & (level == depth + 1))),
            F.when(
                level > depth, F.substring(encoded, 3, F.length(encoded) - 4)
            ).otherwise(token),
            quote_if(is_number | (is_closing & (level == depth + 1))),
        )
        return F.struct(
            rewritten.alias("text"), (level - is_closing.cast("int")).alias("level")
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("level"))
    return F.aggregate(
        F.regexp_extract_all(json_col, F.lit(_TOKEN_PATTERN), 0), initial, append_token
    )["text"]
