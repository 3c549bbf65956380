"""Parse JSON against a declared schema, with strict syntax checks and lenient type casts.

Every leaf field is parsed as a string and then cast explicitly, so its value does not depend on
other fields or on the session configuration. For duplicate keys, the last value is used.
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}
_TEXT, _END = "mintlake:1:text", "mintlake:2:end"
_TYPED_FIELD = re.compile(r":\s*(bigint|int|boolean|decimal\(\d+,\d+\))")
_AMOUNT_FIELD = re.compile(r"(\w+):\s*decimal")
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def with_document(
    df: DataFrame, json_col: Column, schema: str, raw_fields: Collection[str] = ()
) -> DataFrame:
    """Parse ``json_col`` into a ``document`` column. ``schema`` is a struct or an array of structs.

    The document is null unless the input is exactly one well-formed JSON value of that top-level
    type. Missing or invalid fields and non-object elements become null without affecting the rest.

    String fields listed in ``raw_fields`` are null only if their key is missing. Otherwise they
    hold the raw JSON value or, for a JSON string, its content prefixed with an apostrophe.
    """
    target_type = DataType.fromDDL(schema)
    string_schema = _TYPED_FIELD.sub(": string", schema)
    leaves = F.when(
        F.expr("_quick.unread IS NULL"), _unwrap_parsed_value(F.col("_quick"))
    ).otherwise(_parse_per_object(F.col("_json"), string_schema))
    # The explode blocks predicate pushdown, so downstream filters do not parse the JSON again.
    return (
        df.withColumn(
            "_json", _quote_numbers(json_col, _AMOUNT_FIELD.findall(schema), raw_fields)
        )
        .withColumn("_quick", _parse_with_sentinel(F.col("_json"), string_schema))
        .withColumn("_leaves", F.explode(F.array(leaves)))
        .withColumn("document", F.expr(_cast_fields_sql("_leaves", target_type)))
        .drop("_json", "_quick", "_leaves")
    )


def has_value(raw_field: str) -> Column:
    """Return whether a raw field is present and is not JSON null."""
    return F.coalesce(F.col(raw_field) != "null", F.lit(False))


def raw_scalar(raw_field: str, data_type: str) -> Column:
    """Cast a raw field to a numeric or boolean type, returning null if the cast fails."""
    return F.expr(
        _cast_leaf_sql(f"""regexp_replace({raw_field}, "^'", '')""", data_type)
    )


def raw_member(raw_field: str, key: str) -> Column:
    """Extract ``key`` from a raw field as a string; null unless it is an object with that key."""
    return F.from_json(raw_field, f"struct<{key}: string>")[key]


def _quote_numbers(
    json_col: Column, amount_fields: Collection[str], raw_fields: Collection[str]
) -> Column:
    """Quote numbers that Spark would otherwise round to a double when parsing them as strings."""

    def key_pattern(keys: Collection[str]) -> str:
        return rf'("(?:{"|".join(keys)})"\s*+:\s*+)'

    if raw_fields:
        json_col = F.regexp_replace(json_col, f'{key_pattern(raw_fields)}"', "$1\"'")
    if amount_fields or raw_fields:
        json_col = F.regexp_replace(
            json_col,
            f"{key_pattern([*amount_fields, *raw_fields])}({_NUMBER_PATTERN}|null)",
            '$1"$2"',
        )
    return json_col


def _parse_with_sentinel(json_col: Column, schema: str) -> Column:
    """Parse the JSON as a map entry followed by a sentinel, since Spark ignores trailing content."""
    wrapped_json = F.concat(
        F.lit(f'{{"sealed": {{"{_TEXT}": '), json_col, F.lit(f', "{_END}": null}}}}')
    )
    wrapper_schema = f"struct<sealed: map<string, {schema}>, unread: string>"
    return F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)


def _unwrap_parsed_value(parsed: Column) -> Column:
    """Return the parsed value if parsing succeeded and only the sentinel follows it, else null."""
    has_expected_keys = F.map_keys(parsed["sealed"]) == F.expr(
        f"array('{_TEXT}', '{_END}')"
    )
    return F.when(
        parsed["unread"].isNull() & has_expected_keys, parsed["sealed"][_TEXT]
    )


def _parse_per_object(json_col: Column, schema: str) -> Column:
    """Parse the rare documents in which a type mismatch makes Spark drop the remaining values.

    Spark only tolerates mismatches in top-level fields, so each object is parsed separately.
    """
    if not schema.startswith("array<"):
        validated_json = _unwrap_parsed_value(_parse_with_sentinel(json_col, "string"))
        return F.when(json_col.rlike(r"^\s*\{"), F.from_json(validated_json, schema))
    # Blank out string literals to distinguish real objects from strings that look like objects.
    masked_elements = F.from_json(
        F.regexp_replace(json_col, _STRING_PATTERN, '""'), "array<string>"
    )
    element_schema = schema.removeprefix("array<").removesuffix(">")
    return F.zip_with(
        _unwrap_parsed_value(_parse_with_sentinel(json_col, "array<string>")),
        masked_elements,
        lambda value, masked: F.when(
            masked.startswith("{"), F.from_json(value, element_schema)
        ),
    )


def _cast_fields_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that recursively casts the string leaf fields of ``expr`` to their declared types."""
    if not _TYPED_FIELD.search(f":{data_type.simpleString()}"):
        return expr
    if isinstance(data_type, ArrayType):
        return f"transform({expr}, element -> {_cast_fields_sql('element', data_type.elementType)})"
    if isinstance(data_type, StructType):
        fields = (
            f"'{f.name}', {_cast_fields_sql(f'{expr}.{f.name}', f.dataType)}"
            for f in data_type
        )
        return f"IF({expr} IS NULL, NULL, named_struct({', '.join(fields)}))"
    return _cast_leaf_sql(expr, data_type.simpleString())


def _cast_leaf_sql(expr: str, data_type: str) -> str:
    if data_type == "boolean":
        return f"CASE {expr} WHEN 'true' THEN true WHEN 'false' THEN false END"
    if data_type.startswith("decimal"):
        return f"try_cast({expr} AS {data_type})"
    # An integer may also be written as 12.0 or 1.2e1.
    decimal_sql = f"try_cast({expr} AS decimal(38,18))"
    integer_sql = (
        f"IF({decimal_sql} % 1 = 0, try_cast({decimal_sql} AS {data_type}), NULL)"
    )
    return f"coalesce(try_cast({expr} AS {data_type}), {integer_sql})"
