"""Strictly parse JSON objects from a string column, once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"

# JSON value type by first character, after strings are prefixed with the marker. Anything else is a number.
_VALUE_KINDS_BY_PREFIX = {
    _STRING_MARKER: "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def with_json(
    df: DataFrame, output_col: str, json_text: Column, data_type: str
) -> DataFrame:
    """Parse the JSON object in ``json_text`` into the struct or map column ``output_col``.

    The column is null unless the text is exactly one complete object. A type mismatch nulls only the
    affected field. Spark's parser stops after the first value, so the text is wrapped in an object with
    a final sentinel field to detect trailing content. Trailing fields would pass that check, so the text
    must also parse as a single array element. Parsing runs inside a generator because the optimizer
    would otherwise duplicate it in every filter on a parsed field.
    """
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), json_text, F.lit("]"))) == 1
    )
    wrapped = F.when(
        is_single_value,
        F.concat(F.lit('{"_body":'), json_text, F.lit(',"_whole":true}')),
    )
    parsed = F.from_json(
        wrapped, f"_body {data_type}, _whole boolean", _STRICT_JSON_OPTIONS
    )
    return (
        df.select("*", F.inline(F.array(parsed)))
        .withColumn(output_col, F.expr("if(_whole, _body, null)"))
        .drop("_body", "_whole")
    )


def explode_json_fields(df: DataFrame, json_text: Column) -> DataFrame:
    """Explode each JSON object into one row per top-level field, adding ``field_name`` and ``value_kind``.

    Duplicate field names keep only the last value. Text that is not one complete object produces one row of kind
    ``unreadable``. Strings are prefixed with a marker first, since ``"3"`` and ``3`` are identical after parsing.
    """
    marked_json = F.regexp_replace(json_text, _STRING_TOKEN, f'"{_STRING_MARKER}$1"')
    fields_df = (
        with_json(df, "_object", marked_json, "map<string, string>")
        .filter("_object IS NULL OR size(_object) > 0")
        .withColumn("_last_first", F.reverse(F.map_entries("_object")))
        .withColumn("_names", F.col("_last_first.key"))
        .select("*", F.posexplode_outer("_last_first").alias("_position", "_field"))
        .filter("_field IS NULL OR array_position(_names, _field.key) = _position + 1")
    )
    value_kind = F.when(F.isnull("_field"), "unreadable").when(
        F.isnull("_field.value"), "null"
    )
    for prefix, kind_name in _VALUE_KINDS_BY_PREFIX.items():
        value_kind = value_kind.when(
            F.col("_field.value").startswith(prefix), kind_name
        )
    return fields_df.select(
        *df.columns,
        F.expr("substring(_field.key, 2)").alias("field_name"),
        value_kind.otherwise("number").alias("value_kind"),
    )
