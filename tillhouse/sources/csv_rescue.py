"""Read untrusted CSV files with a fixed schema, preserving nonconforming values as rescued data.

Spark's CSV parser silently repairs malformed quoting, so lines are split with a strict regex instead. A field that
starts with a quote follows RFC 4180, and any other quote is a literal character. Multiline fields are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.files import escape_glob
from tillhouse.session import create_literal_df
from tillhouse.sources.csv_files import RESCUED_COLUMN, CsvFile, source_file_path
from tillhouse.sources.csv_types import (
    RAGGED,
    TYPE_MISMATCH,
    UNKNOWN_COLUMN,
    build_rescued_entry,
    build_rescued_column,
    strict_cast,
)
from tillhouse.sources.lineage import SOURCE_FILE

_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def read_with_rescued_data(
    spark: SparkSession, files: Sequence[CsvFile], schema: StructType
) -> DataFrame:
    """Return one row per non-empty data line, with the ``schema`` columns, ``_source_file`` and ``_rescued``.

    Header names must match exactly, and the first occurrence of a duplicate is used. A line with malformed quoting
    or a different field count than its header is rescued in full and all its values are null. Otherwise, a non-empty
    field is rescued if it maps to no column or cannot be cast to the column's type.
    """
    lines_df = _read_data_lines(spark, files).withColumn(
        "cells", _parse_csv_line(F.col("line"))
    )
    lines_df = lines_df.withColumn(
        "cells", F.when(F.size("cells") == F.size("names"), F.col("cells"))
    )
    indices = [F.array_position("names", name).cast("int") - 1 for name in schema.names]
    mapped_df = lines_df.withColumn(
        "texts",
        F.array(*(F.nullif(F.get("cells", index), F.lit("")) for index in indices)),
    )
    values = [
        strict_cast(F.col("texts")[index], field.dataType)
        for index, field in enumerate(schema)
    ]
    typed_df = mapped_df.withColumn(
        "values", F.struct(*values).cast(schema.toNullable())
    )

    def build_unknown_column_entry(cell: Column, index: Column) -> Column:
        name = F.col("names")[index]
        is_mapped = name.isin(schema.names) & (
            F.array_position("names", name) == index + 1
        )
        return build_rescued_entry(
            UNKNOWN_COLUMN, name, F.when(~is_mapped & (cell != ""), cell)
        )

    type_mismatches = [
        build_rescued_entry(
            TYPE_MISMATCH,
            F.lit(name),
            F.when(F.col("values")[name].isNull(), F.col("texts")[index]),
        )
        for index, name in enumerate(schema.names)
    ]
    malformed_line = F.array(build_rescued_entry(RAGGED, F.lit(None), F.col("line")))
    entries = F.coalesce(
        F.concat(
            F.array(*type_mismatches), F.transform("cells", build_unknown_column_entry)
        ),
        malformed_line,
    )
    return typed_df.select(
        "values.*",
        F.col("path").alias(SOURCE_FILE),
        build_rescued_column(entries).alias(RESCUED_COLUMN),
    )


def _read_data_lines(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Return every non-empty ``line`` except each file's header, with the file's ``path`` and header ``names``.

    Tasks do not know a line's position in its file, so lines equal to the header are filtered out and counted, then
    all but one are added back. Headers are small enough to broadcast because a batch has a bounded number of files.
    """
    headers_df = create_literal_df(
        spark, map(astuple, files), "path string, header string"
    )
    lookup_df = F.broadcast(
        headers_df.withColumn("names", _parse_csv_line(F.col("header")))
    )
    text_df = spark.read.text([escape_glob(file.path) for file in files])
    lines_df = (
        text_df.select(source_file_path().alias("path"), F.col("value").alias("line"))
        .filter("line != ''")
        .join(lookup_df, "path")
    )
    header_counts_df = (
        lines_df.filter("line = header")
        .groupBy(*lines_df.columns)
        .count()
        .filter("count > 1")
    )
    repeated_headers_df = header_counts_df.select(
        "*", F.explode(F.expr("sequence(2L, count)"))
    ).select(*lines_df.columns)
    return lines_df.filter("line != header").union(repeated_headers_df)


def _parse_csv_line(line: Column) -> Column:
    """Split a line into an array of unquoted fields, or return null if its quoting is malformed."""

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.startswith('"'), unescaped).otherwise(cell)

    cells = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_CELL_PATTERN})")),
        unquote,
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"), cells
    )
