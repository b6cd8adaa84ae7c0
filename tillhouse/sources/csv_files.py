"""Read CSV files with headers as string columns, mapping values to columns by name.

Spark maps CSV fields by position, so a file with a reordered header would load its values into the
wrong columns. To avoid this, files are grouped by header and each group is read with its own schema.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.files import HadoopFileSystem, escape_glob
from tillhouse.operators.unions import union_by_name
from tillhouse.session import MAX_THREADS
from tillhouse.sources.file_streams import create_file_stream_reader
from tillhouse.sources.lineage import INGESTED_AT, SOURCE_FILE

RESCUED_COLUMN = "_rescued"
RAGGED_LINE_COLUMN = "_ragged_line"
CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true"}

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class CsvFile:
    """The path and header line of a CSV file."""

    path: str
    first_line: str

    @cached_property
    def header(self) -> tuple[str, ...]:
        """Column names, trimmed and lowercased so that whitespace or case changes map to the same columns."""
        raw_names = next(csv.reader([self.first_line]))
        names = tuple(
            name.strip().lower() or f"_c{index}" for index, name in enumerate(raw_names)
        )
        if len(set(names)) < len(names):
            raise ValueError(f"The header of {self.path} names a column twice.")
        return names


def stream_file_paths(
    spark: SparkSession, directory: str, files_per_batch: int
) -> DataFrame:
    """Stream the ``path`` of every file under a directory exactly once, without opening the files."""
    reader = create_file_stream_reader(spark, "binaryFile", _LISTING_SCHEMA)
    return reader.load(directory, maxFilesPerTrigger=files_per_batch).select("path")


def list_file_batches(
    spark: SparkSession, directory: str, files_per_batch: int
) -> Iterator[list[str]]:
    """Yield the paths of all files under a directory in batches of at most ``files_per_batch``."""
    listing = (
        spark.read.load(directory, "binaryFile", recursiveFileLookup=True)
        .select("path")
        .toLocalIterator()
    )
    while paths := [file.path for file in islice(listing, files_per_batch)]:
        yield paths


def read_headers(
    fs: HadoopFileSystem, paths: Sequence[str], blank: str = " "
) -> list[CsvFile]:
    """Read only the header line of each file, skipping files that contain only ``blank`` lines."""
    sorted_paths = sorted(paths)
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        lines = pool.map(partial(fs.first_line, blank=blank), sorted_paths)
    return [
        CsvFile(path, line)
        for path, line in zip(sorted_paths, lines, strict=True)
        if line is not None
    ]


def read_raw_csv(
    spark: SparkSession, files: Sequence[CsvFile], multiline: bool
) -> DataFrame:
    """Read one or more files as string columns named by each file's header, and add ``_source_file``.

    Large files are split across tasks unless ``multiline`` is enabled.
    """
    paths_by_header = defaultdict(list)
    for file in files:
        paths_by_header[file.header].append(escape_glob(file.path))
    dfs = [
        spark.read.options(**CSV_OPTIONS)
        .schema(
            StructType(
                [
                    StructField(name, StringType())
                    for name in (*header, RAGGED_LINE_COLUMN)
                ]
            )
        )
        .csv(paths, multiLine=multiline, columnNameOfCorruptRecord=RAGGED_LINE_COLUMN)
        .withColumn(SOURCE_FILE, source_file_path())
        for header, paths in paths_by_header.items()
    ]
    return union_by_name(dfs)


def source_file_path() -> Column:
    """Return a row's source path, decoded to match file listings. Spark's file metadata percent-encodes it."""
    path = "_metadata.file_path"
    return F.expr(
        f"if(contains({path}, '%'), url_decode(replace({path}, '+', '%2B')), {path})"
    )


def get_data_columns(names: Iterable[str]) -> list[str]:
    """Return the columns that came from a header, excluding metadata columns added during ingestion."""
    return [
        name
        for name in names
        if name not in (RAGGED_LINE_COLUMN, RESCUED_COLUMN, INGESTED_AT, SOURCE_FILE)
    ]


@dataclass(frozen=True)
class HeaderDrift:
    """Schema drift between a file's header and the expected columns."""

    source_file: str
    added_columns: list[str]
    missing_columns: list[str]
    reordered: bool


def detect_header_drift(file: CsvFile, expected: Sequence[str]) -> HeaderDrift | None:
    """Compare a file's header with the expected columns, returning ``None`` if they match."""
    if list(file.header) == list(expected):
        return None
    common_columns = [name for name in file.header if name in expected]
    return HeaderDrift(
        file.path,
        added_columns=[name for name in file.header if name not in common_columns],
        missing_columns=[name for name in expected if name not in common_columns],
        reordered=common_columns != sorted(common_columns, key=expected.index),
    )
