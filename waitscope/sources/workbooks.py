"""Read delivered workbooks and decode them into rows of cell text.

Workbooks are not splittable, so each is decoded by one task and parallelism is across files. The
format limits a sheet to about a million rows, which bounds the memory used per task.
See `sources.inbox` for which files in a folder count as deliveries.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from waitscope.functions.text import WHITE_SPACE, null_if_missing
from waitscope.schemas import SHEET_CELLS, SHEET_HEADERS
from waitscope.sources import inbox, xlsx
from waitscope.sources.archive import decode_file_name
from waitscope.sources.files import Folder
from waitscope.sources.tables import create_literal_table

DATA_SHEET = "Wait times 2008 to 2023"
HEADER_ROW = 3

# Reasons for rejecting a file before its rows are validated.
UNREADABLE = "unreadable"
NO_SHEET = "no_sheet"
MISSING_COLUMNS = "missing_columns"

_SOURCE_REGISTERED_SETTING = "spark.waitscope.inboxRegistered"
_LINE_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "checksum": pa.string(),
        "problem": pa.string(),
        "problem_detail": pa.string(),
        "source_row": pa.int64(),
        "cells": pa.list_(pa.string()),
        **dict.fromkeys(SHEET_CELLS, pa.string()),
    }
)
_NULL_CELLS = (None,) * len(SHEET_CELLS)
_LINES_PER_BATCH = 10_000


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every delivered file in a folder as `source_file` and `file_bytes`."""
    return _select_file_content(spark.read.load(**_build_source_options(spark, folder)))


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the `name`, `size` and `modified_ns` of every delivered file without opening it."""
    files = inbox.list_deliveries(Folder(spark, folder).arrow_uri)
    return create_literal_table(spark, inbox.FILE_IDENTITY_COLUMNS, files)


def read_listed_files(
    listing_df: DataFrame, folder: str, total_bytes: int
) -> DataFrame:
    """Like `read_folder`, for a subset of `list_folder` rows whose sizes sum to `total_bytes`."""
    uri = Folder(listing_df.sparkSession, folder).arrow_uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file for batch in batches for file in zip(*batch.to_pydict().values()))
        return inbox.read_files(uri, files)

    parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = listing_df.select(*inbox.FILE_IDENTITY_COLUMNS).repartition(
        max(parallelism, total_bytes // inbox.TASK_BYTES)
    )
    return _select_file_content(
        partitioned_df.mapInArrow(read_partition, from_arrow_schema(inbox.SCHEMA))
    )


def stream_folder(
    spark: SparkSession, folder: str, files_per_batch: int, ledger_dir: str
) -> DataFrame:
    """Stream the rows of `read_folder` as files arrive, recording each batch in `ledger_dir`."""
    options = {
        "files_per_batch": files_per_batch,
        "ledger": Folder(spark, ledger_dir).arrow_uri,
    }
    return _select_file_content(
        spark.readStream.load(**_build_source_options(spark, folder), **options)
    )


def checksum() -> Column:
    """Return the SHA-256 checksum of a file's content."""
    return sha2("file_bytes", 256)


def decode(
    files_df: DataFrame, sheet_name: str = DATA_SHEET, *, all_cells: bool = False
) -> DataFrame:
    """Decode each file into the lines of its data sheet, starting at the header row.

    Data lines have the eight staging columns. Every file, even an unreadable one, also produces a
    line whose `source_row` is `HEADER_ROW`. `problem` and `problem_detail` explain why a file
    cannot be loaded. With `all_cells`, `cells` holds the text under every non-empty header, indexed
    by column.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = []
        for batch in batches:
            for file_name, digest, content in zip(*batch.columns, strict=True):
                file_metadata = (file_name.as_py(), digest.as_py())
                for line in _iter_sheet_lines(content.as_py(), sheet_name, all_cells):
                    lines.append(file_metadata + line)
                    if len(lines) == _LINES_PER_BATCH:
                        yield _to_record_batch(lines)
                        lines = []
        if lines:
            yield _to_record_batch(lines)

    contents_df = files_df.select("source_file", checksum(), "file_bytes")
    return contents_df.mapInArrow(decode_partition, from_arrow_schema(_LINE_SCHEMA))


def extract_staged_rows(lines_df: DataFrame) -> DataFrame:
    """Return the data rows with a value in any required column. Missing cells become null."""
    cells = (null_if_missing(col(name)).alias(name) for name in SHEET_CELLS)
    return lines_df.select("source_file", "source_row", *cells).dropna(
        how="all", subset=SHEET_CELLS
    )


def find_unreadable_files(lines_df: DataFrame) -> DataFrame:
    """Return the files whose data sheet could not be read, with the reason."""
    unreadable_df = lines_df.where(col("problem").isin(UNREADABLE, NO_SHEET))
    return unreadable_df.selectExpr(
        "source_file", "problem", "problem_detail AS reason"
    )


def _build_source_options(spark: SparkSession, folder: str) -> dict:
    if not spark.conf.get(_SOURCE_REGISTERED_SETTING, None):
        spark.dataSource.register(inbox.InboxSource)
        spark.conf.set(_SOURCE_REGISTERED_SETTING, "true")
    uri = Folder(spark, folder).arrow_uri
    parallelism = spark.sparkContext.defaultParallelism
    return {"format": inbox.FORMAT, "path": uri, "least_tasks": parallelism}


def _select_file_content(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        decode_file_name(col("name")).alias("source_file"), "file_bytes"
    )


def _iter_sheet_lines(
    content: bytes, sheet_name: str, all_cells: bool
) -> Iterator[tuple]:
    """Yield the lines of one file as tuples of the `_LINE_SCHEMA` fields from `problem` onward."""
    try:
        sheet = xlsx.read_sheet(content, sheet_name)
    except xlsx.UnreadableWorkbookError as error:
        yield UNREADABLE, str(error), HEADER_ROW, None, *_NULL_CELLS
        return
    if sheet is None:
        yield NO_SHEET, f"No sheet is named '{sheet_name}'", HEADER_ROW, None, *_NULL_CELLS
        return

    headers = sheet.setdefault(HEADER_ROW, {})
    column_indices = [
        i if i in headers else None for i in range(max(headers, default=-1) + 1)
    ]
    names = [headers.get(i, "").strip(WHITE_SPACE) for i in column_indices]
    required_indices = [
        names.index(header) if header in names else None for header in SHEET_HEADERS
    ]
    missing_headers = ", ".join(
        header for header in SHEET_HEADERS if header not in names
    )
    problem = (MISSING_COLUMNS, missing_headers) if missing_headers else (None, None)
    for row_number, row in sheet.items():
        if row_number >= HEADER_ROW:
            cells = [*map(row.get, column_indices)] if all_cells else None
            staging_values = (
                map(row.get, required_indices)
                if row_number > HEADER_ROW
                else _NULL_CELLS
            )
            yield *problem, row_number, cells, *staging_values


def _to_record_batch(lines: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(lines, pa.struct(_LINE_SCHEMA)))
