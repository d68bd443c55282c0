"""Parallel staging of a CSV file that is too large for a single task.

A line feed terminates a record only outside quotes, so a reader cannot start mid-file without
knowing whether it is inside a quoted cell. Spark therefore treats such a file as unsplittable.
This module reads it in two parallel passes instead, without shuffling its content:

1. Scan each byte range, counting its quotes and finding its record ends for both possible initial
   quote states. Running sums over one row per range then give the actual state and record numbers.
2. Parse complete records in each task, from its range's first record end to the next range's.

The format is RFC 4180 in UTF-8, with LF or CRLF and an optional byte order mark. Quote counting is
only correct if every quote either encloses a cell or is escaped by doubling, so any other quote is
an error. Headers are matched as for workbooks. Missing cells are null, and cells without a header
are ignored.
"""

import logging
from codecs import BOM_UTF8
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lead, lit

from waitscope import schemas
from waitscope.functions.text import WHITE_SPACE, null_if_missing
from waitscope.plans.resources import materialize_with_aggregates, observed
from waitscope.schemas import SHEET_CELLS, SHEET_HEADERS, MissingColumnsError
from waitscope.sources.files import Folder

log = logging.getLogger(__name__)

RANGE_BYTES = 32 * 1024 * 1024
# A longer record fails the job, since it can only be caused by an unclosed quote.
MAX_RECORD_BYTES = 256 * 1024 * 1024

_MIN_RANGE_BYTES = 256 * 1024
_QUOTE, _COMMA, _RETURN, _LINE_FEED = b'",\r\n'
_SHEET_COLUMNS = dict(zip(SHEET_HEADERS, SHEET_CELLS, strict=True))


class MalformedCsvError(ValueError):
    """Raised when a CSV file has unbalanced or misplaced quotes."""


@dataclass(frozen=True)
class StagingReport:
    """Counts of a file's data records: read, omitted as empty, and stored."""

    records_read: int
    records_omitted: int
    records_stored: int


def stage_csv(
    spark: SparkSession, path: str, output_dir: str, range_bytes: int | None = None
) -> StagingReport:
    """Write the non-empty records to a new Parquet folder as staged rows.

    Missing cells become null, and `source_row` is the record number.
    """
    cells = (null_if_missing(col(name)).alias(name) for name in SHEET_CELLS)
    file_name = lit(path.rpartition("/")[2]).alias("source_file")
    records_df = read_records(spark, path, range_bytes)
    staged_df = records_df.select(
        file_name, col("record_no").alias("source_row"), *cells
    )
    has_value = coalesce(*SHEET_CELLS).isNotNull()
    observed_df, get_counts = observed(staged_df, F.count("*"), count_if(has_value))
    observed_df.filter(has_value).write.parquet(output_dir)
    read_count, stored_count = (count or 0 for count in get_counts())
    report = StagingReport(read_count, read_count - stored_count, stored_count)
    log.info("Staged %s: %s", path, report)
    return report


def read_records(
    spark: SparkSession,
    path: str,
    range_bytes: int | None = None,
    columns: Mapping[str, str] = _SHEET_COLUMNS,
) -> DataFrame:
    """Read each data record's raw cells and its `record_no`, counting the header as record 1.

    `columns` maps the required headers to column names and defaults to the eight sheet columns.
    Raises `MissingColumnsError` if a header is missing, and `MalformedCsvError` if a quoted cell
    is never closed. The result does not depend on `range_bytes`.
    """
    uri = Folder(spark, path).arrow_uri
    with _open_input_file(uri) as file:
        file_size = file.size()
    bytes_per_core = file_size // spark.sparkContext.defaultParallelism + 1
    range_bytes = range_bytes or min(RANGE_BYTES, max(_MIN_RANGE_BYTES, bytes_per_core))
    num_tasks = file_size // max(range_bytes, _MIN_RANGE_BYTES) + 1

    scanned_df = _scan_byte_ranges(
        spark.range(0, file_size, range_bytes, num_tasks), uri, range_bytes
    )
    ranges_df, [quote_count] = materialize_with_aggregates(scanned_df, F.sum("quotes"))
    if (quote_count or 0) % 2:
        raise MalformedCsvError(f"A quoted cell of {path} never ends")
    splits_df, [header_end, max_split_bytes] = materialize_with_aggregates(
        _align_ranges_to_records(ranges_df, file_size),
        F.min("start"),
        expr("max(stop - start)"),
    )
    if (
        max(header_end or file_size, max_split_bytes or 0)
        > range_bytes + MAX_RECORD_BYTES
    ):
        raise MalformedCsvError(
            f"A record of {path} is longer than {MAX_RECORD_BYTES} bytes"
        )
    header_indices = _find_header_indices(uri, header_end or file_size, [*columns])
    schema = {"record_no": "bigint", **dict.fromkeys(columns.values(), "string")}

    def parse_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _open_input_file(uri) as file:
            for split in (split for batch in batches for split in batch.to_pylist()):
                cells, record_offsets = _parse_cells(
                    file.read_at(split["stop"] - split["start"], split["start"])
                )
                cell_indices = (record_offsets[:-1] + index for index in header_indices)
                arrays = (
                    cells.take(pa.array(idx, mask=idx >= record_offsets[1:]))
                    for idx in cell_indices
                )
                record_numbers = split["first_record"] + np.arange(
                    len(record_offsets) - 1
                )
                yield pa.record_batch([record_numbers, *arrays], [*schema])

    return (
        splits_df.filter("start < stop")
        .repartition(num_tasks)
        .mapInArrow(parse_splits, schemas.to_ddl(schema))
    )


def _open_input_file(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def _scan_byte_ranges(offsets_df: DataFrame, uri: str, range_bytes: int) -> DataFrame:
    """Count the quotes and record ends in each byte range, and locate its first record end.

    `ends` and `first_end` hold one value per initial state: outside quotes, then inside quotes.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _open_input_file(uri) as file:
            for offset in (
                offset for batch in batches for offset in batch["id"].to_pylist()
            ):
                data = np.frombuffer(file.read_at(range_bytes, offset), np.uint8)
                quotes, line_feeds = (
                    np.flatnonzero(data == byte) for byte in (_QUOTE, _LINE_FEED)
                )
                parity = quotes.searchsorted(line_feeds) % 2
                ends_by_state = [
                    offset + line_feeds[parity == state] for state in (0, 1)
                ]
                yield pa.record_batch(
                    {
                        "offset": [offset],
                        "quotes": [len(quotes)],
                        "ends": [[len(ends) for ends in ends_by_state]],
                        "first_end": [
                            [ends[0] if len(ends) else -1 for ends in ends_by_state]
                        ],
                    }
                )

    schema = "offset bigint, quotes bigint, ends array<bigint>, first_end array<bigint>"
    return offsets_df.mapInArrow(scan_partition, schema)


def _align_ranges_to_records(ranges_df: DataFrame, file_size: int) -> DataFrame:
    """Return record-aligned splits: `start` and `stop` offsets, and the `first_record` number."""
    offset_window = Window.orderBy("offset")
    quote_state = ((F.sum("quotes").over(offset_window) - col("quotes")) % 2).cast(
        "int"
    )
    return (
        ranges_df.withColumn("state", quote_state)
        .selectExpr("offset", "ends[state] AS ends", "first_end[state] + 1 AS start")
        .filter("ends > 0")
        .select(
            "start",
            lead("start", default=file_size).over(offset_window).alias("stop"),
            (F.sum("ends").over(offset_window) - col("ends") + 2).alias("first_record"),
        )
    )


def _find_header_indices(uri: str, header_end: int, headers: list[str]) -> list[int]:
    """Return the column index of each required header."""
    with _open_input_file(uri) as file:
        cells, _ = _parse_cells(file.read(header_end).removeprefix(BOM_UTF8))
    names = [name.strip(WHITE_SPACE) for name in cells.to_pylist()]
    if missing := [header for header in headers if header not in names]:
        raise MissingColumnsError(f"Required headers are absent: {', '.join(missing)}")
    return [names.index(header) for header in headers]


def _parse_cells(records: bytes) -> tuple[pa.StringArray, np.ndarray]:
    """Parse complete records into a flat array of cells and the record offsets into that array.

    The offsets give the index of each record's first cell, followed by the total cell count.
    """
    data = np.frombuffer(records.removesuffix(b"\n") + b"\n", np.uint8)
    quotes = np.flatnonzero(data == _QUOTE)
    opening, closing = quotes[::2], quotes[1::2]
    # For a quote at position 0, index -1 wraps around to the trailing line feed.
    invalid_quotes = np.concatenate(
        [
            opening[~np.isin(data[opening - 1], [_COMMA, _LINE_FEED, _QUOTE])],
            closing[~np.isin(data[closing + 1], [_COMMA, _LINE_FEED, _QUOTE, _RETURN])],
        ]
    )
    if len(invalid_quotes):
        snippet = records[max(0, invalid_quotes.min() - 30) : invalid_quotes.min() + 30]
        raise MalformedCsvError(
            f"A quote neither opens nor closes a cell in {snippet!r}"
        )

    cell_ends = np.flatnonzero((data == _COMMA) | (data == _LINE_FEED))
    cell_ends = cell_ends[quotes.searchsorted(cell_ends) % 2 == 0]
    last_cell_indices = np.flatnonzero(data[cell_ends] == _LINE_FEED)
    cr_candidates = cell_ends[last_cell_indices] - 1
    # An escaped quote ("") parses as a closing quote and an opening one. Keep the second as data.
    delimiters = [cell_ends, closing, opening[data[opening - 1] != _QUOTE]]
    drop_indices = np.sort(
        np.concatenate([*delimiters, cr_candidates[data[cr_candidates] == _RETURN]])
    )
    cell_offsets = np.append(
        0, cell_ends - drop_indices.searchsorted(cell_ends)
    ).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(cell_offsets),
        pa.py_buffer(np.delete(data, drop_indices)),
    ]
    cells = pa.Array.from_buffers(pa.binary(), len(cell_ends), buffers)
    return cells.cast(pa.string()), np.append(0, last_cell_indices + 1)
