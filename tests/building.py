"""Builders for small test tables and workbooks. All names and figures in the tests are synthetic."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from waitscope import Star
from waitscope.schemas import INPUT_TABLES, SHEET_CELLS, SHEET_HEADERS
from waitscope.sources.tables import create_literal_table
from waitscope.sources.workbooks import DATA_SHEET

ALDER, BIRCH, CEDAR, NATION = 1, 2, 3, 99
HIP, SCAN = 1, 2
METRIC_IDS_BY_CODE = {"P50": 1, "P90": 2, "VOL": 3, "BENCH": 4}
PROVINCIAL, REGIONAL, NATIONAL = 1, 2, 3

HEADERS = list(SHEET_HEADERS)
BASE_TIMESTAMP = datetime(2025, 1, 15, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

_fact_id_counter = count()


def make_records(table: str, *rows: Sequence) -> list[dict]:
    """Build input table records from values in column order. Trailing columns may be omitted."""
    return [dict(zip(INPUT_TABLES[table], row, strict=False)) for row in rows]


DIMENSIONS = {
    "dim_provinces": make_records(
        "dim_provinces",
        (ALDER, "AL", "Alder", "West"),
        (BIRCH, "BI", "New Birch", "West"),
        (CEDAR, "CE", "New Cedar", "East"),
        (NATION, "NW", "Nationwide", None),
    ),
    "dim_procedures": make_records(
        "dim_procedures",
        (HIP, "HIP", "Hip Repair", "Joint Surgery", None, True),
        (SCAN, "SCAN", "Scan", "Imaging", None, False),
    ),
    "dim_metrics": make_records(
        "dim_metrics",
        (1, "P50", "50th Percentile", "percentile", "Days"),
        (2, "P90", "90th Percentile", "percentile", "Days"),
        (3, "VOL", "Volume", "volume", "Number of cases"),
        (4, "BENCH", "% Meeting Benchmark", "benchmark", "Proportion"),
    ),
    "dim_reporting_levels": make_records(
        "dim_reporting_levels",
        (PROVINCIAL, "P", "Provincial"),
        (REGIONAL, "R", "Regional"),
        (NATIONAL, "N", "National"),
    ),
    "wait_targets": make_records("wait_targets", ("Hip Repair", 90)),
}


def to_decimal(value: object) -> Decimal | None:
    """Convert a number to an exact Decimal, preserving None."""
    return None if value is None else Decimal(str(value))


def make_fact(
    value: object, year: int = 2023, metric: str = "P50", **columns: object
) -> dict:
    """Build a fact record for hip repairs in Alder. `columns` overrides the defaults."""
    return {
        "wait_time_id": f"fact-{next(_fact_id_counter):07d}",
        "province_id": ALDER,
        "procedure_id": HIP,
        "metric_id": METRIC_IDS_BY_CODE[metric],
        "reporting_level_id": PROVINCIAL,
        "data_year": year,
        "indicator_result": to_decimal(value),
        **columns,
    }


def make_fact_series(
    values: Iterable, first_year: int = 2018, **columns: object
) -> list[dict]:
    """Build one fact record per value, in consecutive years starting at `first_year`."""
    return [
        make_fact(value, year, **columns)
        for year, value in enumerate(values, first_year)
    ]


def make_pending_fact(
    load_id: str, row_no: int, value: object = 10, **columns: object
) -> dict:
    """Build a pending fact record for the given load."""
    return {
        "load_id": load_id,
        "row_no": row_no,
        "prepared_at": BASE_TIMESTAMP,
    } | make_fact(value, **columns)


def make_sheet_row(result: object = "10", **cells: object) -> list:
    """Build the eight cells of a valid worksheet row. `cells` overrides the defaults."""
    defaults = [
        "Alder",
        "Provincial",
        "N/A",
        "Hip Repair",
        "50th Percentile",
        "2020",
        "Days",
        result,
    ]
    return list((dict(zip(SHEET_CELLS, defaults, strict=True)) | cells).values())


def make_staged_rows(source_file: str, *sheet_rows: Sequence) -> list[dict]:
    """Build staging records for one source file, numbered from the sheet's first data row."""
    rows = (
        (source_file, row_no, BASE_TIMESTAMP, *cells)
        for row_no, cells in enumerate(sheet_rows, 4)
    )
    return make_records("sheet_rows", *rows)


def make_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the schema of an input table. Missing values become null."""
    columns = INPUT_TABLES[table]
    return create_literal_table(
        spark, columns, ([row.get(name) for name in columns] for row in rows)
    )


def make_star(
    spark: SparkSession, facts: Iterable[Mapping] = (), **tables: list[dict]
) -> Star:
    """Build a star schema from `facts` and the default dimensions, which `tables` can override."""
    rows_by_table = DIMENSIONS | {"fact_wait_times": facts} | tables
    return Star(lambda name: make_df(spark, name, rows_by_table.get(name, [])))


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def write_table(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Write rows as one Parquet file with the schema of an input table."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in INPUT_TABLES[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all input tables to `data_dir`. Tables missing from `tables` are written empty."""
    for table in INPUT_TABLES:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def make_workbook(
    *data_rows: Sequence, headers: Sequence = HEADERS, sheet_name: str = DATA_SHEET
) -> bytes:
    """Build a workbook with two title rows, a header row and data rows, using shared strings."""
    string_ids: dict[str, int] = {}

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="s"><v>{string_ids.setdefault(value, len(string_ids))}</v></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    row_elements = []
    for row_no, values in enumerate([["Title"], ["Subtitle"], headers, *data_rows], 1):
        cells = "".join(
            render_cell(f"{chr(65 + i)}{row_no}", value)
            for i, value in enumerate(values)
        )
        row_elements.append(f'<row r="{row_no}">{cells}</row>' if cells else "")
    strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>' for text in string_ids
    )
    return make_workbook_from_xml("".join(row_elements), strings_xml, sheet_name)


def make_workbook_from_xml(
    rows_xml: str, strings_xml: str = "", sheet_name: str = DATA_SHEET
) -> bytes:
    """Build a workbook whose second sheet contains the given XML row elements."""

    def render_relationships(*targets: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="r{index}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(elements)}</Relationships>'

    sheets = f'<sheet name="Notes" r:id="r0"/><sheet name="{sheet_name}" r:id="r1"/>'
    members = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>{sheets}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "notes.xml"),
            ("worksheet", "/xl/data.xml"),
            ("sharedStrings", "text.xml"),
        ),
        "xl/notes.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/data.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/text.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()
