"""Decoding workbooks and checking their structure. The damaged files are made up for the tests."""

import html
import io
import re
import zipfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import (
    HEADERS,
    make_df,
    make_sheet_row,
    to_sorted_tuples,
    make_workbook,
    make_workbook_from_xml,
)
from tests.comparing import assert_same_rows, get_final_plan
from waitscope.operators import cleaning, delivery_checks
from waitscope.queries import deliveries, inputs
from waitscope.schemas import SHEET_CELLS
from waitscope.sources import inbox, workbooks, xlsx
from waitscope.sources.workbooks import DATA_SHEET

SAMPLE_WORKBOOKS = {
    "good": make_workbook(
        make_sheet_row(),
        [None] * 8,
        make_sheet_row(data_year=2030),
        make_sheet_row(data_year="2019FY"),
        ["NA"] * 8,
    ),
    "headers only": make_workbook(),
    "no usable row": make_workbook([None, "Provincial", "East"]),
    "old years": make_workbook(make_sheet_row(data_year=1999)),
    "two absent": make_workbook(make_sheet_row()[1:7], headers=HEADERS[1:7]),
    "no headers": make_workbook(make_sheet_row(), headers=[]),
    "other sheet": make_workbook(make_sheet_row(), sheet_name="Summary"),
    "cut off": make_workbook(make_sheet_row())[:200],
    "no bytes": b"",
}


def decode_workbooks(spark, contents):
    rows = [
        {"source_file": name, "file_bytes": data} for name, data in contents.items()
    ]
    return workbooks.decode(make_df(spark, "workbook_files", rows), all_cells=True)


def test_read_sheet_preserves_raw_text_for_all_cell_types():
    shared_strings = "<si><r><t>Al</t></r><r><rPr><b/></rPr><t>der </t></r><rPh><t>hint</t></rPh></si>"
    rows = """
        <row r="2"><c r="B2" t="s"><v>0</v></c><c><v>1.250E+01</v></c><c r="D2"/></row>
        <row><c r="AB3" t="inlineStr"><is><t>a &amp; b</t></is></c>
             <c t="str"><f>A1</f><v>worked out</v></c></row>"""
    assert xlsx.read_sheet(
        make_workbook_from_xml(rows, shared_strings), DATA_SHEET
    ) == {
        2: {1: "Alder ", 2: "1.250E+01"},
        3: {27: "a & b", 28: "worked out"},
    }


def test_read_sheet_reads_all_rows_across_chunks():
    rows = [[f"name {number}", number] for number in range(20_000)]
    sheet = xlsx.read_sheet(make_workbook(*rows), DATA_SHEET)
    assert [sheet[number + 4] for _, number in rows] == [
        {0: a, 1: str(b)} for a, b in rows
    ]


@pytest.mark.parametrize(
    "rows",
    [
        '<row r="4"><c',
        '<row><c t="s"><v>9</v></c></row>',
        '<row r="x"/>',
        '<row r="99999999999999999999"/>',
        '<row><c r="ZZZZZ1"/></row>',
    ],
)
def test_malformed_sheet_xml_raises_unreadable_error(rows):
    with pytest.raises(xlsx.UnreadableWorkbookError):
        xlsx.read_sheet(make_workbook_from_xml(rows), DATA_SHEET)


def test_single_byte_corruption_raises_only_unreadable_error():
    content = make_workbook(make_sheet_row())
    for position in range(len(content)):
        corrupted = (
            content[:position]
            + bytes([content[position] ^ 0xFF])
            + content[position + 1 :]
        )
        try:
            xlsx.read_sheet(corrupted, DATA_SHEET)
        except xlsx.UnreadableWorkbookError:
            continue


def test_read_sheet_matches_regex_parser_on_sample_workbooks(medium_dir):
    def extract_text(xml: str) -> str:
        return html.unescape("".join(re.findall(r"<[tv](?: [^>]*)?>([^<]*)<", xml)))

    compared_count = 0
    files = pq.read_table(Path(medium_dir, "workbook_files.parquet"))
    for content in files["file_bytes"].to_pylist():
        if not zipfile.is_zipfile(io.BytesIO(content)) or not xlsx.read_sheet(
            content, DATA_SHEET
        ):
            continue
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = {name: archive.read(name).decode() for name in archive.namelist()}
        shared_strings = [
            *map(
                extract_text, members.get("xl/sharedStrings.xml", "").split("<si>")[1:]
            )
        ]
        sheets = [
            {
                (int(row), ord(column) - ord("A")): text
                for column, row, attrs, xml in re.findall(
                    r'<c r="(.)(\d+)"(.*?)>(.*?)</c>', sheet, re.S
                )
                if (
                    text := (
                        shared_strings[int(extract_text(xml))]
                        if attrs == ' t="s"'
                        else extract_text(xml)
                    )
                )
            }
            for sheet in members.values()
        ]
        rows = xlsx.read_sheet(content, DATA_SHEET).items()
        assert {
            (row, col): text for row, cells in rows for col, text in cells.items()
        } in sheets
        compared_count += 1
    assert compared_count > 50


def test_header_matching_trims_ignores_order_and_uses_first_duplicate(spark):
    headers = ["Remark", "\xa0Metric ", "Data year", "Metric", "region", None]
    content = make_workbook(
        ["x", " Volume", 2020, "ignored", "East", "y"],
        ["only a remark"],
        headers=headers,
    )
    staged_df = workbooks.extract_staged_rows(decode_workbooks(spark, {"a": content}))
    assert to_sorted_tuples(staged_df) == [
        ("a", 4, None, None, None, None, " Volume", "2020", None, None)
    ]


def test_workbook_round_trip_preserves_rows(spark, odd_dir):
    original_df = cleaning.nullify_missing_values(
        inputs.read_staged_input(spark, odd_dir)
    )
    ingested_df = deliveries.ingest_workbooks(spark, odd_dir)
    assert_same_rows(ingested_df, original_df.dropna(how="all", subset=SHEET_CELLS))


def test_read_folder_returns_unescaped_names_and_includes_empty_files(spark, tmp_path):
    files = {"a b+c%41.xlsx": b"data", "empty (1).xlsx": b""}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    assert dict(workbooks.read_folder(spark, str(tmp_path)).collect()) == files


def test_decode_does_not_shuffle(spark, tmp_path):
    for name in ("a.xlsx", "_b.xlsx"):
        (tmp_path / name).write_bytes(make_workbook(make_sheet_row()))
    plan = get_final_plan(workbooks.decode(workbooks.read_folder(spark, str(tmp_path))))
    assert "Exchange" not in plan


def test_skipped_temp_files_are_logged(tmp_path, caplog):
    temp_name = inbox.new_temp_file_name()
    for name in (temp_name, "_upload"):
        (tmp_path / name).write_bytes(b"")
    assert [name for name, *_ in inbox.list_deliveries(tmp_path.as_uri())] == [
        "_upload"
    ]
    assert temp_name in caplog.text


def test_unreadable_files_are_listed_with_a_reason(spark):
    assert to_sorted_tuples(
        workbooks.find_unreadable_files(decode_workbooks(spark, SAMPLE_WORKBOOKS))
    ) == [
        ("cut off", "unreadable", "File is not a zip file"),
        ("no bytes", "unreadable", "File is empty"),
        ("other sheet", "no_sheet", f"No sheet is named '{DATA_SHEET}'"),
    ]


def test_validate_workbooks_reports_status_per_file(spark):
    assert to_sorted_tuples(
        delivery_checks.validate_workbooks(decode_workbooks(spark, SAMPLE_WORKBOOKS))
    ) == [
        ("cut off", "unreadable", None, None, None),
        ("good", "passed", None, 3, 1),
        ("headers only", "empty", None, 0, 0),
        ("no bytes", "unreadable", None, None, None),
        ("no headers", "missing_columns", ", ".join(HEADERS), None, None),
        ("no usable row", "empty", None, 0, 0),
        ("old years", "passed", None, 1, 0),
        ("other sheet", "no_sheet", None, None, None),
        (
            "two absent",
            "missing_columns",
            "Province/territory, Indicator result",
            None,
            None,
        ),
    ]


def test_profile_sheet_structure(spark):
    sparse_workbook = make_workbook(
        [None] * 9 + ["note"],
        [None] * 8 + ["stray"],
        headers=[*HEADERS, None, "Remark"],
    )
    profile_df = delivery_checks.profile_sheet_structure(
        decode_workbooks(spark, SAMPLE_WORKBOOKS | {"gappy": sparse_workbook})
    )
    assert to_sorted_tuples(profile_df) == [
        ("gappy", True, 1, 9, 0, 0, 0, 100 / 9),
        ("good", True, 4, 8, 0, 1, 1, 100 * 21 / 32),
        ("headers only", True, 0, 8, 0, 0, 0, None),
        ("no headers", False, 0, 0, 8, 0, 0, None),
        ("no usable row", True, 1, 8, 0, 0, 0, 25),
        ("old years", True, 1, 8, 0, 0, 1, 87.5),
        ("two absent", False, 1, 6, 2, 0, 0, 100 * 5 / 6),
    ]


def test_profile_sheet_columns(spark):
    headers = [
        " Province/Territory\t",
        None,
        "Sender  Remarks",
        "sender  remarks",
        "N/A",
    ]
    content = make_workbook(
        ["a", "b", "N/A", " ", None], ["a", None, None, "x", "y"], headers=headers
    )
    assert to_sorted_tuples(
        delivery_checks.profile_sheet_columns(
            decode_workbooks(spark, {"a": content, "b": b""})
        )
    ) == [
        ("a", 1, headers[0], "province/territory", 2),
        ("a", 3, headers[2], "sender__remarks", 0),
        ("a", 4, headers[3], "sender__remarks", 2),
        ("a", 5, "N/A", "n/a", 1),
    ]
