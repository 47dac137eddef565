"""Test workbook decoding. The workbooks built here, including the corrupt ones, are synthetic."""

import io
import re
import zipfile
from html import unescape
from xml.etree import ElementPath

import pyarrow as pa

from cohortwatch.jobs.ingest import extract_workbooks
from cohortwatch.plans.files.queries import workbook_cells_extract
from cohortwatch.sources import workbooks, xlsx
from tests.support import assert_same_rows, load, source_files


def workbook(sheets: dict[str, str], strings: str = "") -> bytes:
    """Build an XLSX file whose sheet parts are numbered in reverse tab order."""
    tabs = list(zip(range(len(sheets), 0, -1), sheets))
    relationships = [
        f'<Relationship Id="r{n}" Type="x/worksheet" Target="/xl/s{n}.xml"/>'
        for n, _ in tabs
    ]
    relationships.append(
        '<Relationship Id="s" Type="x/sharedStrings" Target="text.xml"/>'
    )
    sheet_entries = "".join(
        f'<sheet name="{name}" r:id="r{number}"/>' for number, name in tabs
    )
    parts = {
        "_rels/.rels": '<R><Relationship Id="b" Type="x/officeDocument" Target="xl/b.xml"/></R>',
        "xl/_rels/b.xml.rels": f"<R>{''.join(relationships)}</R>",
        "xl/b.xml": f'<workbook xmlns="main" xmlns:r="links"><sheets>{sheet_entries}</sheets></workbook>',
        "xl/text.xml": f'<sst xmlns="main">{strings}</sst>',
        **{
            f"xl/s{n}.xml": f'<sheetData xmlns="main">{sheets[name]}</sheetData>'
            for n, name in tabs
        },
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


MIXED_WORKBOOK = workbook(
    {
        "Empty": "",
        "Art &amp; Design": """
            <row r="3">
              <c r="B3" t="s"><v>0</v></c><c t="inlineStr"><is><t>3.50</t></is></c>
              <c r="D3" s="1"/>
            </row>
            <row><c><v>2019</v></c><c t="b"><v>1</v></c><c r="AB4"><f>1/4</f><v>0.25</v></c></row>
        """,
    },
    strings="<si><r><t> caf</t></r><r><t>é_x000D_</t></r><rPh><t>hint</t></rPh></si>",
)


def test_parsing_preserves_cell_address_type_and_text(spark):
    cells_df = workbooks.filter_readable_cells(
        workbooks.parse_workbooks(source_files(spark, [MIXED_WORKBOOK]))
    )
    values = [
        (3, 2, " café\r", None),
        (3, 3, "3.50", None),
        (4, 1, None, 2019.0),
        (4, 2, "TRUE", None),
        (4, 28, None, 0.25),
    ]
    expected = [
        (1, 2, row, column, "Art & Design", *value) for row, column, *value in values
    ]
    assert_same_rows(cells_df, expected)
    assert_same_rows(
        workbooks.cells_to_rows(cells_df).select("row_no", "cells"),
        [(1, [None, " café\r", "3.50"]), (2, ["2019", "TRUE", *[None] * 25, "0.25"])],
    )


def test_corrupt_workbooks_are_rejected_without_failing_job(spark, output_dir):
    valid_row = '<row><c r="A1"><v>1</v></c></row>'
    contents = [
        None,
        b"",
        MIXED_WORKBOOK[:-40],
        workbook({"Fine": valid_row, "Broken": "<row><c>"}),
        workbook({"Dangling": '<row><c t="s"><v>5</v></c></row>'}),
        workbook({"Vast": '<row><c r="A99999999999"><v>1</v></c></row>'}),
        workbook({"Fine": valid_row}),
    ]
    run = extract_workbooks(source_files(spark, contents), output_dir)
    assert_same_rows(run.table("cells"), [(7, 1, 1, 1, "Fine", None, 1.0)])
    assert sorted(row.file_id for row in run.table("rejected").collect()) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_extracts_all_cell_values_from_sample_workbooks(spark, larger_dir):
    expected = []
    for file in (
        load(larger_dir, "source_files").query("file_kind == 'workbook'").itertuples()
    ):
        if not zipfile.is_zipfile(io.BytesIO(file.file_bytes or b"")):
            continue
        with zipfile.ZipFile(io.BytesIO(file.file_bytes)) as archive:
            xml = "".join(archive.read(name).decode() for name in archive.namelist())
        shared_strings = re.findall("<si><t[^>]*>([^<]*)", xml)
        raw_cells = re.findall(r'<c r="(\w)(\d+)"([^>]*)>.*?>([^<]+)</[vt]>', xml)
        for column, row, attributes, raw_value in raw_cells:
            text = (
                shared_strings[int(raw_value)] if 't="s"' in attributes else raw_value
            )
            value = (
                (unescape(text), None)
                if "t=" in attributes
                else (None, float(raw_value))
            )
            expected.append(
                (file.file_id, int(row), ord(column) - ord("A") + 1, *value)
            )
    cells_df = workbook_cells_extract(spark, larger_dir)
    assert_same_rows(cells_df.drop("sheet_no", "sheet_name"), expected)


def test_decoding_avoids_xpath_lookups_and_caches_column_numbers(monkeypatch):
    row_template = '<row><c r="A{0}"><v>{0}</v></c><c r="AB{0}" t="inlineStr"><is><t>x</t></is></c></row>'
    content = workbook({"Long": "".join(map(row_template.format, range(1, 51)))})
    batch = pa.record_batch({"file_id": [1], "file_bytes": [content]})
    calls = []
    original_column_number = xlsx._column_number
    with monkeypatch.context() as patch:
        patch.setattr(
            xlsx,
            "_column_number",
            lambda name: calls.append(name) or original_column_number(name),
        )
        patch.setattr(ElementPath, "iterfind", None)
        [cells] = xlsx.decode_batches([batch])
    assert calls == ["A", "AB"] and cells["col_no"].to_pylist() == [1, 28] * 50
    assert cells["number_value"].to_pylist()[::2] == list(range(1, 51))
    assert cells["text_value"].to_pylist() == [None, "x"] * 50
