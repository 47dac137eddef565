"""Decode XLSX bytes into cells inside Spark tasks.

This module imports nothing from the package, so it can be pickled by value and shipped with the
tasks instead of being installed on executors.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa

CELL_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("sheet_no", pa.int32()),
        ("row_no", pa.int32()),
        ("col_no", pa.int32()),
        ("sheet_name", pa.string()),
        ("text_value", pa.string()),
        ("number_value", pa.float64()),
        ("problem", pa.string()),
    ]
)

# Maximum sheet dimensions allowed by the XLSX format.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384

_CELLS_PER_BATCH = 50_000
_CELL_REF_PATTERN = re.compile(r"([A-Z]+)([0-9]+)")
_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode (file_id, file_bytes) batches into cells, with one error row per unreadable file."""
    buffer: list[tuple] = []
    for batch in batches:
        for file_id, content in zip(
            batch["file_id"].to_pylist(), batch["file_bytes"], strict=True
        ):
            buffer += _parse_file(file_id, content.as_py())
            if len(buffer) >= _CELLS_PER_BATCH:
                yield from _to_batches(buffer)
                buffer = []
    yield from _to_batches(buffer)


def _to_batches(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(rows), _CELLS_PER_BATCH):
        columns = zip(*rows[start : start + _CELLS_PER_BATCH], strict=True)
        yield pa.record_batch([list(column) for column in columns], schema=CELL_SCHEMA)


def _parse_file(file_id: int, content: bytes | None) -> list[tuple]:
    error_message = "the file is lost"
    if content is not None:
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                return [
                    (file_id, *cell, None) for cell in _iter_workbook_cells(archive)
                ]
        except _CORRUPT_FILE_ERRORS as error:
            error_message = f"{type(error).__name__}: {error}"
    return [(file_id, None, None, None, None, None, None, error_message)]


def _iter_workbook_cells(archive: zipfile.ZipFile) -> Iterator[tuple]:
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    relationships = _read_relationships(archive, workbook_path)
    strings_path = relationships.get("sharedStrings", "xl/sharedStrings.xml")
    has_strings = strings_path in archive.namelist()
    shared_strings = (
        [_extract_text(item) for item in _iter_elements(archive, strings_path, "si")]
        if has_strings
        else []
    )

    for sheet_no, sheet in enumerate(
        _iter_elements(archive, workbook_path, "sheet"), start=1
    ):
        attributes = {
            name.rpartition("}")[2]: value for name, value in sheet.attrib.items()
        }
        sheet_name = _unescape(attributes["name"])
        for row_no, col_no, cell in _iter_sheet_cells(
            archive, relationships[attributes["id"]]
        ):
            text, number = _parse_cell_value(cell, shared_strings)
            if text is not None or number is not None:
                yield sheet_no, row_no, col_no, sheet_name, text, number


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship target paths, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            path
        )
    return targets


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream a part's elements with the given local name, freeing each one after use."""
    suffix = "}" + tag
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix) or element.tag == tag:
                yield element
                element.clear()


def _find_children(parent: ElementTree.Element, tag: str) -> list[ElementTree.Element]:
    """Return the children with the given local name; a wildcard XPath is several times slower."""
    suffix = "}" + tag
    return [child for child in parent if child.tag.endswith(suffix) or child.tag == tag]


def _iter_sheet_cells(
    archive: zipfile.ZipFile, part: str
) -> Iterator[tuple[int, int, ElementTree.Element]]:
    """Yield (row_no, col_no, cell). A cell with no reference is placed after the previous cell."""
    row_no, col_no_cache = 0, {}
    for row in _iter_elements(archive, part, "row"):
        row_no, col_no = int(row.get("r", row_no + 1)), 0
        for cell in _find_children(row, "c"):
            ref_match = _CELL_REF_PATTERN.fullmatch(cell.get("r", ""))
            if ref_match:
                letters, digits = ref_match.groups()
                if letters not in col_no_cache:
                    col_no_cache[letters] = _column_number(letters)
                row_no = int(digits)
                col_no = col_no_cache[letters]
            else:
                col_no += 1
            if not (0 < row_no <= MAX_ROWS and col_no <= MAX_COLUMNS):
                raise ValueError(
                    f"row {row_no}, column {col_no} lies outside the sheet"
                )
            yield row_no, col_no, cell


def _column_number(letters: str) -> int:
    return sum(
        (ord(letter) - 64) * 26**power for power, letter in enumerate(reversed(letters))
    )


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> tuple[str | None, float | None]:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        inline_strings = _find_children(cell, "is")
        return (_extract_text(inline_strings[0]) if inline_strings else None), None
    values = _find_children(cell, "v")
    raw_value = values[0].text if values else None
    if not raw_value:
        return None, None
    if cell_type == "n":
        return None, float(raw_value)
    if cell_type == "s":
        return shared_strings[int(raw_value)], None
    if cell_type == "b":
        return ("TRUE" if raw_value == "1" else "FALSE"), None
    return _unescape(raw_value), None


def _extract_text(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic runs."""
    text_nodes = [
        node
        for run in [item, *_find_children(item, "r")]
        for node in _find_children(run, "t")
    ]
    return _unescape("".join(node.text or "" for node in text_nodes))


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    code_units = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
