"""Compare CSV parsing with Python's csv module, and exports with their source data.

All file contents in this module, including the malformed ones, are synthetic.
"""

import csv
import io
import random
import zipfile
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from cohortwatch.errors import MissingColumnsError
from cohortwatch.functions.text import NULL_MARKERS
from cohortwatch.jobs import ingest
from cohortwatch.operators.reshaping import create_literal_df
from cohortwatch.plans.cases.queries import decisions_csv_export
from cohortwatch.plans.files import queries
from cohortwatch.schemas import COURSE_FEATURES, UPLOAD_TEXT_COLUMNS
from cohortwatch.sources import csv_export, csv_files, tables
from cohortwatch.sources.outputs import get_latest_run
from cohortwatch.sources.tables import read_file_folder
from tests.support import assert_same_rows, connect, load, source_files

COURSE_COLUMNS = sorted({*COURSE_FEATURES.names, "g3"} - {"subject"})


def parse_csv(text: str, delimiter: str = ",") -> list[list[str]] | None:
    """Return the header and records, or None if the text is empty or malformed."""
    *rows, last_row = csv.reader(
        io.StringIO(text + "\nEND", newline=""), delimiter=delimiter
    )
    rows = [row for row in rows if row]
    is_valid = (
        last_row == ["END"] and rows and all(len(row) <= len(rows[0]) for row in rows)
    )
    return rows if is_valid else None


def read_files(data_dir, kind, delimiter=",", encodings=("utf-8-sig",)):
    """Yield each file's row, encoding, header (None if unreadable) and numbered record dicts."""
    files_pdf = (
        load(data_dir, "source_files")
        .query("file_kind == @kind")
        .sort_values("file_id")
    )
    for file in files_pdf.itertuples():
        rows = encoding = None
        for encoding in encodings if file.file_bytes is not None else ():
            try:
                rows = parse_csv(file.file_bytes.decode(encoding), delimiter)
                break
            except UnicodeDecodeError:
                continue
        header, *data_rows = rows or [None]
        records = [
            {k: v for k, v in zip(header, x) if v not in NULL_MARKERS}
            for x in data_rows
        ]
        yield file, encoding, header, list(enumerate(records, start=1))


def test_parser_matches_csv_module_on_random_text(spark):
    rng = random.Random(7)
    tokens = ["a", "é", " ", "\\", ",", ",", '"', '""', "\n", "\r\n", "$1"]
    texts = [
        rng.choice(["", "x,y,z\n"]) + "".join(rng.choices(tokens, k=i % 14))
        for i in range(3000)
    ]
    parsed_df = csv_files.parse_csv_files(
        source_files(spark, [text.encode() for text in texts])
    )
    for row in parsed_df.collect():
        actual = None if row.problem else [row.header, *row.records]
        assert actual == parse_csv(texts[row.file_id - 1]), repr(texts[row.file_id - 1])


def test_parses_large_files_and_long_quoted_fields(spark):
    note = 'line with ""quotes"", commas\n' * 20_000
    content = f'id,note\n1,"{note}"\n' + "2,plain\n" * 50_000
    parsed_df = csv_files.parse_csv_files(source_files(spark, [content.encode()]))
    records = csv_files.extract_records(parsed_df, ["note"]).collect()
    assert len(records) == 50_001
    assert records[0].note == note.replace('""', '"')


def test_rejects_unreadable_uploads_and_preserves_extra_columns(spark, output_dir):
    contents = [
        None,
        b"\xef\xbb\xbf\n",
        b"a\n\xe9",
        b'a\n"open',
        b"a\n1,2",
        b"room,gpa_100\n007\n",
    ]
    run = ingest.ingest_upload_files(source_files(spark, contents), output_dir)
    reasons = ["LOST", "EMPTY", "NOT_UTF8", "OPEN_QUOTE", "RECORD_TOO_LONG"]
    assert_same_rows(
        run.table("rejected").select("file_id", "reason"), enumerate(reasons, start=1)
    )
    (record,) = run.table("records").collect()
    assert (record.gpa_100, record.extra_columns) == (None, {"room": "007"})


def test_upload_ingest_matches_reference(spark, larger_dir):
    expected = []
    for file, _, header, records in read_files(larger_dir, "upload"):
        for record_no, record in records if header else [(0, {})]:
            values = map(record.get, UPLOAD_TEXT_COLUMNS)
            expected.append((file.file_id, record_no, header is not None, *values))
    assert_same_rows(queries.upload_files_ingest(spark, larger_dir), expected)


def test_case_file_decode_and_merge_match_reference(spark, larger_dir):
    decoded, merged = [], {}
    files = read_files(larger_dir, "cases", encodings=("utf-8", "latin-1"))
    for file, encoding, header, records in files:
        for record_no, record in records:
            values = map(
                record.get, ("student_id", "student_name", "programme", "remark")
            )
            decoded.append((file.file_id, record_no, encoding, *values))
            if "student_name" not in header:
                record["student_name"] = "Not provided"
            default_id = (
                "UNASSIGNED" if "student_id" in header else f"CASE-{record_no:04d}"
            )
            key = record.get("student_id", default_id)
            merged[key] = (key, file.file_id, *map(record.get, UPLOAD_TEXT_COLUMNS[1:]))
    assert {row[2] for row in decoded} == {"utf-8", "latin-1"}
    assert_same_rows(queries.case_files_decode(spark, larger_dir), decoded)
    assert_same_rows(queries.case_files_merge(spark, larger_dir), merged.values())


def test_case_file_merge_preserves_all_columns(spark, output_dir):
    contents = [
        b"student_id,no. of `calls`\nA,1\nB,2\n",
        b"Programme,student_id\nWeaving,A\n",
    ]
    run = ingest.merge_case_files(source_files(spark, contents), output_dir)
    schema = StructType()
    for name in ("student_id", "no. of `calls`", "Programme_"):
        schema.add(name, "string")
    assert_same_rows(
        run.csv("watchlist", schema), [("A", None, "Weaving"), ("B", "2", None)]
    )


def test_course_ingest_matches_reference(spark, larger_dir, output_dir):
    def cast_value(name, text):
        if name in COURSE_FEATURES.categorical:
            return text
        return int(text) if text and text.lstrip("-").isdigit() else None

    expected, rejected = [], {}
    output_columns = (
        "school",
        "sex",
        "age",
        "mjob",
        "studytime",
        "absences",
        "g1",
        "g2",
        "g3",
    )
    for file, _, header, records in read_files(larger_dir, "course", delimiter=";"):
        if missing := set(COURSE_COLUMNS) - {name.lower() for name in header}:
            rejected[file.file_id] = missing
            continue
        subject = "math" if file.file_path.endswith("-mat.csv") else "portuguese"
        for record_no, record in records:
            normalized = {name.lower(): text for name, text in record.items()}
            *values, g3 = (
                cast_value(name, normalized.get(name)) for name in output_columns
            )
            fail = int(g3 is not None and g3 < 10)
            expected.append((file.file_id, record_no, subject, *values, g3, fail))

    assert_same_rows(
        queries.course_files_ingest(spark, larger_dir, output_dir), expected
    )
    run = get_latest_run(spark, output_dir)
    assert {
        x.file_id: set(x.missing_columns) for x in run.table("rejected").collect()
    } == rejected
    assert run.metadata()["records"] == len(expected)
    assert run.metadata()["failed"] == sum(row[-1] for row in expected)


def test_merges_file_with_thousands_of_columns(spark, output_dir):
    names = [f'c "{number}", é' for number in range(2_001)]
    wide_csv = io.StringIO()
    csv.writer(wide_csv).writerows(
        [["student_id", *names], ["A", *(f"{name}\n" for name in names)]]
    )
    name_collision_csv = b"student_id,gone,x,X,x_\nB,1,2,3,4\n"
    contents = [name_collision_csv, wide_csv.getvalue().encode(), b"student_id\nB\n"]
    run = ingest.merge_case_files(source_files(spark, contents), output_dir)

    merged = {}
    for path in Path(run.folder).glob("watchlist.csv/*.csv"):
        with path.open(encoding="utf-8", newline="") as part_file:
            merged |= {row["student_id"]: row for row in csv.DictReader(part_file)}
    assert all(
        merged["A"][name] == f"{name}\n" and merged["B"][name] == "" for name in names
    )
    assert {"gone", "X", "x_", "x__"} <= merged["B"].keys()


def test_folder_read_includes_empty_files_and_uppercase_extensions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_FILES_PER_PART", 2)
    contents = {
        "a é%20.csv": b"remark\nfirst\n",
        "b.csv": b"",
        "c.CSV": b"remark\nlast\n",
    }
    for name, content in (*contents.items(), ("d.txt", b"x")):
        (tmp_path / name).write_bytes(content)
    files_df = read_file_folder(spark, str(tmp_path), "csv")
    run = ingest.ingest_upload_files(files_df, str(tmp_path / "output"))
    assert_same_rows(
        run.table("records").select("file_id", "remark"), [(1, "first"), (3, "last")]
    )
    assert_same_rows(run.table("rejected"), [(2, f"file:{tmp_path}/b.csv", "EMPTY")])
    assert read_file_folder(spark, str(tmp_path), "xlsx").isEmpty()


def test_rejects_course_file_with_unknown_subject(spark, output_dir):
    content = ";".join(COURSE_COLUMNS).encode() + b"\n1;2\n"
    run = ingest.ingest_course_files(source_files(spark, [content]), output_dir)
    assert run.table("rejected").first().reason == "UNKNOWN_SUBJECT"
    assert run.metadata()["records"] == 0


def test_rejection_report_covers_all_file_kinds(spark, larger_dir):
    def is_valid(file) -> bool:
        if file.file_bytes is None:
            return False
        if file.file_kind == "workbook":
            return zipfile.is_zipfile(io.BytesIO(file.file_bytes))
        if file.file_kind == "course":
            header = parse_csv(file.file_bytes.decode().lower(), ";")[0]
            return set(COURSE_COLUMNS) <= set(header)
        encoding = "latin-1" if file.file_kind == "cases" else "utf-8-sig"
        text = file.file_bytes.decode(encoding, errors="replace")
        return "\N{REPLACEMENT CHARACTER}" not in text and parse_csv(text) is not None

    files = load(larger_dir, "source_files").itertuples()
    expected = [(x.file_id, x.file_path, x.file_kind) for x in files if not is_valid(x)]
    assert len({kind for *_, kind in expected}) == 4
    assert_same_rows(
        queries.rejected_files_report(spark, larger_dir).drop("reason"), expected
    )


def test_export_round_trips_arbitrary_text(spark, output_dir):
    rng = random.Random(3)
    tokens = [
        "a",
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "#",
        "NA",
        "\ufeff",
        "✓",
        "'",
    ]
    texts = ["".join(rng.choices(tokens, k=1 + i % 9)) for i in range(3000)]
    texts += ["x" * 100_000, "a\0b", "\0", "", None]
    rows = [(text, row_id, text) for row_id, text in enumerate(texts)]
    csv_export.write_csv(
        create_literal_df(spark, rows, "a string, id bigint, b string"), output_dir
    )

    reordered_schema = StructType.fromDDL("id bigint, b string, a string")
    expected = [
        (row_id, text or None, text or None) for row_id, text in enumerate(texts)
    ]
    assert_same_rows(csv_export.read_csv(spark, output_dir, reordered_schema), expected)
    with pytest.raises(MissingColumnsError, match="other"):
        csv_export.read_csv(spark, output_dir, StructType.fromDDL("other string"))


def test_second_export_replaces_first(spark, empty_dir, larger_dir, output_dir):
    assert decisions_csv_export(spark, empty_dir, output_dir).isEmpty()
    exported_df = decisions_csv_export(spark, larger_dir, output_dir)
    source_sql = """
        SELECT DISTINCT * EXCLUDE (decided_at) REPLACE (nullif(adviser_note, '') AS adviser_note)
        FROM adviser_decisions
    """
    expected = connect(larger_dir).execute(source_sql).fetchall()
    assert_same_rows(exported_df, expected)
    assert_same_rows(
        get_latest_run(spark, output_dir).csv("decisions", exported_df.schema), expected
    )
