import pytest

from cohortwatch.errors import UntrainableDataError
from cohortwatch.jobs.ingest import load_history
from cohortwatch.operators.history import map_headers
from cohortwatch.operators.reshaping import create_literal_df
from tests.support import assert_same_rows


def create_sheets_df(spark, *sheets):
    rows = [
        (sheet_id, row_no, f"Sheet {sheet_id}", cells)
        for sheet_id, sheet in enumerate(sheets)
        for row_no, cells in enumerate(sheet, start=1)
    ]
    schema = "sheet_id bigint, row_no int, sheet_name string, cells array<string>"
    return create_literal_df(spark, rows, schema)


def test_header_matching_rules(spark):
    expected = [
        # Alias order takes precedence over column order; the last duplicate header is used.
        (["Department", "PROGRAM", "program."], {"programme": 3}),
        # A keyword match selects the first column whose header contains all the keywords.
        ([None, "GPA in Second Year", "second-year gpa (old)"], {"gpa_200": 2}),
        # 'gpa' also matches as a substring of 'cgpa', and a bare 'cgpa' is the final fallback.
        (["CGPA100", "cgpa", "CGPA"], {"gpa_100": 1, "final_cgpa": 2}),
        (["cgpa", "CGPA at Graduation"], {"final_cgpa": 2}),
        # If two fields match the same header, the later is mapped and the earlier stays unmapped.
        (["Programme entry year", "Home department"], {"entry_year": 1}),
        ([], {}),
    ]
    mapped_df = map_headers(
        create_sheets_df(spark, *([cells] for cells, _ in expected)), ["sheet_id"]
    )
    for row, (_, positions) in zip(sorted(mapped_df.collect()), expected, strict=True):
        actual = {
            name: pos
            for name, pos in row.asDict().items()
            if pos and name != "sheet_id"
        }
        assert actual == {f"{field}_col": pos for field, pos in positions.items()}


def test_history_keeps_labelled_rows_but_selects_features_from_all_rows(
    spark, output_dir
):
    sheets_df = create_sheets_df(
        spark,
        [["CGPA", "Year 1 GPA", "Entry Year"], [" 3.5", "ABS"], ["3,4", "2.0", "2019"]],
        [["Programme", "Final CGPA"], [None, "4"], ["Weaving", "1e999"]],
        [["Programme", "Year 2 GPA"], ["Weaving", "3.0"]],
    )
    run = load_history(sheets_df, ["sheet_id"], output_dir)
    assert run.metadata() == {"features": ["programme", "entry_year", "gpa_100"]}
    assert_same_rows(
        run.table("history"),
        [
            (0, 2, "Sheet 0", None, None, None, None, 3.5),
            (1, 2, None, None, None, None, None, 4.0),
        ],
    )


def test_history_requires_yearly_gpa(spark, output_dir):
    sheets_df = create_sheets_df(spark, [["Programme", "CGPA"], ["Weaving", "3.5"]])
    with pytest.raises(UntrainableDataError, match="yearly GPA"):
        load_history(sheets_df, ["sheet_id"], output_dir)
