"""Parse registry workbooks into cell-level and row-level DataFrames.

Spark has no XLSX data source and workbooks are not splittable, so parsing is parallelised by file.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortwatch.operators.joins import skew_lookup_join
from cohortwatch.sources import xlsx

cloudpickle.register_pickle_by_value(xlsx)

SHEET_KEY = ("file_id", "sheet_no")


def parse_workbooks(files: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, plus one row with ``problem`` set per unreadable file.

    Each cell has a ``file_id``, 1-based ``sheet_no`` (in tab order), ``row_no`` and ``col_no``,
    a ``sheet_name``, and either a ``text_value`` or a ``number_value``.
    """
    file_contents = files.select("file_id", "file_bytes")
    return file_contents.mapInArrow(
        xlsx.decode_batches, from_arrow_schema(xlsx.CELL_SCHEMA)
    )


def filter_readable_cells(parsed: DataFrame) -> DataFrame:
    """Return the cells of the workbooks that were parsed successfully."""
    return parsed.where(F.col("problem").isNull()).drop("problem")


def find_unreadable_workbooks(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``file_id``, ``file_path`` and ``reason`` for each workbook that failed to parse."""
    failed = parsed.where(F.col("problem").isNotNull())
    return files.join(failed, "file_id").select(
        "file_id", "file_path", F.col("problem").alias("reason")
    )


def cells_to_rows(cells: DataFrame) -> DataFrame:
    """Collect each row's cells into a string array ``cells``, with nulls for empty cells.

    Sheets may have leading blank rows, so rows are renumbered to give the first non-empty row
    (the header) ``row_no`` 1.
    """
    number_text = F.regexp_replace(F.col("number_value").cast("string"), r"\.0$", "")
    entry = F.struct("col_no", F.coalesce("text_value", number_text).alias("text"))
    rows = cells.groupBy(*SHEET_KEY, "sheet_name", "row_no").agg(
        F.collect_list(entry).alias("entries"), F.max("col_no").alias("width")
    )
    cell_texts = F.transform(
        F.sequence(F.lit(1), "width"),
        lambda col_no: F.get(
            "entries.text", (F.array_position("entries.col_no", col_no) - 1).cast("int")
        ),
    )
    header_rows = cells.groupBy(*SHEET_KEY).agg(F.min("row_no").alias("top"))
    row_no = F.col("row_no") - F.col("top") + 1
    return skew_lookup_join(
        rows, header_rows, SHEET_KEY, identity=[*SHEET_KEY, "row_no"]
    ).select(
        *SHEET_KEY, row_no.alias("row_no"), "sheet_name", cell_texts.alias("cells")
    )
