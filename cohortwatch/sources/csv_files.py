"""Parse source CSV files, each with its own header, into records using column expressions.

Spark's CSV source assumes one header for all files, maps columns by position and validates
records individually. Source files differ in columns, column order and encoding, and must be
accepted or rejected as a whole. They are therefore loaded as bytes, one row per file, and
parsed without a shuffle.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.text import null_if_missing
from cohortwatch.schemas import EXTRA_COLUMNS

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'


def parse_csv_files(
    files_df: DataFrame, delimiter: str = ",", latin1_fallback: bool = False
) -> DataFrame:
    """Parse ``file_bytes`` into ``encoding``, ``header``, ``records`` and ``problem``.

    ``records`` is an array of arrays of cells. Blank lines and a byte-order mark are dropped.
    ``problem`` is null for a readable file; otherwise it is LOST, NOT_UTF8, OPEN_QUOTE, EMPTY or
    RECORD_TOO_LONG. With ``latin1_fallback``, a file that is not valid UTF-8 is read as Latin-1.
    """
    content, text = F.col("file_bytes"), F.col("text")
    is_utf8 = F.is_valid_utf8(content.cast("string"))
    fallback_text = F.decode(content, "ISO-8859-1") if latin1_fallback else None
    utf8_text = F.when(
        is_utf8, F.regexp_replace(content.cast("string"), r"\A\x{FEFF}", "")
    )

    # Each match is anchored to the end of the previous one, so matching stops at an unclosed quote.
    # An empty match occurs only at the end of the text, so it confirms the whole file was parsed.
    delimiter_pattern = re.escape(delimiter)
    field_pattern = (
        f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{delimiter_pattern}\\r\\n]*+'
    )
    record_pattern = f"\\G[\\r\\n]*+({field_pattern}(?:{delimiter_pattern}{field_pattern})*+)(?:[\\r\\n]|\\z)"
    lines = F.regexp_extract_all(text, F.lit(record_pattern))
    table = F.transform(
        F.array_remove("lines", ""),
        lambda line: _split_fields(line, field_pattern, delimiter),
    )

    header_size = F.size(F.get("table", 0))
    error_code = (
        F.when(content.isNull(), "LOST")
        .when(F.col("lines").isNull(), "NOT_UTF8")
        .when(~F.array_contains("lines", ""), "OPEN_QUOTE")
        .when(F.size("table") == 0, "EMPTY")
        .when(
            F.exists("table", lambda cells: F.size(cells) > header_size),
            "RECORD_TOO_LONG",
        )
    )
    parsed = F.struct(
        F.when(is_utf8, "utf-8")
        .when(F.col("lines").isNotNull(), "latin-1")
        .alias("encoding"),
        F.get("table", 0).alias("header"),
        F.slice("table", 2, F.size("table")).alias("records"),
        error_code.alias("problem"),
    )
    # Expand the struct with a generator so downstream filters don't re-evaluate the parse.
    return (
        files_df.withColumn("text", utf8_text.otherwise(fallback_text))
        .withColumn("lines", lines)
        .withColumn("table", table)
        .select("file_id", "file_path", F.inline(F.array(parsed)))
    )


def _split_fields(line: Column, field_pattern: str, delimiter: str) -> Column:
    delimiter_pattern = re.escape(delimiter)
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(delimiter)), F.lit(f"({field_pattern}){delimiter_pattern}")
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, delimiter_pattern)
    )


def _unquote(cell: Column) -> Column:
    """Strip enclosing quotes and unescape doubled ones, keeping text after the closing quote."""
    content, trailing = (
        F.regexp_extract(cell, f'"({_QUOTED_CONTENT_PATTERN})"((?s).*)', group)
        for group in (1, 2)
    )
    unquoted = F.concat(F.replace(content, F.lit('""'), F.lit('"')), trailing)
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)


def find_unreadable_files(parsed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return file_id, file_path, ``reason`` and the ``keep`` columns for unreadable files."""
    return parsed_df.filter(F.col("problem").isNotNull()).select(
        "file_id", "file_path", F.col("problem").alias("reason"), *keep
    )


def extract_records(
    parsed_df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode readable files into one row per record, mapping cells to ``columns`` by header name.

    The result has file_id, a 1-based ``record_no``, the file-level ``keep`` columns, ``columns``
    as strings, and an ``extra_columns`` map of all other columns. Absent columns, missing trailing
    fields and missing-value markers all become null. For duplicate headers, the first is used.
    """
    expected_names = F.lit(list(columns))

    def get_positions(names: Column) -> Column:
        return F.transform(
            names, lambda name: (F.array_position("header", name) - 1).cast("int")
        )

    def get_cell(position: Column) -> Column:
        return null_if_missing(F.get("cells", position))

    extra_names = F.array_except("header", expected_names)
    indexed_df = parsed_df.filter(F.col("problem").isNull()).withColumns(
        {
            "positions": get_positions(expected_names),
            "extra_positions": F.map_from_arrays(
                extra_names, get_positions(extra_names)
            ),
        }
    )
    records_df = indexed_df.select("*", F.posexplode("records").alias("index", "cells"))
    return records_df.select(
        "file_id",
        (F.col("index") + 1).alias("record_no"),
        *keep,
        *(
            get_cell(F.col("positions")[index]).alias(name)
            for index, name in enumerate(columns)
        ),
        F.transform_values(
            "extra_positions", lambda _, position: get_cell(position)
        ).alias(EXTRA_COLUMNS),
    )
