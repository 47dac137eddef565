"""Parsing and formatting of text cells, student identifiers and rule code arrays."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

UNASSIGNED_ID = "UNASSIGNED"
UNKNOWN_NAME = "Not provided"
CODE_SEPARATOR = " | "

# Strings treated as null in CSV files.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")

# The characters with the Unicode property White_Space.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, or null if invalid.

    The regex check is needed because a plain cast would accept '1.5d' and 'NaN'.
    """
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse an integer string as an int, or null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def null_if_missing(cell: Column) -> Column:
    """Replace empty strings and null markers with null, leaving other values unchanged."""
    return F.when(~cell.isin(*NULL_MARKERS), cell)


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, returning null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(WHITESPACE_CHARS)), F.lit(""))


def clean_student_id(typed: Column) -> Column:
    """Trim a user-entered student ID, defaulting to ``UNASSIGNED`` if blank."""
    return F.coalesce(trim_to_null(typed), F.lit(UNASSIGNED_ID))


def clean_student_name(typed: Column) -> Column:
    """Trim a user-entered name, defaulting to ``Not provided`` if blank."""
    return F.coalesce(trim_to_null(typed), F.lit(UNKNOWN_NAME))


def format_sequential_id(prefix: str, number: Column) -> Column:
    """Return ``prefix`` plus the number, zero-padded to four digits and never truncated."""
    return F.concat(F.lit(prefix), F.format_string("%04d", number))


def fixed_point(value: Column, decimals: int = 2) -> Column:
    """Format a number to ``decimals`` places without thousands separators.

    Applies half-even rounding to the exact binary value.
    """
    return F.replace(F.format_number(value, decimals), F.lit(","), F.lit(""))


def signed_fixed_point(value: Column) -> Column:
    """Format a number with an explicit sign and two decimal places; zero is '+0.00'."""
    return F.concat(F.when(value < 0, "-").otherwise("+"), fixed_point(F.abs(value)))


def percentage(fraction: Column) -> Column:
    """Format a fraction as a percentage with one decimal place."""
    return F.concat(fixed_point(fraction * 100, 1), F.lit("%"))


def translate(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``key`` in ``mapping``, returning null for unknown keys."""
    return F.try_element_at(
        F.create_map(*(F.lit(x) for pair in mapping.items() for x in pair)), key
    )


def matching_codes(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return an array of the codes whose conditions are true, in mapping order.

    If none match, the array is empty, or contains only ``otherwise`` when it is provided.
    """
    code_exprs = [
        F.when(condition, code).otherwise("") for code, condition in conditions.items()
    ]
    codes = F.array_remove(F.array(*code_exprs), "")
    if otherwise is None:
        return codes
    return F.when(reduce(or_, conditions.values()), codes).otherwise(
        F.array(F.lit(otherwise))
    )


def join_codes(codes: Column) -> Column:
    """Join an array of codes or messages into a delimited string for reports and exports."""
    return F.array_join(codes, CODE_SEPARATOR)


def missing_column_names(required: Sequence[str], header: Column) -> Column:
    """Return the required column names missing from the ``header`` array, in order."""
    return F.array_except(F.lit(list(required)), header)
