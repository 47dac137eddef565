"""Map free-form spreadsheet headers to student history fields."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Headers that registries use for each field, in order of preference.
HEADER_ALIASES = {
    "programme": ("programme", "program", "course of study", "department"),
    "entry_year": ("entry year", "year of entry", "admission year"),
    "gpa_100": ("100 level gpa", "100l gpa", "first year gpa", "year 1 gpa", "gpa 100"),
    "gpa_200": (
        "200 level gpa",
        "200l gpa",
        "second year gpa",
        "year 2 gpa",
        "gpa 200",
    ),
    "gpa_300": ("300 level gpa", "300l gpa", "third year gpa", "year 3 gpa", "gpa 300"),
    "final_cgpa": (
        "final cgpa",
        "overall cgpa",
        "graduation cgpa",
        "final cumulative gpa",
    ),
}

# Ambiguous headers, used only when no other alias matches the field.
FALLBACK_ALIASES = {"final_cgpa": ("cgpa",)}


def normalise_headers(headers: Column) -> Column:
    """Lowercase each header in an array and remove all characters except a-z and 0-9."""
    return F.transform(
        headers, lambda header: F.regexp_replace(F.lower(header), "[^a-z0-9]+", "")
    )


def _first_position(values: Column, target: object) -> Column:
    return F.nullif(F.array_position(values, target), F.lit(0))


def _all_words_pattern(alias: str) -> str:
    return "".join(f"(?=.*{word})" for word in alias.split())


def best_match_position(
    headers: Column, aliases: Sequence[str], fallback_aliases: Sequence[str] = ()
) -> Column:
    """Return the 1-based position of the best-matching normalised header, or null if none match.

    Exact matches take precedence, in alias order; for duplicate headers, the last one is used.
    Next is the first header containing every word of any alias, then the fallback aliases.
    """
    exact_positions = [
        F.size(headers)
        + 1
        - _first_position(F.reverse(headers), alias.replace(" ", ""))
        for alias in aliases
    ]
    pattern = "^(?:" + "|".join(map(_all_words_pattern, aliases)) + ")"
    partial_position = _first_position(
        F.transform(headers, lambda header: header.rlike(pattern)), True
    )
    fallback_positions = [_first_position(headers, alias) for alias in fallback_aliases]
    return F.coalesce(*exact_positions, partial_position, *fallback_positions).cast(
        "int"
    )


def resolve_match_conflicts(
    positions_by_field: Mapping[str, Column],
) -> dict[str, Column]:
    """Assign each header to the last field that matches it, setting earlier matches to null."""
    resolved = {}
    positions = list(positions_by_field.values())
    for index, (field, position) in enumerate(positions_by_field.items()):
        has_later_match = position.isin(positions[index + 1 :])
        resolved[field] = F.when(has_later_match, None).otherwise(position)
    return resolved
