"""Synthetic edge-case data and single-machine reference implementations of the operators."""

from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.operators.reshaping import create_literal_df

# Synthetic texts: blank, non-alphabetic, multi-script, containing control characters, very long.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "42",
    "one",
    "Two  WORDS",
    "naïve ÉCOLE 中文，没有空格。𓀀😀 \u00a0\u2003\x1c\x00 it's we'll",
    "<s> </s> <unk> <|endoftext|> ▁▁ <0x0A>",
    "same text twice",
    "same text twice",
    " ".join(f"Word{n * n % 1009}, and\nmore" for n in range(20_000)),
]

# Names of the operators' output and intermediate columns, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "n_tokens",
    "N_BYTES",
    "token_ids",
    "decoded",
    "score",
    "lang_pred",
    "license_matches",
    "label",
    "node",
    "row",
    "key",
    "vector",
    "id",
    "bucket",
    "draw",
    "target",
    "positions",
    "position",
    "origin",
    "start",
    "digest",
    "payload",
    "page",
    "part",
    "segments",
    "_share",
    "odd.`name",
)


def create_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return create_literal_df(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    extra_columns = (
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in rows.columns
    )
    return rows.select("*", *extra_columns)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            smaller, larger = sorted((components[left], components[right]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}
