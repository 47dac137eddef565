"""Helpers to create, union and unpivot DataFrames. None of them requires a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that the optimiser knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_with_position(
    rows: DataFrame, keep: Sequence[str], structs: Column, position_col: str
) -> DataFrame:
    """Explode an array of structs into rows of ``keep``, a 1-based position and struct fields."""
    exploded_df = rows.select(*keep, F.posexplode(structs).alias("index", "item"))
    return exploded_df.select(*keep, (F.col("index") + 1).alias(position_col), "item.*")


def build_record_cards(
    rows: DataFrame, key: str, display_fields: Mapping[str, Column]
) -> DataFrame:
    """Unpivot each record into (line_no, field, shown) rows, dropping null values."""
    line_structs = [
        F.struct(F.lit(field).alias("field"), text.alias("shown"))
        for field, text in display_fields.items()
    ]
    cards_df = explode_with_position(rows, [key], F.array(*line_structs), "line_no")
    return cards_df.where(F.col("shown").isNotNull())
