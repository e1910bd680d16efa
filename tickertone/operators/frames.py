"""Helpers for creating and unioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickertone.schemas import Fields, to_ddl


def create_empty_df(spark: SparkSession, fields: Fields) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in fields.items()
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")


def create_df_from_rows(
    spark: SparkSession, rows: Sequence[tuple], fields: Fields
) -> DataFrame:
    """Create a DataFrame from rows on the driver, such as a job summary."""
    if not rows:
        return create_empty_df(spark, fields)
    return spark.createDataFrame(
        pa.table([list(column) for column in zip(*rows)], names=list(fields)),
        to_ddl(fields),
    )


def create_df_from_strings(
    spark: SparkSession, column_name: str, values: Iterable[str]
) -> DataFrame:
    """Create a single-column DataFrame from strings, such as the file names in a directory."""
    return create_df_from_rows(
        spark, [(value,) for value in values], {column_name: "string"}
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
