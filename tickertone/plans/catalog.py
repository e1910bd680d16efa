"""Profile a published warehouse through the Spark catalog, using only its schema names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators.frames import union_by_name
from tickertone.sources.warehouse import LAYERS


def profile_columns(
    spark: SparkSession, schema_names: Sequence[str] = tuple(LAYERS)
) -> DataFrame:
    """Return the data type, table row count and null count for every published column. Each table is scanned once."""

    def profile_table(layer: str, schema: str, table_name: str) -> DataFrame:
        df = spark.table(f"`{schema}`.{table_name}")
        column_structs = ", ".join(
            f"struct('{column}' AS column_name, '{data_type}' AS data_type, count(*) AS table_rows, "
            f"count(*) - count(`{column}`) AS null_rows)"
            for column, data_type in df.dtypes
        )
        return df.selectExpr(
            f"'{layer}' AS layer",
            f"'{table_name}' AS table_name",
            f"inline(array({column_structs}))",
        )

    return union_by_name(
        profile_table(layer, schema, table_name)
        for layer, schema in zip(LAYERS, schema_names)
        for table_name in LAYERS[layer]
    )
