"""Test helpers for building small DataFrames, running SQL statements and comparing rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tickertone.queries import sql
from tickertone.schemas import BRONZE, to_ddl
from tickertone.sources.dataset import INPUT_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from dict or tuple rows, filling missing columns with nulls."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(
        records,
        pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()),
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def make_bronze_df(spark, source, rows):
    return make_df(spark, BRONZE[source], rows)


def collect_dicts(result):
    """Collect a DataFrame's rows as dicts with UTC timestamps. Other iterables are returned as lists."""
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def collect_tuples(result, *columns):
    return [
        tuple(row[name] for name in columns or row) for row in collect_dicts(result)
    ]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""

    def sort_key(row):
        items = sorted(row.items(), key=lambda item: item[0] in float_columns)
        return [
            (
                value is None,
                float(f"{value:.6g}") if isinstance(value, float) else value,
            )
            for _, value in items
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right and type(left) is type(right)

    actual, expected = collect_dicts(actual), collect_dicts(expected)
    float_columns = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            map(values_match, actual_row.values(), expected_row.values())
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


class InputTables:
    """A directory of Parquet input tables that can be read as Python rows or queried as DuckDB views."""

    def __init__(self, folder: Path):
        self.folder = str(folder)

    def __getitem__(self, name):
        return self._arrow(name).to_pylist()

    def stated(self, name, **table_overrides):
        """Run the library's named SQL statement in DuckDB and return its rows, optionally overriding input tables."""
        return self.run(sql.statement(name), **table_overrides)

    def run(self, statement, **table_overrides):
        with duckdb.connect() as connection:
            connection.execute("SET TimeZone = 'UTC'")
            for table, schema in INPUT_TABLES.items():
                if table in statement:
                    rows = table_overrides.get(table)
                    connection.register(
                        table,
                        (
                            self._arrow(table)
                            if rows is None
                            else make_arrow_table(schema, rows)
                        ),
                    )
            for path in Path(self.folder).glob("*.parquet"):
                if path.stem not in INPUT_TABLES and f"FROM {path.stem}" in statement:
                    connection.register(path.stem, self._arrow(path.stem))
            return connection.sql(statement).to_arrow_table().to_pylist()

    def _arrow(self, name):
        return pq.read_table(Path(self.folder, f"{name}.parquet"))
