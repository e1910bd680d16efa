"""Data quality checks. Each check returns a table's violations; an empty result means it passed."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.columns import aliased_exprs
from tickertone.operators.frames import create_df_from_rows, union_by_name


@dataclass(frozen=True)
class ColumnCheck:
    """Base class for single-column checks."""

    column: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)


@dataclass(frozen=True)
class NotNull(ColumnCheck):
    """Report rows where the column is null."""

    name: ClassVar[str] = "not_null"

    def fails(self) -> Column:
        return F.isnull(self.column)

    def violations(self, df: DataFrame) -> DataFrame:
        return df.filter(self.fails())


@dataclass(frozen=True)
class ValueBetween(ColumnCheck):
    """Report rows whose value is outside the inclusive bounds. Nulls pass."""

    name: ClassVar[str] = "value_between"
    lowest: float
    highest: float

    def fails(self) -> Column:
        return ~F.col(self.column).between(self.lowest, self.highest)

    def violations(self, df: DataFrame) -> DataFrame:
        return df.filter(self.fails())


@dataclass(frozen=True)
class AcceptedValues(ColumnCheck):
    """Report each distinct value not in the accepted list, with its row count ``n``. Nulls pass."""

    name: ClassVar[str] = "accepted_values"
    values: tuple

    def fails(self) -> Column:
        return F.isnotnull(self.column) & ~F.col(self.column).isin(list(self.values))

    def violations(self, df: DataFrame) -> DataFrame:
        return _count_by(df.filter(self.fails()), self.columns)


@dataclass(frozen=True)
class Unique(ColumnCheck):
    """Report each duplicate value, with its row count ``n``. Nulls pass."""

    name: ClassVar[str] = "unique"

    def violations(self, df: DataFrame) -> DataFrame:
        return UniqueCombination(self.columns).violations(
            df.filter(F.isnotnull(self.column))
        )


@dataclass(frozen=True)
class UniqueCombination:
    """Report each duplicate composite key, with its row count ``n``. Nulls compare as equal."""

    name: ClassVar[str] = "unique_combination"
    columns: tuple[str, ...]

    def violations(self, df: DataFrame) -> DataFrame:
        return _count_by(df, self.columns).filter("n > 1")


@dataclass(frozen=True)
class Relationship(ColumnCheck):
    """Check referential integrity: report rows whose foreign key is missing from the parent table. Nulls pass."""

    name: ClassVar[str] = "relationships"
    parent_table: str
    parent_column: str

    def violations(self, df: DataFrame, parent_df: DataFrame) -> DataFrame:
        # The hint forces a separate shuffle on the parent side, which Spark needs to split a skewed child key.
        parent_keys = (
            parent_df.select(self.parent_column)
            .distinct()
            .toDF("_parent_key")
            .hint("rebalance")
        )
        child_df = df.filter(F.isnotnull(self.column))
        return child_df.join(
            parent_keys, F.expr(f"`{self.column}` = _parent_key"), "left_anti"
        )


Check = (
    NotNull | ValueBetween | AcceptedValues | Unique | UniqueCombination | Relationship
)
RowCheck = NotNull | ValueBetween | AcceptedValues


def failed_columns(checks: Sequence[RowCheck]) -> Column:
    """Return each row's failing column names, sorted and comma-separated, or an empty string if all checks pass."""
    failed_names = F.array(*(F.when(check.fails(), check.column) for check in checks))
    return F.array_join(F.sort_array(F.array_distinct(failed_names)), ",")


def count_failures(
    suite: Mapping[str, Sequence[Check]], read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Run the checks for several tables in a single query and return the violation count for each check.

    ``read_table`` loads a table by name. A table's not-null and range checks share one scan. Its filter is pushed
    down to Parquet, so row groups without violations are skipped based on their statistics.
    """
    check_metadata, violation_dfs = [], []
    for table_name, checks in suite.items():
        df, row_predicates = read_table(table_name), {}
        for check in checks:
            check_no = len(check_metadata)
            check_metadata.append(
                (check_no, table_name, check.name, ",".join(check.columns))
            )
            if isinstance(check, NotNull | ValueBetween):
                row_predicates[check_no] = check.fails()
            else:
                parent_dfs = (
                    [read_table(check.parent_table)]
                    if isinstance(check, Relationship)
                    else []
                )
                violation_dfs.append(
                    check.violations(df, *parent_dfs).selectExpr(
                        f"{check_no} AS check_no"
                    )
                )
        if row_predicates:
            failed_checks = F.array(
                *(
                    F.when(predicate, check_no)
                    for check_no, predicate in row_predicates.items()
                )
            )
            violation_dfs.append(
                df.filter(reduce(or_, row_predicates.values())).select(
                    F.explode(failed_checks).alias("check_no")
                )
            )

    failure_counts = (
        union_by_name(violation_dfs)
        .groupBy("check_no")
        .agg(*aliased_exprs(failures="count(*)"))
    )
    metadata_fields = {
        "table_name": "string",
        "check_name": "string",
        "column_names": "string",
    }
    return (
        create_df_from_rows(
            failure_counts.sparkSession,
            check_metadata,
            {"check_no": "int"} | metadata_fields,
        )
        .join(
            F.broadcast(failure_counts), "check_no", "left"
        )  # Safe to broadcast: at most one row per check.
        .selectExpr(*metadata_fields, "coalesce(failures, 0) AS failures")
    )


def _count_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(*aliased_exprs(n="count(*)"))
