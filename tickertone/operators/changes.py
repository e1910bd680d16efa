"""Change data capture (CDC): diff two snapshots of a keyed table and apply the changes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.joins import join_null_safe


def compute_changes(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    tolerances: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return one row per key in either snapshot, with ``change_type`` inserted, deleted, updated or unchanged.

    Deleted rows contain the old values; all others contain the new values. Comparisons are null-safe, and numbers
    within their column's tolerance are treated as equal.
    """
    tolerances = tolerances or {}
    join_condition = " AND ".join(f"old.`{key}` <=> new.`{key}`" for key in keys)
    values_match = " AND ".join(
        (
            f"(old.`{name}` <=> new.`{name}` OR abs(old.`{name}` - new.`{name}`) <= {tolerances[name]})"
            if name in tolerances
            else f"old.`{name}` <=> new.`{name}`"
        )
        for name in new_df.columns
    )
    row_struct = "struct(" + ", ".join(f"`{name}`" for name in new_df.columns) + ")"
    change_type = f"""
        CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
             WHEN {values_match} THEN 'unchanged' ELSE 'updated' END
    """
    return (
        old_df.selectExpr(f"{row_struct} AS old")
        .join(new_df.selectExpr(f"{row_struct} AS new"), F.expr(join_condition), "full")
        .selectExpr("coalesce(new, old) AS kept", f"{change_type} AS change_type")
        .selectExpr("kept.*", "change_type")
    )


def apply_changes(df: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply the inserts, updates and deletes from :func:`compute_changes` to ``df``. The operation is idempotent."""
    unmatched_df = join_null_safe(df, changes.select(*keys), keys, "left_anti")
    return unmatched_df.unionByName(
        changes.filter("change_type != 'deleted'").drop("change_type")
    )
