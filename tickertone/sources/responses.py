"""Shared helpers for stored HTTP responses."""

from pyspark.sql import DataFrame

from tickertone.operators.frames import create_df_from_rows

MAX_COLLECTED_DUPLICATES = 100_000

SUCCESS_CONDITION = "status < 400"
"""SQL predicate for requests that received a non-error response."""


def build_failure_reason_sql(parsed_col: str) -> str:
    """Build SQL for a response's failure reason (null on success), given the name of its parsed body column."""
    return f"""
        CASE WHEN status IS NULL THEN 'no_response'
             WHEN NOT {SUCCESS_CONDITION} THEN 'http_error'
             WHEN {parsed_col} IS NULL THEN 'unreadable' END
    """


def deduplicate_responses(payloads: DataFrame, key_cols: list[str]) -> DataFrame:
    """Deduplicate responses on the string columns ``key_cols``.

    Duplicates are detected from the key columns alone, so only their bodies are shuffled. If there are too many
    duplicate keys to collect on the driver, all bodies are shuffled instead.
    """
    duplicate_keys = (
        payloads.groupBy(*key_cols)
        .count()
        .filter("count > 1")
        .drop("count")
        .take(MAX_COLLECTED_DUPLICATES + 1)
    )
    if not duplicate_keys:
        return payloads
    if len(duplicate_keys) > MAX_COLLECTED_DUPLICATES:
        return payloads.dropDuplicates(key_cols)
    duplicate_keys_df = create_df_from_rows(
        payloads.sparkSession, duplicate_keys, dict.fromkeys(key_cols, "string")
    ).hint("broadcast")
    unique_df, duplicates_df = (
        payloads.join(duplicate_keys_df, key_cols, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(duplicates_df.dropDuplicates(key_cols))
