"""Per-key time series operators: as-of joins, validity intervals and gap detection.

A window partitioned only by key would send a skewed key's entire history to one task. These operators also
partition by time slice. Each slice is processed independently and needs only one summary row from other slices.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.columns import aliased_exprs
from tickertone.functions.times import DAY, to_micros, time_bucket
from tickertone.operators.frames import union_by_name
from tickertone.runtime import materialize


def as_of_join(
    events: DataFrame,
    series: DataFrame,
    key: str,
    event_time_col: str,
    series_time_col: str,
    offsets: Mapping[str, timedelta],
    tolerance: timedelta,
    slice_length: timedelta = DAY,
) -> DataFrame:
    """For each named offset, add the key's latest ``series`` row at or before the event time plus that offset.

    Each match is added as a struct, or null if no row is less than ``tolerance`` old. All events are preserved.
    Lookup timestamps are deduplicated, so events with the same key and timestamp share one lookup.
    """
    lookup_time_exprs = {
        name: f"timestamp_micros(unix_micros({event_time_col}) + {to_micros(offset)})"
        for name, offset in offsets.items()
    }
    value_cols = [name for name in series.columns if name != key]
    slice_id = time_bucket(F.col("_at"), slice_length)
    lookups = events.selectExpr(
        key,
        f"explode(array({', '.join(lookup_time_exprs.values())})) AS _at",
        "true AS _asked",
    ).distinct()
    observations = series.selectExpr("*", f"{series_time_col} AS _at").withColumn(
        "_slice", slice_id
    )

    # Carry each slice's last row forward to the later slices where it can still be within the tolerance.
    next_slices_expr = f"explode(sequence(_slice + 1, _slice + {max(1, math.ceil(tolerance / slice_length))})) AS _slice"
    carried_forward = (
        observations.groupBy(key, "_slice")
        .agg(
            *aliased_exprs(
                **{name: f"max_by({name}, _at)" for name in ("_at", *value_cols)}
            )
        )
        .selectExpr(key, "_at", *value_cols, next_slices_expr)
    )
    window_spec = f"PARTITION BY {key}, _slice ORDER BY _at, _asked NULLS FIRST ROWS UNBOUNDED PRECEDING"
    latest_row_expr = f"last(if(_asked, NULL, struct({', '.join(value_cols)})), true) OVER ({window_spec})"
    matches = (
        union_by_name(
            [observations, carried_forward, lookups.withColumn("_slice", slice_id)]
        )
        .selectExpr(key, "_at", "_asked", f"{latest_row_expr} AS _row")
        .filter(
            f"_asked AND unix_micros(_at) - unix_micros(_row.{series_time_col}) < {to_micros(tolerance)}"
        )
        .drop("_asked")
    )
    for name, time_expr in lookup_time_exprs.items():
        joined_df = events.withColumn("_at", F.expr(time_expr)).join(
            matches, [key, "_at"], "left"
        )
        events = joined_df.withColumnRenamed("_row", name).drop("_at")
    return events


def collapse_to_intervals(
    df: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    slice_length: timedelta = DAY,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_cols`` into validity intervals (SCD Type 2).

    Each interval has a 1-based ``stretch_no``, covers ``row_count`` rows and runs from ``valid_from`` until the next
    one starts at ``valid_to``, which is null for the last interval. Timestamps must be non-null and unique per key.
    """
    # First, reduce each run of equal values within a slice to its first row.
    slice_window = f"OVER (PARTITION BY {key}, _slice ORDER BY {time_col})"
    partial_intervals = materialize(
        df.select(
            key,
            time_col,
            F.struct(*value_cols).alias("_state"),
            time_bucket(F.col(time_col), slice_length).alias("_slice"),
        )
        .selectExpr(
            "*",
            f"NOT _state <=> lag(_state) {slice_window} AS _starts",
            f"count(*) OVER (PARTITION BY {key}, _slice) - row_number() {slice_window} + 1 AS _remaining",
        )
        .filter("_starts")
        .selectExpr(
            key,
            "_slice",
            "_state",
            time_col,
            f"row_number() {slice_window} - 1 AS _piece",
            f"lead({time_col}) {slice_window} AS _end",
            f"_remaining - lead(_remaining, 1, 0) {slice_window} AS _rows",
        )
    )

    key_window = f"OVER (PARTITION BY {key} ORDER BY _slice)"
    slice_summaries = (
        partial_intervals.groupBy(key, "_slice")
        .agg(
            *aliased_exprs(
                _start=f"min({time_col})",
                _first="min_by(_state, _piece)",
                _last="max_by(_state, _piece)",
                _changes="max(_piece)",
            )
        )
        .withColumn(
            "_opens_stretch", F.expr(f"int(NOT _first <=> lag(_last) {key_window})")
        )
        .selectExpr(
            key,
            "_slice",
            f"sum(_opens_stretch + _changes) {key_window} - _changes AS _first_stretch",
            f"lead(_start) {key_window} AS _next_slice_start",
        )
    )
    return (
        partial_intervals.join(slice_summaries, [key, "_slice"])
        .groupBy(
            key,
            *aliased_exprs(stretch_no="_first_stretch + _piece"),
            *(f"_state.{name}" for name in value_cols),
        )
        .agg(
            *aliased_exprs(
                valid_from=f"min({time_col})",
                valid_to=f"max_by(coalesce(_end, _next_slice_start), {time_col})",
                row_count="sum(_rows)",
            )
        )
    )


def find_gaps(
    df: DataFrame, key: str, time_col: str, gap_threshold: timedelta
) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for each key's consecutive timestamps more than ``gap_threshold`` apart.

    Such a gap cannot fit inside a slice of that length, so each slice is reduced to its first and last timestamp.
    """
    if gap_threshold <= timedelta(0):
        raise ValueError("the gap length must be positive")
    return (
        df.filter(f"{time_col} IS NOT NULL")
        .groupBy(key, time_bucket(F.col(time_col), gap_threshold).alias("_slice"))
        .agg(*aliased_exprs(_first=f"min({time_col})", _last=f"max({time_col})"))
        .selectExpr(
            key,
            f"lag(_last) OVER (PARTITION BY {key} ORDER BY _slice) AS gap_start",
            "_first AS gap_end",
        )
        .filter(
            f"unix_micros(gap_end) - unix_micros(gap_start) > {to_micros(gap_threshold)}"
        )
    )
