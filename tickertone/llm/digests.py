"""Incremental SHA-256 digests of texts that are stored in parts and may be too large to concatenate."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema


def digest_parts(
    parts_df: DataFrame,
    key_column: str,
    order_column: str,
    text_columns: Sequence[str],
    count_columns: Sequence[str],
) -> DataFrame:
    """For each key, compute the hex digest of each text column's concatenated parts and the sum of each count column.

    SHA-256 is sequential, so a key's parts are sorted by ``order_column`` and streamed through a single task, one batch
    at a time. Null keys form their own group. The other columns must not contain nulls.
    """
    sorted_df = (
        parts_df.repartition(key_column)
        .sortWithinPartitions(key_column, order_column)
        .select(key_column, *text_columns, *count_columns)
    )
    schema = to_arrow_schema(sorted_df.schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, group_rows in groupby(rows, itemgetter(key_column)):
            hashers, sums = {
                name: hashlib.sha256() for name in text_columns
            }, dict.fromkeys(count_columns, 0)
            for row in group_rows:
                for name in text_columns:
                    hashers[name].update(row[name].encode())
                for name in count_columns:
                    sums[name] += row[name]
            digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield pa.RecordBatch.from_pylist(
                [{key_column: key} | digests | sums], schema
            )

    return sorted_df.mapInArrow(digest_partition, sorted_df.schema)
