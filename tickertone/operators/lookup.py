"""Shuffle-free token lookups against a word list."""

import json
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# These cap the data collected to the driver. Word lists don't grow with the input, and real ones are far smaller.
MAX_ENTRIES = 250_000
MAX_ENTRY_BYTES = 512


class LookupTable:
    """A lookup table mapping a unique string ``key`` to a struct ``value``, for use inside array functions.

    The table is embedded in the query plan as a literal hash table, so lookups need no shuffle. Raises
    ``ValueError`` on first use if the table exceeds the size limits.
    """

    def __init__(self, entries: DataFrame):
        self._entries = entries

    def find(self, key: Column) -> Column:
        """Return the value for ``key``, or null if it is not found."""
        hash_table, num_buckets = self._table
        return F.try_element_at(
            F.get(hash_table, F.pmod(F.hash(key), F.lit(num_buckets))), key
        )

    @cached_property
    def _table(self) -> tuple[Column, int]:
        entries = (
            self._entries.selectExpr(
                "hash(key) AS code", "to_json(map(key, value)) AS entry"
            )
            .selectExpr(
                "code", f"if(octet_length(entry) <= {MAX_ENTRY_BYTES}, entry, NULL)"
            )
            .take(MAX_ENTRIES + 1)
        )
        if len(entries) > MAX_ENTRIES or any(entry is None for _, entry in entries):
            raise ValueError(
                f"a word list may have {MAX_ENTRIES} entries of {MAX_ENTRY_BYTES} bytes each"
            )

        # Spark map lookups are linear scans, so hash the entries into buckets of about two entries each.
        buckets: list[dict] = [{} for _ in range(len(entries) // 2 + 1)]
        for key_hash, entry in entries:
            buckets[key_hash % len(buckets)].update(json.loads(entry))
        schema = f"array<map<string, {self._entries.schema['value'].dataType.simpleString()}>>"
        return F.from_json(
            F.lit(json.dumps(buckets, separators=(",", ":"))), schema
        ), len(buckets)
