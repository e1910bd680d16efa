"""Near-duplicate document clustering by Hamming distance between SimHash fingerprints.

Identical fingerprints are deduplicated first. Candidate pairs come from a self-join on the blocking keys of
:mod:`tickertone.llm.golay`, which have no false negatives, and are then verified by Hamming distance. Each task emits
only the edges needed to preserve connectivity, so a dense cluster never expands into all of its pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.batches import (
    Words,
    with_arrow_columns,
    lengths_to_offsets,
    to_valid_text,
)
from tickertone.llm.components import connected_components
from tickertone.llm.golay import GolayKeys
from tickertone.llm.spreading import TILE_COLUMNS, HotKeys, tiled
from tickertone.llm.storage import Materializer, store, temporary_tables

HASH_SEED = 42
TILE_SIDE = 1000
LINKS_PER_MERGE = 500_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Text is ASCII-lowercased and split on whitespace. A fingerprint bit is set if it is set in the XXH64 hash of more
    than half of the text's shingles of ``shingle`` words; a shorter text is a single shingle. Fingerprints within a
    Hamming distance of ``max_distance`` are connected.

    A null or blank text has fingerprint 0 and is matched like any other. Duplicate rows are preserved. Rows that
    share an id form one graph node, and a row with a null id is never matched and has a null component.
    Other columns are ignored.
    """
    if shingle < 1:
        raise ValueError("a shingle has at least one word")
    keys = GolayKeys(max_distance)
    texts = docs.select(
        F.col(id_column).alias("doc_id"), to_valid_text(text_column).alias("text")
    )
    hashed_df = with_arrow_columns(
        texts,
        [F.col("text")],
        lambda: partial(compute_simhashes, shingle=shingle),
        {"fingerprint": "bigint"},
    )
    with temporary_tables(docs.sparkSession) as materialize:
        hashed_df = materialize(hashed_df.drop("text"))
        with_id_df = hashed_df.filter("doc_id IS NOT NULL")
        fingerprints_df = materialize(
            with_id_df.groupBy("fingerprint").agg(
                F.min("doc_id").alias("node"), F.count("*").alias("copies")
            )
        )
        hot_keys = HotKeys.among(fingerprints_df, ["fingerprint"], "copies")

        ids_df = with_id_df.groupBy("doc_id").agg(
            F.expr("min(fingerprint) != max(fingerprint) AS shared")
        )
        shared_id_df = with_id_df.join(ids_df.filter("shared"), "doc_id", "left_semi")
        id_edges_df = hot_keys.join(
            shared_id_df, fingerprints_df, ["fingerprint"], ["doc_id"]
        ).select("doc_id", "node")
        components_df = connected_components(
            _build_similarity_edges(
                fingerprints_df, keys, max_distance, materialize
            ).union(id_edges_df),
            materialize,
        )

        labels_df = fingerprints_df.join(components_df, "node", "left").selectExpr(
            "fingerprint", "coalesce(component, node) AS id"
        )
        labeled_df = hot_keys.join(
            hashed_df, labels_df, ["fingerprint"], ["doc_id"], "left"
        )
        return store(
            labeled_df.selectExpr(
                "doc_id", "fingerprint", "if(doc_id IS NULL, NULL, id) AS component_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows with the minimum id in each :func:`find_near_duplicate_groups` group, and rows with a null id."""
    duplicates_df = find_near_duplicate_groups(
        docs, shingle, max_distance, id_column, text_column
    ).filter("doc_id != component_id")
    return docs.join(
        duplicates_df, docs[id_column] == duplicates_df["doc_id"], "left_anti"
    )


def compute_simhashes(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    """Compute the SimHash fingerprint of each text as a signed 64-bit integer."""
    words = Words.split(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, shingle)
    doc_indices, starts = words.windows(lengths)
    shingles = words.phrases(starts, starts + lengths[doc_indices])
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
    )
    # Count set bits one byte at a time: multiply each text's byte histogram by a byte-to-bits lookup table.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
    bit_counts = []
    for byte_values in hashes.view(np.uint8).reshape(-1, 8).T:
        bit_counts.append(
            np.bincount(
                doc_indices * 256 + byte_values, minlength=len(texts) * 256
            ).reshape(-1, 256)
            @ byte_to_bits
        )
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(doc_indices, minlength=len(texts))[:, None]
    )
    return [np.packbits(majority, bitorder="little").view("<i8")]


def _build_similarity_edges(
    fingerprints_df: DataFrame,
    keys: GolayKeys,
    max_distance: int,
    materialize: Materializer,
) -> DataFrame:
    """Build an edge list with the same connected components as the graph of all pairs within ``max_distance``."""
    node_type = fingerprints_df.schema["node"].dataType.simpleString()

    def explode_blocking_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, blocking_keys, is_home = keys(batch["fingerprint"].to_numpy())
            yield batch.take(row_indices).append_column(
                "key", pa.array(blocking_keys)
            ).append_column("home", pa.array(is_home))

    schema = f"node {node_type}, fingerprint bigint, key int, home boolean"
    probes_df = fingerprints_df.select("node", "fingerprint").mapInArrow(
        explode_blocking_keys, schema
    )
    homes_df, probes_df = tiled(
        probes_df.filter("home"), probes_df, "fingerprint", TILE_SIDE, materialize
    )
    members = F.collect_list(F.struct("node", "fingerprint"))
    homes_df = homes_df.groupBy(*TILE_COLUMNS).agg(members.alias("homes"))
    probes_df = (
        probes_df.join(homes_df, TILE_COLUMNS, "left_semi")
        .groupBy(*TILE_COLUMNS)
        .agg(members.alias("probes"))
    )
    tiles_df = (
        homes_df.join(probes_df, TILE_COLUMNS)
        .filter("size(probes) > 1 OR probes != homes")
        .select("homes", "probes")
    )
    # The edges chosen depend on how tiles are batched. Materialize them so a retry cannot mix two different edge sets.
    return materialize(
        tiles_df.mapInArrow(
            partial(_build_spanning_edges, max_distance=max_distance),
            f"a {node_type}, b {node_type}",
        )
    )


def _build_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify each batch's candidate pairs and connect every node to the minimum node of its batch-local component."""
    for tiles in batches:
        homes = tiles["homes"].flatten()
        probes = tiles["probes"].flatten()
        nodes = pa.concat_arrays([homes.field("node"), probes.field("node")])
        _, first_indices, node_codes = np.unique(
            nodes.to_numpy(zero_copy_only=False), return_index=True, return_inverse=True
        )
        root = np.arange(len(first_indices))
        for home_indices, probe_indices in _find_close_pairs(tiles, max_distance):
            root = _merged(
                root, node_codes[home_indices], node_codes[len(homes) + probe_indices]
            )
        non_roots = np.flatnonzero(root != np.arange(len(root)))
        yield pa.record_batch(
            {
                "a": nodes.take(first_indices[non_roots]),
                "b": nodes.take(first_indices[root[non_roots]]),
            }
        )


def _find_close_pairs(tiles: pa.RecordBatch, max_distance: int) -> Iterator[np.ndarray]:
    """Yield matching (home, probe) index pairs in chunks. Step n compares all probes with their tile's nth home."""
    homes, probes = (
        column.flatten().field("fingerprint").to_numpy().view(np.uint64)
        for column in tiles.columns
    )
    homes_per_tile = tiles["homes"].value_lengths().to_numpy()
    tile_indices = np.repeat(
        np.arange(len(tiles)), tiles["probes"].value_lengths().to_numpy()
    )
    order = np.argsort(homes_per_tile[tile_indices], kind="stable")
    probes = probes[order]
    home_offsets = lengths_to_offsets(homes_per_tile)[tile_indices[order]]
    home_counts = homes_per_tile[tile_indices[order]]
    buffer, pair_count = [], 0
    for step, start in enumerate(
        np.searchsorted(
            home_counts, np.arange(homes_per_tile.max(initial=0)), side="right"
        )
    ):
        matches = start + np.flatnonzero(
            np.bitwise_count(homes[home_offsets[start:] + step] ^ probes[start:])
            <= max_distance
        )
        buffer.append(np.stack([home_offsets[matches] + step, order[matches]]))
        pair_count += len(matches)
        if pair_count >= LINKS_PER_MERGE or step == home_counts[-1] - 1:
            yield np.concatenate(buffer, axis=1)
            buffer, pair_count = [], 0


def _merged(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the union-find array ``root`` with edges ``(a, b)`` added. Each root is its component's minimum node."""
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root
