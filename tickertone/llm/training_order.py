"""Write token ids to disk in training order.

Documents are concatenated and split into fixed-length sequences. A keyed Feistel permutation assigns each sequence
a slot, and each range of slots is stored as one headerless file of little-endian integers. A slot's file and offset
are computed from its number, so a trainer can read sequentially and resume from any slot with a single seek.

A complete output directory contains the shards, ``documents`` (each document's offset in the token stream before
shuffling), ``sequences`` (each slot's location and checksum) and ``manifest.json``, which is written last.
"""

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm.batches import with_arrow_columns, lengths_to_offsets
from tickertone.llm.feistel import FeistelPermutation
from tickertone.llm.spreading import with_running_total
from tickertone.llm.storage import eager_shuffle_cleanup, temporary_tables
from tickertone.sources.files import HadoopFolder, escape_glob

MANIFEST_FILENAME = "manifest.json"

_SEQUENCE_INDEX_SCHEMA = "slot bigint, sequence bigint, shard bigint, byte_offset bigint, n_tokens bigint, crc32 bigint"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate a slot on disk, as stored in the manifest."""

    key: str
    tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def permutation(self) -> FeistelPermutation:
        """Permutation whose forward direction maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.sequences, self.key)


def write_training_order(
    docs: DataFrame,
    folder: str,
    *,
    key: str,
    vocabulary_size: int,
    end_id: int,
    sequence_length: int = 2048,
    shards: int = 64,
    max_shard_bytes: int = 256 * 1024 * 1024,
    waves: int = 4,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> ShardLayout:
    """Write the token ids of ``docs`` to ``folder``, which must be new and accessible to pyarrow on every executor.

    Each document is followed by ``end_id``, which also pads the last sequence. The output depends on the rows and
    ``key``, not on input partitioning. About ``shards`` files are written, or more if ``max_shard_bytes`` requires it.
    They are written in ``waves`` passes, so only a corresponding fraction of the tokens is shuffled at a time.

    A null list is treated as an empty document. Duplicate rows and rows with a null document id are all written, and
    other columns are ignored. Empty input produces a manifest and no shards. Null or out-of-vocabulary token ids are
    dropped and counted in the ``invalid_ids`` column of ``documents``.
    """
    if not 0 <= end_id < vocabulary_size or min(sequence_length, shards, waves) < 1:
        raise ValueError(
            "end_id must be in the vocabulary, and sequence_length, shards and waves at least 1"
        )
    spark = docs.sparkSession
    dtype = "<u2" if vocabulary_size <= 2**16 else "<u4"
    output_dir = HadoopFolder(spark, folder)
    if output_dir.exists(""):
        raise FileExistsError(folder)
    output_dir.make("")

    pack = partial(
        _pack_token_ids, vocabulary_size=vocabulary_size, end_id=end_id, dtype=dtype
    )
    doc_tokens = docs.select(
        F.col(id_column).alias("doc_id"), F.col(ids_column).alias("ids")
    )
    packed_schema = {"data": "binary", "amount": "bigint", "invalid_ids": "bigint"}
    packed = with_arrow_columns(
        doc_tokens, [F.col("ids")], lambda: pack, packed_schema
    ).drop("ids")
    shuffled = packed.withColumns(
        {"series": F.lit(0), "position": F.xxhash64(F.lit(key), "doc_id", "data")}
    )
    with temporary_tables(spark) as materialize, eager_shuffle_cleanup(spark):
        stream = with_running_total(shuffled, 1, ["doc_id", "data"], materialize)
        doc_index = stream.selectExpr(
            "doc_id", "before AS first_token", "amount AS n_tokens", "invalid_ids"
        )
        doc_index.write.parquet(output_dir / "documents")

        total_tokens = stream.agg(F.sum("amount")).first()[0] or 0
        max_slots_per_shard = max_shard_bytes // (
            sequence_length * np.dtype(dtype).itemsize
        )
        slots_per_shard = max(
            1, min(-(-total_tokens // (sequence_length * shards)), max_slots_per_shard)
        )
        layout = ShardLayout(
            key, total_tokens, sequence_length, slots_per_shard, dtype, end_id
        )

        write_partition = partial(_write_shards, folder=output_dir.path, layout=layout)
        shards_per_wave = max(1, -(-layout.shards // waves))
        output_dir.make("sequences")
        for first_shard in range(0, layout.shards, shards_per_wave):
            pieces = _split_into_sequence_pieces(
                stream,
                layout,
                range(
                    first_shard * slots_per_shard,
                    (first_shard + shards_per_wave) * slots_per_shard,
                ),
            )
            by_shard = pieces.repartitionById(
                shards_per_wave,
                F.expr(f"int(slot DIV {slots_per_shard} - {first_shard})"),
            )
            index = by_shard.sortWithinPartitions("slot", "before").mapInArrow(
                write_partition, _SEQUENCE_INDEX_SCHEMA
            )
            index.write.mode("append").parquet(output_dir / "sequences")
    output_dir.create_text(MANIFEST_FILENAME, json.dumps(asdict(layout), indent=2))
    return layout


def sequence_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each slot's ``sequence``, ``shard``, ``byte_offset``, ``n_tokens`` (excluding padding) and ``crc32``."""
    return spark.read.schema(_SEQUENCE_INDEX_SCHEMA).parquet(
        escape_glob(f"{folder}/sequences")
    )


def read_layout(folder: str) -> ShardLayout:
    """Read the layout from the manifest. Raise ``FileNotFoundError`` if the output is incomplete."""
    fs, root = _resolve_filesystem(folder)
    with fs.open_input_stream(f"{root}/{MANIFEST_FILENAME}") as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Intended for trainers; doesn't require Spark."""
    layout, (fs, root) = read_layout(folder), _resolve_filesystem(folder)
    for shard, slots in groupby(
        range(first_slot, layout.sequences),
        lambda slot: slot // layout.sequences_per_shard,
    ):
        with fs.open_input_file(f"{root}/{shard_name(shard)}") as file:
            file.seek(
                max(first_slot - shard * layout.sequences_per_shard, 0) * layout.stride
            )
            for _ in slots:
                yield np.frombuffer(
                    file.read(layout.stride), layout.dtype, layout.sequence_length
                )


def shard_name(shard: int) -> str:
    return f"shard-{shard:07d}.bin"


def _pack_token_ids(
    id_lists: pa.Array, vocabulary_size: int, end_id: int, dtype: str
) -> list:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    is_valid = (ids >= 0) & (ids < vocabulary_size)
    invalid_counts = np.diff(
        np.searchsorted(np.flatnonzero(~is_valid), lengths_to_offsets(lengths))
    )
    docs = np.split(
        ids[is_valid].astype(dtype), lengths_to_offsets(lengths - invalid_counts)[1:-1]
    )
    eos_bytes = np.array(end_id, dtype).tobytes()
    return [
        pa.array([doc.tobytes() + eos_bytes for doc in docs], pa.binary()),
        lengths - invalid_counts + 1,
        invalid_counts,
    ]


def _split_into_sequence_pieces(
    stream: DataFrame, layout: ShardLayout, slot_range: range
) -> DataFrame:
    """Split documents at sequence boundaries and return the pieces whose slots are in ``slot_range``."""
    seq_len = layout.sequence_length
    itemsize = np.dtype(layout.dtype).itemsize

    @F.arrow_udf("array<struct<sequence: bigint, slot: bigint>>")
    def find_slots_in_range(doc_sequences: pa.Array) -> pa.Array:
        sequences = doc_sequences.flatten().to_numpy()
        slots = layout.permutation.forward(sequences)
        in_range = (slot_range.start <= slots) & (slots < slot_range.stop)
        matches = pa.StructArray.from_arrays(
            [sequences[in_range], slots[in_range]], names=["sequence", "slot"]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(in_range)[
                lengths_to_offsets(doc_sequences.value_lengths().to_numpy())
            ],
            matches,
        )

    doc_sequences = F.expr(
        f"sequence(before DIV {seq_len}, (before + amount - 1) DIV {seq_len})"
    )
    start = f"greatest(sequence * {seq_len} - before, 0)"
    end = f"least((sequence + 1) * {seq_len} - before, amount)"
    slice_sql = f"substring(data, int({start} * {itemsize} + 1), int(({end} - {start}) * {itemsize})) AS data"
    return stream.select("*", F.inline(find_slots_in_range(doc_sequences))).selectExpr(
        "slot", "sequence", "before", slice_sql
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Stream sorted pieces to temporary shard files and rename each when complete. Task retries are idempotent."""
    fs, root = _resolve_filesystem(folder)
    padding = np.full(layout.sequence_length, layout.end_id, layout.dtype).tobytes()
    columns = ("slot", "sequence", "data")
    pieces = (
        piece
        for batch in batches
        for piece in zip(*(batch[name].to_pylist() for name in columns))
    )
    for shard, shard_pieces in groupby(
        pieces, lambda piece: piece[0] // layout.sequences_per_shard
    ):
        temp_path = f"{root}/.{shard_name(shard)}.{uuid.uuid4().hex}"
        index_rows = []
        with fs.open_output_stream(temp_path, buffer_size=1024 * 1024) as file:
            for (slot, sequence), sequence_pieces in groupby(
                shard_pieces, itemgetter(0, 1)
            ):
                data = b"".join(map(itemgetter(2), sequence_pieces))
                padded, n_tokens = (
                    data + padding[len(data) :],
                    len(data) * layout.sequence_length // layout.stride,
                )
                index_rows.append(
                    (slot, sequence, shard, file.tell(), n_tokens, zlib.crc32(padded))
                )
                file.write(padded)
        fs.move(temp_path, f"{root}/{shard_name(shard)}")
        yield pa.record_batch(
            list(np.array(index_rows).T),
            [field.split()[0] for field in _SEQUENCE_INDEX_SCHEMA.split(",")],
        )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    if "://" in folder and not folder.startswith("file:"):
        return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    return LocalFileSystem(), os.path.abspath(folder.removeprefix("file:"))
