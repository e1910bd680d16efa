"""Test that shards store each token exactly once, in a deterministic shuffled order resumable from any slot."""

import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import documents
from tests.support import collect_dicts, collect_tuples
from tickertone.llm import queries
from tickertone.llm.feistel import FeistelPermutation
from tickertone.llm.token_ids import with_token_ids
from tickertone.llm.training_order import (
    read_layout,
    read_sequences,
    sequence_index,
    write_training_order,
)

SMALL_LAYOUT_OPTIONS = {
    "key": "made-up key",
    "vocabulary_size": 100,
    "end_id": 99,
    "sequence_length": 8,
    "shards": 5,
    "waves": 2,
}


def make_token_ids_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, ids array<int>").selectExpr(
        "*", "'clash' AS data", "0 AS slot"
    )


def read_stored_documents(spark, folder):
    """Invert the shuffle and split the token stream into (doc_id, token IDs) pairs."""
    layout = read_layout(folder)
    sequences = list(read_sequences(folder))
    stream = np.concatenate(
        [
            sequences[slot]
            for slot in layout.permutation.forward(np.arange(layout.sequences))
        ]
    ).tolist()
    spans = collect_tuples(
        spark.read.parquet(f"{folder}/documents"), "doc_id", "first_token", "n_tokens"
    )
    assert sum(size for _, _, size in spans) == layout.tokens and set(
        stream[layout.tokens :]
    ) <= {layout.end_id}
    return [(doc_id, stream[start : start + size]) for doc_id, start, size in spans]


def read_shard_bytes(folder):
    return [path.read_bytes() for path in sorted(Path(folder).glob("shard-*"))]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_bijective(size):
    permutation = FeistelPermutation(size, "key")
    values = np.arange(size)
    assert np.array_equal(np.sort(permutation.forward(values)), values)
    assert np.array_equal(permutation.backward(permutation.forward(values)), values)


def test_permutation_is_uncorrelated_depends_on_key_and_supports_large_domains():
    values = np.arange(10_000)
    first, second = (
        FeistelPermutation(len(values), key).forward(values) for key in "ab"
    )
    assert (
        np.abs(
            np.corrcoef([values, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.05
    )
    large_permutation = FeistelPermutation(10**15, "a")
    assert np.array_equal(
        large_permutation.backward(large_permutation.forward(values)), values
    )
    with pytest.raises(ValueError):
        large_permutation.forward(np.array([-1]))


def test_documents_round_trip_and_reads_resume_from_any_slot(spark, tmp_path):
    rng = random.Random(0)
    folder = str(tmp_path / "out put")
    rows = [
        (doc_id, rng.choices(range(99), k=rng.choice([0, 3, 7, 8, 150])))
        for doc_id in range(40)
    ]
    layout = write_training_order(
        make_token_ids_df(spark, rows), folder, **SMALL_LAYOUT_OPTIONS
    )
    assert sorted(read_stored_documents(spark, folder)) == [
        (doc_id, [*ids, 99]) for doc_id, ids in rows
    ]
    assert {len(shard) for shard in read_shard_bytes(folder)[:-1]} == {
        layout.sequences_per_shard * 16
    }

    sequences = np.array(list(read_sequences(folder)))
    for start_slot in (
        1,
        layout.sequences_per_shard,
        layout.sequences - 1,
        layout.sequences,
    ):
        assert [
            sequence.tolist() for sequence in read_sequences(folder, start_slot)
        ] == sequences[start_slot:].tolist()
    index = collect_dicts(sequence_index(spark, folder))
    shards = read_shard_bytes(folder)
    assert sorted(row["slot"] for row in index) == list(range(layout.sequences))
    assert all(
        zlib.crc32(shards[row["shard"]][row["byte_offset"] :][:16]) == row["crc32"]
        for row in index
    )

    write_training_order(
        make_token_ids_df(spark, rows[::-1]).repartition(7),
        str(tmp_path / "again"),
        **SMALL_LAYOUT_OPTIONS | {"waves": 1},
    )
    write_training_order(
        make_token_ids_df(spark, rows),
        str(tmp_path / "other"),
        **SMALL_LAYOUT_OPTIONS | {"key": "other", "waves": 1},
    )
    assert (
        shards
        == read_shard_bytes(tmp_path / "again")
        != read_shard_bytes(tmp_path / "other")
    )


def test_handles_nulls_duplicates_invalid_ids_and_large_vocabularies(spark, tmp_path):
    rows = [(1, [70_000, None, -1, 80_000, 5]), (2, None), (2, None), (None, [4])]
    folder = str(tmp_path / "out")
    layout = write_training_order(
        make_token_ids_df(spark, rows),
        folder,
        **SMALL_LAYOUT_OPTIONS | {"vocabulary_size": 80_000},
    )
    assert layout.stride == 32
    stored = sorted(read_stored_documents(spark, folder), key=str)
    assert stored == [(1, [70_000, 5, 99]), (2, [99]), (2, [99]), (None, [4, 99])]
    assert dict(
        collect_tuples(
            spark.read.parquet(f"{folder}/documents"), "doc_id", "invalid_ids"
        )
    ) == {1: 3, 2: 0, None: 0}


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(spark, tmp_path):
    folder = str(tmp_path / "out")
    assert (
        write_training_order(
            make_token_ids_df(spark, []), folder, **SMALL_LAYOUT_OPTIONS
        ).shards
        == 0
    )
    assert not list(read_sequences(folder)) and sequence_index(spark, folder).isEmpty()
    with pytest.raises(FileExistsError):
        write_training_order(
            make_token_ids_df(spark, []), folder, **SMALL_LAYOUT_OPTIONS
        )


def test_corpus_tokens_round_trip_through_shards(spark, corpus, tmp_path, monkeypatch):
    folder = str(tmp_path / "out")
    tokenizer = Tokenizer.from_file(queries.vocabulary_path(queries.BYTE_TOKENIZER))
    tokenizer.encode_special_tokens = True
    monkeypatch.setattr(queries, "scratch_folder", lambda *_: folder)
    assert (
        queries.training_sequences(spark, corpus.folder).count()
        == read_layout(folder).sequences
    )
    encoded = {
        row["doc_id"]: tokenizer.encode(row["text"] or "").ids
        for row in corpus["documents"]
    }
    assert dict(read_stored_documents(spark, folder)) == {
        doc_id: [*ids, queries.END_OF_TEXT] for doc_id, ids in encoded.items()
    }


def test_long_whitespace_runs_match_reference_tokenizer(spark):
    text = "a" + " " * 1_100_000 + "b" + "\n" * 101 + "c \n"
    [(ids,)] = collect_tuples(
        with_token_ids(
            documents(spark, [text]), queries.vocabulary_path(queries.BYTE_RANKS)
        ),
        "ids",
    )
    assert (
        ids
        == Tokenizer.from_file(queries.vocabulary_path(queries.BYTE_TOKENIZER))
        .encode(text)
        .ids
    )
