"""Tests that winnowing finds exactly the same matches as a brute-force comparison of every window."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
)
from tests.support import assert_same_rows, make_df, collect_dicts, collect_tuples
from tickertone.llm import decontamination
from tickertone.llm.decontamination import (
    WORD_BYTE_PATTERN,
    drop_contaminated,
    find_contamination,
    winnow,
)
from tickertone.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap

BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}
PASSAGE = "one two three four five six seven eight nine ten eleven"


def brute_force_contamination(text, items, window):
    words = split_lowercase_words(text, f"{WORD_BYTE_PATTERN.decode()}+")
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_lowercase_words(item, f"{WORD_BYTE_PATTERN.decode()}+")
        span = min(window, len(item))
        windows = {
            tuple(item[start : start + span])
            for start in range(len(item) - span + 1)
            if span
        }
        for start in range(len(words) - span + 1):
            if tuple(words[start : start + span]) in windows:
                hit_positions.update(range(start, start + span))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids)


def test_overlap_report_matches_reference_sql(spark, corpus):
    expected = corpus.run(BENCHMARK_OVERLAP_SQL)
    assert 0 < sum(row["contaminated"] for row in expected) < len(expected)
    assert_same_rows(benchmark_overlap(spark, corpus.folder), expected)


@pytest.mark.parametrize(
    ("window", "gram", "filter_words"), [(10, 5, 2**22), (6, 1, 1), (7, 7, 2**22)]
)
def test_finds_all_matches_in_small_vocabulary_texts(
    spark, monkeypatch, window, gram, filter_words
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    rng = random.Random(window)

    def random_text(length):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "\n"])
            for _ in range(length)
        )

    items = [
        *enumerate(map(random_text, [4, 6, 9, 10, 11, 25])),
        (7, "ONE!"),
        (8, None),
        (9, "..."),
        (10, "two words"),
    ]
    texts = [*map(random_text, range(60)), *EDGE_CASE_TEXTS]
    for row in collect_dicts(
        find_contamination(
            documents(spark, texts),
            make_df(spark, BENCHMARK_SCHEMA, items),
            window,
            gram,
        )
    ):
        hit_positions = [
            position
            for span in row["spans"]
            for position in range(span["start"], span["end"])
        ]
        assert (
            row["n_words"],
            hit_positions,
            row["item_ids"],
        ) == brute_force_contamination(texts[row["doc_id"]], items, window)
        assert row["n_hit"] == len(hit_positions)


def test_winnowing_density_is_about_two_sevenths():
    hashes = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    positions, _ = winnow(hashes, np.arange(len(hashes) - 9), span=10, gram=5)
    assert len(positions) / len(hashes) == pytest.approx(2 / 7, abs=0.01)
    assert np.diff(positions).max() <= 6


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    nine_words = PASSAGE.rsplit(" ", 2)[0]
    rows = [
        (1, PASSAGE, 0, "x"),
        (1, PASSAGE, 0, "x"),
        (None, PASSAGE, 0, "x"),
        (2, nine_words, 0, "x"),
        (3, None),
    ]
    docs = make_df(spark, DOCUMENT_SCHEMA | {"n_hit": "int", "seeds": "string"}, rows)
    benchmark = make_df(
        spark,
        BENCHMARK_SCHEMA | {"span": "int"},
        [(5, PASSAGE), (5, PASSAGE), (None, PASSAGE)],
    )
    actual = collect_tuples(
        find_contamination(docs, benchmark).orderBy("doc_id"),
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids",
    )
    assert actual == [
        (None, 11, 11, [5]),
        (1, 11, 11, [5]),
        (1, 11, 11, [5]),
        (2, 9, 0, []),
        (3, 0, 0, []),
    ]
    assert sorted(collect_tuples(drop_contaminated(docs, benchmark))) == [
        rows[3],
        (3, None, None, None),
    ]


def test_handles_empty_input(spark):
    docs = documents(spark, [PASSAGE])
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [(1, PASSAGE)])
    assert collect_tuples(find_contamination(docs, benchmark.limit(0))) == [
        (0, 11, 0, [], [])
    ]
    assert find_contamination(docs.limit(0), benchmark).isEmpty()
