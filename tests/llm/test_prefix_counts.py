"""Test precomputed prefix token counts against encoding each prefix separately with the tokenizers library."""

from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS
from tests.support import make_df, collect_dicts, collect_tuples
from tickertone.llm.prefix_counts import (
    PrefixCounter,
    longest_prefix_within,
    token_count,
    with_prefix_counts,
)
from tickertone.llm.queries import BYTE_TOKENIZER, TOKEN_LIMIT, token_budgets
from tickertone.llm.storage import vocabulary_path

FRAGMENTS = [
    *" \n\t\xa0\x85\x1f'srevlaé中😀1٣.=<",
    "  ",
    "the",
    "ing",
    "====",
    "aaaa",
    "<|endoftext|>",
    "<|endof",
]


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_TOKENIZER))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(Path(vocabulary_path(BYTE_TOKENIZER)).read_bytes())


@settings(database=None, deadline=None, max_examples=600)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text())
def test_prefix_counts_match_tokenizer(counter, count, text):
    assert counter.count(text).tolist() == [
        count(text[:end]) for end in range(len(text) + 1)
    ]


def test_prefix_counts_match_tokenizer_on_edge_cases_and_corpus(counter, count, corpus):
    for text in [
        *filter(None, EDGE_CASE_TEXTS),
        *(row["text"] for row in corpus["documents"][:12]),
    ]:
        assert counter.count(text)[:300].tolist() == [
            count(text[:end]) for end in range(len(text[:299]) + 1)
        ]


def test_report_matches_full_text_counts(spark, corpus, count):
    report = {
        row["doc_id"]: row for row in collect_dicts(token_budgets(spark, corpus.folder))
    }
    assert len(report) == len(corpus["documents"])
    for doc in corpus["documents"]:
        row, text = report[doc["doc_id"]], doc["text"] or ""
        n_tokens = count(text)
        prefix_length = row["chars_within_limit"]
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), n_tokens)
        assert row["over_limit"] == (n_tokens > TOKEN_LIMIT)
        assert count(text[:prefix_length]) <= TOKEN_LIMIT
        assert (
            prefix_length == len(text) or count(text[: prefix_length + 1]) > TOKEN_LIMIT
        )


def test_finds_longest_prefix_within_budget_when_counts_are_non_monotonic(spark, count):
    text = " understanding it"
    assert count(text[:8]) > count(text[:14]) == 1
    docs = make_df(spark, DOCUMENT_SCHEMA, [(1, text)])
    counts = F.col("prefix_tokens")
    exprs = [longest_prefix_within(counts, budget) for budget in (-1, 0, 1, 99)]
    exprs += [token_count(counts, n_chars) for n_chars in (-1, 8, 99)]
    actual = (
        with_prefix_counts(docs, vocabulary_path(BYTE_TOKENIZER))
        .select(F.array(*exprs))
        .first()[0]
    )
    assert actual == [None, 0, 14, len(text), 0, count(text[:8]), 2]


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA | {"prefix_tokens": "string"},
        [(None, None, "x"), (1, "a b", "y"), (1, "a b", "y")],
    )
    path = vocabulary_path(BYTE_TOKENIZER)
    assert collect_tuples(with_prefix_counts(docs, path)) == [
        (None, None, [0]),
        *[(1, "a b", [0, 1, 2, 2])] * 2,
    ]
    assert with_prefix_counts(docs.limit(0), path).isEmpty()


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_prefix_counts(
            make_df(spark, DOCUMENT_SCHEMA, []), vocabulary_path("word_bpe_49k.json")
        )
