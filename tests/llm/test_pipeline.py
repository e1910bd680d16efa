"""Test that each corpus pipeline stage produces the expected output and handles edge-case input."""

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.conftest import FULL_DOCUMENT_SCHEMA
from tests.llm.support import generate_random_words
from tests.support import make_df, collect_dicts, collect_tuples
from tickertone.llm.queries import PIECE_MODEL
from tickertone.llm.storage import store, vocabulary_path


def test_each_stage_removes_expected_content(spark, corpus):
    # Synthetic documents in a language too rare to have reference data.
    clean_text, other_text, contaminated_text, long_text = (
        " ".join(generate_random_words(size, size)) for size in (60, 61, 62, 4000)
    )
    texts = {
        1: f"{clean_text}\nAll rights reserved.",
        2: f"{other_text}\nALL RIGHTS RESERVED",
        3: "too short",
        4: None,
        5: long_text,
        6: long_text.replace(" ", "\n", 2000) + " more",
        7: f"{contaminated_text} {corpus['benchmark'][0]['text']}",
    }
    rows = [
        (doc_id, text, "xx", None, len(text or "")) for doc_id, text in texts.items()
    ]
    extra_columns = {
        name: F.lit("extra")
        for name in (
            "kept",
            "row",
            "removed_lines",
            "component_id",
            "n_hit",
            "ids",
            "a.b",
        )
    }
    docs = make_df(spark, FULL_DOCUMENT_SCHEMA, [*rows, rows[0]]).withColumns(
        extra_columns
    )
    schema, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, corpus.folder))
        assert docs.dtypes == schema
        assert all(
            row["n_chars"] == len(row["text"]) and row["kept"] == "extra"
            for row in collect_dicts(docs)
        )
        ids_by_stage.append(
            sorted(doc_id for (doc_id,) in collect_tuples(docs, "doc_id"))
        )
    assert ids_by_stage == [
        [1, 1, 2, 5, 6, 7],
        [1, 1, 2, 5, 6, 7],
        [1, 1, 2, 5, 7],
        [1, 1, 2, 5],
    ]

    processor = SentencePieceProcessor(model_file=vocabulary_path(PIECE_MODEL))
    encoded = collect_tuples(
        corpus_pipeline.STAGES[-1][1](spark, docs, corpus.folder), "doc_id", "ids"
    )
    assert {doc_id: processor.decode(ids) for doc_id, ids in encoded} == {
        1: texts[1],
        2: other_text,
        5: long_text,
    }


def test_each_stage_handles_null_row_and_empty_input(spark, corpus):
    null_df = make_df(spark, FULL_DOCUMENT_SCHEMA, [(None,)])
    assert [
        stage(spark, null_df, corpus.folder).count()
        for _, stage in corpus_pipeline.STAGES
    ] == [0, 1, 1, 1, 1]
    assert all(
        stage(spark, null_df.limit(0), corpus.folder).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )


def test_heavily_duplicated_rows_are_processed_identically(spark, corpus):
    # Synthetic documents, each in a different language.
    rows = [
        (size, " ".join(generate_random_words(size, size)), f"x{size}")
        for size in (200, 201, 202)
    ]
    docs = make_df(spark, FULL_DOCUMENT_SCHEMA, [*rows, *[rows[1]] * 599])
    for _, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, corpus.folder))
    encoded = docs.filter("n_tokens > 200").groupBy("doc_id", "ids").count()
    assert sorted(collect_tuples(encoded, "doc_id", "count")) == [
        (200, 1),
        (201, 600),
        (202, 1),
    ]


def test_pipeline_retains_most_documents_without_duplicates(spark, corpus):
    encoded = collect_tuples(corpus_pipeline.run(spark, corpus.folder), "doc_id", "ids")
    assert (
        0.6 * len(corpus["documents"]) < len(encoded) < 0.9 * len(corpus["documents"])
    )
    assert (
        len({doc_id for doc_id, _ in encoded})
        == len({tuple(ids) for _, ids in encoded})
        == len(encoded)
    )
