"""Test distributed n-gram counts, weights and scores against an in-memory reference model."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
)
from tests.support import assert_same_rows, make_df, collect_dicts, collect_tuples
from tickertone.llm.language_model import fit_mixture_weights, score_documents
from tickertone.llm.queries import interpolated_scores


def tokens_with_contexts(text, order):
    """Return a (token, contexts) pair for each token, with contexts ordered shortest first."""
    tokens = (
        ["<start of text>"] * order + split_lowercase_words(text) + ["<end of text>"]
    )
    return [
        (tokens[i], [tuple(tokens[i - length : i]) for length in range(order)])
        for i in range(order, len(tokens))
    ]


class NgramCounts:
    def __init__(self, texts, order):
        self.order = order
        self.grams = Counter()
        self.contexts = Counter()
        for text in texts:
            self.add(text, 1)
        self.types = sum(not context for context, _ in self.grams)

    def add(self, text, delta):
        for token, contexts in tokens_with_contexts(text, self.order):
            for context in contexts:
                self.grams[context, token] += delta
                self.contexts[context] += delta

    def estimates(self, token, contexts):
        seen = [context for context in contexts if self.contexts[context]]
        bucket = len(seen), (
            self.contexts[seen[-1]].bit_length() - 1 if len(seen) > 1 else 0
        )
        frequencies = [
            self.grams[context, token] / self.contexts[context] for context in seen
        ]
        return bucket, [1 / (self.types + 1), *frequencies]

    def probability(self, weights, token, contexts):
        bucket, estimates = self.estimates(token, contexts)
        return weights[bucket][: len(estimates)] @ estimates


@pytest.fixture(scope="module")
def texts():
    """Return synthetic texts in which a word usually depends on the previous one or two, plus edge cases."""
    rng, generated = random.Random(3), []
    for _ in range(150):
        words = [0, 0]
        for _ in range(rng.randrange(80)):
            words.append(
                rng.choice(
                    [
                        (3 * words[-1] + 1) % 40,
                        (words[-1] + words[-2]) % 40,
                        rng.randrange(400),
                    ]
                )
            )
        generated.append(" ".join(f"W{word}" for word in words[2:]))
    return generated + EDGE_CASE_TEXTS


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_and_weights_match_reference_model(spark, texts, order):
    scored = score_documents(documents(spark, texts), F.col("doc_id") % 5 != 0, order)
    training_texts = [text for doc_id, text in enumerate(texts) if doc_id % 5]
    counts = NgramCounts(training_texts, order)
    for row in collect_dicts(scored.scores):
        probs = [
            counts.probability(scored.weights, *event)
            for event in tokens_with_contexts(texts[row["doc_id"]], order)
        ]
        assert row["score"] == pytest.approx(sum(map(math.log10, probs)))

    vocabulary = {token for _, token in counts.grams if counts.grams[(), token]} | {
        "never seen"
    }
    for _, contexts in tokens_with_contexts(texts[5] + " never seen", order):
        assert sum(
            counts.probability(scored.weights, token, contexts) for token in vocabulary
        ) == pytest.approx(1)

    held_out = defaultdict(list)
    for text in training_texts:
        counts.add(text, -1)
        for bucket, estimates in (
            counts.estimates(*event) for event in tokens_with_contexts(text, order)
        ):
            held_out[bucket].append(estimates)
        counts.add(text, 1)
    for bucket, estimates in held_out.items():
        optimal = fit_mixture_weights(np.array(estimates), np.ones(len(estimates)))
        actual = scored.weights[bucket]
        assert (
            np.log(estimates @ optimal).mean()
            - np.log(estimates @ actual[: len(optimal)]).mean()
            < 0.01
        )


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.array([[0.7, 0.1], [0.2, 0.1], [0.1, 0.8]])
    assert fit_mixture_weights(
        components, components @ [0.25, 0.75] * 1e9
    ) == pytest.approx([0.25, 0.75], abs=1e-5)


def test_report_baseline_is_exact_and_model_outperforms_it_on_held_out_text(
    spark, corpus
):
    docs = {
        row["doc_id"]: [*split_lowercase_words(row["text"]), ""]
        for row in corpus["documents"]
    }
    held_out = {doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for doc_id in docs.keys() - held_out for token in docs[doc_id]
    )
    total = counts.total()
    expected = [
        {
            "doc_id": doc_id,
            "held_out": doc_id in held_out,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        }
        for doc_id, tokens in docs.items()
    ]
    report = interpolated_scores(spark, corpus.folder)
    assert_same_rows(report.drop("score"), expected)
    assert (
        report.filter("held_out").selectExpr("sum(score) > sum(base_score)").first()[0]
    )


def test_handles_nulls_duplicates_column_collisions_and_empty_training_set(spark):
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA | {"training": "string", "score": "int"},
        [(1, "a b"), (1, "a b"), (None, None)],
    )
    scores = score_documents(docs, F.col("doc_id") > 0).scores.orderBy("doc_id")
    assert [row[:5] for row in collect_tuples(scores)] == [
        (None, True, 1, 1, 6),
        (1, False, 3, 3, 6),
        (1, False, 3, 3, 6),
    ]
    assert all(-math.inf < score < 0 for (score,) in collect_tuples(scores, "score"))
    assert set(
        collect_tuples(
            score_documents(docs, F.lit(False)).scores, "n_known", "base_score", "score"
        )
    ) == {(0, 0, 0)}
    assert score_documents(docs.limit(0), F.lit(True)).scores.isEmpty()
