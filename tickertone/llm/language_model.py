"""Document scoring with a word n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform distribution with the maximum-likelihood estimates of each order. The
weights are bucketed by the longest observed context and its frequency. They are fitted by expectation-maximisation
on leave-one-out counts: each training document in turn is subtracted from the counts and predicted from the rest.

The model is as large as the corpus, so it is never collected. Documents are tokenized in blocks. Each block's
distinct n-grams and local counts are partitioned by hash range and summed, and the corpus-wide counts are joined back
to the block. This avoids skew: even the most frequent n-gram costs only one entry per block. Words and n-grams are
identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.batches import (
    Words,
    to_binary_array,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    factorize,
    slice_by_size,
    to_valid_text,
)
from tickertone.llm.spreading import shuffle_partitions
from tickertone.llm.storage import store, temporary_tables
from tickertone.llm.varints import encode_varints, decode_varints
from tickertone.operators.frames import union_by_name

MAX_ORDER = 4
BLOCK_BYTES = 2 * 1024 * 1024
TOKENS_PER_RANGE = 1_000_000

WAVES = 2
"""Blocks are cogrouped with their n-gram counts in this many jobs, to limit how much is shuffled at a time."""

FREQUENCY_LEVELS = 64
"""Context counts are bucketed by their binary logarithm."""

GRID_STEPS_PER_OCTAVE = 2
"""Resolution of the log2 grid on which held-out estimates are quantized and pooled for fitting. Scores use exact estimates."""

WEIGHT_TOLERANCE = 1e-7

_SCORE_SCHEMA = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

# Words are never empty and never contain a space, so these sentinels can't be mistaken for words.
_END, _START = (np.uint64(xxhash.xxh3_64_intdigest(marker)) for marker in (b"", b" "))


@dataclass(frozen=True)
class ScoringResult:
    """Document scores and the model's ``weights[seen orders, frequency level]``: uniform first, then each order."""

    scores: DataFrame
    weights: np.ndarray


@dataclass(frozen=True)
class _TrainingTotals:
    """Token, document and distinct token counts of the training set."""

    tokens: int
    documents: int
    types: int


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ScoringResult:
    """Train on the rows where ``is_training`` is true, and score every row.

    Tokens are the whitespace-separated words, with A-Z lower-cased, plus one end token. The scores have ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (the log10
    probability under add-one unigrams) and ``score`` (under the model). Out-of-vocabulary words are all treated as a
    single unknown word.

    Null text is treated as empty and yields only the end token. Rows where ``is_training`` is null are held out. Ids
    are only passed through, so duplicate rows count once per occurrence. If the training set is empty, every token is
    unknown and scores are 0. Other columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    texts = docs.select(
        id_column, F.coalesce(is_training, F.lit(False)), to_valid_text(text_column)
    )
    id_type = texts.schema[0].dataType.simpleString()
    block_schema = f"ids array<{id_type}>, training array<boolean>, lengths array<bigint>, words binary, tokens binary"
    with temporary_tables(docs.sparkSession) as materialize:
        blocks = texts.toDF("doc_id", "training", "text").mapInArrow(
            _tokenize, block_schema
        )
        blocks = materialize(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        doc_lengths = blocks.selectExpr("inline(arrays_zip(lengths, training))")
        corpus_stats = doc_lengths.selectExpr(
            "sum(lengths)", "sum(if(training, lengths, 0))", "count_if(training)"
        ).first()
        total_tokens, train_tokens, train_docs = (value or 0 for value in corpus_stats)
        ranges = max(
            math.ceil(total_tokens / TOKENS_PER_RANGE),
            shuffle_partitions(docs.sparkSession),
        )
        # Count the longest n-grams first: they have the largest shuffle, and storage use is lowest at the start.
        ngram_counts = [
            materialize(_count_corpus_ngrams(blocks, length, ranges))
            for length in range(order, 0, -1)
        ]
        totals = _TrainingTotals(
            train_tokens,
            train_docs,
            ngram_counts[-1].agg(F.sum("types")).first()[0] or 0,
        )

        def apply_per_block(
            func: Callable[..., pa.Table], schema: str, *args
        ) -> Iterator[DataFrame]:
            """Apply ``func`` to each block and its n-gram counts, yielding one DataFrame per shard of blocks."""
            for shard in range(WAVES):
                in_shard = F.pmod(F.xxhash64("block"), F.lit(WAVES)) == shard
                left, right = (
                    df.filter(in_shard).groupBy("block")
                    for df in (blocks, union_by_name(ngram_counts))
                )
                yield left.cogroup(right).applyInArrow(
                    lambda rows, counts: func(rows, counts, *args), schema
                )

        events = union_by_name(
            map(
                materialize,
                apply_per_block(_held_out_events, "cell bigint, tokens bigint", totals),
            )
        )
        weights = _fit_weights(
            materialize(events.groupBy("cell").agg(F.sum("tokens").alias("tokens"))),
            order,
            totals,
        )
        scores = union_by_name(
            map(
                store,
                apply_per_block(
                    _score, f"doc_id {id_type}, {_SCORE_SCHEMA}", totals, weights
                ),
            )
        )
        return ScoringResult(
            scores, weights.reshape(order + 1, FREQUENCY_LEVELS, order + 1)
        )


def fit_mixture_weights(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit maximum-likelihood mixture weights for the columns of ``estimates``, with rows weighted by ``counts``.

    Runs expectation-maximisation to convergence. Each column gets a pseudocount of one, so that no weight is zero and
    no text has zero probability.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    while True:
        expected_counts = 1 + weights * ((counts / (estimates @ weights)) @ estimates)
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < WEIGHT_TOLERANCE:
            return weights


class _TokenBlock:
    """The concatenated tokens of a block of complete documents."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, row_index: int = 0):
        self.training = rows["training"][row_index].values.to_numpy(
            zero_copy_only=False
        )
        self.lengths = rows["lengths"][row_index].values.to_numpy()
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self._words = np.frombuffer(rows["words"][row_index].as_py(), np.uint64)
        self._tokens = np.frombuffer(
            rows["tokens"][row_index].as_py(), np.min_scalar_type(len(self._words))
        ).astype(np.int64)

    def before(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def grams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and, for each token, the index of the n-gram ending at it."""
        if length == 1:
            return self._words, self._tokens
        ngram_hashes = word_hashes = self._words[self._tokens]
        for _ in range(1, length):
            ngram_hashes = mix64(self.before(ngram_hashes, _START)) + word_hashes
        return np.unique(ngram_hashes, return_inverse=True)

    def counts(self, ngram_counts: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each order, the index and training count of the n-gram ending at each token."""
        ngram_counts = ngram_counts.sort_by("range")
        for length in range(1, pc.max(ngram_counts["length"]).as_py() + 1):
            encoded_counts = ngram_counts.filter(
                pc.equal(ngram_counts["length"], length)
            )["counts"].combine_chunks()
            ngram_indices = self.grams(length)[1]
            yield ngram_indices, decode_varints(encoded_counts)[ngram_indices]

    def estimates(
        self, counts: list[np.ndarray], train_tokens, train_docs: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each token's bucket and per-order probability estimates, given n-gram counts and training set size."""
        context_counts = [np.broadcast_to(train_tokens, len(counts[0]))] + [
            self.before(count, train_docs) for count in counts[:-1]
        ]
        longest_context_count = np.ones(len(counts[0]))
        for context_count in context_counts[1:]:
            longest_context_count = np.where(
                context_count > 0, context_count, longest_context_count
            )
        buckets = (
            sum(count > 0 for count in context_counts) * FREQUENCY_LEVELS
            + np.frexp(longest_context_count)[1]
            - 1
        )
        return buckets, [
            count / np.maximum(context_count, 1)
            for count, context_count in zip(counts, context_counts)
        ]


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[rows]
        for batch in batches
        for rows in slice_by_size(batch["text"], BLOCK_BYTES)
    ):
        words = Words.split(pc.ascii_lower(docs["text"]))
        hashes, codes = words.hashed()
        vocab, vocab_indices = np.unique(np.append(hashes, _END), return_inverse=True)
        tokens = np.insert(
            vocab_indices[codes], words.bounds[1:], vocab_indices[-1]
        ).astype(np.min_scalar_type(len(vocab)))
        doc_columns = {
            "ids": docs["doc_id"],
            "training": docs["training"],
            "lengths": words.counts + 1,
        }
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(docs)], values)
            for name, values in doc_columns.items()
        }
        yield pa.record_batch(
            list_columns | {"words": [vocab.tobytes()], "tokens": [tokens.tobytes()]}
        )


def _count_corpus_ngrams(blocks: DataFrame, length: int, ranges: int) -> DataFrame:
    """Return the corpus-wide training ``counts`` of the n-grams in each block and hash range, in hash order."""
    requests = blocks.drop("ids").mapInArrow(
        partial(_emit_count_requests, length=length, ranges=ranges),
        "block bigint, range bigint, hashes binary, counts binary",
    )
    schema = "block bigint, range bigint, counts binary, types bigint"
    return (
        requests.groupBy("range")
        .applyInArrow(_aggregate_range_counts, schema)
        .withColumn("length", F.lit(length))
    )


def _emit_count_requests(
    batches: Iterator[pa.RecordBatch], length: int, ranges: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, block_id in enumerate(batch["block"].to_pylist()):
            block = _TokenBlock(batch, row_index)
            hashes, ngram_indices = block.grams(length)
            counts = np.bincount(
                ngram_indices[np.repeat(block.training, block.lengths)],
                minlength=len(hashes),
            )
            range_ids = (hashes >> np.uint64(32)).astype(np.int64) * ranges >> 32
            offsets = np.flatnonzero(np.diff(range_ids, prepend=-1, append=ranges))
            yield pa.record_batch(
                {
                    "block": np.full(len(offsets) - 1, block_id),
                    "range": range_ids[offsets[:-1]],
                    "hashes": to_binary_array(hashes, offsets),
                    "counts": encode_varints(counts, offsets),
                }
            )


def _aggregate_range_counts(requests: pa.Table) -> pa.Table:
    """Sum one hash range's counts over all blocks.

    ``types`` holds the range's number of distinct training n-grams in the first row, and zero in the others.
    """
    hashes, offsets = get_bytes_and_offsets(requests["hashes"].combine_chunks())
    ngram_indices = factorize(hashes.view(np.uint64))
    totals = np.bincount(
        ngram_indices, decode_varints(requests["counts"].combine_chunks())
    ).astype(np.int64)
    counts = encode_varints(totals[ngram_indices], offsets // 8)
    type_counts = np.zeros(len(requests), np.int64)
    type_counts[0] = np.count_nonzero(totals)
    return pa.table(
        {
            "block": requests["block"],
            "range": requests["range"],
            "counts": counts,
            "types": type_counts,
        }
    )


def _held_out_events(
    rows: pa.Table, ngram_counts: pa.Table, totals: _TrainingTotals
) -> pa.Table:
    """Count the training tokens per ``cell``.

    A cell packs a bucket followed by one byte per order, which holds the quantized estimate computed with the token's
    own document left out.
    """
    block = _TokenBlock(rows)
    doc_indices = np.repeat(np.arange(len(block.lengths)), block.lengths)
    leave_one_out_counts = []
    for ngram_indices, counts in block.counts(ngram_counts):
        doc_ngram_ids = factorize(ngram_indices * len(block.lengths) + doc_indices)
        leave_one_out_counts.append(counts - np.bincount(doc_ngram_ids)[doc_ngram_ids])
    cells, estimates = block.estimates(
        leave_one_out_counts,
        totals.tokens - block.lengths[doc_indices],
        totals.documents - 1,
    )
    for estimate in estimates:
        grid_steps = np.rint(
            -np.log2(np.where(estimate > 0, estimate, 1)) * GRID_STEPS_PER_OCTAVE
        ).astype(np.int64)
        cells = cells << 8 | np.where(estimate > 0, grid_steps + 1, 0)
    return pa.table(
        list(np.unique(cells[block.training[doc_indices]], return_counts=True)),
        names=["cell", "tokens"],
    )


def _fit_weights(events: DataFrame, order: int, totals: _TrainingTotals) -> np.ndarray:
    """Fit one row of weights per bucket. Orders with an unseen context get zero weight, so each mixture sums to one."""

    def fit_bucket(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("cell")
        bucket = cells["bucket"][0].as_py()
        shifts = 8 * np.arange(order)[::-1][: bucket // FREQUENCY_LEVELS]
        grid_steps = (cells["cell"].to_numpy()[:, None] >> shifts) & 255
        estimates = np.where(
            grid_steps > 0, 2.0 ** ((1 - grid_steps) / GRID_STEPS_PER_OCTAVE), 0
        )
        with_uniform = np.insert(estimates, 0, 1 / (totals.types + 1), axis=1)
        return pa.table(
            {
                "bucket": [bucket],
                "weights": [
                    fit_mixture_weights(with_uniform, cells["tokens"].to_numpy())
                ],
            }
        )

    by_bucket = events.withColumn("bucket", F.shiftright("cell", 8 * order)).groupBy(
        "bucket"
    )
    fitted = dict(
        by_bucket.applyInArrow(
            fit_bucket, "bucket bigint, weights array<double>"
        ).collect()
    )
    weights = np.zeros(((order + 1) * FREQUENCY_LEVELS, order + 1))
    for bucket, row in enumerate(weights):
        # A bucket without held-out tokens falls back to the nearest frequency level with the same seen orders.
        seen_orders = bucket // FREQUENCY_LEVELS
        neighbours = sorted(
            (abs(other - bucket), other)
            for other in fitted
            if other // FREQUENCY_LEVELS == seen_orders
        )
        row[: seen_orders + 1] = (
            fitted[neighbours[0][1]] if neighbours else 1 / (seen_orders + 1)
        )
    return weights


def _score(
    rows: pa.Table, ngram_counts: pa.Table, totals: _TrainingTotals, weights: np.ndarray
) -> pa.Table:
    block = _TokenBlock(rows)
    counts = [order_counts for _, order_counts in block.counts(ngram_counts)]
    buckets, estimates = block.estimates(counts, totals.tokens, totals.documents)
    interpolated_probs = sum(
        weight[buckets] * prob
        for weight, prob in zip(weights.T, [1 / (totals.types + 1), *estimates])
    )
    add_one_probs = (counts[0] + 1) / (totals.tokens + totals.types + 1)
    return pa.table(
        {
            "doc_id": rows["ids"][0].values,
            "held_out": ~block.training,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(counts[0] > 0, block.starts, dtype=np.int64),
            "train_tokens": np.full(len(block.lengths), totals.tokens),
            "base_score": np.add.reduceat(np.log10(add_one_probs), block.starts),
            "score": np.add.reduceat(np.log10(interpolated_probs), block.starts),
        }
    )
