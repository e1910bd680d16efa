"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each sliding window of words
(Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003). A shared window has the same minimum hash on both sides, so
joining on fingerprints produces no false negatives. Each match is then extended over the surrounding words to find
the exact span and eliminate false positives.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.columns import let
from tickertone.llm.batches import (
    Words,
    with_arrow_columns,
    mix64,
    lengths_to_offsets,
    to_valid_text,
)
from tickertone.llm.spreading import HotKeys
from tickertone.llm.storage import store, temporary_tables

WORD_BYTE_PATTERN = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

MAX_FILTER_WORDS = 2**22
"""Maximum size of the benchmark fingerprint Bloom filter in 64-bit words, regardless of benchmark size."""

# A fingerprint's high bits select the Bloom filter word, and the 6-bit fields at these offsets select the bits to set.
_FILTER_FIELDS = (0, 6, 12, 18)
_FILTER_WORD_SHIFT = 24

# A seed is a fingerprint at word `position`. `context` holds the words its windows cover, `lead` of which precede it.
_SEED_SCHEMA = {
    "n_words": "bigint",
    "seeds": "array<struct<span: bigint, fingerprint: bigint, position: bigint, lead: bigint, context: string>>",
}
_SEED_JOIN_KEYS = ["span", "fingerprint"]


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = 10,
    gram: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find the overlap between each row of ``docs_df`` and the items (``item_id``, ``text``) in ``benchmark_df``.

    A-Z are lowercased, and words are sequences of digits, letters and non-ASCII characters. A window is ``window_size``
    consecutive words of an item, or the entire item if it is shorter. The result has ``doc_id``, ``n_words``, ``n_hit``
    (number of words covered by a matching window), ``spans`` (those words as zero-based ``start`` and exclusive ``end``
    offsets) and the sorted ``item_ids``. The k-gram size ``gram`` affects only performance.

    Null texts are treated as empty in both inputs. Duplicate rows and rows with a null ID each get their own result,
    and other columns are ignored. Items with a null ID produce hits but are omitted from ``item_ids``.
    """
    if not 0 < gram <= window_size:
        raise ValueError("gram must be from 1 to the window's length")
    spark = docs_df.sparkSession

    def compute_item_seeds(texts: pa.Array) -> list:
        words = _split_words(texts)
        spans = np.minimum(words.counts, window_size)
        return _compute_seeds(
            words,
            [(span, spans == span) for span in np.unique(spans[spans > 0]).tolist()],
            gram,
        )

    with temporary_tables(spark) as materialize:
        item_seeds_df = with_arrow_columns(
            benchmark_df.select("item_id", "text"),
            [to_valid_text("text")],
            lambda: compute_item_seeds,
            _SEED_SCHEMA,
        )
        item_seeds_df = materialize(
            item_seeds_df.select("item_id", F.inline("seeds"))
            .drop("position")
            .distinct()
        )
        seeds_per_span = dict(item_seeds_df.groupBy("span").count().collect())
        bloom = spark.sparkContext.broadcast(
            _build_bloom_filter(item_seeds_df, sum(seeds_per_span.values()))
        )

        def compute_document_seeds(texts: pa.Array) -> list:
            span_masks = [(span, np.ones(len(texts), bool)) for span in seeds_per_span]
            return _compute_seeds(
                _split_words(texts),
                span_masks,
                gram,
                lambda fingerprints: _might_contain(bloom.value, fingerprints),
            )

        texts_df = docs_df.select(
            F.col(id_column).alias("doc_id"), to_valid_text(text_column).alias("text")
        )
        doc_seeds_df = with_arrow_columns(
            texts_df, [F.col("text")], lambda: compute_document_seeds, _SEED_SCHEMA
        )
        doc_seeds_df = materialize(
            doc_seeds_df.drop("text").withColumn("row", F.monotonically_increasing_id())
        )
        hits_df = _extend_seed_matches(
            doc_seeds_df.select("row", F.inline("seeds")), item_seeds_df
        )
        return store(_aggregate_hits_by_document(doc_seeds_df, hits_df))


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop all rows whose ID has a hit in :func:`find_contamination`, using null-safe ID comparison."""
    contaminated_df = find_contamination(
        docs_df,
        benchmark_df,
        window_size,
        (window_size + 1) // 2,
        id_column,
        text_column,
    ).filter("n_hit > 0")
    return docs_df.join(
        contaminated_df,
        docs_df[id_column].eqNullSafe(contaminated_df["doc_id"]),
        "left_anti",
    )


def winnow(
    hashes: np.ndarray, firsts: np.ndarray, span: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and values of the minimum k-gram hashes in ``span``-word windows starting at ``firsts``."""
    if not len(firsts):
        return firsts, hashes[:0]
    gram_hashes = hashes
    for offset in range(1, gram):
        gram_hashes = mix64(gram_hashes[:-1]) + hashes[offset:]
    min_offsets = np.lib.stride_tricks.sliding_window_view(
        gram_hashes, span - gram + 1
    ).argmin(axis=1)
    is_selected = np.zeros(len(gram_hashes), bool)
    is_selected[firsts + min_offsets[firsts]] = True
    return np.flatnonzero(is_selected), gram_hashes[is_selected]


def _split_words(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts), WORD_BYTE_PATTERN)


def _compute_seeds(
    words: Words,
    span_masks: Sequence[tuple[int, np.ndarray]],
    gram: int,
    fingerprint_filter: Callable | None = None,
) -> list:
    """Compute the ``_SEED_SCHEMA`` columns. ``span_masks`` pairs each window size with a mask of texts to winnow."""
    vocabulary_hashes, codes = words.hashed()
    all_seeds = [np.empty((3, 0), np.int64)]
    for span, text_mask in span_masks:
        text_indices, window_starts = words.windows(span)
        positions, fingerprints = winnow(
            vocabulary_hashes[codes],
            window_starts[text_mask[text_indices]],
            span,
            min(gram, span),
        )
        seeds = np.stack(
            [positions, np.full(len(positions), span), fingerprints.view(np.int64)]
        )
        all_seeds.append(
            seeds[:, fingerprint_filter(seeds[2])] if fingerprint_filter else seeds
        )
    all_seeds = np.concatenate(all_seeds, axis=1)
    position, span, fingerprint = all_seeds[:, np.argsort(all_seeds[0], kind="stable")]

    text_index = np.searchsorted(words.bounds, position, side="right") - 1
    context_start = np.maximum(
        position - (span - np.minimum(gram, span)), words.bounds[text_index]
    )
    context = pa.array(
        words.phrases(
            context_start, np.minimum(position + span, words.bounds[text_index + 1])
        ),
        pa.string(),
    )
    columns = [
        span,
        fingerprint,
        position - words.bounds[text_index],
        position - context_start,
        context,
    ]
    seeds = pa.StructArray.from_arrays(
        columns, names=["span", "fingerprint", "position", "lead", "context"]
    )
    return [
        words.counts,
        pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(text_index, minlength=len(words.counts))),
            seeds,
        ),
    ]


def _build_bloom_filter(seeds: DataFrame, count: int) -> np.ndarray:
    """Build a Bloom filter to prune document fingerprints before the join. Saturation only makes the join larger."""
    size = min(max(count, 1), MAX_FILTER_WORDS)
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
        for shift in _FILTER_FIELDS
    )
    word_index = F.pmod(F.shiftright("fingerprint", _FILTER_WORD_SHIFT), size).alias(
        "word"
    )
    nonzero_words = (
        seeds.groupBy(word_index)
        .agg(F.expr(f"bit_or({bitmask_expr}) AS bits"))
        .toArrow()
    )
    bloom = np.zeros(size, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom


def _might_contain(bloom: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    bitmasks = np.bitwise_or.reduce(
        [1 << ((fingerprints >> shift) & 63) for shift in _FILTER_FIELDS]
    )
    return (
        bloom[(fingerprints >> _FILTER_WORD_SHIFT) % len(bloom)] & bitmasks == bitmasks
    )


def _extend_seed_matches(seeds: DataFrame, item_seeds_df: DataFrame) -> DataFrame:
    """Extend fingerprint matches to word ranges (``start``, ``end``), keeping those at least one window long."""
    before_expr = "reverse(slice(split(context, ' '), 1, int(lead)))"
    after_expr = "slice(split(context, ' '), lead + 1, span)"
    hot_keys = HotKeys.among(
        seeds.groupBy(*_SEED_JOIN_KEYS).count(), _SEED_JOIN_KEYS, "count"
    )
    item_seeds_df = item_seeds_df.selectExpr(
        *_SEED_JOIN_KEYS,
        "item_id",
        f"{before_expr} AS item_before",
        f"{after_expr} AS item_after",
    )

    def common_prefix_length(left: str, right: str) -> str:
        matches_expr = f"zip_with({left}, {right}, (a, b) -> coalesce(a = b, false))"
        return f"(array_position(array_append({matches_expr}, false), false) - 1)"

    extended_df = hot_keys.join(
        seeds, item_seeds_df, _SEED_JOIN_KEYS, ["row", "position"]
    ).selectExpr(
        "row",
        "item_id",
        "span",
        f"position - {common_prefix_length(before_expr, 'item_before')} AS start",
        f"position + {common_prefix_length(after_expr, 'item_after')} AS end",
    )
    return extended_df.filter("end - start >= span")


def _aggregate_hits_by_document(doc_seeds_df: DataFrame, hits: DataFrame) -> DataFrame:
    positions_expr = "flatten(transform(collect_set(struct(start, end)), hit -> sequence(hit.start, hit.end - 1)))"
    doc_hits_df = hits.groupBy("row").agg(
        F.expr(f"sort_array(array_distinct({positions_expr})) AS hit"),
        F.sort_array(F.collect_set("item_id")).alias("items"),
    )

    def merge_into_spans(positions: Column) -> Column:
        starts = F.filter(
            positions,
            lambda position, i: ~F.get(positions, i - 1).eqNullSafe(position - 1),
        )
        inclusive_ends = F.filter(
            positions,
            lambda position, i: ~F.get(positions, i + 1).eqNullSafe(position + 1),
        )
        return F.zip_with(
            starts,
            inclusive_ends,
            lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
        )

    hit_positions = F.coalesce("hit", F.array())
    return doc_seeds_df.join(doc_hits_df, "row", "left").select(
        "doc_id",
        "n_words",
        F.size(hit_positions).cast("bigint").alias("n_hit"),
        let(hit_positions, merge_into_spans).alias("spans"),
        F.coalesce("items", F.array()).alias("item_ids"),
    )
