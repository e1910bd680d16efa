"""Document quality filtering against per-language reference profiles.

Each document is summarised by two histograms: one over character classes, and one over the language's most common
words. Each is compared with the language's reference profile by Jensen-Shannon distance, which ranges from 0 for
identical to 1 for disjoint distributions. Two base rules apply first: a minimum word count and a repetition limit.
"""

import math
import string
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.batches import (
    Words,
    with_arrow_columns,
    get_bytes_and_offsets,
    factorize,
    slice_by_size,
    to_valid_text,
)
from tickertone.llm.storage import Materializer, temporary_tables
from tickertone.operators.joins import fits_broadcast
from tickertone.operators.ranking import top_k

SYMBOLS = "#*$%&|<>"

# Maps each character class to its Unicode categories or category prefixes.
CHARACTER_CLASSES = {
    "small letter": ("Ll",),
    "capital": ("Lu", "Lt"),
    "other letter": ("L", "M"),
    "number": ("N",),
    "space": ("Z",),
    "punctuation": ("P",),
    "symbol": ("S",),
    "other": ("C",),
}

MAX_REFERENCE_WORDS = 1_000_000
"""Maximum number of common words across all languages, since reference profiles are sent to every task."""

_WORD_STRIP_CHARS = string.punctuation + "¡¿«»‘’‚“”„…–—"
_SHARE_STEPS = 10_000
_QUALITY_SCHEMA = {
    **dict.fromkeys(
        ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        "bigint",
    ),
    **dict.fromkeys(("base_failed", "kept"), "boolean"),
    **dict.fromkeys(("char_distance", "word_distance"), "double"),
}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The base rules require ``min_words`` words, with at most ``max_repeat_percent`` repeated.

    The two distances are the thresholds for a very long document. Shorter documents have more sampling noise, so the
    threshold is relaxed by ``noise_margin`` times the expected divergence at their length. A language needs
    ``min_reference_docs`` documents that pass the base rules to get a reference profile.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.17
    max_word_distance: float = 0.25
    noise_margin: float = 3.0
    common_words: int = 32
    min_reference_docs: int = 10

    def limit(
        self, distance: float, n_bins: int, sample_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the ``distance`` threshold adjusted for sampling noise, given the bin count and sample sizes."""
        expected_divergence = (n_bins - 1) / (
            8 * math.log(2) * np.maximum(sample_sizes, 1)
        )
        return np.sqrt(distance**2 + self.noise_margin * expected_divergence)


@dataclass(frozen=True)
class LanguageProfile:
    """A language's distributions over character classes and over its common ``words``, plus a final catch-all bin."""

    class_shares: tuple[float, ...]
    words: tuple[str, ...]
    word_shares: tuple[float, ...]


def fit_language_profiles(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    language_column: str = "lang",
    text_column: str = "text",
) -> dict[str | None, LanguageProfile]:
    """Fit a reference profile for each language from its documents that pass the base rules.

    The corpus needn't be clean: texts are deduplicated, and each character class share is the median over documents,
    which is robust while fewer than half of them are low quality. Rows with a null language are excluded.

    If no language has enough documents, fall back to one character class profile pooled over all rows, keyed by None.
    """
    texts = docs.select(
        F.col(language_column).cast("string").alias("language"),
        to_valid_text(text_column).alias("text"),
    )
    if references := _fit_profiles(
        texts.filter("language IS NOT NULL"), rules, language_column
    ):
        return references
    pooled = _fit_profiles(
        texts.withColumn("language", F.lit("")), rules, language_column
    )
    return (
        {None: LanguageProfile(pooled[""].class_shares, (), (1.0,))} if pooled else {}
    )


def _fit_profiles(
    texts: DataFrame, rules: QualityRules, language_column: str
) -> dict[str, LanguageProfile]:
    schema = "language string, word string, class bigint, share bigint, n bigint"
    with temporary_tables(texts.sparkSession) as materialize:
        counts_df = _deduplicate_rows(texts, materialize).mapInArrow(
            partial(_count_language_stats, rules=rules), schema
        )
        counts_df = materialize(
            counts_df.groupBy("language", "word", "class", "share").agg(
                F.sum("n").alias("n")
            )
        )
        class_stats = counts_df.filter("word IS NULL").groupBy("language", "class")
        class_stats = class_stats.agg(
            F.expr("percentile(share, 0.5, n) AS share"), F.expr("sum(n) AS docs")
        )
        class_stats = class_stats.filter(
            F.col("docs") >= rules.min_reference_docs
        ).groupBy("language")
        words_df = counts_df.filter("word IS NOT NULL")
        frequency_order = [F.desc("n"), F.col("word")]
        top_words_df = top_k(
            words_df.filter("word != ''"),
            ["language"],
            frequency_order,
            rules.common_words,
            "rank",
        )
        profiles_df = (
            class_stats.agg(
                F.expr("sort_array(collect_list(struct(class, share))).share")
            )
            .join(words_df.groupBy("language").agg(F.sum("n")), "language")
            .join(
                top_words_df.groupBy("language").agg(
                    F.collect_list(F.struct("rank", "word", "n"))
                ),
                "language",
                "left",
            )
        )
        profiles_df = materialize(
            profiles_df.toDF("language", "medians", "total", "common")
        )
        if profiles_df.count() * rules.common_words > MAX_REFERENCE_WORDS:
            raise ValueError(
                f"{language_column} has too many distinct values to be a language"
            )
        return {
            language: _build_profile(*values)
            for language, *values in profiles_df.collect()
        }


def evaluate_quality(
    docs: DataFrame,
    references: Mapping[str | None, LanguageProfile],
    rules: QualityRules = QualityRules(),
    language_column: str = "lang",
    text_column: str = "text",
) -> DataFrame:
    """Add quality metrics and pass/fail flags to ``docs``, replacing columns of the same names. Needs no shuffle.

    Words are split on whitespace. The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in a repeated trigram),
    ``char_distance`` and ``word_distance``. A row is ``kept`` unless it is ``base_failed`` or a distance is too large.

    A null text has no words and so fails. A row with a null language is compared with the best-matching profile.
    A row whose language has no profile is compared with the closest character class distribution, and has a null
    ``word_distance``, since its common words are unknown. If ``references`` is empty, only the base rules apply.
    """
    inputs = [to_valid_text(text_column), F.col(language_column).cast("string")]
    return with_arrow_columns(
        docs,
        inputs,
        lambda: partial(_evaluate_batch, references=dict(references), rules=rules),
        _QUALITY_SCHEMA,
    )


def jensen_shannon_distance(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the base-2 distance from each row of ``counts`` to the ``expected`` distribution; 1 for all-zero rows."""
    totals = counts.sum(axis=1, keepdims=True)
    observed = counts / np.maximum(totals, 1)

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    divergence = (
        entropy((observed + expected) / 2) - (entropy(observed) + entropy(expected)) / 2
    )
    return np.where(totals[:, 0] > 0, np.sqrt(np.clip(divergence, 0, 1)), 1.0)


class _TextMetrics:
    """Word, repetition and character class statistics for a batch of texts."""

    def __init__(self, texts: pa.Array, rules: QualityRules):
        words = Words.split(texts)
        encoded = words.values.dictionary_encode()
        codes = encoded.indices.to_numpy()
        self.n_words = words.counts
        self.owners = np.repeat(np.arange(len(texts)), self.n_words)
        self.n_repeat_words = np.bincount(
            self.owners[_repeated_trigram_mask(words, codes)], minlength=len(texts)
        )
        is_repetitive = (
            100 * self.n_repeat_words > rules.max_repeat_percent * self.n_words
        )
        self.base_failed = (self.n_words < rules.min_words) | is_repetitive
        self.classes = _class_counts(texts)

        # A term is a lowercased word with surrounding punctuation stripped.
        terms = pc.utf8_lower(
            pc.utf8_trim(encoded.dictionary.cast(pa.string()), _WORD_STRIP_CHARS)
        ).dictionary_encode()
        self.terms = terms.dictionary
        self.term_codes = terms.indices.to_numpy()[codes]

    def word_counts(
        self, doc_mask: np.ndarray, common_words: tuple[str, ...]
    ) -> np.ndarray:
        """Return a histogram of ``common_words`` for each selected text, with a final bin for all other words."""
        n_bins = len(common_words) + 1
        word_mask = doc_mask[self.owners]
        term_bins = (
            pc.index_in(self.terms, pa.array(common_words, pa.string()))
            .fill_null(len(common_words))
            .to_numpy()
        )
        flat_indices = (np.cumsum(doc_mask) - 1)[
            self.owners[word_mask]
        ] * n_bins + term_bins[self.term_codes[word_mask]]
        return np.bincount(flat_indices, minlength=doc_mask.sum() * n_bins).reshape(
            -1, n_bins
        )


def _repeated_trigram_mask(words: Words, codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any trigram that occurs more than once in the same text."""
    ngram_ids, starts = words.windows(3)
    for offset in range(3):
        ngram_ids = factorize(ngram_ids * len(codes) + codes[starts + offset])
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(3)] = (
        True
    )
    return is_repeated


def _character_class(character: str) -> int:
    category = (
        "S"
        if character in SYMBOLS
        else "Z" if character.isspace() else unicodedata.category(character)
    )
    return next(
        index
        for index, prefixes in enumerate(CHARACTER_CLASSES.values())
        if category.startswith(prefixes)
    )


def _class_counts(texts: pa.Array) -> np.ndarray:
    code_points = np.frombuffer(
        get_bytes_and_offsets(texts)[0].tobytes().decode().encode("utf-32-le"), "<i4"
    )
    class_lookup = np.bincount(code_points)
    unique_code_points = np.flatnonzero(class_lookup)
    class_lookup[unique_code_points] = [
        _character_class(chr(code_point)) for code_point in unique_code_points.tolist()
    ]
    n_bins = len(CHARACTER_CLASSES)
    flat_indices = (
        np.repeat(np.arange(len(texts)) * n_bins, pc.utf8_length(texts).to_numpy())
        + class_lookup[code_points]
    )
    return np.bincount(flat_indices, minlength=len(texts) * n_bins).reshape(-1, n_bins)


def _deduplicate_rows(texts: DataFrame, materialize: Materializer) -> DataFrame:
    """Deduplicate rows, shuffling only those with a duplicate hash unless such hashes are too many to broadcast."""
    hashed_df = texts.withColumn("hash", F.xxhash64(*texts.columns))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("hash").count().filter("count > 1").select("hash")
    )
    if not fits_broadcast(duplicate_hashes_df):
        return texts.distinct()
    unique_df, candidates_df = (
        hashed_df.join(duplicate_hashes_df.hint("broadcast"), "hash", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(candidates_df.distinct()).drop("hash")


def _count_language_stats(
    batches: Iterator[pa.RecordBatch], rules: QualityRules
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by language: term frequencies, and document counts per character class and share."""
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(batch["text"])
    ):
        metrics = _TextMetrics(docs["text"], rules)
        languages = docs["language"].dictionary_encode()
        base_passed = ~metrics.base_failed
        language_ids = languages.indices.to_numpy().astype(np.int64)

        packed_keys = (language_ids[metrics.owners] << 32 | metrics.term_codes)[
            base_passed[metrics.owners]
        ]
        packed_keys, n = np.unique(packed_keys, return_counts=True)
        language = languages.dictionary.take(packed_keys >> 32)
        word = metrics.terms.take(packed_keys & 0xFFFFFFFF)
        nulls = pa.nulls(len(n), pa.int64())
        yield pa.record_batch(
            {"language": language, "word": word, "class": nulls, "share": nulls, "n": n}
        )

        counts = metrics.classes[base_passed]
        shares = (
            counts * _SHARE_STEPS // np.maximum(counts.sum(axis=1, keepdims=True), 1)
        ).ravel()
        row_indices, class_ids = np.indices(counts.shape).reshape(2, -1)
        language = docs["language"].filter(base_passed).take(row_indices)
        word = pa.nulls(len(row_indices), pa.string())
        n = np.ones_like(row_indices)
        yield pa.record_batch(
            {
                "language": language,
                "word": word,
                "class": class_ids,
                "share": shares,
                "n": n,
            }
        )


def _build_profile(
    medians: list[float], total_words: int, common_words: list | None
) -> LanguageProfile:
    counts = {word: n for _, word, n in sorted(common_words or [])}
    word_shares = tuple(
        n / total_words for n in [*counts.values(), total_words - sum(counts.values())]
    )
    return LanguageProfile(
        tuple(median / (sum(medians) or 1) for median in medians),
        tuple(counts),
        word_shares,
    )


def _evaluate_batch(
    texts: pa.Array,
    languages: pa.Array,
    references: dict[str | None, LanguageProfile],
    rules: QualityRules,
) -> list:
    metrics = _TextMetrics(texts, rules)
    n_chars = metrics.classes.sum(axis=1)
    char_limits = rules.limit(rules.max_char_distance, len(CHARACTER_CLASSES), n_chars)
    limits = np.stack(
        [
            char_limits,
            rules.limit(
                rules.max_word_distance, rules.common_words + 1, metrics.n_words
            ),
        ]
    )
    distances = np.full(limits.shape, np.inf)
    for language, reference in sorted(
        item for item in references.items() if item[0] is not None
    ):
        doc_mask = (
            pc.equal(languages, language).fill_null(True).to_numpy(zero_copy_only=False)
        )
        if doc_mask.any():
            ref_distances = np.full(limits.shape, np.inf)
            ref_distances[0, doc_mask] = jensen_shannon_distance(
                metrics.classes[doc_mask], np.array(reference.class_shares)
            )
            word_counts = metrics.word_counts(doc_mask, reference.words)
            ref_distances[1, doc_mask] = jensen_shannon_distance(
                word_counts, np.array(reference.word_shares)
            )
            distances = np.where(
                (ref_distances / limits).max(axis=0) < (distances / limits).max(axis=0),
                ref_distances,
                distances,
            )
    is_unmatched = np.isinf(distances[0])
    for reference in references.values():
        ref_distances = jensen_shannon_distance(
            _merge_caseless_letters(metrics.classes[is_unmatched]),
            _merge_caseless_letters(reference.class_shares),
        )
        distances[0, is_unmatched] = np.minimum(
            distances[0, is_unmatched], ref_distances
        )
    keep_mask = ~metrics.base_failed & (
        np.isinf(distances) | (distances <= limits)
    ).all(axis=0)

    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    word_chars = n_chars - _count_characters(text_bytes, string.whitespace)
    base_metrics = [
        metrics.n_words,
        word_chars,
        _count_characters(text_bytes, SYMBOLS),
        _count_duplicate_lines(text_bytes),
        metrics.n_repeat_words,
    ]
    return [
        *base_metrics,
        metrics.base_failed,
        keep_mask,
        *(pa.array(distance, mask=np.isinf(distance)) for distance in distances),
    ]


def _merge_caseless_letters(histograms: np.ndarray | tuple[float, ...]) -> np.ndarray:
    """Merge the caseless letter bin into the lowercase bin, so a text isn't rejected just for using another script."""
    lowercase_bin, caseless_bin = map(
        list(CHARACTER_CLASSES).index, ("small letter", "other letter")
    )
    merged = np.array(histograms)
    merged[..., lowercase_bin] += merged[..., caseless_bin]
    merged[..., caseless_bin] = 0
    return merged


def _count_characters(texts: list[bytes], ascii_characters: str) -> np.ndarray:
    return np.array(
        [
            len(text) - len(text.translate(None, ascii_characters.encode()))
            for text in texts
        ]
    )


def _count_duplicate_lines(texts: list[bytes]) -> np.ndarray:
    non_blank_lines = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    return np.array([len(lines) - len(set(lines)) for lines in non_blank_lines])
