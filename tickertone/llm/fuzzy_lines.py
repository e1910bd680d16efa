"""Corpus-wide exact and fuzzy line deduplication. Runs no Python code on executors.

Lines are normalised to their lower-cased words, so case, spacing and punctuation are ignored. Two lines match if their
word-level edit distance is within a threshold. In each connected component of matches, the first occurrence by
document id and line number is kept.

Candidate pairs come from prefix filtering, which has no false negatives. An edit changes at most four of a line's
four-word shingles, so a line that is ``d`` edits from another has at most ``4 * d`` shingles that the other lacks.
Their rarest shared shingle is thus among the ``4 * d + 1`` rarest of each, and only lines that share one of those are
compared (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning", ICDE 2006).
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.columns import let, aliased_exprs
from tickertone.llm.components import connected_components
from tickertone.llm.spreading import TILE_COLUMNS, HotKeys, shuffle_partitions, tiled
from tickertone.llm.storage import Materializer, store, temporary_tables
from tickertone.operators.joins import fits_broadcast
from tickertone.runtime import default_setting

# Listing a-z first skips the Unicode category lookup for the most common letters.
WORD_PATTERN = r"[a-z\p{L}\p{N}\p{M}]+"
TILE_SIDE = 500

# Words separated only by spaces. Individually listed characters are matched by a single table lookup.
_COMMON_WORD_CHARS = (
    ascii_lowercase
    + digits
    + "".join(filter(str.isalpha, map(chr, range(0xDF, 0x100))))
)
_PHRASE_PATTERN = (
    r"[\p{L}\p{N}\p{M}][ " + _COMMON_WORD_CHARS + r"]*[\p{L}[[ ][\p{N}\p{M}]]]*"
)

# Candidate lines are selected in this many jobs to limit the shuffle data on disk at any one time.
_KEY_SELECTION_JOBS = 4

# Shingles are shuffled and sorted in lists of about this size, which is much cheaper than one row per shingle.
_SHINGLES_PER_LIST = 1 << 18

# Minimum lists per partition. Lists are shortened to reach it, since fewer would skew the partitions.
_LISTS_PER_PARTITION = 8

# Maximum shingles per task for in-memory aggregation. Above it, sort-based aggregation is used, which can spill.
_TASK_RUNS = 1 << 23
_LISTS_IN_MEMORY = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
_MOST_LISTS = 1 << 17
_SPLIT_SIZE_CONF = ("spark.sql.files.maxPartitionBytes", "16MB")

# A shingle's key is packed into a long together with a frequency score below this limit.
_KEY_BITS, _TAG_LIMIT = 48, 1 << 15
_KEY_MASK = (1 << _KEY_BITS) - 1

# A frequency score is this factor times the square root of the frequency.
_FREQUENCY_SCALE = 32

# Sampling one line in this many is enough to detect hot shingles, which are too frequent to count in one task.
_PROBE_EVERY = 64

# About one word pair in a million hashes to the same character, so a match must hold in two independent alphabets.
_NUM_ALPHABETS = 2

_SEGMENT_WORDS = 1024

# Buckets with more lines than this get one leader per length band. Each band is about 25% wider than the previous one.
_CROWD, _BANDS_PER_DOUBLING = 32, 3

# The 64-bit parts of a line's fingerprint.
_FINGERPRINT_COLUMNS = [f"fingerprint_{part}" for part in range(4)]

# The sketch and tally columns hash words into this many buckets, one per ASCII character except NUL.
_WORD_HASH_BUCKETS = 127

# A sketch is replicated to each of its line's buckets, so longer lines get none and are always compared in full.
_SKETCH_WORDS = 1024

# Lets AQE use a shuffled hash join instead of a sort-merge join when every partition of one side is this small.
_HASH_JOIN_THRESHOLD_CONF = (
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold",
    "64MB",
)


@dataclass(frozen=True)
class LineMatchConfig:
    """Similarity threshold for matching two distinct normalised lines.

    Their edit similarity, one minus the word-level edit distance divided by the longer line's word count, must be at
    least ``min_similarity``.
    """

    min_similarity: float = 0.8

    def __post_init__(self):
        if not 0 < self.min_similarity <= 1:
            raise ValueError(f"not a usable rule: {self}")

    @property
    def run_words(self) -> int:
        """The shingle size in words: four, or fewer if the allowed edits could change nearly all four-word shingles.

        The longer the shingle, the larger a corpus has to be before unrelated lines share it by chance.
        """
        return 1 + sum(
            self.min_similarity >= threshold for threshold in (0.6, 0.75, 0.8)
        )

    @property
    def overhang(self) -> int:
        """The number of padding words by which a shingle may extend past either end of a line.

        A shingle with only one real word is nearly always frequent. For shingle sizes of three or four, those two
        boundary shingles are omitted, since the rest still outnumber what the allowed edits can change.
        """
        return self.run_words - (2 if self.run_words > 2 else 1)

    def runs(self, size: str) -> str:
        """Return SQL for the number of shingles in a line of ``size`` words."""
        return f"({size} + {2 * self.overhang - self.run_words + 1})"

    def allowed_edits(self, size: str) -> str:
        """Return SQL for the maximum edit distance of a match whose longer line has ``size`` words."""
        return f"int({size} - ceil({size} * {self.min_similarity:.9f}BD))"

    def broken_runs(self, size: str) -> str:
        """Return SQL for the maximum number of shingles in a line of ``size`` words that a matching line can lack.

        The bound also holds if the matching line is longer: it allows more edits, but each inserted word changes one
        shingle fewer.
        """
        return self.allowed_edits(f"{self.run_words} * {size}")


def remove_duplicate_lines(
    docs: DataFrame,
    match: LineMatchConfig = LineMatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the lines reported by :func:`find_duplicate_lines` and record their numbers in ``removed_lines``.

    No rows are dropped. Null text stays null, and text that loses all its lines becomes empty. Other columns pass
    through, except an existing ``removed_lines`` column, which is replaced.
    """
    annotated = _with_duplicate_line_numbers(
        docs.drop("removed_lines"), match, id_column, text_column
    )
    text = F.col("row")[text_column]

    def join_retained_lines(lines: Column) -> Column:
        return F.array_join(
            F.transform(
                _line_numbers_except(lines, F.col("removed")),
                lambda line_no: lines[line_no],
            ),
            "\n",
        )

    deduped_text = F.when(F.size("removed") == 0, text).otherwise(
        let(F.split(text, "\n"), join_retained_lines)
    )
    deduped = annotated.select(
        F.col("row").withField(text_column, deduped_text).alias("row"), "removed"
    )
    return deduped.select("row.*", F.col("removed").alias("removed_lines"))


def find_duplicate_lines(
    docs: DataFrame,
    match: LineMatchConfig = LineMatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and zero-based ``line_no`` for all but the first line of each component.

    Text is split on line feeds. Lines without letters or digits are treated as formatting and are never duplicates;
    null text has no lines. Rows with the same id and text count as one document, rows that share only the id are
    ordered by text hash, and rows with a null id are ignored.
    """
    annotated = _with_duplicate_line_numbers(docs, match, id_column, text_column)
    return annotated.select(
        "doc_id", "text_hash", F.explode("removed").alias("line_no")
    ).distinct()


def _with_duplicate_line_numbers(
    docs: DataFrame, match: LineMatchConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each document as a ``row`` struct, with its duplicate line numbers in ``removed``."""
    keyed_docs = docs.select(
        *_document_key_columns(id_column, text_column), F.struct("*").alias("row")
    )
    keyed_docs = keyed_docs.join(
        _find_first_occurrences(docs, match, id_column, text_column),
        ["doc_id", "text_hash"],
        "left",
    )

    def get_duplicate_line_numbers(lines: Column) -> Column:
        candidates = _line_numbers_except(lines, F.coalesce("firsts", F.array()))
        return F.filter(candidates, lambda line_no: lines[line_no].rlike(WORD_PATTERN))

    removed = F.when(
        F.col("doc_id").isNotNull(),
        let(F.split(F.col("row")[text_column], "\n"), get_duplicate_line_numbers),
    )
    return keyed_docs.withColumn("removed", F.coalesce(removed, F.array()))


def _line_numbers_except(lines: Column, excluded: Column) -> Column:
    return F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), excluded)


def _find_first_occurrences(
    docs: DataFrame, match: LineMatchConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``firsts``, the numbers of the lines that come first in their component."""
    texts = docs.select(
        *_document_key_columns(id_column, text_column), F.col(text_column).alias("text")
    )
    lines = texts.filter("doc_id IS NOT NULL").select(
        "doc_id",
        "text_hash",
        F.posexplode(F.split("text", "\n")).alias("line_no", "text"),
    )
    with temporary_tables(docs.sparkSession) as materialize, default_setting(
        docs.sparkSession, *_HASH_JOIN_THRESHOLD_CONF
    ):
        variants = _build_line_variants(
            lines.selectExpr("struct(doc_id, text_hash, line_no) AS line", "text"),
            materialize,
        )
        distinct_lines = variants.selectExpr("line.*", "false AS is_later")
        flagged = distinct_lines.union(
            _find_duplicate_variants(variants, match, materialize).selectExpr(
                "line.*", "true"
            )
        )
        firsts_sql = "array_except(collect_list(line_no), collect_list(line_no) FILTER (WHERE is_later))"
        # A document's lines are scattered across partitions, so map-side aggregation would not shrink the shuffle.
        by_document = flagged.repartition("doc_id", "text_hash").groupBy(
            "doc_id", "text_hash"
        )
        return store(by_document.agg(*aliased_exprs(firsts=firsts_sql)))


def _document_key_columns(id_column: str, text_column: str) -> list[Column]:
    return [
        F.col(id_column).alias("doc_id"),
        F.xxhash64(text_column).alias("text_hash"),
    ]


def _build_line_variants(lines: DataFrame, materialize: Materializer) -> DataFrame:
    """Return one row per variant (distinct normalised line).

    Each has a compact ``id``, its first occurrence in ``line``, its space-separated ``words`` and their count in
    ``size``. Lines are considered equal if both 64-bit hashes of their words are equal.
    """
    phrases = F.array_join(
        F.regexp_extract_all(F.lower("text"), F.lit(_PHRASE_PATTERN), 0), " "
    )
    normalised = lines.select("line", phrases.alias("phrases")).selectExpr(
        "line",
        "rtrim(if(contains(phrases, '  '), regexp_replace(phrases, '  +', ' '), phrases)) AS words",
    )
    hashes = F.xxhash64("words"), F.xxhash64(F.lit(1), "words")
    deduped = (
        normalised.groupBy(*hashes)
        .agg(*aliased_exprs(line="min(line)", words="first(words)"))
        .filter("words != ''")
    )
    word_count = (
        "octet_length(words) - octet_length(replace(words, ' ', '')) + 1 AS size"
    )
    row_index = f"monotonically_increasing_id() & {(1 << 33) - 1} AS row"
    variants = materialize(
        deduped.selectExpr(
            "spark_partition_id() AS part", row_index, "line", "words", word_count
        )
    )
    num_partitions = variants.selectExpr("coalesce(max(part), 0) + 1").first()[0]
    return variants.selectExpr(
        f"row * {num_partitions} + part AS id", "line", "words", "size"
    )


def _hash_shingles(variants: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the line ``id`` and ``hash`` of every shingle, including padded shingles at the line boundaries."""
    words = ", ".join(
        f"coalesce(get(words, place + {offset - match.overhang}), '')"
        for offset in range(match.run_words)
    )
    tokenized = variants.selectExpr("id", "size", "split(words, ' ') AS words")
    shingles = tokenized.selectExpr(
        "id", "words", f"explode(sequence(0, {match.runs('size')} - 1)) AS place"
    )
    return shingles.selectExpr("id", f"xxhash64({words}) AS hash")


def _shared_runs(
    variants: DataFrame, match: LineMatchConfig, num_lists: int, id_bits: int
) -> DataFrame:
    """Return ``id`` and ``rank`` for shingles found in multiple lines. A rank packs a frequency score above a key.

    Shingles are hash-partitioned into ``num_lists`` lists, each packed as one long: the hash's upper bits, a hot flag
    and the line id. Sorting a list makes equal shingles adjacent, and only those are emitted as rows. A larger corpus
    needs more id bits but also has more lists, so list and upper bits together distinguish shingles equally well at
    any scale.

    Shingles that occur in the same set of lines share a key, since they would produce identical buckets. Prefix
    filtering finds all matches under any key order that is the same for every line. Hot shingles can therefore be
    partitioned by line id; their counts are ignored and they all rank last.
    """
    sampled = _hash_shingles(variants.filter(f"hash(id) % {_PROBE_EVERY} = 0"), match)
    hot_shingles = HotKeys.among(sampled.groupBy("hash").count(), ["hash"], "count")
    hot_bit = f"{1 << id_bits}L"
    shingles = _hash_shingles(variants, match).withColumn(
        "hot", hot_shingles.include("hash")
    )
    packed = shingles.selectExpr(
        f"pmod(if(hot, xxhash64(id), hash), {num_lists}) AS list",
        f"shiftleft(hash >> {id_bits + 1}, {id_bits + 1}) | if(hot, {hot_bit}, 0) | id AS run",
    )
    sorted_lists = packed.groupBy("list").agg(
        F.sort_array(F.collect_list("run")).alias("runs")
    )
    is_hot = f"run & {hot_bit} != 0"
    upper_bits = f"run >> {id_bits}"
    has_duplicate = " OR ".join(
        f"get(runs, {neighbour}) >> {id_bits} = {upper_bits}"
        for neighbour in ("place - 1", "place + 1")
    )
    repeated = sorted_lists.selectExpr(
        "list", "runs", "posexplode(runs) AS (place, run)"
    ).filter(f"{is_hot} OR {has_duplicate}")
    repeated = repeated.select(
        "list",
        *aliased_exprs(upper=upper_bits, hot=is_hot, id=f"run & ({hot_bit} - 1)"),
    )

    aggregates = {
        "frequency": "count(*)",
        "first": "min(id)",
        "last": "max(id)",
        "everyone": "bit_xor(xxhash64(id))",
    }
    shingle_window = Window.partitionBy("list", "upper")
    with_stats = repeated.withColumns(
        {name: F.expr(sql).over(shingle_window) for name, sql in aggregates.items()}
    )
    frequency_score = (
        f"least(bigint({_FREQUENCY_SCALE} * sqrt(frequency)), {_TAG_LIMIT - 2})"
    )
    key = f"if(hot, xxhash64(upper), xxhash64(first, last, everyone)) & {_KEY_MASK}"
    rank = f"shiftleft(if(hot, {_TAG_LIMIT - 1}, {frequency_score}), {_KEY_BITS}) + ({key}) AS rank"
    return with_stats.filter("hot OR first != last").selectExpr("id", rank)


@contextmanager
def _configure_shingle_aggregation(
    variants: DataFrame, match: LineMatchConfig
) -> Iterator[tuple[int, int]]:
    """Yield the number of shingle lists and the bit width of an id.

    Within the context, lists are aggregated in memory only if they fit in every task.
    """
    spark = variants.sparkSession
    with default_setting(spark, *_SPLIT_SIZE_CONF):
        task_stats = variants.groupBy(F.spark_partition_id()).agg(
            *aliased_exprs(runs=f"sum({match.runs('size')})", id="max(id)")
        )
        totals = task_stats.selectExpr("sum(runs)", "max(runs)", "max(id)").first()
        num_shingles, max_task_shingles, max_id = (value or 1 for value in totals)
        num_partitions = shuffle_partitions(spark)
        fits_in_memory = (
            max(max_task_shingles, num_shingles / num_partitions) <= _TASK_RUNS
        )
        with default_setting(
            spark, _LISTS_IN_MEMORY, str(_MOST_LISTS if fits_in_memory else 1)
        ):
            yield max(
                num_shingles // _SHINGLES_PER_LIST,
                _LISTS_PER_PARTITION * num_partitions,
            ), max_id.bit_length()


def _select_rarest_shingles(
    variants: DataFrame, match: LineMatchConfig, materialize: Materializer
) -> DataFrame:
    """Return the ``id`` of each variant that may have a match, with the shared shingles in its prefix as ``keys``.

    From here on, a shingle's rank is its bucket key. Keys are ordered rarest first. ``typical`` is the mean fraction of
    each shingle's occurrences that are found elsewhere, so one very frequent shingle can't compensate for an edit.
    """
    eligible = variants.filter(f"{match.allowed_edits('(size + 1)')} > 0")
    prefix_length = (
        f"{match.broken_runs('size')} + 1 - ({match.runs('size')} - size(shared))"
    )
    fraction_elsewhere = (
        f"1 - {_FREQUENCY_SCALE**2} / ((rank >> {_KEY_BITS}) * (rank >> {_KEY_BITS}))"
    )
    # The hash breaks ties consistently, so tied lines resolve to the same leader in every bucket.
    typicality = f"(weight + hash(id) / {1 << 50}) / {match.runs('size')}"
    spark = variants.sparkSession
    with temporary_tables(spark) as materialize_temp, _configure_shingle_aggregation(
        eligible, match
    ) as (num_lists, id_bits):
        # A line's shingles are scattered across partitions, so map-side aggregation would not shrink the shuffle.
        shingles = materialize_temp(
            _shared_runs(eligible, match, num_lists, id_bits)
        ).repartition("id")
        per_line = shingles.groupBy("id").agg(
            *aliased_exprs(
                shared="collect_list(rank)", weight=f"sum({fraction_elsewhere})"
            )
        )
        candidates = per_line.join(eligible.select("id", "size"), "id").filter(
            f"{prefix_length} > 0"
        )
        keys = f"array_distinct(slice(sort_array(shared), 1, {prefix_length}))"
        return materialize(
            candidates.selectExpr(
                "id", "size", f"{typicality} AS typical", f"{keys} AS keys"
            )
        )


def _build_bucket_memberships(
    prefixes: DataFrame, materialize: Materializer
) -> tuple[DataFrame, HotKeys]:
    """Return one row per line in each bucket that yields new candidate pairs, and the hot keys among those buckets.

    Two lines with the same ``previous`` key are already paired in that rarer bucket, so a shared passage produces one
    bucket instead of one per shingle. For a line's rarest key, ``previous`` is a negative sentinel unique to the line.
    """
    memberships = prefixes.selectExpr(
        "id", "keys", "posexplode(keys) AS (place, key)"
    ).selectExpr("id", "key", "coalesce(get(keys, place - 1), -1 - id) AS previous")
    bucket_stats = memberships.groupBy("key").agg(
        *aliased_exprs(members="count(*)", is_new="min(previous) != max(previous)")
    )
    buckets = materialize(bucket_stats.filter("is_new").drop("is_new"))
    hot_buckets = HotKeys.among(buckets, ["key"], "members")
    return (
        materialize(hot_buckets.join(memberships, buckets, ["key"], ["id"])),
        hot_buckets,
    )


def _build_candidate_features(
    variants: DataFrame, ids: DataFrame, materialize: Materializer
) -> DataFrame:
    """Compute the comparison features of the variants with the given ``ids``.

    Each word flips one bit of the fingerprint. The ``sketch`` hashes each word to one byte, so the edit distance of two
    sketches is a lower bound on that of their lines. In a repetitive or very long line most bit flips cancel out, so
    such a line also gets a ``tally``, a histogram of its word hashes.
    """
    if fits_broadcast(ids):
        batches = [variants.join(ids.hint("broadcast"), "id", "left_semi")]
    else:
        batch_filters = [
            f"pmod(xxhash64(id), {_KEY_SELECTION_JOBS}) = {job}"
            for job in range(_KEY_SELECTION_JOBS)
        ]
        batches = [
            variants.filter(batch_filter).join(ids, "id", "left_semi")
            for batch_filter in batch_filters
        ]
    flip_template = (
        "(bits, code) -> if(code & 192 = {}, bits ^ shiftleft(1L, code & 63), bits)"
    )
    fingerprint_exprs = [
        f"aggregate(codes, 0L, {flip_template.format(64 * i)}) AS {name}"
        for i, name in enumerate(_FINGERPRINT_COLUMNS)
    ]
    set_bits = " + ".join(f"bit_count({name})" for name in _FINGERPRINT_COLUMNS)
    bucket_word_count = "size - octet_length(replace(sketch, char(kind), ''))"
    feature_exprs = [
        *_FINGERPRINT_COLUMNS,
        f"if(4 * ({set_bits}) < size, transform(sequence(1, {_WORD_HASH_BUCKETS}), kind -> {bucket_word_count}), NULL) AS tally",
        f"if(size > {_SKETCH_WORDS}, NULL, sketch) AS sketch",
        "words AS spelling",
    ]
    word_hashes = "transform(split(words, ' '), word -> xxhash64(word)) AS codes"
    sketch = f"array_join(transform(codes, code -> char(pmod(code, {_WORD_HASH_BUCKETS}) + 1)), '') AS sketch"
    batches = [
        batch.selectExpr("*", word_hashes).selectExpr("*", sketch, *fingerprint_exprs)
        for batch in batches
    ]
    batches = [
        batch.selectExpr("id", "line", "size", *feature_exprs) for batch in batches
    ]
    return reduce(DataFrame.union, map(materialize, batches))


def _encode_words_sql(words: str, seed: str) -> str:
    """Return SQL that encodes each word as one character, so that ``levenshtein`` counts word edits.

    The character is a surrogate pair that holds 20 bits of the word's hash.
    """
    char_hex = f"hex(xxhash64({seed}, word) & {0x03FF03FF} | {0xD800DC00})"
    return f"decode(unhex(array_join(transform(split({words}, ' '), word -> {char_hex}), '')), 'UTF-16BE')"


def _with_other_prefix(df: DataFrame, *shared: str) -> DataFrame:
    return df.toDF(
        *(name if name in shared else f"other_{name}" for name in df.columns)
    )


def _within_edit_distance_sql(max_edits: str) -> str:
    """Return a SQL predicate for whether ``spelling`` and ``other_spelling`` are within ``max_edits`` word edits.

    The exact distance takes quadratic time, so two linear-time upper bounds are tried first: the number of positions
    at which the words differ and, for very long lines, the sum of the distances between aligned segments.
    """
    mismatches = "zip_with(split(spelling, ' '), split(other_spelling, ' '), (word, other) -> NOT word <=> other)"
    left, right = (
        f"substr({side}, first, {_SEGMENT_WORDS})"
        for side in ("pair.ours", "pair.theirs")
    )
    segment_starts = f"sequence(1, greatest(size, other_size), {_SEGMENT_WORDS})"
    upper_bound = f"aggregate({segment_starts}, 0, (edits, first) -> edits + if({left} = {right}, 0, levenshtein({left}, {right})))"
    exact_check = f"levenshtein(pair.ours, pair.theirs, {max_edits}) >= 0"
    is_match = (
        f"size > {4 * _SEGMENT_WORDS} AND {upper_bound} <= {max_edits} OR {exact_check}"
    )
    encoded_pair = f"{_encode_words_sql('spelling', 'alphabet')} AS ours, {_encode_words_sql('other_spelling', 'alphabet')} AS theirs"
    all_alphabets_match = f"forall(sequence(1, {_NUM_ALPHABETS}), alphabet -> exists(array(struct({encoded_pair})), pair -> {is_match}))"
    return f"size(array_remove({mismatches}, false)) <= {max_edits} OR {all_alphabets_match}"


def _edit_distance_prefilter_sql(max_edits: str) -> str:
    """Return a SQL prefilter that accepts every pair within ``max_edits`` edits, with possible false positives.

    A substitution flips two fingerprint bits and changes two ``tally`` counts by one. An insertion or deletion affects
    one of each.
    """
    size_diff = "abs(size - other_size)"
    hamming_distance = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in _FINGERPRINT_COLUMNS
    )
    l1_distance = "aggregate(zip_with(tally, other_tally, (ours, theirs) -> ours - theirs), 0, (sum, gap) -> sum + abs(gap))"
    threshold = f"2 * {max_edits} - {size_diff}"
    return f"{size_diff} <= {max_edits} AND {hamming_distance} <= {threshold} AND coalesce({l1_distance}, 0) <= {threshold}"


def _find_duplicate_variants(
    variants: DataFrame, match: LineMatchConfig, materialize: Materializer
) -> DataFrame:
    """Return the variants that share a connected component with an earlier variant.

    Each line is first compared with the leader (the most typical line) of each of its buckets. In a large bucket it is
    compared with the leaders of similar length, since it can't match a much longer or shorter line. This clusters most
    near-duplicates in linear time. Only lines left outside the top leader's component are then compared with the rest
    of the bucket, so no match that could change a component is missed.
    """
    prefixes = _select_rarest_shingles(variants, match, materialize)
    memberships, hot_buckets = _build_bucket_memberships(prefixes, materialize)
    candidates = _build_candidate_features(
        variants, materialize(memberships.select("id").distinct()), materialize
    )
    candidates = candidates.withColumn("edits", F.expr(match.allowed_edits("size")))
    max_edits = "greatest(edits, other_edits)"
    feature_columns = ["line", "size", "edits", *_FINGERPRINT_COLUMNS, "tally"]

    band = F.expr(
        f"if(members > {_CROWD}, int({_BANDS_PER_DOUBLING} * log2(size)), 0)"
    ).alias("band")
    members = memberships.join(candidates.select("id", *feature_columns), "id").select(
        "*", band
    )
    leader_aggs = aliased_exprs(
        id="max_by(id, typical)",
        previous="max_by(previous, typical)",
        typical="max(typical)",
    )
    leaders = (
        memberships.join(prefixes.drop("keys"), "id")
        .groupBy("key", "members", band)
        .agg(*leader_aggs)
    )
    leaders = materialize(
        leaders.join(candidates.select("id", *feature_columns), "id").drop("id")
    )
    hot_leaders = HotKeys.among(
        leaders.groupBy("line").agg(*aliased_exprs(members="max(members)")),
        ["line"],
        "members",
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        texts = candidates.select("line", "size", "edits", "spelling")
        pairs = hot_leaders.join(pairs.distinct(), texts, ["line"], ["other_line"])
        pairs = hot_leaders.join(
            pairs, _with_other_prefix(texts), ["other_line"], ["line"]
        )
        return pairs.filter(_within_edit_distance_sql(max_edits))

    with_leader = hot_buckets.join(
        members, _with_other_prefix(leaders, "key"), ["key"], ["line"]
    )
    leader_pairs = with_leader.filter(
        f"abs(band - other_band) <= 1 AND line != other_line AND {_edit_distance_prefilter_sql(max_edits)}"
    )
    leader_pairs = leader_pairs.select("line", "other_line")
    components = connected_components(
        verify_pairs(leader_pairs).select("line", "other_line"), materialize
    ).toDF("line", "head")

    def with_component(df: DataFrame) -> DataFrame:
        return df.join(components, "line", "left").withColumn(
            "head", F.coalesce("head", "line")
        )

    top_leader_aggs = aliased_exprs(
        line="max_by(line, typical)", leading_previous="max_by(previous, typical)"
    )
    top_leaders = with_component(
        leaders.filter("members > 2").groupBy("key").agg(*top_leader_aggs)
    )
    top_leaders = top_leaders.selectExpr(
        "key", "head AS leading_head", "leading_previous"
    )
    labelled = memberships.filter("members > 2").join(
        with_component(candidates.select("id", "line")).drop("line"), "id"
    )
    unresolved = _find_unresolved_members(
        materialize(hot_buckets.join(labelled, top_leaders, ["key"], ["id"])),
        hot_buckets,
    )
    unresolved = materialize(unresolved.join(candidates.drop("spelling"), "id"))
    left_tiles, right_tiles = tiled(
        unresolved.filter("outside"), unresolved, "line", TILE_SIDE, materialize
    )
    is_new_pair = "previous != other_previous AND (NOT other_outside OR other_id < id)"
    # Filter pairs in the join stage, since there can be far too many of them to shuffle.
    sketch_filter = f"(sketch IS NULL OR other_sketch IS NULL OR levenshtein(sketch, other_sketch, {max_edits}) >= 0)"
    candidate_pairs = left_tiles.join(
        _with_other_prefix(right_tiles, *TILE_COLUMNS), TILE_COLUMNS
    )
    candidate_pairs = candidate_pairs.filter(
        f"{is_new_pair} AND {_edit_distance_prefilter_sql(max_edits)} AND head != other_head AND {sketch_filter}"
    )
    merged = connected_components(
        _find_cross_group_edges(candidate_pairs, verify_pairs, materialize), materialize
    ).toDF("line", "head")
    return components.union(merged).filter("line != head").select("line")


def _find_cross_group_edges(
    candidate_pairs: DataFrame,
    verify_pairs: Callable[[DataFrame], DataFrame],
    materialize: Materializer,
) -> DataFrame:
    """Return ``head`` and ``other_head`` for components connected by at least one verified candidate pair.

    One match is enough to merge two components, so their shortest pair is verified first and the rest only if it fails.
    """
    edge_keys = ["head", "other_head"]
    line_columns = ["pair.line", "pair.other_line"]
    pairs = materialize(
        candidate_pairs.select(
            *edge_keys, F.struct("size", "line", "other_line").alias("pair")
        )
    )
    shortest = materialize(pairs.groupBy(*edge_keys).agg(F.min("pair").alias("pair")))
    edges = materialize(
        verify_pairs(shortest.select(*edge_keys, *line_columns)).select(*edge_keys)
    )
    unmatched = shortest.join(edges, edge_keys, "left_anti").withColumnRenamed(
        "pair", "tried"
    )
    remaining = materialize(
        pairs.join(unmatched, edge_keys)
        .filter("pair != tried")
        .select(*edge_keys, *line_columns)
    )
    return (
        edges
        if remaining.isEmpty()
        else edges.union(verify_pairs(remaining).select(*edge_keys))
    )


def _find_unresolved_members(members: DataFrame, hot_buckets: HotKeys) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Every pair left to compare has at least one member flagged ``outside``. Such a pair differs in both component and
    previous key, so it is enough to flag the lines that differ from the leader in one of the two, whichever flags fewer.
    """
    component_differs = "head != leading_head"
    previous_differs = "previous != leading_previous"
    counts = members.groupBy("key").agg(
        *aliased_exprs(
            by_group=f"count_if({component_differs})",
            by_way=f"count_if({previous_differs})",
        )
    )
    with_counts = hot_buckets.join(
        members, counts.filter("by_group > 0"), ["key"], ["id"]
    )
    outside_flag = (
        f"if(by_group <= by_way, {component_differs}, {previous_differs}) AS outside"
    )
    return with_counts.selectExpr("id", "key", "previous", "head", outside_flag)
