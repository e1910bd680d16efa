"""Predefined corpus reports. Each takes a Spark session and a directory of input tables.

Large outputs, such as token ids and rewritten texts, are reported as SHA-256 digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.columns import aliased_exprs
from tickertone.llm import chat
from tickertone.llm.batches import to_valid_text
from tickertone.llm.decontamination import find_contamination
from tickertone.llm.digests import digest_parts
from tickertone.llm.fuzzy_lines import remove_duplicate_lines
from tickertone.llm.language_model import score_documents
from tickertone.llm.near_duplicates import find_near_duplicate_groups
from tickertone.llm.prefix_counts import (
    longest_prefix_within,
    token_count,
    with_prefix_counts,
)
from tickertone.llm.quality import evaluate_quality, fit_language_profiles
from tickertone.llm.sentence_pieces import decode_pieces, encode_pieces
from tickertone.llm.sharding import assign_shards
from tickertone.llm.storage import vocabulary_path
from tickertone.llm.token_ids import with_token_ids
from tickertone.llm.training_order import sequence_index, write_training_order
from tickertone.runtime import scratch_folder
from tickertone.sources.dataset import input_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
END_OF_TEXT = 50_256
TOKEN_LIMIT = 1024
BENCHMARK_WINDOW = 10
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
FOLDS, HELD_OUT_FOLD = 7, 2
SHARDS, ROW_OVERHEAD_BYTES = 40, 16

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT id, words, least(len(words), 10) AS span FROM worded WHERE kind = 'item' AND len(words) > 0
), windows AS (
    SELECT id AS item_id,
           unnest([array_to_string(words[i:i + span - 1], ' ') FOR i IN range(1, len(words) - span + 2)]) AS phrase
    FROM items
), runs AS (
    SELECT id, span, unnest(range(1, len(words) - span + 2)) AS first,
           unnest([array_to_string(words[i:i + span - 1], ' ') FOR i IN range(1, len(words) - span + 2)]) AS phrase
    FROM worded, (SELECT DISTINCT span FROM items) WHERE kind = 'document'
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM (SELECT id, item_id, unnest(range(first, first + span)) AS word FROM runs JOIN windows USING (phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE kind = 'document'
"""
"""DuckDB reference query for :func:`benchmark_overlap` that compares every n-gram window."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(folder, name))


def sentence_piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's SentencePiece ids, decoded text and number of source bytes covered by the pieces."""
    model_path = vocabulary_path(PIECE_MODEL)
    encoded = encode_pieces(read_table(spark, sf_dir, "documents"), model_path)
    encoded = encoded.selectExpr(
        "doc_id",
        "ids",
        "coalesce(try_element_at(ends, -1) - get(starts, 0), 0L) AS covered",
    )
    return decode_pieces(encoded, model_path).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _list_digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.col("covered").alias("covered_bytes"),
    )


def token_budgets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's token count and how many of its characters fit in 1,024 tokens."""
    docs = with_prefix_counts(
        read_table(spark, sf_dir, "documents"), vocabulary_path(BYTE_TOKENIZER)
    )
    prefix_counts = F.col("prefix_tokens")
    return docs.select(
        "doc_id",
        F.octet_length(to_valid_text("text")).cast("bigint").alias("n_bytes"),
        token_count(prefix_counts).alias("n_tokens"),
        (token_count(prefix_counts) > TOKEN_LIMIT).alias("over_limit"),
        longest_prefix_within(prefix_counts, TOKEN_LIMIT)
        .cast("bigint")
        .alias("chars_within_limit"),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document fall in a 10-gram shared with a benchmark item, and which items match."""
    docs = read_table(spark, sf_dir, "documents")
    benchmark = read_table(spark, sf_dir, "benchmark")
    return find_contamination(docs, benchmark, BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _list_digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest id among its near duplicates (Hamming distance at most 4)."""
    groups = find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss texts parsed back from the output.

    Each digest covers a whole conversation, so the parts of a split conversation are hashed in order.
    """
    text = F.col("formatted")
    parsed_turns = chat.parse_turns(text, F.col("continued_role"))
    turn_texts = F.transform(
        parsed_turns,
        lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
    )
    loss_text = F.array_join(chat.extract_loss_texts(text, F.col("loss_spans")), "")
    counts = {
        "n_turns": F.size("turns"),
        "loss_chars": F.length("loss"),
        "formatted_chars": F.length(text),
    }
    parts = (
        chat.format_conversation_parts(turns)
        .withColumns({"turns": turn_texts, "loss": loss_text})
        .withColumns({name: count.cast("bigint") for name, count in counts.items()})
        .withColumn("turns", F.array_join("turns", ""))
    )
    split_digests = digest_parts(
        parts.filter("is_split"), "conv_id", "part", ["turns", "loss"], list(counts)
    )
    unsplit_digests = parts.filter("NOT is_split").select(
        "conv_id", F.sha2("turns", 256), F.sha2("loss", 256), *counts
    )
    return split_digests.union(unsplit_digests).selectExpr(
        "conv_id",
        "n_turns",
        "turns AS turns_sha256",
        "loss_chars",
        "loss AS loss_sha256",
        "formatted_chars",
    )


def fuzzy_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document, and report the removed line numbers."""
    return remove_duplicate_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def interpolated_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's log10 probability under a trigram model trained on six of seven folds."""
    is_training = F.crc32(F.col("doc_id").cast("string")) % FOLDS != HELD_OUT_FOLD
    return score_documents(read_table(spark, sf_dir, "documents"), is_training).scores


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as shuffled sequences of 2,048 token ids and return the sequence index."""
    docs = with_token_ids(
        read_table(spark, sf_dir, "documents"), vocabulary_path(BYTE_RANKS)
    )
    output_dir = scratch_folder(spark, "training-order")
    write_training_order(
        docs,
        output_dir,
        key="epoch-0",
        vocabulary_size=END_OF_TEXT + 1,
        end_id=END_OF_TEXT,
    )
    return sequence_index(spark, output_dir)


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by bytes, tokens and rows, keeping identical texts in the same shard."""
    docs = with_token_ids(
        read_table(spark, sf_dir, "documents"), vocabulary_path(BYTE_RANKS)
    )
    text = to_valid_text("text")
    doc_sizes = docs.select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.unhex(F.sha2(text, 256)).alias("group"),
    )
    return assign_shards(
        doc_sizes, SHARDS, bytes_column="size", tokens_column="n_tokens"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "n_tokens",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's base metrics, distances from its language profile, and whether it passes the filter."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "lang", "text")
    return evaluate_quality(docs, fit_language_profiles(docs)).drop("lang", "text")


def _list_digest(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
