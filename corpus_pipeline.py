"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate and encode.

``run(spark, folder)`` reads ``documents`` and ``benchmark`` from the folder. Each stage's output is checkpointed as
Parquet under ``spark.checkpoint.dir`` and read by the next stage, so losing an executor recomputes only part of one stage.

Every stage except the last preserves its input columns, including extra ones, and empty input produces empty
output. Exact duplicate rows (including the id) are all kept or all dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm.decontamination import drop_contaminated
from tickertone.llm.fuzzy_lines import remove_duplicate_lines
from tickertone.llm.near_duplicates import drop_near_duplicates
from tickertone.llm.quality import evaluate_quality, fit_language_profiles
from tickertone.llm.queries import (
    BENCHMARK_WINDOW,
    MAX_BIT_DISTANCE,
    PIECE_MODEL,
    SHINGLE_WORDS,
    read_table,
)
from tickertone.llm.sentence_pieces import encode_pieces
from tickertone.llm.storage import store, vocabulary_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short, too repetitive or does not fit its language profile."""
    evaluated = evaluate_quality(
        docs.select(F.struct("*").alias("row"), "lang", "text"),
        fit_language_profiles(docs),
    )
    return evaluated.filter("kept").select("row.*")


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one line per group of near-duplicate lines and update ``n_chars``. Documents that become empty are kept."""
    other_columns = F.struct("*").dropFields("text").alias("row")
    deduplicated = remove_duplicate_lines(docs.select(other_columns, "doc_id", "text"))
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.length("text").cast("bigint"),
    }
    return deduplicated.select(
        *(
            updated_columns.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each group of near-duplicates. Null and empty texts count as duplicates of each other."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), BENCHMARK_WINDOW
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, byte offsets ``starts`` and ``ends``, and ``n_tokens``. Null text has no tokens."""
    encoded = encode_pieces(docs.select("doc_id", "text"), vocabulary_path(PIECE_MODEL))
    return encoded.drop("text").withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate_documents),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all :data:`STAGES` and return the token ids of the remaining documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
