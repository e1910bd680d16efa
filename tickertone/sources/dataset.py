"""Read input tables from a folder where each is stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tickertone import schemas
from tickertone.sources.files import HadoopFolder
from tickertone.sources.warehouse import BRONZE_TABLES

INPUT_TABLES: dict[str, schemas.Fields] = {
    **{name: schemas.BRONZE[source] for source, name in BRONZE_TABLES.items()},
    "landing_lines": schemas.LANDING_LINE,
    "market_payloads": schemas.MARKET_RESPONSE,
    "feed_payloads": schemas.FEED_RESPONSE,
    "listing_payloads": schemas.LISTING_RESPONSE,
    "news_entries": schemas.ARCHIVED_ENTRY,
    "forum_posts": schemas.ARCHIVED_POST,
    "headline_labels": schemas.LABELLED_HEADLINE,
    "sentiment_lexicon": schemas.LEXICON_ENTRY,
}


def input_path(folder: str, table_name: str) -> str:
    return f"{folder.rstrip('/')}/{table_name}.parquet"


def has_input(spark: SparkSession, folder: str, table_name: str) -> bool:
    return HadoopFolder(spark, input_path(folder, table_name)).exists("")


def read_input(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one of the :data:`INPUT_TABLES` with its fixed schema."""
    return spark.read.schema(schemas.to_ddl(INPUT_TABLES[table_name])).parquet(
        input_path(folder, table_name)
    )
