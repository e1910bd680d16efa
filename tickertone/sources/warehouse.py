"""The warehouse: a root directory containing the tables defined below."""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickertone import schemas
from tickertone.sources.files import HadoopFolder, escape_glob
from tickertone.sources.table import ALL_PARTITIONS, DayTable, LoadTable, Table

BRONZE_TABLES = {source: f"raw_{source}" for source in schemas.SOURCES}

SNAPSHOTS = "silver_coin_market_snapshots"
ARTICLES = "silver_news_articles"
POSTS = "silver_reddit_posts"

COINS = "dim_coins"
COIN_DAYS = "fct_coin_daily"
FEED_DAYS = "fct_market_sentiment_daily"

COIN_DAY_CHANGES = "fct_coin_daily_changes"
DAILY_PRICES = "daily_prices"
DAILY_POSTS = "daily_posts"
EXTRACTED_NEWS = "extracted_news"
LANDING_FAULTS = "landing_faults"
QUALITY_REPORT = "quality_report"

LAYERS = {
    "bronze": tuple(BRONZE_TABLES.values()),
    "silver": (SNAPSHOTS, ARTICLES, POSTS),
    "gold": (COINS, COIN_DAYS, FEED_DAYS),
}

# Upstream dependencies of each table in LAYERS.
INPUTS: dict[str, tuple[str, ...]] = {
    **dict.fromkeys(LAYERS["bronze"], ()),
    **{silver: (bronze,) for bronze, silver in zip(LAYERS["bronze"], LAYERS["silver"])},
    COINS: (SNAPSHOTS,),
    FEED_DAYS: (ARTICLES,),
    COIN_DAYS: (COINS, SNAPSHOTS, ARTICLES, POSTS),
}

# Upstream tables that each table consumes incrementally. The daily fact reads the full dimension on every run.
_UPDATE_DEPENDENCIES = INPUTS | {
    COIN_DAYS: LAYERS["silver"],
    DAILY_PRICES: (SNAPSHOTS,),
    DAILY_POSTS: (POSTS,),
}

# Each table's schema and the time column used for daily partitioning.
LAYOUTS: dict[str, tuple[schemas.Fields, str | None]] = {
    **{name: (schemas.BRONZE[source], None) for source, name in BRONZE_TABLES.items()},
    SNAPSHOTS: (schemas.SNAPSHOT, "last_updated_at"),
    ARTICLES: (schemas.ARTICLE, "event_at"),
    POSTS: (schemas.POST, "created_at"),
    COINS: (schemas.COIN, None),
    COIN_DAYS: (schemas.COIN_DAY | {"_built_at": "timestamp"}, "market_date"),
    FEED_DAYS: (schemas.FEED_DAY, "news_date"),
    COIN_DAY_CHANGES: (schemas.COIN_DAY | {"change_type": "string"}, None),
    DAILY_PRICES: (schemas.COIN_DAY_KEY | schemas.PRICE_MEASURES, "market_date"),
    DAILY_POSTS: (schemas.COIN_DAY_KEY | schemas.POST_MEASURES, "market_date"),
    EXTRACTED_NEWS: (schemas.LANDED["news"], None),
    LANDING_FAULTS: (schemas.LINE_FAULT, None),
    QUALITY_REPORT: (schemas.CHECK_RESULT, None),
}

# Tables partitioned by load, mapped to the column that determines a load's date range.
_LOAD_DATE_COLUMNS = dict.fromkeys(LAYERS["bronze"], "_source_file") | {
    EXTRACTED_NEWS: "_run_id"
}

_WITHOUT_POSTS = "_without_posts"


class Warehouse:
    """Manages the tables under ``root``.

    Before a table changes, a backlog file listing the affected partitions is written for each downstream table. An
    update archives its backlog files only after processing them, so it can recover from a failure at any point.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._folder = HadoopFolder(spark, self.root)

    def table(self, name: str) -> Table:
        """Open a table from :data:`LAYOUTS` for a job, completing any interrupted partition swap."""
        table = self._open(name)
        if isinstance(table, DayTable):
            table.settle()
        return table

    def bronze(self, source: str) -> LoadTable:
        return self.table(BRONZE_TABLES[source])

    def read(self, name: str) -> DataFrame:
        return self._open(name).read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back. Tables not in :data:`LAYOUTS` use the schema of ``df``."""
        table = (
            self.table(name)
            if name in LAYOUTS
            else Table(self._folder, name, dict(df.dtypes))
        )
        table.replace(df)
        return table.read()

    @contextmanager
    def catching_up(self, name: str) -> Iterator[set[str]]:
        """Yield a table's pending loads or days, or ``ALL_PARTITIONS``.

        The caller must process them all, because the backlog is archived when the block exits successfully.
        """
        backlog_files = self._folder.glob(f"_backlog/{name}/*.json")
        pending_partitions = {
            partition
            for path in backlog_files
            for partition in json.loads(self._folder.read_text(path))
        }
        yield pending_partitions if self.table(name).exists else {ALL_PARTITIONS}
        self._folder.set_aside(backlog_files)

    def switch_forum(self, with_posts: bool) -> None:
        """Enable or disable forum measures in the daily fact. Changing this invalidates all its partitions."""
        if self._folder.exists(_WITHOUT_POSTS) == with_posts:
            self._leave_note(COIN_DAYS, {ALL_PARTITIONS})
            if with_posts:
                self._folder.set_aside([_WITHOUT_POSTS])
            else:
                self._folder.make(_WITHOUT_POSTS)

    def register_views(self) -> None:
        """Register the current contents of each table in :data:`LAYOUTS` as a temporary view of the same name."""
        for name in LAYOUTS:
            self.read(name).createOrReplaceTempView(name)

    def publish(self, schema_names: Sequence[str] = tuple(LAYERS)) -> None:
        """Register the existing tables in :data:`LAYERS` as persistent catalog views, with one schema per layer.

        Each view reads the table's directory, so no data is copied and rebuilds are picked up automatically.
        """
        for schema, table_names in zip(schema_names, LAYERS.values(), strict=True):
            location = (
                (self._folder / f"_schemas/{schema}")
                .replace("\\", "\\\\")
                .replace("'", "\\'")
            )
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION '{location}'"
            )
            for table in filter(
                lambda table: table.exists, map(self._open, table_names)
            ):
                columns = ", ".join(
                    f"CAST(`{name}` AS {dtype}) AS `{name}`"
                    for name, dtype in table.fields.items()
                )
                query = f"SELECT {columns} FROM parquet.{_quote_identifier(escape_glob(table.path))}"
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {_quote_identifier(schema)}.{table.name} AS {query}"
                )

    def _open(self, name: str) -> Table:
        fields, time_column = LAYOUTS[name]
        table_factory: Callable[..., Table] = Table
        if time_column:
            table_factory = partial(DayTable, time_column=time_column)
        elif name in _LOAD_DATE_COLUMNS:
            table_factory = partial(LoadTable, dated_by=_LOAD_DATE_COLUMNS[name])
        return table_factory(
            self._folder, name, fields, partial(self._tell_followers, name)
        )

    def _tell_followers(self, name: str, partitions: set[str]) -> None:
        for downstream_table, upstream_tables in _UPDATE_DEPENDENCIES.items():
            if name in upstream_tables:
                self._leave_note(downstream_table, partitions)

    def _leave_note(self, name: str, partitions: set[str]) -> None:
        """Add ``partitions`` to a table's backlog. Skip tables that do not exist yet, as they will be built in full."""
        if partitions and self._folder.exists(name):
            self._folder.create_text(
                f"_backlog/{name}/{uuid.uuid4().hex}.json",
                json.dumps(sorted(partitions)),
            )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
