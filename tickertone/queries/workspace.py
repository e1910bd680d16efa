"""Query workspace providing the input tables, derived layers and output locations."""

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators.sentiment import Lexicon
from tickertone.plans import gold, studies
from tickertone.plans.extract import StoredResponses
from tickertone.plans.silver import SILVER_SPECS
from tickertone.runtime import materialize, run_concurrently, scratch_folder
from tickertone.schemas import SOURCES
from tickertone.sources.dataset import read_input
from tickertone.sources.landing import LandingZone
from tickertone.sources.warehouse import (
    ARTICLES,
    BRONZE_TABLES,
    COIN_DAYS,
    COINS,
    FEED_DAYS,
    SNAPSHOTS,
    Warehouse,
)

FORUM_SITE = "https://forum.example"


class Workspace:
    """Access to the input tables in ``data_dir``, plus an empty landing zone and warehouse on shared storage.

    Derived tables are evaluated lazily, and nothing is written until a query stores one.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = scratch_folder(spark, "query")
        self.zone = LandingZone(spark, f"{self.folder}/landing")
        self.warehouse = Warehouse(spark, f"{self.folder}/warehouse")

    def read(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    def bronze(self, source: str) -> DataFrame:
        return self.read(BRONZE_TABLES[source])

    def all_bronze(self) -> dict[str, DataFrame]:
        return {source: self.bronze(source) for source in SOURCES}

    def responses(self, site: str = FORUM_SITE) -> StoredResponses:
        markets_df, feeds_df, listings_df = map(
            self.read, ("market_payloads", "feed_payloads", "listing_payloads")
        )
        return StoredResponses(markets_df, feeds_df, listings_df, forum_site=site)

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon(self.read("sentiment_lexicon"))

    @cached_property
    def snapshots(self) -> DataFrame:
        return SILVER_SPECS["markets"].build(self.bronze("markets"))

    @cached_property
    def articles(self) -> DataFrame:
        return SILVER_SPECS["news"].build(self.bronze("news"))

    @cached_property
    def posts(self) -> DataFrame:
        return SILVER_SPECS["posts"].build(self.bronze("posts"))

    @cached_property
    def coins(self) -> DataFrame:
        return gold.build_coin_dimension(self.snapshots)

    @cached_property
    def coin_days(self) -> DataFrame:
        return gold.coin_days(self.snapshots, self.articles, self.posts)

    @cached_property
    def fact(self) -> DataFrame:
        return gold.build_coin_daily_fact(self.coin_days, self.coins)

    @cached_property
    def returns(self) -> DataFrame:
        return studies.coin_day_returns(self.coin_days)

    def all_tables(self) -> dict[str, DataFrame]:
        """Return the bronze, silver and gold tables by name, computing each once without using the warehouse."""
        silver_dfs = {
            SILVER_SPECS[source]
            .table_name: SILVER_SPECS[source]
            .build(self.bronze(source))
            for source in SOURCES
        }
        silver_dfs = run_concurrently(
            self.spark, lambda name: materialize(silver_dfs[name]), silver_dfs
        )
        coins_df = materialize(gold.build_coin_dimension(silver_dfs[SNAPSHOTS]))
        return {
            **{name: self.read(name) for name in BRONZE_TABLES.values()},
            **silver_dfs,
            COINS: coins_df,
            COIN_DAYS: materialize(
                gold.build_coin_daily_fact(
                    gold.coin_days(*silver_dfs.values()), coins_df
                )
            ),
            FEED_DAYS: gold.build_market_sentiment_fact(silver_dfs[ARTICLES]),
        }

    def with_history(self, sources: Iterable[str] = SOURCES) -> "Workspace":
        """Seed the warehouse's bronze tables from the raw input tables."""
        run_concurrently(
            self.spark,
            lambda source: self.warehouse.bronze(source).replace(self.bronze(source)),
            sources,
        )
        return self

    def with_landed_files(self, sources: Iterable[str] = SOURCES) -> "Workspace":
        """Restore the ``landing_lines`` archive as files in the landing zone."""
        source_filter = F.substring_index("file_path", "/", 1).isin(list(sources))
        self.zone.restore(self.read("landing_lines").filter(source_filter))
        return self

    def with_history_and_landed_files(
        self, sources: Sequence[str] = SOURCES
    ) -> "Workspace":
        run_concurrently(
            self.spark,
            lambda prepare: prepare(sources),
            [self.with_history, self.with_landed_files],
        )
        return self
