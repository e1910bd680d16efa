"""Queries that load landing zone files into the bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.plans.bronze import load_bronze, summarize_loaded_files, refresh_bronze
from tickertone.queries.workspace import Workspace
from tickertone.runtime import run_concurrently
from tickertone.schemas import SOURCES


def bronze_load_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new landing files to the bronze markets table and return the table."""
    return _load_source(Workspace(spark, data_dir), "markets")


def bronze_load_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new landing files to the bronze news table and return the table."""
    return _load_source(Workspace(spark, data_dir), "news")


def bronze_load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new landing files to the bronze posts table and return the table."""
    return _load_source(Workspace(spark, data_dir), "posts")


def bronze_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all three bronze tables from the landing zone and return a summary of the loaded files."""
    workspace = Workspace(spark, data_dir).with_history_and_landed_files()
    run_concurrently(
        spark,
        lambda source: refresh_bronze(workspace.zone, workspace.warehouse, source),
        SOURCES,
    )
    return summarize_loaded_files(workspace.warehouse)


def _load_source(workspace: Workspace, source: str) -> DataFrame:
    workspace.with_history_and_landed_files([source])
    # New files may arrive during a load, so repeat until there is nothing left to append.
    while load_bronze(workspace.zone, workspace.warehouse, source):
        continue
    return workspace.warehouse.bronze(source).read()
