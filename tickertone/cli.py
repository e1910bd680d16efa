"""Run the jobs from a shell or a scheduler. The exit status is 1 if a new run or a check failed."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators.sentiment import Lexicon
from tickertone.plans import build, extract, incremental, monitoring, studies
from tickertone.plans.bronze import load_bronze
from tickertone.plans.quality import log_failed_checks
from tickertone.runtime import SESSION_SETTINGS, run_concurrently
from tickertone.schemas import SOURCES
from tickertone.sources.dataset import has_input, read_input
from tickertone.sources.landing import LandingZone
from tickertone.sources.listings import DEFAULT_MAX_PAGES
from tickertone.sources.starter_lexicon import starter_lexicon
from tickertone.sources.warehouse import COIN_DAYS, LANDING_FAULTS, LAYERS, Warehouse
from tickertone.streaming.ingest import stream_bronze

_OPTIONS = {
    "--inputs": {
        "required": True,
        "help": "folder with the stored responses and the sentiment lexicon",
    },
    "--landing": {"required": True, "help": "root of the landing zone"},
    "--warehouse": {"required": True, "help": "root of the warehouse"},
    "--checkpoints": {
        "required": True,
        "help": "folder in which the streams record their progress",
    },
    "--sources": {
        "nargs": "+",
        "choices": SOURCES,
        "default": SOURCES,
        "help": "the sources to take (default: all)",
    },
    "--forum-site": {
        "default": "",
        "help": "address to put before each post's permalink",
    },
    "--max-pages": {
        "type": int,
        "default": DEFAULT_MAX_PAGES,
        "help": "pages to read of each forum search",
    },
    "--recover-feeds": {
        "action": "store_true",
        "help": "keep the readable entries of broken feed documents",
    },
    "--starter-lexicon": {
        "action": "store_true",
        "help": "score with the built-in word list, not a lexicon table",
    },
    "--without-posts": {
        "action": "store_false",
        "dest": "with_posts",
        "help": "switch the forum off",
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "replay bronze from the whole landing zone",
    },
    "--incremental": {
        "action": "store_true",
        "help": "update the gold tables instead of rebuilding them",
    },
    "--schemas": {
        "nargs": 3,
        "default": tuple(LAYERS),
        "help": "names for the bronze, silver and gold schemas",
    },
    "--every": {
        "help": "keep running and look for files this often, such as '10 minutes'"
    },
    "--rows": {"type": int, "default": 20, "help": "rows to print"},
    "--output": {
        "help": "write the result to this new folder as plain Parquet, for other tools to read"
    },
    "statement": {"help": "a Spark SQL query over the warehouse's tables"},
}
_READING_OPTIONS = (
    "--forum-site",
    "--max-pages",
    "--recover-feeds",
    "--starter-lexicon",
)
_EXTRACT_OPTIONS = ("--inputs", "--landing", "--sources", *_READING_OPTIONS)
_BUILD_OPTIONS = ("--landing", "--warehouse", "--without-posts")


def _extract(spark: SparkSession, args: Namespace) -> bool:
    """Parse stored responses into records and write new runs to the landing zone."""
    zone = LandingZone(spark, args.landing)
    return _runs_succeeded(
        extract.extract(*_load_inputs(spark, args), zone, args.sources).report_new_runs(
            zone.run_log
        )
    )


def _build(spark: SparkSession, args: Namespace) -> bool:
    """Load new files into bronze, rebuild silver and gold, and run the data quality checks."""
    return _checks_passed(
        build.build(*_open_stores(spark, args), args.with_posts, args.full_refresh)
    )


def _gated_build(spark: SparkSession, args: Namespace) -> bool:
    """Like build, but skip tables downstream of a failed data quality check."""
    zone, warehouse = _open_stores(spark, args)
    run_concurrently(
        spark,
        lambda source: load_bronze(zone, warehouse, source),
        build.get_active_sources(args.with_posts),
    )
    result = build.build_with_quality_gates(warehouse, args.with_posts)
    result.report().show(truncate=False)
    return result.passed


def _update(spark: SparkSession, args: Namespace) -> bool:
    """Like build, but update silver and gold incrementally."""
    return _checks_passed(
        incremental.update(*_open_stores(spark, args), args.with_posts)
    )


def _refresh(spark: SparkSession, args: Namespace) -> bool:
    """Extract, then build from the data in the landing zone. Use this job for scheduled runs."""
    build_step = incremental.update if args.incremental else build.build_with_merge
    result = build.refresh(
        *_load_inputs(spark, args),
        *_open_stores(spark, args),
        args.sources,
        args.with_posts,
        build_step,
    )
    return all([_runs_succeeded(result.runs), _checks_passed(result.checks)])


def _publish(spark: SparkSession, args: Namespace) -> bool:
    """Register the built tables in the session's catalog so that other users of the catalog can query them."""
    Warehouse(spark, args.warehouse).publish(args.schemas)
    return True


def _ingest(spark: SparkSession, args: Namespace) -> bool:
    """Stream landed files into bronze."""
    zone, warehouse = _open_stores(spark, args)
    queries = [
        stream_bronze(
            zone, warehouse, source, f"{args.checkpoints}/{source}", args.every
        )
        for source in args.sources
    ]
    # Poll each query with a one-second timeout so that a failure in any of them is raised.
    while not all([query.awaitTermination(1) for query in queries]):
        continue
    return True


def _report_line_errors(spark: SparkSession, args: Namespace) -> bool:
    """Save the landing zone's malformed lines and schema drift to the warehouse, and print the most common errors."""
    zone, warehouse = _open_stores(spark, args)
    errors_df = warehouse.store(
        LANDING_FAULTS, monitoring.find_landing_faults(zone.archive())
    )
    errors_df.groupBy("fault", "field_name").count().orderBy(
        "count", ascending=False
    ).show(args.rows, truncate=False)
    return errors_df.isEmpty()


def _report(spark: SparkSession, args: Namespace) -> bool:
    """Print each coin's latest news sentiment alongside its subsequent price change."""
    studies.sentiment_vs_next_move(
        Warehouse(spark, args.warehouse).read(COIN_DAYS)
    ).show(args.rows, truncate=False)
    return True


def _sql(spark: SparkSession, args: Namespace) -> bool:
    """Print or export the result of a SQL query over the warehouse."""
    Warehouse(spark, args.warehouse).register_views()
    result_df = spark.sql(args.statement)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)
    return True


_COMMANDS = {
    "extract": (_extract, _EXTRACT_OPTIONS),
    "build": (_build, (*_BUILD_OPTIONS, "--full-refresh")),
    "gated-build": (_gated_build, _BUILD_OPTIONS),
    "update": (_update, _BUILD_OPTIONS),
    "refresh": (
        _refresh,
        (*_EXTRACT_OPTIONS, "--warehouse", "--without-posts", "--incremental"),
    ),
    "publish": (_publish, ("--warehouse", "--schemas")),
    "ingest": (
        _ingest,
        ("--landing", "--warehouse", "--checkpoints", "--sources", "--every"),
    ),
    "faults": (_report_line_errors, ("--landing", "--warehouse", "--rows")),
    "report": (_report, ("--warehouse", "--rows")),
    "sql": (_sql, ("--warehouse", "--rows", "--output", "statement")),
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickertone", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="{asctime} {levelname:7} {message}", style="{")
    logging.getLogger("tickertone").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("tickertone").config(map=SESSION_SETTINGS)
    return int(
        not args.job(SparkSession.getActiveSession() or builder.getOrCreate(), args)
    )


def _open_stores(spark: SparkSession, args: Namespace) -> tuple[LandingZone, Warehouse]:
    return LandingZone(spark, args.landing), Warehouse(spark, args.warehouse)


def _load_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[extract.StoredResponses, Lexicon | None]:
    """Load the stored responses and the lexicon. A missing table fails only the sources that need it."""

    def read_if_exists(name: str) -> DataFrame | None:
        return (
            read_input(spark, args.inputs, name)
            if has_input(spark, args.inputs, name)
            else None
        )

    responses = extract.StoredResponses(
        read_if_exists("market_payloads"),
        read_if_exists("feed_payloads"),
        read_if_exists("listing_payloads"),
        forum_site=args.forum_site,
        max_pages=args.max_pages,
        recover_feeds=args.recover_feeds,
    )
    lexicon_df = (
        starter_lexicon(spark)
        if args.starter_lexicon
        else read_if_exists("sentiment_lexicon")
    )
    return responses, None if lexicon_df is None else Lexicon(lexicon_df)


def _runs_succeeded(runs: extract.RunResults) -> bool:
    runs.log_failures()
    return runs.succeeded


def _checks_passed(report_df: DataFrame) -> bool:
    return log_failed_checks(report_df) == 0
