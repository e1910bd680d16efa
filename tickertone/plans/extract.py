"""Extraction: parse stored responses into records and write them to the landing zone per run.

A run's market response determines which coins it tracks, so a run without a valid one writes nothing.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.columns import aliased_exprs
from tickertone.operators.frames import create_empty_df, union_by_name
from tickertone.operators.joins import broadcast_if_small
from tickertone.operators.sentiment import Lexicon, with_sentiment
from tickertone.operators.tagging import find_mentions
from tickertone.plans.articles import (
    build_article_records,
    explode_coin_mentions,
    sentiment_text,
    tagging_text,
)
from tickertone.plans.deliveries import DeliveryTracker
from tickertone.plans.posts import post_records
from tickertone.runtime import materialize, run_concurrently
from tickertone.schemas import (
    ARTICLE_RECORD,
    POST_RECORD,
    RUN_OUTCOME,
    SOURCES,
    select_sources,
)
from tickertone.sources.broken_feeds import extract_entries_with_recovery
from tickertone.sources.feeds import parse_feed_documents, explode_feed_entries
from tickertone.sources.landing import LandingZone
from tickertone.sources.listings import (
    DEFAULT_MAX_PAGES,
    extract_listing_posts,
    parse_search_pages,
)
from tickertone.sources.markets import (
    market_records,
    parse_market_responses,
    build_search_terms,
)
from tickertone.sources.table import LoadTable
from tickertone.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

IS_FAILED = "outcome IN ('aborted', 'failed')"


@dataclass(frozen=True)
class StoredResponses:
    """Response tables for any number of runs, with their parsing options.

    The table for a disabled source may be omitted. ``forum_site`` is prepended to each post's permalink,
    and ``recover_feeds`` enables recovery of the readable entries in malformed feed documents.
    """

    markets: DataFrame | None
    feeds: DataFrame | None = None
    listings: DataFrame | None = None
    forum_site: str = ""
    max_pages: int = DEFAULT_MAX_PAGES
    recover_feeds: bool = False


def get_valid_runs(market_payloads: DataFrame) -> DataFrame:
    """Return ``run_id`` and ``coins`` for the runs with a valid market response."""
    return (
        materialize(parse_market_responses(market_payloads))
        .filter("reason IS NULL")
        .select("run_id", "coins")
    )


def build_news_rows(
    entries: DataFrame, terms: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Convert feed entries to article records, one per mentioned coin, matching against each run's ``terms``."""
    with_terms = with_sentiment(
        build_article_records(entries), sentiment_text(), lexicon
    ).join(terms, "run_id")
    tagged = explode_coin_mentions(
        with_terms.withColumn("coin_ids", find_mentions(tagging_text(), F.col("terms")))
    )
    return tagged.selectExpr(*ARTICLE_RECORD, "run_id AS _run_id")


def build_post_rows(posts: DataFrame, site: str, lexicon: Lexicon) -> DataFrame:
    """Convert search results to post records, with sentiment scored on the title."""
    scored = with_sentiment(post_records(posts, site), F.col("title"), lexicon)
    return scored.selectExpr(*POST_RECORD, "run_id AS _run_id")


def build_source_rows(
    source: str,
    responses: StoredResponses,
    runs: DataFrame,
    lexicon: Lexicon | None,
    by_run: bool = False,
) -> DataFrame:
    """Build one source's records, each with its ``_run_id``, for ``runs`` from :func:`get_valid_runs`.

    With ``by_run``, records are partitioned by run for writing. The shuffle happens before cleaning, scoring and
    tagging, so it also balances those steps and shuffles each article once instead of once per coin.
    """

    def maybe_rebalance(df: DataFrame) -> DataFrame:
        return df.hint("rebalance", "run_id") if by_run else df

    if source == "markets":
        return market_records(maybe_rebalance(runs))
    payloads = responses.feeds if source == "news" else responses.listings
    if payloads is None or lexicon is None:
        raise ValueError(f"extracting {source} needs its responses and a lexicon")
    runs = broadcast_if_small(
        build_search_terms(runs) if source == "news" else runs.select("run_id")
    )
    payloads = payloads.join(runs.select("run_id"), "run_id", "left_semi")
    if source == "news":
        read_entries = (
            extract_entries_with_recovery
            if responses.recover_feeds
            else explode_feed_entries
        )
        return build_news_rows(
            maybe_rebalance(read_entries(parse_feed_documents(payloads))), runs, lexicon
        )
    posts = extract_listing_posts(parse_search_pages(payloads, responses.max_pages))
    return build_post_rows(maybe_rebalance(posts), responses.forum_site, lexicon)


def find_fetch_failures(responses: StoredResponses) -> DataFrame:
    """Return every market response, feed and coin search that extraction must skip, with the failure reason."""

    def select_failures(
        requests: DataFrame, source: str, request_name: str, page_no: str = "int(NULL)"
    ) -> DataFrame:
        request_cols = aliased_exprs(
            source_name=f"'{source}'",
            run_id="run_id",
            request_name=request_name,
            page_no=page_no,
        )
        return requests.filter("reason IS NOT NULL").select(
            *request_cols, "status", "reason"
        )

    failure_dfs = [
        select_failures(
            parse_market_responses(responses.markets), "markets", "'markets'"
        )
    ]
    if responses.feeds is not None:
        failure_dfs.append(
            select_failures(parse_feed_documents(responses.feeds), "news", "feed")
        )
    if responses.listings is not None:
        failure_dfs.append(
            select_failures(
                parse_search_pages(responses.listings, responses.max_pages),
                "posts",
                "coin_id",
                "page_no",
            )
        )
    return union_by_name(failure_dfs)


@dataclass(frozen=True)
class RunResults:
    """Run ``outcomes``, one row per run and source, and any exception raised by each source's job."""

    outcomes: DataFrame
    errors: dict[str, Exception]

    @cached_property
    def failed_runs(self) -> dict[str, int]:
        """Number of failed or aborted runs per source. Sources with none are omitted."""
        return dict(
            self.outcomes.filter(IS_FAILED).groupBy("source_name").count().collect()
        )

    @property
    def succeeded(self) -> bool:
        return not self.errors and not self.failed_runs

    def log_failures(self) -> None:
        for source, run_count in sorted(self.failed_runs.items()):
            log.warning("%s: %d run(s) failed or were aborted", source, run_count)

    def raise_errors(self) -> None:
        """Re-raise any exceptions from the source jobs as a group. Invalid responses alone do not raise."""
        if self.errors:
            raise ExceptionGroup(
                f"extraction broke down for {', '.join(self.errors)}",
                list(self.errors.values()),
            )


@dataclass(frozen=True)
class ExtractionResult(RunResults):
    """Outcomes of all stored runs after :func:`extract`."""

    deliveries: dict[str, DeliveryTracker]

    def report(self) -> DataFrame:
        """Return the outcome, landing path and record count for each stored run and source.

        The outcome is ``landed``, ``empty``, ``failed`` (no articles, or the job raised), ``aborted`` (no valid
        market response) or ``skipped`` (source not selected).
        """
        failure_count = F.expr(f"int(count_if({IS_FAILED}) OVER (PARTITION BY run_id))")
        return self._with_records(self.outcomes).withColumn(
            "run_failures", failure_count
        )

    def report_new_runs(self, run_log: LoadTable) -> RunResults:
        """Append unreported outcomes to ``run_log`` and return only those, so old failures don't mask new ones.

        Sources whose job raised an exception have no final outcomes yet, so a later call reports their runs.
        """
        finished = self.outcomes.filter(
            F.col("source_name").isin(*self.deliveries.keys() - self.errors.keys())
        )
        unreported = finished.join(
            run_log.read(), ["run_id", "source_name"], "left_anti"
        )
        outcomes = materialize(self._with_records(unreported))
        if not outcomes.isEmpty():
            run_log.append(outcomes)
        return RunResults(outcomes, self.errors)

    def _with_records(self, outcomes: DataFrame) -> DataFrame:
        outcomes = materialize(outcomes)
        min_run_ids = (
            outcomes.filter("outcome = 'landed'")
            .groupBy("source_name")
            .agg(F.min("run_id"))
            .collect()
        )
        empty_counts = create_empty_df(
            outcomes.sparkSession, {"landing_path": "string", "records": "bigint"}
        )
        record_counts = union_by_name(
            [
                empty_counts,
                *(
                    self.deliveries[source].sizes(min_run_id)
                    for source, min_run_id in min_run_ids
                ),
            ]
        )
        return (
            outcomes.join(record_counts, "landing_path", "left")
            .fillna(0, "records")
            .select(*RUN_OUTCOME)
        )


def _build_run_outcomes(
    response_dfs: list[DataFrame],
    valid_runs: DataFrame,
    trackers: dict[str, DeliveryTracker],
    failed_sources: set,
) -> DataFrame:
    """Determine the outcome of each source for every run in ``response_dfs``."""
    run_id_dfs = [df.selectExpr("run_id", "false AS usable") for df in response_dfs]
    runs = union_by_name(
        [*run_id_dfs, valid_runs.selectExpr("run_id", "true AS usable")]
    )
    run_source_pairs = runs.withColumn("source_name", F.explode(F.lit(list(SOURCES))))
    source = F.col("source_name")
    outcome = (
        F.when(~source.isin(list(trackers)), "skipped")
        .when(F.expr("NOT usable"), "aborted")
        .when(F.isnotnull("landing_path"), "landed")
        .when(source.isin("news", *failed_sources), "failed")
        .otherwise("empty")
    )
    return (
        union_by_name(
            [run_source_pairs, *(tracker.runs() for tracker in trackers.values())]
        )
        .groupBy("run_id", "source_name")
        .agg(*aliased_exprs(usable="bool_or(usable)", landing_path="min(landing_path)"))
        .filter("usable IS NOT NULL")
        .withColumn("outcome", outcome)
        .selectExpr(
            "run_id",
            "source_name",
            "outcome",
            "if(outcome = 'landed', landing_path, NULL) AS landing_path",
        )
    )


def extract(
    responses: StoredResponses,
    lexicon: Lexicon | None,
    zone: LandingZone,
    sources: Iterable[str] = SOURCES,
    warehouse: Warehouse | None = None,
    now: datetime | None = None,
) -> ExtractionResult:
    """Extract the given sources to the landing zone for every stored run that hasn't delivered them yet.

    Sources are extracted concurrently, and an exception in one doesn't stop the others. An unreadable market table
    fails all of them. Runs already in the zone or loaded into ``warehouse`` are skipped, so the job is safe to rerun
    after an interruption. Records are timestamped with ``now``, which defaults to the start time of their run.
    """
    sources = select_sources(sources)
    trackers = run_concurrently(
        zone.spark, lambda source: DeliveryTracker(source, zone, warehouse), sources
    )
    try:
        if responses.markets is None:
            raise ValueError("extraction needs the market responses")
        valid_runs = get_valid_runs(responses.markets)
        errors = {}
    except Exception as error:
        log.exception("the market responses could not be read")
        empty_outcomes = create_empty_df(zone.spark, RUN_OUTCOME).drop("records")
        return ExtractionResult(empty_outcomes, dict.fromkeys(sources, error), trackers)

    def extract_source(source: str) -> None:
        try:
            pending_runs = valid_runs.join(
                trackers[source].runs(), "run_id", "left_anti"
            )
            records = build_source_rows(
                source, responses, pending_runs, lexicon, by_run=True
            )
            landed_runs = zone.write_runs(source, records, now, is_by_run=True)
        except Exception as error:
            log.exception("%s could not be extracted", source)
            errors[source] = error
        else:
            log.info("%s: %d new run(s) in the landing zone", source, len(landed_runs))

    run_concurrently(zone.spark, extract_source, sources)
    source_responses = zip(
        SOURCES, (responses.markets, responses.feeds, responses.listings)
    )
    readable_dfs = [
        df for source, df in source_responses if df is not None and source not in errors
    ]
    return ExtractionResult(
        _build_run_outcomes(readable_dfs, valid_runs, trackers, set(errors)),
        errors,
        trackers,
    )
