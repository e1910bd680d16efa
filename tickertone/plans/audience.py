"""Audience metrics per coin: top authors, distinct reach and post engagement."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.columns import aliased_exprs
from tickertone.functions.times import hours_between, parse_iso_timestamp, utc_day
from tickertone.operators.ranking import top_k

_HAS_AUTHOR = "author != '[deleted]'"

SKETCH_PRECISION = 14
"""HyperLogLog precision: 2 ** 14 registers use at most 16 KB and give a standard error of 0.8%."""

QUANTILE_ACCURACY = 5_000
"""Accuracy for ``percentile_approx``: the inverse of the maximum relative rank error."""


def compute_engagement_growth(bronze_posts: DataFrame) -> DataFrame:
    """Compute each post's score and comment growth between its first and last observation."""
    elapsed_hours = hours_between(F.col("first_seen_at"), F.col("last_seen_at"))
    return (
        bronze_posts.filter("post_id IS NOT NULL")
        .groupBy("post_id", parse_iso_timestamp(F.col("_ingested_at")).alias("seen_at"))
        .agg(*aliased_exprs(score="max(score)", comments="max(num_comments)"))
        .groupBy("post_id")
        .agg(
            *aliased_exprs(
                sightings="count(seen_at)",
                first_seen_at="min(seen_at)",
                last_seen_at="max(seen_at)",
                score_gain="try_subtract(max_by(score, seen_at), min_by(score, seen_at))",
                comment_gain="try_subtract(max_by(comments, seen_at), min_by(comments, seen_at))",
            )
        )
        .filter("sightings > 0")
        .withColumn("score_per_hour", F.try_divide("score_gain", elapsed_hours))
    )


def build_daily_reach_sketches(bronze_posts: DataFrame) -> DataFrame:
    """Build observation counts and HyperLogLog sketches of posts and authors per coin and creation date.

    Sketches ignore duplicates, so bronze needs no deduplication and sketches from later loads can be merged in.
    """
    # Hash the IDs first because sketches ignore empty strings.
    return (
        bronze_posts.filter("post_id IS NOT NULL AND coin_id IS NOT NULL")
        .withColumn("created_at", parse_iso_timestamp(F.col("created_utc")))
        .groupBy("coin_id", utc_day(F.col("created_at")).alias("created_on"))
        .agg(
            *aliased_exprs(
                sightings="count(created_at)",
                posts=f"hll_sketch_agg(xxhash64(post_id), {SKETCH_PRECISION})",
                authors=f"hll_sketch_agg(if({_HAS_AUTHOR}, xxhash64(author), NULL), {SKETCH_PRECISION})",
            )
        )
        .filter("sightings > 0")
    )


def weekly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate weekly distinct posts and authors per coin from daily sketches. Totals have a null ``coin_id``."""
    with_week = sketches.withColumn("week_start", F.trunc("created_on", "week"))
    return with_week.groupingSets(
        [["coin_id", "week_start"], ["week_start"]], "coin_id", "week_start"
    ).agg(
        *aliased_exprs(
            sightings="sum(sightings)",
            posts_estimate="hll_sketch_estimate(hll_union_agg(posts))",
            authors_estimate="hll_sketch_estimate(hll_union_agg(authors))",
        )
    )


def estimate_engagement_quantiles(posts: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of post score and comment count for each coin."""
    return (
        posts.unpivot("coin_id", ["score", "num_comments"], "measure_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("coin_id", "measure_name")
        .agg(
            *aliased_exprs(
                observations="count(*)",
                q=f"percentile_approx(value, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
                max_value="max(value)",
            )
        )
        .selectExpr(
            "coin_id",
            "measure_name",
            "observations",
            "q[0] p50",
            "q[1] p90",
            "q[2] p99",
            "max_value",
        )
    )


def find_dominant_authors(
    posts: DataFrame,
    upper_share: float = 0.05,
    lower_share: float = 0.04,
    min_posts: int = 20,
) -> DataFrame:
    """Find the authors with a large share of a coin's posts (heavy hitters), for coins with more than ``min_posts``.

    Shares of at least ``upper_share`` are always included, and shares below ``lower_share`` never are. Per-author
    counts pre-aggregate well, so they are computed exactly and the threshold is the midpoint of the two bounds.
    """
    if not 0 < lower_share <= upper_share <= 1:
        raise ValueError("shares must satisfy 0 < may_report <= must_report <= 1")
    threshold = (lower_share + upper_share) / 2
    author_counts = (
        posts.filter(_HAS_AUTHOR)
        .groupBy("coin_id", "author")
        .agg(*aliased_exprs(posts_estimate="count(*)"))
    )
    coin_totals = (
        author_counts.groupBy("coin_id")
        .agg(*aliased_exprs(coin_posts="sum(posts_estimate)"))
        .filter(f"coin_posts > {min_posts}")
    )
    # At most 1 / threshold authors per coin can qualify, so keep only those to limit skew in the join.
    top_authors = top_k(
        author_counts,
        ["coin_id"],
        [F.desc("posts_estimate"), F.asc("author")],
        math.ceil(1 / threshold),
        "place",
    )
    return (
        top_authors.join(coin_totals, "coin_id")
        .filter(f"posts_estimate >= {threshold} * coin_posts")
        .selectExpr("coin_id", "author", "coin_posts", "posts_estimate")
    )
