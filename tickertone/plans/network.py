"""Graph analytics: coin co-mentions, coin centrality and clustering of articles into stories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.columns import aliased_exprs
from tickertone.functions.times import utc_day
from tickertone.operators.components import connected_components
from tickertone.operators.cooccurrence import sum_pair_weights
from tickertone.operators.frames import union_by_name
from tickertone.operators.joins import with_group_aggregates
from tickertone.operators.pagerank import pagerank
from tickertone.runtime import materialize

_SHARED_COUNT_COLUMNS = ("shared_articles", "shared_posts")


def count_coin_sets(articles: DataFrame, posts: DataFrame) -> DataFrame:
    """Count the articles and posts for each distinct set of mentioned ``coins``.

    Only ID columns are read and duplicates are ignored, so the inputs can be bronze or silver. Duplicate documents
    are combined before the shuffle, and each set stays small: roughly the square root of the number of its pairs.
    """
    return (
        union_by_name(
            [
                articles.select("article_id", "coin_id").dropna(),
                posts.select("post_id", "coin_id").dropna(),
            ]
        )
        .groupBy("article_id", "post_id")
        .agg(*aliased_exprs(coins="sort_array(collect_set(coin_id))"))
        .groupBy("coins")
        .agg(
            *aliased_exprs(
                shared_articles="count(article_id)", shared_posts="count(post_id)"
            )
        )
    )


def compute_co_mentions(articles: DataFrame, posts: DataFrame) -> DataFrame:
    """Count co-mentions per coin pair. ``overlap`` is the Jaccard similarity of the two coins' document sets."""
    coin_sets = materialize(count_coin_sets(articles, posts))
    shared_sql = " + ".join(_SHARED_COUNT_COLUMNS)
    document_counts = materialize(
        coin_sets.selectExpr("explode(coins) AS coin_id", *_SHARED_COUNT_COLUMNS)
        .groupBy("coin_id")
        .agg(*aliased_exprs(total=f"sum({shared_sql})"))
    )
    return (
        sum_pair_weights(coin_sets, "coins", _SHARED_COUNT_COLUMNS)
        .join(document_counts.toDF("a", "total_a"), "a")
        .join(document_counts.toDF("b", "total_b"), "b")
        .selectExpr(
            "a AS coin_a",
            "b AS coin_b",
            *_SHARED_COUNT_COLUMNS,
            f"({shared_sql}) / (total_a + total_b - ({shared_sql})) AS overlap",
        )
    )


def compute_centrality(articles: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute PageRank for each coin in the co-mention graph, with edges weighted by shared document count."""
    pairs = sum_pair_weights(
        count_coin_sets(articles, posts), "coins", _SHARED_COUNT_COLUMNS
    )
    return pagerank(
        pairs.selectExpr("a", "b", f"{' + '.join(_SHARED_COUNT_COLUMNS)} AS weight")
    ).selectExpr(
        "node AS coin_id",
        "degree AS neighbours",
        "strength AS edge_weight",
        "rank AS centrality",
    )


def story_clusters(articles: DataFrame) -> DataFrame:
    """Assign each article to a story: a connected component of articles with matching links or titles.

    The story ID is the minimum article ID in the component.
    """
    nodes = materialize(articles.selectExpr("article_id", "link", "title", "event_at"))
    match_keys = nodes.unpivot("article_id", ["link", "title"], "kind", "trait").filter(
        "trait != ''"
    )
    # Connect articles that share a match key to one anchor article to avoid generating all pairwise edges.
    edges = with_group_aggregates(
        match_keys,
        ["kind", "trait"],
        aliased_exprs(anchor="min(article_id)"),
        spread_by="article_id",
    )
    components = connected_components(
        edges.filter("article_id != anchor").selectExpr("article_id a", "anchor b")
    )

    members = (
        union_by_name(
            [
                nodes.selectExpr("article_id", "event_at"),
                components.toDF("article_id", "component"),
            ]
        )
        .groupBy("article_id")
        .agg(
            *aliased_exprs(
                event_at="min(event_at)",
                component="coalesce(max(component), article_id)",
            )
        )
    )
    story_aggs = aliased_exprs(
        story_id="min(article_id)",
        story_articles="count(*)",
        story_started_at="min(event_at)",
    )
    return with_group_aggregates(
        materialize(members), ["component"], story_aggs, spread_by="article_id"
    ).selectExpr("article_id", "story_id", "story_articles", "story_started_at")


def daily_stories(articles: DataFrame, stories: DataFrame) -> DataFrame:
    """Aggregate news per coin and day, counting each story once so that reprints add no weight.

    A story is dated by its first article about the coin and scored by the mean sentiment of its articles about it.
    """
    return (
        articles.filter("coin_id IS NOT NULL")
        .join(stories.select("article_id", "story_id"), "article_id")
        .groupBy("coin_id", "story_id")
        .agg(
            *aliased_exprs(
                broke_at="min(event_at)",
                articles="count(*)",
                sentiment="avg(sentiment_compound)",
            )
        )
        .groupBy("coin_id", utc_day(F.col("broke_at")).alias("market_date"))
        .agg(
            *aliased_exprs(
                stories="count(*)",
                story_articles="sum(articles)",
                story_sentiment_avg="avg(sentiment)",
            )
        )
    )
