"""Parse forum search responses: posts for each run and coin, paginated with an ``after`` cursor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.columns import aliased_exprs
from tickertone.functions.json_records import with_parsed_json
from tickertone.operators.ranking import keep_first
from tickertone.schemas import RAW_POST
from tickertone.sources.responses import SUCCESS_CONDITION, build_failure_reason_sql

DEFAULT_MAX_PAGES = 3

_SEARCH_KEYS = ["run_id", "coin_id"]
_PAGE_FIELDS = {"data": {"after": "string", "children": [{"data": RAW_POST}]}}


def parse_search_pages(
    payloads: DataFrame, max_pages: int = DEFAULT_MAX_PAGES
) -> DataFrame:
    """Return up to ``max_pages`` pages per search, ending with the first page that fails or has no cursor.

    ``reason`` holds a page's failure reason, and ``search_failed`` is set on all pages of that search. Bodies are
    parsed map-side and aggregated into one array element per page, so they are deduplicated before the only shuffle.
    """
    if max_pages < 1:
        raise ValueError("a search reads at least one page")
    page_aggs_sql = ", ".join(
        f"first(struct(subreddit, status, page)) FILTER (WHERE page_no = {page_no})"
        for page_no in range(1, max_pages + 1)
    )
    last_page_sql = "if(reason IS NOT NULL OR coalesce(page.data.after, '') = '', struct(page_no, reason), NULL)"
    body = F.when(
        F.expr(f"{SUCCESS_CONDITION} AND page_no <= {max_pages}"), F.col("body")
    )
    return (
        with_parsed_json(payloads, "page", body, _PAGE_FIELDS)
        .groupBy(*_SEARCH_KEYS)
        .agg(*aliased_exprs(slots=f"array({page_aggs_sql})"))
        .selectExpr(*_SEARCH_KEYS, "posexplode(slots) AS (slot, response)")
        .selectExpr(
            *_SEARCH_KEYS,
            "slot + 1 AS page_no",
            "response IS NULL AS absent",
            "response.*",
        )
        .withColumn(
            "reason",
            F.expr(f"if(absent, 'missing_page', {build_failure_reason_sql('page')})"),
        )
        .withColumn(
            "last_page",
            F.expr(f"min({last_page_sql}) OVER (PARTITION BY run_id, coin_id)"),
        )
        .filter("last_page IS NULL OR page_no <= last_page.page_no")
        .selectExpr(
            *_SEARCH_KEYS,
            "subreddit",
            "page_no",
            "status",
            "reason",
            "last_page.reason IS NOT NULL AS search_failed",
            "page.data.children",
        )
    )


def extract_listing_posts(pages: DataFrame) -> DataFrame:
    """Return the first occurrence of each raw post per search. All pages of a failed search are excluded."""
    posts_df = (
        pages.filter("NOT search_failed")
        .selectExpr(
            *_SEARCH_KEYS,
            "subreddit",
            "page_no",
            "posexplode(children.data) AS (place, post)",
        )
        .filter("post.id != ''")
        .selectExpr(
            *_SEARCH_KEYS, "subreddit", "page_no", "place + 1 AS child_no", "post.*"
        )
        .withColumnRenamed("id", "post_id")
    )
    return keep_first(
        posts_df, [*_SEARCH_KEYS, "post_id"], [F.asc("page_no"), F.asc("child_no")]
    )
