"""End-to-end tests for malformed and edge-case JSON, using synthetic inputs and hand-written expected results."""

from datetime import UTC, datetime

from tests.support import make_df, collect_tuples
from tickertone.plans.bronze import load_bronze
from tickertone.plans.extract import StoredResponses, extract, find_fetch_failures
from tickertone.plans.monitoring import find_landing_faults
from tickertone.schemas import LANDING_LINE, LISTING_RESPONSE, MARKET_RESPONSE
from tickertone.sources.listings import extract_listing_posts, parse_search_pages

FIRST = "20260115T000000Z"
SECOND = "20260115T060000Z"


def test_landing_lines(spark, zone, warehouse):
    json_lines = [
        '{"coin_id":"b","current_price":1}]} junk',
        '{"coin_id":"c","current_price":1}],"z":[1',
        '{"coin_id":"d","current_price":1,"market_cap_rank":{"a":1,"a":2}}',
        '{"coin_id":1.50,"last_updated":1767607200.5}',
    ]
    file_metadata = (
        f"markets/2026-01-15/markets_{FIRST}.json",
        datetime(2026, 1, 15, tzinfo=UTC),
    )
    lines_df = make_df(
        spark,
        LANDING_LINE,
        [(*file_metadata, *line) for line in enumerate(json_lines, 1)],
    )
    zone.restore(lines_df)
    load_bronze(zone, warehouse, "markets")
    bronze = warehouse.bronze("markets").read()
    loaded = collect_tuples(
        bronze.orderBy("coin_id"), "coin_id", "current_price", "last_updated"
    )
    assert loaded == [
        (None, None, None),
        (None, None, None),
        ("1.50", None, "1767607200.5"),
        ("d", 1.0, None),
    ]
    faults = find_landing_faults(lines_df).filter("fault != 'missing_field'")
    assert set(collect_tuples(faults, "line_no", "field_name", "fault")) == {
        (1, None, "malformed"),
        (2, None, "malformed"),
        (3, "market_cap_rank", "wrong_type"),
        (4, "coin_id", "wrong_type"),
        (4, "last_updated", "wrong_type"),
    }


def test_market_responses(spark, zone):
    payloads = [
        (FIRST, 200, '[{"id":"a"}]]}'),
        (SECOND, 200, '[{"id":"a","name":0.0001},1,{"id":"b","x":1,"x":2}]'),
    ]
    responses = StoredResponses(make_df(spark, MARKET_RESPONSE, payloads))
    extract(responses, None, zone, ["markets"])
    landed = sorted(collect_tuples(zone.read("markets"), "_run_id", "coin_id", "name"))
    assert landed == [(SECOND, "a", "0.0001"), (SECOND, "b", None)]
    assert collect_tuples(find_fetch_failures(responses), "run_id", "reason") == [
        (FIRST, "unreadable")
    ]


def test_listing_pages(spark):
    pages = {
        "closed": '{"data":{"children":[{"data":{"id":"p"}}]}}]}',
        "quoted": '{"data":{"children":"[{\\"data\\":{\\"id\\":\\"p\\"}}]"}}',
        "mixed": '{"data":{"children":[7,{"data":[]},{"data":{"id":1.50,"title":1e3}},"",{"data":{"id":"q"}}]}}',
        "stray": '{"data":{"children":[[{"data":{"id":"p"}}],{"data":{"id":"r"}}]}}',
    }
    payloads = make_df(
        spark,
        LISTING_RESPONSE,
        [(FIRST, coin, "board", 1, 200, body) for coin, body in pages.items()],
    )
    posts = sorted(
        collect_tuples(
            extract_listing_posts(parse_search_pages(payloads)),
            "coin_id",
            "child_no",
            "post_id",
            "title",
        )
    )
    assert posts == [
        ("mixed", 3, "1.50", "1e3"),
        ("mixed", 5, "q", None),
        ("stray", 2, "r", None),
    ]
    failures = find_fetch_failures(
        StoredResponses(make_df(spark, MARKET_RESPONSE, []), listings=payloads)
    )
    assert collect_tuples(failures, "request_name", "reason") == [
        ("closed", "unreadable")
    ]
