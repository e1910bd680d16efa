"""Tests that approximations stay within their error bounds and that models are fitted and evaluated correctly."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from tests.support import make_df, collect_tuples
from tickertone.models import next_move
from tickertone.models.regression import fit_least_squares
from tickertone.queries import community
from tickertone.schemas import LABELLED_HEADLINE, LEXICON_ENTRY


@pytest.fixture
def sample(request, open_tables):
    """Return a dataset large enough for model training."""
    return open_tables(request.config.getoption("--tables", None) or "sf0.01")


def roc_area(scores, labels):
    positives, negatives = (
        np.array([score for score, label in zip(scores, labels) if label == target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_weekly_reach(spark, tables):
    exact = {tuple(row.values())[:2]: row for row in tables.stated("weekly_reach")}
    estimates = collect_tuples(community.approx_weekly_reach(spark, tables.folder))
    assert len(estimates) == len(exact)
    for coin_id, week, observation_count, *distinct_counts in estimates:
        expected = exact[coin_id, week]
        assert observation_count == expected["sightings"]
        assert distinct_counts == pytest.approx(
            [expected["posts"], expected["authors"]], rel=0.05
        )


def test_engagement_quantiles(spark, tables):
    values = defaultdict(list)
    for post in tables.stated("silver_reddit_posts"):
        for measure in ("score", "num_comments"):
            if post[measure] is not None:
                values[post["coin_id"], measure].append(post[measure])
    estimates = collect_tuples(
        community.approx_engagement_quantiles(spark, tables.folder)
    )
    assert len(estimates) == len(values)
    for coin_id, measure, observation_count, *quantiles, max_value in estimates:
        group = np.array(values[coin_id, measure])
        assert (observation_count, max_value) == (len(group), group.max())
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                value in group
                and (group < value).mean() - 0.002
                <= probability
                <= (group <= value).mean() + 0.002
            )


def test_dominant_authors(spark, tables):
    posts = [
        post
        for post in tables.stated("silver_reddit_posts")
        if post["author"] not in (None, "[deleted]")
    ]
    totals = Counter(post["coin_id"] for post in posts)
    counts = Counter(
        (post["coin_id"], post["author"])
        for post in posts
        if totals[post["coin_id"]] > 20
    )

    def filter_by_share(min_share):
        return {
            (*key, totals[key[0]], count)
            for key, count in counts.items()
            if count >= min_share * totals[key[0]]
        }

    reported = set(
        collect_tuples(community.approx_dominant_authors(spark, tables.folder))
    )
    assert filter_by_share(0.05) <= reported <= filter_by_share(0.04)


def test_coin_centrality(spark, odd_tables):
    pairs = odd_tables.stated("coin_co_mentions")
    coins = sorted({pair[column] for pair in pairs for column in ("coin_a", "coin_b")})
    weights = np.zeros((len(coins), len(coins)))
    for pair in pairs:
        a = coins.index(pair["coin_a"])
        b = coins.index(pair["coin_b"])
        weights[a, b] = weights[b, a] = pair["shared_articles"] + pair["shared_posts"]
    damped_transitions = 0.85 * weights / weights.sum(axis=0)
    exact = np.linalg.solve(
        np.eye(len(coins)) - damped_transitions, np.full(len(coins), 0.15 / len(coins))
    )
    ranks = [pytest.approx(rank, rel=1e-4) for rank in exact]
    expected = list(zip(coins, (weights > 0).sum(axis=0), weights.sum(axis=0), ranks))
    assert (
        sorted(collect_tuples(community.coin_centrality(spark, odd_tables.folder)))
        == expected
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1.0, 2.0, 3.0), (2.0, 1.0, 5.0), (4.0, 4.0, 4.0)],
        [(x / 10, x * x, 0.1) for x in range(9)],
        [(x / 10, 0.0, x * x) for x in range(9)],
        [(x / 10, 0.3 * x + 0.7, x * x) for x in range(9)],
    ],
    ids=["empty", "too few rows", "constant target", "constant predictor", "collinear"],
)
def test_regression_returns_nulls_for_degenerate_input(spark, rows):
    fit = fit_least_squares(
        make_df(spark, dict.fromkeys("aby", "double"), rows), "y", ["a", "b"]
    )
    assert collect_tuples(fit) == [
        (term, None, None, len(rows), None) for term in ("intercept", "a", "b")
    ]


def test_roc_auc_distinguishes_nearly_equal_scores(spark):
    rng = np.random.default_rng(0)
    scores = (0.5 + rng.integers(0, 400, 300) * 1e-6).tolist()
    labels = (rng.random(300) < 0.5).tolist()
    predictions = make_df(
        spark, {"up_probability": "double", "went_up": "boolean"}, zip(scores, labels)
    )
    predictions = predictions.selectExpr(
        "*",
        "true AS held_out",
        "0D AS news_sentiment_avg",
        "0D AS reddit_sentiment_avg",
    )
    auc_by_ranking = dict(
        collect_tuples(next_move.evaluate_holdout(predictions), "ranking", "roc_area")
    )
    assert auc_by_ranking["model"] == pytest.approx(roc_area(scores, labels), abs=1e-12)


def test_model_predicts_uniform_probability_without_negative_training_labels(
    spark, tmp_path
):
    fields = {
        "market_date": "date",
        "next_return": "double",
        "news_sentiment_avg": "double",
        "return_1d": "double",
    }
    fields |= {
        "reddit_sentiment_avg": "double",
        "news_articles": "bigint",
        "reddit_posts": "bigint",
    }
    holdout_rows = [
        (date(2026, 2, 1), next_return, sentiment)
        for next_return, sentiment in [
            (0.1, 0.5),
            (0.1, None),
            (0.0, 0.0),
            (-0.1, -0.5),
        ]
    ]
    labeled_df = next_move.label_coin_days(
        make_df(spark, fields, [(date(2026, 1, 1), 0.1), *holdout_rows])
    )
    predictions = next_move.predict(
        labeled_df, next_move.train(labeled_df, str(tmp_path / "model"))
    )
    assert collect_tuples(predictions, "up_probability") == [(0.5,)] * 5
    metrics = sorted(collect_tuples(next_move.evaluate_holdout(predictions)))
    assert metrics == [("model", 4, 0.5, 0.25), ("sentiment", 4, 0.875, None)]
