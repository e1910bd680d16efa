"""Tests for sentiment scoring and coin tagging on handwritten sentences, with small and very large coin lists."""

import math

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import LEXICON
from tests.support import make_df, get_executed_plan, collect_tuples
from tickertone.operators import lookup
from tickertone.operators.joins import BROADCAST_LIMIT_SETTING
from tickertone.operators.sentiment import Lexicon, with_sentiment
from tickertone.operators.tagging import (
    NEWS_TICKERS,
    CoinIndex,
    find_mentions,
    search_terms,
    with_mentions,
)
from tickertone.runtime import default_setting
from tickertone.schemas import LEXICON_ENTRY
from tickertone.sources.starter_lexicon import starter_lexicon

COIN_SCHEMA = {"coin_id": "string", "name": "string", "symbol": "string"}


def make_text_df(spark, values):
    return make_df(spark, {"text": "string"}, [(value,) for value in values]).coalesce(
        2
    )


def test_sentiment_rules_produce_expected_scores(spark):
    raw_scores = {
        "good": 1.9,
        "the market": 0,
        "so GOOD": 1.9 + 0.733,
        "SO GOOD": 1.9,
        "very very bad": -2.5 - 2 * 0.293,
        "barely good": 1.9 - 0.293,
        "not at all good": 1.9 * -0.74,
        "not at all that good": 1.9,
        "not -- ... ?? a isn't good": 1.9 * 0.74**2,
        "good, BUT bad but good": 1.9 * 0.5 + (1.9 - 2.5) * 1.5,
        "(bad)!!!!!!": -2.5 - 4 * 0.292,
        "wow!!": 0,
        "word " * 20_000 + "🚀": 2.2,
    }
    lexicon = Lexicon(make_df(spark, LEXICON_ENTRY, LEXICON))
    scored_df = with_sentiment(
        make_text_df(spark, [*raw_scores, None, "  "]), F.col("text"), lexicon
    )
    expected = {
        text: round(total / math.sqrt(total**2 + 15), 4)
        for text, total in raw_scores.items()
    }
    assert dict(collect_tuples(scored_df, "text", "sentiment_compound")) == expected | {
        None: None,
        "  ": None,
    }
    assert scored_df.columns == ["text", "sentiment_compound", "sentiment_label"]
    assert "Exchange" not in get_executed_plan(scored_df)


def test_starter_lexicon_classifies_simple_headlines(spark):
    expected_labels = {
        "Arvo soars": "positive",
        "Rebound isn't very strong": "negative",
        "Vote due on Friday": "neutral",
    }
    tokens = collect_tuples(starter_lexicon(spark), "token")
    assert len(set(tokens)) == len(tokens)
    scored_df = with_sentiment(
        make_text_df(spark, expected_labels),
        F.col("text"),
        Lexicon(starter_lexicon(spark)),
    )
    assert dict(collect_tuples(scored_df, "text", "sentiment_label")) == expected_labels


def test_mentions_match_whole_words_only(spark):
    coins = [
        ("arvo", "Arvo", "arv"),
        ("cash", "Arvo Cash", "arvc"),
        ("bridged", "Mira (Bridged)", "arv"),
        ("lantern", "Lantern", "l"),
        ("elan", "Élan.fi", "el"),
        ("nameless", "", "nil"),
    ]
    cases = {
        "ARVO CASH rallies": {"arvo", "cash"},
        "Arvo  Cash": {"arvo"},
        "$ARV/USD": {"arvo", "bridged"},
        "arv WARV ARV_2 ARV2 éARV Arvos NIL": set(),
        "a paper lantern": {"lantern"},
        "L and EL are too short": set(),
        "ÉLAN.FI, not élanxfi": {"elan"},
        "Mira (Bridged) fell, and Mira (Bridged)": set(),
        "Mira (Bridged)s": {"bridged"},
        "Arvo\x01 \x01Cash": {"arvo"},
        "word " * 20_000 + "Lantern": {"lantern"},
    }
    coins_df = make_df(spark, COIN_SCHEMA, coins)
    terms_df = coins_df.filter("name != ''").select(
        F.flatten(F.collect_list(search_terms(F.struct("*"), NEWS_TICKERS)))
    )
    index_tagged_df = with_mentions(
        make_text_df(spark, cases), F.col("text"), CoinIndex(coins_df, NEWS_TICKERS)
    )
    with_terms_df = make_text_df(spark, cases).withColumn("terms", terms_df.scalar())
    for tagged_df in (
        index_tagged_df,
        with_terms_df.select("text", find_mentions(F.col("text"), F.col("terms"))),
    ):
        assert {text: sorted(ids) for text, ids in collect_tuples(tagged_df)} == {
            text: sorted(cases[text]) for text in cases
        }


def test_large_index_with_shared_words_and_tickers_tags_without_shuffle(
    spark, tmp_path
):
    coin_exprs = (
        "concat('c', id)",
        "concat('Wrapped Coin', id, ' Network')",
        "if(id % 100 = 0, 'own', 'same')",
    )
    index = CoinIndex(
        spark.range(100_000).selectExpr(*coin_exprs).toDF(*COIN_SCHEMA), NEWS_TICKERS
    )
    make_text_df(spark, ["wrapped coin7 network", "OWN", None]).write.parquet(
        str(tmp_path / "texts")
    )
    tagged_df = with_mentions(
        spark.read.parquet(str(tmp_path / "texts")), F.col("text"), index
    )
    mentions = dict(collect_tuples(tagged_df))
    assert (
        mentions["wrapped coin7 network"],
        len(mentions["OWN"]),
        mentions[None],
    ) == (["c7"], 1000, None)
    assert [
        get_executed_plan(tagged_df).count(node)
        for node in ("FileScan", "ExistingRDD", "Exchange")
    ] == [1, 0, 0]


def test_oversized_lookup_tables_are_rejected(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_ENTRIES", 3)
    with pytest.raises(ValueError, match="word list"):
        with_sentiment(
            make_text_df(spark, []),
            F.col("text"),
            Lexicon(make_df(spark, LEXICON_ENTRY, LEXICON)),
        )
    with default_setting(spark, BROADCAST_LIMIT_SETTING, "10"), pytest.raises(
        ValueError, match="list of coins"
    ):
        CoinIndex(make_df(spark, COIN_SCHEMA, [("arvo", "Arvo", "arv")]), NEWS_TICKERS)


def test_empty_lookup_tables_yield_neutral_sentiment_and_no_mentions(spark):
    scored_df = with_sentiment(
        make_text_df(spark, ["good Arvo"]),
        F.col("text"),
        Lexicon(make_df(spark, LEXICON_ENTRY, [])),
    )
    tagged_df = with_mentions(
        scored_df,
        F.col("text"),
        CoinIndex(make_df(spark, COIN_SCHEMA, []), NEWS_TICKERS),
    )
    assert collect_tuples(tagged_df) == [("good Arvo", 0.0, "neutral", [])]
