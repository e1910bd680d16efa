"""Detect coin mentions in text by name or ticker.

A mention is a literal match with a word boundary at each end. Boundaries are marked once in both the text and
the search terms, which reduces matching to a substring search and avoids compiling a regex per coin.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.columns import let
from tickertone.functions.text import (
    BOUNDARY,
    fold_case,
    mark_word_boundaries,
    whole_word_pattern,
)
from tickertone.operators.joins import BROADCAST_LIMIT_SETTING, fits_broadcast
from tickertone.runtime import materialize

IS_SEARCHABLE = "coin_id != '' AND name != '' AND symbol != ''"
"""SQL predicate selecting coins with a non-empty ID, name and ticker."""


@dataclass(frozen=True)
class TickerRule:
    """Matching criteria for tickers. Coin names are always matched case-insensitively."""

    min_length: int
    any_case: bool


NEWS_TICKERS = TickerRule(min_length=3, any_case=False)
"""Strict matching for news, where short or lowercase tickers would match ordinary words."""

FORUM_TICKERS = TickerRule(min_length=1, any_case=True)
"""Case-insensitive matching of tickers of any length, for forum searches."""


def search_terms(coin: Column, rule: TickerRule) -> Column:
    """Build an array of search terms from a struct of ``coin_id``, ``name`` and ``symbol``."""

    def build_term(phrase: Column, any_case: bool) -> Column:
        pattern = (
            fold_case(whole_word_pattern(phrase))
            if any_case
            else whole_word_pattern(phrase)
        )
        first_token = F.split_part(fold_case(pattern), F.lit(BOUNDARY), F.lit(2))
        fields = {
            "coin_id": coin["coin_id"],
            "pattern": pattern,
            "any_case": F.lit(any_case),
            "piece": first_token,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    symbol = coin["symbol"]
    name_term = build_term(coin["name"], True)
    ticker_term = build_term(
        symbol if rule.any_case else F.upper(symbol), rule.any_case
    )
    return F.when(
        F.length(symbol) >= rule.min_length, F.array(name_term, ticker_term)
    ).otherwise(F.array(name_term))


class CoinIndex:
    """A broadcast inverted index of coin search terms, keyed by each term's least frequent token.

    Text is matched only against terms that share a token with it. Indexing by the least frequent token prevents
    common words such as "Wrapped" or "Network" from producing thousands of candidates. The default broadcast limit
    allows about a million coins; exceeding the limit raises ``ValueError``.
    """

    def __init__(self, coins: DataFrame, rule: TickerRule):
        searchable_coins = materialize(
            coins.filter(IS_SEARCHABLE).select("coin_id", "name", "symbol").distinct()
        )
        if not fits_broadcast(searchable_coins):
            raise ValueError(
                f"the list of coins is larger than {BROADCAST_LIMIT_SETTING} allows"
            )
        terms = (
            searchable_coins.select(F.inline(search_terms(F.struct("*"), rule)))
            .drop("piece")
            .toArrow()
        )
        coin_ids_by_term = defaultdict(list)
        for coin_id, pattern, any_case in zip(*terms.to_pydict().values()):
            coin_ids_by_term[pattern, any_case].append(coin_id)

        token_counts = Counter(
            token
            for pattern, _ in coin_ids_by_term
            for token in pattern.split(BOUNDARY)
        )
        indexes: dict[bool, dict[str, list]] = {False: {}, True: {}}
        for (pattern, any_case), ids in coin_ids_by_term.items():
            rarest_token = min(
                pattern.split(BOUNDARY)[1:-1],
                key=lambda token: (not re.match(r"\w", token), token_counts[token]),
            )
            indexes[any_case].setdefault(rarest_token, []).append((pattern, ids))
        self.exact_and_folded = coins.sparkSession.sparkContext.broadcast(
            (indexes[False], indexes[True])
        )


def with_mentions(df: DataFrame, text: Column, coins: CoinIndex) -> DataFrame:
    """Add ``coin_ids``, the distinct IDs of the indexed coins mentioned in the text, or null if the text is null.

    Matching requires no shuffle, regardless of the number of coins.
    """
    indexes = coins.exact_and_folded

    def match_coin_ids(*text_variants: str) -> list[str]:
        matched_ids = set()
        for search_text, index in zip(text_variants, indexes.value):
            for token in index.keys() & search_text.split(BOUNDARY) if index else ():
                matched_ids.update(
                    *(ids for pattern, ids in index[token] if pattern in search_text)
                )
        return sorted(matched_ids)

    @F.arrow_udf("array<string>")
    def find_coins(texts: pa.Array) -> pa.Array:
        pairs = zip(*(variant_array.to_pylist() for variant_array in texts.flatten()))
        return pa.array(
            [None if pair[0] is None else match_coin_ids(*pair) for pair in pairs],
            pa.list_(pa.string()),
        )

    text_variants = let(
        mark_word_boundaries(text),
        lambda exact: F.struct(exact.alias("exact"), fold_case(exact)),
    )
    # Mark the UDF as nondeterministic; otherwise a filter on its result would be pushed down and evaluate it twice.
    return df.withColumn("coin_ids", find_coins.asNondeterministic()(text_variants))


def find_mentions(text: Column, terms: Column) -> Column:
    """Return the distinct IDs of the coins mentioned in the text, using a per-row array of :func:`search_terms`.

    The substring search runs only for terms whose first token appears in the text.
    """

    def filter_terms(marked: Column, folded: Column) -> Column:
        def is_match(term: Column, shared_tokens: Column) -> Column:
            search_text = F.when(term["any_case"], folded).otherwise(marked)
            return F.array_contains(shared_tokens, term["piece"]) & F.contains(
                search_text, term["pattern"]
            )

        token_overlap = F.array_intersect(F.split(folded, BOUNDARY), terms["piece"])
        return let(
            token_overlap,
            lambda shared_tokens: F.filter(
                terms, lambda term: is_match(term, shared_tokens)
            ),
        )

    matches = let(
        mark_word_boundaries(text),
        lambda marked: let(
            fold_case(marked), lambda folded: filter_terms(marked, folded)
        ),
    )
    return F.array_distinct(matches["coin_id"])
