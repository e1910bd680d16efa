"""Lexicon-based sentiment scoring with five rules: all caps, degree modifiers, negation, contrast and exclamations.

The rules follow VADER: Hutto and Gilbert, "A Parsimonious Rule-based Model for Sentiment Analysis of Social Media
Text" (ICWSM 2014). They run as Spark array expressions over the whole text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.columns import let
from tickertone.functions.text import has_text
from tickertone.operators.lookup import LookupTable

LABELS = ("positive", "neutral", "negative")

# Scoring rule parameters.
ALL_CAPS_BOOST = 0.733
DEGREE_BOOST = 0.293
NEGATION_FACTOR = -0.74
MODIFIER_WINDOW_SIZE = 3
BEFORE_CONTRAST_WEIGHT = 0.5
AFTER_CONTRAST_WEIGHT = 1.5
EXCLAMATION_BOOST = 0.292
MAX_EXCLAMATIONS = 4
NORMALIZATION_ALPHA = 15
NEUTRAL_THRESHOLD = 0.05

# Matches a whitespace-delimited token, excluding leading and trailing ASCII punctuation.
_WORD_PATTERN = (
    r"[^\p{IsWhite_Space}\p{Punct}](?:\P{IsWhite_Space}*[^\p{IsWhite_Space}\p{Punct}])?"
)


def _sum_preceding_sql(field: str) -> str:
    return " + ".join(
        f"coalesce(get(read.entries, i - {offset}).{field}, 0)"
        for offset in range(1, MODIFIER_WINDOW_SIZE + 1)
    )


# Scoring rules over the struct from _extract_text_features(). The all-caps boost applies only to mixed-case text.
_IS_ALL_CAPS = r"read.has_lower_case AND read.words[i] NOT RLIKE r'\p{Ll}' AND read.words[i] RLIKE r'\p{Lu}'"
_INTENSITY = f"if({_IS_ALL_CAPS}, {ALL_CAPS_BOOST}D, 0D) + {DEGREE_BOOST}D * ({_sum_preceding_sql('degree')})"
_NEGATION = f"power({NEGATION_FACTOR}D, {_sum_preceding_sql('negations')})"
_CONTRAST = f"if(read.but_at IN (-1, i), 1D, if(i < read.but_at, {BEFORE_CONTRAST_WEIGHT}D, {AFTER_CONTRAST_WEIGHT}D))"
_ADJUSTED_VALENCE = f"(entry.valence + sign(entry.valence) * ({_INTENSITY})) * {_NEGATION} * {_CONTRAST}"
_EMPHASIS = f"{EXCLAMATION_BOOST}D * least(read.exclamations, {MAX_EXCLAMATIONS})"
_TOTAL_VALENCE = f"""
    aggregate(
        transform(read.entries, (entry, i) -> if(entry.valence != 0, {_ADJUSTED_VALENCE}, 0D)),
        0D,
        (total, worth) -> total + worth,
        total -> if(abs(total) <= 1e-9, 0D, total + sign(total) * {_EMPHASIS}))
"""
_COMPOUND = f"transform(transform(array(_read), read -> {_TOTAL_VALENCE}), s -> round(s / sqrt(s * s + {NORMALIZATION_ALPHA}), 4))[0]"


class Lexicon(LookupTable):
    """A sentiment lookup built from ``token``, ``valence`` and ``kind`` (term, booster, dampener or negator)."""

    def __init__(self, df: DataFrame):
        super().__init__(
            df.selectExpr(
                "token AS key",
                """struct(
                    if(kind = 'term', valence, 0D) AS valence,
                    int(kind = 'booster') - int(kind = 'dampener') AS degree,
                    int(kind = 'negator') AS negations
                ) AS value""",
            )
        )


def words(text: Column) -> Column:
    """Tokenize text on whitespace, stripping leading and trailing ASCII punctuation and dropping empty tokens."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def sentiment_label(compound: Column) -> Column:
    """Label a score as ``positive`` (>= 0.05), ``negative`` (<= -0.05) or ``neutral``. Null scores return null."""
    return (
        F.when(F.abs(compound) < NEUTRAL_THRESHOLD, "neutral")
        .when(compound > 0, "positive")
        .when(compound < 0, "negative")
    )


def with_sentiment(df: DataFrame, text: Column, lexicon: Lexicon) -> DataFrame:
    """Add ``sentiment_compound`` (-1 to 1, four decimals) and ``sentiment_label``; null for null or blank text."""
    return (
        df.withColumn("_read", _extract_text_features(text, lexicon))
        .withColumn("sentiment_compound", F.expr(_COMPOUND))
        .withColumn("sentiment_label", sentiment_label(F.col("sentiment_compound")))
        .drop("_read")
    )


def _extract_text_features(text: Column, lexicon: Lexicon) -> Column:
    """Return a struct of the features used by the scoring rules, or null if the text is blank."""

    def build_features(tokens: Column, lowercase_tokens: Column) -> Column:
        return F.struct(
            tokens.alias("words"),
            F.transform(lowercase_tokens, lexicon.find).alias("entries"),
            (F.array_position(lowercase_tokens, "but") - 1).alias("but_at"),
            text.rlike(r"\p{Ll}").alias("has_lower_case"),
            (F.octet_length(text) - F.octet_length(F.replace(text, F.lit("!")))).alias(
                "exclamations"
            ),
        )

    def extract_from_tokens(tokens: Column) -> Column:
        return let(
            F.transform(tokens, F.lower),
            lambda lowercase_tokens: build_features(tokens, lowercase_tokens),
        )

    return F.when(has_text(text), let(words(text), extract_from_tokens))
