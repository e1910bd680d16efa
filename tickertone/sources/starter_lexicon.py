"""A small English market sentiment lexicon to use until you supply your own."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators.frames import create_df_from_rows
from tickertone.schemas import LEXICON_ENTRY

# Terms by valence, on a scale from -4 to 4.
_TERMS_BY_VALENCE = {
    3.0: "amazing excellent outstanding superb triumph soar soars soared skyrockets breakthrough best love great",
    2.0: "good gain gains gained rally rallies rallied surge surges surged bullish win wins strong success boom 🚀",
    1.0: "rise rises rose climb climbs recover recovers rebound approval approved growth upgrade hope promising solid",
    -1.0: "fall falls fell dip dips drop drops slide slides delay delayed doubt risk risky warn warns warning weak",
    -2.0: "bad loss losses fear fears slump slumps plunge plunges bearish ban banned lawsuit outage fail fails 📉",
    -3.0: "terrible worst crash crashes crashed collapse collapses panic fraud scam hack hacked stolen bankrupt",
}

# Words that modify the valence of the terms that follow them.
_MODIFIERS = {
    "booster": "very extremely hugely really sharply massively heavy",
    "dampener": "slightly somewhat barely mildly marginally",
    "negator": "no not never without cannot can't don't doesn't didn't isn't wasn't won't",
}


def starter_lexicon(spark: SparkSession) -> DataFrame:
    """Return the starter lexicon as a DataFrame with the ``sentiment_lexicon`` schema."""
    terms = [
        (token, valence, "term")
        for valence, tokens in _TERMS_BY_VALENCE.items()
        for token in tokens.split()
    ]
    modifiers = [
        (token, 0.0, kind)
        for kind, tokens in _MODIFIERS.items()
        for token in tokens.split()
    ]
    return create_df_from_rows(spark, terms + modifiers, LEXICON_ENTRY)
