"""Predict whether a coin's price rises the next day from the current day's sentiment and return."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.columns import aliased_exprs
from tickertone.models.holdout import with_held_out
from tickertone.runtime import materialize

REGULARISATION = 0.02
MAX_PRICE_MOVE = 0.2
MAX_ITERATIONS = 1_000

_NUM_SCORE_BUCKETS = 10_000


def _clip_sql(column: str, bound: float) -> str:
    return f"greatest(-{bound}D, least({bound}D, coalesce({column}, 0D)))"


# Missing values are imputed as 0 (neutral), and clipping limits the influence of outlier prices and scores. Sentiment
# is also included weighted by volume, since an average over many texts is more informative than a single score.
_NEWS = _clip_sql("news_sentiment_avg", 1)
_POSTS = _clip_sql("reddit_sentiment_avg", 1)
FEATURES = (
    _NEWS,
    _POSTS,
    f"{_NEWS} * log1p(news_articles)",
    f"{_POSTS} * log1p(reddit_posts)",
    _clip_sql("return_1d", MAX_PRICE_MOVE),
)


def label_coin_days(returns: DataFrame) -> DataFrame:
    """Filter to coin-days with a known next return, and add the ``went_up`` label and ``held_out`` flag."""
    labelled = returns.filter("next_return IS NOT NULL").withColumn(
        "went_up", F.expr("next_return > 0")
    )
    return with_held_out(materialize(labelled), F.col("market_date"))


def train(coin_days: DataFrame, model_path: str) -> LogisticRegressionModel | None:
    """Fit the model on the training split, then save and reload it. Return None if either class is missing."""
    train_df = _with_features(coin_days.filter("NOT held_out")).selectExpr(
        "features", "double(went_up) AS label"
    )
    if not train_df.selectExpr("min(label) < max(label)").first()[0]:
        return None
    model = LogisticRegression(regParam=REGULARISATION, maxIter=MAX_ITERATIONS).fit(
        train_df
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the next-move model did not converge in {MAX_ITERATIONS} iterations"
        )
    model.save(model_path)
    return LogisticRegressionModel.load(model_path)


def predict(coin_days: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add ``up_probability`` to coin-day returns, defaulting to 0.5 if ``model`` is None."""
    if model is None:
        return coin_days.withColumn("up_probability", F.lit(0.5))
    scored = model.transform(_with_features(coin_days))
    return scored.select(
        *coin_days.columns,
        F.round(vector_to_array("probability")[1], 6).alias("up_probability"),
    )


def evaluate_holdout(predictions: DataFrame) -> DataFrame:
    """Compute holdout ROC AUC for the model and a summed-sentiment baseline, plus the model's mean squared error.

    The AUC is exact. Rows are ranked within narrow score buckets, so only the buckets are ranked in a single task.
    """
    sentiment_score = (
        "tanh(coalesce(news_sentiment_avg, 0) + coalesce(reddit_sentiment_avg, 0))"
    )
    squared_error = "power(up_probability - int(went_up), 2)"
    unpivot_sql = f"stack(2, 'model', up_probability, {squared_error}, 'sentiment', {sentiment_score}, NULL) AS (ranking, score, error)"
    return (
        predictions.filter("held_out")
        .selectExpr("went_up", unpivot_sql)
        .groupBy(
            "ranking",
            "score",
            *aliased_exprs(band=f"floor(score * {_NUM_SCORE_BUCKETS})"),
        )
        .agg(
            *aliased_exprs(
                ups="double(count_if(went_up))",
                downs="double(count_if(NOT went_up))",
                error="sum(error)",
            )
        )
        .withColumn(
            "outranked",
            F.expr(
                "sum(downs) OVER (PARTITION BY ranking, band ORDER BY score) - downs / 2"
            ),
        )
        .groupBy("ranking", "band")
        .agg(
            *aliased_exprs(
                wins="sum(ups * outranked)",
                ups="sum(ups)",
                downs="sum(downs)",
                error="sum(error)",
            )
        )
        .withColumn(
            "outranked",
            F.expr("sum(downs) OVER (PARTITION BY ranking ORDER BY band) - downs"),
        )
        .groupBy("ranking")
        .agg(
            *aliased_exprs(
                days="bigint(sum(ups + downs))",
                roc_area="try_divide(sum(wins + ups * outranked), sum(ups) * sum(downs))",
                mean_squared_error="sum(error) / sum(ups + downs)",
            )
        )
    )


def _with_features(coin_days: DataFrame) -> DataFrame:
    return coin_days.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(FEATURES)})"))
    )
