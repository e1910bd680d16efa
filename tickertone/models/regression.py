"""Single-pass ordinary least squares (OLS) regression."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from tickertone.operators.frames import create_df_from_rows

_FIT_SCHEMA = {
    "term_name": "string",
    "coefficient": "double",
    "std_error": "double",
    "observations": "bigint",
    "r_squared": "double",
}

# Relative standard deviations and eigenvalues below this are floating-point noise and are treated as zero.
_SINGULARITY_TOLERANCE = 1e-12


def fit_least_squares(
    df: DataFrame, target: str, predictors: Sequence[str]
) -> DataFrame:
    """Fit an OLS model and return the coefficient and classical standard error of the intercept and each predictor.

    Spark aggregates the means and covariances; only that small system is solved on the driver. Estimates are null
    if there are too few rows, the target is constant or the solution isn't unique. Rows with nulls are dropped.
    """
    columns = [*predictors, target]
    column_pairs = combinations_with_replacement(columns, 2)
    row_count, means, covariances = (
        df.dropna(subset=columns)
        .selectExpr(
            "count(*)",
            "array(" + ", ".join(f"avg({name})" for name in columns) + ")",
            "array("
            + ", ".join(
                f"covar_pop({first}, {second})" for first, second in column_pairs
            )
            + ")",
        )
        .first()
    )
    terms = ["intercept", *predictors]
    solution = (
        _solve_normal_equations(
            row_count,
            np.array(means),
            _build_symmetric_matrix(covariances, len(columns)),
        )
        if row_count > len(terms)
        else None
    )
    coefficients, std_errors, r_squared = solution or (
        [None] * len(terms),
        [None] * len(terms),
        None,
    )
    result_rows = [
        (*estimate, row_count, r_squared)
        for estimate in zip(terms, coefficients, std_errors)
    ]
    return create_df_from_rows(df.sparkSession, result_rows, _FIT_SCHEMA)


def fit_sentiment_return_regression(returns: DataFrame) -> DataFrame:
    """Regress next-day return on current-day sentiment and return across all coins. Null sentiment is filled with 0."""
    sentiment_cols = ["news_sentiment_avg", "reddit_sentiment_avg"]
    return fit_least_squares(
        returns.fillna(0.0, sentiment_cols),
        "next_return",
        [*sentiment_cols, "return_1d"],
    )


def _build_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _solve_normal_equations(
    row_count: int, means: np.ndarray, covariance: np.ndarray
) -> tuple[list[float], list[float], float] | None:
    std_devs = np.sqrt(np.diag(covariance))
    if (std_devs <= _SINGULARITY_TOLERANCE * np.abs(means)).any():
        return None
    scale = np.outer(std_devs[:-1], std_devs[:-1])
    correlation = covariance[:-1, :-1] / scale
    if np.linalg.eigvalsh(correlation)[0] <= _SINGULARITY_TOLERANCE:
        return None

    inverse = np.linalg.inv(correlation) / scale
    x_means = means[:-1]
    slopes = inverse @ covariance[:-1, -1]
    residual_variance = max(covariance[-1, -1] - slopes @ covariance[:-1, -1], 0.0)
    variances = (
        residual_variance
        / (row_count - len(means))
        * np.r_[1 + x_means @ inverse @ x_means, np.diag(inverse)]
    )
    coefficients = np.r_[means[-1] - slopes @ x_means, slopes]
    return (
        coefficients.tolist(),
        np.sqrt(variances).tolist(),
        float(1 - residual_variance / covariance[-1, -1]),
    )
