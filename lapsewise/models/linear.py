"""Feature scaling and linear model fitting with MLlib.

A fitted model consists only of its weights. It is stored as a small table and scored with a plain
column expression, so it can be inspected in SQL and applied anywhere.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions import statistics
from lapsewise.operators.frames import create_local_df

INTERCEPT = "intercept"
MAX_ITERATIONS = 200


class FitError(RuntimeError):
    """Raised when a model fails to converge."""


@dataclass(frozen=True)
class ScalingStats:
    """Per-column mean and population standard deviation, computed over ``row_count`` rows."""

    moments: Mapping[str, tuple[float, float]]
    row_count: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> ScalingStats:
        """Compute the statistics for the given columns in one pass."""
        moment_exprs = (
            F.array(F.zeroifnull(F.avg(c)), statistics.deviation(c)) for c in columns
        )
        row_count, *moments = df.agg(F.count("*"), *moment_exprs).first()
        return cls(dict(zip(columns, map(tuple, moments))), row_count)

    @classmethod
    def load(cls, stats_df: DataFrame) -> ScalingStats:
        """Load the statistics from a DataFrame produced by ``to_frame``."""
        rows = stats_df.collect()
        return cls(
            {row.input: (row.mean, row.deviation) for row in rows}, rows[0].row_count
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the statistics to a DataFrame with one row per column."""
        rows = [
            (name, *moments, self.row_count) for name, moments in self.moments.items()
        ]
        schema = "input string, mean double, deviation double, row_count bigint"
        return create_local_df(spark, rows, schema)

    def mean(self, column: str) -> float:
        """Return the column's mean, or 0 if there were no rows."""
        return self.moments[column][0]

    def apply(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Standardize the columns to z-scores. A constant column becomes 0."""
        z_scores = {}
        for column in columns:
            mean, stddev = self.moments[column]
            z_scores[column] = (F.col(column) - mean) / stddev if stddev else F.lit(0.0)
        return df.withColumns(z_scores)


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def load(cls, model_df: DataFrame) -> LinearModel:
        """Load a model from a DataFrame produced by ``to_frame``."""
        terms = dict(model_df.collect())
        return cls(terms.pop(INTERCEPT), terms)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per ``term`` and its ``weight``."""
        terms = [(INTERCEPT, self.intercept), *self.weights.items()]
        return create_local_df(spark, terms, "term string, weight double")

    def score(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        terms = (F.col(name) * weight for name, weight in sorted(self.weights.items()))
        return sum(terms, F.lit(self.intercept))


def probability(log_odds: Column) -> Column:
    """Convert log odds to a probability with the logistic function."""
    return 1 / (1 + F.exp(-log_odds))


def select_features(
    df: DataFrame, feature_exprs: Mapping[str, str], *passthrough_cols: str
) -> DataFrame:
    """Select ``passthrough_cols`` and each feature's SQL expression cast to double."""
    return df.selectExpr(
        *passthrough_cols,
        *(f"double({sql}) AS {name}" for name, sql in feature_exprs.items()),
    )


def assemble_features(feature_cols: Sequence[str]) -> Column:
    """Assemble the columns into the ``features`` vector that MLlib expects."""
    return array_to_vector(F.array(*feature_cols)).alias("features")


def fit_logistic(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    l2_penalty: float,
    scale_inputs: bool = False,
    max_iterations: int = MAX_ITERATIONS,
) -> LinearModel:
    """Fit a logistic regression that minimises mean log loss plus ``l2_penalty`` * ||w||^2 / 2.

    With ``scale_inputs``, the penalty applies to the weights of the standardized features.
    """
    estimator = LogisticRegression(
        labelCol=label_col,
        family="binomial",
        regParam=l2_penalty,
        standardization=scale_inputs,
        maxIter=max_iterations,
        tol=1e-7,
    )
    model = estimator.fit(df.select(assemble_features(feature_cols), label_col))
    return LinearModel(
        model.intercept, dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    )


def fit_least_squares(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    weight: Column,
    l2_penalty: float,
) -> LinearModel:
    """Fit a weighted ridge regression using the normal equations. Constant features are dropped."""
    # MLlib would mistake rounding error in a constant column's weighted variance for real variance.
    moments = ScalingStats.fit(df, feature_cols).moments
    feature_cols = [name for name in feature_cols if moments[name][1]]
    if not feature_cols:
        return LinearModel(
            df.agg(F.sum(F.col(label_col) * weight) / F.sum(weight)).first()[0], {}
        )
    estimator = LinearRegression(
        labelCol=label_col, weightCol="w", regParam=l2_penalty, solver="normal"
    )
    model = estimator.fit(
        df.select(assemble_features(feature_cols), label_col, weight.alias("w"))
    )
    return LinearModel(
        model.intercept, dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    )
