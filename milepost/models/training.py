"""Training and scoring helpers shared by the models."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_set,
    get,
    lit,
    stddev_pop,
)

from milepost.functions.clock import DAY_S

# By default, models train on the first three weeks and score the rest.
CUTOFF_S = 21 * DAY_S


def fit_ridge_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column
) -> Column:
    """Fit a ridge regression in one pass and return its prediction as a column expression.

    Falls back to a constant only if the label is constant, or to 0 if there is no training data.
    """
    train_df = train_df.withColumn("label", label)
    mean, stddev = train_df.agg(avg("label"), stddev_pop("label")).first()
    if mean is None or stddev < 1e-6:
        return lit(mean or 0.0)
    model = LinearRegression(solver="normal", regParam=1e-3).fit(
        with_feature_vector(train_df, feature_cols)
    )
    terms = [
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    ]
    return sum(terms, lit(model.intercept))


def fit_and_classify(
    estimator: Estimator,
    train_df: DataFrame,
    scoring_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    classes: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Fit a classifier on `train_df` and add the predicted class to `scoring_df` as `output_col`.

    If `label_col` has only one class in the training data, that class is always predicted. If it
    has none, the first of `classes` is predicted.
    """
    observed_classes = sorted(train_df.agg(collect_set(label_col)).first()[0])
    if len(observed_classes) < 2:
        return scoring_df.withColumn(output_col, lit((observed_classes or classes)[0]))
    labelled_df = train_df.filter(col(label_col).isNotNull()).withColumn(
        "label", array_position(lit(observed_classes), col(label_col)) - 1
    )
    model = estimator.fit(with_feature_vector(labelled_df, feature_cols))
    predicted_class = get(lit(observed_classes), col("prediction").cast("int"))
    return model.transform(with_feature_vector(scoring_df, feature_cols)).select(
        *scoring_df.columns, predicted_class.alias(output_col)
    )


def with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)
