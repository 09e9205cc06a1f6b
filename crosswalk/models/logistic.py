"""Logistic regression that scans its training data once and scores with a native column expression."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp

from crosswalk.operators.literals import create_parameter_table
from crosswalk.session import bounded_tasks
from crosswalk.sources.scratch import stage

RIDGE_PENALTY = 1e-3
TOLERANCE = 1e-5

# Floating-point sums depend on task completion order, so weights are rounded for reproducibility.
WEIGHT_DIGITS = 6


def fit_logistic_regression(
    train_df: DataFrame, features: Mapping[str, Column], label_col: str
) -> Column:
    """Fit a 0/1 label on non-null features and return the predicted probability as a column expression.

    No sampling or feature binning is applied. Identical examples are aggregated into one weighted row.
    """
    feature_cols = (
        feature.cast("double").alias(name) for name, feature in features.items()
    )
    weighted_df = train_df.groupBy(col(label_col), *feature_cols).count()
    # One synthetic row per class keeps the fit finite when the training data is empty or has a single class.
    synthetic_rows = [(label, *[0.0] * len(features), 1) for label in (0, 1)]
    with bounded_tasks(train_df.sparkSession):
        weighted_df = stage(
            weighted_df.unionByName(
                create_parameter_table(
                    train_df.sparkSession, synthetic_rows, weighted_df.schema
                )
            )
        )

    estimator = LogisticRegression(
        labelCol=label_col, weightCol="count", regParam=RIDGE_PENALTY, tol=TOLERANCE
    )
    model = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            weighted_df
        )
    )
    intercept, *weights = np.around(
        [model.intercept, *model.coefficients.toArray()], WEIGHT_DIGITS
    ).tolist()
    log_odds = intercept + sum(
        weight * feature
        for weight, feature in zip(weights, features.values(), strict=True)
    )
    return 1 / (1 + exp(-log_odds))
