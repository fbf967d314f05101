"""Class-balanced logistic regression baseline, trained with MLlib."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.kernels.predictors import Linear
from riskframe.operators.resampling import ClassCounts
from riskframe.sources.schemas import LABEL

MAX_ITERATIONS = 1000
TOLERANCE = 1e-12


def fit_logistic(df: DataFrame, columns: Sequence[str]) -> Linear:
    """Fit an L2-regularised logistic regression with balanced class weights.

    The objective is the summed weighted log-loss plus half the sum of squared coefficients.
    The columns should be standardised. If either class is absent, return an intercept-only model.
    """
    class_counts = ClassCounts.of(df).sizes
    if not all(class_counts.values()):
        return Linear(math.log((class_counts[1] + 0.5) / (class_counts[0] + 0.5)), {})
    n_rows = class_counts[0] + class_counts[1]
    class_size = F.when(F.col(LABEL) == 1, class_counts[1]).otherwise(class_counts[0])
    train_df = df.select(
        array_to_vector(F.array(*columns)).alias("features"),
        F.col(LABEL).alias("label"),
        (n_rows / 2 / class_size).alias("weight"),
    )
    # MLlib averages the loss over the rows, so divide the penalty by the row count too.
    model = LogisticRegression(
        weightCol="weight",
        regParam=1 / n_rows,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    ).fit(train_df)
    return Linear(
        model.intercept, dict(enumerate(model.coefficients.toArray().tolist()))
    )
