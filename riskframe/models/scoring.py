"""Applying a model to prepared rows, in batches and streams alike."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.decisions import DEFAULT_THRESHOLD, predict_label
from riskframe.functions.numbers import sigmoid
from riskframe.functions.sql import literal
from riskframe.kernels.batches import to_matrix
from riskframe.kernels.predictors import Forest, Linear, probabilities
from riskframe.models.preparation import INPUTS_COLUMN
from riskframe.operators.frames import with_columns


def probability(model: Forest | Linear) -> Column:
    """The probability of default that belongs to a row's ``model_inputs``."""
    if isinstance(model, Linear):
        terms = [
            f"{literal(weight)} * {INPUTS_COLUMN}[{at}]"
            for at, weight in model.weights.items()
        ]
        return F.expr(sigmoid(" + ".join([literal(model.intercept), *terms])))

    # Thousands of splits are too many for generated code, so trees run on Arrow batches.
    @F.arrow_udf("double")
    def tree_probability(inputs: pa.Array) -> pa.Array:
        return pa.array(probabilities(model, to_matrix(inputs)))

    return tree_probability(INPUTS_COLUMN)


def score(
    df: DataFrame, model: Forest | Linear, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``probability``, and ``prediction``, which is 1 strictly above the threshold."""
    scored = df.select("*", probability(model).alias("probability"))
    return with_columns(scored, {"prediction": predict_label("probability", threshold)})
