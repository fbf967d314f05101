"""Calibrate scores to observed outcome probabilities using isotonic regression."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.frames import aggregate
from riskframe.sources.tables import (
    read_table,
    create_small_df,
    materialize_to_parquet,
    write_table,
)

CALIBRATION_TABLE = "calibration"
CALIBRATED_COLUMN = "calibrated_probability"
CALIBRATION_SCHEMA = {"from_score": "double", CALIBRATED_COLUMN: "double"}


class Calibration(NamedTuple):
    """An increasing step function: each probability applies from its score threshold upward.

    The step values are distinct fractions whose denominators sum to the row count, so n rows give
    at most about n^(2/3) steps, and typically n^(1/3). That is small enough to broadcast.
    """

    from_scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame) -> Calibration:
        """Fit a least-squares isotonic model of ``outcome`` (0, 1 or null) on unbinned ``score``."""
        rate_aggs = {"label": "avg(outcome)", "weight": "double(count(*))"}
        rates = materialize_to_parquet(
            aggregate(df.where("outcome IS NOT NULL").groupBy("score"), rate_aggs),
            "rates",
        )
        if rates.isEmpty():
            return cls(np.empty(0), np.empty(0))
        # MLlib pools adjacent violators per score range in parallel, then merges only the results.
        model = IsotonicRegression(featuresCol="score", weightCol="weight").fit(rates)
        is_step_start = np.diff(model.predictions.toArray(), prepend=-1) > 0
        return cls(
            model.boundaries.toArray()[is_step_start],
            model.predictions.toArray()[is_step_start],
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Calibration:
        """Load a calibration written by ``save``."""
        steps = (
            read_table(spark, location, CALIBRATION_TABLE, CALIBRATION_SCHEMA)
            .toArrow()
            .sort_by("from_score")
        )
        return cls(*(steps[name].to_numpy() for name in CALIBRATION_SCHEMA))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the steps to a table so that they can be applied to other data."""
        write_table(
            create_small_df(spark, zip(*self), CALIBRATION_SCHEMA),
            folder,
            CALIBRATION_TABLE,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the calibrated probability for each ``score``.

        Scores below the first step use its probability. The result is null if there are no steps.
        """
        if not len(self.probabilities):
            return df.selectExpr("*", f"double(NULL) AS {CALIBRATED_COLUMN}")
        broadcast_steps = df.sparkSession.sparkContext.broadcast(tuple(self))

        @F.arrow_udf("double")
        def calibrate(scores: pa.Array) -> pa.Array:
            thresholds, probabilities = broadcast_steps.value
            values = scores.to_numpy(zero_copy_only=False)
            step_indices = thresholds[1:].searchsorted(values, "right")
            return pa.array(probabilities[step_indices], mask=np.isnan(values))

        return df.withColumn(CALIBRATED_COLUMN, calibrate("score"))
