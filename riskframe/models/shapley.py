"""Feature attribution with Shapley values.

The three explainers take rows with ``model_inputs`` and add ``contributions``, an array with one
Shapley value per feature, and ``base_value``. Together these sum to the row's score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.draws import SEED, seeded_hash
from riskframe.functions.numbers import sigmoid
from riskframe.functions.sql import array, literal
from riskframe.kernels.attribution import (
    mean_margin,
    sampled_contributions,
    tree_contributions,
)
from riskframe.kernels.batches import to_lists, to_matrix
from riskframe.kernels.predictors import Forest, Linear, probabilities
from riskframe.models.importance import feature_rank_sql, select_top_features
from riskframe.models.preparation import INPUTS_COLUMN, VALUES_COLUMN, Preprocessor
from riskframe.operators.frames import with_columns
from riskframe.session import get_task_count
from riskframe.sources.schemas import KEY

CONTRIBUTIONS_COLUMN = "contributions"
N_COALITIONS = 200
MAX_BACKGROUND_ROWS = 1000
N_TOP_SHAPLEY_FEATURES = 30


def tree_shapley(df: DataFrame, forest: Forest) -> DataFrame:
    """Add exact Shapley values in margin units.

    Features outside a coalition are marginalised out using each node's training cover.
    """

    @F.arrow_udf("array<double>")
    def compute_contributions(inputs: pa.Array) -> pa.Array:
        return to_lists(tree_contributions(forest, to_matrix(inputs)))

    columns = {
        CONTRIBUTIONS_COLUMN: compute_contributions(INPUTS_COLUMN),
        "base_value": F.lit(mean_margin(forest)),
    }
    return df.withColumns(columns)


def linear_shapley(df: DataFrame, linear: Linear, n_features: int) -> DataFrame:
    """Add exact Shapley values in margin units, relative to the feature means of ``df``.

    ``df`` is read twice.
    """
    indices = range(n_features)
    means = df.selectExpr(
        *[f"coalesce(avg({INPUTS_COLUMN}[{i}]), 0D)" for i in indices]
    ).first()
    weights = [linear.weights.get(i, 0.0) for i in indices]
    terms = [
        f"{literal(weights[i])} * ({INPUTS_COLUMN}[{i}] - {literal(means[i])})"
        for i in indices
    ]
    base_value = linear.intercept + float(np.dot(weights, means))
    return with_columns(
        df, {CONTRIBUTIONS_COLUMN: array(terms), "base_value": literal(base_value)}
    )


def sampled_shapley(
    df: DataFrame,
    model: Forest | Linear,
    n_coalitions: int = N_COALITIONS,
    key: str = KEY,
    seed: int = SEED,
) -> DataFrame:
    """Add model-agnostic Shapley estimates in probability units.

    Features outside a coalition take their values from the rows flagged ``in_background``, which
    are sent to every task. ``df`` is read twice.
    """
    background_rows = (
        df.where("in_background").select(INPUTS_COLUMN).take(MAX_BACKGROUND_ROWS + 1)
    )
    if len(background_rows) > MAX_BACKGROUND_ROWS:
        raise ValueError(f"at most {MAX_BACKGROUND_ROWS} rows may be in the background")
    background = np.array(sorted(inputs for (inputs,) in background_rows))

    @F.arrow_udf("array<double>")
    def compute_contributions(inputs: pa.Array, row_seeds: pa.Array) -> pa.Array:
        rows = zip(to_matrix(inputs), row_seeds.to_numpy().view(np.uint64))
        contributions = [
            sampled_contributions(model, row, background, n_coalitions, row_seed)
            for row, row_seed in rows
        ]
        return to_lists(np.array(contributions))

    base_value = (
        float(probabilities(model, background).mean()) if background_rows else None
    )
    return repartition_sample(df, key).withColumns(
        {
            CONTRIBUTIONS_COLUMN: compute_contributions(
                INPUTS_COLUMN, F.expr(seeded_hash("orders", key, seed=seed))
            ),
            "base_value": F.lit(base_value).cast("double"),
        }
    )


def rank_by_shapley_importance(
    shapley_df: DataFrame, preprocessor: Preprocessor, n: int = N_TOP_SHAPLEY_FEATURES
) -> DataFrame:
    """Return the ``n`` features with the highest mean absolute contribution."""
    means_expr = array(
        f"avg(abs({CONTRIBUTIONS_COLUMN}[{i}]))"
        for i in range(len(preprocessor.features))
    )
    summary_df = shapley_df.selectExpr(f"{means_expr} AS means", "count(*) AS n_rows")
    importance_df = preprocessor.by_feature(
        summary_df.where("n_rows > 0"), mean_abs_contribution="means"
    )
    rank_expr = f"{feature_rank_sql('mean_abs_contribution')} AS importance_rank"
    return select_top_features(
        importance_df.selectExpr("feature", rank_expr, "mean_abs_contribution"), n
    )


def explain_row(
    shapley_df: DataFrame,
    preprocessor: Preprocessor,
    in_margin_units: bool = True,
    key: str = KEY,
) -> DataFrame:
    """Return a single row's features ranked by absolute contribution, with its probability."""
    score_expr = f"aggregate({CONTRIBUTIONS_COLUMN}, base_value, (so_far, value) -> so_far + value)"
    scored_df = with_columns(
        shapley_df,
        {"probability": sigmoid(score_expr) if in_margin_units else score_expr},
    )
    return preprocessor.by_feature(
        scored_df, feature_value=VALUES_COLUMN, contribution=CONTRIBUTIONS_COLUMN
    ).selectExpr(
        key,
        "feature",
        "feature_value",
        "contribution",
        f"{feature_rank_sql('abs(contribution)')} AS contribution_rank",
        "base_value",
        "probability",
    )


def repartition_sample(df: DataFrame, key: str = KEY) -> DataFrame:
    """Repartition a small sample across all cores, as attribution costs far more than the shuffle."""
    return df.repartition(get_task_count(df.sparkSession), key)
