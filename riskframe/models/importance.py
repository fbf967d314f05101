"""Feature importance for boosted models, measured by split gain (loss reduction)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.numbers import ratio_or_zero
from riskframe.functions.sql import literal
from riskframe.kernels.predictors import Forest
from riskframe.models.release import forest_to_df
from riskframe.operators.frames import aggregate, with_columns
from riskframe.sources.tables import create_small_df

MIN_IMPORTANCE = 0.01
N_TOP_FEATURES = 20


def gain_importance(trees: DataFrame, features: DataFrame) -> DataFrame:
    """Return each feature's mean split gain, normalized by the sum over features, and its rank.

    ``trees`` and ``features`` use the ``model_trees`` and ``model_features`` schemas.
    """
    splits = trees.selectExpr("inline(nodes)").where("feature IS NOT NULL")
    gains = splits.select("feature", "gain").union(
        features.selectExpr("feature", "NULL AS gain")
    )
    mean_gains = aggregate(
        gains.groupBy("feature"), {"mean": "avg(gain)", "n_splits": "count(gain)"}
    )
    normalized = with_columns(
        mean_gains, {"importance": ratio_or_zero("mean", "sum(mean) OVER ()")}
    )
    rank = f"{feature_rank_sql('importance')} AS importance_rank"
    return normalized.selectExpr("feature", rank, "importance", "n_splits")


def forest_importance(
    spark: SparkSession, forest: Forest, features: Sequence[str]
) -> DataFrame:
    """Compute ``gain_importance`` for a fitted model, flagging values above 0.01 as ``selected``."""
    features_df = create_small_df(spark, zip(features), {"feature": "string"})
    importance = gain_importance(forest_to_df(spark, forest, features), features_df)
    return with_columns(
        importance, {"selected": f"importance > {literal(MIN_IMPORTANCE)}"}
    )


def select_top_features(ranked: DataFrame, n: int = N_TOP_FEATURES) -> DataFrame:
    """Return the top ``n`` features by importance rank."""
    return ranked.where(f"importance_rank <= {n}")


def feature_rank_sql(value: str) -> str:
    """Return SQL to rank by descending ``value``, then by name. Expects one row per feature."""
    return f"row_number() OVER (ORDER BY {value} DESC, feature)"
