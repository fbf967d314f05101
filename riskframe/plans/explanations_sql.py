"""DuckDB SQL for the queries in ``explanations`` that have a closed form."""

from __future__ import annotations

from riskframe.plans.scoring_sql import MODEL_INPUTS

TOP_FEATURE_IMPORTANCE = """
WITH gains AS (
    SELECT feature, coalesce(avg(gain), 0) AS mean_gain, count(gain) AS n_splits
    FROM model_features
    LEFT JOIN (SELECT unnest(nodes, recursive := true) FROM model_trees) USING (feature)
    GROUP BY feature)
SELECT feature, (row_number() OVER (ORDER BY mean_gain DESC, feature))::INTEGER AS importance_rank,
       coalesce(mean_gain / nullif(sum(mean_gain) OVER (), 0), 0) AS importance, n_splits
FROM gains QUALIFY importance_rank <= 20
"""

LINEAR_SHAPLEY_VALUES = f"""
WITH terms AS (
    SELECT sk_id_curr, feature, model_input, weight,
           avg(model_input) OVER (PARTITION BY feature) AS mean_input
    FROM ({MODEL_INPUTS}) JOIN model_logistic ON term = feature)
SELECT sk_id_curr, feature, model_input, weight * (model_input - mean_input) AS contribution,
       (SELECT weight FROM model_logistic WHERE term = '(intercept)')
           + sum(weight * mean_input) OVER (PARTITION BY sk_id_curr) AS base_value
FROM terms
"""
