"""DuckDB SQL for the queries in ``scoring``."""

from __future__ import annotations

from collections.abc import Sequence

from riskframe.plans import features_sql
from riskframe.plans.features_sql import AGE_AND_TENURE, AMOUNT_RATIOS, NUMERIC_FEATURES
from riskframe.plans.intake_sql import TYPED_CSV_RECORDS, VALIDATED_REQUESTS
from riskframe.plans.quality_sql import STANDARDIZED, expand_template
from riskframe.sources.requests import NUMBER_FIELDS, TEXT_COLUMNS
from riskframe.sources.schemas import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS


def tree_probability_sql(inputs_sql: str, key: str) -> str:
    """Build SQL that scores each key's (``feature``, ``model_input``) rows with the stored trees."""
    return f"""
    WITH RECURSIVE fed AS MATERIALIZED ({inputs_sql}),
    nodes AS (SELECT tree_id, unnest(nodes, recursive := true) FROM model_trees),
    walk AS (
        SELECT {key}, tree_id, 0 AS node FROM (SELECT DISTINCT {key} FROM fed), model_trees
        UNION ALL
        SELECT {key}, tree_id, if(model_input < threshold, left_node, right_node)
        FROM walk JOIN nodes USING (tree_id, node) JOIN fed USING ({key}, feature))
    SELECT {key}, 1 / (1 + exp(-sum(leaf_value ORDER BY tree_id))) AS probability,
           (probability > 0.5)::INTEGER AS prediction
    FROM walk JOIN nodes USING (tree_id, node) WHERE feature IS NULL GROUP BY {key}
    """


def as_trained(source_sql: str, key: str, categorical_columns: Sequence[str]) -> str:
    """Build SQL that encodes and scales model inputs using the stored categories and statistics.

    ``source_sql`` must return only the key, the categorical columns and double columns.
    """
    names = ", ".join(categorical_columns)
    return f"""
    WITH given AS ({source_sql}),
    numbers AS (
        FROM (SELECT * EXCLUDE ({names}) FROM given)
        UNPIVOT (number FOR feature IN (COLUMNS(* EXCLUDE ({key}))))),
    texts AS (FROM (SELECT {key}, {names} FROM given) UNPIVOT (category FOR feature IN ({names})))
    SELECT {key}, feature, NOT list_contains(categories, category) AS unseen,
           if(unseen, len(categories), list_position(categories, category) - 1) AS code,
           coalesce(number, code) AS x,
           if(isfinite(x), (x - scale_mean) / scale_std, 0) AS model_input
    FROM (SELECT {key} FROM given) CROSS JOIN model_features
    LEFT JOIN numbers USING ({key}, feature) LEFT JOIN texts USING ({key}, feature)
    """


def _application_inputs_sql(table: str) -> str:
    source_sql = f"""
    SELECT * EXCLUDE (target, credit_income_ratio, annuity_income_ratio), {AMOUNT_RATIOS}
    FROM {table}
    """
    return as_trained(source_sql, "sk_id_curr", CATEGORICAL_COLUMNS)


MODEL_INPUTS = f"""
WITH final AS ({features_sql.APPLICATION_FINAL}),
texts AS (
    SELECT sk_id_curr, feature, min(sk_id_curr) OVER (PARTITION BY feature, category) AS first_id
    FROM final UNPIVOT (category FOR feature IN ({", ".join(CATEGORICAL_COLUMNS)}))),
known AS (
    SELECT sk_id_curr, feature, x
    FROM final UNPIVOT (x FOR feature IN ({", ".join(NUMERIC_FEATURES)}))
    UNION ALL
    SELECT sk_id_curr, feature, dense_rank() OVER (PARTITION BY feature ORDER BY first_id) - 1
    FROM texts),
kept AS (
    SELECT feature FROM ({features_sql.FINAL_TABLE_REPORT}) WHERE NOT dropped
    UNION SELECT feature FROM texts)
SELECT sk_id_curr, feature, ordinal, feature NOT IN (FROM kept) AS added,
       coalesce(x, 0) AS feature_value, (feature_value - scale_mean) / scale_std AS model_input
FROM (SELECT sk_id_curr FROM final) CROSS JOIN model_features
LEFT JOIN known USING (sk_id_curr, feature)
"""

_ZERO_IF_ADDED = "if(list_contains(added_features, '$'), 0, $) AS $"

EXPORTED_PREDICTIONS = f"""
WITH inputs AS ({MODEL_INPUTS})
SELECT final.* REPLACE ({expand_template(_ZERO_IF_ADDED, NUMERIC_FEATURES)}),
       0::DOUBLE AS credit_term, prediction, probability
FROM ({features_sql.APPLICATION_FINAL}) AS final
JOIN ({tree_probability_sql("FROM inputs", "sk_id_curr")}) USING (sk_id_curr),
     (SELECT list(DISTINCT feature) AS added_features FROM inputs WHERE added)
"""

PREDICTIONS_AS_TRAINED = f"""
WITH final AS ({features_sql.APPLICATION_FINAL_SIGNED_DAYS}),
inputs AS ({_application_inputs_sql("final")})
SELECT sk_id_curr, target, probability, prediction, n_unseen
FROM final JOIN ({tree_probability_sql("FROM inputs", "sk_id_curr")}) USING (sk_id_curr)
JOIN (SELECT sk_id_curr, (count(*) FILTER (unseen))::INTEGER AS n_unseen FROM inputs GROUP BY 1)
USING (sk_id_curr)
"""

_NULL_IF_INVALID = "if(isfinite($::DOUBLE) AND $ >= 0, $, NULL) AS $"
_UNSIGNED_COLUMNS = [name for name in NUMERIC_COLUMNS if not name.startswith("days_")]

_LATEST_LINES = f"""
SELECT * REPLACE ({expand_template(_NULL_IF_INVALID, _UNSIGNED_COLUMNS)}), NULL AS target
FROM ({TYPED_CSV_RECORDS}) WHERE sk_id_curr IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY sk_id_curr)
"""

NEW_APPLICATION_PREDICTIONS = f"""
WITH latest AS ({_LATEST_LINES}),
applicants AS ({features_sql.joined("FROM latest", signed_days=True)})
SELECT sk_id_curr, line_id, probability, prediction
FROM latest JOIN ({tree_probability_sql(_application_inputs_sql("applicants"), "sk_id_curr")}) USING (sk_id_curr)
"""

APPLICANT_DRIFT = f"""
WITH applicants AS (
    SELECT * REPLACE ({{'id': sk_id_curr, 'is_new': false}} AS sk_id_curr)
    FROM ({features_sql.JOINED_FEATURES_SIGNED_DAYS})
    UNION ALL
    SELECT * REPLACE ({{'id': sk_id_curr, 'is_new': true}} AS sk_id_curr)
    FROM ({features_sql.joined(_LATEST_LINES, signed_days=True)})),
inputs AS ({_application_inputs_sql("applicants")}),
watched AS (
    SELECT sk_id_curr.is_new, feature, if(isfinite(x), x, NULL) AS x, code FROM inputs
    UNION ALL
    SELECT sk_id_curr.is_new, 'probability', probability, NULL
    FROM ({tree_probability_sql("FROM inputs", "sk_id_curr")})),
deciles AS (
    SELECT feature, [known[(k * len(known) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT feature, list(x ORDER BY x) AS known
          FROM watched WHERE NOT is_new AND x IS NOT NULL GROUP BY feature)),
counts AS (
    SELECT feature,
           if(x IS NULL, -1, coalesce(code, len([c FOR c IN cuts IF x - c > 1e-6]), 0))::INT AS bin,
           count(*) FILTER (NOT is_new) AS n_known, count(*) FILTER (is_new) AS n_new
    FROM watched LEFT JOIN deciles USING (feature) GROUP BY ALL),
shares AS (
    SELECT *, (n_known + 0.5) / sum(n_known + 0.5) OVER bins AS known_share,
           (n_new + 0.5) / sum(n_new + 0.5) OVER bins AS new_share
    FROM counts WINDOW bins AS (PARTITION BY feature))
SELECT feature, bin, n_known, n_new,
       if(sum(n_known) OVER bins > 0 AND sum(n_new) OVER bins > 0,
          sum((new_share - known_share) * ln(new_share / known_share)) OVER bins, NULL)
           AS stability_index
FROM shares WINDOW bins AS (PARTITION BY feature)
"""

_RESPONSE_COLUMNS = """
['Low Risk', 'High Risk'][prediction + 1] AS prediction, round(probability, 4) AS probability
"""

_RAW_REQUEST_INPUTS = f"""
SELECT request_id, feature,
       (CASE upper(feature) {expand_template("WHEN '$' THEN $", NUMBER_FIELDS, " ")} ELSE 0 END - scale_mean)
           / scale_std AS model_input
FROM checked, model_features WHERE status = 'ok'
"""

REQUEST_RESPONSES = f"""
WITH checked AS ({VALIDATED_REQUESTS})
SELECT request_id, status, {_RESPONSE_COLUMNS}
FROM checked LEFT JOIN ({tree_probability_sql(_RAW_REQUEST_INPUTS, "request_id")}) USING (request_id)
"""

_REQUEST_FEATURES = f"""
SELECT *, {AMOUNT_RATIOS}
FROM (SELECT request_id,
             {expand_template(_NULL_IF_INVALID, ["amt_income_total", "amt_credit", "amt_annuity"])},
             {AGE_AND_TENURE}, {expand_template(f"{STANDARDIZED} AS $", TEXT_COLUMNS)}
      FROM ({VALIDATED_REQUESTS}) WHERE status = 'ok')
"""

REQUEST_RESPONSES_AS_TRAINED = f"""
SELECT request_id, {_RESPONSE_COLUMNS}
FROM ({tree_probability_sql(as_trained(_REQUEST_FEATURES, "request_id", TEXT_COLUMNS), "request_id")})
"""
