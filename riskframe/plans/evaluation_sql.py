"""DuckDB SQL for the queries in ``evaluation``."""

from __future__ import annotations

from riskframe.plans.features_sql import APPLICATION_FINAL
from riskframe.plans.quality_sql import LABELLED_APPLICATIONS
from riskframe.plans.scoring_sql import (
    EXPORTED_PREDICTIONS,
    MODEL_INPUTS,
    tree_probability_sql,
)
from riskframe.sources.schemas import CATEGORICAL_COLUMNS

_AGENCY_SCORES_CTE = f"""
WITH scorers AS (SELECT unnest(['ext_risk_1', 'ext_risk_2', 'ext_risk_3']) AS scorer),
scores AS (
    SELECT scorer, target, score
    FROM ({LABELLED_APPLICATIONS})
    UNPIVOT (score FOR scorer IN (ext_risk_1, ext_risk_2, ext_risk_3))
    WHERE score BETWEEN 0 AND 1)
"""

_CONFUSION_COUNTS = """
count(*) FILTER (target = 1 AND score > threshold) AS tp,
count(*) FILTER (target = 0 AND score > threshold) AS fp,
count(*) FILTER (target = 1 AND score <= threshold) AS fn,
count(*) FILTER (target = 0 AND score <= threshold) AS tn,
(tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
"""

_AUC_BY_SCORER = """
SELECT scorer, avg((sign(bad.score - good.score) + 1) / 2) AS roc_auc
FROM scores AS bad JOIN scores AS good USING (scorer)
WHERE bad.target = 1 AND good.target = 0 GROUP BY scorer
"""

THRESHOLD_METRICS = f"""
{_AGENCY_SCORES_CTE}
SELECT scorer, threshold, {_CONFUSION_COUNTS}
FROM scorers LEFT JOIN scores USING (scorer), (SELECT unnest([0.3, 0.5])::DOUBLE AS threshold)
GROUP BY scorer, threshold
"""

CLASSIFICATION_REPORT = f"""
WITH counts AS (FROM ({THRESHOLD_METRICS}) WHERE threshold = 0.5),
classes AS (
    SELECT scorer, entry, hits / greatest(hits + wrong, 1) AS precision_score,
           hits / greatest(hits + missed, 1) AS recall_score,
           2 * hits / greatest(2 * hits + wrong + missed, 1) AS f1, hits + missed AS support
    FROM (SELECT scorer, '0' AS entry, tn AS hits, fn AS wrong, fp AS missed FROM counts
          UNION ALL SELECT scorer, '1', tp, fp, fn FROM counts))
FROM classes
UNION ALL
SELECT scorer, 'accuracy', NULL, NULL, coalesce(accuracy, 0), tp + fp + fn + tn FROM counts
UNION ALL
SELECT scorer, 'macro avg', avg(precision_score), avg(recall_score), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY scorer
UNION ALL
SELECT scorer, 'weighted avg', sum(precision_score * support) / greatest(sum(support), 1),
       sum(recall_score * support) / greatest(sum(support), 1),
       sum(f1 * support) / greatest(sum(support), 1), sum(support)::BIGINT
FROM classes GROUP BY scorer
"""

ROC_AUC = f"""
{_AGENCY_SCORES_CTE}
SELECT scorer, count(*) FILTER (target = 1) AS n_positive,
       count(*) FILTER (target = 0) AS n_negative, roc_auc
FROM scorers LEFT JOIN scores USING (scorer) LEFT JOIN ({_AUC_BY_SCORER}) USING (scorer)
GROUP BY scorer, roc_auc
"""

ROC_CURVE = f"""
{_AGENCY_SCORES_CTE}
SELECT DISTINCT scorer, score AS threshold, count(*) FILTER (target = 1) OVER falling AS tp,
       count(*) FILTER (target = 0) OVER falling AS fp,
       tp / nullif(count(*) FILTER (target = 1) OVER whole, 0) AS tpr,
       fp / nullif(count(*) FILTER (target = 0) OVER whole, 0) AS fpr
FROM (FROM scores UNION ALL SELECT scorer, NULL, 'inf'::DOUBLE FROM scorers)
WINDOW whole AS (PARTITION BY scorer), falling AS (PARTITION BY scorer ORDER BY score DESC)
"""

EXPORT_EVALUATION = f"""
WITH scores AS (
    SELECT 'boosted' AS scorer, target, probability AS score, 0.5 AS threshold
    FROM ({EXPORTED_PREDICTIONS}) WHERE target IN (0, 1))
SELECT * EXCLUDE (f1), (SELECT roc_auc FROM ({_AUC_BY_SCORER})) AS roc_auc
FROM (SELECT count(*) AS n_rows, {_CONFUSION_COUNTS} FROM scores)
"""

STORED_MODEL_COMPARISON = f"""
WITH inputs AS ({MODEL_INPUTS}),
risks AS (
    SELECT 'boosted' AS scorer, sk_id_curr, probability AS score
    FROM ({tree_probability_sql("FROM inputs", "sk_id_curr")})
    UNION ALL
    SELECT 'logistic', sk_id_curr,
           1 / (1 + exp(-(SELECT weight FROM model_logistic WHERE term = '(intercept)')
                        - coalesce(sum(weight * model_input ORDER BY ordinal), 0)))
    FROM inputs LEFT JOIN model_logistic ON term = feature GROUP BY sk_id_curr),
scores AS (
    SELECT scorer, target, score FROM risks JOIN ({APPLICATION_FINAL}) USING (sk_id_curr)
    WHERE target IN (0, 1))
SELECT scorer AS model, threshold, n_rows, coalesce(accuracy, 0) AS accuracy, f1, roc_auc
FROM (SELECT scorer, threshold, count(score) AS n_rows, {_CONFUSION_COUNTS}
      FROM (VALUES ('logistic', 0.5::DOUBLE), ('boosted', 0.3)) AS models (scorer, threshold)
      LEFT JOIN scores USING (scorer) GROUP BY scorer, threshold)
LEFT JOIN ({_AUC_BY_SCORER}) USING (scorer)
"""

RISK_BY_SEGMENT = f"""
SELECT column_name, category, count(*) AS n_applications, sum(prediction)::BIGINT AS n_high_risk,
       avg(probability) AS mean_probability, avg(target) FILTER (target IN (0, 1)) AS default_rate
FROM ({EXPORTED_PREDICTIONS}) UNPIVOT (category FOR column_name IN ({", ".join(CATEGORICAL_COLUMNS)}))
GROUP BY column_name, category
"""
