"""DuckDB SQL for the results of the ``streams`` queries once all available input is processed."""

from __future__ import annotations

from riskframe.plans.features_sql import HISTORY_SUMMARIES
from riskframe.plans.quality_sql import CLEAN_INSTALLMENTS
from riskframe.plans.scoring_sql import REQUEST_RESPONSES, REQUEST_RESPONSES_AS_TRAINED

_DISTINCT_REQUESTS = "SELECT DISTINCT request_id, sent_at FROM api_requests"

DELIVERY_PREDICTIONS = f"""
SELECT request_id, sent_at, prediction, probability
FROM api_requests JOIN ({REQUEST_RESPONSES}) USING (request_id) WHERE status = 'ok'
"""

REQUEST_DECISIONS = f"""
SELECT * FROM ({_DISTINCT_REQUESTS}) JOIN ({REQUEST_RESPONSES_AS_TRAINED}) USING (request_id)
"""

HOURLY_OUTCOMES = f"""
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (status <> 'ok') AS n_rejected,
       count(*) FILTER (prediction = 'High Risk') AS n_high_risk,
       count(*) FILTER (prediction = 'Low Risk') AS n_low_risk
FROM ({_DISTINCT_REQUESTS}) JOIN ({REQUEST_RESPONSES}) USING (request_id) GROUP BY hour_start
"""

INSTALLMENT_FEATURES_WITH_COUNTS = f"""
SELECT sk_id_curr, count(*) AS n_payments, {HISTORY_SUMMARIES["installments_payments"]}
FROM ({CLEAN_INSTALLMENTS}) WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""
