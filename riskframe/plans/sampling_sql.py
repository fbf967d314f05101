"""DuckDB SQL for the queries in ``sampling`` that do not use random sampling."""

from __future__ import annotations

from riskframe.plans.encoding_sql import ZERO_FILLED_NUMBERS
from riskframe.plans.quality_sql import LABELLED_APPLICATIONS, expand_template
from riskframe.sources.schemas import NUMERIC_COLUMNS

CLASS_BALANCE = f"""
SELECT target, n_rows, n_rows / sum(n_rows) OVER () AS share,
       sum(n_rows) OVER () / (count(*) OVER () * n_rows) AS balanced_weight
FROM (SELECT target, count(*) AS n_rows FROM ({LABELLED_APPLICATIONS}) GROUP BY target)
"""

VECTORS = (
    f"SELECT sk_id_curr, target, {ZERO_FILLED_NUMBERS} FROM ({LABELLED_APPLICATIONS})"
)

MINORITY_NEIGHBORS = f"""
WITH minority AS (
    SELECT * FROM ({VECTORS})
    WHERE target = (SELECT (2 * sum(target) <= count(*))::INTEGER FROM ({VECTORS}))),
pairs AS (
    SELECT a.sk_id_curr, b.sk_id_curr AS neighbor_id,
           sqrt({expand_template("(a.$ - b.$) * (a.$ - b.$)", NUMERIC_COLUMNS, " + ")}) AS distance
    FROM minority AS a JOIN minority AS b ON a.sk_id_curr <> b.sk_id_curr)
SELECT sk_id_curr, (row_number() OVER nearest_first)::INTEGER AS neighbor_rank,
       neighbor_id, distance
FROM pairs WINDOW nearest_first AS (PARTITION BY sk_id_curr ORDER BY distance, neighbor_id)
QUALIFY neighbor_rank <= 5
"""
