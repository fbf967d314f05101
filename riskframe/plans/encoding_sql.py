"""DuckDB SQL for the queries in ``encoding``."""

from __future__ import annotations

from riskframe.plans.intake_sql import CSV_RECORDS, IS_NUMBER, VALIDATED_REQUESTS
from riskframe.plans.quality_sql import DISTINCT_APPLICATIONS, expand_template
from riskframe.sources.requests import TEXT_COLUMNS
from riskframe.sources.schemas import (
    CATEGORICAL_COLUMNS,
    NEW_APPLICATION_SCHEMA,
    NUMERIC_COLUMNS,
)

ZERO_FILLED_NUMBERS = expand_template(
    "if(isfinite($::DOUBLE), $::DOUBLE, 0) AS $", NUMERIC_COLUMNS
)

_SORTED_CODE = "(dense_rank() OVER (ORDER BY coalesce($, 'nan')) - 1)::INTEGER AS $"

LABEL_CODES = f"""
SELECT sk_id_curr, {expand_template(_SORTED_CODE, CATEGORICAL_COLUMNS)} FROM ({DISTINCT_APPLICATIONS})
"""

_FIRST_ID = "if($ IS NULL, NULL, min(sk_id_curr) OVER (PARTITION BY $)) AS first_$"
_FIRST_APPEARANCE_CODE = (
    "if(first_$ IS NULL, -1, dense_rank() OVER (ORDER BY first_$ NULLS LAST) - 1)"
)

FIRST_APPEARANCE_CODES = f"""
SELECT sk_id_curr, {expand_template(f"{_FIRST_APPEARANCE_CODE}::INTEGER AS $", CATEGORICAL_COLUMNS)}
FROM (SELECT sk_id_curr, {expand_template(_FIRST_ID, CATEGORICAL_COLUMNS)} FROM ({DISTINCT_APPLICATIONS}))
"""

REQUEST_INDICATORS = f"""
WITH ones AS (
    SELECT request_id, upper(field) AS field_name, field_name || '_' || category AS indicator_name,
           (dense_rank() OVER (ORDER BY list_position({list(TEXT_COLUMNS)}, field), category) - 1)
               ::INTEGER AS ordinal
    FROM ({VALIDATED_REQUESTS}) UNPIVOT (category FOR field IN ({", ".join(TEXT_COLUMNS)})))
SELECT *, max(ordinal) OVER () + 1 AS n_indicators FROM ones
"""

_SCALED = "coalesce(($ - avg($) OVER ()) / nullif(stddev_pop($) OVER (), 0), 0) AS $"

STANDARDIZED_NUMBERS = f"""
SELECT sk_id_curr, {expand_template(_SCALED, NUMERIC_COLUMNS)}
FROM (SELECT sk_id_curr, {ZERO_FILLED_NUMBERS} FROM ({DISTINCT_APPLICATIONS}))
"""

EXPLANATION_MATRIX = f"""
WITH cells AS (
    SELECT line_id, feature, min(line_id) OVER (PARTITION BY feature, x) AS first_line,
           if({expand_template(IS_NUMBER, ["x"])}, try_cast(trim(x) AS DOUBLE), NULL) AS number
    FROM ({CSV_RECORDS}) UNPIVOT INCLUDE NULLS (x FOR feature IN ({", ".join(NEW_APPLICATION_SCHEMA)}))
    WHERE feature IN (SELECT feature FROM model_features)),
judged AS (
    SELECT *, 2 * count(number) OVER whole > count(*) OVER whole AS mostly_numbers,
           dense_rank() OVER (whole ORDER BY first_line) - 1 AS code
    FROM cells WINDOW whole AS (PARTITION BY feature))
SELECT line_id, feature, if(mostly_numbers, 'numeric', 'coded') AS kind,
       if(mostly_numbers, if(isfinite(number), number, 0), code) AS feature_value
FROM judged
"""
