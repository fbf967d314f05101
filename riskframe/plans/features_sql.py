"""DuckDB SQL for the queries in ``features``."""

from __future__ import annotations

from riskframe.plans.quality_sql import (
    DISTINCT_APPLICATIONS,
    STANDARDIZED,
    cleaned,
    expand_template,
    quantile,
)
from riskframe.sources.schemas import (
    APPLICATION_FEATURES_SCHEMA,
    CATEGORICAL_COLUMNS,
    FINAL_TABLE_SCHEMA,
)

NUMERIC_FEATURES = [
    name for name, dtype in FINAL_TABLE_SCHEMA.items() if dtype == "double"
]

HISTORY_SUMMARIES = {
    "bureau": """
        avg(amt_credit_sum) AS bureau_credit_mean, max(amt_credit_sum) AS bureau_credit_max,
        avg(amt_credit_sum_debt) AS bureau_debt_mean,
        coalesce(sum(amt_credit_sum_debt), 0) AS bureau_debt_total,
        avg(CASE credit_active WHEN 'Active' THEN 1 WHEN 'Closed' THEN 0 END) AS bureau_active_ratio
    """,
    "previous_application": """
        avg(amt_credit) AS prev_credit_mean, max(amt_credit) AS prev_credit_max,
        avg(amt_annuity) AS prev_annuity_mean, avg(days_decision) AS prev_days_decision_mean
    """,
    "installments_payments": """
        avg(if(amt_instalment = 0 AND amt_payment > 0, 'inf'::DOUBLE,
               amt_payment / nullif(amt_instalment, 0))) AS install_payment_ratio_mean,
        avg(days_entry_payment) AS install_payment_delay_mean
    """,
    "credit_card_balance": """
        avg(amt_balance) AS cc_balance_mean, avg(amt_credit_limit_actual) AS cc_limit_mean,
        avg(sk_dpd) AS cc_dpd_mean
    """,
}

AGE_AND_TENURE = """
floor(-days_birth::DOUBLE / 365) AS age_years,
floor(-nullif(days_employed, 365243)::DOUBLE / 365) AS years_employed
"""

AMOUNT_RATIOS = """
amt_credit / nullif(amt_income_total + 1, 0) AS credit_income_ratio,
amt_annuity / nullif(amt_income_total + 1, 0) AS annuity_income_ratio,
amt_annuity / nullif(amt_credit + 1, 0) AS credit_term
"""


def application_features_sql(applications_sql: str) -> str:
    """Build SQL that derives features from cleaned applications."""
    return f"""
    SELECT {", ".join(APPLICATION_FEATURES_SCHEMA)} FROM (
        SELECT *, {AGE_AND_TENURE}, amt_credit / amt_income_total AS credit_income_ratio,
               amt_annuity / amt_income_total AS annuity_income_ratio
        FROM (SELECT * REPLACE (
                  {expand_template(f"{STANDARDIZED} AS $", CATEGORICAL_COLUMNS)},
                  cnt_children::DOUBLE AS cnt_children,
                  if(amt_income_total = 0, 1e-6, amt_income_total) AS amt_income_total)
              FROM ({applications_sql}) WHERE sk_id_curr IS NOT NULL))
    """


def history_summary_sql(table: str, signed_days: bool = False) -> str:
    """Build SQL that aggregates a history table to one row per applicant."""
    return f"""
    SELECT sk_id_curr, {HISTORY_SUMMARIES[table]} FROM ({cleaned(table, signed_days)})
    WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
    """


def joined(applications_sql: str, signed_days: bool = False) -> str:
    """Build SQL that left-joins cleaned application features with the four history aggregates."""
    summary_queries = [
        history_summary_sql(table, signed_days) for table in HISTORY_SUMMARIES
    ]
    joins = expand_template("LEFT JOIN ($) USING (sk_id_curr)", summary_queries, " ")
    return f"SELECT * FROM ({application_features_sql(applications_sql)}) {joins}"


def _repair_ctes(signed_days: bool) -> str:
    return f"""
    WITH joined AS ({joined(cleaned("application_train", signed_days), signed_days)}),
    cells AS (
        SELECT sk_id_curr, feature, x FROM (SELECT * REPLACE (target::DOUBLE AS target) FROM joined)
        UNPIVOT INCLUDE NULLS (x FOR feature IN (target, {", ".join(NUMERIC_FEATURES)}))),
    gaps AS (
        SELECT feature, count(*) AS n_rows, count(*) - count(x) AS n_missing,
               5 * n_missing > 3 * n_rows AS dropped, {quantile("x", 0.5)} AS middle
        FROM cells GROUP BY feature),
    filled AS (
        SELECT sk_id_curr, feature, coalesce(x, if(feature = 'target', floor(middle), middle)) AS x
        FROM cells JOIN gaps USING (feature) WHERE NOT dropped),
    quartiles AS (
        SELECT feature, {quantile("x", 0.25)} AS q1, {quantile("x", 0.75)} AS q3
        FROM filled GROUP BY feature),
    clipped AS (
        SELECT *, if(feature <> 'target' AND isfinite(q1) AND isfinite(q3),
                     least(greatest(x, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)), x) AS y
        FROM filled JOIN quartiles USING (feature))
    """


def _final_table_sql(signed_days: bool) -> str:
    return f"""
    {_repair_ctes(signed_days)},
    finished AS (
        SELECT sk_id_curr, feature,
               if(isfinite(y), y, median(y) FILTER (isfinite(y)) OVER (PARTITION BY feature)) AS z
        FROM clipped),
    numbers AS (
        SELECT sk_id_curr, (max(z) FILTER (feature = 'target'))::INTEGER AS target,
               {expand_template("max(z) FILTER (feature = '$') AS $", NUMERIC_FEATURES)}
        FROM finished GROUP BY sk_id_curr)
    SELECT {", ".join(FINAL_TABLE_SCHEMA)}
    FROM (SELECT sk_id_curr, {", ".join(CATEGORICAL_COLUMNS)} FROM joined)
    LEFT JOIN numbers USING (sk_id_curr)
    """


APPLICATION_FEATURE_ROWS = application_features_sql(cleaned("application_train"))
BUREAU_FEATURES = history_summary_sql("bureau")
PREVIOUS_APPLICATION_FEATURES = history_summary_sql("previous_application")
INSTALLMENT_FEATURES = history_summary_sql("installments_payments")
CARD_FEATURES = history_summary_sql("credit_card_balance")
JOINED_FEATURES = joined(cleaned("application_train"))
JOINED_FEATURES_SIGNED_DAYS = joined(
    cleaned("application_train", True), signed_days=True
)
APPLICATION_FINAL = _final_table_sql(signed_days=False)
APPLICATION_FINAL_SIGNED_DAYS = _final_table_sql(signed_days=True)

FINAL_TABLE_REPORT = f"""
{_repair_ctes(signed_days=False)}
SELECT feature, n_missing / n_rows AS missing_ratio, dropped,
       if(dropped, NULL, middle) AS fill_value, if(dropped, NULL, n_missing) AS n_filled,
       q1, q3, n_capped
FROM gaps LEFT JOIN (
    SELECT feature, q1, q3, count(*) FILTER (x <> y AND abs(x - y) > 1e-6) AS n_capped
    FROM clipped GROUP BY ALL) USING (feature)
WHERE feature <> 'target'
"""

_RATIOS = (
    "credit_income_ratio",
    "annuity_income_ratio",
    "credit_term",
    "employed_to_age",
)

SMOOTHED_RATIOS = f"""
SELECT sk_id_curr, {expand_template("if(isfinite($), $, 0) AS $", _RATIOS)}
FROM (SELECT sk_id_curr, {AMOUNT_RATIOS},
             days_employed / nullif(days_birth::DOUBLE + 1, 0) AS employed_to_age
      FROM ({DISTINCT_APPLICATIONS}))
"""
