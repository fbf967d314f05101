"""Credit risk features derived from applications and the four applicant history tables.

All functions take cleaned tables (see ``cleaning``).
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from riskframe.functions.numbers import ratio, smoothed_ratio, years_ago
from riskframe.functions.sql import literal, alias_expressions, quote_identifier
from riskframe.functions.text import map_values, standardize_all
from riskframe.operators.frames import with_columns
from riskframe.operators.summaries import Aggregation, aggregate_by_key
from riskframe.sources.schemas import (
    APPLICATION_FEATURES_SCHEMA,
    APPLICATIONS_TABLE,
    CATEGORICAL_COLUMNS,
    KEY,
)

# The days_employed sentinel for "not employed", and the replacement value for zero income.
NOT_EMPLOYED_SENTINEL = 365243
MIN_INCOME = 1e-6

# Ratio features used to train tuned models, as name -> (numerator, denominator).
AMOUNT_RATIOS = {
    "credit_income_ratio": ("amt_credit", "amt_income_total"),
    "annuity_income_ratio": ("amt_annuity", "amt_income_total"),
    "credit_term": ("amt_annuity", "amt_credit"),
}
TRAINING_RATIOS = {**AMOUNT_RATIOS, "employed_to_age": ("days_employed", "days_birth")}

AGE_AND_TENURE = {
    "age_years": years_ago("days_birth"),
    "years_employed": years_ago(f"nullif(days_employed, {NOT_EMPLOYED_SENTINEL})"),
}

_IS_ACTIVE = map_values("credit_active", {"Active": 1.0, "Closed": 0.0})

# Per-applicant aggregations for each history table.
HISTORY_AGGREGATIONS = {
    "bureau": {
        "bureau_credit_mean": Aggregation("mean", "amt_credit_sum"),
        "bureau_credit_max": Aggregation("max", "amt_credit_sum"),
        "bureau_debt_mean": Aggregation("mean", "amt_credit_sum_debt"),
        "bureau_debt_total": Aggregation("sum", "amt_credit_sum_debt"),
        "bureau_active_ratio": Aggregation("mean", _IS_ACTIVE),
    },
    "previous_application": {
        "prev_credit_mean": Aggregation("mean", "amt_credit"),
        "prev_credit_max": Aggregation("max", "amt_credit"),
        "prev_annuity_mean": Aggregation("mean", "amt_annuity"),
        "prev_days_decision_mean": Aggregation("mean", "days_decision"),
    },
    "installments_payments": {
        "install_payment_ratio_mean": Aggregation(
            "mean", ratio("amt_payment", "amt_instalment")
        ),
        "install_payment_delay_mean": Aggregation("mean", "days_entry_payment"),
    },
    "credit_card_balance": {
        "cc_balance_mean": Aggregation("mean", "amt_balance"),
        "cc_limit_mean": Aggregation("mean", "amt_credit_limit_actual"),
        "cc_dpd_mean": Aggregation("mean", "sk_dpd"),
    },
}

log = logging.getLogger(__name__)


def build_history_features(history_df: DataFrame, table_name: str) -> DataFrame:
    """Aggregate the history table ``table_name`` to one row per applicant."""
    return aggregate_by_key(history_df, KEY, HISTORY_AGGREGATIONS[table_name])


def build_application_features(
    applications_df: DataFrame, keep_cols: Iterable[str] = ()
) -> DataFrame:
    """Standardise categorical columns and derive age, tenure and income ratios.

    Rows with a null id are dropped. The target is optional. Columns in ``keep_cols`` pass through.
    """
    income = f"IF(amt_income_total = 0, {literal(MIN_INCOME)}, amt_income_total)"
    exprs = {
        **{name: quote_identifier(name) for name in applications_df.columns},
        **{name: f"_categories[{i}]" for i, name in enumerate(CATEGORICAL_COLUMNS)},
        **AGE_AND_TENURE,
        "cnt_children": "double(cnt_children)",
        "amt_income_total": income,
        "credit_income_ratio": f"try_divide(amt_credit, {income})",
        "annuity_income_ratio": f"try_divide(amt_annuity, {income})",
    }
    output_exprs = {
        name: exprs[name]
        for name in (*APPLICATION_FEATURES_SCHEMA, *keep_cols)
        if name in exprs
    }
    standardized_df = with_columns(
        applications_df, {"_categories": standardize_all(CATEGORICAL_COLUMNS)}
    )
    return standardized_df.where(f"{KEY} IS NOT NULL").selectExpr(
        *alias_expressions(output_exprs)
    )


def join_features(
    tables: Mapping[str, DataFrame], keep_cols: Iterable[str] = ()
) -> DataFrame:
    """Left-join application features to the four history aggregates; missing history is null.

    Every side has one row per id and the aggregates are already partitioned by the join key, so
    the joins have no skew and only shuffle the applications.
    """
    joined_df = build_application_features(tables[APPLICATIONS_TABLE], keep_cols)
    for name in HISTORY_AGGREGATIONS:
        joined_df = joined_df.join(
            build_history_features(tables[name], name), KEY, "left"
        )
    return joined_df


def find_unavailable_ratios(
    df: DataFrame, ratios: Mapping[str, tuple[str, str]] = TRAINING_RATIOS
) -> list[str]:
    """Return the names of ratios whose numerator or denominator column is missing from ``df``."""
    return [
        name
        for name, operands in ratios.items()
        if not set(operands) <= set(df.columns)
    ]


def with_smoothed_ratios(
    df: DataFrame, ratios: Mapping[str, tuple[str, str]] = TRAINING_RATIOS
) -> DataFrame:
    """Add or replace each ratio, null if non-finite. Log and skip ratios with missing columns."""
    skipped = find_unavailable_ratios(df, ratios)
    for name in skipped:
        log.warning("skipping %s: it needs the columns %s and %s", name, *ratios[name])
    ratio_exprs = {
        name: smoothed_ratio(*ratios[name]) for name in ratios if name not in skipped
    }
    return with_columns(df, ratio_exprs)
