"""Schemas of the tables that the jobs read and write, as column name -> Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from riskframe.functions.sql import quote_identifier

Schema = Mapping[str, str]

KEY = "sk_id_curr"
LABEL = "target"

_APPLICANT_FIELDS = {
    "code_gender": "string",
    "flag_own_car": "string",
    "flag_own_realty": "string",
    "cnt_children": "int",
    "amt_income_total": "double",
    "amt_credit": "double",
    "amt_annuity": "double",
    "amt_goods_price": "double",
    "name_education_type": "string",
    "name_family_status": "string",
    "name_housing_type": "string",
    "occupation_type": "string",
}
_DAY_FIELDS = {"days_birth": "int", "days_employed": "int"}

CATEGORICAL_COLUMNS = tuple(
    name for name, dtype in _APPLICANT_FIELDS.items() if dtype == "string"
)
NUMERIC_COLUMNS = tuple(
    name for name in _APPLICANT_FIELDS | _DAY_FIELDS if name not in CATEGORICAL_COLUMNS
)

NEW_APPLICATION_SCHEMA = {KEY: "bigint", **_APPLICANT_FIELDS, **_DAY_FIELDS}

APPLICATIONS_TABLE = "application_train"
SOURCE_SCHEMAS = {
    APPLICATIONS_TABLE: {
        KEY: "bigint",
        LABEL: "int",
        **_APPLICANT_FIELDS,
        **_DAY_FIELDS,
        "days_id_publish": "int",
        "own_car_age": "double",
        "ext_risk_1": "double",
        "ext_risk_2": "double",
        "ext_risk_3": "double",
    },
    "bureau": {
        KEY: "bigint",
        "sk_id_bureau": "bigint",
        "credit_active": "string",
        "days_credit": "int",
        "amt_credit_sum": "double",
        "amt_credit_sum_debt": "double",
    },
    "previous_application": {
        KEY: "bigint",
        "sk_id_prev": "bigint",
        "name_contract_status": "string",
        "amt_credit": "double",
        "amt_annuity": "double",
        "days_decision": "int",
    },
    "installments_payments": {
        KEY: "bigint",
        "sk_id_prev": "bigint",
        "num_instalment_number": "int",
        "days_instalment": "int",
        "days_entry_payment": "double",
        "amt_instalment": "double",
        "amt_payment": "double",
    },
    "credit_card_balance": {
        KEY: "bigint",
        "sk_id_card": "bigint",
        "months_balance": "int",
        "amt_balance": "double",
        "amt_credit_limit_actual": "double",
        "sk_dpd": "int",
    },
}

# Source columns not used by any feature. They only distinguish rows, so a source may omit them.
OPTIONAL_COLUMNS = frozenset(
    {
        "days_id_publish",
        "own_car_age",
        "ext_risk_1",
        "ext_risk_2",
        "ext_risk_3",
        "sk_id_bureau",
        "days_credit",
        "sk_id_prev",
        "name_contract_status",
        "num_instalment_number",
        "days_instalment",
        "sk_id_card",
        "months_balance",
    }
)

CSV_LINES_SCHEMA = {"line_id": "bigint", "file_name": "string", "line_text": "string"}
REQUEST_LOG_SCHEMA = {
    "request_id": "bigint",
    "sent_at": "timestamp_ntz",
    "body": "string",
}

APPLICATION_FEATURES_SCHEMA = {
    KEY: "bigint",
    LABEL: "int",
    **_APPLICANT_FIELDS,
    "cnt_children": "double",
    "age_years": "double",
    "years_employed": "double",
    "credit_income_ratio": "double",
    "annuity_income_ratio": "double",
}

FINAL_TABLE_SCHEMA = {
    **APPLICATION_FEATURES_SCHEMA,
    "bureau_credit_mean": "double",
    "bureau_credit_max": "double",
    "bureau_debt_mean": "double",
    "bureau_debt_total": "double",
    "bureau_active_ratio": "double",
    "prev_credit_mean": "double",
    "prev_credit_max": "double",
    "prev_annuity_mean": "double",
    "prev_days_decision_mean": "double",
    "install_payment_ratio_mean": "double",
    "install_payment_delay_mean": "double",
    "cc_balance_mean": "double",
    "cc_limit_mean": "double",
    "cc_dpd_mean": "double",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in schema.items()
    )


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns in order, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *[
            f"CAST({quote_identifier(name) if name in existing_columns else 'NULL'} AS {dtype}) AS {quote_identifier(name)}"
            for name, dtype in schema.items()
        ]
    )


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return _columns_of_type(df, NumericType)


def float_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can hold NaN and infinities."""
    return _columns_of_type(df, DoubleType, FloatType)


def string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return _columns_of_type(df, StringType)


def _columns_of_type(df: DataFrame, *dtypes: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, dtypes)]
