"""DuckDB SQL for the queries in ``quality``, plus shared SQL fragments."""

from __future__ import annotations

from collections.abc import Iterable

from riskframe.sources.schemas import CATEGORICAL_COLUMNS, SOURCE_SCHEMAS


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``$`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("$", name) for name in names)


def union(queries: Iterable[str]) -> str:
    """Combine the queries with ``UNION ALL``."""
    return " UNION ALL ".join(f"({query})" for query in queries)


def non_blank_rows_sql(table: str) -> str:
    """Build SQL that converts NaN to null and drops all-null rows from a source table."""
    columns = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" if dtype == "double" else name
        for name, dtype in SOURCE_SCHEMAS[table].items()
    )
    any_not_null = expand_template("$ IS NOT NULL", SOURCE_SCHEMAS[table], " OR ")
    return f"SELECT * FROM (SELECT {columns} FROM {table}) WHERE {any_not_null}"


def distinct_rows_sql(table: str) -> str:
    """Build SQL that deduplicates the rows from ``non_blank_rows_sql``."""
    return f"SELECT DISTINCT * FROM ({non_blank_rows_sql(table)})"


def cleaned(table: str, signed_days: bool = False) -> str:
    """Build SQL that drops blank and duplicate rows and sets invalid numeric values to null."""

    def clean_column_expr(name: str, dtype: str) -> str:
        if dtype == "string":
            return name
        allow_negative = "id" in name or (signed_days and name.startswith("days_"))
        return f"if(isfinite({name}::DOUBLE) AND ({allow_negative} OR {name} >= 0), {name}, NULL) AS {name}"

    columns = ", ".join(
        clean_column_expr(name, dtype) for name, dtype in SOURCE_SCHEMAS[table].items()
    )
    return f"SELECT {columns} FROM ({distinct_rows_sql(table)})"


def quantile(expr: str, p: float) -> str:
    """Build a quantile aggregate. Interpolating with an infinite value gives infinity, not NaN."""
    sorted_values = f"list_sort(list({expr}) FILTER ({expr} IS NOT NULL))"
    rank = f"({p}::DOUBLE * (count({expr}) - 1))"
    low, high = (
        f"{sorted_values}[{round_fn}({rank})::BIGINT + 1]"
        for round_fn in ("floor", "ceil")
    )
    return (
        f"if({low} = {high}, {low}, {low} * (1 - {rank} % 1) + {high} * ({rank} % 1))"
    )


_SPACE = r"[\s\v\pZ\x{85}]"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"

STANDARDIZED = f"""
if($ IS NULL, 'Nan', coalesce(array_to_string(list_transform(
    regexp_extract_all(
        regexp_replace($, '^{_SPACE}+|{_SPACE}+\\z', '', 'g'), '[{_CASED}]+|[^{_CASED}]+'),
    lambda run: upper(run[1]) || lower(run[2:])), ''), ''))
"""

DISTINCT_APPLICATIONS = (
    "SELECT DISTINCT * FROM application_train WHERE sk_id_curr IS NOT NULL"
)

LABELLED_APPLICATIONS = f"{DISTINCT_APPLICATIONS} AND target IN (0, 1)"

CLEANING_REPORT = union(f"""
    SELECT '{table}' AS table_name, {len(schema)} AS n_columns, rows_in,
           rows_in - filled AS blank_rows, filled - rows_out AS repeats_removed, rows_out
    FROM (SELECT (SELECT count(*) FROM {table}) AS rows_in,
                 (SELECT count(*) FROM ({non_blank_rows_sql(table)})) AS filled,
                 (SELECT count(*) FROM ({distinct_rows_sql(table)})) AS rows_out)
    """ for table, schema in SOURCE_SCHEMAS.items())

INVALID_VALUES_REPORT = union(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) - count(x) AS n_missing,
           count(*) FILTER (isinf(x)) AS n_infinite,
           count(*) FILTER (isfinite(x) AND x < 0) AS n_negative,
           contains(column_name, 'id') AS exempt,
           n_infinite + if(exempt, 0, n_negative) AS n_blanked
    FROM (SELECT {name}::DOUBLE AS x FROM ({distinct_rows_sql(table)}))
    """
    for table, schema in SOURCE_SCHEMAS.items()
    for name, dtype in schema.items()
    if dtype != "string"
)

MISSING_VALUE_PROFILE = union(f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, n_rows,
           n_rows - n_present AS n_missing, n_missing / nullif(n_rows, 0) AS missing_ratio,
           5 * n_missing > 3 * n_rows AS too_sparse
    FROM (SELECT (SELECT count(*) FROM {table}) AS n_rows,
                 (SELECT count({name}) FROM ({non_blank_rows_sql(table)})) AS n_present)
    """ for table, schema in SOURCE_SCHEMAS.items() for name in schema)

VALID_AMOUNTS = union(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name,
           if(isfinite(x) AND x >= 0, x, NULL) AS amount
    FROM (SELECT {name} AS x FROM {table} UNION ALL SELECT NULL)
    """
    for table, schema in SOURCE_SCHEMAS.items()
    for name in schema
    if name.startswith("amt_")
)

AMOUNT_QUARTILES = f"""
SELECT table_name, column_name, count(amount) AS n_values, quantile_cont(amount, 0.25) AS q1,
       median(amount) AS median, quantile_cont(amount, 0.75) AS q3
FROM ({VALID_AMOUNTS}) GROUP BY ALL
"""

STANDARDIZED_CATEGORIES = union(f"""
    SELECT '{name}' AS column_name, {expand_template(STANDARDIZED, ["spelling"])} AS category,
           sum(n)::BIGINT AS n_rows, count(*) AS n_spellings
    FROM (SELECT {name} AS spelling, count(*) AS n FROM ({DISTINCT_APPLICATIONS}) GROUP BY 1)
    GROUP BY category
    """ for name in CATEGORICAL_COLUMNS)

CLEAN_INSTALLMENTS = cleaned("installments_payments")

_MEDIAN_FILLED = """
if(isfinite($::DOUBLE), $, (SELECT median($::DOUBLE) FROM bureau WHERE isfinite($::DOUBLE))) AS $
"""

FILLED_BUREAU = f"""
SELECT sk_id_curr, sk_id_bureau, coalesce(credit_active, 'Unknown') AS credit_active,
       {expand_template(_MEDIAN_FILLED, ["days_credit", "amt_credit_sum", "amt_credit_sum_debt"])}
FROM ({non_blank_rows_sql("bureau")})
"""

_PAYMENT_AMOUNTS = ("amt_instalment", "amt_payment")
_CAPPED = """
if($ IS NOT NULL AND isfinite($_q1) AND isfinite($_q3),
   least(greatest($, $_q1 - 1.5 * ($_q3 - $_q1)), $_q3 + 1.5 * ($_q3 - $_q1)), $) AS $
"""
_QUARTILES = f"{quantile('$', 0.25)} AS $_q1, {quantile('$', 0.75)} AS $_q3"

CAPPED_PAYMENTS = f"""
WITH payments AS (
    SELECT * REPLACE ({expand_template("if(isnan($), NULL, $) AS $", _PAYMENT_AMOUNTS)})
    FROM installments_payments)
SELECT payments.* REPLACE ({expand_template(_CAPPED, _PAYMENT_AMOUNTS)})
FROM payments, (SELECT {expand_template(_QUARTILES, _PAYMENT_AMOUNTS)} FROM payments)
"""
