"""DuckDB SQL for the queries in ``intake``."""

from __future__ import annotations

from riskframe.plans.quality_sql import expand_template, union
from riskframe.sources.csv_files import MISSING_TOKENS
from riskframe.sources.requests import NUMBER_FIELDS, TEXT_FIELDS
from riskframe.sources.schemas import (
    APPLICATIONS_TABLE,
    CATEGORICAL_COLUMNS,
    NEW_APPLICATION_SCHEMA,
    SOURCE_SCHEMAS,
)

IS_INTEGER = "regexp_full_match($, ' *[+-]?[0-9]+ *')"
IS_NUMBER = r"regexp_full_match($, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')"

_NULL_IF_MISSING = f"if($ IN {MISSING_TOKENS}, NULL, $) AS $"
_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|)'
_RECORD = ",".join([_FIELD] * len(NEW_APPLICATION_SCHEMA))
_UNQUOTED = """if(cut.$ LIKE '"%', replace(cut.$[2:-2], '""', '"'), cut.$) AS $"""

CSV_RECORDS = f"""
SELECT line_id, {expand_template(_NULL_IF_MISSING, NEW_APPLICATION_SCHEMA)}
FROM (SELECT line_id, {expand_template(_UNQUOTED, NEW_APPLICATION_SCHEMA)}
      FROM (SELECT line_id, regexp_extract(line_text, '^{_RECORD}$', {list(NEW_APPLICATION_SCHEMA)}) AS cut
            FROM application_csv WHERE regexp_full_match(line_text, '{_RECORD}')))
WHERE sk_id_curr <> 'SK_ID_CURR'
"""

_NUMBERS = {
    name: dtype for name, dtype in NEW_APPLICATION_SCHEMA.items() if dtype != "string"
}
_TYPED = ", ".join(
    f"try_cast(trim({name}) AS {dtype}) AS {name}" for name, dtype in _NUMBERS.items()
)
_TYPE_MISMATCH_CASES = " ".join(
    f"""WHEN NOT ({expand_template(IS_NUMBER if dtype == "double" else IS_INTEGER, [name])}
                  AND try_cast(trim({name}) AS {dtype}) IS NOT NULL)
             AND {name} IS NOT NULL THEN 'bad_number:{name}'"""
    for name, dtype in _NUMBERS.items()
)

TYPED_CSV_RECORDS = f"""
SELECT * REPLACE ({_TYPED}) FROM ({CSV_RECORDS}) WHERE CASE {_TYPE_MISMATCH_CASES} END IS NULL
"""

REJECTED_CSV_LINES = f"""
SELECT line.*,
       CASE WHEN NOT regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') THEN 'bad_quoting'
            WHEN record.line_id IS NULL THEN 'wrong_field_count' {_TYPE_MISMATCH_CASES} END AS reason
FROM application_csv AS line LEFT JOIN ({CSV_RECORDS}) AS record USING (line_id)
WHERE reason IS NOT NULL AND line_text <> '' AND split_part(line_text, ',', 1) <> 'SK_ID_CURR'
"""

CSV_COLUMN_TYPES = f"WITH records AS ({CSV_RECORDS}) " + union(f"""
    SELECT '{name}' AS column_name, {ordinal} AS ordinal, count(*) - count(x) AS n_missing,
           count(try_cast(trim(x) AS BIGINT)) FILTER ({expand_template(IS_INTEGER, ["x"])}) AS n_integer,
           count(*) FILTER ({expand_template(IS_NUMBER, ["x"])}) - n_integer AS n_decimal,
           count(x) - n_integer - n_decimal AS n_text,
           CASE WHEN n_text > 0 THEN 'string' WHEN n_integer > 0 AND n_decimal = 0 THEN 'bigint'
                ELSE 'double' END AS inferred_type
    FROM (SELECT {name} AS x FROM records)
    """ for ordinal, name in enumerate(NEW_APPLICATION_SCHEMA))

CLEANED_UNTYPED_CELLS = f"""
WITH cells AS (
    SELECT line_id, column_name, ordinal, inferred_type, x,
           if(inferred_type = 'bigint', try_cast(trim(x) AS BIGINT), NULL) AS whole,
           if(inferred_type = 'double', try_cast(trim(x) AS DOUBLE), NULL) AS number,
           if(inferred_type = 'string', x, NULL) AS string_value
    FROM (FROM ({CSV_RECORDS})
          UNPIVOT INCLUDE NULLS (x FOR column_name IN ({", ".join(NEW_APPLICATION_SCHEMA)})))
    JOIN ({CSV_COLUMN_TYPES}) USING (column_name)),
contents AS (
    SELECT line_id, list((whole, number, string_value) ORDER BY ordinal) AS content
    FROM cells GROUP BY line_id HAVING count(x) > 0)
SELECT line_id, column_name, inferred_type,
       if(whole >= 0 OR column_name LIKE '%id%', whole, NULL) AS bigint_value,
       if(isfinite(number) AND (number >= 0 OR column_name LIKE '%id%'), number, NULL)
           AS double_value,
       string_value
FROM cells WHERE line_id IN (SELECT min(line_id) FROM contents GROUP BY content)
"""

_DOUBLES = [
    name
    for name, dtype in SOURCE_SCHEMAS[APPLICATIONS_TABLE].items()
    if dtype == "double"
]

APPLICATIONS_AFTER_CSV_ROUND_TRIP = f"""
SELECT * REPLACE ({expand_template(_NULL_IF_MISSING, CATEGORICAL_COLUMNS)},
                  {expand_template("if(isnan($), NULL, $) AS $", _DOUBLES)})
FROM application_train
"""

_FIELDS = NUMBER_FIELDS + TEXT_FIELDS
_LAST_VALUE = "nullif((arg_max(item, place) FILTER (name = '$'))::VARCHAR, 'null')::JSON AS sent_$"
_NUMBER = r"""
if(regexp_full_match(sent_$ ->> '', '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
   AND isfinite(try_cast(sent_$ ->> '' AS DOUBLE)), try_cast(sent_$ ->> '' AS DOUBLE), NULL) AS $
"""
_TEXT = "if(json_type(sent_$) = 'VARCHAR', sent_$ ->> '', NULL) AS $"

VALIDATED_REQUESTS = f"""
WITH bodies AS (
    SELECT DISTINCT request_id, if(try(json_type(body)) = 'OBJECT', body, NULL) AS object
    FROM api_requests),
members AS (
    SELECT request_id, member.key AS name, member.value AS item, member.id AS place
    FROM bodies, json_each(object) AS member),
typed AS (
    SELECT *, {expand_template(_NUMBER, NUMBER_FIELDS)}, {expand_template(_TEXT, TEXT_FIELDS)}
    FROM bodies
    LEFT JOIN (SELECT request_id, {expand_template(_LAST_VALUE, _FIELDS)} FROM members GROUP BY request_id)
    USING (request_id)),
faults AS (
    SELECT *, CASE {expand_template("WHEN sent_$ IS NULL THEN '$'", _FIELDS, " ")} END AS lacking,
           CASE {expand_template("WHEN $ IS NULL THEN '$'", _FIELDS, " ")} END AS mistyped
    FROM typed)
SELECT request_id,
       CASE WHEN object IS NULL THEN 'malformed' WHEN lacking IS NOT NULL THEN 'missing_field'
            WHEN mistyped IS NOT NULL THEN 'wrong_type' ELSE 'ok' END AS status,
       if(object IS NULL, NULL, coalesce(lacking, mistyped)) AS bad_field,
       {expand_template("if(status = 'ok', $, NULL) AS $", map(str.lower, _FIELDS))}
FROM faults
"""
