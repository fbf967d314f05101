"""Small synthetic test tables in which nearly every value is an edge case."""

import json
import random

import pyarrow as pa
from riskframe.sources.schemas import APPLICATIONS_TABLE, SOURCE_SCHEMAS
from tests.support import INF, NAN, derive_tables

IDS = [-(2**63), -7, 0, *range(1, 27), 2**53, 2**53 + 1, 2**63 - 1]
EDGE_CASE_VALUES = {
    "bigint": [None, -1, 0, 2**62],
    "int": [None, -(2**31), -731, -1, 0, 0, 1, 2, 400, 365243, 2**31 - 1],
    "double": [
        None,
        NAN,
        INF,
        -INF,
        -1.0,
        -0.0,
        0.0,
        0.0,
        0.3,
        0.5,
        1.0,
        7.0,
        9e3,
        5e4,
        2e5,
        1e15,
    ],
    "string": [
        None,
        "",
        " ",
        "nan",
        "NA",
        "None",
        "Active",
        "Closed",
        " f",
        "F",
        'a,"b"\n',
        "ж-я",
    ],
}
CSV_FIELDS = {
    "bigint": ["", "1", "2", "3", " +4", "-7", "99"],
    "int": ["NA", "-1", "0", '"3"', "-9000", "365243"],
    "double": ["null", "0", "-1", "1e999", "52000.5", " 7E3 "],
    "string": ["", '""', "Nan", " f", "M", '"wedded"', '"a,""b"""'],
}


def write_learnable_tables(edge_case_dir, output_dir):
    """Write the edge-case tables with 600 applications where a large credit amount predicts default."""
    rng = random.Random(1)

    def make_application(application_id):
        row = {
            name: rng.choice(EDGE_CASE_VALUES[dtype])
            for name, dtype in SOURCE_SCHEMAS[APPLICATIONS_TABLE].items()
        }
        credit_amount = rng.uniform(1e4, 1e5)
        defaulted = rng.random() < (0.9 if credit_amount > 8.5e4 else 0.01)
        row |= {
            "sk_id_curr": application_id,
            "target": None if application_id % 50 == 0 else int(defaulted),
        }
        return row if application_id % 40 == 0 else row | {"amt_credit": credit_amount}

    rows = list(map(make_application, range(600)))
    return derive_tables(
        edge_case_dir, output_dir, application_train=_replace([*rows, *rows[::7], {}])
    )


def write_empty_tables(model_dir, output_dir):
    """Write a dataset with the stored model from ``model_dir`` and otherwise empty tables."""
    overrides = dict.fromkeys(
        [*SOURCE_SCHEMAS, "application_csv", "api_requests"], _replace([])
    )
    return derive_tables(model_dir, output_dir, **overrides)


def _replace(rows):
    return lambda table: pa.Table.from_pylist(rows, table.schema)
