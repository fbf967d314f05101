from itertools import product

import pytest

from riskframe.operators.cleaning import AuditedCleaning
from riskframe.sources import csv_lines
from riskframe.sources.csv_files import MISSING_TOKENS
from riskframe.sources.inference import infer_column_types
from riskframe.sources.schemas import CSV_LINES_SCHEMA
from riskframe.sources.tables import read_source, read_table, write_table
from tests.support import INF, NAN, make_df, collect_sorted_tuples, read_output_table

SCHEMA = {"id": "bigint", "name": "string", "amount": "double"}

# Synthetic lines, some deliberately malformed: line -> expected record or rejection reason.
LINES = {
    "1,plain,2.5": (1, "plain", 2.5),
    ' +2 ," a, ""b"" ","-1e3"': (2, ' a, "b" ', -1000.0),
    '3,5" disk,': (3, '5" disk', None),
    'NA,"null",#N/A N/A': (None, None, None),
    ",,": (None, None, None),
    "4,Nan,nan": (4, "Nan", None),
    "5, NA,0": (5, " NA", 0.0),
    "6,a\\,1": (6, "a\\", 1.0),
    "7,short": "wrong_field_count",
    "8,long,1,": "wrong_field_count",
    " ": "wrong_field_count",
    '9,"open,1': "bad_quoting",
    '9,"open"",1': "bad_quoting",
    "1.0,x,1": "bad_number:id",
    "9223372036854775808,x,1": "bad_number:id",
    "10,x,plenty": "bad_number:amount",
    "10,x,Infinity": "bad_number:amount",
    "10,x, ": "bad_number:amount",
}


def make_lines_df(spark, lines):
    return make_df(
        spark,
        [(line_id, "a.csv", line) for line_id, line in enumerate(lines)],
        **CSV_LINES_SCHEMA,
    )


def round_trip(spark, rows, output_dir, **options):
    write_table(make_df(spark, rows, **SCHEMA), str(output_dir), "t", "csv")
    return collect_sorted_tuples(
        read_table(spark, str(output_dir), "t", SCHEMA, **options)
    )


def test_lines_are_parsed_or_quarantined(spark, tmp_path):
    lines_df = make_lines_df(spark, [*LINES, "", "ID,NAME,AMOUNT", '"ID",other'])
    accepted = csv_lines.parse_and_quarantine(lines_df, SCHEMA, str(tmp_path)).collect()
    rejected = read_output_table(tmp_path, "rejected_lines")
    records_by_line = {
        [*LINES][line_id]: tuple(record) for line_id, *record in accepted
    }
    assert records_by_line | dict(zip(rejected.line_text, rejected.reason)) == LINES
    assert set(rejected.file_name) == {"a.csv"}


def test_line_ids_follow_file_order_across_input_splits(spark, tmp_path):
    lines = [f"{i * 7919 % 1000},é" for i in range(600)]
    (tmp_path / "a.csv").write_text("\r\n".join(lines[:200]))
    (tmp_path / "b.csv").write_text("\n".join(lines[200:]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    assert collect_sorted_tuples(csv_lines.read_text_lines(session, str(tmp_path))) == [
        (line_id, "a.csv" if line_id < 200 else "b.csv", line)
        for line_id, line in enumerate(lines)
    ]


def test_long_fields_are_not_truncated(spark):
    field = 'ab,"' * 100_000
    line = '1,"' + field.replace('"', '""') + '",2'
    parsed_df = csv_lines.parse_lines(make_lines_df(spark, [line]), SCHEMA)
    assert collect_sorted_tuples(csv_lines.get_valid_records(parsed_df)) == [
        (0, 1, field, 2.0)
    ]


def test_type_inference_uses_all_values(spark):
    split_df = csv_lines.split_lines(
        make_lines_df(spark, ["1,1,1,", f"NA,{2**63},x,"]), "abcd"
    )
    assert collect_sorted_tuples(
        infer_column_types(csv_lines.get_valid_records(split_df), "abcd")
    ) == [
        ("a", 0, 1, 1, 0, 0, "bigint"),
        ("b", 1, 0, 1, 1, 0, "double"),
        ("c", 2, 0, 1, 0, 1, "string"),
        ("d", 3, 2, 0, 0, 0, "double"),
    ]


def test_round_trip_preserves_rows_precision_and_text(spark, tmp_path):
    preserved_rows = [
        (-(2**63), " padded\t", 0.1 + 0.2),
        (1, "one\rtwo\r\nthree\nfour", 5e-324),
        (2, '"quoted", back\\slash\\', -INF),
        (2, '"quoted", back\\slash\\', -INF),
        (3, "#﻿厨师😀\0", 1.7976931348623157e308),
        (4, '"', INF),
        (None, None, None),
    ]
    na_rows = [(None, token, NAN) for token in MISSING_TOKENS]
    assert round_trip(spark, preserved_rows + na_rows, tmp_path) == preserved_rows + [
        preserved_rows[-1]
    ] * len(na_rows)


def test_round_trip_preserves_special_character_combinations(spark, tmp_path):
    texts = [
        "".join(chars)
        for n in (1, 2, 3, 4)
        for chars in product('a ,"\\\r\n\t\0', repeat=n)
    ]
    rows = [(i, text, None) for i, text in enumerate(texts)]
    assert set(round_trip(spark, rows, tmp_path)) ^ set(rows) == set()


def test_verbatim_columns_preserve_missing_value_tokens(spark, tmp_path):
    rows = [(1, "None", 1.0), (2, "", 1.0)]
    assert round_trip(spark, rows, tmp_path, verbatim=["name"]) == rows


def test_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(
        b"AMOUNT,Extra,ID,NAME\r\ninf,x,3.0,NA\r\nn/a,,4,b\r\n"
    )
    df = read_table(spark, str(tmp_path), "t", SCHEMA)
    assert df.columns == ["amount", "extra", "id", "name"]
    assert collect_sorted_tuples(df) == [(INF, "x", 3, None), (None, None, 4, "b")]


@pytest.mark.parametrize(
    ("name", "multiline", "is_split"),
    [
        ("installments_payments", True, True),
        ("bureau", False, True),
        ("bureau", True, False),
    ],
)
def test_large_file_is_split_unless_records_may_be_multiline(
    spark, tiny_data, tmp_path, name, multiline, is_split
):
    (source_pdf := read_output_table(tiny_data, name)).to_csv(
        tmp_path / f"{name}.csv", index=False
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    source_df = read_source(session, str(tmp_path), name, multiline)
    partition_ids = collect_sorted_tuples(source_df.selectExpr("spark_partition_id()"))
    assert (len(partition_ids), len(set(partition_ids)) > 2) == (
        len(source_pdf),
        is_split,
    )


def test_undeclared_numeric_columns_are_inferred_cleaned_and_reported(spark, tmp_path):
    header = "SK_ID_CURR,AMT_BALANCE,AMT_CREDIT_LIMIT_ACTUAL,SK_DPD,Fee,Note\n"
    records = "1,5,9,0,1,x\n1,5,9,0,1.0,x\n2,5,9,0,-3,-3\n3,5,9,0,NA,\n"
    (tmp_path / "credit_card_balance.csv").write_text(header + records)
    audit = AuditedCleaning(read_source(spark, str(tmp_path), "credit_card_balance"))
    assert [row[-2:] for row in collect_sorted_tuples(audit.cleaned)] == [
        (1.0, "x"),
        (None, "-3"),
        (None, None),
    ]
    assert audit.figures()["negatives_nulled"] == {"fee": 1}
