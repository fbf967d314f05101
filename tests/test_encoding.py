import numpy as np
import pandas as pd
import pytest

from riskframe.operators import encoding, scaling
from riskframe.operators.encoding import MAX_HEAD_VALUE_BYTES, MAX_HEAD_VALUES, CodeBook
from riskframe.plans.encoding import standard_scale_features
from tests.support import derive_tables, make_df, collect_sorted_tuples


def make_strings_df(spark, values):
    return make_df(spark, enumerate(values), id="bigint", s="string")


def codes(df):
    return [code for _, code in collect_sorted_tuples(df)]


def test_label_encode_orders_by_unicode_code_point(spark):
    encoded_df, _ = encoding.label_encode(
        make_strings_df(spark, ["b", "a", "B", None, "nan", "😀", "ｚ", ""]), "id"
    )
    assert codes(encoded_df) == [3, 2, 1, 4, 4, 6, 5, 0]


def test_factorize_uses_key_order_not_row_order(spark):
    df = make_strings_df(spark, ["b", "a", None, "b"]).orderBy("s")
    assert codes(encoding.factorize(df, ["s"], "id")) == [0, 1, -1, 0]


def test_unseen_category_gets_next_code(spark):
    codebook = CodeBook.from_lists(spark, {"s": ["M", "F"]})
    assert codes(
        codebook.encode(make_strings_df(spark, ["F", "f", None, "M"]), ["s"], "id")
    ) == [1, 2, None, 0]


def test_long_values_are_compared_without_truncation(spark):
    long_prefix = "x" * MAX_HEAD_VALUE_BYTES
    encoded_df, codebook = encoding.label_encode(
        make_strings_df(spark, [long_prefix + "b", "y", long_prefix + "a", "a"]), "id"
    )
    assert codebook.has_rare_values("s")
    assert codes(encoded_df) == [2, 3, 1, 0]


@pytest.mark.usefixtures("uncoalesced")
def test_high_cardinality_columns_are_encoded_via_join(spark, tmp_path):
    df = spark.range(3 * MAX_HEAD_VALUES).selectExpr(
        "id",
        "IF(id % 3 = 0, 'common', string(hash(id))) AS free",
        "string(id % 2) AS flag",
        "IF(id % 5 = 0, NULL, string(id * 7 % 5000)) AS gappy",
    )
    columns = df.columns[1:]
    expected = (
        df.toPandas().set_index("id").apply(lambda values: pd.factorize(values)[0])
    )

    CodeBook.first_appearance(df, columns, "id").table.write.parquet(
        str(tmp_path / "codes")
    )
    codebook = CodeBook.load(spark, str(tmp_path / "codes"))
    assert sum(map(len, codebook.head.values())) == MAX_HEAD_VALUES
    assert "common" in codebook.head["free"]
    assert (codebook.listed("flag", 10), codebook.listed("free", 10)) == (
        ["0", "1"],
        None,
    )
    assert len(codebook.listed("free", 10**6)) == codebook.size("free")
    actual = (
        codebook.encode(df, columns, "id")
        .fillna(-1)
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    assert actual.values.tolist() == expected.values.tolist()


def test_one_hot_indexes_indicators_by_column_then_value(spark):
    df = make_df(
        spark, [(1, "b", "b"), (2, "a", None)], id="int", y="string", x="string"
    )
    assert collect_sorted_tuples(encoding.one_hot(df, ["y", "x"], "id")) == [
        (1, "x", "x_b", 2, 3),
        (1, "y", "y_b", 1, 3),
        (2, "y", "y_a", 0, 3),
    ]


def test_coerce_numeric_parses_only_mostly_numeric_columns(spark):
    rows = [(1, "7", "7"), (2, "1e999", "8"), (3, " 2.5", None), (4, "many", "")]
    df = make_df(spark, rows, id="int", most="string", half="string")
    numeric_df, encoded_columns = encoding.coerce_numeric(df, ["most", "half"], "id")
    assert encoded_columns == ["half"]
    assert collect_sorted_tuples(numeric_df) == [
        (1, 7, 0),
        (2, 0, 1),
        (3, 2.5, 2),
        (4, 0, 3),
    ]


def test_saved_scales_use_population_stddev(spark, tmp_path):
    df = make_df(
        spark, [(1.0, 0.1), (2.0, 0.1), (4.0, 0.1)], x="double", constant="double"
    )
    scaling.save_scales(
        spark, scaling.fit_scales(df, df.columns), str(tmp_path / "scales")
    )
    scales = scaling.load_scales(spark, str(tmp_path / "scales"))
    x, constant = np.transpose(collect_sorted_tuples(scaling.apply_scales(df, scales)))
    assert x == pytest.approx((np.array([1, 2, 4]) - 7 / 3) / np.std([1, 2, 4]))
    assert not constant.any()
    assert scaling.apply_scales(df.select("x"), scales).columns == ["x"]


def test_constant_columns_scale_to_exactly_zero_across_partitions(spark):
    random_values = np.random.default_rng(0).uniform(0, 1e6, 60).round(2).tolist()
    constants = {f"c{i}": value for i, value in enumerate(random_values)}
    df = spark.range(2003, numPartitions=16)
    df = df.selectExpr(*[f"{value}D AS {name}" for name, value in constants.items()])
    scales = scaling.fit_scales(df, df.columns)
    assert scales == {name: (value, 1) for name, value in constants.items()}
    assert not np.any(collect_sorted_tuples(scaling.apply_scales(df, scales)))


def test_constant_amount_is_standardized_to_zero(spark, data, tmp_path, uncoalesced):
    def with_constant_annuity(table):
        return table.drop("amt_annuity").append_column(
            "amt_annuity", [[256398.99] * len(table)]
        )

    source_dir = derive_tables(data, tmp_path, application_train=with_constant_annuity)
    scaled_df = standard_scale_features(spark, source_dir)
    assert collect_sorted_tuples(scaled_df.select("amt_annuity").distinct()) == [(0,)]
