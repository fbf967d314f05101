import os
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from riskframe.kernels.predictors import Linear
from riskframe.models import release as releases
from riskframe.models.preparation import Preprocessor
from riskframe.models.release import (
    LOGISTIC_TABLE,
    TREES_TABLE,
    ModelRelease,
    load_release,
)
from riskframe.operators import prefilter
from riskframe.session import run_concurrently
from riskframe.sources import scratch
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.tables import read_table, materialize_to_parquet, write_table
from riskframe.sources.versions import new_version
from tests.support import INF, derive_tables, make_df, collect_sorted_tuples


def publish_version(spark, location, n_rows, fail=False):
    with new_version(spark, str(location)) as version_dir:
        write_table(spark.range(n_rows), version_dir, "t")
        if fail:
            raise InterruptedError


def test_rerun_replaces_output_and_interrupted_run_is_not_visible(spark, tmp_path):
    publish_version(spark, tmp_path, 5)
    with pytest.raises(InterruptedError):
        publish_version(spark, tmp_path, 9, fail=True)
    assert read_table(spark, str(tmp_path), "t", {"id": "bigint"}).count() == 5
    publish_version(spark, tmp_path, 2)
    assert read_table(spark, str(tmp_path), "t", {"id": "bigint"}).count() == 2


def test_read_table_applies_declared_schema(spark, tmp_path):
    write_table(make_df(spark, [(1, 2)], ID="int", Amount="int"), str(tmp_path), "t")
    df = read_table(spark, str(tmp_path), "t", {"id": "bigint", "amount": "double"})
    assert (df.dtypes, collect_sorted_tuples(df)) == (
        [("id", "bigint"), ("amount", "double")],
        [(1, 2.0)],
    )


def test_upserts_keep_latest_row_across_compactions(spark, tmp_path):
    schema = {"k": "int", "v": "string"}
    table = KeyedTable(spark, str(tmp_path), schema, "k", max_versions=3)
    expected = {}
    assert collect_sorted_tuples(table.read()) == []
    for changes in (
        {1: "a", 2: "b"},
        {2: None, 3: "c"},
        {2: None, 3: "c"},
        {},
        {1: "d"},
        {3: "e"},
    ):
        table.upsert(make_df(spark, changes.items(), **schema))
        expected |= changes
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), {"k": "bigint", "v": "bigint"}, "k", max_versions=3
    )
    table.upsert(spark.range(5000).selectExpr("id AS k", "xxhash64(id) AS v"))
    for key in range(4):
        table.upsert(make_df(spark, [(key, 0)], k="bigint", v="bigint"))
    assert [
        len(pq.read_table(version_dir)) for version_dir in sorted(tmp_path.iterdir())
    ][::7] == [5000, 4]
    assert tuple(table.read().selectExpr("count(*)", "count_if(v = 0)").first()) == (
        5000,
        4,
    )


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_dir(spark, "x")


def test_scratch_scope_removes_only_its_own_tables_even_on_failure(spark):
    def list_scratch_tables():
        names = os.listdir(scratch.get_shared_dir(spark).removeprefix("file:"))
        return {name.split("-")[1] for name in names if name.startswith("scoped-")}

    existing_df = materialize_to_parquet(spark.range(3), "scoped-earlier")
    with pytest.raises(InterruptedError), scratch.scratch_scope(spark):
        run_concurrently(
            spark, [partial(materialize_to_parquet, existing_df, "scoped-threaded")]
        )
        with scratch.scratch_scope(spark):
            materialize_to_parquet(existing_df, "scoped-inner")
            scratch.new_scratch_dir(spark, "scoped-unused")
        assert list_scratch_tables() == {"earlier", "threaded"}
        raise InterruptedError
    assert list_scratch_tables() == {"earlier"}
    assert existing_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("n_words", "at_most"), [(prefilter.N_WORDS, 1010), (2, 50_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, n_words, at_most
):
    monkeypatch.setattr(prefilter, "N_WORDS", n_words)
    large_df = spark.range(50_000).selectExpr("id", "nullif(id % 3, 0) AS x")
    small_df = large_df.where("id % 50 = 0")
    candidate_rows = collect_sorted_tuples(
        prefilter.apply_bloom_filter(large_df, small_df, ["id", "x"])
    )
    assert set(collect_sorted_tuples(small_df)) <= set(candidate_rows)
    assert len(candidate_rows) <= at_most


def test_release_round_trip_preserves_predictions(spark, data, tmp_path):
    original = load_release(spark, data, [TREES_TABLE, LOGISTIC_TABLE])
    original.save(spark, str(tmp_path))
    reloaded = load_release(spark, str(tmp_path), [TREES_TABLE, LOGISTIC_TABLE])
    inputs = np.random.default_rng(0).normal(
        size=(500, len(original.preparation.names))
    )
    np.testing.assert_array_equal(
        reloaded.boosted.margins(inputs), original.boosted.margins(inputs)
    )
    assert reloaded.logistic == original.logistic
    assert reloaded.preparation.features == original.preparation.features
    assert reloaded.preparation.codes.head == original.preparation.codes.head


def test_saved_release_handles_missing_values_and_unseen_categories_as_in_training(
    spark, tmp_path
):
    schema = {"sk_id_curr": "bigint", "job": "string", "pay": "double"}
    training_df = make_df(spark, [(1, "z", 4.0), (2, None, None)], **schema)
    preprocessor = Preprocessor.fit(training_df)
    preprocessor = preprocessor.standardized(preprocessor.numeric(training_df), ["pay"])
    ModelRelease(preprocessor, logistic=Linear(0.0, {1: 1.0})).save(
        spark, str(tmp_path)
    )

    reloaded = load_release(spark, str(tmp_path), [LOGISTIC_TABLE]).preparation
    scoring_df = make_df(
        spark, [(1, "z", 6.0), (2, None, INF), (3, "new", None)], **schema
    )
    assert collect_sorted_tuples(
        reloaded.as_trained(scoring_df).select("sk_id_curr", "model_inputs", "n_unseen")
    ) == [
        (1, [1, 2], 0),
        (2, [0, -1], 0),
        (3, [2, -1], 1),
    ]


def test_categorical_features_are_never_saved_with_empty_categories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(releases, "MAX_TABLE_BYTES", 1_000_000)
    exprs = (
        "string(id) AS many",
        "repeat(string(id % 3), 100000) AS huge",
        "double(id) AS pay",
    )
    preprocessor = Preprocessor.fit(
        spark.range(5000).selectExpr("id AS sk_id_curr", *exprs)
    )
    ModelRelease(preprocessor).save(spark, str(tmp_path))
    features_df = releases.read_model_table(
        spark, str(tmp_path), releases.FEATURES_TABLE
    )
    assert dict(features_df.select("feature", "categories").collect()) == {
        "many": sorted(map(str, range(5000))),
        "huge": releases.CODE_TABLE_PLACEHOLDER,
        "pay": [],
    }


@pytest.mark.parametrize(
    ("changes", "error"),
    [
        ({"model_trees": None}, "no table model_trees"),
        ({"model_features": None}, "no table model_features"),
        (
            {"model_features": lambda t: t.drop_columns("scale_std")},
            "must have rows with all of",
        ),
        (
            {"model_features": lambda t: t.filter(pc.field("ordinal") < 3)},
            "splits on features",
        ),
    ],
)
def test_load_release_rejects_incomplete_release(spark, data, tmp_path, changes, error):
    with pytest.raises((FileNotFoundError, ValueError), match=error):
        load_release(spark, derive_tables(data, tmp_path, **changes))


def test_load_release_rejects_oversized_table(spark, data, monkeypatch):
    monkeypatch.setattr(releases, "MAX_TABLE_BYTES", 10_000)
    with pytest.raises(ValueError, match="model_trees.parquet is larger"):
        load_release(spark, data)
