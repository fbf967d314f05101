"""Tests for the physical plan properties that scalability depends on."""

import pytest

from riskframe.jobs import feature_table
from riskframe.operators.ranks import unpivot_to_series
from riskframe.plans import explanations, features, quality, sampling
from riskframe.sources.tables import read_sources


@pytest.fixture
def plan_of(spark, tiny_data, capsys):
    """Return a function that captures a query's physical plan with auto-broadcast disabled."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_broadcast_session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def explain(query):
        query(no_broadcast_session, tiny_data).explain()
        return capsys.readouterr().out

    return explain


def test_feature_join_reuses_aggregate_partitioning(plan_of):
    plan = plan_of(features.joined_features)
    assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (4, 10)


def test_deduplication_does_not_partition_by_applicant_alone(plan_of):
    assert "hashpartitioning(sk_id_curr#" in (
        plan := plan_of(quality.clean_installments)
    )
    assert (
        "num_instalment_number" in plan.partition("hashpartitioning")[2].splitlines()[0]
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(sampling.class_balance)
    assert "ReadSchema: struct<sk_id_curr:bigint,target:int>" in plan
    assert "In(target, [0,1])" in plan


def test_quantile_passes_read_only_required_columns(plan_of):
    def build_quantile_input(spark, data):
        joined_df = feature_table.finalize_features(
            features.joined_features(spark, data)
        ).joined
        return unpivot_to_series(joined_df, ["amt_credit"])

    assert "ReadSchema: struct<amt_credit:double>" in plan_of(build_quantile_input)


def test_tree_shap_adds_no_shuffle(plan_of):
    assert "- Exchange" not in plan_of(explanations.tree_shapley_values)


def test_neighbor_top_k_limit_is_applied_before_shuffle(plan_of):
    plan = plan_of(sampling.smote_oversample)
    assert "Partial" in plan.partition("WindowGroupLimit")[2]
    assert "Cartesian" not in plan and "NestedLoop" not in plan
