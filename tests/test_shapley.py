from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pytest

from riskframe.kernels.attribution import (
    mean_margin,
    sampled_contributions,
    tree_contributions,
)
from riskframe.kernels.predictors import LEAF, Forest, Tree, probabilities
from riskframe.models.release import load_release
from riskframe.plans import explanations, scoring_sql
from tests.support import collect_query_results, run_sql


def make_random_tree(rng, max_depth, n_features, stop_probability=0.15):
    nodes = []

    def build_subtree(depth, cover):
        node_index = len(nodes)
        nodes.append((LEAF, 0.0, 0, 0, rng.normal(), cover, 0.0))
        if depth < max_depth and (depth == 0 or rng.random() > stop_probability):
            left_fraction = rng.uniform(0.02, 0.98)
            children = build_subtree(depth + 1, cover * left_fraction), build_subtree(
                depth + 1, cover * (1 - left_fraction)
            )
            split = rng.integers(n_features), rng.integers(-2, 3)
            nodes[node_index] = (*split, *children, 0, cover, 1)
        return node_index

    build_subtree(0, 100.0)
    return Tree(*map(np.array, zip(*nodes)))


def expected_leaf_value(tree, row, known_features, node=0):
    if tree.feature[node] == LEAF:
        return tree.value[node]
    children = tree.left[node], tree.right[node]
    if tree.feature[node] in known_features:
        goes_right = bool(row[tree.feature[node]] >= tree.threshold[node])
        return expected_leaf_value(tree, row, known_features, children[goes_right])
    weighted_values = (
        tree.cover[child] * expected_leaf_value(tree, row, known_features, child)
        for child in children
    )
    return sum(weighted_values) / tree.cover[node]


def reference_shapley_values(value_fn, features, n_features):
    n = len(features)
    coalition_values = {
        frozenset(s): value_fn(s)
        for size in range(n + 1)
        for s in combinations(features, size)
    }
    shapley_values = np.zeros(n_features)
    for coalition, value in coalition_values.items():
        for feature in set(features) - coalition:
            shapley_values[feature] += (
                coalition_values[coalition | {feature}] - value
            ) / (n * comb(n - 1, len(coalition)))
    return shapley_values


def brute_force_forest_shap(forest, row):
    def compute_tree_shap(tree):
        split_features = set(tree.feature) - {LEAF}
        return reference_shapley_values(
            lambda s: expected_leaf_value(tree, row, s), split_features, len(row)
        )

    return sum(map(compute_tree_shap, forest.trees))


def pivot_features(rows, value_column, feature_names):
    return rows.pivot(index="sk_id_curr", columns="feature", values=value_column)[
        feature_names
    ]


def sigmoid(margins):
    return 1 / (1 + np.exp(-margins))


@pytest.fixture(scope="module")
def release(spark, data):
    return load_release(spark, data)


@pytest.fixture(scope="module")
def results(spark, data):
    queries = [
        explanations.sampled_shapley_values,
        explanations.tree_shapley_values,
        explanations.shapley_feature_importance,
        explanations.explain_one_application,
        explanations.explain_model,
    ]
    return collect_query_results(spark, queries, data)


@pytest.fixture(scope="module")
def exact(results):
    return results[explanations.tree_shapley_values]


@pytest.fixture(scope="module")
def risks(data):
    predictions = run_sql(scoring_sql.EXPORTED_PREDICTIONS, data).to_pandas()
    return predictions.set_index("sk_id_curr").probability.sort_index()


@pytest.mark.parametrize(
    ("depth", "stop"), [(0, 0), (1, 0), (4, 0.15), (7, 0), (9, 0.05)]
)
def test_tree_predictions_match_reference_traversal_at_any_depth(depth, stop):
    rng = np.random.default_rng(depth)
    tree = make_random_tree(rng, depth, 6, stop)
    inputs = rng.integers(-3, 4, (50, 6)).astype(float)
    expected = [expected_leaf_value(tree, row, range(6)) for row in inputs]
    assert Forest([tree]).margins(inputs).tolist() == expected


@pytest.mark.parametrize(("depth", "n_used"), [(0, 3), (1, 3), (4, 6), (7, 2), (7, 6)])
def test_tree_shap_matches_brute_force(depth, n_used):
    rng = np.random.default_rng(depth + n_used)
    forest = Forest([make_random_tree(rng, depth, n_used) for _ in range(3)])
    inputs = rng.integers(-3, 4, (6, 7)).astype(float)
    actual = tree_contributions(forest, inputs)
    np.testing.assert_allclose(
        actual, [brute_force_forest_shap(forest, row) for row in inputs], atol=1e-12
    )
    np.testing.assert_allclose(
        mean_margin(forest) + actual.sum(axis=1), forest.margins(inputs)
    )
    assert not actual[:, n_used:].any()


def test_sampled_shap_approximates_brute_force():
    rng = np.random.default_rng(0)
    forest = Forest([make_random_tree(rng, 3, 8) for _ in range(5)])
    points = rng.normal(size=(50, 8))
    points[:, 0] = 1
    background = points[:40]
    total_error = 0
    total_magnitude = 0
    for seed, row in enumerate(points[40:]):

        def evaluate_coalition(coalition, row=row):
            return probabilities(
                forest, np.where(np.isin(range(8), coalition), row, background)
            ).mean()

        actual = sampled_contributions(forest, row, background, 200, seed)
        expected = reference_shapley_values(evaluate_coalition, range(8), 8)
        assert actual.sum() == pytest.approx(expected.sum(), abs=1e-12)
        assert actual[0] == 0
        total_error = total_error + np.abs(actual - expected).sum()
        total_magnitude = total_magnitude + np.abs(expected).sum()
    assert total_error < 0.1 * total_magnitude


def test_every_application_has_exact_shap_values(release, exact, risks):
    feature_names = release.preparation.names
    inputs = pivot_features(exact, "model_input", feature_names)
    contributions = pivot_features(exact, "contribution", feature_names)
    (base_value,) = exact.base_value.unique()
    assert contributions.index.equals(risks.index)
    np.testing.assert_allclose(
        sigmoid(base_value + contributions.sum(axis=1)), risks, atol=1e-12
    )
    expected = brute_force_forest_shap(release.boosted, inputs.values[17])
    np.testing.assert_allclose(contributions.values[17], expected, atol=1e-10)


def test_features_are_ranked_by_mean_absolute_contribution(results, exact):
    means = exact.contribution.abs().groupby(exact.feature).mean()
    expected = means.sort_values(ascending=False, kind="stable")[:30]
    actual = results[explanations.shapley_feature_importance]
    assert actual.importance_rank.tolist() == list(range(1, 31))
    assert actual.feature.tolist() == expected.index.tolist()
    np.testing.assert_allclose(actual.mean_abs_contribution, expected)


def test_single_application_explanation_is_sorted_by_absolute_contribution(
    results, exact, risks
):
    application_rows = exact[exact.sk_id_curr == risks.index[0]].sort_values("feature")
    expected = application_rows.sort_values(
        "contribution", key=abs, ascending=False, kind="stable"
    )
    actual = results[explanations.explain_one_application]
    assert actual.contribution_rank.tolist() == list(
        range(1, len(application_rows) + 1)
    )
    assert actual.feature.tolist() == expected.feature.tolist()
    np.testing.assert_allclose(actual.contribution, expected.contribution)
    np.testing.assert_allclose(actual.probability, risks.iloc[0])


def test_explain_model_sample_matches_exact_shap_values(results, exact):
    keys = ["sk_id_curr", "feature"]
    actual = results[explanations.explain_model]
    assert (actual.groupby("feature").sk_id_curr.nunique() == 1000).all()
    actual = actual.set_index(keys)
    pd.testing.assert_frame_equal(actual, exact.set_index(keys).loc[actual.index])


def test_sampled_shap_values_for_saved_model(results, release, risks):
    rows = results[explanations.sampled_shapley_values]
    feature_names = release.preparation.names
    model = release.boosted
    inputs = pivot_features(rows, "model_input", feature_names)
    contributions = pivot_features(rows, "contribution", feature_names)
    background = pivot_features(rows[rows.in_background], "model_input", feature_names)
    assert (len(contributions), len(background)) == (1000, 100)
    (base_value,) = rows.base_value.unique()
    assert base_value == pytest.approx(risks[background.index].mean())
    np.testing.assert_allclose(
        base_value + contributions.sum(axis=1), risks[contributions.index], atol=1e-9
    )

    sample_inputs = inputs.values[:8]
    converged_values = [
        sampled_contributions(model, row, background.values, 4000, 0)
        for row in sample_inputs
    ]
    assert (
        np.abs(contributions.values[:8] - converged_values).sum()
        < 0.15 * np.abs(converged_values).sum()
    )
