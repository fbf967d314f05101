import math

import numpy as np
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from riskframe.functions import decisions, draws, numbers, text
from riskframe.functions.sql import literal, quote_identifier
from tests.support import INF, NAN, make_df


def evaluate_expression(spark, expression, values, dtype="double"):
    rows = [value if isinstance(value, tuple) else (value, None) for value in values]
    return [
        row[0]
        for row in make_df(spark, rows, a=dtype, b=dtype)
        .selectExpr(expression)
        .collect()
    ]


def test_literals_round_trip_exactly(spark):
    values = [
        0.1,
        5e-324,
        -1.7976931348623157e308,
        INF,
        -INF,
        -(2**63),
        "it's a \\n",
        True,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_quote_identifier_handles_special_characters(spark):
    name = "odd `name`.x"
    assert spark.range(1).toDF(name).selectExpr(quote_identifier(name)).columns == [
        name
    ]


def test_ratio_handles_division_by_zero_and_nulls(spark):
    pairs = [(1, 0), (0, 0), (-1, 0), (None, 0), (1, None), (6, 3), (1, -0.0)]
    assert evaluate_expression(spark, numbers.ratio("a", "b"), pairs) == [
        INF,
        None,
        -INF,
        None,
        None,
        2,
        INF,
    ]


def test_smoothed_ratio_is_null_unless_finite(spark):
    pairs = [(6, 2), (1, -1), (INF, 1), (NAN, 1), (1, INF), (None, 1)]
    ratios = evaluate_expression(spark, numbers.smoothed_ratio("a", "b"), pairs)
    assert ratios == [2, None, None, None, 0, None]


def test_extreme_integers_do_not_overflow(spark):
    pair = [(-(2**31), 2**31 - 1)]
    assert evaluate_expression(
        spark, numbers.smoothed_ratio("a", "b"), pair, "int"
    ) == [-1]
    assert evaluate_expression(spark, numbers.finite_or_default("a"), pair, "int") == [
        -(2**31)
    ]
    assert evaluate_expression(spark, numbers.years_ago("a"), pair, "int") == [
        2**31 // 365
    ]


def test_years_are_rounded_down(spark):
    days = [-730, -731, -729, 0, 1, None]
    assert evaluate_expression(spark, numbers.years_ago("a"), days, "int") == [
        2,
        2,
        1,
        0,
        -1,
        None,
    ]


def test_clip_preserves_nulls(spark):
    values = [-INF, 3, INF, None]
    assert evaluate_expression(spark, numbers.clip("a", 0.0, 5.0), values) == [
        0,
        3,
        5,
        None,
    ]


@pytest.mark.parametrize(
    ("kind", "parsed"),
    [
        (
            "int",
            {
                " +7 ": 7,
                "-0": 0,
                "7.0": None,
                "2147483648": None,
                "\t7": None,
                "٧": None,
            },
        ),
        (
            "double",
            {
                " -1.5e3": -1500,
                "7": 7,
                "1d": None,
                "Infinity": None,
                "1\n": None,
                "": None,
            },
        ),
    ],
)
def test_parse_number_accepts_only_strict_numeric_formats(spark, kind, parsed):
    assert evaluate_expression(
        spark, numbers.parse_number("a", kind), parsed, "string"
    ) == [*parsed.values()]


def test_positive_label_requires_probability_strictly_above_threshold(spark):
    probabilities = [0.5, math.nextafter(0.5, 1), None]
    assert evaluate_expression(spark, decisions.predict_label("a"), probabilities) == [
        0,
        1,
        None,
    ]
    assert evaluate_expression(spark, decisions.risk_label("a"), probabilities) == [
        "Low Risk",
        "High Risk",
        None,
    ]


def test_standardize(spark):
    cases = {
        "  co-OP apartment / x3rd o'neil ": "Co-Op Apartment / X3Rd O'Neil",
        "\t élan  VITAL ": "Élan  Vital",
        "ΟΔΟΣ νέα": "Οδος Νέα",
        "厨师cook": "厨师Cook",
        "   ": "",
        None: "Nan",
    }
    assert evaluate_expression(spark, text.standardize("a"), cases, "string") == [
        *cases.values()
    ]
    assert evaluate_expression(
        spark, text.standardize("a", missing=None), [None], "string"
    ) == [None]


@settings(max_examples=10, deadline=None, derandomize=True, phases=[Phase.generate])
@given(st.lists(st.text("aZéÖжЖßǆŉİı中😀3-'_ \t\n  ", max_size=12), min_size=100))
def test_standardize_matches_python_strip_and_title(spark, values):
    expected = [value.strip().title() for value in values]
    assert (
        evaluate_expression(spark, text.standardize("a"), values, "string") == expected
    )


def test_standardize_handles_long_whitespace_runs_in_linear_time(spark):
    whitespace = "\t" * 200_000
    assert evaluate_expression(
        spark, text.standardize("a"), [f"a{whitespace}b{whitespace}"], "string"
    ) == [f"A{whitespace}B"]


def test_map_values_requires_exact_match(spark):
    statuses = ["Active", "Closed", "Sold", "active", None]
    mapping_expr = text.map_values("a", {"Active": 1.0, "Closed": 0.0})
    assert evaluate_expression(spark, mapping_expr, statuses, "string") == [
        1,
        0,
        None,
        None,
        None,
    ]


def test_seeded_samples_are_uniform_and_uncorrelated(spark):
    expressions = [
        draws.seeded_uniform(salt, "id", seed=seed)
        for salt, seed in zip("aba", [1, 1, 2])
    ]
    samples = np.array(spark.range(20_000).selectExpr("id", *expressions).collect())
    assert np.abs(np.corrcoef(samples.T) - np.eye(4)).max() < 0.03
    assert np.abs(np.sort(samples[:, 1]) - np.linspace(0, 1, 20_000)).max() < 0.015
