"""A text quality classifier based on a sparse rule ensemble (Friedman and Popescu, 2008).

Each decision path in a small random forest becomes a rule over text statistics. A lasso logistic
regression selects a small subset of the rules, which compile into a single Spark expression. The
model is therefore easy to read and audit, and can score stored statistics without a model runtime.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.draws import seeded_uniform
from riskframe.functions.numbers import sigmoid
from riskframe.functions.sql import array, case_when, literal
from riskframe.llm.frames import map_texts
from riskframe.llm.kernels.text_statistics import STATISTIC_NAMES, text_statistics
from riskframe.sources.tables import materialize_to_parquet

BRANCH_PATTERN = re.compile(
    r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", re.MULTILINE
)


class Condition(NamedTuple):
    statistic: str
    comparison: str
    threshold: float


class Rule(NamedTuple):
    """A rule that matches when all of its conditions are true."""

    conditions: tuple[Condition, ...]

    def sql(self) -> str:
        return " AND ".join(
            f"{name} {op} {literal(threshold)}"
            for name, op, threshold in self.conditions
        )


class RuleEnsemble(NamedTuple):
    """Models the log-odds of good quality as the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Return the probability of label 1, computed from the ``compute_statistics`` columns."""
        terms = [
            case_when({rule.sql(): weight}, 0.0)
            for rule, weight in self.weights.items()
        ]
        return F.expr(sigmoid(" + ".join([literal(self.intercept), *terms])))


def compute_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` with statistics computed over its full ``text``.

    Null text is treated as empty, so all its statistics are 0. Duplicate rows and rows with a null
    id are preserved, and other columns are ignored.
    """
    return map_texts(
        docs, text_statistics, ", ".join(f"{name} double" for name in STATISTIC_NAMES)
    )


def fit_rules(
    labelled: DataFrame,
    max_fit_rows: int = 30_000,
    n_trees: int = 24,
    max_depth: int = 3,
    l1_penalty: float = 5e-4,
    seed: int = 42,
) -> RuleEnsemble:
    """Fit a rule ensemble on ``compute_statistics`` output with an added ``label`` of 0 or 1.

    At most ``max_fit_rows`` rows are sampled using a seeded hash. ``l1_penalty`` is the lasso
    regularization strength. Rows with a null or any other label are dropped. If no split separates
    the classes (e.g. single-class or empty input), the model has no rules and predicts the smoothed
    positive rate for every text.
    """
    valid_df = labelled.where("label IN (0, 1)").select(
        "doc_id", "label", *STATISTIC_NAMES
    )
    # The forest's randomness depends on partitioning, so use one partition for the bounded sample.
    sample = materialize_to_parquet(
        _sample_rows(valid_df, max_fit_rows, seed), "quality-sample"
    ).coalesce(1)
    n_positive, n_negative = sample.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    rules = (
        _extract_forest_rules(sample, n_trees, max_depth, seed)
        if n_positive and n_negative
        else []
    )
    if not rules:
        return RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)), {})
    # Materialize to avoid sending the large expression to executors on every solver iteration.
    rule_features = materialize_to_parquet(
        _assemble_features(sample, [f"double({rule.sql()})" for rule in rules]),
        "fired-rules",
    )
    lasso = LogisticRegression(
        regParam=l1_penalty, elasticNetParam=1.0, standardization=False
    )
    model = lasso.fit(rule_features)
    weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def _sample_rows(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Take the ``size`` rows with the lowest seeded hash, prefiltering to sort only about 2x that."""
    sample_key = F.expr(seeded_uniform("quality", *df.columns, seed=seed))
    candidates = df.where(sample_key * df.count() < 2 * size + 100)
    return candidates.orderBy(sample_key, *df.columns).limit(size)


def _assemble_features(sample: DataFrame, features: list[str]) -> DataFrame:
    return sample.select(
        "label", array_to_vector(F.expr(array(features))).alias("features")
    )


def _extract_forest_rules(
    sample: DataFrame, n_trees: int, max_depth: int, seed: int
) -> list[Rule]:
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, maxBins=128, seed=seed
    )
    trees = forest.fit(_assemble_features(sample, list(STATISTIC_NAMES))).trees
    return sorted({rule for tree in trees for rule in tree_paths(tree.toDebugString)})


def tree_paths(debug_string: str) -> Iterator[Rule]:
    """Parse an MLlib tree's debug string and yield the path to each non-root node as a rule."""
    path: dict[int, Condition] = {}
    for indent, feature, comparison, threshold in BRANCH_PATTERN.findall(debug_string):
        path = {
            level: condition for level, condition in path.items() if level < len(indent)
        }
        path[len(indent)] = Condition(
            STATISTIC_NAMES[int(feature)], comparison, float(threshold)
        )
        # Keep the deepest condition per statistic and operator, since it is the tightest bound.
        tightest_bounds = {
            (cond.statistic, cond.comparison): cond for cond in path.values()
        }
        yield Rule(tuple(sorted(tightest_bounds.values())))
