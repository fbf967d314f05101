"""Binary classification metrics for risk scores.

Each function takes rows whose ``target`` is 0 or 1 and evaluates several score columns (scorers)
at once. Rows with a null score are excluded for that scorer.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskframe.functions.decisions import DEFAULT_THRESHOLD
from riskframe.functions.numbers import ratio_or_zero
from riskframe.functions.sql import array, literal, quote_identifier, struct
from riskframe.functions.text import map_values
from riskframe.operators.frames import aggregate, aggregate_rows, with_columns
from riskframe.operators.running import (
    RANGE_COLUMN,
    add_running_totals,
    assign_range_buckets,
    running_sum_sql,
)
from riskframe.sources.schemas import LABEL
from riskframe.sources.tables import create_small_df

AUC_TOLERANCE = 0.001

_METRIC_EXPRS = {
    "accuracy": "try_divide(tp + tn, tp + fp + fn + tn)",
    "f1": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
}
_CLASS_SIZES = {"positives": "sum(positives)", "negatives": "sum(negatives)"}
# Count pairs as doubles, because the count can overflow a 64-bit integer.
_CONCORDANT_PAIRS = "sum(negatives * (positives_so_far - positives / 2))"
_TOTAL_PAIRS = "double(sum(positives)) * sum(negatives)"


def threshold_metrics(
    df: DataFrame, scorers: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Compute the confusion matrix, accuracy and F1 per scorer and threshold in one pass."""

    def confusion_exprs(scorer: str, threshold: float) -> dict[str, str]:
        predicted_positive = f"({quote_identifier(scorer)} > {literal(threshold)})"
        return {
            "scorer": literal(scorer),
            "threshold": literal(threshold),
            "tp": f"count_if({LABEL} = 1 AND {predicted_positive})",
            "fp": f"count_if({LABEL} = 0 AND {predicted_positive})",
            "fn": f"count_if({LABEL} = 1 AND NOT {predicted_positive})",
            "tn": f"count_if({LABEL} = 0 AND NOT {predicted_positive})",
        }

    counts_df = aggregate_rows(
        df, [confusion_exprs(name, t) for name in scorers for t in thresholds]
    )
    return with_columns(counts_df, _METRIC_EXPRS)


def classification_report(
    df: DataFrame, scorers: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Report per-class precision, recall, F1 and support, accuracy, and macro/weighted averages."""

    def class_metrics(tp: str, fp: str, fn: str) -> dict[str, str]:
        return {
            "precision_score": ratio_or_zero(tp, f"{tp} + {fp}"),
            "recall_score": ratio_or_zero(tp, f"{tp} + {fn}"),
            "f1": ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
        }

    def build_entry(
        name: str, metrics: Mapping[str, str], support: str = "tp + fp + fn + tn"
    ) -> str:
        return struct({"entry": literal(name), **metrics, "support": support})

    repaid = class_metrics("tn", "fn", "fp")
    defaulted = class_metrics("tp", "fp", "fn")

    def weighted_average(weight_0: str, weight_1: str) -> dict[str, str]:
        sums = {
            n: f"({weight_0}) * {repaid[n]} + ({weight_1}) * {defaulted[n]}"
            for n in repaid
        }
        return {
            name: ratio_or_zero(sums[name], f"{weight_0} + {weight_1}") for name in sums
        }

    entries = [
        build_entry("0", repaid, "tn + fp"),
        build_entry("1", defaulted, "tp + fn"),
        build_entry(
            "accuracy", dict.fromkeys(repaid, "NULL") | {"f1": "coalesce(accuracy, 0D)"}
        ),
        build_entry("macro avg", weighted_average("1", "1")),
        build_entry("weighted avg", weighted_average("tn + fp", "tp + fn")),
    ]
    counts_df = threshold_metrics(df, scorers, [threshold])
    return counts_df.selectExpr("scorer", f"inline({array(entries)})")


def roc_curve(df: DataFrame, scorers: Sequence[str]) -> DataFrame:
    """Compute each ROC curve: one point per distinct score, plus an initial infinite threshold."""
    counts_df = _count_by_score(_unpivot_scores(df, scorers), scorers)
    return add_running_totals(
        counts_df, "scorer", "-score", ["positives", "negatives"]
    ).selectExpr(
        "scorer",
        "score AS threshold",
        "positives_so_far AS tp",
        "negatives_so_far AS fp",
        "try_divide(positives_so_far, positives_total) AS tpr",
        "try_divide(negatives_so_far, negatives_total) AS fpr",
    )


def roc_auc(df: DataFrame, scorers: Sequence[str]) -> DataFrame:
    """Compute the exact ROC-AUC per scorer, counting ties as half; null if a class is absent."""
    return _compute_exact_auc(
        df, scorers, {"n_positive": "positives", "n_negative": "negatives"}
    )


def estimate_roc_auc(
    df: DataFrame, scorers: Sequence[str], tolerance: float = AUC_TOLERANCE
) -> DataFrame:
    """Estimate the ROC-AUC per scorer to within ``tolerance``, in one pass and without a sort.

    Each class is approximated by ``2 / tolerance`` evenly spaced quantiles of its scores. For any
    score distribution, this shifts the class's CDF, and therefore the AUC, by at most a quarter of
    the tolerance. Using approximate quantiles adds at most another tenth.
    """
    n_points = math.ceil(2 / tolerance)
    grid = array(literal((i + 0.5) / n_points) for i in range(n_points))
    sketch_expr = f"percentile_approx(score, {grid}, {math.ceil(10 / tolerance)})"
    by_class = _unpivot_scores(df, scorers).groupBy("scorer", LABEL)
    quantiles_df = aggregate(by_class, {"n_rows": "count(*)", "points": sketch_expr})
    counts_df = _count_by_score(
        quantiles_df.selectExpr("scorer", LABEL, "n_rows", "explode(points) AS score"),
        scorers,
        n_positive=f"max(IF({LABEL} = 1, n_rows, 0))",
        n_negative=f"max(IF({LABEL} = 0, n_rows, 0))",
    )
    # A scorer has at most 2 * n_points + 1 rows here, so a plain window is enough.
    window_exprs = {
        "positives_so_far": running_sum_sql("positives", "-score", "scorer")
    }
    agg_exprs = {
        name: f"coalesce(max({name}), 0)" for name in ("n_positive", "n_negative")
    }
    agg_exprs["auc_estimate"] = f"try_divide({_CONCORDANT_PAIRS}, {_TOTAL_PAIRS})"
    return aggregate(with_columns(counts_df, window_exprs).groupBy("scorer"), agg_exprs)


def evaluate_scorers(df: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """Compute ``threshold_metrics`` at each scorer's own threshold, plus the exact ROC-AUC."""
    threshold = map_values("scorer", thresholds)
    count_exprs = {
        "n_rows": "positives + negatives",
        "tp": f"IF(score > {threshold}, positives, 0)",
        "fp": f"IF(score > {threshold}, negatives, 0)",
        "fn": f"IF(score > {threshold}, 0, positives)",
        "tn": f"IF(score > {threshold}, 0, negatives)",
    }
    auc_df = _compute_exact_auc(df, list(thresholds), count_exprs)
    return with_columns(auc_df, {"threshold": threshold, **_METRIC_EXPRS})


def risk_by_segment(scored_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute predicted and observed risk for each category of the given string columns.

    Accepts any target value; only 0 and 1 count towards the default rate.
    """
    outcome_cols = [LABEL, "prediction", "probability"]
    unpivoted_df = scored_df.unpivot(
        outcome_cols, list(columns), "column_name", "category"
    )
    agg_exprs = {
        "n_applications": "count(*)",
        "n_high_risk": "sum(prediction)",
        "mean_probability": "avg(probability)",
        "default_rate": f"avg(IF({LABEL} IN (0, 1), {LABEL}, NULL))",
    }
    return aggregate(unpivoted_df.groupBy("column_name", "category"), agg_exprs)


def _unpivot_scores(df: DataFrame, scorers: Sequence[str]) -> DataFrame:
    pairs = array(
        struct({"scorer": literal(name), "score": quote_identifier(name)})
        for name in scorers
    )
    return df.selectExpr(LABEL, f"inline({pairs})").where("score IS NOT NULL")


def _count_by_score(
    scores_df: DataFrame, scorers: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Count each class per distinct score, adding a zero-count row at infinity for each scorer."""
    class_aggs = {
        "positives": f"count_if({LABEL} = 1)",
        "negatives": f"count_if({LABEL} = 0)",
    }
    counts_df = aggregate(scores_df.groupBy("scorer", "score"), class_aggs | extra_aggs)
    origins_df = create_small_df(
        scores_df.sparkSession,
        [(name, math.inf, 0, 0) for name in scorers],
        {
            "scorer": "string",
            "score": "double",
            "positives": "bigint",
            "negatives": "bigint",
        },
    )
    return counts_df.unionByName(origins_df, allowMissingColumns=True)


def _compute_exact_auc(
    df: DataFrame, scorers: Sequence[str], count_exprs: Mapping[str, str]
) -> DataFrame:
    """Compute ``roc_auc`` per scorer and sum ``count_exprs`` over its distinct scores.

    Concordant pairs are first counted within each range bucket. Pairs across buckets are derived
    from the buckets' class counts, so the second window only processes one row per bucket.
    """
    bucketed_df = assign_range_buckets(
        _count_by_score(_unpivot_scores(df, scorers), scorers), "scorer", "-score"
    )
    window_exprs = {
        "positives_so_far": running_sum_sql(
            "positives", "-score", "scorer", RANGE_COLUMN
        )
    }
    bucket_totals_df = aggregate(
        with_columns(bucketed_df, window_exprs).groupBy("scorer", RANGE_COLUMN),
        {
            "pairs": _CONCORDANT_PAIRS,
            **_CLASS_SIZES,
            **{n: f"sum({count_exprs[n]})" for n in count_exprs},
        },
    )
    offset_exprs = {
        "above": f"double({running_sum_sql('positives', RANGE_COLUMN, 'scorer')} - positives)"
    }
    auc_expr = f"try_divide(sum(pairs + negatives * above), {_TOTAL_PAIRS})"
    totals = {name: f"sum({name})" for name in count_exprs}
    return aggregate(
        with_columns(bucket_totals_df, offset_exprs).groupBy("scorer"),
        totals | {"roc_auc": auc_expr},
    )
