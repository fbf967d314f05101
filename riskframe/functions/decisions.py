"""Expressions that convert a probability of default into a decision."""

from __future__ import annotations

from riskframe.functions.sql import case_when, literal

DEFAULT_THRESHOLD = 0.5
# Decision thresholds used when comparing the two model types.
MODEL_THRESHOLDS = {"logistic": DEFAULT_THRESHOLD, "boosted": 0.3}
HIGH_RISK = "High Risk"
LOW_RISK = "Low Risk"


def predict_label(probability: str, threshold: float = DEFAULT_THRESHOLD) -> str:
    """Return 1 if the probability is strictly above the threshold, else 0."""
    return f"int({probability} > {literal(threshold)})"


def risk_label(probability: str, threshold: float = DEFAULT_THRESHOLD) -> str:
    """Return the high-risk or low-risk label, or null if the probability is null."""
    above_threshold = f"{probability} > {literal(threshold)}"
    return case_when({above_threshold: HIGH_RISK, f"NOT ({above_threshold})": LOW_RISK})
