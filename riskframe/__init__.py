"""Loan-default risk on Spark: feature tables, training, scoring and explanations."""

__version__ = "0.1.0"
