"""Allow or block pages by URL rules, falling back to a model trained on the rule-matched URLs."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskframe.functions.sql import literal
from riskframe.llm.frames import skew_join, materialize_with_row_ids
from riskframe.llm.url_models import CLASSES, fit_url_models, log_ratios

HOST_AND_PATH = literal(r"://([^/?#]*)([^?#]*)")
# Limited because all rules compile into a single expression.
MAX_RULES = 10_000


class UrlRule(NamedTuple):
    """Matches URLs on a host or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def sql(self) -> str:
        host = literal(f".{self.host.lower()}")
        path = literal(self.path)
        return f"endswith('.' || host, {host}) AND startswith(path, {path})"


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], order: int = 4
) -> DataFrame:
    """Classify each page as allowed or blocked based on its ``url``.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``allow_probability``.

    The host follows the first ``://`` and has ASCII letters lowercased; the path ends before ``?``
    or ``#``. Both are empty if ``url`` is null or has no ``://``. The longest matching rule takes
    precedence, with ties going to the longer host, then to ``block``. Matched pages are used to
    train two character-level models of host and path, which give every page its
    ``allow_probability``. An unmatched page is allowed if that probability is at least 0.5, or if
    either class has no training examples.

    Duplicate rows and rows with a null id are preserved, and other columns are ignored.
    """
    labelled = materialize_with_row_ids(_apply_rules(pages, rules), "ruled-urls")
    ratios = log_ratios(labelled, models := fit_url_models(labelled, order))
    has_both_classes = labelled.select("verdict").dropna().distinct().count() == len(
        CLASSES
    )
    probability = models.allow_probability() if has_both_classes else "0.5D"
    return skew_join(labelled, ratios, "address", "_row").selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        f"coalesce(verdict, IF({probability} >= 0.5, 'allow', 'block')) AS verdict",
        f"{probability} AS allow_probability",
    )


def _apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    if len(rules) > MAX_RULES or any(rule.verdict not in CLASSES for rule in rules):
        raise ValueError(
            f"there may be {MAX_RULES} rules, each with a verdict among {CLASSES}"
        )
    host, path = (
        f"regexp_extract(coalesce(url, ''), {HOST_AND_PATH}, {n})" for n in (1, 2)
    )
    lowercase_host = f"translate({host}, '{ascii_uppercase}', '{ascii_lowercase}')"
    parsed_urls = pages.selectExpr(
        "page_id", f"{lowercase_host} AS host", f"{path} AS path"
    )
    ranked_rules = sorted(
        rules, key=lambda rule: (len(rule.name), len(rule.host), rule.verdict)
    )[::-1]
    cases = [
        (rule.sql(), literal(rule.name), literal(rule.verdict)) for rule in ranked_rules
    ]
    cases.append(("true", "string(NULL)", "string(NULL)"))
    branches = " ".join("WHEN {} THEN array({}, {})".format(*case) for case in cases)
    return parsed_urls.selectExpr("*", f"CASE {branches} END AS fit").selectExpr(
        *parsed_urls.columns,
        "host || path AS address",
        "fit[0] AS rule",
        "fit[1] AS verdict",
    )
