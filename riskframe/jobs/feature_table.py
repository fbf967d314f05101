"""Feature job that builds the training and scoring table from the five raw sources."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import features
from riskframe.operators.cleaning import AuditedCleaning, clean_table, get_day_columns
from riskframe.operators.counters import Counters
from riskframe.operators.quantiles import RANK_ERROR
from riskframe.operators.repair import ColumnRepair, apply_repairs, plan_repairs
from riskframe.session import run_concurrently
from riskframe.sources.schemas import KEY, LABEL, numeric_columns
from riskframe.sources.tables import (
    FINAL_TABLE_NAME,
    read_sources,
    materialize_to_parquet,
    write_table,
)
from riskframe.sources.versions import new_version, write_report


def run(
    spark: SparkSession,
    sources: str,
    output: str,
    *,
    signed_days: bool = False,
    exact: bool = True,
    file_format: str = "csv",
    multiline: bool = True,
    tag: str | None = None,
) -> str:
    """Build ``application_final`` and report what was changed; returns the output folder.

    ``signed_days`` keeps negative day counts, without which age and tenure are mostly null.
    ``exact=False`` uses approximate medians and quartiles. ``multiline=False`` assumes CSV sources
    have one record per line, which lets Spark split large files.
    """
    audits = {
        name: AuditedCleaning(df, get_day_columns(df) if signed_days else ())
        for name, df in read_sources(spark, sources, multiline=multiline).items()
    }
    joined_df = features.join_features(
        {name: audit.cleaned for name, audit in audits.items()}
    )
    finalized = finalize_features(joined_df, exact)
    retained_repairs = [
        repair for repair in finalized.feature_repairs if not repair.dropped
    ]
    cap_counters = Counters(
        finalized.joined,
        {repair.name: repair.count_capped() for repair in retained_repairs},
    )
    final_df = apply_repairs(cap_counters.rows, finalized.repairs)
    with new_version(spark, output, tag) as folder:
        write_table(final_df, folder, FINAL_TABLE_NAME, file_format)
        report = {
            "sources": {name: audit.figures() for name, audit in audits.items()},
            "dropped_columns": [
                repair.name for repair in finalized.repairs if repair.dropped
            ],
            "capped_values": {name: n for name, n in cap_counters.read().items() if n},
            "exact_quantiles": exact,
            "quantiles": {
                r.name: {"q1": r.q1, "median": r.median, "q3": r.q3}
                for r in retained_repairs
            },
        }
        write_report(spark, folder, report)
    return folder


def build_final_table(
    spark: SparkSession, sources: str, signed_days: bool = False
) -> DataFrame:
    """Return the table that ``run`` would write, for use in the same Spark application."""
    return finalize_features(
        join_sources(read_sources(spark, sources), signed_days)
    ).rows()


def join_sources(
    tables: Mapping[str, DataFrame], signed_days: bool = False, keep: Iterable[str] = ()
) -> DataFrame:
    """Clean the raw sources and join the four history aggregates to each application."""
    cleaned_tables = {
        name: clean_table(df, get_day_columns(df) if signed_days else ())
        for name, df in tables.items()
    }
    return features.join_features(cleaned_tables, keep)


@dataclass(frozen=True)
class FinalizedTable:
    """The materialised joined features and the repair plan for each numeric column."""

    joined: DataFrame
    repairs: Sequence[ColumnRepair]

    @property
    def feature_repairs(self) -> list[ColumnRepair]:
        """The repairs for all columns except the target."""
        return [repair for repair in self.repairs if repair.name != LABEL]

    def rows(self) -> DataFrame:
        """Return the table with sparse columns dropped, nulls imputed and outliers capped."""
        return apply_repairs(self.joined, self.repairs)


def finalize_features(joined_df: DataFrame, exact: bool = True) -> FinalizedTable:
    """Plan which columns to drop and how to impute and cap the rest.

    The target always uses exact statistics, is imputed with an integer and is never capped.
    """
    joined_df = materialize_to_parquet(joined_df, "joined")
    feature_columns = [
        name for name in numeric_columns(joined_df) if name not in (KEY, LABEL)
    ]
    if exact:
        target_repair, *feature_repairs = plan_repairs(
            joined_df, [LABEL, *feature_columns]
        )
    else:
        (target_repair,), feature_repairs = run_concurrently(
            joined_df.sparkSession,
            [
                partial(plan_repairs, joined_df, [LABEL]),
                partial(plan_repairs, joined_df, feature_columns, RANK_ERROR),
            ],
        )
    if target_repair.median is not None:
        target_repair = replace(
            target_repair, median=math.floor(target_repair.median), q1=None, q3=None
        )
    return FinalizedTable(joined_df, [target_repair, *feature_repairs])
