"""Build a packed training corpus from raw documents in five stages.

Each stage takes ``(spark, docs, folder)``, where ``folder`` contains the corpus tables. Its output
is written as Parquet and passed to the next stage as ``docs``. All stages but the last preserve
their input columns, including extra ones, and every stage returns an empty table for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import language, packing, queries
from riskframe.llm.decontamination import remove_contaminated
from riskframe.llm.near_duplicates import remove_near_duplicates
from riskframe.llm.personal_data import mask_personal_data
from riskframe.session import build_session
from riskframe.sources.scratch import new_scratch_dir
from riskframe.sources.staged_run import StagedRun
from riskframe.sources.tables import write_and_reload_table
from riskframe.sources.versions import new_version, write_report

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

RESULT = "result"


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or are not confidently in a known language.

    The best language model must compress the text and fit it better than all others combined.
    Models are trained out of fold on rows with a language label, so a text is dropped if the other
    folds have no labelled rows. A row's own ``lang`` may be null and does not affect whether it is
    kept. Duplicate rows are either all kept or all dropped.
    """
    return language.filter_by_language_out_of_fold(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the lowest id.

    One row is kept per duplicate id. Texts without words and rows with a null id are never treated
    as duplicates.
    """
    return remove_near_duplicates(docs, shingle_words=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return remove_contaminated(docs, queries.read(spark, folder, "benchmark"))


def mask_pii(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Nulls are preserved."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a sequence.

    A null text yields only the end-of-text token. Use ``packing.assemble_sequences`` to combine
    the chunks into sequences.
    """
    return packing.pack_chunks(queries.token_chunks(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", filter_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", mask_pii),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``folder`` and return the final result.

    Each stage writes a new version under its name in ``output`` (by default, in the shared scratch
    directory), containing its ``result`` table and a report of input and output row counts. An
    interrupted run on the same folder resumes after its last completed stage.
    """
    stage_names = [name for name, _ in STAGES]
    staged_run = StagedRun(
        spark,
        output or new_scratch_dir(spark, "corpus"),
        stage_names,
        {"folder": folder},
    )
    docs = queries.read(spark, folder, "documents")
    for name, stage in STAGES:
        version_dir = staged_run.stage(name, partial(_write_stage, stage, docs, folder))
        docs = queries.read(spark, version_dir, RESULT)
    return docs


def _write_stage(
    stage: Stage, docs: DataFrame, folder: str, output: str, tag: str
) -> str:
    spark = docs.sparkSession
    with new_version(spark, output, tag) as version_dir:
        result_df = write_and_reload_table(
            stage(spark, docs, folder), version_dir, RESULT
        )
        write_report(
            spark, version_dir, {"rows_in": docs.count(), "rows_out": result_df.count()}
        )
    return version_dir


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="folder with the tables documents and benchmark")
    parser.add_argument("output", help="folder to write under")
    arguments = vars(parser.parse_args())
    run(build_session("corpus-pipeline"), **arguments)
