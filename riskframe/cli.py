"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery

from riskframe.jobs import (
    calibrate,
    compare_models,
    explain,
    export,
    feature_table,
    monitor,
    new_applications,
    refresh,
    requests,
    retrain,
    tune_model,
    untyped_csv,
)
from riskframe.session import build_session
from riskframe.sources.scratch import scratch_scope
from riskframe.sources.tables import FILE_FORMATS
from riskframe.streaming import installments
from riskframe.streaming.requests import (
    start_scoring_stream,
    start_hourly_outcomes_stream,
    start_decisions_stream,
)
from riskframe.streaming.runs import TriggerConfig

COMMANDS = {
    "build-features": feature_table.run,
    "refresh-features": refresh.run,
    "compare-models": compare_models.run,
    "tune-model": tune_model.run,
    "export": export.run,
    "explain": explain.run,
    "retrain": retrain.run,
    "score-new": new_applications.run,
    "calibrate": calibrate.run,
    "monitor-drift": monitor.run,
    "clean-csv": untyped_csv.clean,
    "explain-csv": untyped_csv.explain,
    "replay-requests": requests.run,
    "stream-answers": start_scoring_stream,
    "stream-decisions": start_decisions_stream,
    "stream-outcomes": start_hourly_outcomes_stream,
    "stream-installments": installments.start,
}

_PATH_ARGUMENTS = {
    "sources": "folder with the five raw sources",
    "data": "folder with the input tables, or the output of the job that writes them",
    "model": "folder of a release, or the output of a training job",
    "output": "folder to write under",
    "store": "folder of the table to keep current",
}

# Parameter -> (flag, help). Passing the flag negates the parameter's default.
_FLAGS = {
    "signed_days": (
        "--signed-days",
        "keep negative day counts, and with them age and tenure",
    ),
    "exact": ("--approximate", "estimate medians and quartiles"),
    "multiline": (
        "--single-line-csv",
        "no CSV field holds a line break, so files can be split",
    ),
    "validated": (
        "--validated",
        "choose the setting on a validation part, not on the test rows",
    ),
    "as_trained": ("--as-trained", "apply the ratios and category codes of training"),
}

_OPTIONS = {
    "file_format": (
        "--format",
        {"choices": FILE_FORMATS, "help": "format of the main output"},
    ),
    "sample_size": (
        "--sample-size",
        {"type": int, "help": "number of applications to explain"},
    ),
    "csv_files": (
        "--csv-files",
        {"help": "path of the files that hold the new applications"},
    ),
    "neighbor_recall": (
        "--neighbor-recall",
        {
            "type": float,
            "help": "share of true neighbours to find; below 1 oversampling is faster",
        },
    ),
    "max_fit_rows": (
        "--max-fit-rows",
        {
            "type": int,
            "help": "most rows that a searched model is fitted to; 0: all, with MLlib. "
            "--validated always fits all, with MLlib if there are more",
        },
    ),
    "run_id": ("--run-id", {"help": "name of the run to begin or resume"}),
    "pace": (
        "--every",
        {
            "type": TriggerConfig,
            "metavar": "INTERVAL",
            "help": "keep running, e.g. every '30 seconds'",
        },
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser whose namespace contains ``job`` and only the explicitly passed arguments."""
    parser = argparse.ArgumentParser(
        "riskframe", description="Loan-default risk on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in COMMANDS.items():
        summary = (
            inspect.getdoc(job)
            .splitlines()[0]
            .partition("; returns")[0]
            .replace("``", "")
        )
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, print its output folder and clean up its intermediate tables."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        result = arguments.pop("job")(spark, **arguments)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif result:
            print(result)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    if name in _PATH_ARGUMENTS:
        parser.add_argument(name, help=_PATH_ARGUMENTS[name])
    elif name in _FLAGS:
        flag, help_text = _FLAGS[name]
        negated_default = not parameter.default
        parser.add_argument(
            flag, dest=name, action="store_const", const=negated_default, help=help_text
        )
    elif name in _OPTIONS:
        flag, kwargs = _OPTIONS[name]
        parser.add_argument(flag, dest=name, **kwargs)
