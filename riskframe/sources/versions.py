"""Atomic, versioned job output.

A job writes its tables to a new numbered directory under its output location and writes a
completion marker last. Readers use the latest complete version. A rerun therefore replaces the
output atomically, partial output is never visible, and nothing is deleted while it may be read.
Only one writer per location is supported at a time.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from riskframe.sources import files

COMPLETE_MARKER = "_COMPLETE"
REPORT_FILE = "report.json"
_VERSION_DIGITS = 9
_VERSION_GLOB = "[0-9]" * _VERSION_DIGITS + "-*"

log = logging.getLogger(__name__)


@contextmanager
def new_version(
    spark: SparkSession, location: str, tag: str | None = None
) -> Iterator[str]:
    """Yield a new version directory under ``location`` and commit it if the block succeeds."""
    tag = uuid.uuid4().hex[:8] if tag is None else validate_tag(tag)
    latest_version = next(map(get_version_number, list_versions(spark, location)), 0)
    folder = f"{location}/{latest_version + 1:0{_VERSION_DIGITS}}-{tag}"
    yield folder
    files.write_text(spark, f"{folder}/{COMPLETE_MARKER}", "")


def validate_tag(tag: str) -> str:
    """Return the tag, or raise ``ValueError`` if it is not safe to use in a file name."""
    if not re.fullmatch(r"[\w.-]+", tag):
        raise ValueError(
            f"a version tag may hold letters, digits, '_', '.' and '-': {tag!r}"
        )
    return tag


def list_versions(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield all version directories under ``location``, complete or not, newest first."""
    for name in files.list_names_descending(spark, f"{location}/{_VERSION_GLOB}"):
        yield f"{location}/{name}"


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a version directory has a completion marker."""
    return files.exists(spark, f"{folder}/{COMPLETE_MARKER}")


def list_complete_versions(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield the complete version directories under ``location``, newest first."""
    return (
        folder
        for folder in list_versions(spark, location)
        if is_complete(spark, folder)
    )


def get_current_version(spark: SparkSession, location: str) -> str:
    """Return the latest complete version directory, or ``location`` itself if there is none."""
    return next(list_complete_versions(spark, location), location)


def get_version_number(folder: str) -> int:
    """Return a version's sequence number, starting at 1."""
    return int(folder.rpartition("/")[2][:_VERSION_DIGITS])


def get_version_tag(folder: str) -> str:
    """Return the tag that a version was created with."""
    return folder.rpartition("/")[2][_VERSION_DIGITS + 1 :]


def read_report(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read the metrics report stored alongside a job's tables."""
    return files.read_json(spark, f"{folder}/{REPORT_FILE}")


def write_report(spark: SparkSession, folder: str, report: Mapping[str, Any]) -> None:
    """Log a job's metrics and write them alongside its tables."""
    for name, metrics in report.items():
        log.info("%s: %s", name, metrics)
    files.write_json(spark, f"{folder}/{REPORT_FILE}", report)
