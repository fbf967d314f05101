"""Resumable multi-stage pipeline runs.

Each stage writes a version, tagged with the run id, to its own directory under the run's output.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from riskframe.sources import files
from riskframe.sources.scratch import scratch_scope
from riskframe.sources.versions import (
    validate_tag,
    list_complete_versions,
    get_version_tag,
)

ARGUMENTS_NAME = "arguments"

log = logging.getLogger(__name__)


class StagedRun:
    """A resumable run of the named ``stages``. Its ``arguments`` are saved before any stage starts.

    Without a ``run_id``, the latest run is resumed if it is incomplete and has the same arguments;
    otherwise a new run starts. Passing the id of a run with different arguments is an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        stages: Sequence[str],
        arguments: dict,
        run_id: str | None = None,
    ):
        self._spark, self._output = spark, output
        self.id = (
            run_id
            or self._resumable(stages, arguments)
            or f"run-{uuid.uuid4().hex[:12]}"
        )
        if (saved_arguments := self._recorded(self.id)) is None:
            files.write_json(spark, self._record(self.id), arguments)
        elif saved_arguments != arguments:
            raise ValueError(
                f"{self.id} was begun with other arguments: {saved_arguments}"
            )

    def stage(self, name: str, job: Callable[..., str], **options) -> str:
        """Run ``job(location, tag=...)`` and return its output directory.

        If the stage already completed in this run, its existing output is reused. The job's
        intermediate tables are deleted as soon as it ends.
        """
        if folder := self._finished(name, self.id):
            log.info("%s of %s is already in %s", name, self.id, folder)
            return folder
        with scratch_scope(self._spark):
            return job(f"{self._output}/{name}", tag=self.id, **options)

    def _resumable(self, stages: Sequence[str], arguments: dict) -> str | None:
        first_stage_versions = list_complete_versions(
            self._spark, f"{self._output}/{stages[0]}"
        )
        latest_run_id = next(map(get_version_tag, first_stage_versions), None)
        if not latest_run_id or self._finished(stages[-1], latest_run_id):
            return None
        return latest_run_id if self._recorded(latest_run_id) == arguments else None

    def _finished(self, stage: str, run_id: str) -> str | None:
        versions = list_complete_versions(self._spark, f"{self._output}/{stage}")
        return next(
            (folder for folder in versions if get_version_tag(folder) == run_id), None
        )

    def _record(self, run_id: str) -> str:
        return f"{self._output}/{ARGUMENTS_NAME}/{validate_tag(run_id)}.json"

    def _recorded(self, run_id: str) -> dict | None:
        path = self._record(run_id)
        return (
            files.read_json(self._spark, path)
            if files.exists(self._spark, path)
            else None
        )
