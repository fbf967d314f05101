"""Scratch space for intermediate results, on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "scratch folders", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        not configured_dir or urlsplit(configured_dir).path.rstrip("/") in current_dir
    ):
        return current_dir
    if not configured_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="riskframe-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    folder = f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    if (scratch_dirs := _scoped_scratch_dirs.get()) is not None:
        scratch_dirs.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created in the block, even if it raises.

    DataFrames built in the block may depend on those directories, so write them out before exit.
    """
    scratch_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for folder in scratch_dirs:
            fs, hadoop_path = files.locate(spark, folder)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint so that reuse does not recompute it."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()
