"""A Parquet table with upserts, for clusters without a table format that supports ``MERGE``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.sources import files
from riskframe.sources.schemas import Schema, conform_to_schema, to_ddl
from riskframe.sources.tables import create_small_df
from riskframe.sources.versions import (
    list_versions,
    is_complete,
    new_version,
    get_version_number,
    get_version_tag,
)

_CHANGES = "changes"
_COMPACTION_TAG_PREFIX = "since-"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per ``key``.

    An upsert writes only the changed rows, as a new version; reads return the latest row per key.
    Upserts are idempotent, so micro-batches can be replayed safely. Versions are compacted once
    there are ``max_versions``, which bounds the number of rows read per key.
    """

    spark: SparkSession
    location: str
    schema: Schema
    key: str
    max_versions: int = 16

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows atomically. Keys must be unique within ``df``."""
        self._write(conform_to_schema(df, self.schema), _CHANGES)
        if len(versions := self._live_versions()) >= self.max_versions:
            self._merge_newest(versions)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        versions = self._live_versions()
        return (
            self._newest_rows(versions)
            if versions
            else create_small_df(self.spark, [], self.schema)
        )

    def _merge_newest(self, versions: list[str]) -> None:
        """Compact the latest versions into one.

        A large older version is skipped until the newer ones add up to half its size.
        """
        sizes = [files.size_in_bytes(self.spark, folder) for folder in versions]
        n = next(
            (n for n in range(2, len(versions)) if sizes[n] > 2 * sum(sizes[:n])),
            len(versions),
        )
        self._write(
            self._newest_rows(versions[:n]),
            f"{_COMPACTION_TAG_PREFIX}{_get_min_covered_version(versions[n - 1])}",
        )

    def _write(self, df: DataFrame, tag: str) -> None:
        with new_version(self.spark, self.location, tag) as folder:
            df.write.parquet(folder)

    def _newest_rows(self, folders: list[str]) -> DataFrame:
        df = self.spark.read.schema(to_ddl(self.schema)).parquet(*folders)
        if len(folders) == 1:
            return df
        window_spec = Window.partitionBy(self.key).orderBy(F.desc("_version"))
        return (
            df.withColumn("_version", F.substring_index("_metadata.file_path", "/", -2))
            .withColumn("_age", F.row_number().over(window_spec))
            .where("_age = 1")
            .select(*self.schema)
        )

    def _live_versions(self) -> list[str]:
        """Return the complete versions not superseded by a compaction, newest first."""
        versions = []
        for folder in list_versions(self.spark, self.location):
            is_superseded = versions and get_version_number(
                folder
            ) >= _get_min_covered_version(versions[-1])
            if not is_superseded and is_complete(self.spark, folder):
                versions.append(folder)
                if _get_min_covered_version(folder) == 1:
                    break
        return versions


def _get_min_covered_version(folder: str) -> int:
    """Return the lowest version number whose rows are included in this version."""
    tag = get_version_tag(folder)
    return (
        get_version_number(folder)
        if tag == _CHANGES
        else int(tag.removeprefix(_COMPACTION_TAG_PREFIX))
    )
