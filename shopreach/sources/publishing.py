"""Publish versioned outputs atomically, without deleting existing data.

Each run writes to its own numbered folder and commits it by creating an empty marker file of the same name.
Readers never see partial output, a failed rerun leaves the previous version current, and existing files in the
output folder are never lost. Each output supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shopreach.sources.filesystem import join_path, create_marker, list_names

MARKERS_FOLDER = "_published"

# Version kinds: a single change, all changes compacted from version N onward ("since<N>"), or a full snapshot.
# The last two include the change with their own version number.
CHANGE = "change"
SINCE = "since"
FULL = "full"


class Version(NamedTuple):
    """A published version of an output, stored in its own folder."""

    number: int
    kind: str
    path: str

    @property
    def first(self) -> int:
        """The number of the earliest change included in this version."""
        if self.kind.startswith(SINCE):
            return int(self.kind.removeprefix(SINCE))
        return -1 if self.kind == FULL else self.number


def versions(spark: SparkSession, folder: str) -> list[Version]:
    """List the published versions of an output, oldest first."""

    def parse_version(name: str) -> Version:
        number, kind, _ = name.split("-")
        return Version(int(number), kind, join_path(folder, name))

    return sorted(
        map(parse_version, list_names(spark, join_path(folder, MARKERS_FOLDER)))
    )


def next_version_number(spark: SparkSession, folder: str) -> int:
    """Return the next version number for an output."""
    return max((version.number for version in versions(spark, folder)), default=-1) + 1


def list_live_versions(
    spark: SparkSession, folder: str, before: int | None = None
) -> list[Version]:
    """List the fewest versions that cover each change exactly once, optionally only those prior to ``before``."""
    candidates = [
        version
        for version in versions(spark, folder)
        if before is None or version.number < before
    ]
    live_versions: list[Version] = []
    for version in sorted(
        candidates, key=lambda version: (-version.number, version.first)
    ):
        if not live_versions or version.number < live_versions[-1].first:
            live_versions.append(version)
    return live_versions[::-1]


def resolve_current_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest version, or the folder itself if it has no published versions."""
    published = versions(spark, folder)
    return published[-1].path if published else folder


def list_superseded_folders(spark: SparkSession, folder: str) -> list[str]:
    """List version folders that neither the current nor the previous state needs, for a retention job to delete."""
    latest_number = next_version_number(spark, folder) - 1
    retained = list_live_versions(spark, folder, before=latest_number)
    return [
        version.path
        for version in versions(spark, folder)
        if version.number < latest_number and version not in retained
    ]


@contextmanager
def new_version(
    spark: SparkSession, folder: str, number: int | None = None, kind: str = FULL
) -> Iterator[str]:
    """Yield a new version path to write to, and publish it if the block exits without an error."""
    number = next_version_number(spark, folder) if number is None else number
    name = f"{number:06d}-{kind}-{uuid4().hex[:8]}"
    yield join_path(folder, name)
    create_marker(spark, join_path(folder, MARKERS_FOLDER, name))


def publish_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Publish rows as a Parquet version that supersedes the folder's previous output, and read them back."""
    with new_version(rows.sparkSession, folder) as path:
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
