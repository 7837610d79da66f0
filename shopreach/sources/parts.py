"""Write rows as consecutively numbered partitions, each a standalone output."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shopreach.sources.filesystem import join_path, exists


@dataclass(frozen=True)
class Partitioning:
    """A layout of ``count`` partitions. ``number`` names the partition column and ``position`` the sort column."""

    count: int
    number: str
    position: str

    def folders(self, path: str) -> list[str]:
        """Return the partition folders under a path, in order."""
        return [
            join_path(path, f"{self.number}={number}")
            for number in range(1, self.count + 1)
        ]

    def write(
        self,
        df: DataFrame,
        columns: Sequence[str],
        path: str,
        write_fn: Callable[..., None],
    ) -> None:
        """Write ``columns`` for all partitions in one pass, then write an empty output for each empty partition."""
        sorted_df = df.sortWithinPartitions(self.number, self.position)
        write_fn(
            sorted_df.select(*columns, self.number), path, partition_by=[self.number]
        )
        for folder in self.folders(path):
            if not exists(df.sparkSession, folder):
                write_fn(df.select(*columns).limit(0), folder)
