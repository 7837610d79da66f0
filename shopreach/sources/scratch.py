"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Writing a table truncates the plan's lineage, protects against executor loss and gives the optimizer accurate size
statistics. Each :class:`ScratchFolder` creates its own folder and only deletes the data it wrote there.
"""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shopreach.sources.compression import TABLE_CODEC
from shopreach.sources.filesystem import join_path, get_filesystem_and_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It must be configured unless Spark is running in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopreach-"))
    return sc.getCheckpointDir()


class ScratchFolder:
    """A temporary folder, deleted when its ``with`` block exits or otherwise when the application ends."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._tables: dict[DataFrame, str] = {}
        self.name = f"shopreach_{uuid4().hex}"
        self.folder = join_path(get_checkpoint_folder(spark), self.name)
        file_system, hadoop_path = get_filesystem_and_path(spark, self.folder)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        file_system, hadoop_path = get_filesystem_and_path(self._spark, self.folder)
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the scratch folder."""
        return join_path(self.folder, name)

    def save(self, rows: DataFrame, compact: bool = False) -> DataFrame:
        """Eagerly write the rows to Parquet and read them back. ``compact`` trades speed for better compression."""
        path = self.path(uuid4().hex)
        rows.write.parquet(path, compression=TABLE_CODEC if compact else None)
        saved_df = self._spark.read.schema(rows.schema).parquet(path)
        self._tables[saved_df] = path
        return saved_df

    def replace(self, previous_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Save the next iteration's state and delete the previous one."""
        next_df = self.save(rows)
        self.release(previous_df)
        return next_df

    def release(self, saved_df: DataFrame) -> None:
        """Delete the files backing a DataFrame returned by :meth:`save`."""
        file_system, hadoop_path = get_filesystem_and_path(
            self._spark, self._tables.pop(saved_df)
        )
        file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows for reuse across steps, keeping them until the application ends."""
    return ScratchFolder(rows.sparkSession).save(rows)


def resolve_output_folder(spark: SparkSession, folder: str | None) -> str:
    """Return ``folder`` if given, or a temporary folder that is deleted when the application ends."""
    return folder or ScratchFolder(spark).folder
