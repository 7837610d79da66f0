"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can access."""

from __future__ import annotations

import re
from collections.abc import Iterable
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to a folder path."""
    return "/".join([str(folder).rstrip("/"), *segments])


def escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape its glob characters so Spark reads exactly that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid two Py4J calls per file.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        paths
    ).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file, failing if it already exists. The file is empty, so it cannot be partially written."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    file_system.create(hadoop_path, False).close()


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def require_paths(spark: SparkSession, paths: Iterable[str]) -> None:
    """Raise ``FileNotFoundError`` listing any paths that do not exist."""
    missing = [str(path) for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"not found: {', '.join(missing)}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    spark._jvm.org.apache.hadoop.fs.FileUtil.write(
        *get_filesystem_and_path(spark, path), bytearray(text.encode())
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(
            spark._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream)
        ).decode()
    finally:
        stream.close()


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move Spark part files from one folder to another. Rerunning completes an interrupted move."""
    for name in list_names(spark, source):
        if name.startswith("part-"):
            file_system, path = get_filesystem_and_path(spark, join_path(source, name))
            if not file_system.rename(
                path, get_filesystem_and_path(spark, join_path(target, name))[1]
            ):
                raise OSError(
                    f"{join_path(source, name)} could not be moved to {target}"
                )


def fingerprint_files(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a hash that changes when a file under the paths is added, removed or rewritten. Reads only metadata."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return (
        files.agg(
            F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
        ).first()[0]
        or "0"
    )
