"""Compression settings for table data files."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Spark's default codec (Snappy) only compresses repeated sequences, so hex-encoded ids stay at twice their binary size.
TABLE_CODEC = "zstd"

# Gzip files are not splittable (one task reads each file), so cap the number of records per file.
GZIP_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": "250000",
}


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory as zstd-compressed Parquet."""
    df.write.parquet(path, compression=TABLE_CODEC)
