"""JSON documents: written one per line, read in whichever layout they were delivered."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    sha2,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from shopreach.frames import union_all
from shopreach.schemas import TEXT, make_schema
from shopreach.sources.compression import GZIP_WRITE_OPTIONS
from shopreach.sources.filesystem import escape_glob_path

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A line that is blank or could be a whole object or array. A value spread over lines always has another kind.
_JSON_LINE_PATTERN = r"(?s)\A\s*(\{.*\}|\[.*\])?\s*\z"

# The names Spark gives to the files it writes, which always hold one document per line.
_SPARK_PART_FILE_PATTERN = re.compile(r"/part-\d+-[0-9a-f-]{36}[.-]c\d+\.json[^/]*$")


def write_json(
    documents: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compressed: bool = False,
) -> None:
    """Write a new folder with one document per line, null fields spelled out, plain or ``compressed`` with gzip."""
    options = GZIP_WRITE_OPTIONS if compressed else {}
    documents.write.options(**options).partitionBy(*partition_by).json(
        path, ignoreNullFields=False
    )


def _detect_multiline_files(
    spark: SparkSession, files: Sequence[str]
) -> dict[str, bool]:
    """For each of the files that has content, whether its documents span several lines."""
    if not files:
        return {}
    lines = spark.read.text([escape_glob_path(file) for file in files])
    layouts = lines.groupBy("_metadata.file_path").agg(
        bool_or(~col("value").rlike(_JSON_LINE_PATTERN))
    )
    return dict(layouts.collect())


def read_json(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read files and folders as one collection, and fail on anything that is not valid for the schema.

    Each file may hold an array of documents, a single document, or one document per line. Only the last
    layout can be split over tasks, so large collections should come that way or in many files.
    """

    def load(locations: Sequence[str], spread: bool) -> DataFrame:
        reader = spark.read.options(
            **_STRICT_JSON_OPTIONS,
            mode="FAILFAST",
            multiLine=spread,
            recursiveFileLookup=True,
        )
        return reader.json(list(locations), schema)

    by_line = load(paths, spread=False)
    files = by_line.inputFiles()
    layouts = _detect_multiline_files(
        spark, [file for file in files if not _SPARK_PART_FILE_PATTERN.search(file)]
    )
    if not any(layouts.values()):
        return by_line
    layouts.update(
        (file, False) for file in files if _SPARK_PART_FILE_PATTERN.search(file)
    )
    return union_all(
        load(
            [escape_glob_path(file) for file in layouts if layouts[file] == spread],
            spread,
        )
        for spread in set(layouts.values())
    )


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file under a folder: its path as ``file_id`` and its text as ``body``."""
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return files.select("_metadata.file_path", "value").toDF("file_id", "body")


def parse_documents(
    files: DataFrame, body: str, schema: StructType, name: str
) -> DataFrame:
    """Add the array ``name`` with the documents in each file's text: one array of them, or a single one.

    It is null for any other text, even if that begins with whole documents.
    """
    text = col(body)
    single = text.rlike(r"\A\s*\{")
    as_array = when(single, concat(lit("["), text, lit("]"))).otherwise(text)

    # Spark's parser stops after the first value and ignores whatever follows. The text is therefore put in an
    # envelope whose last field, a digest that the text cannot contain, is only reached if nothing follows.
    digest = sha2(text, 256)
    envelope = concat(
        lit('{"content":['), as_array, lit('],"end":"'), digest, lit('"}')
    )
    parsed = from_json(
        envelope,
        make_schema(content=ArrayType(ArrayType(schema)), end=TEXT),
        _STRICT_JSON_OPTIONS,
    )

    def checked(result: Column) -> Column:
        documents = get(result["content"], 0)
        one_value = (size(result["content"]) == 1) & (~single | (size(documents) == 1))
        return when(
            (result["end"] == digest) & one_value & forall(documents, isnotnull),
            documents,
        )

    # Binding the result to a lambda variable has the text parsed once rather than at every use.
    return files.withColumn(name, transform(array(parsed), checked)[0])
