"""Helpers for the name-to-DataFrame mappings that represent exports, tables, collections and graph sets."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

Frames = Mapping[str, DataFrame]
Name = TypeVar("Name")
Result = TypeVar("Result")


class LazyFrames(Frames):
    """A mapping that builds each DataFrame on first access, so a job opens only the inputs it needs."""

    def __init__(self, **builders: Callable[[], DataFrame]) -> None:
        self._builders = builders
        self._locks = {name: Lock() for name in builders}
        self._built: dict[str, DataFrame] = {}

    @classmethod
    def loading(
        cls, names: Iterable[str], loader: Callable[[str], DataFrame]
    ) -> LazyFrames:
        """Create a lazy mapping that builds each DataFrame by calling ``loader(name)``."""
        return cls(**{name: partial(loader, name) for name in names})

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._built:
                self._built[name] = self._builders[name]()
            return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def run_concurrently(
    spark: SparkSession, names: Iterable[Name], func: Callable[[Name], Result]
) -> dict[Name, Result]:
    """Run the independent Spark jobs of ``func(name)`` concurrently, so small tables don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(func), name)
            for name in names
        }
        return {name: future.result() for name, future in futures.items()}


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), frames)


def create_local_frame(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: StructType
) -> DataFrame:
    """Create a small local DataFrame. The optimizer knows its size, so it can eliminate joins against an empty one."""
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(schema.fieldNames())
    }
    return spark.createDataFrame(pa.table(columns), schema)


def count_rows_by_frame(
    frames: Frames, name_column: str = "table_name", count_column: str = "row_count"
) -> DataFrame:
    """Return one row per DataFrame with its row count, including empty DataFrames."""
    return union_all(
        df.select(lit(name).alias(name_column), count("*").alias(count_column))
        for name, df in frames.items()
    )
