"""Helpers for building small test corpora."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shopreach.frames import create_local_frame

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """key row count size shard home offset data spans found group member locator digest score toxic draw weight
    source_key copies matches match host path target words""".split()


def table(spark, schema, rows):
    return create_local_frame(spark, list(rows), StructType.fromDDL(schema))


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def make_corpus(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def expected_corpus_rows(rows):
    """Return the expected filter output for these rows, including the columns added by ``make_corpus``."""
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]


def generate_text(seed, num_words):
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 11)))
        for _ in range(num_words)
    )


def read_sample_rows(data_dir, table_name, *columns):
    """Read the given columns of a sample table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(
                Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )
