"""Build a training corpus: filter toxic documents, deduplicate, decontaminate against benchmarks and mix sources.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables, and returns rows of ``docs`` with all input columns preserved, regardless of their names. Every stage processes
the full text, treats null text as empty, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopreach.llm.decontamination import drop_contaminated
from shopreach.llm.exact_copies import drop_exact_duplicates
from shopreach.llm.near_copies import drop_near_duplicates
from shopreach.llm.queries import read_table, toxicity_model, training_mixture
from shopreach.llm.toxicity import drop_toxic
from shopreach.sources.scratch import ScratchFolder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with toxicity >= 0.5 under a model fit on the labels in ``sf_dir``. Without labels, keep all rows."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null ids rank lowest."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, using a Jaccard threshold of 0.8 over five-word shingles.

    The row with the smallest id is kept, with nulls sorted last. Texts with no words never match another text.
    """
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the training mixture, emitting each zero to two times, numbered by ``epoch``.

    A null source is treated as its own source.
    """
    return training_mixture(docs).apply(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("ngram_jaccard_join", without_near_copies),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("source_mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written to the shared checkpoint folder and read back."""
    (_, first_stage), *remaining_stages = STAGES
    scratch = ScratchFolder(spark)
    docs = scratch.save(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in remaining_stages:
        docs = scratch.replace(docs, stage(spark, docs, sf_dir))
    return docs
