"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source gets a word budget, which is first filled with complete epochs of the source. For the remainder, every
document is assigned an exponentially distributed sampling key divided by its quality weight, and documents are
selected in key order until their cumulative size is closest to the budget.

Keys are derived from hashes, so results are deterministic across reruns and task retries. Only sizes and keys are
sorted, and the sort is partitioned, so a source of any size is distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    regexp_count,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from shopreach.llm.columns import text_or_empty
from shopreach.operators.joins import skew_join
from shopreach.operators.ordered import with_row_number, with_running_aggregate
from shopreach.sources.scratch import ScratchFolder, materialize

_MIN_QUALITY = 1e-9


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def prose_quality_weight() -> Column:
    """Return a heuristic quality weight: the fraction of letters and whitespace in ``text``, cubed."""
    non_prose_chars = length(regexp_replace(text_or_empty(), r"[\p{L}\s]+", ""))
    return F.pow(1 - try_divide(non_prose_chars, length(text_or_empty())), 3)


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last.

    Row numbering is distributed, so this scales to high-cardinality sources such as one per website.
    """
    ordered = documents.select("source").distinct().orderBy(asc_nulls_last("source"))
    numbered = with_row_number(
        materialize(ordered.withColumn("place", monotonically_increasing_id())),
        [],
        "place",
        "n",
    )
    return numbered.select(
        "source",
        lit(list(cycle))[((col("n") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def _null_safe_source_key() -> Column:
    """Encode ``source`` as a null-safe join key."""
    return to_json(struct(col("source").cast("string"))).alias("source_key")


@dataclass(frozen=True)
class Mixture:
    """A data mix of ``volume`` times the corpus word count, allocated by ``weights`` (``source``, ``weight``).

    Each source is capped at ``max_epochs`` times its size. The excess is redistributed to the other sources by weight,
    and is dropped once all are at capacity. ``quality`` is a document column that gives each document's sampling
    weight for its source's partial epoch.

    Null is treated as a regular source. A source without a positive weight is excluded, and one listed twice uses its
    larger weight. Null and empty texts have size 0. Documents are never split, so a source misses its target by at
    most half a document. Documents with a null, NaN or non-positive quality are sampled last. Rows with the same id,
    text and quality get the same sampling key and are selected together. Empty input produces empty output.
    """

    weights: DataFrame
    volume: float = 1.0
    max_epochs: int = 1
    quality: Column | None = None
    seed: int = 0

    def _key(self) -> Column:
        hash_bits = shiftrightunsigned(
            xxhash64(lit(self.seed), "doc_id", text_or_empty()), 12
        )
        quality = (
            lit(1.0)
            if self.quality is None
            else nanvl(self.quality.cast("double"), lit(0.0))
        )
        return (
            -log((hash_bits + 0.5) / 2.0**52) / greatest(quality, lit(_MIN_QUALITY))
        ).alias("key")

    def _draws(self, documents: DataFrame) -> DataFrame:
        return documents.select(
            "doc_id",
            "source",
            _null_safe_source_key(),
            word_count().alias("size"),
            self._key(),
        )

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Add each source's ``target`` by water-filling: raise words per unit weight until no new source hits its cap."""
        size = col("source_size")
        weight = col("weight")
        capacity = when(weight > 0, size * float(self.max_epochs)).otherwise(0.0)
        level, prev_capped_count = 0.0, None
        while True:
            is_capped = weight * level >= capacity
            total, capped_count, allocated, uncapped_weight = sources.agg(
                F.sum(size),
                count_if(is_capped),
                F.sum(when(is_capped, capacity)),
                F.sum(when(~is_capped, weight)),
            ).first()
            if capped_count == prev_capped_count or not uncapped_weight:
                return sources.withColumn(
                    "target", least(weight * level, capacity)
                ).drop("weight")
            level = max(
                level, (total * self.volume - (allocated or 0.0)) / uncapped_weight
            )
            prev_capped_count = capped_count

    def _budgets(self, keyed_docs: DataFrame) -> DataFrame:
        """Compute each source's size, ``target``, complete ``epochs`` and partial-epoch cutoff (``last_key``)."""
        weight = nanvl(col("weight").cast("double"), lit(0.0))
        weights = self.weights.groupBy(_null_safe_source_key()).agg(
            F.max(weight).alias("weight")
        )
        sizes = keyed_docs.groupBy("source_key").agg(F.sum("size").alias("source_size"))
        weighted = sizes.join(weights, "source_key", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
        with ScratchFolder(keyed_docs.sparkSession) as scratch:
            epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
            targets = self._targets(scratch.save(weighted)).withColumn("epochs", epochs)
            key_sizes = scratch.save(
                keyed_docs.groupBy("source_key", "key").agg(F.sum("size").alias("size"))
            )
            running_totals = with_running_aggregate(
                key_sizes, ["source_key"], "key", F.sum, col("size"), "words_so_far"
            )
            remainder = col("target") - col("epochs") * col("source_size")
            midpoint = col("words_so_far") - col("size") / 2
            sampled = skew_join(running_totals, targets, ["source_key"]).filter(
                midpoint < remainder
            )
            cutoffs = sampled.groupBy("source_key").agg(F.max("key").alias("last_key"))
            return materialize(targets.join(cutoffs, "source_key", "left"))

    @staticmethod
    def _with_copies(df: DataFrame, budgets: DataFrame) -> DataFrame:
        extra_copy = when(col("key") <= col("last_key"), 1).otherwise(0)
        return skew_join(df, budgets, ["source_key"]).withColumn(
            "copies", col("epochs") + extra_copy
        )

    def plan(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source``."""
        keyed_docs = materialize(self._draws(documents))
        planned = self._with_copies(keyed_docs, self._budgets(keyed_docs)).withColumn(
            "taken", col("size") * col("copies")
        )
        return planned.select(
            "doc_id", "size", "source_size", "target", "taken", "copies", "source"
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return one row per sampled copy, with a 1-based ``epoch`` that overwrites any column of that name."""
        with ScratchFolder(documents.sparkSession) as scratch:
            budgets = self._budgets(scratch.save(self._draws(documents)))
        planned = self._with_copies(
            documents.select(
                struct("*").alias("row"), _null_safe_source_key(), self._key()
            ),
            budgets,
        )
        epochs = explode(
            when(col("copies") > 0, sequence(lit(1), col("copies").cast("int")))
        )
        exploded = planned.select("row", epochs.alias("epoch"))
        return exploded.select(
            col("row").withField("epoch", col("epoch")).alias("row")
        ).select("row.*")
