"""Exact set similarity join using prefix filtering (Bayardo, Ma and Srikant, 2007).

Pairing all sets that contain an element is quadratic in the element's frequency. However, two sets that share
``t`` elements still share one after each drops its ``t - 1`` most frequent elements (its suffix). Frequent
elements, such as a crawler in every product's audience or a wholesale basket, therefore generate no candidate
pairs. They are only looked up during verification, for the pairs that can still meet the thresholds.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, least, lit, struct, when

from shopreach.operators.joins import skew_join
from shopreach.operators.tiles import TILE_SIZE, salted_join
from shopreach.sources.scratch import materialize

# An element in at most this many sets is cheaper to join on than to look up during verification.
FREQUENT_ELEMENT_THRESHOLD = 32


def _profiles(
    members: DataFrame, min_shared: int, min_similarity: Fraction, common_above: int
) -> DataFrame:
    """Compute the ``size``, prefix frequency ``cutoff`` and suffix size (``aside``) of each sufficiently large set.

    The smaller set ``a`` of a pair must share a greater fraction of its elements than the larger set ``b``, so
    its suffix can be longer. The windows run over a set's distinct frequencies, whose count is bounded by the
    square root of twice the total row count.
    """
    histogram = members.groupBy(
        "set", greatest("frequency", lit(common_above)).alias("frequency")
    ).count()
    set_window = Window.partitionBy("set")
    sizes_df = histogram.withColumns(
        {
            "size": F.sum("count").over(set_window),
            "aside": F.sum("count").over(set_window.orderBy(desc("frequency")))
            - col("count"),
        }
    )
    size, suffix_size = col("size"), col("aside")

    def build_profile(min_overlap: Fraction) -> Column:
        is_valid_cutoff = (suffix_size < min_shared) | (
            suffix_size * min_overlap.denominator < size * min_overlap.numerator
        )
        cutoff = F.min(when(is_valid_cutoff, col("frequency"))).alias("cutoff")
        return struct(
            "set",
            "size",
            cutoff,
            F.max(when(is_valid_cutoff, suffix_size)).alias("aside"),
        )

    profile_a = build_profile(2 * min_similarity / (1 + min_similarity))
    profile_b = build_profile(min_similarity)
    return (
        sizes_df.filter(size >= min_shared)
        .groupBy("set", "size")
        .agg(profile_a.alias("a"), profile_b.alias("b"))
    )


def _candidates(
    profiled: DataFrame, min_similarity: Fraction, tile_side: int
) -> DataFrame:
    """Return pairs (smaller ``a``, larger ``b``) that pass the size filter, with their prefix overlap in ``shared``."""
    prefixes = (
        profiled.filter(col("frequency") <= col(side)["cutoff"]).select("element", side)
        for side in "ab"
    )
    return (
        salted_join(*prefixes, ["element"], tile_side)
        .filter(struct("a.size", "a.set") < struct("b.size", "b.set"))
        .filter(
            col("a.size") * min_similarity.denominator
            >= col("b.size") * min_similarity.numerator
        )
        .groupBy("a", "b")
        .agg(count("*").alias("shared"))
    )


def find_overlapping_sets(
    memberships: DataFrame,
    min_shared: int,
    min_similarity: Fraction = Fraction(0),
    common_above: int = FREQUENT_ELEMENT_THRESHOLD,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Find all set pairs with at least ``min_shared`` shared elements and Jaccard similarity >= ``min_similarity``.

    ``memberships`` must contain distinct, non-null ``(set, element)`` rows. The result has ``set_a < set_b``,
    ``shared``, ``size_a`` and ``size_b``. ``common_above`` and ``tile_side`` only affect performance.
    """

    def meets_thresholds(overlap: Column) -> Column:
        union_size = col("a.size") + col("b.size") - overlap
        return (overlap >= min_shared) & (
            overlap * min_similarity.denominator
            >= union_size * min_similarity.numerator
        )

    frequencies = memberships.groupBy("element").agg(count("*").alias("frequency"))
    members = materialize(skew_join(memberships, frequencies, ["element"]))
    profiles = materialize(_profiles(members, min_shared, min_similarity, common_above))
    profiled = skew_join(members.filter(col("frequency") > 1), profiles, ["set"])

    # Both prefixes are complete up to the lower of a pair's cutoffs, so any shared element that the join
    # missed must be in the suffix of the set with that cutoff.
    a_has_lower_cutoff = col("a.cutoff") <= col("b.cutoff")
    lower_cutoff_set = when(a_has_lower_cutoff, col("a")).otherwise(col("b"))
    higher_cutoff_set = when(a_has_lower_cutoff, col("b")).otherwise(col("a"))
    candidates = _candidates(profiled, min_similarity, tile_side)
    viable_candidates = materialize(
        candidates.filter(meets_thresholds(col("shared") + lower_cutoff_set["aside"]))
    )
    suffix_elements = profiled.filter(col("frequency") > col("a.cutoff")).select(
        "set", "element", "frequency"
    )
    frequent_elements = members.filter(col("frequency") > common_above)
    suffix_matches = (
        skew_join(
            viable_candidates.withColumn("set", lower_cutoff_set["set"]),
            suffix_elements,
            ["set"],
        )
        .filter(col("frequency") > lower_cutoff_set["cutoff"])
        .withColumn("set", higher_cutoff_set["set"])
        .join(frequent_elements, ["set", "element"], "left_semi")
        .select("a", "b", lit(1).alias("shared"))
    )
    first = least("a", "b")
    second = greatest("a", "b")
    return (
        viable_candidates.unionByName(suffix_matches)
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
        .filter(meets_thresholds(col("shared")))
        .select(first["set"], second["set"], "shared", first["size"], second["size"])
        .toDF("set_a", "set_b", "shared", "size_a", "size_b")
    )
