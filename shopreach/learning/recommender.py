"""Recommend unseen products based on each user's category affinities.

Every product belongs to one node (the ``shelf`` column) at each level of a hierarchy: shop, department and category.
In this mixture model a user picks a level, then a node in proportion to their past interactions, then a product in
that node in proportion to its overall popularity. The level weights are fitted by leave-one-out likelihood.

Within a node, the product ranking is the same for all users. A user's best recommendations are therefore among the
top unseen products of the nodes they visited, which gives an exact top-k without scoring the whole catalogue.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    isnotnull,
    lit,
    log,
    posexplode,
    size,
    sort_array,
    struct,
    substring_index,
    try_divide,
    xxhash64,
)

from shopreach.frames import Frames, run_concurrently, union_all
from shopreach.operators.dedup import replicate_rows, last_per_key
from shopreach.operators.joins import filter_known_keys, skew_join
from shopreach.operators.ordered import with_row_number
from shopreach.operators.ranking import POSITION, top_k
from shopreach.sources.filesystem import join_path
from shopreach.sources.scratch import materialize

USER_PRODUCT_KEYS = ["user_id", "product_id"]
LEVELS = ("shop", "department", "category")
ROOT_CATEGORY = 0

# The grid search over level weights uses a step size of 1 / WEIGHT_STEPS.
WEIGHT_STEPS = 10


@dataclass(frozen=True)
class CategoryAffinityModel:
    """Product rankings per node (``shelves``), user-node affinities (``tastes``) and past interactions (``seen``)."""

    shelves: DataFrame
    tastes: DataFrame
    seen: DataFrame

    def save(self, path: str) -> None:
        """Write the model's tables as Parquet to a new directory."""
        run_concurrently(
            self.seen.sparkSession,
            (field.name for field in fields(self)),
            lambda name: getattr(self, name).write.parquet(join_path(path, name)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryAffinityModel:
        """Load a model written by :meth:`save`."""
        return cls(
            *(spark.read.parquet(join_path(path, field.name)) for field in fields(cls))
        )

    def popularity_only(self) -> CategoryAffinityModel:
        """Return a baseline model that ranks products by overall popularity alone."""
        return replace(self, tastes=self.tastes.filter(col("shelf") == ROOT_CATEGORY))

    def recommend(self, k: int = 5) -> DataFrame:
        """Return each user's top ``k`` unseen products by ``score``, the modelled probability of being chosen next."""
        candidate_ranks = replicate_rows(self.tastes, col("seen") + k, "place")
        scored = (
            skew_join(candidate_ranks, self.shelves, ["shelf", "place"])
            .groupBy(USER_PRODUCT_KEYS)
            .agg(F.max(col("strength") * col("users")).alias("score"))
            .join(self.seen, USER_PRODUCT_KEYS, "left_anti")
        )
        top_products = top_k(scored, ["user_id"], [desc("score"), "product_id"], k)
        return top_products.select("user_id", POSITION, "product_id", "score")


def _build_catalogue(
    interactions: DataFrame, seen: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return each product's number of ``users`` and the hierarchy ``path`` to its most frequent category."""
    category_counts = interactions.groupBy("product_id", "category_id").count()
    primary_categories = last_per_key(
        category_counts,
        ["product_id"],
        struct(isnotnull("category_id"), "count", "category_id"),
    )
    department = xxhash64(substring_index("category_code", ".", 1))
    path = array(lit(ROOT_CATEGORY), department, xxhash64(department, "category_id"))
    user_counts = seen.groupBy("product_id").agg(count("*").alias("users"))
    categorised = skew_join(primary_categories, categories, ["category_id"], "left")
    return categorised.join(user_counts, "product_id").select(
        "product_id", "users", path.alias("path")
    )


def _explode_category_path(df: DataFrame) -> DataFrame:
    """Explode ``path`` into one row per node (``shelf``), with its ``level``."""
    return df.select("*", posexplode("path").alias("level", "shelf"))


def _aggregate_category_visits(seen: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count the products ``seen`` per user and visited node, and collect the counts along its path as ``trail``.

    ``trail`` has one struct per node from the root down, with the user's ``seen`` count and all users' ``traffic``.
    """
    counts = materialize(
        _explode_category_path(skew_join(seen, catalogue, ["product_id"]))
        .groupBy(
            "user_id",
            "level",
            "shelf",
            F.slice("path", 1, col("level") + 1).alias("path"),
        )
        .agg(count("*").alias("seen"))
    )
    traffic = (
        _explode_category_path(catalogue)
        .groupBy("shelf")
        .agg(F.sum("users").alias("traffic"))
    )
    stats_struct = struct("level", "seen", "traffic").alias("step")
    node_stats = skew_join(counts, traffic, ["shelf"]).select(
        "user_id", "shelf", stats_struct
    )
    return (
        _explode_category_path(counts.drop("level", "shelf"))
        .join(node_stats, ["user_id", "shelf"])
        .groupBy("user_id", element_at("path", -1).alias("shelf"), "seen")
        .agg(sort_array(collect_list("step")).alias("trail"))
    )


def _fit_weights(visits: DataFrame) -> list[float]:
    """Grid-search the level weights that maximise the leave-one-out likelihood of each user's products.

    All candidates are scored in one pass. The root weight is always positive, so no product has zero probability.
    """
    levels = range(len(LEVELS))
    candidates = [
        [steps / WEIGHT_STEPS for steps in grid_point]
        for grid_point in product(range(WEIGHT_STEPS, -1, -1), repeat=len(LEVELS))
        if grid_point[0] and sum(grid_point) == WEIGHT_STEPS
    ]
    path_stats = col("trail")
    level_likelihoods = visits.filter(
        (size(path_stats) == len(LEVELS)) & (path_stats[0]["seen"] > 1)
    ).select(
        "seen",
        *(
            ((path_stats[level]["seen"] - 1) / path_stats[level]["traffic"]).alias(
                LEVELS[level]
            )
            for level in levels
        ),
    )
    mixture = sum(col("weights")[level] * col(LEVELS[level]) for level in levels)
    # Cast to single precision to drop the sum's last digits, which depend on task completion order.
    best = (
        level_likelihoods.select(
            "*", posexplode(lit(candidates)).alias("candidate", "weights")
        )
        .groupBy("candidate")
        .agg(F.sum(col("seen") * log(mixture)).cast("float").alias("likelihood"))
        .orderBy(desc("likelihood"), "candidate")
        .first()
    )
    return candidates[best.candidate if best else 0]


def _compute_affinities(visits: DataFrame, weights: list[float]) -> DataFrame:
    """Compute each user-node affinity as ``strength``. A product's choice probability is ``strength * users``."""
    total_seen = col("trail")[0]["seen"]

    def add_level_affinity(acc: Column, node: Column) -> Column:
        return (
            acc
            + lit(weights)[node["level"]] * node["seen"] / total_seen / node["traffic"]
        )

    return visits.select(
        "user_id",
        "shelf",
        "seen",
        aggregate("trail", lit(0.0), add_level_affinity).alias("strength"),
    )


def _rank_products_by_category(catalogue: DataFrame) -> DataFrame:
    """Rank products within each node (``place``) by descending user count, breaking ties by lowest product ID."""
    by_id = materialize(with_row_number(catalogue, [], "product_id", "id_place"))
    sort_key = col("id_place") - col("users") * (catalogue.count() + 1)
    ranked = with_row_number(
        _explode_category_path(by_id).withColumn("order", sort_key),
        ["shelf"],
        "order",
        "place",
    )
    return ranked.select("shelf", "place", "product_id", "users")


def fit(interactions: DataFrame, categories: DataFrame) -> CategoryAffinityModel:
    """Fit the model on interactions with ``user_id``, ``product_id`` and ``category_id`` columns."""
    seen = materialize(interactions.select(USER_PRODUCT_KEYS).distinct())
    catalogue = materialize(_build_catalogue(interactions, seen, categories))
    visits = materialize(_aggregate_category_visits(seen, catalogue))
    return CategoryAffinityModel(
        _rank_products_by_category(catalogue),
        _compute_affinities(visits, _fit_weights(visits)),
        seen,
    )


def compute_hit_rates(
    recommendations_by_model: Frames, seen: DataFrame, holdout_df: DataFrame
) -> DataFrame:
    """Compute, per model, the fraction of users who went on to view or buy a recommended product.

    Evaluates only users in ``seen`` with a holdout interaction for a product that others had seen but they had not.
    """
    ground_truth = (
        holdout_df.select(USER_PRODUCT_KEYS)
        .distinct()
        .join(seen, USER_PRODUCT_KEYS, "left_anti")
    )
    for column in USER_PRODUCT_KEYS:
        ground_truth = filter_known_keys(
            ground_truth, column, seen.select(column).distinct(), column
        )
    ground_truth = materialize(ground_truth)

    def count_hits(name: str, recommendations: DataFrame) -> DataFrame:
        user_hits = (
            ground_truth.join(recommendations, USER_PRODUCT_KEYS, "left")
            .groupBy("user_id")
            .agg(count(POSITION).alias("offered"))
        )
        hits = count_if(col("offered") > 0)
        return user_hits.select(
            lit(name).alias("model"),
            count("*").alias("tested_users"),
            hits.alias("hits"),
        )

    results = union_all(
        count_hits(name, recommendations)
        for name, recommendations in recommendations_by_model.items()
    )
    return results.withColumn("hit_rate", try_divide("hits", "tested_users"))
