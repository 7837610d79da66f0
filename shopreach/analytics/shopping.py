"""Shopping analytics: session summaries, category revenue, price history and product affinity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    size,
    split,
    struct,
    when,
)

from shopreach.analytics.favourites import filter_interactions
from shopreach.functions.measures import sum_prices
from shopreach.functions.times import month_start
from shopreach.operators.joins import skew_join
from shopreach.operators.overlap import find_overlapping_sets
from shopreach.schemas import CART, PURCHASE, ROW_ORDER, VIEW
from shopreach.sources.scratch import materialize


def is_event_type(event_type: str) -> Column:
    """Return a predicate that matches the given event type exactly."""
    return col("event_type") == event_type


def action_counts() -> list[Column]:
    """Return the count aggregates ``views``, ``carts`` and ``purchases``."""
    return [
        count_if(is_event_type(event_type)).alias(f"{event_type}s")
        for event_type in (VIEW, CART, PURCHASE)
    ]


def summarize_sessions(actions: DataFrame) -> DataFrame:
    """Return one row per session. ``funnel_depth`` is the furthest stage any product reached: view, cart, purchase.

    A product completes the funnel if its first view is no later than its last cart event at or before a
    purchase. This needs only aggregations and one join of carts with purchases, avoiding a per-session sort.
    """
    session_keys = ["user_id", "user_session"]
    item_keys = [*session_keys, "product_id"]
    event_time = col("event_time")
    valid_events = actions.dropna(subset=[*session_keys, "event_time"])

    last_purchases = (
        valid_events.filter(is_event_type(PURCHASE))
        .groupBy(*item_keys)
        .agg(F.max(event_time).alias("last_purchase"))
    )
    converted_carts = (
        skew_join(valid_events.filter(is_event_type(CART)), last_purchases, item_keys)
        .filter(event_time <= col("last_purchase"))
        .select(*item_keys, event_time.alias("bought_cart"))
    )
    first_view = F.min(when(is_event_type(VIEW) & isnotnull("product_id"), event_time))
    funnel_depth = (
        when(first_view <= F.max("bought_cart"), 3)
        .when(first_view <= F.max(when(is_event_type(CART), event_time)), 2)
        .when(first_view.isNotNull(), 1)
        .otherwise(0)
    )
    item_stats = (
        valid_events.unionByName(converted_carts, allowMissingColumns=True)
        .groupBy(*item_keys)
        .agg(
            F.min(event_time).alias("started_at"),
            F.max(event_time).alias("ended_at"),
            *action_counts(),
            F.sum(when(is_event_type(PURCHASE), col("price"))).alias("revenue"),
            funnel_depth.alias("depth"),
        )
    )
    return item_stats.groupBy(*session_keys).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(
            F.sum(count_column).alias(count_column)
            for count_column in ("views", "carts", "purchases")
        ),
        sum_prices("revenue").alias("revenue"),
        F.max("depth").alias("funnel_depth"),
    )


def rollup_category_revenue(actions: DataFrame, categories: DataFrame) -> DataFrame:
    """Roll up monthly purchases, distinct buyers and revenue to every prefix of the dotted category path.

    Purchases without a category code are grouped under a null path of depth 0.
    """
    code = col("category_code")
    depths = when(code.isNull(), array(lit(0))).otherwise(
        sequence(lit(1), size(split(code, r"\.")))
    )
    path = call_function("substring_index", code, lit("."), col("depth")).alias(
        "category_path"
    )
    category_paths = categories.withColumn("depth", explode(depths)).select(
        "category_id", path, "depth"
    )
    monthly_spend = (
        actions.filter(is_event_type(PURCHASE))
        .groupBy(
            month_start(col("event_time")).alias("purchase_month"),
            "category_id",
            "user_id",
        )
        .agg(count("*").alias("purchases"), F.sum("price").alias("revenue"))
        .filter(isnotnull("purchase_month"))
    )
    return (
        skew_join(monthly_spend, category_paths, ["category_id"], "left")
        .fillna(0, ["depth"])
        .groupBy("purchase_month", "category_path", "depth")
        .agg(
            F.sum("purchases").alias("purchases"),
            count_distinct("user_id").alias("buyers"),
            sum_prices("revenue").alias("revenue"),
        )
    )


def build_price_history(actions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history from the last price observed for each product on each day.

    ``valid_until`` is the first day of the next price, or null for the current one. Events are aggregated by day
    first, so each window partition is bounded by the number of days, even for popular products.
    """
    closing_prices = (
        actions.filter(isnotnull("product_id"))
        .dropna(subset=["event_time", "price"])
        .groupBy("product_id", col("event_time").cast("date").alias("valid_from"))
        .agg(max_by("price", struct("event_time", ROW_ORDER)).alias("price"))
    )
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    return (
        closing_prices.withColumn("previous_price", lag("price").over(product_window))
        .filter(~equal_null("price", "previous_price"))
        .select(
            "product_id",
            "valid_from",
            lead("valid_from").over(product_window).alias("valid_until"),
            "price",
        )
    )


def find_basket_pairs(actions: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Find product pairs purchased together in at least ``min_baskets`` sessions, with their support and lift."""
    purchases = actions.filter(is_event_type(PURCHASE)).dropna(
        subset=["user_id", "user_session", "product_id"]
    )
    memberships = materialize(
        purchases.select(
            col("product_id").alias("set"),
            struct("user_id", "user_session").alias("element"),
        ).distinct()
    )
    basket_count = memberships.select("element").distinct().count()
    pairs = find_overlapping_sets(memberships, min_baskets).toDF(
        "product_a", "product_b", "pair_baskets", "baskets_a", "baskets_b"
    )
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    return pairs.withColumn(
        "lift", col("pair_baskets") * float(basket_count) / lift_denominator
    )


def find_similar_products(
    actions: DataFrame, min_shared: int = 2, min_similarity: Fraction = Fraction(3, 10)
) -> DataFrame:
    """Find all product pairs with at least ``min_shared`` common users and ``min_similarity`` Jaccard similarity."""
    audiences = (
        filter_interactions(actions)
        .filter(isnotnull("product_id"))
        .select("product_id", "user_id")
        .distinct()
    )
    return find_overlapping_sets(
        audiences.toDF("set", "element"), min_shared, min_similarity
    ).select(
        col("set_a").alias("product_a"),
        col("set_b").alias("product_b"),
        col("shared").alias("shared_users"),
        (col("shared") / (col("size_a") + col("size_b") - col("shared"))).alias(
            "similarity"
        ),
    )
