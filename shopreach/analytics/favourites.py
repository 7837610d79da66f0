"""Each user's favourite products, ranked by number of views and purchases.

Products are counted and ranked per user, and only the top k are then joined to the user's devices.
Joining devices first would give the same result but fan out the whole event log.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from shopreach.frames import Frames, union_all
from shopreach.operators.joins import skew_join
from shopreach.operators.ranking import POSITION, top_k, top_k_array
from shopreach.schemas import PURCHASE, VIEW
from shopreach.sources.scratch import materialize

LISTING_COLUMNS = ("product_id", "category_id", "category_code", "event_count")


def filter_interactions(events: DataFrame) -> DataFrame:
    """Keep views and purchases with a non-null user id. Both event types are weighted equally as interest signals."""
    return events.filter(col("event_type").isin(VIEW, PURCHASE) & isnotnull("user_id"))


def count_interactions(events: DataFrame) -> DataFrame:
    """Count views and purchases per user and product. Also supports streaming DataFrames."""
    return (
        filter_interactions(events)
        .groupBy("user_id", "product_id")
        .agg(count("*").alias("event_count"))
    )


def product_rank_order() -> list[Column]:
    """Return the product sort order: event count descending, with ties broken by product id."""
    return [desc("event_count"), asc_nulls_last("product_id")]


def favourites_from_tables(tables: Frames, k: int = 5) -> DataFrame:
    """Return the top ``k`` products of each client's user, with one row per category a product belongs to."""
    favourites = top_k(
        count_interactions(tables["events"]), ["user_id"], product_rank_order(), k
    )
    per_client = favourites.join(
        tables["user_devices"].select("user_id", "client_id"), "user_id"
    )
    listings = skew_join(
        tables["products"].select("product_id", "category_id"),
        tables["categories"],
        ["category_id"],
    )
    return skew_join(per_client, listings, ["product_id"]).select(
        "client_id", *LISTING_COLUMNS
    )


def _get_candidate_listings(documents: Frames, k: int) -> DataFrame:
    """Join interaction counts to each product's first ``k`` listings.

    All listings of a product share the same count, so the rest can never reach a user's top ``k``.
    """
    listings = documents["products"].select(
        "product_id", "category_id", "category_code"
    )
    candidates = top_k(
        listings, ["product_id"], [asc_nulls_last("category_id")], k
    ).drop(POSITION)
    return skew_join(
        count_interactions(documents["events"]), candidates, ["product_id"]
    )


def _listing_rank_order() -> list[Column]:
    return [*product_rank_order(), asc_nulls_last("category_id")]


def _get_user_clients(documents: Frames) -> DataFrame:
    return documents["users"].select(
        "user_id", explode("devices.client_id").alias("client_id")
    )


def _get_top_listings(documents: Frames, k: int) -> DataFrame:
    top_listings = top_k(
        _get_candidate_listings(documents, k), ["user_id"], _listing_rank_order(), k
    )
    return top_listings.join(_get_user_clients(documents), "user_id").select(
        "client_id", POSITION, *LISTING_COLUMNS
    )


def favourites_from_documents(documents: Frames, k: int = 5) -> DataFrame:
    """Return the top ``k`` listings of each client's user. A product in two categories counts as two listings."""
    return _get_top_listings(documents, k).orderBy("client_id", POSITION).drop(POSITION)


def build_recommendation_documents(documents: Frames, k: int = 3) -> DataFrame:
    """Build one document per client, with its top ``k`` listings in rank order in the ``top_recommendations`` array."""
    recommendations = top_k_array(
        _get_candidate_listings(documents, k),
        ["user_id"],
        _listing_rank_order(),
        k,
        LISTING_COLUMNS,
        "top_recommendations",
    )
    return recommendations.join(_get_user_clients(documents), "user_id").select(
        "client_id", "top_recommendations"
    )


def find_favourite_differences(
    tables: Frames, documents: Frames, k: int = 5
) -> DataFrame:
    """Find each client's listings that only one of the two data models returns. ``only_in`` names that model."""
    results = {
        "tables": favourites_from_tables(tables, k),
        "documents": _get_top_listings(documents, k).drop(POSITION),
    }
    return (
        union_all(df.withColumn("only_in", lit(model)) for model, df in results.items())
        .groupBy("client_id", *LISTING_COLUMNS)
        .agg(count("*").alias("models"), F.min("only_in").alias("only_in"))
        .filter(col("models") == 1)
        .drop("models")
    )


def backtest(events: DataFrame, cutoff: date, max_k: int = 5) -> DataFrame:
    """Compute hit rate at k, for k from 1 to ``max_k``, for personal favourites and a popularity baseline.

    Rankings use events before ``cutoff``. Users are evaluated if they have such history and a purchase on or after it.
    """
    event_date = col("event_time").cast("date")
    user_products = materialize(
        filter_interactions(events)
        .filter(isnotnull("product_id"))
        .groupBy("user_id", "product_id")
        .agg(
            count_if(event_date < cutoff).alias("event_count"),
            (
                count_if((event_date >= cutoff) & (col("event_type") == PURCHASE)) > 0
            ).alias("bought_later"),
        )
    )
    history = user_products.filter(col("event_count") > 0)
    personal_hits = (
        top_k(history, ["user_id"], product_rank_order(), max_k)
        .groupBy("user_id")
        .agg(F.min(when(col("bought_later"), col(POSITION))).alias("personal"))
    )
    popular_products = (
        history.groupBy("product_id")
        .agg(F.sum("event_count").alias("event_count"))
        .orderBy(*product_rank_order())
        .limit(max_k)
        .select(
            "product_id",
            row_number().over(Window.orderBy(*product_rank_order())).alias(POSITION),
        )
    )
    popular_hits = (
        user_products.filter("bought_later")
        .join(broadcast(popular_products), "product_id", "left")
        .groupBy("user_id")
        .agg(F.min(POSITION).alias("popular"))
    )

    def count_hits_at_k(k: int) -> Column:
        hits = [
            count_if(col(strategy) <= k).alias(f"{strategy}_hits")
            for strategy in ("personal", "popular")
        ]
        return struct(lit(k).alias("k"), count("*").alias("tested_users"), *hits)

    hit_rates = {
        f"{strategy}_hit_rate": try_divide(f"{strategy}_hits", "tested_users")
        for strategy in ("personal", "popular")
    }
    hits_by_k = array(*map(count_hits_at_k, range(1, max_k + 1))).alias("lists")
    return (
        personal_hits.join(popular_hits, "user_id")
        .agg(hits_by_k)
        .select(inline("lists"))
        .withColumns(hit_rates)
    )
