"""Audience expansion and product recommendations based on the friendship graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, least, lit

from shopreach.analytics.conversion import campaign_contacts
from shopreach.operators.circles import SET_GROUP, group_by_item_set
from shopreach.operators.dedup import replicate_rows
from shopreach.operators.joins import filter_known_keys, skew_join
from shopreach.operators.ordered import with_row_number
from shopreach.operators.ranking import POSITION, top_k
from shopreach.operators.tiles import salted_join
from shopreach.schemas import CAMPAIGN, PURCHASE
from shopreach.social.network import FriendGraph
from shopreach.sources.scratch import materialize

# Maximum number of output rows per input row when joining friendships directly with purchases.
MAX_REPLICATION_FACTOR = 200


def friend_audiences(
    graph: FriendGraph, messages: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """For each campaign in ``campaigns``, return uncontacted friends of its buyers with a converted friend count."""
    contacts = materialize(campaign_contacts(messages))
    converted_users = filter_known_keys(
        contacts.filter("purchased"), CAMPAIGN, campaigns, CAMPAIGN
    )
    return (
        graph.pass_to_friends(
            converted_users.join(graph.friend_counts, "user_id"), CAMPAIGN
        )
        .unionByName(contacts, allowMissingColumns=True)
        .groupBy(CAMPAIGN, "user_id")
        .agg(
            count("*").alias("converted_friends"),
            count("purchased").alias("own_contacts"),
        )
        .filter(col("own_contacts") == 0)
        .drop("own_contacts")
    )


def _rank_products_per_group(buyer_counts: DataFrame) -> DataFrame:
    """Rank each group's products as ``place``, by descending ``buyers`` and then id, avoiding a single-task sort."""
    tier_keys = [SET_GROUP, "buyers"]
    rank_offset = F.sum("count").over(
        Window.partitionBy(SET_GROUP).orderBy(desc("buyers"))
    ) - col("count")
    tier_offsets = (
        buyer_counts.groupBy(tier_keys)
        .count()
        .select(*tier_keys, rank_offset.alias("ahead"))
    )
    ranked = skew_join(
        with_row_number(buyer_counts, tier_keys, "product_id", "place"),
        tier_offsets,
        tier_keys,
    )
    return ranked.select(
        SET_GROUP, "product_id", (col("ahead") + col("place")).alias("place")
    )


def recommend_from_friends(
    graph: FriendGraph,
    actions: DataFrame,
    k: int = 5,
    copies_per_row: int = MAX_REPLICATION_FACTOR,
) -> DataFrame:
    """For each user, recommend the ``k`` products bought by the most friends, excluding their own purchases.

    Ties are broken by lowest product id.

    A *hub*, a user with both many friends and many purchased products, would cause a join explosion. To avoid
    this, users with the same set of hub friends are grouped, and hub purchases are counted and ranked once per
    group. A product that no non-hub friend bought can qualify only from the top of that ranking. The hub
    threshold does not affect the result.
    """
    keys = ["user_id", "product_id"]
    purchases = materialize(
        actions.filter(col("event_type") == PURCHASE).select(keys).dropna().distinct()
    )
    product_counts = purchases.groupBy("user_id").agg(count("*").alias("size"))
    friends = graph.edges.toDF("user_id", "friend")
    friend_purchases = purchases.toDF("friend", "product_id")
    is_hub = least("size", "friend_count") > copies_per_row
    hubs = materialize(
        product_counts.join(graph.friend_counts, "user_id")
        .filter(is_hub)
        .select("user_id")
        .toDF("friend")
    )

    members, group_hubs = group_by_item_set(
        filter_known_keys(friends, "friend", hubs, "friend"), "user_id", "friend"
    )
    hub_purchases = salted_join(
        group_hubs,
        filter_known_keys(friend_purchases, "friend", hubs, "friend"),
        ["friend"],
    )
    hub_counts = materialize(
        hub_purchases.groupBy(SET_GROUP, "product_id").agg(count("*").alias("buyers"))
    )
    candidate_ranks = replicate_rows(
        members.join(product_counts, "user_id", "left"),
        k + coalesce("size", lit(0)),
        "place",
    )
    top_hub_products = skew_join(
        candidate_ranks, _rank_products_per_group(hub_counts), [SET_GROUP, "place"]
    )

    non_hub_purchases = salted_join(
        skew_join(friends, hubs, ["friend"], "left_anti"), friend_purchases, ["friend"]
    )
    candidates = (
        non_hub_purchases.select(*keys, lit(1).alias("others"))
        .union(top_hub_products.select(*keys, lit(0)))
        .groupBy(keys)
        .agg(F.sum("others").alias("others"))
        .join(purchases, keys, "left_anti")
    )
    with_group = skew_join(candidates, members, ["user_id"], "left")
    with_hub_counts = skew_join(
        with_group, hub_counts, [SET_GROUP, "product_id"], "left"
    )
    scored = with_hub_counts.select(
        *keys, (col("others") + coalesce("buyers", lit(0))).alias("friend_buyers")
    )
    recommendations = top_k(
        scored, ["user_id"], [desc("friend_buyers"), "product_id"], k
    )
    return recommendations.select("user_id", POSITION, "product_id", "friend_buyers")
