"""Friendship graph queries over a directory of raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from shopreach.functions.identifiers import extract_user_id
from shopreach.models.shop import Shop
from shopreach.social import targeting
from shopreach.social.communities import detect_communities
from shopreach.social.components import components
from shopreach.social.distances import find_nearest_source
from shopreach.social.influence import influence
from shopreach.social.network import FriendGraph
from shopreach.social.triangles import count_triangles


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each known user's connected component in the friendship graph."""
    return components(FriendGraph(Shop(spark, data_dir).tables))


def friend_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each known user's PageRank influence score, used to decide whom to target first."""
    return influence(FriendGraph(Shop(spark, data_dir).tables))


def hops_to_converted_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each known user's distance in hops to the nearest user who purchased from a message."""
    tables = Shop(spark, data_dir).tables
    converted_users = (
        tables["messages"]
        .filter(isnotnull("purchased_at"))
        .select(extract_user_id().alias("user_id"))
    )
    return find_nearest_source(FriendGraph(tables), converted_users.dropna().distinct())


def friend_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each known user's triangle count and local clustering coefficient."""
    return count_triangles(FriendGraph(Shop(spark, data_dir).tables))


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster known users into communities for campaign targeting."""
    return detect_communities(FriendGraph(Shop(spark, data_dir).tables))


def friend_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each campaign, find the friends of its buyers that it has not yet contacted."""
    tables = Shop(spark, data_dir).tables
    return targeting.friend_audiences(
        FriendGraph(tables), tables["messages"], tables["campaigns"]
    )


def friend_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user, recommend the five products bought by the most friends, excluding their own purchases."""
    shop = Shop(spark, data_dir)
    return targeting.recommend_from_friends(FriendGraph(shop.tables), shop.actions)
