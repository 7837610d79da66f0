"""The undirected friendship graph of known users, shared by all social analyses."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shopreach.frames import Frames
from shopreach.models.graph import friend_edges
from shopreach.operators.components import follow_merges
from shopreach.operators.joins import skew_join
from shopreach.session import shuffle_partitions
from shopreach.sources.scratch import materialize

FRIENDS_PER_BLOCK = 2_000


class FriendGraph:
    """A graph of known ``users`` whose ``edges`` hold each friendship in both directions, excluding self-loops."""

    def __init__(self, tables: Frames, block_size: int = FRIENDS_PER_BLOCK) -> None:
        self.users = materialize(tables["users"])
        self.edges = materialize(
            friend_edges(tables["user_friends"], self.users).filter(
                col("src") != col("dst")
            )
        )
        self.spark = self.users.sparkSession
        self._block_count = ceil(col("friend_count") / block_size)

    @cached_property
    def friend_counts(self) -> DataFrame:
        """Each user's degree as ``friend_count``, which is 0 for isolated users."""
        endpoints = self.edges.toDF("user_id", "friend").unionByName(
            self.users, allowMissingColumns=True
        )
        return materialize(
            endpoints.groupBy("user_id").agg(count("friend").alias("friend_count"))
        )

    @cached_property
    def friend_blocks(self) -> DataFrame:
        """Adjacency lists split into bounded-size blocks to spread high-degree users across partitions.

        Persist this when propagating values repeatedly. It retains its partitioning, so only the values are shuffled.
        """
        return (
            skew_join(
                self.edges.toDF("user_id", "friend"), self.friend_counts, ["user_id"]
            )
            .withColumn("block", pmod(xxhash64("friend"), self._block_count))
            .repartition(shuffle_partitions(self.spark), "user_id", "block")
            .groupBy("user_id", "block")
            .agg(collect_list("friend").alias("friends"))
        )

    def pass_to_friends(self, df: DataFrame, *value_columns: str) -> DataFrame:
        """Propagate each row's ``value_columns`` to the user's friends, keyed by the friend's ``user_id``.

        ``df`` must contain ``user_id`` and ``friend_count``.
        """
        block_ids = explode(sequence(lit(0), self._block_count - 1))
        replicated = df.filter(col("friend_count") > 0).withColumn("block", block_ids)
        joined = self.friend_blocks.join(replicated, ["user_id", "block"])
        return joined.select(explode("friends").alias("user_id"), *value_columns)


def label_groups(users: DataFrame, merges: list[DataFrame], prefix: str) -> DataFrame:
    """Label each user with their merged group's smallest user id (``<prefix>_id``) and size (``<prefix>_size``)."""
    members = materialize(
        follow_merges(users.withColumn("group", col("user_id")), merges)
    )
    groups = members.groupBy("group").agg(
        F.min("user_id").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    return skew_join(members, groups, ["group"]).drop("group")
