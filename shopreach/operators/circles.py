"""Group members with identical item sets so that downstream results are computed once per distinct set."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, struct, xxhash64

from shopreach.operators.joins import skew_join
from shopreach.sources.scratch import materialize

SET_GROUP = "circle"


class ItemSetGroups(NamedTuple):
    """The member-to-group mapping, and each group's items with its member count in a ``members`` column."""

    members: DataFrame
    items: DataFrame


def group_by_item_set(
    member_items: DataFrame, member_col: str, item_col: str
) -> ItemSetGroups:
    """Group members by their item sets. The input must contain distinct (member, item) rows.

    Each set is identified by a 128-bit XOR of its item hashes, which avoids collecting a member's items.
    """
    hash_parts = (
        bit_xor(xxhash64(lit(part), item_col)).alias(part) for part in ("high", "low")
    )
    members = materialize(
        member_items.groupBy(member_col).agg(struct(*hash_parts).alias(SET_GROUP))
    )
    representatives = members.groupBy(SET_GROUP).agg(
        F.min(member_col).alias(member_col), count("*").alias("members")
    )
    return ItemSetGroups(
        members, skew_join(member_items, representatives, [member_col]).drop(member_col)
    )
