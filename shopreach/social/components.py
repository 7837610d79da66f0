"""Connected components of the friendship graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopreach.operators.components import contract_components
from shopreach.social.network import FriendGraph, label_groups
from shopreach.sources.scratch import ScratchFolder


def components(graph: FriendGraph) -> DataFrame:
    """Label each user with their connected component's id (its smallest user id) and size."""
    with ScratchFolder(graph.spark) as scratch:
        return label_groups(
            graph.users, contract_components(graph.edges, scratch), "component"
        )
