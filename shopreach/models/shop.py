"""Single entry point for all datasets derived from a directory of raw exports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopreach.models import relational
from shopreach.models.documents import build_collections
from shopreach.models.graph import build_property_graph
from shopreach.sources.exports import read_exports


class Shop:
    """Lazy views of a directory's ``raw`` exports and the derived ``tables``, ``documents`` and ``graph``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.raw = read_exports(spark, data_dir)
        self.tables = relational.clean_tables(self.raw)
        self.documents = build_collections(self.tables)
        self.graph = build_property_graph(self.tables)

    @cached_property
    def messages(self) -> DataFrame:
        """Deduplicated messages, keeping the first exported state of each."""
        return relational.first_messages(self.tables["messages"])

    @cached_property
    def campaigns(self) -> DataFrame:
        """Campaigns deduplicated by key, keeping the first exported version of each."""
        return relational.get_first_versions(self.tables["campaigns"])

    @cached_property
    def actions(self) -> DataFrame:
        """The parsed event log, including category ids."""
        return relational.parse_event_feed(self.raw["raw_events"])

    @cached_property
    def device_owners(self) -> DataFrame:
        """The mapping from each messaged client to its user."""
        return relational.device_owners(self.raw["raw_messages"])

    @cached_property
    def first_purchases(self) -> DataFrame:
        """The first purchase date of each client."""
        return relational.first_purchases(self.raw["raw_first_purchase"])
