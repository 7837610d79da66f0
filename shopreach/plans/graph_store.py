"""Load the property graph into thirteen tables. Loads are idempotent and safe to retry after an interruption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shopreach.frames import (
    Frames,
    LazyFrames,
    count_rows_by_frame,
    run_concurrently,
    union_all,
)
from shopreach.models.graph import (
    EDGE_SCHEMAS,
    VERTEX_SCHEMAS,
    base_campaign_vertices,
    set_campaign_properties,
    build_prefiltered_graph,
)
from shopreach.operators.sieve import find_duplicate_candidates
from shopreach.plans.cleaning import read_cleaned
from shopreach.quality.constraints import raise_on_violations
from shopreach.sources.filesystem import join_path, exists
from shopreach.sources.scratch import ScratchFolder
from shopreach.sources.versioned import AppendTable, BucketedTable


def graph_set_table(spark: SparkSession, graph_dir: str, name: str) -> AppendTable:
    """Return the table for a vertex or edge set. Vertices are keyed by their first column, edges by all columns."""
    if name in VERTEX_SCHEMAS:
        table_cls = BucketedTable if name == "Message" else AppendTable
        return table_cls(
            spark,
            join_path(graph_dir, name),
            VERTEX_SCHEMAS[name],
            VERTEX_SCHEMAS[name].fieldNames()[:1],
        )
    return AppendTable(
        spark,
        join_path(graph_dir, name),
        EDGE_SCHEMAS[name],
        EDGE_SCHEMAS[name].fieldNames(),
    )


def read_graph(spark: SparkSession, graph_dir: str) -> Frames:
    """Read all stored vertex and edge sets."""
    if not any(exists(spark, join_path(graph_dir, name)) for name in VERTEX_SCHEMAS):
        raise FileNotFoundError(f"{graph_dir} holds no graph")
    return LazyFrames.loading(
        [*VERTEX_SCHEMAS, *EDGE_SCHEMAS],
        lambda name: graph_set_table(spark, graph_dir, name).read(),
    )


def find_duplicate_vertex_keys(
    graph: Frames, scratch: ScratchFolder | None = None
) -> DataFrame:
    """Return the keys that are duplicated within a vertex set. A valid graph has none."""
    keys = union_all(
        graph[name].select(
            lit(name).alias("set_name"),
            col(schema[0].name).cast("string").alias("key_value"),
        )
        for name, schema in VERTEX_SCHEMAS.items()
    )
    candidates_df = find_duplicate_candidates(
        keys, keys.columns, scratch or ScratchFolder(keys.sparkSession)
    )
    return (
        candidates_df.groupBy("set_name", "key_value").count().filter(col("count") > 1)
    )


def summarize_graph(graph: Frames) -> DataFrame:
    """Count the elements in each vertex and edge set."""
    kind = when(col("set_name").isin(*VERTEX_SCHEMAS), "vertex").otherwise("edge")
    return count_rows_by_frame(graph, "set_name", "element_count").select(
        "set_name", kind.alias("kind"), "element_count"
    )


def add_to_graph(spark: SparkSession, tables: Frames, graph_dir: str) -> DataFrame:
    """Insert missing vertices, then missing edges, and return a summary of the stored graph.

    Each set is updated atomically and only missing rows are inserted, so there are never dangling edges, and a load
    interrupted at any point can be completed by rerunning it.
    """

    def insert(name: str) -> None:
        target = graph_set_table(spark, graph_dir, name)
        if name != "Campaign":
            target.insert_absent(graph[name])
            return
        target.insert_absent(base_campaign_vertices(tables["campaigns"]))
        target.replace(
            set_campaign_properties(
                target.read(), tables["bulk_attributes"], tables["subject_attributes"]
            )
        )

    with ScratchFolder(spark) as scratch:
        graph = build_prefiltered_graph(
            run_concurrently(spark, tables, lambda name: tables[name]), scratch
        )
        run_concurrently(spark, VERTEX_SCHEMAS, insert)
        raise_on_violations(
            find_duplicate_vertex_keys(read_graph(spark, graph_dir), scratch),
            "vertex keys are repeated",
        )
        run_concurrently(spark, EDGE_SCHEMAS, insert)
    return summarize_graph(read_graph(spark, graph_dir))


def load_graph(spark: SparkSession, cleaned_dir: str, graph_dir: str) -> DataFrame:
    """Run :func:`add_to_graph` on a folder of cleaned CSV files."""
    with ScratchFolder(spark) as scratch:
        return add_to_graph(spark, read_cleaned(spark, cleaned_dir, scratch), graph_dir)
