"""Resumable end-to-end pipeline from the raw exports to both analytic results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit

from shopreach.analytics.conversion import conversion_from_tables
from shopreach.analytics.favourites import favourites_from_tables
from shopreach.frames import Frames, LazyFrames
from shopreach.models.documents import build_collections
from shopreach.plans.cleaning import publish_cleaned, read_cleaned, summarize_tables
from shopreach.plans.document_files import export_collections
from shopreach.plans.document_store import load_store
from shopreach.plans.graph_store import add_to_graph
from shopreach.plans.warehouse import load_tables, summarize_warehouse
from shopreach.schemas import BIGINT, INT, TABLES, TEXT, make_schema
from shopreach.sources.catalog import Namespace
from shopreach.sources.exports import CORE_EXPORTS, find_export_path
from shopreach.sources.filesystem import (
    join_path,
    create_marker,
    fingerprint_files,
    list_names,
)
from shopreach.sources.publishing import publish_parquet
from shopreach.sources.scratch import ScratchFolder
from shopreach.sources.versioned import AppendTable

STAGES = ("clean", "warehouse", "documents", "graph", "conversion", "top_products")
FINISHED_STAGES_SCHEMA = make_schema(
    stage=TEXT, output_rows=BIGINT, finished_in_run=INT
)


class ChangedInputError(ValueError):
    """Raised when the input exports differ from those used by the completed stages of a refresh."""


class RefreshPipeline:
    """Pipeline that refreshes an output directory. Each stage publishes its output and returns its row count.

    Every stage overwrites or completes the partial output of an interrupted run, so it is safe to retry. The
    intermediate CSV and JSON files are gzip-compressed.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        namespace: str | None = None,
    ) -> None:
        self.spark = spark
        self.input_dir = input_dir
        self.output_dir = output_dir
        self.namespace = namespace
        self.cleaned_dir = self._path("cleaned")
        self.finished = AppendTable(
            spark, self._path("finished_stages"), FINISHED_STAGES_SCHEMA, ["stage"]
        )

    def _path(self, name: str) -> str:
        return join_path(self.output_dir, name)

    def _catalog(self, name: str) -> Namespace:
        return Namespace.at(
            self.spark, self._path(name), self.namespace and f"{self.namespace}_{name}"
        )

    def clean(self, tables: Frames) -> DataFrame:
        """Publish the cleaned CSV files that all downstream stages read."""
        publish_cleaned(self.spark, self.input_dir, self.cleaned_dir, compressed=True)
        return summarize_tables(self.spark, tables).agg(F.sum("row_count"))

    def warehouse(self, tables: Frames) -> DataFrame:
        """Load the relational tables, enforcing their constraints."""
        load_tables(tables, self.cleaned_dir, self._catalog("warehouse"), replace=True)
        return summarize_warehouse(self._catalog("warehouse")).agg(F.sum("loaded"))

    def documents(self, tables: Frames) -> DataFrame:
        """Export the collections as JSON and load them into the document store."""
        export_collections(
            self.spark,
            build_collections(tables),
            self._path("document_files"),
            compressed=True,
        )
        return load_store(self._path("document_files"), self._catalog("documents")).agg(
            F.sum("document_count")
        )

    def graph(self, tables: Frames) -> DataFrame:
        """Load the property graph."""
        return add_to_graph(self.spark, tables, self._path("graph")).agg(
            F.sum("element_count")
        )

    def conversion(self, tables: Frames) -> DataFrame:
        """Compute and publish campaign conversion."""
        return publish_parquet(
            conversion_from_tables(tables), self._path("conversion")
        ).agg(count("*"))

    def top_products(self, tables: Frames) -> DataFrame:
        """Compute and publish each client's top products."""
        return publish_parquet(
            favourites_from_tables(tables), self._path("top_products")
        ).agg(count("*"))

    def _record_start(self, resuming: bool) -> int:
        """Record this run and return its 1-based number. Raise if resuming after the input exports have changed."""
        fingerprint = fingerprint_files(
            self.spark,
            (
                find_export_path(self.spark, self.input_dir, export)
                for export in CORE_EXPORTS
            ),
        )
        run_markers = list_names(self.spark, self._path("starts"))
        if resuming and not run_markers[-1].endswith(f"-{fingerprint}"):
            raise ChangedInputError(
                f"{self.output_dir} was refreshed from other exports; choose a new output folder"
            )
        create_marker(
            self.spark,
            join_path(
                self._path("starts"), f"{len(run_markers) + 1:06d}-{fingerprint}"
            ),
        )
        return len(run_markers) + 1

    def run(self, stop_after: str = STAGES[-1]) -> DataFrame:
        """Run the pending stages up to and including ``stop_after``, and return the log of all completed stages.

        A stage is logged only after its output is fully written and counted. The stages of a run share one
        parsed copy of each cleaned table, which is released when the run ends.
        """
        completed_stages = {row.stage for row in self.finished.read().take(len(STAGES))}
        run_number = lit(self._record_start(resuming=bool(completed_stages)))
        with ScratchFolder(self.spark) as scratch:
            tables = LazyFrames.loading(
                TABLES,
                lambda name: read_cleaned(self.spark, self.cleaned_dir, scratch)[name],
            )
            for stage in STAGES[: STAGES.index(stop_after) + 1]:
                if stage not in completed_stages:
                    row_count_df = getattr(self, stage)(tables).toDF("output_rows")
                    self.finished.append(
                        row_count_df.withColumns(
                            {"stage": lit(stage), "finished_in_run": run_number}
                        )
                    )
        return self.finished.read().orderBy(
            array_position(lit(list(STAGES)), col("stage"))
        )
