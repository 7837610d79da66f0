"""Output query results as a console preview or a directory of CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from shopreach.analytics.conversion import conversion_from_tables
from shopreach.analytics.summaries import SUMMARIES, summarize_campaigns
from shopreach.frames import Frames, run_concurrently
from shopreach.sources.csv_files import write_csv
from shopreach.sources.filesystem import join_path
from shopreach.sources.publishing import new_version
from shopreach.sources.scratch import materialize

PREVIEW_ROWS = 5


def preview(
    df: DataFrame, num_rows: int = PREVIEW_ROWS, output_path: str | None = None
) -> None:
    """Print the first rows and the row count of ``df`` and optionally save it as Parquet, computing it only once."""
    df.persist()
    try:
        row_count = df.count()
        if output_path:
            df.write.parquet(output_path)
        df.show(num_rows, truncate=False)
        print(f"{row_count} rows")
    finally:
        df.unpersist()


def write_campaign_report(
    spark: SparkSession, tables: Frames, report_dir: str
) -> DataFrame:
    """Publish each of the four campaign summaries as CSV under its name and return them as one DataFrame."""
    summaries_df = materialize(
        summarize_campaigns(materialize(conversion_from_tables(tables)))
    )
    with new_version(spark, report_dir) as version_dir:

        def write_summary(name: str) -> None:
            df = summaries_df.filter(col("summary") == name).drop("summary")
            write_csv(df.orderBy(desc("amount"), "label"), join_path(version_dir, name))

        run_concurrently(spark, SUMMARIES, write_summary)
    return summaries_df
