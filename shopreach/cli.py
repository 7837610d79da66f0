"""The command line, with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from shopreach.analytics import conversion, favourites, summaries
from shopreach.catalogue import QUERIES
from shopreach.frames import count_rows_by_frame
from shopreach.models.shop import Shop
from shopreach.plans import (
    cleaning,
    document_files,
    document_store,
    erasure,
    graph_store,
    layout,
    warehouse,
)
from shopreach.plans.indexed_warehouse import load_indexed, read_indexed
from shopreach.plans.refresh import STAGES, ChangedInputError, RefreshPipeline
from shopreach.plans.reports import PREVIEW_ROWS, preview, write_campaign_report
from shopreach.plans.restoration import restore_tables
from shopreach.plans.stores import Stores, find_count_mismatches
from shopreach.quality.constraints import ConstraintError
from shopreach.quality.profiling import with_inferred_types
from shopreach.session import start_session
from shopreach.sources import jdbc
from shopreach.sources.catalog import Namespace
from shopreach.sources.csv_files import MissingColumnError, read_csv
from shopreach.sources.exports import EXPORTS, read_exports
from shopreach.sources.filesystem import join_path, exists
from shopreach.sources.json_files import read_whole_files
from shopreach.streaming.click_purchases import ClickPurchases
from shopreach.streaming.events import HourlyActivity, TopProducts, UserVisits
from shopreach.streaming.job import FILES_PER_BATCH, csv_stream, parquet_stream
from shopreach.streaming.messages import (
    CampaignConversion,
    MessageVertices,
    UserDevices,
)

# A job's own report is short, and is shown whole.
REPORT_ROWS = 100

# The published forms that the two headline questions can be asked of: how to open each, and its data model.
SOURCES = {
    "exports": (lambda spark, folder: Shop(spark, folder).tables, "tables"),
    "cleaned": (cleaning.read_cleaned, "tables"),
    "warehouse": (
        lambda spark, folder: warehouse.read_warehouse(Namespace.at(spark, folder)),
        "tables",
    ),
    "indexed": (
        lambda spark, folder: read_indexed(Namespace.at(spark, folder)),
        "tables",
    ),
    "documents": (
        lambda spark, folder: document_store.read_store(Namespace.at(spark, folder)),
        "documents",
    ),
    "graph": (graph_store.read_graph, "graph"),
}
CONVERSION_BY_MODEL = {
    "tables": conversion.conversion_from_tables,
    "documents": conversion.conversion_from_documents,
    "graph": conversion.conversion_from_graph,
}
TOP_PRODUCTS_BY_MODEL = {
    "tables": favourites.favourites_from_tables,
    "documents": favourites.favourites_from_documents,
}

# Per streaming job: its class, the exports it reads once, and the exports it reads as they arrive.
STREAMS = {
    "message_vertices": (MessageVertices, [], ["raw_messages"]),
    "user_devices": (UserDevices, ["raw_first_purchase"], ["raw_messages"]),
    "campaign_conversion": (CampaignConversion, ["raw_campaigns"], ["raw_messages"]),
    "top_products": (TopProducts, [], ["raw_events"]),
    "hourly_activity": (HourlyActivity, [], ["raw_events"]),
    "user_visits": (UserVisits, [], ["raw_events"]),
    "click_purchases": (ClickPurchases, [], ["raw_messages", "raw_events"]),
}


def _get_namespace(spark: SparkSession, args: argparse.Namespace) -> Namespace:
    return Namespace.at(spark, args.output, args.namespace)


def _json_file(path: str) -> dict[str, list[str]]:
    return json.loads(Path(path).read_text("utf-8"))


def _resolve_collection_files(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, list[str]]:
    listed = {
        name: [join_path(args.input, file) for file in files]
        for name, files in (args.files or {}).items()
    }
    return document_files.collection_folders(spark, args.input) | listed


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run every stage from raw exports to both answers, resuming an unfinished refresh."""
    return RefreshPipeline(spark, args.input, args.output, args.namespace).run(
        args.stop_after
    )


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean raw exports into ten CSV tables."""
    return cleaning.clean_exports(spark, args.input, args.output)


def _load_warehouse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load cleaned tables into a warehouse under its constraints."""
    files = cleaning.cleaned_files(spark, args.input, args.columns)
    return warehouse.load_files(
        files, _get_namespace(spark, args), args.strict, args.replace
    )


def _load_indexed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reload a warehouse from cleaned tables and arrange it for all its join keys."""
    return load_indexed(
        cleaning.cleaned_files(spark, args.input, args.columns),
        _get_namespace(spark, args),
    )


def _arrange(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the large cleaned tables arranged for key joins and time ranges."""
    arranged = _get_namespace(spark, args)
    layout.publish_bucketed_tables(
        cleaning.read_cleaned(spark, args.input), arranged, args.buckets
    )
    return layout.daily_join_coverage(arranged).orderBy("table_name", layout.DAY)


def _export_documents(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export cleaned tables as five JSON collections."""
    document_files.export_cleaned(spark, args.input, args.output)
    return document_files.summarize_export(spark, args.output)


def _load_documents(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reload the document store from exported JSON."""
    delivered = document_files.read_listed_files(
        spark, _resolve_collection_files(spark, args)
    )
    return document_store.store_collections(delivered, _get_namespace(spark, args))


def _restore_tables(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Restore the ten relational tables from exported JSON."""
    return count_rows_by_frame(
        restore_tables(spark, _resolve_collection_files(spark, args), args.output)
    )


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List what the three stores of a refresh hold in different numbers."""
    return find_count_mismatches(Stores.at(spark, args.input))


def _erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Erase the users of INPUT/erasure_requests from the three stores of a refresh, and name what is left to purge."""
    stores = Stores.at(spark, args.output)
    report = erasure.erase(Shop(spark, args.input).raw["erasure_requests"], stores)
    for folder in erasure.folders_to_purge(stores):
        print(
            f"shopreach: the erasure is complete once this is removed: {folder}",
            file=sys.stderr,
        )
    return report


def _load_graph(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add cleaned tables to the property graph."""
    return graph_store.load_graph(spark, args.input, args.output)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the four campaign summaries of raw exports as CSV."""
    return write_campaign_report(
        spark, Shop(spark, args.input).tables, args.output
    ).orderBy("summary", "label")


def _conversion(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rank campaigns by the share of reached users who purchased."""
    read, model = SOURCES[args.source]
    return CONVERSION_BY_MODEL[model](read(spark, args.input))


def _top_products(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List every client's favourite products."""
    read, model = SOURCES[args.source]
    return TOP_PRODUCTS_BY_MODEL[model](read(spark, args.input), args.top)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run any named query on raw exports."""
    query = QUERIES[args.name]
    options = {"output_dir": args.output_dir, "strict": args.strict}
    accepted = inspect.signature(query).parameters
    unsupported = [
        name for name, value in options.items() if value and name not in accepted
    ]
    if unsupported:
        raise SystemExit(
            f"{args.name} does not take --{unsupported[0].replace('_', '-')}"
        )
    return query(
        spark, args.input, **{name: value for name, value in options.items() if value}
    )


def _summarize(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Give the mean and standard deviation of every column, per file of a folder of CSV measurements."""
    measurements = read_csv(spark, args.input, file="file_name")
    metrics = measurements.drop("file_name").columns
    file_name = substring_index("file_name", "/", -1).alias("file_name")
    numbers = measurements.select(
        file_name, *(col(name).try_cast("double") for name in metrics)
    )
    summary = summaries.summarize_metrics(numbers, ["file_name"], metrics)
    return (
        summaries.pivot_means(summary, ["file_name"], metrics)
        if args.matrix
        else summary
    ).orderBy("file_name")


def _scan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read any headed CSV, with each column as the narrowest type that holds all its cells."""
    return with_inferred_types(read_csv(spark, args.input))


def _import_events(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import a folder of delivered JSON files as one event collection, quarantining invalid files."""
    return document_files.import_event_files(
        read_whole_files(spark, args.input), args.output
    )


def _fetch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fetch a database's answer to a query in parallel ranges of one of its columns."""
    return jdbc.read_query(
        spark,
        args.url,
        args.sql,
        jdbc.Ranges(args.column, args.lower, args.upper, args.ranges),
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start or resume a streaming job on the files that arrive in INPUT/raw_messages and INPUT/raw_events."""
    job_class, static, arriving = STREAMS[args.name]
    job = job_class(
        spark, args.output, *read_exports(spark, args.input, static).values()
    )
    if args.csv and isinstance(job, MessageVertices):
        job.start_on_csv(
            join_path(args.input, *arriving), args.files_per_batch, args.every
        ).awaitTermination()
        return job.result()
    read = csv_stream if args.csv else parquet_stream
    streams = [
        read(spark, join_path(args.input, name), EXPORTS[name], args.files_per_batch)
        for name in arriving
    ]
    job.start(*streams, every=args.every).awaitTermination()
    return job.result()


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Each sets ``run`` to its function."""
    parser = argparse.ArgumentParser(
        prog="shopreach", description="Marketing and shop analytics on Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[..., DataFrame], *positional: str, rows: int = REPORT_ROWS
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = subcommands.add_parser(name, help=run.__doc__, description=run.__doc__)
        for argument in positional:
            added.add_argument(argument)
        added.add_argument(
            "--rows", type=int, default=rows, help="how many rows to show"
        )
        added.add_argument(
            "--save",
            metavar="FOLDER",
            help="also write the whole result to this new Parquet folder",
        )
        added.set_defaults(run=run)
        return added

    def publishing(run: Callable[..., DataFrame]) -> argparse.ArgumentParser:
        added = command(run, "input", "output")
        added.add_argument(
            "--namespace", help="the catalog name to publish tables under"
        )
        return added

    publishing(_refresh).add_argument(
        "--stop-after", choices=STAGES, default=STAGES[-1]
    )
    command(_clean, "input", "output")
    load = publishing(_load_warehouse)
    load.add_argument(
        "--strict",
        action="store_true",
        help="fail, loading nothing, if any row is rejected",
    )
    load.add_argument(
        "--replace",
        action="store_true",
        help="replace earlier loads instead of appending",
    )
    for loading in (load, publishing(_load_indexed)):
        loading.add_argument(
            "--columns",
            type=_json_file,
            help="a JSON file with each table's columns by position",
        )
    publishing(_arrange).add_argument("--buckets", type=int)
    command(_export_documents, "input", "output")
    for reading in (
        publishing(_load_documents),
        command(_restore_tables, "input", "output"),
    ):
        reading.add_argument(
            "--files",
            type=_json_file,
            help="a JSON file with each collection's files under INPUT",
        )
    command(_reconcile, "input", rows=PREVIEW_ROWS)
    command(_erase, "input", "output")
    command(_import_events, "input", "output", rows=PREVIEW_ROWS)
    command(_load_graph, "input", "output")
    command(_report, "input", "output")

    command(_conversion, "input", rows=PREVIEW_ROWS).add_argument(
        "--source", choices=SOURCES, default="exports"
    )
    top = command(_top_products, "input", rows=PREVIEW_ROWS)
    top.add_argument(
        "--source",
        choices=[name for name in SOURCES if name != "graph"],
        default="exports",
    )
    top.add_argument("--top", type=int, default=5)

    query = command(_query, rows=PREVIEW_ROWS)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help=f"one of: {', '.join(QUERIES)}"
    )
    query.add_argument("input")
    query.add_argument(
        "--output-dir", help="where a query that publishes files or a model puts them"
    )
    query.add_argument(
        "--strict",
        action="store_true",
        help="make a check fail if it finds a violation",
    )

    command(_scan, "input", rows=PREVIEW_ROWS)
    command(_summarize, "input").add_argument(
        "--matrix", action="store_true", help="show only means, side by side"
    )

    fetch = command(_fetch, "url", "sql", "column", rows=PREVIEW_ROWS)
    for number in ("lower", "upper", "ranges"):
        fetch.add_argument(number, type=int)

    stream = command(_stream, rows=PREVIEW_ROWS)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("input")
    stream.add_argument("output")
    stream.add_argument(
        "--csv",
        action="store_true",
        help="the arriving files are CSV rather than Parquet",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes', say",
    )
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and show its result. Bad input gives a one-line message and status 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shopreach").setLevel(logging.INFO)
    spark = start_session(args.local)
    try:
        if "input" in args and not exists(spark, args.input):
            raise FileNotFoundError(f"{args.input} does not exist")
        preview(args.run(spark, args), args.rows, args.save)
    except (
        ChangedInputError,
        ConstraintError,
        MissingColumnError,
        FileNotFoundError,
    ) as error:
        print(f"shopreach: {error}", file=sys.stderr)
        return 1
    return 0
