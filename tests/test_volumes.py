"""Tests for the shuffle and write volumes of the load jobs."""

import pytest
from pyspark.sql.functions import col, count_if, expr, length, spark_partition_id, when

from shopreach.frames import create_local_frame, union_all
from shopreach.functions.identifiers import pack_key, unpack_key
from shopreach.models.documents import COLLECTION_SCHEMAS
from shopreach.models.graph import (
    EDGE_SCHEMAS,
    VERTEX_SCHEMAS,
    build_property_graph,
    build_prefiltered_graph,
)
from shopreach.models.shop import Shop
from shopreach.operators import ordered, sieve
from shopreach.plans import erasure, queries, restoration, stores
from shopreach.plans.document_store import with_ids
from shopreach.plans.warehouse import load_tables, summarize_warehouse
from shopreach.quality.constraints import repeated_keys
from shopreach.schemas import BIGINT, TABLES, extend_schema
from shopreach.session import changed_settings
from shopreach.social.communities import detect_communities
from shopreach.social.network import FriendGraph
from shopreach.sources.catalog import Namespace
from shopreach.sources.csv_files import read_csv, write_csv
from shopreach.sources.scratch import ScratchFolder
from tests.shops import A, client
from tests.support import (
    assert_rows_equal,
    expected_rows,
    make_df,
    get_physical_plan,
    count_shuffled_rows,
)

NUM_ROWS = 4_000


@pytest.mark.parametrize("rows", [NUM_ROWS // 2, NUM_ROWS])
def test_row_numbering_keeps_partition_size_bounded_as_table_grows(
    spark, monkeypatch, rows
):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 200)
    numbered_df = ordered.with_row_number(spark.range(rows), [], "id", "number")
    partition_sizes = (
        numbered_df.groupBy(spark_partition_id())
        .agg(count_if(expr("number = id + 1")))
        .collect()
    )
    assert (
        sum(size for _, size in partition_sizes) == rows
        and max(size for _, size in partition_sizes) < 400
    )


@pytest.fixture
def scratch(spark):
    """Yield a scratch folder with automatic broadcast joins disabled for the session."""
    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), ScratchFolder(spark) as folder:
        yield folder


@pytest.mark.parametrize(
    "words, most_shuffled", [(sieve.WORDS, NUM_ROWS / 4), (1, 3 * NUM_ROWS)]
)
def test_erasure_shuffles_few_rows_and_stays_exact_with_saturated_bitmap(
    spark, scratch, monkeypatch, words, most_shuffled
):
    monkeypatch.setattr(sieve, "WORDS", words)
    edges_df = spark.range(NUM_ROWS).selectExpr("id AS src", "nullif(id + 1, 7) AS dst")
    filtered_df = erasure._ValueFilter(spark.range(0, NUM_ROWS, 50), scratch).without(
        edges_df, [col("src"), col("dst")]
    )
    assert_rows_equal(
        filtered_df,
        [
            edge
            for edge in edges_df.collect()
            if set(edge).isdisjoint(range(0, NUM_ROWS, 50))
        ],
    )
    assert 0 < count_shuffled_rows(filtered_df) < most_shuffled


def test_dangling_edge_check_shuffles_each_endpoint_once(spark, scratch):
    datasets = {
        ("graph", name): create_local_frame(spark, [], schema)
        for name, schema in (VERTEX_SCHEMAS | EDGE_SCHEMAS).items()
    }
    datasets["documents", "users"] = create_local_frame(
        spark, [], COLLECTION_SCHEMAS["users"]
    )
    datasets["graph", "Campaign"] = spark.sql("SELECT 'bulk_1' AS campaign_type_id")
    datasets["graph", "Message"] = spark.range(1, NUM_ROWS).selectExpr(
        "string(id) AS message_id"
    )
    datasets["graph", "SENT_MESSAGE"] = spark.range(NUM_ROWS).selectExpr(
        "'bulk_1' AS src", "string(id) AS dst"
    )
    violations_df = union_all(
        erasure._find_erasure_violations(
            datasets, erasure._ValueFilter(spark.range(1), scratch)
        )
    )
    assert_rows_equal(violations_df, [("SENT_MESSAGE",)])
    assert count_shuffled_rows(violations_df) < 2.5 * NUM_ROWS


def test_pack_key_encodes_uuid_in_16_bytes_and_keeps_variants_distinct(spark):
    # A synthetic UUID, plus deliberately non-canonical or malformed variants of it.
    uuid = "0123abcd-4567-89ef-0123-456789abcdef"
    keys = [
        uuid,
        uuid.upper(),
        f"{uuid} ",
        f"{uuid}\n",
        uuid.replace("-", ""),
        uuid[:-1],
        "",
        None,
    ]
    packed_df = (
        make_df(spark, "key string", zip(keys)).select(pack_key("key")).distinct()
    )
    assert_rows_equal(
        packed_df.select(unpack_key(), length("_uuid")),
        [(key, 16 if key == uuid else None) for key in keys],
    )


def test_stores_load_without_materializing_log_tables(
    spark, tiny_shop, tmp_path, monkeypatch
):
    captured_tables = {}
    monkeypatch.setattr(
        stores, "load_tables", lambda tables, *_, **__: captured_tables.update(tables)
    )
    for loader in ("export_collections", "load_store", "add_to_graph"):
        monkeypatch.setattr(stores, loader, lambda *_, **__: None)
    stores.Stores.at(spark, str(tmp_path)).load(Shop(spark, tiny_shop).tables)
    assert all(
        f"raw_{name}" in captured_tables[name].inputFiles()[0]
        for name in ("messages", "events")
    )


@pytest.fixture
def long_logs(spark):
    """Return tables with many messages and events: one orphan in each, a duplicate message 0 and a null-user event."""
    dfs = {
        "users": spark.range(A, A + 2).toDF("user_id"),
        "user_devices": spark.sql(f"SELECT {A} AS user_id, {client(A)} AS client_id"),
        "campaigns": spark.sql(
            "SELECT 'bulk_1' campaign_type_id, 1 campaign_id, 'bulk' campaign_type, 'sms' channel"
        ),
        "messages": spark.range(NUM_ROWS).selectExpr(
            f"string(id % {NUM_ROWS - 1}) AS message_id",
            f"{client(A)} AS client_id",
            "if(id = 5, 'bulk_2', 'bulk_1') AS campaign_type_id",
            "id AS row_ord",
        ),
        "events": spark.range(NUM_ROWS).selectExpr(
            f"CASE id WHEN 5 THEN 0 WHEN 6 THEN NULL ELSE {A} END AS user_id",
            "id AS product_id",
            "id AS row_ord",
        ),
    }
    schemas = {
        name: (
            extend_schema(table.schema, row_ord=BIGINT)
            if table.ordered
            else table.schema
        )
        for name, table in TABLES.items()
    }
    return {
        name: dfs.get(name, spark.range(1).limit(0)).to(schema)
        for name, schema in schemas.items()
    }


def test_only_rows_with_duplicate_keys_are_compared(long_logs, scratch):
    duplicates_df = repeated_keys(
        {name: long_logs[name] for name in ("users", "messages")}
    )
    assert_rows_equal(duplicates_df, [("messages", "0", 2, 1)])
    assert 0 < count_shuffled_rows(duplicates_df) < NUM_ROWS / 10


def test_community_detection_iterations_do_not_broadcast(spark, monkeypatch):
    friends_df = make_df(spark, "user_id_1 bigint, user_id_2 bigint", [(0, 1), (2, 3)])
    graph = FriendGraph(
        {"users": spark.range(4).toDF("user_id"), "user_friends": friends_df}
    )
    original_save, plans = ScratchFolder.save, []
    monkeypatch.setattr(
        ScratchFolder,
        "save",
        lambda self, df: plans.append(get_physical_plan(df)) or original_save(self, df),
    )
    assert_rows_equal(
        detect_communities(graph).select("user_id", "community_id"),
        [(0, 0), (1, 0), (2, 2), (3, 2)],
    )
    assert plans and not any("Broadcast" in plan for plan in plans)


def part_file_extensions(folder):
    return {
        file.name.partition(".")[2].removeprefix("c000.")
        for file in folder.rglob("part-*")
    }


def test_cleaned_files_and_index_tables_are_compressed(spark, tiny_shop, tmp_path):
    queries.indexed_warehouse_answers(spark, tiny_shop, str(tmp_path))
    assert part_file_extensions(tmp_path / "cleaned") == {"csv.gz"}
    assert part_file_extensions(tmp_path / "warehouse" / "messages_by_client_id") == {
        "zstd.parquet"
    }


@pytest.fixture
def saved_rows(monkeypatch):
    """Record the row count of each saved scratch table."""
    original_save, row_counts = ScratchFolder.save, []

    def save_and_count(*args, **kwargs):
        saved_df = original_save(*args, **kwargs)
        row_counts.append(saved_df.count())
        return saved_df

    monkeypatch.setattr(ScratchFolder, "save", save_and_count)
    return row_counts


@pytest.mark.parametrize("compressed", [False, True])
def test_raw_csv_lines_are_not_materialized_when_split_size_changes(
    spark, tmp_path, monkeypatch, saved_rows, compressed
):
    source_df = spark.range(NUM_ROWS).withColumn(
        "text", when(col("id") % 9 == 0, 'a\n"b"\nc').otherwise("d")
    )
    write_csv(source_df, str(tmp_path / "out"), compressed=compressed)

    def change_split_size(header):
        spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
        return header

    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "5k"}):
        assert_rows_equal(
            read_csv(spark, str(tmp_path / "out"), source_df.schema, change_split_size),
            source_df,
        )
    assert sum(saved_rows) < 1.1 * NUM_ROWS


def test_document_store_is_loaded_from_compressed_files(spark, tiny_shop, tmp_path):
    result_df = queries.load_document_store(spark, tiny_shop, str(tmp_path))
    assert_rows_equal(result_df, expected_rows("load_document_store", tiny_shop))
    assert part_file_extensions(tmp_path) == {"json.gz", "zstd.parquet"}


def test_id_assignment_shuffles_only_duplicate_documents(spark):
    documents_df = with_ids(
        spark.range(NUM_ROWS).selectExpr(
            "string(NULL) AS _id", f"id % {NUM_ROWS - 3} AS user_id"
        )
    )
    assert (
        documents_df.count()
        == documents_df.select("_id").distinct().count()
        == NUM_ROWS
    )
    assert 0 < count_shuffled_rows(documents_df) < NUM_ROWS / 10


def test_restore_reads_and_writes_compressed_files(
    spark, tiny_shop, tmp_path, monkeypatch
):
    original_read = restoration.read_listed_files
    captured_files = {}
    monkeypatch.setattr(
        restoration,
        "read_listed_files",
        lambda _, files: captured_files.update(files) or original_read(spark, files),
    )
    queries.restore_tables_from_documents(spark, tiny_shop, str(tmp_path))
    assert {
        file.rpartition(".")[2] for files in captured_files.values() for file in files
    } == {"gz"}
    assert part_file_extensions(tmp_path) == {"zstd.parquet"}


def test_warehouse_load_materializes_only_candidate_violations(
    spark, long_logs, saved_rows, tmp_path
):
    warehouse = Namespace.at(spark, str(tmp_path))
    load_tables(long_logs, "first", warehouse)
    log_summaries = [
        row
        for row in summarize_warehouse(warehouse).collect()
        if row.table_name in ("messages", "events")
    ]
    assert_rows_equal(
        log_summaries,
        [("messages", NUM_ROWS - 2, 0, 0, 1, 1), ("events", NUM_ROWS - 2, 1, 0, 1, 0)],
    )
    assert sum(saved_rows) < NUM_ROWS / 10


def test_prefiltered_graph_matches_baseline_without_shuffling_log_tables(
    long_logs, scratch
):
    baseline = build_property_graph(long_logs)
    prefiltered = build_prefiltered_graph(long_logs, scratch)
    for name in (
        "Message",
        "SENT_MESSAGE",
        "DEVICE_RECEIVED",
        "USER_RECEIVED",
        "PERFORMED_EVENT",
    ):
        assert_rows_equal(prefiltered[name], baseline[name])
        assert (
            count_shuffled_rows(prefiltered[name])
            < count_shuffled_rows(baseline[name]) / 10
        )
