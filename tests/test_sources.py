"""Tests that files and tables round-trip data exactly and that invalid input raises clear errors."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error, when

from shopreach.frames import create_local_frame
from shopreach.schemas import BIGINT, RAW_EVENTS_SCHEMA, TEXT, TIMESTAMP, make_schema
from shopreach.session import changed_settings
from shopreach.sources import versioned
from shopreach.sources.catalog import TableLayout, Namespace
from shopreach.sources.csv_files import (
    MissingColumnError,
    with_file_and_split,
    parse_lines,
    parse_whole_files,
    read_csv,
    write_csv,
)
from shopreach.sources.exports import read_export
from shopreach.sources.json_files import parse_documents, read_json, write_json
from shopreach.sources.publishing import (
    resolve_current_path,
    list_live_versions,
    publish_parquet,
    list_superseded_folders,
)
from shopreach.sources.scratch import ScratchFolder, get_checkpoint_folder
from shopreach.sources.versioned import AppendTable, UpsertTable
from tests.shops import EDGE_CASE_TEXTS, write_csv_file
from tests.support import assert_rows_equal, make_df

KEY_VALUE_SCHEMA = make_schema(key=BIGINT, value=TEXT)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    schema = "first string, id bigint, at timestamp_ntz, price decimal(19,2), limit double, flag boolean, last string"
    rows = [
        (
            text,
            2**63 - 1 - index,
            datetime(2024, 3, 10, 2, 30, 0, index),
            Decimal("-0.10"),
            1e-7,
            True,
            text,
        )
        for index, text in enumerate(
            [*EDGE_CASE_TEXTS, "\ufeffmarked", "nul\0inside", "\u2028", "return\r"]
        )
    ]
    source_df = make_df(spark, schema, [*rows, [None] * 7])
    write_csv(source_df, str(tmp_path / "out"))
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "out"), source_df.schema), source_df
    )


@pytest.mark.parametrize("split_bytes", ["7", "128m"])
def test_csv_parsing_is_independent_of_split_size(spark, tmp_path, split_bytes):
    files = {
        b"a,b\r\n1,x\r\n2,y\n3,z\n4,w\r\n": [
            ("1", "x"),
            ("2", "y"),
            ("3", "z"),
            ("4", "w"),
        ],
        b"a,b\n1,2024-01-01\r\n2,y\n": [("1", "2024-01-01"), ("2", "y")],
        b"a,b\n1,x\n \n\r\n2,y": [("1", "x"), (" ", None), ("2", "y")],
        b'\xef\xbb\xbf"a",b\r\n"x\r\ny","\n\n1,""2""\n"\r\n"",\r\n': [
            ("x\r\ny", '\n\n1,"2"\n'),
            (None, None),
        ],
        b"\na,b\n": [],
    }
    for index, content in enumerate(files):
        (tmp_path / f"{index}.csv").write_bytes(content)
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        lines = with_file_and_split(
            spark.read.text(str(tmp_path), lineSep="\n")
        ).toArrow()
    parsed_df = parse_lines(spark.createDataFrame(lines).coalesce(1), order="place")
    assert parsed_df.orderBy("place").drop("place").collect() == sum(files.values(), [])
    wholetext_df = spark.read.text(
        [str(tmp_path / f"{index}.csv") for index in range(len(files))], wholetext=True
    )
    assert_rows_equal(
        parse_whole_files(wholetext_df, ["a", "b"]), sum(files.values(), [])
    )


@pytest.mark.parametrize(
    "content",
    [b'a,b\n1,5" disk\n2,y\n3,3" disk\n', b'a,b\n1,"x\n2,y\n', b"a,b\r1,x\r2,y\r"],
)
def test_malformed_csv_raises_instead_of_dropping_records(spark, tmp_path, content):
    (tmp_path / "bad.csv").write_bytes(content)
    with pytest.raises(Exception, match="MALFORMED CSV in .*bad.csv"):
        read_csv(spark, str(tmp_path), columns=["a", "b"])


@pytest.mark.parametrize("text", ["2024", "2024-3"])
def test_typed_csv_rejects_partial_timestamps(spark, tmp_path, text):
    (tmp_path / "cut.csv").write_text(f"at\n{text}\n")
    with pytest.raises(Exception, match="MALFORMED value in at"):
        read_csv(spark, str(tmp_path), make_schema(at=TIMESTAMP))


@pytest.mark.parametrize("line", ["1.5,a", "1", "1,a,b"])
def test_typed_csv_raises_on_malformed_line(spark, tmp_path, line):
    (tmp_path / "bad.csv").write_text(f"key,value\n{line}\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, str(tmp_path / "bad.csv"), KEY_VALUE_SCHEMA).collect()


def test_export_without_row_order_uses_file_order(spark, tmp_path):
    columns = ["un.known", *reversed(RAW_EVENTS_SCHEMA.fieldNames()[1:])]
    for name, products in (
        ("a", range(10)),
        ("b", range(10, 900)),
        ("c", range(900, 1000)),
    ):
        write_csv_file(
            tmp_path / "events.csv" / f"{name}.csv",
            columns,
            [{"product_id": f"{p}.0"} for p in products],
        )
    events_df = read_export(spark, str(tmp_path), "raw_events")
    assert events_df.dtypes == make_df(spark, RAW_EVENTS_SCHEMA, []).dtypes
    assert [row.product_id for row in events_df.orderBy("row_ord").collect()] == list(
        range(1000)
    )


def test_friends_are_read_by_position_and_invalid_ids_become_null(spark, tmp_path):
    (tmp_path / "friends.csv").write_text("who,whom,since\n1,2,2020\nx,3,\n")
    assert_rows_equal(
        read_export(spark, str(tmp_path), "raw_friends"), [(1, 2), (None, 3)]
    )


def test_errors_name_the_missing_export_or_column(spark, tmp_path):
    (tmp_path / "raw_first_purchase.csv").write_text("client_id,bought\n1,2024-01-01\n")
    with pytest.raises(
        MissingColumnError, match="raw_first_purchase.csv lacks .*first_purchase_date"
    ):
        read_export(spark, str(tmp_path), "raw_first_purchase")
    with pytest.raises(FileNotFoundError, match="messages.csv"):
        read_export(spark, str(tmp_path), "raw_messages")


def test_json_writes_explicit_nulls_and_preserves_bigint_ids(spark, tmp_path):
    documents_df = make_df(
        spark,
        "id bigint, tags array<int>, inner struct<a:string>",
        [(2**63 - 1, [], (None,))],
    )
    write_json(documents_df, str(tmp_path / "out"))
    lines = [
        line
        for file in (tmp_path / "out").glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert list(map(json.loads, lines)) == [
        {"id": 2**63 - 1, "tags": [], "inner": {"a": None}}
    ]


def test_read_json_combines_mixed_file_layouts(spark, tmp_path):
    folder = tmp_path / "with space"
    write_json(make_df(spark, KEY_VALUE_SCHEMA, [(0, None)]), str(folder / "nested"))
    file_contents = {
        "indented array": json.dumps([{"key": 1}, {"key": 2}], indent=2),
        "indented_object": json.dumps({"key": 3}, indent=2),
        "flat_array": json.dumps([{"key": 4}, {"key": 5}]),
        "lines[100%]": '{"key": 6}\n\n{"key": 7}\n',
        "empty_array": "[\n]",
        "empty": "",
    }
    for name, text in file_contents.items():
        (folder / f"{name}.json").write_text(text)
    assert_rows_equal(
        read_json(spark, [str(folder)], KEY_VALUE_SCHEMA),
        [(key, None) for key in range(8)],
    )


def test_parse_documents_returns_null_unless_body_is_fully_valid(spark):
    # The invalid bodies are corrupted on purpose.
    valid = {
        '{"key": 1}': [(1, None)],
        ' [{"key": 1, "other": []}, {}]\n': [(1, None), (None, None)],
        "[]": [],
    }
    invalid = [
        '[{"key": 1}, {"key"',
        '[{"key": 1}',
        "{},{}",
        "{}{}",
        "[],[]",
        "[]]",
        "[{}] x",
        "[1]",
        "[{}, 1]",
        "[null]",
    ]
    invalid += [
        "[[]]",
        "null",
        "7",
        '"text"',
        "{'key': 1}",
        '[{"key": NaN}]',
        "[{},]",
        " ",
        '[]],"end":"x"}',
        None,
    ]
    parsed_df = parse_documents(
        make_df(spark, "body string", zip([*valid, *invalid])),
        "body",
        KEY_VALUE_SCHEMA,
        "documents",
    )
    assert dict(parsed_df.collect()) == {**valid, **dict.fromkeys(invalid)}


def test_scratch_folder_cleans_up_only_its_own_files(spark):
    with ScratchFolder(spark) as other_scratch:
        other_df = other_scratch.save(spark.range(3))
        with ScratchFolder(spark) as scratch:
            original_df = scratch.save(spark.range(5))
            assert (
                scratch.replace(original_df, original_df.filter("id > 0")).count() == 4
            )
            folder = Path(urlparse(scratch.folder).path)
            assert (
                scratch.folder.startswith(get_checkpoint_folder(spark))
                and len(list(folder.iterdir())) == 1
            )
        assert not folder.exists() and other_df.count() == 3


def test_checkpoint_dir_is_required_on_a_cluster():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_spark)


def test_republish_replaces_output_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("somebody else's")
    first_version_df = publish_parquet(spark.range(1), str(tmp_path))
    publish_parquet(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        publish_parquet(
            spark.range(3).filter(raise_error("stopped").isNull()), str(tmp_path)
        )
    assert spark.read.parquet(resolve_current_path(spark, str(tmp_path))).count() == 2
    assert first_version_df.count() == 1 and (tmp_path / "notes.txt").exists()


def test_failed_publish_leaves_catalog_table_unchanged(spark, tmp_path):
    namespace = Namespace.at(spark, str(tmp_path))
    layout = TableLayout("id", ("id",))
    namespace.publish("numbers", spark.range(2), layout)
    with pytest.raises(Exception, match="stopped"):
        namespace.publish(
            "numbers", spark.range(3).filter(raise_error("stopped").isNull()), layout
        )
    assert spark.table(f"{namespace.name}.numbers").count() == 2
    namespace.publish("numbers", spark.range(4), layout)
    assert spark.table(f"{namespace.name}.numbers").count() == 4
    assert [table.name for table in spark.catalog.listTables(namespace.name)] == [
        "numbers"
    ]


def test_drop_rejects_managed_table(spark, tmp_path):
    namespace = Namespace.at(spark, str(tmp_path))
    spark.range(3).write.saveAsTable(f"{namespace.name}.events")
    with pytest.raises(ValueError, match="will not be replaced"):
        namespace.drop("events")
    assert namespace.read("events").count() == 3


def test_insert_absent_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [(1, "first")]))
    batch_df = make_df(
        spark, KEY_VALUE_SCHEMA, [(1, "second"), (2, "second"), (3, "second")]
    )
    with pytest.raises(Exception, match="stopped"):
        table.insert_absent(
            batch_df.withColumn(
                "value", when(col("key") == 3, raise_error("stopped")).otherwise("x")
            )
        )
    assert_rows_equal(table.read(), [(1, "first")])
    assert table.insert_absent(batch_df).count() == 2
    assert table.insert_absent(batch_df).count() == 0
    assert_rows_equal(table.read(), [(1, "first"), (2, "second"), (3, "second")])


def test_tiered_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "APPENDS_PER_MERGE", 2)
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for batch_id in [0, 1, 2, 3, 3, 4, 5]:
        table.append(
            create_local_frame(spark, [(batch_id, "a")], KEY_VALUE_SCHEMA), batch_id
        )
    assert [version.kind for version in list_live_versions(spark, str(tmp_path))] == [
        "since0",
        "since4",
    ]
    for before in (3, 5, 6):
        assert_rows_equal(
            table.read(before), [(batch_id, "a") for batch_id in range(before)]
        )


def test_folders_per_read_stay_bounded_across_many_appends(
    spark, tmp_path, monkeypatch
):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    mock_df = MagicMock()
    folder_counts = []
    monkeypatch.setattr(
        table,
        "_load",
        lambda paths, schema: folder_counts.append(len(paths)) or mock_df,
    )
    for _ in range(100):
        table.append(mock_df)
        table.read()
    assert max(folder_counts) <= 15 and folder_counts[-1] == 9


def test_upsert_updates_and_deletes_survive_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "UPSERTS_PER_SNAPSHOT", 2)
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    changes = [
        ({1: "a", 2: "a", None: "a"}, []),
        ({2: None}, [1, 2]),
        ({1: "c"}, []),
        ({None: "d", 4: "d"}, [2]),
    ]
    expected_states = [{}]
    for version, (upserts, deleted_keys) in enumerate(changes):
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, upserts.items()),
            version,
            make_df(spark, KEY_VALUE_SCHEMA, [(key, "") for key in deleted_keys]),
        )
        expected_states.append(
            {
                key: value
                for key, value in expected_states[-1].items()
                if key not in deleted_keys
            }
            | upserts
        )
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(9, "replayed")]), 3)
    with pytest.raises(ValueError, match="checkpoint"):
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, [(9, "from a stream that started over")]),
            0,
        )

    for version, state in enumerate(expected_states):
        assert_rows_equal(table.read(before=version), state.items())
    assert_rows_equal(
        table.read(matching=make_df(spark, "key bigint", [(1,), (2,), (1,)])),
        [(1, "c")],
    )
    live_folders = {
        str(Path(urlparse(file).path).parent) for file in table.read().inputFiles()
    }
    superseded_folders = list_superseded_folders(spark, str(tmp_path))
    assert len(superseded_folders) == 3 and live_folders.isdisjoint(superseded_folders)


def test_namespace_rejects_conflicting_location_and_invalid_name(spark, tmp_path):
    name = Namespace.at(spark, str(tmp_path / "it's here")).name
    assert Namespace(spark, name).location.endswith("it's here")
    with pytest.raises(ValueError, match="already exists"):
        Namespace(spark, name, str(tmp_path / "there"))
    with pytest.raises(ValueError, match="letters"):
        Namespace(spark, "drop`it")
