"""Tests that streaming deduplication is exact across micro-batches, restarts and hash collisions."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from shopreach.llm.exact_copies import ExactDuplicateIndex, drop_exact_duplicates
from tests.llm.corpora import make_corpus, generate_text, expected_corpus_rows
from tests.support import assert_rows_equal, fail_before_publish


def write_batch(folder, filename, rows):
    folder.mkdir(exist_ok=True)
    ids, texts = zip(*rows)
    pq.write_table(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        ),
        folder / filename,
    )


def test_handles_late_duplicates_and_hash_collisions_after_restart(
    spark, tmp_path, monkeypatch
):
    def open_index():
        return ExactDuplicateIndex(
            spark, tmp_path / "new files", str(tmp_path / "ledger"), digest=length
        )

    write_batch(
        tmp_path / "new files",
        "b.parquet",
        [(5, "cat"), (2, "dog"), (3, "cat"), (4, None), (9, "horse")],
    )
    open_index().catch_up()
    write_batch(
        tmp_path / "new files",
        "a.parquet",
        [(1, "cat"), (7, "dog"), (8, "cow"), (6, ""), (0, "mouse")],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_before_publish(patch, "findings")
        open_index().catch_up()

    duplicate_groups = [[1, 3, 5], [2, 7], [8], [4, 6], [9], [0]]
    expected = [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in duplicate_groups
        for doc_id in ids
    ]
    assert_rows_equal(
        open_index().catch_up().verdicts().drop("digest", "locator"), expected
    )
    assert (
        "RocksDB" in (tmp_path / "ledger" / "checkpoint" / "offsets" / "1").read_text()
    )


def test_keeps_one_row_per_distinct_text(spark):
    long_text = generate_text(1, 200_000)
    unique_rows = [
        (2, ""),
        (3, "twice"),
        (4, "a"),
        (5, "A"),
        (6, "a "),
        (None, "no id"),
        (8, long_text),
        (9, f"{long_text}!"),
    ]
    duplicate_rows = [
        (1, None),
        (3, "twice"),
        (None, "a"),
        (None, "no id"),
        (7, long_text),
    ]
    assert_rows_equal(
        drop_exact_duplicates(make_corpus(spark, unique_rows + duplicate_rows)),
        expected_corpus_rows(unique_rows),
    )


def test_empty_corpus(spark):
    assert_rows_equal(drop_exact_duplicates(make_corpus(spark, [])), [])
