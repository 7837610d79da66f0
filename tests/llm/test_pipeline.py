"""Each pipeline stage removes only the test documents it is meant to filter out."""

import pytest

import corpus_pipeline
from tests.llm.corpora import generate_text, table, with_conflicting_columns

# The insults are made up.
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id, 40)} grobnik snerd", "forum")
    for doc_id in range(20)
]
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 40), ("web", "news", None)[doc_id % 3])
    for doc_id in range(20, 120)
]
CLEAN_DOCS += [
    (300, generate_text(300, 50_000), "books"),
    (301, None, "web"),
    (None, generate_text(302, 40), "web"),
]
EXACT_DUPLICATES = [(-1, CLEAN_DOCS[0][1], "web"), CLEAN_DOCS[1], (-2, "", None)]
NEAR_DUPLICATES = [
    (400, f"{CLEAN_DOCS[2][1]} more", "web"),
    (401, f"More {CLEAN_DOCS[100][1]}", "books"),
]
CONTAMINATED_DOCS = [
    (500, f"{generate_text(500, 30)} {generate_text(-7_000, 10)}", "web")
]


def write_tables(spark, data_dir, documents, labels, benchmark):
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string, source string", documents)
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, "item_id long, text string", benchmark).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_produces_expected_documents(spark, tmp_path):
    removed_by_stage = [
        TOXIC_DOCS,
        EXACT_DUPLICATES,
        NEAR_DUPLICATES,
        CONTAMINATED_DOCS,
    ]
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(120)]
    docs_df = write_tables(
        spark,
        tmp_path,
        sum(removed_by_stage, CLEAN_DOCS),
        labels,
        [(1, generate_text(-7_000, 30))],
    )
    columns = docs_df.columns
    for stage_number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1], start=1):
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.columns == columns
        assert sorted(repr(row[:3]) for row in docs_df.collect()) == sorted(
            map(repr, sum(removed_by_stage[stage_number:], CLEAN_DOCS))
        )

    mixed_rows = corpus_pipeline.mixed(
        spark, docs_df.filter("source IS DISTINCT FROM 'books'"), str(tmp_path)
    ).collect()
    assert {row.epoch for row in mixed_rows} == {1, 2}
    assert sum(len((row.text or "").split()) for row in mixed_rows) == pytest.approx(
        1.5 * 101 * 40, abs=60
    )


def test_empty_tables(spark, tmp_path):
    columns = write_tables(spark, tmp_path, [], [], []).columns
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*columns, "epoch"] and result.isEmpty()
