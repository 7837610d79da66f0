"""Tests that each source's word budget is filled with full epochs first, then by quality-weighted sampling."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from shopreach.llm import queries
from shopreach.llm.mixing import Mixture
from tests.llm.corpora import CONFLICTING_COLUMNS, table, with_conflicting_columns
from tests.support import assert_rows_equal


def documents(spark, rows):
    return with_conflicting_columns(
        table(spark, "doc_id long, text string, source string", rows)
    )


def weights(spark, rows):
    return table(spark, "source string, weight double", rows)


def test_redistributes_excess_budget_of_capped_sources_by_weight(spark):
    # Weights by code point: B 3, a 1, é 2, null 3. Of the 3,000-word budget, B is capped at 200, then é at 800.
    doc_counts = {"B": 10, "a": 70, "é": 40, None: 80}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    corpus = documents(
        spark,
        [(doc_id, "word\t" * 10, source) for doc_id, source in enumerate(sources)],
    )
    plan = queries.training_mixture(corpus).plan(corpus).collect()
    for source, target in {"B": 200, "a": 500, "é": 800, None: 1500}.items():
        source_rows = [row for row in plan if row.source == source]
        assert {(row.size, row.source_size) for row in source_rows} == {
            (10, 10 * doc_counts[source])
        }
        assert (
            source_rows[0].target == pytest.approx(target)
            and sum(row.taken for row in source_rows) == target
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )

    mixed = queries.training_mixture(corpus).apply(
        corpus.repartition(7).withColumn("epoch", lit("old"))
    )
    assert mixed.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS, "epoch"]
    assert_rows_equal(
        mixed.select("doc_id", "epoch"),
        [(row.doc_id, 1 + i) for row in plan for i in range(row.copies)],
    )


def test_sampling_is_weighted_by_quality(spark):
    corpus = documents(spark, [(doc_id, "word", "web") for doc_id in range(9_000)])
    quality = lit([4.0, 1.0, float("nan")])[(col("doc_id") % 3).cast("int")]
    plan = Mixture(weights(spark, [("web", 1.0)]), volume=0.05, quality=quality).plan(
        corpus
    )
    sample_counts = Counter(
        row.doc_id % 3 for row in plan.where("copies > 0").collect()
    )
    assert (
        sample_counts.total() == 450
        and sample_counts[2] == 0
        and 3 < sample_counts[0] / sample_counts[1] < 5
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None, "void"),
        (2, " ", "void"),
        *[(3, "a b", "twice")] * 2,
        (None, "a\u00a0b", None),
    ]
    rows += [(4, "x " * 200_000, "long"), (5, "a", "unlisted")]
    source_weights = weights(
        spark,
        [
            ("void", 1.0),
            ("twice", None),
            ("twice", 2.0),
            (None, 1.0),
            ("long", 1.0),
            ("no", 9.0),
        ],
    )
    assert_rows_equal(
        Mixture(source_weights, volume=5.0, max_epochs=3)
        .plan(documents(spark, rows))
        .drop("copies", "source"),
        [
            (1, 0, 0, 0.0, 0),
            (2, 0, 0, 0.0, 0),
            *[(3, 2, 4, 12.0, 6)] * 2,
            (None, 1, 1, 3.0, 3),
            (4, 200_000, 200_000, 600_000.0, 600_000),
            (5, 1, 1, 0.0, 0),
        ],
    )


def test_empty_corpus(spark):
    assert_rows_equal(
        queries.training_mixture(documents(spark, [])).plan(documents(spark, [])), []
    )


def test_query_on_sample_data(spark, sample_shop):
    plan = queries.source_mix(spark, sample_shop).toPandas()
    source_stats = plan.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert plan.doc_id.is_unique and (plan.taken <= 2 * plan["size"]).all()
    assert source_stats.target.sum() == pytest.approx(1.5 * plan["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()
