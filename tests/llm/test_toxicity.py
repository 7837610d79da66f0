"""Tests for exact top-k search in the block-max index and for toxicity scoring, including held-out accuracy."""

from random import Random

import numpy as np
import pytest

from shopreach.llm import queries
from shopreach.llm.block_max import BlockMaxIndex, SparseVector
from shopreach.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    make_corpus,
    generate_text,
    read_sample_rows,
    table,
    expected_corpus_rows,
)
from tests.support import assert_rows_equal

# Made-up insults.
INSULTS = ["grobnik", "zwérg", "plonkle", "snerd"]


def make_labels(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (
            seed,
            " ".join([generate_text(seed, 60), *rng.sample(INSULTS, 3 * (seed < 40))]),
        )
        for seed in range(200)
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(200)] + [
        (0, 0),
        (None, 1),
        (900, 1),
        (201, None),
        (202, 0),
    ]
    return fit_toxicity(
        make_corpus(spark, [*rows, rows[0], (201, "snerd"), (202, None)]),
        make_labels(spark, labels),
    )


def test_index_returns_exact_top_k_with_ties_and_prunes_blocks(monkeypatch):
    rng = np.random.default_rng(1)
    dense = (
        rng.integers(1, 4, (600, 40)) * (rng.random((600, 40)) < 0.06)
        + np.eye(40)[-1] / 8
    )
    dense = dense[np.lexsort(dense.T)]
    vectors = [SparseVector(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(vectors, 40, block_size=8)
    scored_batches = []
    original_products = index._products
    monkeypatch.setattr(
        index,
        "_products",
        lambda *args: scored_batches.append(original_products(*args))
        or scored_batches[-1],
    )
    for row, vector in zip(dense[::3], vectors[::3]):
        exact_scores = dense @ row
        top_indices, top_scores = index.nearest(vector, 5)
        assert (
            sorted(top_indices)
            == np.flatnonzero(exact_scores >= np.sort(exact_scores)[-5]).tolist()
        )
        assert top_scores.tolist() == sorted(exact_scores[top_indices], reverse=True)
    assert sum(len(indices) for indices, _ in scored_batches) < 0.6 * 200 * 600


def test_scores_edge_case_rows_with_terms_and_neighbours(spark, model):
    insult = "You “GROBNIK”, ZWÉRG and snerd!"
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(-1, 50)),
        (4, insult),
        (4, insult),
        (None, insult),
    ]
    scored_rows = score_toxicity(
        make_corpus(
            spark, [*rows, (5, f"{generate_text(2, 200_000)} {insult * 2_000}")]
        ),
        model,
    ).collect()
    by_id = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == 7
    assert 0 < by_id[1].score == by_id[2].score == by_id[3].score < 0.05
    assert 0.9 < by_id[4].score == by_id[None].score < 1 and by_id[5].score > 0.9
    assert sorted(by_id[4].terms) == ["grobnik", "snerd", "zwérg"]
    assert all(
        int(neighbour.doc_id) < 40 and neighbour.toxic_share == 1
        for neighbour in by_id[4].neighbours
    )


def test_drop_toxic_keeps_clean_rows(spark, model):
    clean_rows = [(1, None), (None, "kind words"), (2, "kind words"), (2, "kind words")]
    assert_rows_equal(
        drop_toxic(make_corpus(spark, [*clean_rows, (3, "plonkle snerd")]), model),
        expected_corpus_rows(clean_rows),
    )


def test_empty_tables(spark, model):
    assert_rows_equal(score_toxicity(make_corpus(spark, []), model), [])
    untrained_model = fit_toxicity(make_corpus(spark, []), make_labels(spark, []))
    assert_rows_equal(
        score_toxicity(make_corpus(spark, [(1, "snerd")]), untrained_model),
        [(1, 0.0, [], [])],
    )


def test_held_out_accuracy_and_calibration(spark, large_sample_shop):
    labels_by_id = dict(
        read_sample_rows(large_sample_shop, "labels", "doc_id", "toxic")
    )
    scores_pdf = queries.toxicity_scores(spark, large_sample_shop).toPandas()
    held_out_pdf = scores_pdf[
        scores_pdf.held_out & scores_pdf.doc_id.isin(labels_by_id)
    ]
    is_toxic = held_out_pdf.doc_id.map(labels_by_id)
    true_positives = (is_toxic & held_out_pdf.predicted).sum()
    assert (
        true_positives > 0.85 * is_toxic.sum()
        and true_positives > 0.9 * held_out_pdf.predicted.sum()
    )
    assert (
        abs(held_out_pdf.score.mean() - is_toxic.mean()) < 0.02
        and ((held_out_pdf.score - is_toxic) ** 2).mean() < 0.025
    )
