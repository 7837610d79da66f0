"""Tests that decontamination finds exact n-gram matches with benchmark items, without false positives."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import Row

from shopreach.llm import decontamination
from shopreach.llm.decontamination import drop_contaminated, find_contamination
from shopreach.llm.words import TokenizedTexts
from tests.llm.corpora import make_corpus, generate_text, table, expected_corpus_rows
from tests.support import assert_rows_equal, get_physical_plan

BENCHMARK_ITEMS = [
    (9, "one two three four"),
    (10, "Two, three; FOUR"),
    (3, "Größe"),
    (None, "no id here"),
    (5, None),
    (6, "?!"),
]
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "größe"),
    (3, "größe"),
    (None, "No id here"),
    (4, "GRÖßE"),
    (5, "one two"),
]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, "item_id long, text string", items)


def test_counts_lists_and_removes_matches(spark):
    rows = [
        (6, "three four. É: One-two THREE four! five, größe."),
        *EDGE_CASE_ROWS,
        (7, "three"),
    ]
    assert_rows_equal(
        find_contamination(
            make_corpus(spark, rows).coalesce(1), make_benchmark(spark), window=3
        ),
        [
            (
                6,
                9,
                5,
                ["10", "3", "9"],
                [(15, 33), (41, 46)],
                "three four. É: ! five, .",
            ),
            (1, 0, 0, [], [], None),
            (2, 0, 0, [], [], ""),
            *[(3, 1, 1, ["3"], [(0, 5)], "")] * 2,
            (None, 3, 3, [], [(0, 10)], ""),
            (4, 1, 0, [], [], "GRÖßE"),
            (5, 2, 0, [], [], "one two"),
            (7, 1, 0, [], [], "three"),
        ],
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_matches_brute_force_for_any_block_size(spark, block_bytes):
    rng = Random(1)
    rows = [(i, " ".join(rng.choices("abc", k=rng.randint(0, 30)))) for i in range(60)]
    items = [(i, " ".join(rng.choices("abc", k=rng.randint(3, 9)))) for i in range(12)]

    def expected_row(doc_id, text):
        words = re.findall(r"\w", text)
        matched_positions = set()
        matched_item_ids = set()
        for item_id, item_text in items:
            ngram_size = min(len(item_text.split()), 5)
            for start in range(len(words) - ngram_size + 1):
                if " ".join(words[start : start + ngram_size]) in item_text:
                    matched_positions.update(range(start, start + ngram_size))
                    matched_item_ids.add(str(item_id))
        return doc_id, len(words), len(matched_positions), sorted(matched_item_ids)

    result = find_contamination(
        make_corpus(spark, rows), make_benchmark(spark, items), 5, block_bytes
    )
    assert_rows_equal(
        result.drop("spans", "clean_text"), [expected_row(*row) for row in rows]
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda tokens: np.ones(len(tokens.starts), np.uint64)
    )
    ngram_index = decontamination._NgramIndex.of([Row(item_id="1", text=b"a b")], 2)
    assert decontamination._match_ngrams([b"b a c", b"c a b"], ngram_index).field(
        "hit_words"
    ).to_pylist() == [[], [1, 2]]


def test_filter_scans_long_texts_fully_without_shuffle(spark):
    long_text = generate_text(1, 300_000)
    result = drop_contaminated(
        make_corpus(
            spark, [*EDGE_CASE_ROWS, (8, long_text), (9, f"{long_text} größe")]
        ),
        make_benchmark(spark),
    )
    assert "Exchange" not in get_physical_plan(result)
    assert_rows_equal(
        result,
        expected_corpus_rows(
            [(1, None), (2, ""), (4, "GRÖßE"), (5, "one two"), (8, long_text)]
        ),
    )


def test_empty_tables(spark):
    assert_rows_equal(
        drop_contaminated(
            make_corpus(spark, EDGE_CASE_ROWS), make_benchmark(spark, [])
        ),
        expected_corpus_rows(EDGE_CASE_ROWS),
    )
    assert_rows_equal(
        find_contamination(make_corpus(spark, []), make_benchmark(spark)), []
    )
