"""Tests that the grouped prefix join finds exactly the same near-duplicates as an all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

from pyspark.sql.functions import col, concat, lit

from shopreach.llm import queries
from shopreach.llm.link_components import contract_in_shards
from shopreach.llm.near_copies import drop_near_duplicates, find_near_duplicates
from shopreach.operators.components import follow_merges
from shopreach.sources.scratch import ScratchFolder
from tests.llm.corpora import (
    make_corpus,
    generate_text,
    read_sample_rows,
    table,
    expected_corpus_rows,
)
from tests.support import assert_rows_equal

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t"),
    (4, "One two"),
    (5, "one\nTWO "),
    (6, "É"),
    (7, "é"),
    (None, "one two"),
]
EDGE_CASE_ROWS += [
    *[(8, "a row that comes twice")] * 2,
    (None, "only ever without an id"),
]


def brute_force_near_duplicates(rows, shingle_size, threshold):
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    components = [{idx} for idx in range(len(rows))]
    degrees = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        min_size, max_size = sorted([len(shingle_sets[i]), len(shingle_sets[j])])
        overlap = min_size > 0.5 * max_size and len(shingle_sets[i] & shingle_sets[j])
        if overlap and Fraction(overlap, min_size + max_size - overlap) >= threshold:
            degrees[i] += 1
            degrees[j] += 1
            for idx in (merged := components[i] | components[j]):
                components[idx] = merged
    for (doc_id, _), shingles, component, degree in zip(
        rows, shingle_sets, components, degrees
    ):
        yield doc_id, len(shingles), min(
            {rows[idx][0] for idx in component} - {None}, default=None
        ), degree


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        idx = rng.randrange(len(words))
        words[idx : idx + rng.randint(0, 1)] = rng.choices(
            ["x", "y", "z"], k=rng.randint(0, 1)
        )
    return " ".join(words)


def test_clusters_chains_and_large_group_match_brute_force_with_small_blocks(spark):
    rng = Random(1)
    chain_words = generate_text(5, 200).split()
    long_text = generate_text(6, 100_000)
    texts = [
        apply_random_edits(
            rng, generate_text(i % 4, 30 + 9 * (i % 4)), rng.randint(0, 4)
        )
        for i in range(160)
    ]
    texts += [" ".join(chain_words[start : start + 40]) for start in range(0, 160, 4)]
    texts += [f"{generate_text(7, 50)} ticket{i}" for i in range(40)]
    texts += [
        long_text,
        f"{long_text} end",
        long_text[: len(long_text) * 7 // 10],
        generate_text(8, 12),
        generate_text(8, 10),
        generate_text(9, 11),
        generate_text(9, 9),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, start=100)]
    result = find_near_duplicates(
        make_corpus(spark, rows), width=3, similarity=0.8, block_rows=12
    )
    assert_rows_equal(result, brute_force_near_duplicates(rows, 3, Fraction(4, 5)))


def test_templated_documents_match_only_with_sufficient_overlap(spark):
    texts = [f"{generate_text(1, 60)} serial{i}" for i in range(9)]
    texts += [f"{generate_text(2, 22)} {generate_text(100 + i, 4)}" for i in range(9)]
    texts += [
        generate_text(3, 22),
        *(f"{generate_text(3, 22)} {generate_text(200 + i, 4)}" for i in range(9)),
    ]
    rows = list(enumerate(texts))
    fully_connected = [(doc_id, 59, 0, 8) for doc_id in range(9)]
    singletons = [(doc_id, 24, doc_id, 0) for doc_id in range(9, 18)]
    connected_via_template = [
        (18, 20, 18, 9),
        *((doc_id, 24, 18, 1) for doc_id in range(19, 28)),
    ]
    assert_rows_equal(
        find_near_duplicates(make_corpus(spark, rows), width=3),
        fully_connected + singletons + connected_via_template,
    )


def test_large_templated_cluster_avoids_pairwise_comparison(spark):
    corpus = spark.range(60_000).select(
        col("id").alias("doc_id"), concat(lit(generate_text(1, 60)), "id").alias("text")
    )
    assert_rows_equal(
        find_near_duplicates(corpus).groupBy("component_id", "n_links").count(),
        [(0, 59_999, 60_000)],
    )


def test_edges_between_non_adjacent_blocks_merge_components(spark):
    rng = Random(2)
    texts = [
        apply_random_edits(rng, generate_text(i % 2, 40), rng.randint(1, 4))
        for i in range(150)
    ]
    rows = list(enumerate(texts))
    expected_ids = {
        (component_id,)
        for _, _, component_id, _ in brute_force_near_duplicates(
            rows, 3, Fraction(4, 5)
        )
    }
    assert 10 < len(expected_ids) < 140
    assert_rows_equal(
        drop_near_duplicates(make_corpus(spark, rows), width=3, block_rows=4).select(
            "doc_id"
        ),
        expected_ids,
    )


def test_keeps_one_row_per_component(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (21, generate_text(1, 100)),
        (20, generate_text(1, 95)),
        (22, generate_text(1, 60)),
        (20, generate_text(2, 9)),
    ]
    duplicate_rows = [(5, "one\nTWO "), (None, "one two"), (21, generate_text(1, 100))]
    assert_rows_equal(
        drop_near_duplicates(make_corpus(spark, rows)),
        expected_corpus_rows(set(rows) - set(duplicate_rows)),
    )


def test_sharding_edges_preserves_connected_components(spark):
    edges = [(b"%d" % i, b"%d" % (i + 3)) for i in range(300)]
    nodes = table(
        spark, "number int, group binary", [(i, b"%d" % i) for i in range(303)]
    )
    with ScratchFolder(spark) as scratch:
        merges = contract_in_shards(
            table(spark, "src binary, dst binary", edges), scratch, links_per_shard=160
        )
        groups = {
            (row.number % 3, bytes(row.group))
            for row in follow_merges(nodes, merges).collect()
        }
    assert len(merges) > 1 and len(groups) == len({group for _, group in groups}) == 3


def test_empty_corpus(spark):
    assert_rows_equal(find_near_duplicates(make_corpus(spark, [])), [])


def test_query_on_sample_data(spark, sample_shop):
    rows = read_sample_rows(sample_shop, "documents", "doc_id", "text")
    assert_rows_equal(
        queries.near_copies(spark, sample_shop),
        brute_force_near_duplicates(rows, 3, Fraction(9, 10)),
    )
