"""Tests that licences are detected anywhere in a text and that Dice coefficients match a brute-force reference."""

import re
from random import Random

import pytest

from shopreach.llm import queries
from shopreach.llm.licence_templates import (
    BSD,
    BSD_THIRD_CLAUSE,
    MIT,
    TEMPLATES,
    Template,
)
from shopreach.llm.licences import find_licences
from tests.llm.corpora import make_corpus, generate_text, read_sample_rows
from tests.support import assert_rows_equal, get_physical_plan


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def dice_coefficient(left, right):
    return 2 * len(left & right) / (len(left) + len(right))


def test_detects_notices_and_full_licences_in_edge_case_rows(spark):
    commented_licence = "\n".join(f" * {line}" for line in MIT.split("\n"))
    rows = [
        (1, None),
        (2, ""),
        *[(3, "RELEASED under the MIT licence!")] * 2,
        (
            None,
            f"{generate_text(1, 9)} licensed under CC BY-NC 4.0 {generate_text(2, 9)}",
        ),
        (
            4,
            f"/* Copyright 2024 Nobody\n{commented_licence}\n */\n{generate_text(3, 900)}",
        ),
        (5, BSD.format(third_clause=BSD_THIRD_CLAUSE)),
        (
            6,
            f"{generate_text(4, 100_000)}\nAll rights reserved.\nLicensed under the Apache License, Version 2.0.",
        ),
        (7, "She studied under the MIT professor, whose license had all but run out."),
    ]
    result = find_licences(make_corpus(spark, rows).repartition(2))
    assert get_physical_plan(result).count("Exchange") == 1 and not re.search(
        "Python|Pandas|Arrow", get_physical_plan(result)
    )
    assert_rows_equal(
        result.select("doc_id", "licence", "dice", "matches.licence"),
        [
            (1, None, None, []),
            (2, None, None, []),
            *[(3, "MIT", 1.0, ["MIT"])] * 2,
            (None, "CC-BY-NC-4.0", 1.0, ["CC-BY-NC-4.0"]),
            (4, "MIT", 1.0, ["MIT"]),
            (5, "BSD-3-Clause", 1.0, ["BSD-3-Clause"]),
            (6, "All-Rights-Reserved", 1.0, ["All-Rights-Reserved", "Apache-2.0"]),
            (7, None, None, []),
        ],
    )


def test_size_filter_has_no_false_negatives(spark):
    rng = Random(1)

    def random_text():
        return " ".join(rng.choices("abcd", k=rng.randint(2, 30)))

    # The templates cover every possible bigram, so each text is treated as a single passage.
    templates = [Template(f"L{i:02d}", random_text()) for i in range(15)]
    rows = [(i, random_text()) for i in range(300)]

    def expected_row(doc_id, text):
        neg_score, licence = min(
            (-dice_coefficient(bigrams(text), bigrams(template.text)), template.licence)
            for template in templates
        )
        return (
            (doc_id, licence, -neg_score)
            if -neg_score >= 0.75
            else (doc_id, None, None)
        )

    result = find_licences(
        make_corpus(spark, rows),
        [*templates, Template(None, "a b"), Template("short", None)],
        0.75,
    )
    assert_rows_equal(result.drop("matches"), [expected_row(*row) for row in rows])


def test_empty_tables(spark):
    assert_rows_equal(find_licences(make_corpus(spark, [])), [])
    assert_rows_equal(
        find_licences(make_corpus(spark, [(1, MIT)]), []), [(1, None, None, [])]
    )


def test_query_on_sample_data(spark, sample_shop):
    template_bigrams = [
        (template.licence, bigrams(template.text)) for template in TEMPLATES
    ]
    vocabulary = set().union(*(bigram_set for _, bigram_set in template_bigrams))
    results_by_id = {
        row.doc_id: row for row in queries.licence_matches(spark, sample_shop).collect()
    }
    for doc_id, text in read_sample_rows(sample_shop, "documents", "doc_id", "text"):
        candidate_lines = [
            line
            for line in map(bigrams, text.split("\n"))
            if len(line & vocabulary) > 1
        ]
        best_score, licence = max(
            (
                (dice_coefficient(line, bigram_set), name)
                for line in candidate_lines
                for name, bigram_set in template_bigrams
            ),
            default=(0, None),
        )
        assert results_by_id[doc_id][1:3] == (
            (licence, pytest.approx(best_score)) if best_score >= 0.8 else (None, None)
        )
