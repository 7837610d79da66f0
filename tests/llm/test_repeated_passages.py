"""Check suffix arrays and repeated passage removal against brute-force implementations."""

from collections import Counter
from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shopreach.llm import queries
from shopreach.llm.repeated_passages import remove_repeated_passages
from shopreach.llm.suffix_arrays import permuted_lcp_array, suffix_array
from tests.llm.corpora import make_corpus, generate_text, read_sample_rows
from tests.support import assert_rows_equal


def brute_force_repeated_passages(rows, min_length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(data[start : start + min_length])
        for _, data in encoded_docs
        for start in range(len(data) - min_length + 1)
    )
    for doc_id, data in encoded_docs:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if counts[hash(data[start : start + min_length])] > 1:
                removed_mask[start : start + min_length] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(data), list(map(tuple, spans)), np.frombuffer(data, np.uint8)[
            ~removed_mask
        ].tobytes()


def collect_results(df):
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from(b"\0a\xff"), max_size=200).map(bytes),
    st.integers(1, 3),
)
def test_suffix_and_lcp_arrays_match_brute_force(chunk, repeats):
    data = chunk * repeats
    order = sorted(range(len(data)), key=lambda start: data[start:])
    assert suffix_array(data).tolist() == order
    expected_lcp = [
        len(commonprefix([data[prev_start:], data[start:]]))
        for prev_start, start in zip([len(data), *order], order)
    ]
    assert permuted_lcp_array(data, suffix_array(data))[order].tolist() == expected_lcp


def test_edge_case_long_and_highly_duplicated_texts(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        *[(5, generate_text(3, 50))] * 2,
        (None, passage),
    ]
    rows += [
        (6, "a" * 201),
        (7, "b" * 200),
        (8, "ab" * 9_000),
        (9, long_text),
        (10, long_text[8_000:8_400] + long_text[-210:]),
    ]
    rows += [
        (11, "x" * 100),
        (12, "x" * 150),
        (13, "c" + "y" * 199 + "d"),
        (14, "e" + "y" * 199 + "f"),
    ]
    rows += [
        (100 + i, f"{generate_text(-i - 9, 20)} {passage} {generate_text(i + 999, 20)}")
        for i in range(150)
    ]
    assert_rows_equal(
        collect_results(remove_repeated_passages(make_corpus(spark, rows))),
        brute_force_repeated_passages(rows, 200),
    )


def test_dense_repeats_with_small_alphabet(spark):
    rng = Random(3)
    rows = [
        (doc_id, "".join(rng.choices("aé", k=rng.randint(0, 90))))
        for doc_id in range(80)
    ]
    assert_rows_equal(
        collect_results(
            remove_repeated_passages(make_corpus(spark, rows), 19, crowded_above=5)
        ),
        brute_force_repeated_passages(rows, 19),
    )


def test_empty_corpus(spark):
    assert_rows_equal(remove_repeated_passages(make_corpus(spark, [])), [])


def test_query_matches_brute_force_on_sample_data(spark, sample_shop):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_repeated_passages(
            read_sample_rows(sample_shop, "documents", "doc_id", "text"), 200
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, sample_shop), expected)
