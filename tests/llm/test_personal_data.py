"""Tests for PII detection by format (checked against reference regexes) and by context cue. All data is synthetic."""

import re
from hashlib import sha256
from random import Random

from shopreach.llm import queries
from shopreach.llm.personal_data import find_personal_data
from tests.llm.corpora import make_corpus, generate_text, read_sample_rows
from tests.support import assert_rows_equal, get_physical_plan


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_checksum = sum(
        sum(divmod(digit * (i % 2 + 1), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 14 <= len(extract_digits(value)) <= 19 and luhn_checksum % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_format_detection_matches_reference_on_edge_case_long_and_random_texts(spark):
    rng = Random(1)
    fragments = [
        "a@b.cc",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "10.0.0.255",
        "256",
        *"@.+-_ 0é😀\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(400)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "0000000000001.2.3.4",
        "1.2.3.99999999999",
        "+4111111111111111",
        "1 " * 50_000,
    ]
    texts += [
        "x" * 5_000 + "@",
        "a@" + "b." * 20_000,
        generate_text(1, 100_000) + " 1.2.3.4",
        "1.2.3.4, " * 5_000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "a@b.cc")]
    result = find_personal_data(make_corpus(spark, rows))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
    format_matches = [
        (doc_id, [tuple(span) for span in spans if span.kind != "contextual"])
        for doc_id, spans in result.collect()
    ]
    assert_rows_equal(
        format_matches, [(doc_id, find_reference_spans(text)) for doc_id, text in rows]
    )


def test_confidence_propagates_from_seeds_through_specific_cues_only(spark):
    """The cue "ring me" scores 20 / 25. Its four new matches give "pager" 4 * 0.8 / 6, while "order" scores only 3 / 8."""
    seeds = [f"+1 555 010 01{i:02d}" for i in range(20)]
    local_numbers = ["555-0142", "555 0143", "(555) 0144", "555.0145"]
    texts = [f"Ring me: {number}, thanks" for number in seeds + local_numbers]
    texts += [f"Pager {number}" for number in [*local_numbers, "PG-77-1234"]]
    texts += [
        f"the {number} and the cat, the dog, the cow, the hen, the fox"
        for number in [*seeds, "model-9000"]
    ]
    texts += [
        f"order {number}"
        for number in [*seeds[:3], "100001", "100002", "100003", "100004"]
    ]
    texts += ["PG-77-1234 again", "ring me tomorrow"]
    result = find_personal_data(make_corpus(spark, enumerate(texts))).collect()
    contextual_matches = [
        texts[doc_id][start:end]
        for doc_id, spans in result
        for kind, start, end in spans
        if kind == "contextual"
    ]
    assert sorted(contextual_matches) == sorted(2 * [*local_numbers, "PG-77-1234"])


def test_empty_corpus(spark):
    assert_rows_equal(find_personal_data(make_corpus(spark, [])), [])


def test_query_on_sample_data(spark, sample_shop):
    def expected_row(doc_id, text):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_FORMATS]
        return (
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    rows = read_sample_rows(sample_shop, "documents", "doc_id", "text")
    assert_rows_equal(
        queries.personal_data(spark, sample_shop), [expected_row(*row) for row in rows]
    )
