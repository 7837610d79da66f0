"""Detect personal data (PII) by matching fixed formats, then bootstrapping further identifiers from context.

Valid emails, IP addresses, card and phone numbers are the *seeds*. The one or two words preceding a candidate
identifier are its *cues*, such as "call" or "reach me". Cues and identifiers form a bipartite graph in which confidence
propagates from the seeds (Riloff and Jones, 1999): a cue that mostly precedes known identifiers is trusted, and the
other identifiers it precedes are added to the known set. The implementation uses only built-in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    forall,
    get,
    inline_outer,
    isnotnull,
    isnull,
    length,
    lit,
    log2,
    lower,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shopreach.llm.columns import bind, fingerprint, text_or_empty
from shopreach.operators.joins import filter_known_keys, skew_join
from shopreach.sources.scratch import ScratchFolder, materialize

CONTEXTUAL = "contextual"

_CUE_CHARACTERS = 80
_MIN_IDENTIFIER_LENGTH = 6
_WORD_PATTERN = r"\p{L}+"

# Matches grouped digits, or any single token containing a digit or an @.
_IDENTIFIER_PATTERN = (
    r"(?<![\w.%+@/-])"
    r"(?:\+?\(?[0-9]++(?:[ ().-]{1,2}+[0-9]++)++(?![\w@])|(?=[A-Za-z_.%+/-]*+[0-9@])[\w.%+@/-]*[A-Za-z0-9])"
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(
        length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


class _Format(NamedTuple):
    """A regex, a validator for its matches, and a cheaper prefilter regex used to skip texts that cannot match."""

    pattern: str
    is_valid: Callable[[Column], Column]
    sign: str


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long runs.
FORMATS = {
    "email": _Format(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        "@",
    ),
    "ip": _Format(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address, r"\.[0-9]"
    ),
    "card": _Format(r"[0-9](?:[ -]?[0-9])++", _is_card_number, "[0-9]"),
    "phone": _Format(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
        r"\+[0-9]",
    ),
}


def _prefix_sums(numbers: Column, count: Column) -> Column:
    """Compute prefix sums of ``count`` numbers by doubling, avoiding quadratic time on texts with many matches."""

    def add_shifted_sums(sums: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            sums, lambda x, index: x + coalesce(get(sums, index - stride), lit(0))
        )

    return aggregate(
        sequence(lit(0), log2(count).cast("int")), numbers, add_shifted_sums
    )


def _find_matches(text: Column, pattern: str, prefilter: str) -> Column:
    """Return leftmost non-overlapping matches with ``start``, ``end``, ``value`` and preceding text (``before``)."""

    def build_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        lengths = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(
            _prefix_sums(lengths, size(gaps)),
            lambda end, index: struct(
                (end - length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                right(gaps[index], lit(_CUE_CHARACTERS)).alias("before"),
            ),
        )

    def search(text: Column) -> Column:
        values = regexp_extract_all(text, lit(pattern), 0)
        gaps = split(text, pattern)
        return bind(struct(values.alias("values"), gaps.alias("gaps")), build_matches)

    return bind(when(text.rlike(prefilter), text).otherwise(""), search)


def _build_span(match: Column, kind: str) -> Column:
    """Build a span struct that sorts by start offset, then by the rank of its kind."""
    rank = lit([*FORMATS, CONTEXTUAL].index(kind))
    return struct(
        match.start.alias("start"),
        rank.alias("rank"),
        match.end.alias("end"),
        lit(kind).alias("kind"),
    )


def _find_fixed_format_spans(text: Column) -> Column:
    def find_spans(
        kind: str, pattern: str, is_valid: Callable[[Column], Column], prefilter: str
    ) -> Column:
        valid_matches = F.filter(
            _find_matches(text, pattern, prefilter), lambda match: is_valid(match.value)
        )
        return transform(valid_matches, lambda match: _build_span(match, kind))

    return concat(
        *(find_spans(kind, *format_spec) for kind, format_spec in FORMATS.items())
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _extract_cues(words: Column, last_index: Column) -> Column:
    """Return the unigram and bigram cues ending at ``last_index``. A cue is null if there are too few words."""
    return array(
        get(words, last_index),
        concat(get(words, last_index - 1), lit(" "), get(words, last_index)),
    )


def _find_mentions(text: Column) -> Column:
    def with_cues(match: Column) -> Column:
        cues = bind(
            _words(match.before),
            lambda words: array_compact(_extract_cues(words, size(words) - 1)),
        )
        return match.withField("cues", cues).dropFields("before")

    matches = _find_matches(text, _IDENTIFIER_PATTERN, "[0-9@]")
    return transform(
        F.filter(matches, lambda match: length(match.value) >= _MIN_IDENTIFIER_LENGTH),
        with_cues,
    )


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds that a cue must meet to be trusted.

    The fraction of its corpus occurrences that precede an identifier must be at least ``specificity``, which
    excludes stop words like "the", and at least ``support`` of its distinct identifiers must be known. Its score,
    the sum of its identifiers' confidences divided by (identifier count + 1), must be at least ``confidence``.
    """

    specificity: float = 0.2
    support: int = 3
    confidence: float = 0.5

    def _graph(
        self, mentions: DataFrame, texts: DataFrame, scratch: ScratchFolder
    ) -> DataFrame:
        """Return the distinct (``cue``, ``value``) edges for cues that meet the specificity threshold."""
        edges = scratch.save(
            mentions.select("value", explode("cues").alias("cue"))
            .groupBy("cue", "value")
            .count()
        )
        cue_stats = edges.groupBy("cue").agg(
            F.count("*").alias("values"), F.sum("count").alias("introductions")
        )
        cues = scratch.save(cue_stats.filter(col("values") >= self.support))
        words = texts.select(explode_outer(array(_words(col("text")))).alias("words"))
        word_positions = words.select(
            "words", posexplode_outer("words").alias("place", "word")
        )
        ngrams = word_positions.select(
            explode(_extract_cues(col("words"), col("place"))).alias("cue")
        )
        occurrences = (
            filter_known_keys(ngrams, "cue", cues, "cue")
            .groupBy("cue")
            .agg(F.count("*").alias("occurrences"))
        )
        is_specific = col("introductions") >= self.specificity * col("occurrences")
        specific_cues = cues.join(occurrences, "cue").filter(is_specific)
        return scratch.save(
            filter_known_keys(edges.drop("count"), "cue", specific_cues, "cue")
        )

    def discover(self, mentions: DataFrame, texts: DataFrame) -> DataFrame:
        """Return each discovered ``value`` with its best cue's ``confidence`` and the ``step`` that found it.

        A value's confidence is never updated, so a cue cannot reinforce itself and confidence decreases with each step.
        """
        with ScratchFolder(texts.sparkSession) as scratch:
            graph = self._graph(mentions, texts, scratch)
            seeds = (
                graph.select("value")
                .distinct()
                .filter(size(_find_fixed_format_spans(col("value"))) > 0)
            )
            step = 0
            known_values = scratch.save(
                seeds.withColumns({"confidence": lit(1.0), "step": lit(step)})
            )
            while not known_values.filter(col("step") == step).isEmpty():
                step += 1
                confidence = (F.sum("confidence") / (F.count("*") + 1)).alias(
                    "confidence"
                )
                trusted_cues = (
                    skew_join(graph, known_values, ["value"], "left")
                    .groupBy("cue")
                    .agg(confidence, F.count("confidence").alias("support"))
                    .filter(
                        (col("support") >= self.support)
                        & (F.round("confidence", 9) >= self.confidence)
                    )
                )
                candidates = skew_join(
                    skew_join(graph, trusted_cues, ["cue"]),
                    known_values,
                    ["value"],
                    "left_anti",
                )
                new_values = candidates.groupBy("value").agg(
                    F.max("confidence").alias("confidence"), lit(step).alias("step")
                )
                known_values = scratch.replace(
                    known_values, known_values.unionByName(new_values)
                )
            return materialize(known_values.filter(col("step") > 0))


def find_personal_data(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return one row per input row with ``doc_id`` and its PII ``spans`` (``kind``, ``start``, ``end``).

    Offsets are in code points, end-exclusive. Spans are sorted by start, then by kind: those in :data:`FORMATS`,
    then ``contextual``, which marks every mention of a discovered identifier. Within a format, matches are leftmost
    and non-overlapping, and a match that fails validation is dropped without a retry. Different kinds may overlap.

    Null and empty texts have no spans; long texts are not truncated. Duplicate rows and null ids are preserved,
    and each distinct identifier counts once toward a cue's support. Empty input returns no rows, and other columns
    are ignored.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text"))

    def scan_text(text: Column) -> Column:
        return struct(
            _find_fixed_format_spans(text).alias("spans"),
            _find_mentions(text).alias("mentions"),
        )

    prefiltered_text = when(col("text").rlike("[0-9@]"), col("text")).otherwise("")
    scanned = texts.select(
        "doc_id", "text", inline_outer(transform(array(prefiltered_text), scan_text))
    )
    text_key = when(size("mentions") > 0, fingerprint("text"))
    scanned = materialize(scanned.withColumn("text_key", text_key).drop("text"))

    mentions = scanned.select("text_key", explode("mentions").alias("mention"))
    discovered = config.discover(mentions.select("mention.*"), texts)
    matched = filter_known_keys(
        mentions.withColumn("value", col("mention.value")), "value", discovered, "value"
    )
    contextual_spans = matched.groupBy("text_key").agg(
        collect_set(_build_span(col("mention"), CONTEXTUAL)).alias("added")
    )
    enriched = skew_join(
        scanned.filter(isnotnull("text_key")), contextual_spans, ["text_key"], "left"
    )
    all_rows = enriched.unionByName(
        scanned.filter(isnull("text_key")), allowMissingColumns=True
    )
    sorted_spans = sort_array(concat("spans", coalesce("added", array())))
    spans = transform(
        sorted_spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return all_rows.select("doc_id", spans.alias("spans"))
