"""Detect licences by the Dice coefficient of word bigrams, using built-in Spark SQL functions and no shuffle.

Texts and templates are normalised the same way: lower-cased, tokenized into runs of letters and digits, and with
"licence" replaced by "license". A notice is usually a small part of its document, so several *passages* are scored
separately: the whole text, each paragraph, each line, each sentence and each run of bigrams found in the templates.

The coefficient of two sets of ``a`` and ``b`` bigrams is at most ``2 min(a, b) / (a + b)``, so each passage is
compared only with templates of similar size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    coalesce,
    concat,
    exists,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from shopreach.frames import create_local_frame
from shopreach.llm.columns import bind, nested_literal, text_or_empty
from shopreach.llm.licence_templates import TEMPLATES, Template

MIN_DICE = 0.8
MAX_TEMPLATE_CHARACTERS = 16 << 20

_PASSAGE_BREAKS = (r"\n[^\S\n]*+\n", r"\n", r"[.!?]\s|\n", r"[.!?]\s")
_ROUNDING_TOLERANCE = 1e-9

# Maximum number of consecutive out-of-vocabulary bigrams within a run. Two adjacent changed words produce three.
_MAX_GAP = 3


def _words(text: Column) -> Column:
    normalised = replace(lower(text), lit("licence"), lit("license"))
    return regexp_extract_all(normalised, lit(r"[\p{L}\p{N}]+"), 0)


def _hash_bigrams(text: Column) -> Column:
    """Return the 64-bit hashes of a text's word bigrams, in order."""

    def hash_pairs(words: Column) -> Column:
        next_words = F.slice(words, 2, greatest(size(words) - 1, lit(0)))
        return transform(next_words, lambda next_word, i: xxhash64(words[i], next_word))

    return bind(_words(text), hash_pairs)


class _TemplateIndex:
    """Template bigram sets, embedded as literals in the query plan."""

    def __init__(
        self, spark: SparkSession, templates: Sequence[Template], min_dice: float
    ) -> None:
        if (
            sum(len(template.text or "") for template in templates)
            > MAX_TEMPLATE_CHARACTERS
        ):
            raise ValueError(
                f"scan for at most {MAX_TEMPLATE_CHARACTERS} characters of templates at a time"
            )
        templates_df = create_local_frame(
            spark,
            templates,
            StructType().add("licence", "string").add("text", "string"),
        )
        bigrams_df = templates_df.select(
            "licence", array_distinct(_hash_bigrams(text_or_empty())).alias("bigrams")
        )
        valid_templates = [
            row.asDict() for row in bigrams_df.collect() if row.licence and row.bigrams
        ]
        self._templates = nested_literal(
            valid_templates, "array<struct<licence: string, bigrams: array<long>>>"
        )
        self._vocabulary = sorted(
            {bigram for template in valid_templates for bigram in template["bigrams"]}
        )
        self._least_dice = min_dice - _ROUNDING_TOLERANCE
        min_template_size = min(
            (len(template["bigrams"]) for template in valid_templates), default=1
        )
        self._least_overlap = (
            min_template_size * self._least_dice / (2 - self._least_dice)
        )

    def _known(self, bigrams: Column) -> Column:
        return F.filter(bigrams, lambda bigram: bigram.isin(self._vocabulary))

    def _stretches(self, bigrams: Column) -> Column:
        def split_at_gaps(positions: Column) -> Column:
            def is_boundary(pos: Column, neighbour_index: Column) -> Column:
                return coalesce(
                    F.abs(pos - get(positions, neighbour_index)) > _MAX_GAP + 1,
                    lit(True),
                )

            starts = F.filter(positions, lambda pos, i: is_boundary(pos, i - 1))
            ends = F.filter(positions, lambda pos, i: is_boundary(pos, i + 1))
            spans = zip_with(starts, ends, lambda start, end: sequence(start, end))
            return transform(
                spans, lambda span: transform(span, lambda pos: bigrams[pos])
            )

        known_positions = transform(
            bigrams, lambda bigram, pos: when(bigram.isin(self._vocabulary), pos)
        )
        return bind(array_compact(known_positions), split_at_gaps)

    def _best_template(self, passage: Column) -> Column:
        """Return a bigram set's best ``licence`` and ``rank`` (negated Dice coefficient), or null if none matches."""

        def dice(overlap: Column, template: Column) -> Column:
            return 2 * overlap / (size(passage) + size(template.bigrams))

        def find_best_match(known_bigrams: Column) -> Column:
            def is_candidate(template: Column) -> Column:
                return (
                    dice(least(size(known_bigrams), size(template.bigrams)), template)
                    >= self._least_dice
                )

            def score_template(template: Column) -> Column:
                overlap = size(array_intersect(known_bigrams, template.bigrams))
                return struct(
                    (-dice(overlap, template)).alias("rank"),
                    template.licence.alias("licence"),
                )

            scores = transform(F.filter(self._templates, is_candidate), score_template)
            matches = F.filter(scores, lambda score: -score.rank >= self._least_dice)
            return when(size(known_bigrams) >= self._least_overlap, array_min(matches))

        return bind(self._known(passage), find_best_match)

    def matches(self, text: Column) -> Column:
        """Return each ``licence`` that is the top match for a passage, with its highest ``dice``, best first."""

        def match_passages(bigrams: Column) -> Column:
            segments = array_distinct(
                concat(*(split(text, pattern) for pattern in _PASSAGE_BREAKS))
            )
            passages = concat(
                array(bigrams),
                self._stretches(bigrams),
                transform(segments, _hash_bigrams),
            )
            matches = transform(
                passages,
                lambda passage: bind(array_distinct(passage), self._best_template),
            )
            has_candidate = bind(
                array_distinct(self._known(bigrams)), can_match_any_template
            )
            return when(
                has_candidate, sort_array(array_distinct(array_compact(matches)))
            ).otherwise(array())

        def can_match_any_template(known_bigrams: Column) -> Column:
            def has_min_overlap(template: Column) -> Column:
                overlap = size(array_intersect(known_bigrams, template.bigrams))
                return (
                    overlap * (2 - self._least_dice)
                    >= size(template.bigrams) * self._least_dice
                )

            return (size(known_bigrams) >= self._least_overlap) & exists(
                self._templates, has_min_overlap
            )

        def deduplicate_by_licence(matches: Column) -> Column:
            best_matches = F.filter(
                matches,
                lambda m, i: array_position(matches.licence, m.licence) == i + 1,
            )
            return transform(
                best_matches,
                lambda m: struct(m.licence.alias("licence"), (-m.rank).alias("dice")),
            )

        return bind(bind(_hash_bigrams(text), match_passages), deduplicate_by_licence)


def find_licences(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return ``doc_id``, the best ``licence`` and ``dice`` (null if none) and all ``matches`` for each input row.

    A passage matches its highest-scoring template if the Dice coefficient is at least ``min_dice``; ties are broken
    by licence name in ascending order. Templates are embedded in the query plan, so their total size is limited.

    Null and empty texts never match, nor do templates with no name or fewer than two words. Long texts are not
    truncated. Duplicate rows and rows with null ids are preserved. Empty input produces empty output. Other columns
    are ignored.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("the coefficient to reach is above 0 and at most 1")
    matches = _TemplateIndex(documents.sparkSession, templates, min_dice).matches(
        text_or_empty()
    )
    best = get("matches", 0)
    matches_df = documents.select("doc_id", matches.alias("matches"))
    return matches_df.select(
        "doc_id",
        best["licence"].alias("licence"),
        best["dice"].alias("dice"),
        "matches",
    )
