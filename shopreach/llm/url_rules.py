"""Allow or block pages by host and path rules, without joining pages to rules.

A rule matches its host and all subdomains when its path is a prefix of the page's path. Each URL is therefore
expanded into a few candidate *keys*: a host suffix followed by a path prefix. A Bloom filter cascade built over the
keys of all pages tests exactly which keys are rules, and a second cascade tests which rules block. Pages are scanned
twice and never shuffled, using only built-in Spark SQL functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    bool_or,
    call_function,
    col,
    collect_set,
    concat,
    flatten,
    greatest,
    inline_outer,
    isnull,
    left,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shopreach.llm.bloom_cascade import BloomCascade
from shopreach.llm.columns import bind, nested_literal, text_or_empty
from shopreach.sources.scratch import ScratchFolder, materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = (
    StructType().add("host", "string").add("path", "string").add("verdict", "string")
)
RULES_PER_CASCADE = 2_000_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules into ``key``, ``labels`` (host label count), ``length`` (path length) and ``blocks``."""
    host = _lower_ascii(text_or_empty("host"))
    path = text_or_empty("path")
    is_valid = (
        host.rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    size_columns = [
        size(split(host, r"\.")).alias("labels"),
        F.length(path).alias("length"),
    ]
    is_blocking = bool_or(col("verdict") == BLOCK).alias("blocks")
    return (
        rules.filter(is_valid)
        .groupBy(concat(host, path).alias("key"), *size_columns)
        .agg(is_blocking)
    )


def _apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Update each page's ``match`` with the longest matching rule, if it outranks the current match."""
    rule_sizes = rules.agg(collect_set("labels"), collect_set("length")).first()
    label_counts, path_lengths = (
        nested_literal(sorted(values), "array<int>") for values in rule_sizes
    )

    def build_suffix_candidates(suffix: Column) -> Column:
        def build_candidate(length: Column) -> Column:
            key = concat(suffix, left("path", length))
            return struct(
                F.length(key).alias("length"),
                F.length(suffix).alias("host_length"),
                key.alias("key"),
            )

        return transform(
            F.filter(path_lengths, lambda length: length <= F.length("path")),
            build_candidate,
        )

    suffixes = transform(
        label_counts,
        lambda n: call_function("substring_index", col("host"), lit("."), -n),
    )
    candidates = flatten(transform(array_distinct(suffixes), build_suffix_candidates))
    rule_cascade = BloomCascade(rules, pages.select(inline_outer(candidates)).dropna())
    block_cascade = BloomCascade(rules.filter("blocks"), rules)
    longest_match = array_max(
        F.filter(candidates, lambda candidate: rule_cascade.contains(candidate.key))
    )
    match = bind(
        longest_match,
        lambda rule: rule.withField("blocks", block_cascade.contains(rule.key)),
    )
    return pages.withColumn("match", greatest("match", match))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and the ``verdict`` for each input row.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased, and the path from
    there to ``?``, ``#`` or the end. ``rules`` follows :data:`RULE_SCHEMA`. The longest matching rule applies, with
    ties broken by the longer host. Unmatched pages get a null rule and the ``default`` verdict.

    Cascades are embedded in the query plan, so rules are counted and hash-partitioned into passes of about
    ``rules_per_cascade`` rules each.

    A null URL, or one without ``://``, has an empty host and path. Long URLs are not truncated. A rule listed with
    both verdicts blocks, a null path matches every path, and rules without a host or a valid verdict are ignored.
    Duplicate rows and null ids are preserved. Empty input gives empty output, and other columns are ignored.
    """
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    matches = pages.select(
        "page_id",
        _lower_ascii(host).alias("host"),
        path.alias("path"),
        lit(None).alias("match"),
    )
    with ScratchFolder(pages.sparkSession) as scratch:
        normalized_rules = scratch.save(_normalize_rules(rules))
        num_passes = normalized_rules.count() // rules_per_cascade + 1
        for pass_index in range(num_passes):
            rule_batch = normalized_rules.filter(
                pmod(xxhash64("key"), lit(num_passes)) == pass_index
            )
            matches = _apply_rules(
                materialize(matches) if pass_index else matches, rule_batch
            )
    verdict = (
        when(isnull("match"), default).when(col("match.blocks"), BLOCK).otherwise(ALLOW)
    )
    return matches.select(
        "page_id",
        "host",
        "path",
        col("match.key").alias("rule"),
        verdict.alias("verdict"),
    )
