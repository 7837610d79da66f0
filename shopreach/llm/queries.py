"""Queries that run the corpus operators with production settings over full Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from shopreach.frames import create_local_frame
from shopreach.llm import mixing
from shopreach.llm.decontamination import find_contamination
from shopreach.llm.exact_copies import ExactDuplicateIndex
from shopreach.llm.licences import find_licences
from shopreach.llm.main_text import general_extractor
from shopreach.llm.near_copies import find_near_duplicates
from shopreach.llm.personal_data import CONTEXTUAL, FORMATS, find_personal_data
from shopreach.llm.repeated_passages import remove_repeated_passages
from shopreach.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from shopreach.llm.url_rules import ALLOW, BLOCK, RULE_SCHEMA, classify_urls
from shopreach.sources.filesystem import join_path

SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(join_path(data_dir, f"{table_name}.parquet"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the model on 80% of the labels. Ids whose CRC-32 is divisible by 5 are held out for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def training_mixture(documents: DataFrame) -> mixing.Mixture:
    """Build a prose-first mixture with cyclic source weights 3, 1, 2, a 150% word budget and at most two epochs."""
    weights = mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return mixing.Mixture(
        weights, volume=1.5, max_epochs=2, quality=mixing.prose_quality_weight()
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a hash of the remaining bytes."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII span counts by fixed format, a hash of those spans, and the full span list."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in FORMATS),
        sha2(serialize_spans(filter_spans(*FORMATS)), 256).alias("base_sha256"),
        serialize_spans(filter_spans(*FORMATS, CONTEXTUAL)).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, most indicative terms and nearest labelled example."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    nearest = get("neighbours", 0)
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join("terms", ",").alias("terms"),
        nearest["doc_id"].alias("nearest_example"),
        nearest["similarity"].alias("nearest_similarity"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the training mixture, with its source's size and target."""
    documents = read_table(spark, data_dir, "documents")
    return training_mixture(documents).plan(documents)


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, its Dice score, and all matching licences."""
    matches = find_licences(read_table(spark, data_dir, "documents"))
    return matches.select(
        "doc_id",
        "licence",
        "dice",
        array_join("matches.licence", ",").alias("licences"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree at a Jaccard threshold of 0.9 over three-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), width=3, similarity=0.9
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest id and the size of each document's exact-duplicate group."""
    dedup_results = (
        ExactDuplicateIndex(spark, join_path(data_dir, "documents.parquet"))
        .catch_up()
        .verdicts()
    )
    return dedup_results.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule, and whether it is allowed or blocked."""
    return classify_urls(
        read_table(spark, data_dir, "pages"),
        create_local_frame(spark, URL_RULES, RULE_SCHEMA),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its character count."""
    texts = general_extractor().extract(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))
