"""Toxicity scoring with exact k-nearest-neighbour search over labelled examples, using TF-IDF cosine similarity.

With a full vocabulary, neighbours would match on topic and language rather than tone. The vocabulary is therefore
limited to words strongly associated with toxic labels, plus one out-of-vocabulary (OOV) term, so a vector captures
which toxic words a text contains and their relative weight. IDF is computed over all documents.

Examples with identical vectors are merged into one neighbour, which votes with its fraction of toxic labels. Votes
are weighted by inverse distance and calibrated with Platt scaling fitted on leave-one-out votes (Platt, 1999).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    log,
    size,
    when,
    xxhash64,
)

from shopreach.llm.arrays import lengths_to_segment_ids, find_run_offsets
from shopreach.llm.block_max import BlockMaxIndex, SparseVector
from shopreach.llm.columns import text_or_empty
from shopreach.llm.words import SPLIT_AT_PUNCTUATION, TokenizedTexts, batch_texts
from shopreach.operators.joins import filter_known_keys
from shopreach.sources.scratch import ScratchFolder

NUM_NEIGHBOURS = 15
MAX_EXAMPLES = 40_000
MAX_TERMS = 20_000
MAX_POSTINGS = 1_000_000

# A vocabulary word needs this minimum lift in toxic over clean texts and a significant G-test (p < 0.0001).
_MIN_LIFT = 8.0
_MIN_G_STATISTIC = 15.1
_MIN_DISTANCE = 0.001
_EXAMPLES_SHOWN = 3
_OTHER_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"


def _words(texts: pa.Array) -> Iterator[TokenizedTexts]:
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, _OTHER_PUNCTUATION, " ")
    )
    return (
        TokenizedTexts(batch, SPLIT_AT_PUNCTUATION) for batch in batch_texts(normalized)
    )


def _count_pairs(
    text_ids: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text id, term) pairs and their counts."""
    pairs = np.sort(text_ids << 32 | terms)
    offsets = find_run_offsets(pairs)
    return pairs[offsets[:-1]] >> 32, pairs[offsets[:-1]] & 0xFFFFFFFF, np.diff(offsets)


def _term_frequencies(texts: pa.Array, vocabulary: pa.Array) -> Iterator[SparseVector]:
    """Yield term frequencies for each text. The last term is the OOV term, whose count is always at least 1."""
    for tokens in _words(texts):
        terms = (
            pc.index_in(tokens.array(), vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        all_text_ids = np.arange(len(tokens.counts))
        text_ids = np.append(lengths_to_segment_ids(tokens.counts), all_text_ids)
        text_ids, terms, counts = _count_pairs(
            text_ids, np.append(terms, np.full(len(all_text_ids), len(vocabulary)))
        )
        offsets = find_run_offsets(text_ids).tolist()
        yield from (
            SparseVector(terms[start:end], counts[start:end])
            for start, end in zip(offsets, offsets[1:])
        )


def _select_vocabulary(examples: DataFrame, max_terms: int) -> pa.Array:
    def count_docs_by_word(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["toxic"].to_numpy()
            for tokens in _words(batch["text"]):
                encoded = tokens.array().dictionary_encode()
                text_ids, terms, _ = _count_pairs(
                    lengths_to_segment_ids(tokens.counts), encoded.indices.to_numpy()
                )
                counts = (
                    np.bincount(terms, class_mask[text_ids]).astype(float)
                    for class_mask in (labels, 1 - labels)
                )
                yield pa.record_batch(
                    [encoded.dictionary.cast(pa.string()), *counts],
                    ["word", "toxic", "clean"],
                )
                labels = labels[len(tokens.counts) :]

    num_toxic, num_clean = examples.agg(
        count_if(col("toxic") == 1), count_if(col("toxic") == 0)
    ).first()
    toxic, clean = col("toxic"), col("clean")

    def compute_g_term(observed: Column, class_size: int) -> Column:
        expected = (toxic + clean) * (class_size / max(num_toxic + num_clean, 1))
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    toxic_words = (
        examples.mapInArrow(
            count_docs_by_word, "word string, toxic double, clean double"
        )
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn(
            "g", compute_g_term(toxic, num_toxic) + compute_g_term(clean, num_clean)
        )
        .filter(
            (col("g") >= _MIN_G_STATISTIC)
            & (toxic * num_clean >= _MIN_LIFT * clean * num_toxic)
        )
    )
    return pa.array(
        [row.word for row in toxic_words.orderBy(desc("g"), "word").take(max_terms)],
        pa.large_string(),
    )


def _compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    def count_docs_by_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for term_freqs in _term_frequencies(batch["text"], vocabulary):
                doc_freqs[term_freqs.terms] += 1
        yield pa.record_batch(
            [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]], ["term", "holders"]
        )

    doc_freqs = np.zeros(len(vocabulary) + 1)
    totals = (
        texts.mapInArrow(count_docs_by_term, "term long, holders long")
        .groupBy("term")
        .sum("holders")
    )
    for term, count in totals.collect():
        doc_freqs[term] = count
    return np.log((1 + doc_freqs[-1]) / (1 + doc_freqs)) + 1


def _collect_vectorized_examples(
    examples: DataFrame, vocabulary: pa.Array, max_postings: int
) -> list[Row]:
    @arrow_udf("terms array<long>, weights array<long>")
    def count_terms(texts: pa.Array) -> pa.Array:
        return pa.array(map(SparseVector._asdict, _term_frequencies(texts, vocabulary)))

    vectorized = examples.withColumn("counts", count_terms("text")).select(
        "draw", "doc_id", "toxic", "counts.*"
    )
    cumulative_postings = F.sum(size("terms")).over(Window.orderBy("draw", "doc_id"))
    return (
        vectorized.withColumn("postings", cumulative_postings)
        .filter(col("postings") <= max_postings)
        .collect()
    )


def _logistic(logits: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_calibration_curve(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic curve from votes to labels and return its slope and intercept. The slope is never negative."""
    num_toxic = counts @ labels
    num_clean = counts @ (1 - labels)
    targets = np.where(
        labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2)
    )
    is_informative = np.cov(votes, targets, aweights=counts, ddof=0)[0, 1] > 1e-12
    features = np.column_stack([votes * is_informative, np.ones(len(votes))])

    # The second derivative of the logistic loss is at most 1/4, so these updates never overshoot.
    inverse_hessian_bound = np.linalg.pinv(
        features.T @ (features * counts[:, None]) / 4
    )
    coefficients = np.zeros(2)
    for _ in range(1000):
        coefficients += inverse_hessian_bound @ (
            features.T @ (counts * (targets - _logistic(features @ coefficients)))
        )
    return coefficients


class ToxicityModel:
    """A k-NN classifier over labelled examples, backed by a block-max index and calibrated with Platt scaling."""

    def __init__(
        self,
        vocabulary: pa.Array,
        idf: np.ndarray,
        examples: Sequence[Row],
        neighbours: int,
    ) -> None:
        self.vocabulary = vocabulary
        self._rarity = idf
        self._neighbours = neighbours
        examples_by_vector: dict[tuple, list[Row]] = {}
        for example in examples:
            vector = self._unit(
                SparseVector(np.array(example.terms), np.array(example.weights))
            )
            examples_by_vector.setdefault(
                (tuple(example.terms), tuple(vector.weights)), []
            ).append(example)

        # Sort so that vectors with the same leading terms share blocks, which keeps the block-max bounds tight.
        keys = sorted(examples_by_vector)
        vectors = [SparseVector(*map(np.array, key)) for key in keys]
        self._ids = [
            str(min(example.doc_id for example in examples_by_vector[key]))
            for key in keys
        ]
        self._sizes = np.array([len(examples_by_vector[key]) for key in keys])
        self._toxic = np.array(
            [sum(example.toxic for example in examples_by_vector[key]) for key in keys]
        )
        self._index = BlockMaxIndex(vectors, len(idf)) if vectors else None
        self._curve = (
            _fit_calibration_curve(
                *map(np.array, zip(*self._votes_without_self(vectors)))
            )
            if vectors
            else None
        )

    def _unit(self, term_freqs: SparseVector) -> SparseVector:
        weights = (1 + np.log(term_freqs.weights)) * self._rarity[term_freqs.terms]
        return SparseVector(term_freqs.terms, weights / np.sqrt(weights @ weights))

    @staticmethod
    def _vote(similarities: np.ndarray, toxic_shares: np.ndarray) -> float:
        weights = 1 / (1 - similarities + _MIN_DISTANCE)
        return weights @ toxic_shares / weights.sum() if len(weights) else 0.0

    def _votes_without_self(
        self, vectors: Sequence[SparseVector]
    ) -> Iterator[tuple[float, int, int]]:
        """Yield (leave-one-out vote, label, example count) for each vector and each label it occurs with."""
        for vector_id, vector in enumerate(vectors):
            neighbour_ids, similarities = self._index.nearest(
                vector, self._neighbours + (self._sizes[vector_id] == 1)
            )
            sizes = self._sizes[neighbour_ids] - (neighbour_ids == vector_id)
            for label, count in enumerate(
                [
                    self._sizes[vector_id] - self._toxic[vector_id],
                    self._toxic[vector_id],
                ]
            ):
                if count:
                    toxic_counts = self._toxic[neighbour_ids] - label * (
                        neighbour_ids == vector_id
                    )
                    yield self._vote(
                        similarities[sizes > 0],
                        toxic_counts[sizes > 0] / sizes[sizes > 0],
                    ), label, count

    def _judge(self, term_freqs: SparseVector) -> dict:
        if self._index is None:
            return {"score": 0.0, "terms": [], "neighbours": []}
        neighbour_ids, similarities = self._index.nearest(
            self._unit(term_freqs), self._neighbours
        )
        toxic_shares = self._toxic[neighbour_ids] / self._sizes[neighbour_ids]
        nearest = zip(neighbour_ids[:_EXAMPLES_SHOWN], similarities, toxic_shares)
        return {
            "score": _logistic(
                self._curve @ [self._vote(similarities, toxic_shares), 1]
            ),
            "terms": self.vocabulary.take(term_freqs.terms[:-1]).to_pylist(),
            "neighbours": [
                (self._ids[vector_id], similarity, share)
                for vector_id, similarity, share in nearest
            ],
        }

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return ``score``, ``terms`` and ``neighbours`` for each text. OOV-only texts reuse one search result."""
        oov_result = self._judge(
            SparseVector(np.array([len(self.vocabulary)]), np.ones(1))
        )
        tf_vectors = _term_frequencies(texts, self.vocabulary)
        neighbour = pa.struct(
            {
                "doc_id": pa.string(),
                "similarity": pa.float64(),
                "toxic_share": pa.float64(),
            }
        )
        schema = pa.struct(
            {
                "score": pa.float64(),
                "terms": pa.list_(pa.string()),
                "neighbours": pa.list_(neighbour),
            }
        )
        return pa.array(
            [
                oov_result if len(tf.terms) == 1 else self._judge(tf)
                for tf in tf_vectors
            ],
            schema,
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    neighbours: int = NUM_NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    max_postings: int = MAX_POSTINGS,
) -> ToxicityModel:
    """Fit a toxicity model on the documents that have a row in ``labels`` (``doc_id``, ``toxic``).

    Training uses a hash-based sample of at most ``max_examples`` documents and ``max_postings`` index entries,
    with a vocabulary of at most ``max_terms`` words. These limits bound all collected and broadcast data.

    Null labels, null ids and labels with no matching document are dropped. Examples are deduplicated by id: an id
    is toxic if any of its labels is, and its lexicographically greatest text is used.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    is_toxic = F.max(col("toxic").cast("boolean")).cast("int").alias("toxic")
    valid_labels = filter_known_keys(
        labels.groupBy("doc_id").agg(is_toxic).dropna(), "doc_id", texts, "doc_id"
    )
    sampled_labels = (
        valid_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    with ScratchFolder(documents.sparkSession) as scratch:
        labelled_texts = texts.join(broadcast(sampled_labels), "doc_id")
        examples = scratch.save(
            labelled_texts.groupBy(sampled_labels.columns).agg(
                F.max("text").alias("text")
            )
        )
        vocabulary = _select_vocabulary(examples.select("text", "toxic"), max_terms)
        vectorized = _collect_vectorized_examples(examples, vocabulary, max_postings)
    return ToxicityModel(
        vocabulary,
        _compute_idf(texts.select("text"), vocabulary),
        vectorized,
        neighbours,
    )


def _build_toxicity_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    neighbour_type = "struct<doc_id: string, similarity: double, toxic_share: double>"

    @arrow_udf(f"score double, terms array<string>, neighbours array<{neighbour_type}>")
    def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(cloudpickle.loads(broadcast_model.value).judge, batches)

    return predict_toxicity(text_or_empty())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``terms`` and ``neighbours`` for each input row.

    ``terms`` lists the text's vocabulary words and ``neighbours`` its three nearest examples. All examples tied
    with the k-th neighbour vote. Null or empty texts score like any text with no vocabulary words, and long texts
    are not truncated. Duplicate rows and null ids are preserved. A model with no examples scores 0, empty input
    gives empty output, and other columns are ignored.
    """
    scored = documents.select(
        "doc_id",
        _build_toxicity_column(documents.sparkSession, model).alias("judgement"),
    )
    return scored.select("doc_id", "judgement.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``. Preserves all columns and requires no shuffle."""
    return documents.filter(
        _build_toxicity_column(documents.sparkSession, model)["score"] < threshold
    )
