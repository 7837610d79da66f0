"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts the log-odds that each element or text node contains main text. Independent predictions can be
inconsistent, such as keeping a long comment inside a dropped section, or keeping a container but none of its children.
Each page is therefore decoded jointly, finding the most likely labelling in which every kept node has a kept parent
and every kept element has a kept child.

Pages are processed within their input partitions, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from shopreach.llm.boosting import Tree, fit_trees, predict_log_odds
from shopreach.llm.columns import text_or_empty
from shopreach.llm.page_features import Forest, extract_node_features
from shopreach.llm.page_layouts import generate_pages
from shopreach.llm.page_tree import NodeKind, parse
from shopreach.llm.words import batch_texts

TRAINING_PAGES = 800


def decode(
    parents: np.ndarray, is_text: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Return a mask of the consistent node selection with the highest total log-odds.

    Parents must precede their children, and each root is its own parent.
    """
    parent_of = parents.tolist()
    gains = log_odds.tolist()
    best_gains = np.where(is_text, 0.0, -np.inf).tolist()
    best_children = [-1] * len(gains)
    for node in reversed(range(len(gains))):
        gain = gains[node] = gains[node] + min(best_gains[node], 0.0)
        if (parent := parent_of[node]) != node:
            gains[parent] += max(gain, 0.0)
            if gain > best_gains[parent]:
                best_gains[parent], best_children[parent] = gain, node
    keep_mask = [True] * len(gains)
    for node, parent in enumerate(parent_of):
        keep_mask[node] = keep_mask[parent] and (
            gains[node] > 0 or best_children[parent] == node
        )
    return np.array(keep_mask, bool)


def _blocks(
    forest: Forest, keep_mask: np.ndarray
) -> Iterator[list[tuple[str, list[int]]]]:
    """Group the selected text nodes into blocks and yield a list of ``(text, nodes)`` pairs for each page."""
    text_nodes = np.flatnonzero(keep_mask & (forest.kinds == NodeKind.TEXT))
    lines = forest.lines.tolist()
    for page_nodes in np.split(
        text_nodes, np.searchsorted(text_nodes, forest.page_bounds[1:-1])
    ):
        groups = (
            list(nodes) for _, nodes in groupby(page_nodes.tolist(), lines.__getitem__)
        )
        yield [
            (" ".join("".join(forest.texts[node] for node in nodes).split()), nodes)
            for nodes in groups
        ]


@dataclass(frozen=True)
class MainTextExtractor:
    """Gradient-boosted tree model that separates main text from boilerplate."""

    trees: list[Tree]

    @classmethod
    def from_examples(cls, examples: Iterable[tuple[str, str]]) -> MainTextExtractor:
        """Train on ``(html, main_text)`` pairs. A block is labelled positive if it equals a line of ``main_text``."""
        pages = [
            (parse(html), set(main_text.split("\n"))) for html, main_text in examples
        ]
        if not pages:
            return cls([])
        forest = Forest([nodes for nodes, _ in pages])
        labels = np.zeros(len(forest.numbers), bool)
        for blocks, (_, lines) in zip(_blocks(forest, ~labels), pages):
            labels[
                [node for text, nodes in blocks if text in lines for node in nodes]
            ] = True
        return cls(fit_trees(extract_node_features(forest), forest.below(labels) > 0))

    @classmethod
    def fit(
        cls, training_df: DataFrame, max_pages: int = TRAINING_PAGES
    ) -> MainTextExtractor:
        """Train on at most ``max_pages`` rows of ``html`` and ``main_text``, sampled by hash.

        Rows with a null in either column are dropped. If no rows remain, the extractor always returns empty text.
        """
        pairs = training_df.select("html", "main_text").dropna()
        return cls.from_examples(
            pairs.orderBy(xxhash64("html", "main_text")).take(max_pages)
        )

    def main_texts(self, pages: list[str]) -> list[str]:
        """Return the main text of each HTML page."""
        if not pages:
            return []
        forest = Forest([parse(page) for page in pages])
        keep_mask = decode(
            forest.parents,
            forest.kinds == NodeKind.TEXT,
            predict_log_odds(self.trees, extract_node_features(forest)),
        )
        return [
            "\n".join(text for text, _ in blocks if text)
            for blocks in _blocks(forest, keep_mask)
        ]

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url`` and the main ``text`` extracted from ``html`` for each input row.

        Character references are decoded, whitespace within a block is collapsed to one space, and blocks are trimmed
        and joined with newlines in document order; ``<br>`` ends a block. Null or empty pages, and pages without main
        text, produce an empty string. Long, deeply nested and malformed pages are parsed in full. Nodes with zero
        log-odds are dropped. Duplicate rows and rows with null ids are preserved. Empty input produces empty output.
        Other columns are ignored.
        """

        @arrow_udf("string")
        def main_text(html: pa.Array) -> pa.Array:
            batches = (
                [page.decode(errors="replace") for page in batch]
                for batch in batch_texts(html)
            )
            return pa.concat_arrays(
                [pa.array(self.main_texts(batch), pa.string()) for batch in batches]
            )

        return pages.select(
            "page_id", "url", main_text(text_or_empty("html")).alias("text")
        )


@cache
def general_extractor() -> MainTextExtractor:
    """Return an extractor trained on synthetic pages covering many common layouts. Training takes a few seconds."""
    return MainTextExtractor.from_examples(generate_pages(TRAINING_PAGES))
