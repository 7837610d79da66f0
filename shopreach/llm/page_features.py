"""Per-node features for the main-text extraction model, vectorized over a batch of pages."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from shopreach.llm.arrays import lengths_to_offsets
from shopreach.llm.page_tree import Hint, NodeKind, Node


class Forest:
    """The nodes of one or more pages in columnar form. The subtree of node ``i`` spans indices ``[i, ends[i])``."""

    def __init__(self, pages: Sequence[list[Node]]) -> None:
        sizes = [len(page) for page in pages]
        self.page_bounds = lengths_to_offsets(sizes)
        self.roots = np.repeat(self.page_bounds[:-1], sizes)
        *columns, self.texts = zip(*(node for page in pages for node in page))
        parents, self.depths, self.kinds, self.hints, self.in_link, self.lines = map(
            np.array, columns
        )
        self.parents = parents + self.roots
        self.numbers = np.arange(len(parents))

        last_child = self.numbers.copy()
        np.maximum.at(last_child, self.parents, self.numbers)
        self.ends = self._follow(last_child) + 1

    @staticmethod
    def _follow(pointers: np.ndarray) -> np.ndarray:
        """Resolve each pointer chain to its end by pointer jumping, in O(log depth) steps."""
        while ((next_pointers := pointers[pointers]) != pointers).any():
            pointers = next_pointers
        return pointers

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def over_children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's children."""
        return np.bincount(self.parents, values * (self.depths > 0), len(values))

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to its page root."""
        return self._follow(np.where(mask, self.numbers, self.parents))

    def best_of_page(self, values: np.ndarray) -> np.ndarray:
        """For each node, return the argmax of ``values`` within its page, taking the last node on ties."""
        return np.repeat(
            np.lexsort([values, self.roots])[self.page_bounds[1:] - 1],
            np.diff(self.page_bounds),
        )

    def marked(self, hint: Hint, *kinds: NodeKind) -> np.ndarray:
        """Return a mask of the nodes that have ``hint`` or match one of ``kinds``."""
        return (self.hints & hint > 0) | np.isin(self.kinds, kinds)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def extract_node_features(forest: Forest) -> np.ndarray:
    """Return a matrix with one row per feature and one column per node. *Prose* is text outside links."""
    own_chars = np.array([len(text.strip()) for text in forest.texts])
    punctuation_counts = np.array(
        [text.count(".") + text.count(",") for text in forest.texts]
    )
    own_prose = own_chars * ~forest.in_link
    parents = forest.parents
    roots = forest.roots
    characters = forest.below(own_chars)
    prose = forest.below(own_prose)
    link_density = 1 - _safe_ratio(prose, characters)
    prose_share = _safe_ratio(prose, prose[roots])
    has_title = forest.below((forest.kinds == NodeKind.TITLE) & (prose > 0)) > 0
    siblings = forest.over_children(characters > 0)[parents]

    tags = [forest.kinds == kind for kind in NodeKind] + [
        forest.hints & hint > 0 for hint in Hint
    ]
    density = [
        characters,
        link_density,
        prose_share,
        _safe_ratio(characters, forest.ends - forest.numbers),
    ]
    density += [_safe_ratio(forest.below(punctuation_counts), characters), has_title]
    structure = [
        forest.depths,
        siblings,
        _safe_ratio(characters[parents], siblings),
        _safe_ratio(characters, characters[parents]),
    ]
    structure += [
        forest.kinds[parents],
        link_density[parents],
        prose_share[parents],
        prose_share[parents[parents]],
    ]

    # The nearest enclosing element of each role gives a node's page region; its size shows whether it is just a wrapper.
    is_boilerplate = forest.marked(Hint.FURNITURE, NodeKind.FURNITURE)
    is_article = forest.marked(Hint.ARTICLE, NodeKind.ARTICLE) & ~is_boilerplate
    is_main = forest.marked(Hint.MAIN, NodeKind.MAIN) & ~is_boilerplate
    is_header = forest.marked(Hint.HEADER, NodeKind.HEADER)
    own_content = own_prose * (forest.nearest(is_boilerplate) == roots)
    content = forest.below(own_content)
    context = [_safe_ratio(content, characters), _safe_ratio(content, content[roots])]
    for role_mask in (
        is_boilerplate,
        forest.kinds == NodeKind.FORM,
        is_header,
        is_article & ~is_header,
        is_main & ~is_header,
    ):
        nearest = forest.nearest(role_mask)
        in_role = nearest != roots
        role_content = forest.below(own_content * in_role)
        context += [
            np.where(in_role, values[nearest], -1)
            for values in (prose_share, has_title, link_density)
        ]
        context += [
            _safe_ratio(role_content, role_content[roots]),
            _safe_ratio(role_content[roots], content[roots]),
        ]

    # The element with the most prose directly in its paragraphs is likely the article, regardless of its tag or name.
    child_scores = forest.over_children(own_prose + 19 * own_content)
    is_container = ~np.isin(
        forest.kinds,
        [NodeKind.PARAGRAPH, NodeKind.HEADING, NodeKind.TITLE, NodeKind.INLINE],
    )
    densest = forest.best_of_page(
        (child_scores + forest.over_children(child_scores * ~is_container))
        * is_container
    )
    for candidate in (densest, forest.nearest(has_title)[densest]):
        inside = (candidate <= forest.numbers) & (
            forest.numbers < forest.ends[candidate]
        )
        encloses = (forest.numbers <= candidate) & (candidate < forest.ends)
        context += [
            inside | encloses,
            np.where(inside, forest.depths - forest.depths[candidate], -1),
            link_density[candidate],
        ]
    context += [
        forest.numbers < densest,
        forest.nearest(forest.kinds == NodeKind.TITLE) != roots,
    ]
    return np.array([*tags, *density, *structure, *context], np.float32)
