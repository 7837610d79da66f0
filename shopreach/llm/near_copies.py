"""Exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

1. Shingles are sorted by ascending corpus frequency. Two sets can reach the threshold only if their *prefixes*, the
   first few shingles in that order, overlap. Most documents are pruned here because their whole prefix is unique.
2. Sets of equal size that differ only in corpus-unique shingles, such as a form letter with varying serial numbers,
   have the same overlap with every other set. They are collapsed into one *member*, and members with the same prefix
   and size form one *group*.
3. Groups that share a prefix shingle are filtered pairwise, by size and by the position of that shingle.
4. The remaining groups are expanded into their members, whose full sets are compared.

A shingle with many groups or members is processed in tiles of bounded size. Pairs are materialized only within a task:
each tile returns a spanning forest of its links and a link count per member. When only the connected components are
needed, comparisons between already connected members are skipped. Shingles are represented as 64-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    arrays_overlap,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from shopreach.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_run_offsets,
    splitmix64,
)
from shopreach.llm.census import ShardedKeyAggregation
from shopreach.llm.columns import document_key, text_or_empty, total_bytes
from shopreach.llm.link_components import contract_in_shards, find_component_roots
from shopreach.llm.words import SPLIT_AT_SPACE, TokenizedTexts, batch_texts
from shopreach.operators.components import join_endpoint_values, follow_merges
from shopreach.operators.joins import filter_known_keys, skew_join
from shopreach.sources.scratch import ScratchFolder, materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
ROWS_PER_BLOCK = 500
SHINGLES_PER_BLOCK = 500_000

_RECENT_TOKENS = 4
_RARITY_SHIFT = 56
_CELLS_PER_PRODUCT = 1 << 21
_BYTES_PER_WORD = 6


def _build_shingle_sets(texts: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    sets = []
    for batch in batch_texts(texts):
        words = TokenizedTexts(batch, SPLIT_AT_SPACE)
        text_ids, starts, ends = words.shingles(width)
        hashes = splitmix64(RollingHash(words.hashes()).spans(starts, ends))
        for shingles in np.split(
            hashes, np.searchsorted(text_ids, np.arange(1, len(batch)))
        ):
            shingles.sort()
            sets.append(shingles[find_run_offsets(shingles)[:-1]])
    return sets


def _digest(values: np.ndarray) -> bytes:
    return blake2b(values.tobytes(), digest_size=16).digest()


class _PrefixAggregation(ShardedKeyAggregation[list[np.ndarray]]):
    """Computes each document's ``member``, ``size`` and ``prefix``, keeping its text only if it may have a match.

    A prefix consists of *tokens*, which sort rarest first. Corpus-unique shingles would sort first but are omitted;
    ``shared`` is the number of remaining shingles.
    """

    answer_type = np.uint8
    columns = "key binary, member binary, size long, shared long, prefix array<long>, group binary, text string"

    def __init__(self, width: int, threshold: Fraction) -> None:
        self.width, self.threshold = width, threshold

    def keys(self, table: pa.Table) -> tuple[np.ndarray, None, list[np.ndarray]]:
        sets = _build_shingle_sets(table["text"], self.width)
        return np.concatenate(sets), None, sets

    def answer(self, counts: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return np.ceil(2 * np.log2(counts))

    def finish(
        self,
        table: pa.Table,
        sets: list[np.ndarray],
        cells: np.ndarray,
        frequency_buckets: np.ndarray,
    ) -> pa.Table:
        sizes = np.array([len(shingles) for shingles in sets])
        min_overlaps = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        is_shared = frequency_buckets > 0
        tokens = frequency_buckets[is_shared].astype(np.int64) << _RARITY_SHIFT | cells[
            is_shared
        ].astype(np.int64)
        shared_counts = np.bincount(
            lengths_to_segment_ids(sizes)[is_shared], minlength=len(sizes)
        )
        prefix_lengths = np.minimum(shared_counts - min_overlaps + 1, shared_counts)
        offsets = lengths_to_offsets(shared_counts)
        members = table["key"].to_pylist()
        prefixes = [None] * len(sets)
        groups = [None] * len(sets)
        starts = lengths_to_offsets(sizes)
        for row in np.flatnonzero(prefix_lengths > 0):
            members[row] = _digest(
                np.append(
                    sets[row][is_shared[starts[row] : starts[row + 1]]],
                    np.uint64(sizes[row]),
                )
            )
            prefix = np.sort(tokens[offsets[row] : offsets[row + 1]])[
                : prefix_lengths[row]
            ]
            prefixes[row] = prefix[find_run_offsets(prefix)[:-1]]
            groups[row] = _digest(np.append(prefix, [sizes[row], shared_counts[row]]))
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "key": table["key"],
                "member": pa.array(members, pa.binary()),
                "size": sizes,
                "shared": shared_counts,
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "group": pa.array(groups, pa.binary()),
                "text": pc.if_else(prefix_lengths > 0, table["text"], None),
            }
        )


def _hash_to_block(id_col: str, num_blocks_col: str = "blocks") -> Column:
    return pmod(xxhash64(id_col), col(num_blocks_col))


def _replicate_to_tiles(
    df: DataFrame, block: Column, first_block: Column, last_block: Column
) -> DataFrame:
    """Replicate each row to the tiles (``low``, ``high``) that pair its ``block`` with a range of its token's blocks.

    Two rows whose blocks are in each other's range are paired in exactly one tile, one as ``left``, one as ``right``.
    """
    other_block = col("other")
    tile_cols = {"low": least(block, other_block), "high": greatest(block, other_block)}
    side_cols = {"left": block <= other_block, "right": block >= other_block}
    replicated = df.withColumn("other", explode(sequence(first_block, last_block)))
    return replicated.withColumns(tile_cols | side_cols).drop("other", "blocks")


def _replicate_to_all_tiles(df: DataFrame, id_col: str) -> DataFrame:
    """Hash-partition each token's rows into ``blocks`` blocks and replicate them to cover every pair of blocks."""
    return _replicate_to_tiles(df, _hash_to_block(id_col), lit(0), col("blocks") - 1)


def _build_postings(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index with one row per group and prefix token, with the preceding tokens in ``recent``.

    ``reach`` is the size of the largest set that the group can match if this is the first token they share.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator

    def build_posting(token: Column, pos: Column) -> Column:
        max_size = call_function(
            "div", (col("shared") - pos) * (numerator + denominator), lit(numerator)
        ) - col("size")
        preceding = array_compact(
            array(
                *(get("prefix", pos - offset - 1) for offset in range(_RECENT_TOKENS))
            )
        )
        return struct(
            token.alias("token"), max_size.alias("reach"), preceding.alias("recent")
        )

    return groups.select(
        "group", "size", "members", inline(transform("prefix", build_posting))
    )


def _find_candidate_groups(
    groups: DataFrame, threshold: Fraction, block_rows: int, scratch: ScratchFolder
) -> DataFrame:
    """Return each token's groups that pass the filters against another of its groups or have multiple members.

    Groups with identical filter inputs share a signature (``kind``), and each signature is evaluated only once.
    """
    postings = _build_postings(groups, threshold)

    # Among tokens with identical sets of groups, only the rarest can be the first token that two groups share.
    group_set_hashes = [
        bit_xor(xxhash64(lit(seed), "group")).alias(f"roster_{seed}")
        for seed in range(2)
    ]
    tokens = (
        postings.groupBy("token")
        .agg(
            count("*").alias("groups"),
            F.sum("members").alias("members"),
            *group_set_hashes,
        )
        .filter(col("members") > 1)
        .groupBy("groups", "roster_0", "roster_1")
        .agg(F.min("token").alias("token"))
    )
    signature_cols = ["token", "size", "reach", "recent"]
    postings = scratch.save(
        filter_known_keys(postings, "token", tokens, "token")
    ).withColumn("kind", xxhash64(*signature_cols))
    signatures = postings.groupBy(*signature_cols, "kind").agg(
        F.sum("members").alias("members")
    )
    block_counts = signatures.groupBy("token").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )

    def is_candidate_pair(a: Column, b: Column) -> Column:
        opposite_sides = (a.left & b.right) | (a.right & b.left)
        sizes_compatible = (a.size <= b.reach) & (b.size <= a.reach)
        multiple_members = (a.members > 1) | (a != b)
        return (
            opposite_sides
            & sizes_compatible
            & ~arrays_overlap(a.recent, b.recent)
            & multiple_members
        )

    entry = struct("kind", "size", "members", "reach", "recent", "left", "right")
    candidate_entries = F.filter(
        "entries", lambda a: exists("entries", lambda b: is_candidate_pair(a, b))
    )
    candidate_signatures = (
        _replicate_to_all_tiles(skew_join(signatures, block_counts, ["token"]), "kind")
        .groupBy("token", "low", "high")
        .agg(collect_list(entry).alias("entries"))
        .select(explode_outer(candidate_entries["kind"]).alias("kind"))
        .distinct()
    )
    return filter_known_keys(
        postings.drop("reach", "recent"), "kind", candidate_signatures, "kind"
    ).drop("kind")


def _compute_intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of every left and right pair of sets by multiplying incidence matrices."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    counts = np.diff(find_run_offsets(values[order]))
    set_ids = lengths_to_segment_ids(np.array([len(elements) for elements in sets]))[
        order
    ][np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    offsets = lengths_to_offsets(counts)
    chunk_size = max(_CELLS_PER_PRODUCT // len(sets), 1)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(counts), chunk_size):
        chunk_counts = counts[start : start + chunk_size]
        incidence = np.zeros((len(sets), len(chunk_counts)), np.float32)
        incidence[
            set_ids[offsets[start] : offsets[start + len(chunk_counts)]],
            lengths_to_segment_ids(chunk_counts),
        ] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _verify_candidates(tile: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Return a tile's linked members, each with its component root (``leader``) and linked document count (``links``).

    A pair is assigned to the tile of its first shared token, so that no link is counted twice.
    """
    tile = tile.sort_by("member")
    token = tile["token"][0].as_py()
    copies = tile["copies"].to_numpy()
    left, right = (np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right"))
    sets = _build_shingle_sets(tile["text"], width)
    sizes = np.array([len(shingles) for shingles in sets])
    overlaps = _compute_intersection_sizes(sets, left, right)
    is_match = (
        overlaps * threshold.denominator
        >= (sizes[left, None] + sizes[right] - overlaps) * threshold.numerator
    )
    prefixes = (prefix.values.to_numpy() for prefix in tile["prefix"])
    is_match &= (
        _compute_intersection_sizes(
            [prefix[prefix < token] for prefix in prefixes], left, right
        )
        == 0
    )
    src, dst = np.nonzero(
        np.triu(is_match, 1) if tile["low"][0] == tile["high"][0] else is_match
    )
    src, dst = left[src], right[dst]
    link_counts = np.bincount(src, copies[dst], len(sets)) + np.bincount(
        dst, copies[src], len(sets)
    )
    roots = tile["member"].take(find_component_roots(len(sets), src, dst))
    return pa.table(
        {
            "member": tile["member"],
            "leader": roots,
            "links": link_counts.astype(np.int64),
        }
    ).filter(link_counts > 0)


class _SimilarityJoin:
    """A similarity self-join that persists a corpus's members and candidate groups in ``scratch`` for verification."""

    def __init__(
        self,
        documents: DataFrame,
        width: int,
        similarity: float,
        block_rows: int,
        scratch: ScratchFolder,
    ) -> None:
        threshold = Fraction(similarity).limit_denominator(1_000_000)
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle has at least one word, and the similarity is above 0 and at most 1"
            )
        self._width = width
        self._threshold = threshold
        self._block_rows = block_rows
        self._scratch = scratch

        def any_value_aggs(*extra_cols: str) -> list[Column]:
            return [
                any_value(name).alias(name)
                for name in ("size", "shared", "prefix", *extra_cols)
            ]

        keyed_docs = documents.select(
            "doc_id", document_key().alias("key"), text_or_empty().alias("text")
        )
        schema = f"doc_id {keyed_docs.schema['doc_id'].dataType.simpleString()}, {_PrefixAggregation.columns}"
        aggregation = _PrefixAggregation(width, threshold)
        text_bytes = total_bytes(keyed_docs, "text")
        self._profiles = scratch.save(
            aggregation.run(
                keyed_docs, col("key"), text_bytes, 1 / _BYTES_PER_WORD, schema
            )
        )
        self._members = scratch.save(
            self._profiles.filter(isnotnull("group"))
            .groupBy("group", "member")
            .agg(count("*").alias("copies"), *any_value_aggs("text"))
        )
        groups = self._members.groupBy("group").agg(
            count("*").alias("members"), *any_value_aggs()
        )
        candidates = scratch.save(
            _find_candidate_groups(groups, threshold, block_rows, scratch)
        )
        block_counts = candidates.groupBy("token").agg(
            self._blocks(col("members")).alias("blocks")
        )
        self._wanted = skew_join(
            candidates.select("token", "group"), block_counts, ["token"]
        )

    def _blocks(self, member_count: Column) -> Column:
        """Return the number of blocks needed to hold ``member_count`` members of each ``size``."""
        by_shingles = least(
            F.sum(member_count * col("size")) / SHINGLES_PER_BLOCK, F.sum(member_count)
        )
        return ceil(greatest(F.sum(member_count) / self._block_rows, by_shingles))

    def _expanded(self, candidates: DataFrame) -> DataFrame:
        return skew_join(self._members.drop("shared"), candidates, ["group"]).drop(
            "group"
        )

    def _compare(self, tiled: DataFrame) -> DataFrame:
        """Run :func:`_verify_candidates` on every tile and persist the result."""
        width, threshold = self._width, self._threshold
        tile_cols = ["token", "low", "high"]
        tiles = tiled.select(
            *tile_cols, "left", "right", "member", "copies", "prefix", "text"
        ).groupBy(tile_cols)
        schema = "member binary, leader binary, links long"
        return self._scratch.save(
            tiles.applyInArrow(
                lambda tile: _verify_candidates(tile, width, threshold), schema
            )
        )

    def _contract(self, links: DataFrame) -> list[DataFrame]:
        return contract_in_shards(
            links.toDF("src", "dst").filter("src != dst"), self._scratch
        )

    def _rows(self, matches: DataFrame, *contractions: list[DataFrame]) -> DataFrame:
        """Expand member results to document rows.

        Two rows of the same member overlap only in its ``shared`` shingles, which determines whether they link.
        """
        overlap = col("shared")
        union_size = 2 * col("size") - col("shared")
        is_match = (
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )
        internal_links = self._members.filter(is_match).select(
            "member", (col("copies") - 1).alias("links")
        )
        link_counts = (
            internal_links.unionByName(matches.drop("leader"))
            .groupBy("member")
            .agg(F.sum("links").alias("links"))
        )
        linked = reduce(
            follow_merges, contractions, link_counts.withColumn("group", col("member"))
        )
        all_rows = skew_join(
            self._profiles.select("doc_id", "key", "size", "member"),
            linked,
            ["member"],
            "left",
        )
        singleton_defaults = {
            "group": coalesce("group", "key"),
            "links": coalesce("links", lit(0)),
        }
        return all_rows.withColumns(singleton_defaults).drop("member")

    def counted_links(self) -> DataFrame:
        """Return each row's ``doc_id``, ``key``, ``size`` and ``links``, with its component label as ``group``."""
        matches = self._compare(
            _replicate_to_all_tiles(self._expanded(self._wanted), "member")
        )
        return self._rows(matches, self._contract(matches.drop("links")))

    def _tiles_of_strays(self, components: DataFrame) -> DataFrame:
        """For tokens with non-adjacent blocks, build tiles pairing all members with those outside the largest component."""
        hot_token_members = self._expanded(
            self._scratch.save(self._wanted.filter(col("blocks") > 2))
        )
        labelled = skew_join(
            hot_token_members,
            components.toDF("member", "component"),
            ["member"],
            "left",
        )
        sizes = (
            labelled.filter(isnotnull("component"))
            .groupBy("token", "component")
            .count()
        )
        largest = sizes.groupBy("token").agg(
            F.max(struct("count", "component"))["component"].alias("largest")
        )
        with_largest = skew_join(
            labelled, self._scratch.save(largest), ["token"], "left"
        )
        is_outside = coalesce(col("component") != col("largest"), lit(True))
        block_counts = with_largest.groupBy("token").agg(
            self._blocks(is_outside.cast("long")).alias("strays"),
            self._blocks((~is_outside).cast("long")).alias("settled"),
        )
        unresolved = skew_join(
            with_largest,
            self._scratch.save(block_counts.filter(col("strays") > 0)),
            ["token"],
        )
        block = when(is_outside, _hash_to_block("member", "strays")).otherwise(
            col("strays") + _hash_to_block("member", "settled")
        )
        last_block = col("strays") - 1 + when(is_outside, col("settled")).otherwise(0)
        return _replicate_to_tiles(unresolved, block, lit(0), last_block)

    def components(self) -> DataFrame:
        """Return :meth:`counted_links` without ``links``, at a cost linear in the size of a large near-duplicate cluster.

        Each block is first compared only with itself and its adjacent blocks, which is enough to connect such a
        cluster. Any link that is still needed has an endpoint outside its token's largest component, so only those
        members are compared with all blocks.
        """
        block = _hash_to_block("member")
        adjacent_range = greatest(block - 1, lit(0)), least(
            block + 1, col("blocks") - 1
        )
        matches = self._compare(
            _replicate_to_tiles(self._expanded(self._wanted), block, *adjacent_range)
        )
        merges = self._contract(matches.drop("links"))

        def assign_components(linked: DataFrame) -> DataFrame:
            nodes = linked.select("member", "member").toDF("node", "group").distinct()
            return self._scratch.save(
                follow_merges(nodes, merges).select("node", "group")
            )

        extra_matches = self._compare(self._tiles_of_strays(assign_components(matches)))
        component_links = join_endpoint_values(
            extra_matches.drop("links").toDF("src", "dst"),
            assign_components(extra_matches),
        )
        extra_merges = self._contract(component_links.select("src_value", "dst_value"))
        return self._rows(matches.union(extra_matches), merges, extra_merges).drop(
            "links"
        )


def find_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    block_rows: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Link all documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``similarity``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links`` (the number of other rows it links to directly). Words are split on ASCII whitespace,
    with A-Z lowercased, and a text of fewer than ``width`` words is a single shingle.

    Null texts and texts without words match nothing; long texts are compared in full. Duplicate rows link to each
    other. A null id links like any other, but is used as the ``component_id`` only if its component has no other id.
    Empty input produces empty output, and other columns are ignored. ``block_rows`` affects only the tile size.
    """
    with ScratchFolder(documents.sparkSession) as scratch:
        components = materialize(
            _SimilarityJoin(
                documents, width, similarity, block_rows, scratch
            ).counted_links()
        )
    component_ids = components.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    return skew_join(components, component_ids, ["group"]).select(
        "doc_id",
        col("size").alias("n_shingles"),
        "component_id",
        col("links").alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    block_rows: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Deduplicate to one row per component of :func:`find_near_duplicates`, preserving all columns.

    Keeps the row with the smallest id, with nulls last. If several rows have the same id and text, only one is kept.
    """
    with ScratchFolder(documents.sparkSession) as scratch:
        components = materialize(
            _SimilarityJoin(
                documents, width, similarity, block_rows, scratch
            ).components()
        )
    row_counts = components.groupBy("group", "doc_id", "key").count()
    first_by_id = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "key", "count")
    ).alias("first")
    canonical_keys = (
        row_counts.groupBy("group").agg(first_by_id).select("first.key", "first.count")
    )
    canonical = skew_join(
        documents.select(struct("*").alias("row"), document_key().alias("key")),
        canonical_keys,
        ["key"],
    )
    unique = canonical.filter(col("count") == 1).select("row")
    deduplicated = (
        canonical.filter(col("count") > 1)
        .groupBy("key")
        .agg(min_by("row", to_json("row")).alias("row"))
    )
    return unique.unionByName(deduplicated.select("row")).select("row.*")
