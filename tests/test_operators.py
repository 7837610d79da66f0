"""Compare the generic operators with brute-force results on small inputs with one hot key."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from shopreach.operators import dedup, joins, merge, ordered, ranking, temporal
from shopreach.operators.overlap import find_overlapping_sets
from tests.support import assert_rows_equal, make_df

HOUR = timedelta(hours=1)


def make_timestamped_rows(seed, num_rows):
    """Generate (id, key, timestamp) rows around the Unix epoch, on a grid that often hits exact window boundaries."""
    choice = random.Random(seed).choice
    grid = [
        datetime(1970, 1, 1) + timedelta(minutes=30 * step, microseconds=offset)
        for step in range(-30, 30)
        for offset in (-1, 0, 0, 1)
    ]
    return [
        (row_id, choice([1, 1, 1, 2, 3, None]), choice([*grid, *[None] * 9]))
        for row_id in range(num_rows)
    ]


def matches_within_window(left, right, window):
    return (
        None not in (*left[1:], *right[1:])
        and left[1] == right[1]
        and left[2] <= right[2] <= left[2] + window
    )


def test_deduplication_does_not_mix_values_across_rows(spark):
    df = make_df(
        spark,
        "key int, a string, b string, row_ord bigint",
        [
            (1, "late", "full", 9),
            (1, None, None, 1),
            (1, "x", None, 12),
            (1, "early", "full", 5),
            (None, None, "y", 3),
        ],
    )
    assert_rows_equal(
        dedup.first_per_key(df, ["key"]), [(1, None, None, 1), (None, None, "y", 3)]
    )
    assert_rows_equal(
        dedup.last_per_key(df, ["key"]), [(1, "x", None, 12), (None, None, "y", 3)]
    )
    assert_rows_equal(
        dedup.most_complete_per_key(df, ["key"], ["a", "b"]),
        [(1, "early", "full", 5), (None, None, "y", 3)],
    )


def test_duplicates_are_numbered_across_blocks(spark):
    counts = {"once": 1, "full block": 4, "one more": 5, None: 13}
    df = make_df(
        spark,
        "text string",
        [(text,) for text, count in counts.items() for _ in range(count)],
    )
    expected = [(text, i + 1) for text, count in counts.items() for i in range(count)]
    assert_rows_equal(dedup.number_duplicates(df, "copy", block_size=4), expected)


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        joins.skew_join(
            make_df(spark, "key int", []), make_df(spark, "key bigint", []), ["key"]
        )


def test_nested_arrays_are_sorted_and_never_null(spark):
    children = make_df(spark, "key int, value int", [(1, 3), (1, 2), (None, 9), (5, 5)])
    nested = joins.nest_children(
        make_df(spark, "key int", [(1,), (2,), (None,)]),
        children,
        "key",
        col("value"),
        "values",
    )
    assert_rows_equal(nested, [(1, [2, 3]), (2, []), (None, [])])


def test_top_k_array_preserves_rank_order(spark):
    df = make_df(
        spark,
        "key int, name string, votes int",
        [(1, "a", 1), (1, "z", 7), (1, "m", 7), (2, "b", 0)],
    )
    top_k = ranking.top_k_array(
        df, ["key"], [desc("votes"), "name"], 2, ["name"], "best"
    )
    assert sorted(top_k.collect()) == [(1, [("m",), ("z",)]), (2, [("b",)])]


def test_merges_are_null_safe(spark):
    target = make_df(
        spark,
        "key int, value string",
        [(1, "old"), (2, "same"), (3, None), (4, "untouched")],
    )
    batch = make_df(
        spark, "key int, value string", [(1, None), (2, "same"), (3, None), (5, None)]
    )
    assert_rows_equal(
        merge.find_new_rows(batch, target, ["key", "value"]), [(1, None), (5, None)]
    )
    assert_rows_equal(
        merge.find_changed_rows(batch, target, ["key"], "outcome"),
        [(1, None, "updated"), (5, None, "inserted")],
    )
    assert_rows_equal(
        merge.update_matched(target, batch, ["key"], ["value"], "matched"),
        [(1, None, True), (2, "same", True), (3, None, True), (4, "untouched", False)],
    )


@pytest.mark.parametrize(
    "aggregate, combine", [(F.sum, int.__add__), (F.max, max), (F.min, min)]
)
def test_running_aggregates_accumulate_across_range_buckets(spark, aggregate, combine):
    rng = random.Random(3)
    ordinals = [
        *rng.sample(range(-500, 500), 200),
        *range(2**62, 2**62 + 50),
        -(2**63),
        2**63 - 1,
    ]
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), ordinal, rng.randrange(-99, 99))
        for ordinal in ordinals
    ]
    expected = []
    for key in ("hot", "cold", None):
        group = sorted(row[1:] for row in rows if row[0] == key)
        expected += [
            (key, *row, total)
            for row, total in zip(
                group, accumulate((value for _, value in group), combine)
            )
        ]
    df = make_df(spark, "key string, place bigint, value bigint", rows)
    assert_rows_equal(
        ordered.with_running_aggregate(
            df, ["key"], "place", aggregate, col("value"), "total"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "split, rows, parts, sizes",
    [
        (ordered.split_evenly, 7, 5, [2, 2, 1, 1, 1]),
        (ordered.split_evenly, 3, 5, [1, 1, 1]),
        (ordered.split_evenly, 10, 5, [2] * 5),
        (ordered.split_evenly, 104, 5, [21, 21, 21, 21, 20]),
        (ordered.split_into_chunks, 7, 6, [2, 2, 2, 1]),
        (ordered.split_into_chunks, 12, 6, [2] * 6),
        (ordered.split_into_chunks, 0, 6, []),
    ],
)
def test_splits_are_contiguous_with_expected_sizes(spark, split, rows, parts, sizes):
    with_gaps = (
        spark.range(rows)
        .select((col("id") ** 3).cast("bigint").alias("place"))
        .repartition(3)
    )
    assignments = [
        (part + 1, position + 1)
        for part, size in enumerate(sizes)
        for position in range(size)
    ]
    result = split(with_gaps, "place", parts, "part", "position").select(
        "place", "part", "position"
    )
    assert_rows_equal(
        result,
        [(index**3, *assignment) for index, assignment in enumerate(assignments)],
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_finds_nearest_match(spark, forward):
    left_rows = make_timestamped_rows(1, 300)
    right_rows = make_timestamped_rows(2, 120)

    def find_nearest(left):
        matches = [
            right
            for right in right_rows
            if matches_within_window(
                *((left, right) if forward else (right, left)), HOUR
            )
        ]
        match_id, _, time = min(
            matches,
            key=lambda right: (abs(right[2] - left[2]), right[0]),
            default=[None] * 3,
        )
        return time, match_id

    joined = temporal.asof_join(
        make_df(spark, "id int, key int, at timestamp_ntz", left_rows),
        make_df(spark, "mark int, key int, marked_at timestamp_ntz", right_rows),
        ["key"],
        "at",
        "marked_at",
        HOUR,
        forward,
    )
    assert_rows_equal(joined, [(*row, *find_nearest(row)) for row in left_rows])


def test_range_joins_include_both_bounds(spark):
    left_rows = make_timestamped_rows(3, 300)
    right_rows = make_timestamped_rows(4, 80)
    join_args = (
        make_df(spark, "id int, key int, at timestamp_ntz", left_rows),
        make_df(spark, "mark int, key int, marked_at timestamp_ntz", right_rows),
        ["key"],
        "at",
        "marked_at",
        HOUR,
    )
    pairs = [
        (left[0], right[0])
        for left in left_rows
        for right in right_rows
        if matches_within_window(left, right, HOUR)
    ]
    assert_rows_equal(
        temporal.forward_range_join(*join_args).select("id", "mark"), pairs
    )
    assert_rows_equal(
        temporal.forward_range_anti_join(*join_args),
        [row for row in left_rows if row[0] not in dict(pairs)],
    )


def test_trailing_sum_includes_window_start_and_excludes_current_timestamp(spark):
    weights = Counter(
        (key, time) for _, key, time in make_timestamped_rows(5, 600) if key and time
    )
    rows = [(weight, key, time) for (key, time), weight in weights.items()]
    df = make_df(spark, "weight bigint, key int, at timestamp_ntz", rows)
    assert_rows_equal(
        temporal.trailing_sum(df, ["key"], "at", "weight", HOUR, "before"),
        [
            (
                *row,
                sum(
                    other[0]
                    for other in rows
                    if other != row and matches_within_window(other, row, HOUR)
                ),
            )
            for row in rows
        ],
    )


def test_intervals_merge_when_gap_is_below_threshold(spark):
    durations = [timedelta(0)] * 9 + [3 * HOUR]
    intervals = sorted(
        (key, time, time + durations[i % 10], 1)
        for i, key, time in make_timestamped_rows(6, 70)
        if key and time
    )
    expected = []
    for key, start, end, count in intervals:
        if expected and expected[-1][0] == key and start - expected[-1][2] < HOUR:
            _, start, prev_end, prev_count = expected.pop()
            end = max(end, prev_end)
            count = count + prev_count
        expected.append((key, start, end, count))
    df = make_df(
        spark, "key int, start timestamp_ntz, end timestamp_ntz, count int", intervals
    )
    assert_rows_equal(
        temporal.merge_intervals(df, ["key"], "start", "end", HOUR, ["count"]), expected
    )


@pytest.mark.parametrize(
    "min_shared, similarity",
    [(2, Fraction(0)), (3, Fraction(0)), (2, Fraction(3, 10)), (1, Fraction(1, 2))],
)
def test_overlap_search_is_exact_with_frequent_elements_and_salting(
    spark, min_shared, similarity
):
    rng = random.Random(7)
    sets = defaultdict(set)
    for set_id in range(70):
        sets[set_id].update(
            [0],
            (
                int(rng.paretovariate(0.5)) % 40
                for _ in range(rng.choice([0, 1, 2, 4, 9, 30]))
            ),
        )
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b])
        >= max(min_shared, similarity * len(sets[a] | sets[b]))
    ]
    memberships = make_df(
        spark,
        "set int, element int",
        [(set_id, element) for set_id in sets for element in sets[set_id]],
    )
    assert len(expected) > 20
    assert_rows_equal(
        find_overlapping_sets(
            memberships, min_shared, similarity, common_above=2, tile_side=8
        ),
        expected,
    )
