"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from shopreach.analytics import queries, sketches
from tests.shops import client
from tests.support import expected_rows, make_df

parametrize_shops = pytest.mark.parametrize("shop", ["odd_shop", "sample_shop"])


def is_close(estimate, exact, rel_tol, of=None):
    return abs(estimate - exact) <= max(2, rel_tol * (of or exact))


@parametrize_shops
def test_approx_reach_is_within_tolerance(spark, shop, request):
    data_dir = request.getfixturevalue(shop)
    estimates = {
        row[:4]: row.approx_users
        for row in queries.approx_campaign_reach(spark, data_dir).collect()
    }
    expected = {
        row[:4]: row[4] for row in expected_rows("exact_campaign_reach", data_dir)
    }
    assert estimates.keys() == expected.keys()
    assert all(is_close(estimates[key], exact, 0.05) for key, exact in expected.items())


@parametrize_shops
def test_approx_overlap_is_within_tolerance(spark, shop, request):
    data_dir = request.getfixturevalue(shop)
    estimates = {
        row[:2]: row[2:]
        for row in queries.approx_audience_overlap(spark, data_dir).collect()
    }
    expected = {
        row[:2]: row[2:] for row in expected_rows("exact_audience_overlap", data_dir)
    }
    assert estimates.keys() == expected.keys()
    for pair, (intersection, union) in expected.items():
        assert is_close(estimates[pair][0], intersection, 0.04, of=union) and is_close(
            estimates[pair][1], union, 0.04
        )


@parametrize_shops
def test_approx_delay_percentiles_are_within_tolerance(spark, shop, request):
    data_dir = request.getfixturevalue(shop)
    estimates = {
        row[:2]: row
        for row in queries.approx_response_delays(spark, data_dir).collect()
    }
    expected = {
        row[:2]: [round(delay, 3) for delay in row[2]]
        for row in expected_rows("exact_response_delays", data_dir)
    }
    assert estimates.keys() == expected.keys()
    for key, delays in expected.items():
        assert (estimates[key].delay_count, round(estimates[key].max_seconds, 3)) == (
            len(delays),
            delays[-1],
        )
        for column, quantile in sketches.PERCENTILES.items():
            value = round(estimates[key][column], 3)
            assert value in delays
            assert bisect_left(delays, value) / len(delays) <= quantile + 0.005
            assert bisect_right(delays, value) / len(delays) >= quantile - 0.005


def test_sketches_stay_bounded_and_accurate_at_high_cardinality(spark):
    def make_messages(campaign, users, day):
        return spark.range(users.start, users.stop).select(
            lit(campaign).alias("campaign_type_id"),
            (client(0) + 10 * col("id")).alias("client_id"),
            lit(f"2024-01-0{day}").cast("timestamp_ntz").alias("sent_at"),
        )

    messages = make_messages("a", range(200_000), 1).union(
        make_messages("a", range(100_000, 300_000), 2)
    )
    messages = messages.union(make_messages("b", range(250_000, 400_000), 1))
    daily = sketches.build_daily_reach_sketches(messages)
    assert daily.agg(F.max(length("users"))).first()[0] < 17_000
    reach = (
        sketches.estimate_reach_by_period(daily)
        .filter("grain = 'all'")
        .select("campaign_type_id", "approx_users")
    )
    assert dict(reach.collect()) == pytest.approx(
        {"a": 300_000, "b": 150_000}, rel=0.03
    )

    topics = make_df(
        spark,
        "campaign_type_id string, topic string",
        [("a", "first"), ("b", "second")],
    )
    [overlap] = sketches.estimate_topic_overlap(messages, topics).collect()
    assert (overlap.approx_shared, overlap.approx_union) == pytest.approx(
        (50_000, 400_000), abs=0.03 * 400_000
    )
