"""Check the query plan properties that jobs need to scale on large, skewed data."""

import random
import re
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    spark_partition_id,
)

from shopreach.analytics import attribution, favourites
from shopreach.catalogue import QUERIES
from shopreach.models.shop import Shop
from shopreach.operators import overlap
from shopreach.operators.dedup import number_duplicates
from shopreach.operators.joins import skew_join
from shopreach.operators.ordered import with_row_number
from shopreach.operators.temporal import trailing_sum
from shopreach.operators.tiles import salted_join
from shopreach.session import changed_settings
from tests.shops import client
from tests.support import assert_rows_equal, get_physical_plan

NUM_ROWS = 60_000

# Scale down the thresholds so Spark treats a small table as too large to broadcast or process in a single task.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which half the rows have key 0."""
    with changed_settings(spark, LARGE_SCALE_CONF):
        yield spark.range(NUM_ROWS, numPartitions=16).withColumn(
            "key", col("id") * (col("id") % 2)
        )


def largest_task_share(df):
    """Return the largest partition's share of rows. Hash all columns so the optimizer cannot prune the work under test."""
    partitions = df.groupBy(spark_partition_id()).agg(
        count("*").alias("size"), F.max(F.hash(*df.columns))
    )
    sizes = [partition.size for partition in partitions.collect()]
    return max(sizes) / sum(sizes)


def test_skew_join_splits_hot_key_between_aggregations(skewed):
    def get_join_plan(join_fn):
        joined = join_fn(skewed, skewed.groupBy("key").count(), ["key"], "left")
        return get_physical_plan(
            joined.groupBy("key").agg(F.max(col("id") + col("count"))), run=True
        )

    assert "skew=true" in get_join_plan(skew_join)
    assert "skew=true" not in get_join_plan(
        lambda left, right, on, how: left.join(right, on, how)
    )


@pytest.mark.parametrize(
    "left_rows, right_rows", [(NUM_ROWS, 40), (40, NUM_ROWS), (2000, 2000)]
)
def test_salted_join_distributes_many_to_many_key(skewed, left_rows, right_rows):
    left, right = (
        skewed.filter(col("id") < num_rows) for num_rows in (left_rows, right_rows)
    )
    joined = salted_join(
        left, right.withColumnRenamed("id", "other"), ["key"], tile_side=100
    )
    assert (
        joined.count()
        == joined.distinct().count()
        == left_rows * right_rows // 4 + min(left_rows, right_rows) // 2
    )
    assert largest_task_share(joined) < 0.1


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_global_and_per_key_row_numbering_avoid_skew(skewed, keys):
    assert largest_task_share(with_row_number(skewed, keys, "id", "number")) < 0.12


def test_trailing_sum_distributes_subsecond_burst_on_hot_key(skewed):
    burst_time = lit("2024-01-01").cast("timestamp_ntz") + col("id") * lit(
        timedelta(microseconds=1)
    )
    df = skewed.withColumn("at", burst_time)
    assert (
        largest_task_share(
            trailing_sum(df, ["key"], "at", "id", timedelta(days=7), "before")
        )
        < 0.15
    )


def test_number_duplicates_distributes_identical_rows(skewed):
    assert (
        largest_task_share(
            number_duplicates(skewed.select("key"), "copy", block_size=500)
        )
        < 0.1
    )


def test_single_large_basket_adds_no_candidate_pairs(spark, monkeypatch):
    large_basket = spark.range(NUM_ROWS).select(
        col("id").alias("set"), lit(-1).cast("bigint").alias("element")
    )
    two_item_baskets = spark.range(NUM_ROWS).select("id", floor(col("id") / 2))
    original_fn, candidates = overlap._candidates, []

    def record_candidates(*args):
        candidates.append(original_fn(*args))
        return candidates[0]

    monkeypatch.setattr(overlap, "_candidates", record_candidates)
    assert (
        overlap.find_overlapping_sets(
            large_basket.union(two_item_baskets), min_shared=2
        ).count()
        == NUM_ROWS // 2
    )
    assert candidates[0].count() == NUM_ROWS // 2


@pytest.mark.parametrize("name", ["top_products", "top_products_documents"])
def test_top_products_pushes_down_filters_and_ranks_before_shuffle(
    spark, tiny_shop, name
):
    plan = get_physical_plan(QUERIES[name](spark, tiny_shop))
    assert re.search(r"PushedFilters: \[In\(event_type, \[purchase,view\]\)", plan)
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert "raw_first_purchase" not in plan


def test_document_queries_never_build_friend_arrays(spark, tiny_shop):
    assert "raw_friends" not in get_physical_plan(
        favourites.favourites_from_documents(Shop(spark, tiny_shop).documents)
    )


def test_two_crawlers_in_every_audience_add_no_candidate_pairs(spark, monkeypatch):
    user_ids = [col("id") * 3 + offset for offset in range(3)]
    audiences = (
        spark.range(50_000)
        .select("id", explode(array(lit(-1), lit(-2), *user_ids)))
        .toDF("set", "element")
    )
    duplicate = audiences.filter("set = 0").withColumn("set", lit(-1).cast("bigint"))
    original_fn, candidates = overlap._candidates, []
    monkeypatch.setattr(
        overlap,
        "_candidates",
        lambda *args: candidates.append(original_fn(*args)) or candidates[0],
    )
    assert_rows_equal(
        overlap.find_overlapping_sets(audiences.union(duplicate), 2, Fraction(3, 10)),
        [(-1, 0, 5, 5, 5)],
    )
    assert candidates[0].count() == 1


def test_attribution_avoids_join_explosion_for_high_volume_user(spark):
    ts = lit("2024-01-01").cast("timestamp_ntz") + col("id") * lit(timedelta(seconds=1))
    clicks = spark.range(NUM_ROWS).select(
        expr("string(id)"), lit(client(1)), expr("string(id % 2)"), ts
    )
    purchases = spark.range(NUM_ROWS, 2 * NUM_ROWS).select(
        "id", lit("purchase"), lit(1).cast("bigint"), ts, lit(3)
    )
    credit = attribution.attribute_multi_touch(
        purchases.toDF("row_ord", "event_type", "user_id", "event_time", "price"),
        clicks.toDF(
            "message_id", "client_id", "campaign_type_id", "clicked_first_time_at"
        ),
    )
    common_metrics = (NUM_ROWS, NUM_ROWS / 2, NUM_ROWS * 1.5)
    assert_rows_equal(
        credit,
        [
            (True, "0", *common_metrics, 0, 0),
            (True, "1", *common_metrics, NUM_ROWS, 3 * NUM_ROWS),
        ],
    )
