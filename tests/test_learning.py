"""Evaluate models on held-out data or simulated effects, and check for data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from shopreach.learning import queries, segments
from shopreach.learning.recommender import CategoryAffinityModel
from shopreach.schemas import MESSAGE_TIMESTAMP_COLUMNS
from shopreach.session import changed_settings
from shopreach.sources.csv_files import read_csv
from shopreach.sources.publishing import resolve_current_path
from tests import shops
from tests.support import assert_rows_equal, expected_records, make_df

CUTOFF = datetime(2024, 6, 1)


def split_interactions_by_cutoff(data_dir):
    """Return each user's viewed or purchased products, split into before and on or after the cutoff."""
    before, after = defaultdict(set), defaultdict(set)
    for e in expected_records("event_rows", data_dir):
        if e.event_type in ("view", "purchase") and None not in (
            e.user_id,
            e.product_id,
            e.event_time,
        ):
            (before if e.event_time < CUTOFF else after)[e.user_id].add(e.product_id)
    return before, after


def as_lists(recommendations):
    recs_by_user = defaultdict(list)
    for row in sorted(recommendations.collect()):
        recs_by_user[row.user_id].append(row)
    return recs_by_user


def test_recommendations_have_top_scores_and_beat_popularity_baseline(
    spark, sample_shop, tmp_path
):
    recs_by_user = as_lists(
        queries.learned_product_recommendations(spark, sample_shop, str(tmp_path))
    )
    seen, holdout = split_interactions_by_cutoff(sample_shop)
    popularity = Counter(product for products in seen.values() for product in products)

    model = CategoryAffinityModel.load(
        spark, f"{resolve_current_path(spark, str(tmp_path))}/model"
    )
    category_products = defaultdict(list)
    scores = defaultdict(Counter)
    for row in model.shelves.collect():
        category_products[row.shelf].append(row.product_id)
    for affinity in model.tastes.collect():
        scores[affinity.user_id] |= {
            p: affinity.strength * popularity[p]
            for p in set(category_products[affinity.shelf]) - seen[affinity.user_id]
        }
    assert recs_by_user.keys() == seen.keys()
    for user, rows in recs_by_user.items():
        assert [row.score for row in rows] == pytest.approx(
            [score for _, score in scores[user].most_common(5)]
        )

    popular = sorted(popularity, key=lambda product: (-popularity[product], product))
    relevant_by_user = {
        user: new
        for user in seen
        if (new := holdout[user] & popularity.keys() - seen[user])
    }
    hits = sum(
        any(row.product_id in new for row in recs_by_user[user])
        for user, new in relevant_by_user.items()
    )
    baseline = sum(
        not new.isdisjoint([p for p in popular if p not in seen[user]][:5])
        for user, new in relevant_by_user.items()
    )
    assert hits > 2 * baseline
    reported = read_csv(
        spark, f"{resolve_current_path(spark, str(tmp_path))}/evaluation"
    ).select("model", "tested_users", "hits")
    assert_rows_equal(
        reported,
        [
            (name, str(len(relevant_by_user)), str(n))
            for name, n in (("taste", hits), ("popularity", baseline))
        ],
    )


def test_recommendations_are_unseen_complete_and_ignore_holdout_events(
    spark, odd_shop, tmp_path
):
    recommendations = queries.learned_product_recommendations(spark, odd_shop)
    recs_by_user, (seen, _) = as_lists(recommendations), split_interactions_by_cutoff(
        odd_shop
    )
    for user, seen_products in seen.items():
        unseen = set().union(*seen.values()) - seen_products
        assert [row.list_position for row in recs_by_user[user]] == list(
            range(1, min(5, len(unseen)) + 1)
        )
        assert len({row.product_id for row in recs_by_user[user]} & unseen) == len(
            recs_by_user[user]
        )

    train_ids = {
        e.row_ord
        for e in expected_records("event_rows", odd_shop)
        if e.event_time and e.event_time < CUTOFF
    }
    train_events = [
        row
        for row in shops.make_edge_case_exports()["raw_events"]
        if row["row_ord"] in train_ids
    ]
    train_only_dir = shops.write_shop(tmp_path, {"raw_events": train_events})
    assert_rows_equal(
        queries.learned_product_recommendations(spark, train_only_dir), recommendations
    )


def area_under_roc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_propensity_is_calibrated_and_beats_campaign_type_baseline(
    spark, large_sample_shop, tmp_path
):
    scored = queries.message_purchase_propensity(
        spark, large_sample_shop, str(tmp_path)
    ).toPandas()
    messages = pd.DataFrame(expected_records("first_messages", large_sample_shop))
    messages = messages.assign(
        label=messages.purchased_at.notna(),
        kind=messages.campaign_type_id.str.split("_").str[0],
    )
    training = messages[messages.sent_at < CUTOFF]
    holdout = messages[messages.sent_at >= CUTOFF]
    assert sorted(scored.message_id) == sorted(holdout.message_id)

    holdout = holdout.merge(scored, on="message_id")
    baseline_scores = holdout.kind.map(training.groupby("kind").label.mean()).fillna(
        training.label.mean()
    )
    aucs = [
        area_under_roc(holdout.label, holdout.probability),
        area_under_roc(holdout.label, baseline_scores),
    ]
    assert (
        holdout.purchased.equals(holdout.label)
        and holdout.probability.between(0, 1).all()
    )
    assert aucs[0] > aucs[1] + 0.03
    assert holdout.probability.mean() == pytest.approx(holdout.label.mean(), rel=0.2)
    reported = sorted(
        read_csv(
            spark, f"{resolve_current_path(spark, str(tmp_path))}/evaluation"
        ).collect()
    )
    assert [float(row.area_under_roc) for row in reported] == pytest.approx(
        aucs, abs=0.005
    )


def test_propensity_has_no_leakage_from_holdout_outcomes(spark, odd_shop, tmp_path):
    holdout_ids = {
        m.row_ord
        for m in expected_records("message_rows", odd_shop)
        if m.sent_at and m.sent_at >= CUTOFF
    }
    outcomes = dict.fromkeys([*MESSAGE_TIMESTAMP_COLUMNS[1:], "platform"], "2024-07-01")
    exports = shops.make_edge_case_exports()
    exports["raw_messages"] = [
        row | outcomes if row["row_ord"] in holdout_ids else row
        for row in exports["raw_messages"]
    ]
    exports["raw_first_purchase"] += [
        row | {"first_purchase_date": "2024-06-01"} for row in exports["raw_messages"]
    ]
    original, altered = (
        dict(
            queries.message_purchase_propensity(spark, data_dir)
            .drop("purchased")
            .collect()
        )
        for data_dir in (odd_shop, shops.write_shop(tmp_path, exports))
    )
    assert altered == pytest.approx(original, abs=1e-6)


def compute_inertia(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def best_kmeans_inertia(points, n_init=30):
    def run_kmeans(seed):
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), 6, replace=False
        )
        for _ in range(50):
            labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
            centroids = np.array(
                [points[labels == label].mean(0) for label in set(labels)]
            )
        return compute_inertia(points, labels)

    return min(map(run_kmeans, range(n_init)))


def test_segments_have_low_inertia_and_are_deterministic_and_reusable(
    spark, sample_shop, tmp_path
):
    rows = queries.shopper_segments(spark, sample_shop, str(tmp_path)).collect()
    table = np.array(rows)
    points = np.log1p(table[:, 1:5])
    assert set(table[:, 5]) == set(range(6))
    assert compute_inertia(points, table[:, 5]) < 1.08 * best_kmeans_inertia(points)
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert_rows_equal(queries.shopper_segments(spark, sample_shop), rows)

    new_users = make_df(
        spark, list(segments.COUNT_COLUMNS), [(0, 0, 0, 1), (900, 200, 90, 100)]
    )
    assigned = segments.assign(
        new_users, spark.read.parquet(resolve_current_path(spark, str(tmp_path)))
    )
    assert [row.segment for row in assigned.collect()] == [0, 5]


def test_segment_features_count_all_user_events(spark, odd_shop):
    event_counts = defaultdict(Counter)
    active_days = defaultdict(set)
    for event in expected_records("event_rows", odd_shop):
        event_counts[event.user_id][event.event_type] += 1
        active_days[event.user_id] |= (
            {event.event_time.date()} if event.event_time else set()
        )
    expected = [
        (user, c["view"], c["cart"], c["purchase"], len(active_days[user]))
        for user, c in event_counts.items()
        if user
    ]
    assert_rows_equal(
        queries.shopper_segments(spark, odd_shop).drop("segment"), expected
    )


def test_uplift_recovers_simulated_effect_and_controls_for_selection_bias(
    spark, tmp_path
):
    """Campaign 1 causes purchases. Campaign 2 has no effect but mostly targets frequent buyers."""
    rng = random.Random(11)
    exports = defaultdict(
        list,
        raw_campaigns=[
            {"id": campaign_id, "campaign_type": "bulk"} for campaign_id in (1, 2)
        ],
    )
    true_effect = 0

    def add_purchase(user, time):
        exports["raw_events"].append(
            {"user_id": user, "event_type": "purchase", "event_time": str(time)}
        )

    def add_message(user, campaign_id, time):
        message = {
            "client_id": shops.client(user),
            "campaign_id": campaign_id,
            "message_type": "bulk",
            "sent_at": str(time),
        }
        exports["raw_messages"].append(message)

    for user in range(1, 3001):
        is_frequent_buyer = user <= 600
        first_purchase = "2023-01-01" if is_frequent_buyer else None
        exports["raw_first_purchase"].append(
            {"client_id": shops.client(user), "first_purchase_date": first_purchase}
        )
        for day in range(100):
            if rng.random() < (0.1 if is_frequent_buyer else 0.003):
                add_purchase(user, datetime(2024, 1, 1, 18) + timedelta(days=day))
        if rng.random() < 0.3:
            add_message(user, 1, datetime(2024, 3, 20, 9))
            if rng.random() < 0.3:
                add_purchase(user, datetime(2024, 3, 21))
                true_effect += 1
        if rng.random() < (0.7 if is_frequent_buyer else 0.05):
            add_message(user, 2, datetime(2024, 1, 31, 9) + timedelta(days=user % 3))

    data_dir = shops.write_shop(
        tmp_path, {name: shops.with_row_order(rows) for name, rows in exports.items()}
    )
    effective, targeted = sorted(queries.campaign_uplift(spark, data_dir).collect())
    assert (
        abs(effective.extra_purchases - true_effect)
        < 3 * effective.standard_error
        < true_effect / 4
    )
    assert (
        abs(targeted.extra_purchases)
        < 3 * targeted.standard_error
        < targeted.purchases / 2
    )


def test_uplift_matches_manual_calculation(spark, tmp_path):
    """One treated user makes two purchases; the three control users make two in total that week."""
    users = [{"client_id": shops.client(user)} for user in (1, 2, 3, 4)]
    message = {
        "campaign_id": 1,
        "message_type": "bulk",
        "sent_at": "2024-03-05 09:00:00",
    }
    purchases = [
        (1, "2024-03-05 08:00:00"),
        (1, "2024-03-06"),
        (1, "2024-03-06"),
        (2, "2024-03-11"),
        (3, "2024-03-12"),
    ]
    exports = {
        "raw_campaigns": [
            {"id": campaign_id, "campaign_type": "bulk", "channel": "sms"}
            for campaign_id in (1, 2)
        ],
        "raw_messages": [
            users[0] | message,
            *(user | message | {"campaign_id": 2} for user in users),
        ],
        "raw_events": [
            {"user_id": user, "event_type": "purchase", "event_time": time}
            for user, time in purchases
        ],
    }
    data_dir = shops.write_shop(
        tmp_path, {name: shops.with_row_order(rows) for name, rows in exports.items()}
    )
    std_error = math.sqrt(np.var([2, 1, 1, 0], ddof=1) * (1 + 1 / 3))
    assert_rows_equal(
        queries.campaign_uplift(spark, data_dir),
        [
            ("bulk_1", "sms", 1, 1, 2, 2 / 3, 4 / 3, std_error, 2.0),
            ("bulk_2", "sms", 4, 0, 0, None, None, None, None),
        ],
    )


def test_uplift_uses_same_window_for_treatment_and_control(spark, tmp_path):
    """All users purchase just before the send and on either side of the 7-day window's end. Half are treated."""
    users = range(1, 201)
    times = ["2024-03-05 10:00:00", "2024-03-12 10:00:00", "2024-03-12 19:00:00"]
    message = {
        "campaign_id": 1,
        "message_type": "bulk",
        "sent_at": "2024-03-05 18:00:00",
    }
    exports = {
        "raw_campaigns": [{"id": 1, "campaign_type": "bulk", "channel": "sms"}],
        "raw_first_purchase": [{"client_id": shops.client(user)} for user in users],
        "raw_messages": [
            message | {"client_id": shops.client(user)} for user in users[:100]
        ],
        "raw_events": [
            {"user_id": user, "event_type": "purchase", "event_time": time}
            for user in users
            for i, time in enumerate(times)
            for _ in range(2**i)
        ],
    }
    data_dir = shops.write_shop(
        tmp_path, {name: shops.with_row_order(rows) for name, rows in exports.items()}
    )
    assert_rows_equal(
        queries.campaign_uplift(spark, data_dir),
        [("bulk_1", "sms", 100, 100, 200, 200.0, 0.0, 0.0, 0.0)],
    )
