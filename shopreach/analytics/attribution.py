"""Attribution of user shop activity to marketing messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    try_divide,
    when,
)

from shopreach.functions.identifiers import extract_user_id
from shopreach.functions.measures import sum_prices, total
from shopreach.functions.times import epoch_micros, span_micros
from shopreach.operators.temporal import (
    asof_join,
    merge_intervals,
    forward_range_anti_join,
    asof_cumulative_sums,
)
from shopreach.schemas import CAMPAIGN, CART, PURCHASE, REMOVE_FROM_CART, ROW_ORDER
from shopreach.sources.scratch import materialize

# Sum shares as decimals to avoid losing precision when subtracting large cumulative sums.
_SHARE_TYPE = "decimal(38,15)"


def get_first_clicks(messages: DataFrame) -> DataFrame:
    """Return each message's first click with its user and campaign, dropping null click times, users or message ids."""
    return messages.select(
        extract_user_id().alias("user_id"),
        col("clicked_first_time_at").alias("clicked_at"),
        "message_id",
        "campaign_type_id",
    ).dropna(subset=["clicked_at", "user_id", "message_id"])


def attribute_last_click(
    actions: DataFrame, messages: DataFrame, window: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return every purchase with the message its buyer last clicked in the preceding ``window``, if any.

    ``messages`` must have one row per message. Ties on click time go to the smallest message id.
    """
    purchases = actions.filter(col("event_type") == PURCHASE).select(
        ROW_ORDER, "user_id", "price", "event_time"
    )
    attributed = asof_join(
        purchases,
        get_first_clicks(messages),
        ["user_id"],
        "event_time",
        "clicked_at",
        window,
    )
    return attributed.select(
        ROW_ORDER, "user_id", "price", "message_id", "campaign_type_id", "clicked_at"
    )


def aggregate_campaign_revenue(attributed_purchases: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`attribute_last_click` by campaign. Unattributed purchases have a null key."""
    return attributed_purchases.groupBy("campaign_type_id").agg(
        count("*").alias("purchases"),
        count_distinct("user_id").alias("buyers"),
        sum_prices("price").alias("revenue"),
    )


def _build_span_boundaries(spans: DataFrame, window: timedelta) -> DataFrame:
    """Explode each click span into two rows: one just before ``first`` and a ``closing`` one at ``last + window``."""
    is_closing = col("closing")
    end = epoch_micros(col("last")) + span_micros(window)
    start = epoch_micros(col("first")) - 1
    boundaries = spans.withColumn("closing", explode(lit([False, True])))
    return boundaries.withColumn(
        "instant", when(is_closing, end).otherwise(start)
    ).drop("first", "last")


def _compute_linear_credit(
    actions: DataFrame, clicks: DataFrame, window: timedelta
) -> DataFrame:
    """Compute each campaign's touched purchases and its linear attribution share of purchases and revenue.

    Cumulative sums avoid a range join of clicks to purchases. A click span's credit is the difference between the
    user's cumulative sums at its boundaries, and a purchase's touch count is the running count of open windows.
    """

    def apply_boundary_sign(value: Column) -> Column:
        return when(col("closing"), value).otherwise(-value)

    click_spans = clicks.select(
        "user_id",
        CAMPAIGN,
        *(col("clicked_at").alias(bound) for bound in ("first", "last")),
    )
    touch_deltas = _build_span_boundaries(click_spans, window).select(
        "user_id", col("instant") + 1, -apply_boundary_sign(lit(1))
    )
    orders = (
        actions.filter(col("event_type") == PURCHASE)
        .groupBy("user_id", epoch_micros(col("event_time")).alias("instant"))
        .agg(count("*").alias("purchases"), sum_prices("price").alias("revenue"))
    )
    orders_with_touches = asof_cumulative_sums(
        orders,
        touch_deltas.toDF("user_id", "instant", "touches"),
        ["user_id"],
        "instant",
    )
    shares = {
        f"shared_{name}": try_divide(col(name).cast("double"), "touches").cast(
            _SHARE_TYPE
        )
        for name in ("purchases", "revenue")
    }
    order_shares = orders_with_touches.withColumns(shares).drop("revenue", "touches")

    merged_spans = merge_intervals(
        click_spans,
        ["user_id", CAMPAIGN],
        "first",
        "last",
        window + timedelta(microseconds=1),
        [],
    )
    spans = click_spans.withColumn("run", lit(False)).unionByName(
        merged_spans.withColumn("run", lit(True))
    )
    return (
        asof_cumulative_sums(
            _build_span_boundaries(spans, window), order_shares, ["user_id"], "instant"
        )
        .groupBy(CAMPAIGN)
        .agg(
            F.sum(when(col("run"), apply_boundary_sign(col("purchases")))).alias(
                "touched_purchases"
            ),
            *(
                F.sum(when(~col("run"), apply_boundary_sign(col(name))))
                .cast("double")
                .alias(name)
                for name in shares
            ),
        )
        .filter(col("touched_purchases") > 0)
    )


def attribute_multi_touch(
    actions: DataFrame, messages: DataFrame, window: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute campaign credit by splitting each purchase equally among all clicks in the preceding ``window``.

    Last-click credit is included for comparison. Purchases without a click form one row with ``attributed`` false,
    so both models sum to total purchases and revenue. ``messages`` must have one row per message.
    """
    clicked = messages.select(
        "message_id", "client_id", CAMPAIGN, "clicked_first_time_at"
    )
    clicked = materialize(clicked.filter(isnotnull("clicked_first_time_at")))
    is_attributed = isnotnull("message_id")
    price = col("price")
    last_click_credit = attribute_last_click(actions, clicked, window).select(
        is_attributed.alias("attributed"),
        CAMPAIGN,
        when(~is_attributed, 1.0).alias("shared_purchases"),
        when(~is_attributed, price.cast("double")).alias("shared_revenue"),
        lit(1).alias("last_click_purchases"),
        price,
    )
    linear_credit = _compute_linear_credit(
        actions, get_first_clicks(clicked), window
    ).withColumn("attributed", lit(True))
    sum_cols = (
        "touched_purchases",
        "shared_purchases",
        "shared_revenue",
        "last_click_purchases",
    )
    return (
        last_click_credit.unionByName(linear_credit, allowMissingColumns=True)
        .groupBy("attributed", CAMPAIGN)
        .agg(
            *(total(name).alias(name) for name in sum_cols),
            sum_prices(price).alias("last_click_revenue"),
        )
    )


def find_abandoned_cart_items(
    actions: DataFrame, reminders: DataFrame, window: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return cart events whose product the user neither purchased nor removed within ``window``.

    ``reminded_at`` is the send time of the user's first message in ``reminders`` within that window.
    """
    join_keys = ["user_id", "product_id"]
    valid_actions = actions.filter(isnotnull("user_id") & isnotnull("product_id"))
    cart_events = (
        valid_actions.filter(col("event_type") == CART)
        .select(ROW_ORDER, *join_keys, col("event_time").alias("carted_at"), "price")
        .filter(isnotnull("carted_at"))
    )
    purchases_and_removals = valid_actions.filter(
        col("event_type").isin(PURCHASE, REMOVE_FROM_CART)
    )
    abandoned = materialize(
        forward_range_anti_join(
            cart_events,
            purchases_and_removals,
            join_keys,
            "carted_at",
            "event_time",
            window,
        )
    )
    reminder_sends = reminders.select(
        extract_user_id().alias("user_id"), col("sent_at").alias("reminded_at")
    )
    return asof_join(
        abandoned,
        reminder_sends,
        ["user_id"],
        "carted_at",
        "reminded_at",
        window,
        forward=True,
    )
