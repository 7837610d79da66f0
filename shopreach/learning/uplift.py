"""Estimate a campaign's incremental purchases by comparing its recipients with similar non-recipients.

Users are stratified at the start of each month by whether they have purchased before and by their event, purchase
and message counts in the previous month. Each recipient is compared with all non-recipients in their stratum over
the same window, which controls for seasonality, observed purchase propensity and other campaigns. It cannot control
for unobserved confounders. Uplift is overestimated for campaigns triggered by a user's recent behaviour, and may be
for any campaign in the first month of the data, when there is no activity history to stratify on.

Recipients are never joined pairwise to non-recipients. Running totals give each stratum's purchases in the window
starting at any minute. A campaign's control group is those totals minus the users it messaged around that time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    create_map,
    explode,
    floor,
    isnotnull,
    lit,
    nullif,
    sequence,
    sqrt,
    stack,
    try_divide,
    when,
)

from shopreach.functions.identifiers import extract_user_id
from shopreach.functions.measures import false_if_null, total
from shopreach.functions.times import epoch_micros, month_index, span_micros
from shopreach.operators.joins import filter_known_keys, skew_join
from shopreach.operators.tiles import salted_join
from shopreach.schemas import CAMPAIGN, PURCHASE
from shopreach.sources.scratch import ScratchFolder, materialize

# Thresholds for binning a user's previous-month counts into activity bands.
BAND_LOWER_BOUNDS = {
    "events": (1, 4, 16, 64),
    "purchases": (1, 3, 10),
    "messages": (1, 2, 4, 8, 16),
}

STRATUM_KEYS = ["month", "was_customer", "bands"]
USER_MONTH_KEYS = ["user_id", "month"]

_INACTIVE_BANDS = "/".join("0" for _ in BAND_LOWER_BOUNDS)
_MINUTE = timedelta(minutes=1)


def _epoch_minute(timestamp: Column) -> Column:
    return floor(
        epoch_micros(timestamp).cast("decimal(20,0)") / span_micros(_MINUTE)
    ).cast("bigint")


def _explode_month_range(start: Column, end: Column) -> Column:
    return explode(sequence(month_index(start), month_index(end))).alias("month")


def _compute_activity_bands(actions: DataFrame, first_sends: DataFrame) -> DataFrame:
    """Compute activity ``bands`` per user and ``month``, for users with events or messages in the previous month."""
    purchase_flag = when(col("event_type") == PURCHASE, 1).alias("purchases")
    shop_events = actions.select(
        "user_id",
        col("event_time").alias("time"),
        lit(1).alias("events"),
        purchase_flag,
    )
    message_events = first_sends.select(
        "user_id", col("sent_at").alias("time"), lit(1).alias("messages")
    )
    bands = (
        sum((count(name) >= bound).cast("int") for bound in bounds)
        for name, bounds in BAND_LOWER_BOUNDS.items()
    )
    return (
        shop_events.unionByName(message_events, allowMissingColumns=True)
        .groupBy("user_id", (month_index(col("time")) + 1).alias("month"))
        .agg(concat_ws("/", *bands).alias("bands"))
        .dropna()
    )


def _add_customer_flag(df: DataFrame, users: DataFrame) -> DataFrame:
    was_customer = false_if_null(month_index(col("first_purchase_date")) < col("month"))
    return (
        skew_join(df, users, ["user_id"])
        .withColumn("was_customer", was_customer)
        .drop("first_purchase_date")
    )


def _compute_stratum_sizes(
    users: DataFrame, activity: DataFrame, months: DataFrame
) -> DataFrame:
    """Count ``all_users`` per stratum by treating every user as inactive, then moving active users to their bands.

    The unpartitioned windows process only one row per month.
    """
    first_customer_month = (month_index(col("first_purchase_date")) + 1).alias("month")
    cohorts = users.select(first_customer_month, lit(1).alias("users")).unionByName(
        months, allowMissingColumns=True
    )
    customer_count = F.sum(when(isnotnull("month"), col("users"))).over(
        Window.orderBy("month")
    )
    non_customer_count = F.sum("users").over(Window.partitionBy()) - customer_count
    inactive_counts = (
        cohorts.groupBy("month")
        .agg(total("users").alias("users"))
        .select(
            "month",
            create_map(lit(True), customer_count, lit(False), non_customer_count).alias(
                "users"
            ),
        )
        .select(
            "month",
            lit(_INACTIVE_BANDS).alias("bands"),
            explode("users").alias("was_customer", "users"),
        )
    )
    band_deltas = stack(
        lit(2), col("bands"), lit(1), lit(_INACTIVE_BANDS), lit(-1)
    ).alias("bands", "users")
    adjustments = _add_customer_flag(activity, users).select(
        "month", "was_customer", band_deltas
    )
    return (
        inactive_counts.unionByName(adjustments)
        .groupBy(STRATUM_KEYS)
        .agg(F.sum("users").alias("all_users"))
    )


def _compute_purchase_deltas(actions: DataFrame, window: timedelta) -> DataFrame:
    """Compute the deltas of each user's sliding-window purchase count and its square, by window start ``minute``."""
    event_time = col("event_time")
    purchases = actions.filter((col("event_type") == PURCHASE) & event_time.isNotNull())
    entry_minute = _epoch_minute(event_time) - window // _MINUTE + 1
    exit_minute = _epoch_minute(event_time) + 1
    deltas = (
        purchases.select(
            "user_id",
            event_time,
            _explode_month_range(event_time - lit(window + _MINUTE), event_time),
        )
        .select(
            *USER_MONTH_KEYS,
            stack(lit(2), entry_minute, lit(1), exit_minute, lit(-1)).alias(
                "minute", "sum"
            ),
        )
        .groupBy(*USER_MONTH_KEYS, "minute")
        .agg(F.sum("sum").alias("sum"))
    )
    running_total = F.sum("sum").over(
        Window.partitionBy(USER_MONTH_KEYS).orderBy("minute")
    )
    return deltas.withColumn(
        "squares", running_total**2 - (running_total - col("sum")) ** 2
    )


def _add_window_purchases(
    df: DataFrame, deltas: DataFrame, keys: list[str], prefix: str
) -> DataFrame:
    """Add the sum and sum of squares of user purchase counts per ``keys``, for the window starting at ``minute``.

    The keys include the month, so its number of minutes bounds the rows a task scans.
    """
    join_keys = [*keys, "minute"]
    running_window = Window.partitionBy(keys).orderBy("minute")
    timeline = deltas.unionByName(
        df.select(join_keys), allowMissingColumns=True
    ).groupBy(join_keys)
    minute_deltas = timeline.agg(
        *(total(name).alias(name) for name in ("sum", "squares"))
    )
    totals = minute_deltas.select(
        *join_keys,
        *(
            F.sum(name).over(running_window).alias(f"{prefix}_{name}")
            for name in ("sum", "squares")
        ),
    )
    return skew_join(df, totals, join_keys)


def _build_comparison_cells(
    recipients: DataFrame,
    exposed: DataFrame,
    deltas: DataFrame,
    stratum_sizes: DataFrame,
    scratch: ScratchFolder,
) -> DataFrame:
    """Compute treatment (``own_*``) and control (``other_*``) statistics per campaign, stratum and minute."""
    group_keys = [CAMPAIGN, *STRATUM_KEYS]
    treatment_stats = (
        _add_window_purchases(recipients, deltas, USER_MONTH_KEYS, "own")
        .groupBy(*group_keys, "minute")
        .agg(
            count("*").alias("own_users"),
            *(F.sum(name).alias(name) for name in ("own_sum", "own_squares")),
        )
    )
    with_totals = scratch.save(
        _add_window_purchases(
            scratch.save(treatment_stats), deltas, STRATUM_KEYS, "all"
        )
    )
    exposed_deltas = salted_join(
        exposed.select(CAMPAIGN, *USER_MONTH_KEYS), deltas, USER_MONTH_KEYS
    )
    cells = skew_join(
        _add_window_purchases(with_totals, exposed_deltas, group_keys, "reached"),
        stratum_sizes,
        STRATUM_KEYS,
    )
    for df, name in ((exposed, "reached_users"), (recipients, "alike_recipients")):
        cells = skew_join(
            cells, df.groupBy(group_keys).agg(count("*").alias(name)), group_keys
        )
    return cells.withColumns(
        {
            f"other_{name}": col(f"all_{name}") - col(f"reached_{name}")
            for name in ("users", "sum", "squares")
        }
    )


def _aggregate_estimates(cells: DataFrame) -> DataFrame:
    """Aggregate cells per campaign, excluding those with no control users from the estimate."""
    treatment_size = col("own_users")
    control_size = nullif("other_users", lit(0))
    total_size = treatment_size + control_size
    mean = (col("own_sum") + col("other_sum")) / total_size
    variance = (col("own_squares") + col("other_squares") - total_size * mean**2) / (
        total_size - 1
    )
    purchases = total(when(control_size.isNotNull(), col("own_sum")))
    expected = F.sum(col("other_sum") / control_size * treatment_size)
    return cells.groupBy(CAMPAIGN).agg(
        F.sum(treatment_size).alias("recipients"),
        total(when(control_size.isNotNull(), treatment_size)).alias(
            "compared_recipients"
        ),
        purchases.alias("purchases"),
        expected.alias("expected_purchases"),
        (purchases - expected).alias("extra_purchases"),
        sqrt(
            F.abs(
                F.sum(
                    variance
                    * treatment_size
                    * (1 + col("alike_recipients") / control_size)
                )
            )
        ).alias("standard_error"),
        try_divide(purchases - expected, expected).alias("relative_uplift"),
    )


def estimate_uplift(
    messages: DataFrame,
    actions: DataFrame,
    campaigns: DataFrame,
    users: DataFrame,
    days: int = 7,
) -> DataFrame:
    """Estimate each listed campaign's uplift in shop purchases within ``days`` of a recipient's first message.

    The window starts at the send time, rounded up to a whole minute. ``users`` holds every known user with their
    ``first_purchase_date``, if any. In the result, ``expected_purchases`` is control purchases scaled to the treatment
    group size, ``extra_purchases`` is the difference, and ``standard_error`` assumes the null hypothesis of no effect.
    """
    window = timedelta(days=days)
    sent_at = col("sent_at")
    with ScratchFolder(messages.sparkSession) as scratch:
        users = scratch.save(users.select("user_id", "first_purchase_date"))
        sends = scratch.save(
            messages.select(
                CAMPAIGN, extract_user_id().alias("user_id"), sent_at
            ).dropna()
        )
        first_sends = sends.groupBy(CAMPAIGN, "user_id").agg(
            F.min(sent_at).alias("sent_at")
        )
        activity = scratch.save(_compute_activity_bands(actions, first_sends))

        def assign_strata(df: DataFrame) -> DataFrame:
            with_bands = skew_join(df, activity, USER_MONTH_KEYS, "left").fillna(
                {"bands": _INACTIVE_BANDS}
            )
            return scratch.save(_add_customer_flag(with_bands, users))

        window_start = {
            "month": month_index(sent_at),
            "minute": _epoch_minute(sent_at - lit(timedelta.resolution)) + 1,
        }
        recipients = assign_strata(
            filter_known_keys(first_sends, CAMPAIGN, campaigns, CAMPAIGN).withColumns(
                window_start
            )
        )
        affected_months = _explode_month_range(
            sent_at - lit(window), sent_at + lit(window)
        )
        exposed = assign_strata(
            sends.select(CAMPAIGN, "user_id", affected_months).distinct()
        )
        stratum_sizes = _compute_stratum_sizes(
            users, activity, recipients.select("month")
        )
        cells = _build_comparison_cells(
            recipients,
            exposed,
            assign_strata(_compute_purchase_deltas(actions, window)),
            stratum_sizes,
            scratch,
        )
        return materialize(
            campaigns.select(CAMPAIGN, "channel").join(
                _aggregate_estimates(cells), CAMPAIGN
            )
        )
