"""User journey analysis: event transitions, funnels, attribute history and A/B tests."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from tallyweir.functions.text import null_if_empty
from tallyweir.functions.times import to_micros, micros_between
from tallyweir.operators.attributes import with_string_attributes
from tallyweir.operators.sessions import SESSION_GAP
from tallyweir.operators.skew import order_within_groups, with_group_aggregate
from tallyweir.session import materialize

CHECKOUT_EVENT_TYPE = "checkout_started"
PAYMENT_EVENT_TYPE = "invoice_paid"

# Maps output column to event type for each funnel step from sign-up to payment.
SIGNUP_STEPS = MappingProxyType(
    {
        "accounts": "account_created",
        "workspaces": "workspace_created",
        "checkouts": CHECKOUT_EVENT_TYPE,
        "payments": PAYMENT_EVENT_TYPE,
    }
)


def pair_consecutive_events(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each distinct event's actor, its type as `from_type`, and the session's next type or null as `to_type`."""
    actor_events = events.select("actor_id", "timestamp", "id", "event_type")
    ordered = order_within_groups(
        actor_events, ["actor_id"], ["timestamp", "id"], distinct=True, sized_by=events
    )
    in_session = micros_between("timestamp", "next.timestamp") <= to_micros(gap)
    return ordered.with_next("next", "timestamp", "event_type").rows.select(
        "actor_id",
        col("event_type").alias("from_type"),
        when(in_session, col("next.event_type")).alias("to_type"),
    )


def event_transitions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count in-session transitions and distinct actors per event type pair, with its share of the `from_type` total."""
    transition_counts = (
        pair_consecutive_events(events, gap)
        .where(col("to_type").isNotNull())
        .groupBy("from_type", "to_type")
        .agg(
            count("*").alias("transitions"), count_distinct("actor_id").alias("actors")
        )
    )
    with_totals = with_group_aggregate(
        transition_counts, ["from_type"], "leaving", F.sum("transitions")
    )
    return with_totals.withColumn("share", col("transitions") / col("leaving")).drop(
        "leaving"
    )


def compute_funnel(
    events: DataFrame,
    steps: Mapping[str, str] = SIGNUP_STEPS,
    conversion_window: timedelta = timedelta(days=14),
) -> DataFrame:
    """Count the actors who reach each funnel step, grouped by the source of their first step.

    `steps` maps output columns to distinct event types. Each step must occur at or after the
    previous one, and within `conversion_window` of the actor's earliest first step. All steps are
    evaluated in a single time-ordered pass.
    """
    event_types = list(steps.values())
    step = array_position(lit(event_types), col("event_type")).alias("step")
    # Only the first step needs its ID and source. Nulling them lets resent later steps be dropped as exact duplicates.
    first_step_cols = (
        when(col("event_type") == event_types[0], col(name)).alias(name)
        for name in ("id", "source")
    )
    funnel_events = events.where(col("event_type").isin(event_types)).select(
        "actor_id", "timestamp", step, *first_step_cols
    )
    ordered = order_within_groups(
        funnel_events,
        ["actor_id"],
        ["timestamp", "step", "id"],
        distinct=True,
        sized_by=funnel_events,
    )

    # Each step's column is null until the actor reaches that step, then holds the actor's funnel entry event.
    entry_event = struct("timestamp", "id", "source")
    for step_number, name in enumerate(steps, start=1):
        in_window = micros_between(entry_event["timestamp"], "timestamp") <= to_micros(
            conversion_window
        )
        ordered = ordered.with_running_min(
            name, when((col("step") == step_number) & in_window, entry_event)
        )
        entry_event = col(name)
    actors = ordered.rows.groupBy("actor_id").agg(
        *(F.min(f"{name}.source").alias(name) for name in steps)
    )
    source = col(next(iter(steps)))
    return (
        actors.where(source.isNotNull())
        .groupBy(source.alias("source"))
        .agg(*(count(name).alias(name) for name in steps))
    )


def build_attribute_history(events: DataFrame, key: str = "plan") -> DataFrame:
    """Build a per-actor SCD Type 2 history of a string attribute. The current version has a null `valid_to`."""
    attribute_events = (
        with_string_attributes(events, key)
        .where(col(key) != "")
        .select("actor_id", "timestamp", "id", key)
    )
    is_period_end = ~col(key).eqNullSafe(col("next")[key])
    with_periods = (
        order_within_groups(
            attribute_events,
            ["actor_id"],
            ["timestamp", "id"],
            distinct=True,
            sized_by=events,
        )
        .with_next("next", "timestamp", key)
        .with_running_sum("periods_ended", is_period_end.cast("long"))
        .rows
    )
    version = col("periods_ended") + (~is_period_end).cast("long")
    return with_periods.groupBy("actor_id", version.alias("version"), key).agg(
        F.min("timestamp").alias("valid_from"),
        F.max(when(is_period_end, col("next.timestamp"))).alias("valid_to"),
        count("*").alias("events"),
    )


def compute_variant_conversion(
    events: DataFrame,
    key: str = "ab_variant",
    goal: str = PAYMENT_EVENT_TYPE,
    control: str = "baseline",
) -> DataFrame:
    """Compute each variant's conversion rate and its ratio to the control's rate.

    Actors are attributed to the variant of their first exposure; `crossed` counts those exposed to several.
    """
    variant = col("variant")
    is_goal = col("event_type") == goal
    with_variant = with_string_attributes(events, key).withColumn(
        "variant", null_if_empty(key)
    )
    actors = (
        with_variant.where(variant.isNotNull() | is_goal)
        .groupBy("actor_id")
        .agg(
            F.min(
                when(variant.isNotNull(), struct("timestamp", "id", "variant"))
            ).alias("exposure"),
            (F.min(variant) != F.max(variant)).alias("crossed"),
            F.max(when(is_goal, col("timestamp"))).alias("last_goal"),
        )
    )
    variant_stats = materialize(
        actors.where(col("exposure").isNotNull())
        .groupBy(col("exposure.variant").alias("variant"))
        .agg(
            count("*").alias("actors"),
            count_if(col("last_goal") >= col("exposure.timestamp")).alias("converted"),
            count_if("crossed").alias("crossed"),
        )
        .withColumn("rate", col("converted") / col("actors"))
    )
    control_rate = variant_stats.where(variant == control).agg(F.max("rate")).scalar()
    return variant_stats.withColumn("rate_ratio", try_divide("rate", control_rate))
