"""Plans for actor behaviour analytics."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyweir.models import conversion
from tallyweir.operators import audience, identities, journeys, sessions, trends
from tallyweir.operators.sessions import SESSION_GAP
from tallyweir.plans.defaults import FIRST_DAY, TODAY
from tallyweir.sources.inputs import read_input


def active_actors(
    spark: SparkSession,
    sf_dir: str,
    start_date: date = FIRST_DAY,
    end_date: date = TODAY,
) -> DataFrame:
    """Compute exact daily, weekly and four-week active actor counts, and new actors per day."""
    return audience.active_actors(
        read_input(spark, sf_dir, "events_raw"), start_date, end_date
    )


def cohort_retention(
    spark: SparkSession, sf_dir: str, first_week: date = FIRST_DAY, weeks: int = 14
) -> DataFrame:
    """Compute weekly retention, with actors grouped into cohorts by first-seen week."""
    return audience.compute_cohort_retention(
        read_input(spark, sf_dir, "events_raw"), first_week, weeks
    )


def volume_anomalies(
    spark: SparkSession,
    sf_dir: str,
    start_date: date = FIRST_DAY + timedelta(weeks=4),
    end_date: date = TODAY - timedelta(days=1),
) -> DataFrame:
    """Find days when an event type's volume is more than double or less than half its weekday baseline."""
    return trends.detect_volume_anomalies(
        read_input(spark, sf_dir, "events_raw"), start_date, end_date
    )


def actor_sessions(
    spark: SparkSession, sf_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize each actor's events, starting a new session after inactivity longer than `gap`."""
    return sessions.sessionize_events(read_input(spark, sf_dir, "events_raw"), gap)


def event_transitions(
    spark: SparkSession, sf_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute transitions between consecutive event types within sessions."""
    return journeys.event_transitions(read_input(spark, sf_dir, "events_raw"), gap)


def conversion_probability(
    spark: SparkSession, sf_dir: str, goal: str = journeys.PAYMENT_EVENT_TYPE
) -> DataFrame:
    """Estimate the probability that a session reaches `goal` (a payment by default) from each event type."""
    return conversion.conversion_probability(
        read_input(spark, sf_dir, "events_raw"), goal
    )


def signup_funnel(
    spark: SparkSession, sf_dir: str, within: timedelta = timedelta(days=14)
) -> DataFrame:
    """Compute the funnel from new account to workspace, checkout and payment, per sign-up source."""
    return journeys.compute_funnel(
        read_input(spark, sf_dir, "events_raw"), journeys.SIGNUP_STEPS, within
    )


def plan_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each actor's plan history as validity intervals (SCD Type 2)."""
    return journeys.build_attribute_history(
        read_input(spark, sf_dir, "events_raw"), "plan"
    )


def variant_conversion(
    spark: SparkSession, sf_dir: str, control: str = "baseline"
) -> DataFrame:
    """Compare each A/B test variant's payment conversion rate with the control's."""
    return journeys.compute_variant_conversion(
        read_input(spark, sf_dir, "events_raw"), control=control
    )


def stitch_actor_identities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each actor to an identity based on shared devices."""
    return identities.stitch_identities(read_input(spark, sf_dir, "events_raw"))
