"""Queue worker that recovers a crashed consumer's pending messages, stores new messages and updates the rollup."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyweir.functions.times import Clock, as_utc, utc_now
from tallyweir.jobs.recovery import add_dead_letters
from tallyweir.jobs.rollup import RECOUNT_INTERVAL, catch_up_rollup
from tallyweir.operators.messages import (
    RecoveryRules,
    to_dead_letters,
    decode_valid_messages,
    validate_messages,
    triage_pending,
)
from tallyweir.operators.rollup import get_recompute_start_day
from tallyweir.session import broadcast_if_small, materialize, run_concurrently
from tallyweir.sources.commits import BatchId
from tallyweir.sources.merging import filter_new_rows
from tallyweir.sources.warehouse import Warehouse
from tallyweir.streaming.ingest import flush_in_chunks
from tallyweir.streaming.runner import AVAILABLE_NOW, TriggerConfig, Source, run_stream

RECOUNTED_AT = "recounted_at"


@dataclass(frozen=True)
class WorkerSettings:
    """Worker configuration: consumer group recovery rules, trigger, recount interval, clock and maximum flush size."""

    recovery: RecoveryRules = field(default_factory=RecoveryRules)
    pace: TriggerConfig = AVAILABLE_NOW
    recount_interval: timedelta = RECOUNT_INTERVAL
    clock: Clock = utc_now
    batch_size: int | None = None


@dataclass(frozen=True)
class QueueSnapshot:
    """Queue state left by previous consumers. `at` is the time the worker takes over."""

    log: DataFrame
    pending: DataFrame
    groups: DataFrame
    at: datetime


def run_worker(
    messages: Source,
    warehouse: Warehouse,
    settings: WorkerSettings | None = None,
    queue_snapshot: QueueSnapshot | None = None,
) -> None:
    """Run until the source is drained or `settings.pace.stop` is set. Later calls resume from the checkpoint.

    If `queue_snapshot` is given, its idle pending messages are recovered first, and the stream is filtered
    to messages never delivered to the consumer group. Pass the same tables on every restart.
    """
    settings = settings or WorkerSettings()
    filter_undelivered = None
    if queue_snapshot:
        _recover_pending_messages(queue_snapshot, warehouse, settings.recovery)
        filter_undelivered = _build_undelivered_filter(
            queue_snapshot, settings.recovery.group
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        flush_in_chunks(
            filter_undelivered(batch_df) if filter_undelivered else batch_df,
            warehouse,
            batch_id,
            settings.batch_size,
            settings.clock,
        )
        _update_rollup(warehouse, settings)

    run_stream(
        messages,
        warehouse,
        f"worker_{settings.recovery.group}",
        process_batch,
        settings.pace,
    )
    _update_rollup(warehouse, settings)


def _build_undelivered_filter(
    queue_snapshot: QueueSnapshot, group: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps messages that are past the group's last delivered id and not pending."""
    is_in_group = col("group_name") == group
    (last_delivered_id,) = (
        queue_snapshot.groups.where(is_in_group).agg(F.max("last_delivered_id")).first()
    )
    is_past_offset = (
        lit(True)
        if last_delivered_id is None
        else col("message_id") > last_delivered_id
    )
    pending_ids = broadcast_if_small(
        queue_snapshot.pending.where(is_in_group & is_past_offset).select("message_id")
    )
    return lambda messages: messages.where(is_past_offset).join(
        pending_ids, "message_id", "left_anti"
    )


def _recover_pending_messages(
    queue_snapshot: QueueSnapshot, warehouse: Warehouse, rules: RecoveryRules
) -> None:
    """Store claimed messages and dead-letter unrecoverable ones. Idempotent across restarts."""
    idle_messages = triage_pending(
        queue_snapshot.pending, queue_snapshot.log, queue_snapshot.at, rules
    ).where("action IN ('claim', 'dead')")
    validated_messages = materialize(
        validate_messages(idle_messages).withColumn("flaw", coalesce("reason", "flaw"))
    )
    claimed_events = decode_valid_messages(validated_messages, queue_snapshot.at)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.events.append(
            filter_new_rows(
                warehouse.events, claimed_events, ["message_id"], "timestamp"
            )
        ),
        lambda: add_dead_letters(
            to_dead_letters(validated_messages, "flaw", queue_snapshot.at), warehouse
        ),
    )


def _update_rollup(warehouse: Warehouse, settings: WorkerSettings) -> None:
    """Add new events to the rollup, and recompute from yesterday onward if `recount_interval` has elapsed."""
    now = as_utc(settings.clock())
    recounted_at = warehouse.rollup.snapshot().progress.get(RECOUNTED_AT)
    if (
        recounted_at
        and now - datetime.fromisoformat(recounted_at) < settings.recount_interval
    ):
        catch_up_rollup(warehouse, now)
    else:
        catch_up_rollup(
            warehouse,
            now,
            recount=(get_recompute_start_day(now), None),
            progress={RECOUNTED_AT: now.isoformat()},
        )
