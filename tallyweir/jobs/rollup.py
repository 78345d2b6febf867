"""Jobs that maintain the rollup of daily event counts.

Each job rewrites only the day partitions it changes, commits its progress atomically with the data, and
returns or logs the number of keys upserted.

The jobs can share a rollup and run in any order, because each records which events are counted (see `coverage`).
They accept events as a warehouse table or as a DataFrame. Rows appended with an `ingested_at` behind the
rollup's watermark are detected only when the source is a table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    max_by,
    pmod,
    timestamp_micros,
    unix_micros,
)

from tallyweir.functions.times import (
    as_utc,
    timestamp_literal,
    to_micros,
    micros_between,
    utc_day,
)
from tallyweir.jobs.coverage import (
    ALL_DAYS,
    EVERYTHING,
    NOTHING,
    Coverage,
    Events,
    Watermark,
    DayRange,
    to_watermark_time,
    select_new_events,
    select_events_to_recount,
    to_day_range,
)
from tallyweir.jobs.ingest import store_messages
from tallyweir.operators.rollup import (
    KEY_COLUMNS,
    count_by_key,
    daily_counts,
    get_recompute_start_day,
    ingested_between,
    merge_add,
    merge_replace,
)
from tallyweir.session import materialize
from tallyweir.sources.commits import BatchId, Snapshot
from tallyweir.sources.merging import count_rows_per_partition, upsert
from tallyweir.sources.table import Table
from tallyweir.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Keys in a rollup's progress metadata.
CURSOR_KEY = "cursor"
TICK_KEY = "tick"

RECOUNT_INTERVAL = timedelta(hours=1)


@dataclass(frozen=True)
class TickSchedule:
    """A fixed-interval schedule; tick 1 runs one interval after `origin`."""

    origin: datetime
    interval: timedelta = timedelta(minutes=1)

    @property
    def per_recount(self) -> int:
        """The number of ticks per recount."""
        return max(1, RECOUNT_INTERVAL // self.interval)

    def time_of(self, tick: int) -> datetime:
        """Return the scheduled time of a tick."""
        return as_utc(self.origin) + tick * self.interval

    def first_to_see(self, arrival_time: Column, min_tick: int) -> Column:
        """Return the time of the first tick at or after `arrival_time`, no earlier than tick `min_tick`."""
        wait_micros = pmod(
            micros_between(arrival_time, timestamp_literal(self.origin)),
            lit(to_micros(self.interval)),
        )
        return greatest(
            timestamp_micros(unix_micros(arrival_time) + wait_micros),
            timestamp_literal(self.time_of(min_tick)),
        )


def bootstrap_rollup(counts: DataFrame, rollup: Table, cursor: datetime) -> None:
    """Initialize a rollup table from existing counts up to `cursor`. Do nothing if it is already initialized."""
    if not rollup.snapshot().version:
        coverage = Coverage.uniform(Watermark(to_watermark_time(cursor), None))
        rollup.replace(
            counts,
            progress={CURSOR_KEY: as_utc(cursor).isoformat(), **coverage.as_progress()},
        )


def build_rollup(events: DataFrame | Table, rollup: Table, as_of: datetime) -> int:
    """Recompute the counts from all events."""
    return backfill(events, rollup, None, None, as_of)


def recount_recent(events: DataFrame | Table, rollup: Table, as_of: datetime) -> int:
    """Recompute the counts for yesterday and all later days."""
    return backfill(events, rollup, get_recompute_start_day(as_of), None, as_of)


def backfill(
    events: DataFrame | Table,
    rollup: Table,
    start_date: date | None,
    end_date: date | None,
    as_of: datetime,
) -> int:
    """Recompute the counts for an inclusive date range. Existing keys with no events are left unchanged."""
    return _recount(events, rollup, [to_day_range(start_date, end_date)], as_of)


def add_new_events(events: DataFrame | Table, rollup: Table, run_at: datetime) -> int:
    """Add the uncounted events ingested up to `run_at`, and advance the cursor to that time."""
    snapshot = rollup.snapshot()
    run_at = as_utc(run_at)
    events_df, coverage = select_new_events(
        Events(events), Coverage.of(snapshot), to_watermark_time(run_at), [ALL_DAYS]
    )
    progress = {
        CURSOR_KEY: max(run_at, get_stored_cursor(snapshot) or run_at).isoformat(),
        **coverage.as_progress(),
    }
    if all(snapshot.progress.get(key) == value for key, value in progress.items()):
        return 0
    return _log_key_count(
        upsert(
            rollup,
            daily_counts(events_df, run_at),
            merge_add,
            base=snapshot,
            progress=progress,
        )
    )


def run_ticks(
    events: DataFrame | Table, rollup: Table, schedule: TickSchedule, until: datetime
) -> int:
    """Run the ticks that are due by `until`. Each adds the new events, and one per hour also recounts recent days.

    Missed ticks are batched into one scan and one commit per hour, with the same result as
    running them sequentially.
    """
    last_due_tick = (as_utc(until) - schedule.time_of(0)) // schedule.interval
    upserted_count = 0
    while (
        committed_tick := (snapshot := rollup.snapshot()).progress.get(TICK_KEY, 0)
    ) < last_due_tick:
        end_tick = min(
            last_due_tick,
            committed_tick
            + schedule.per_recount
            - committed_tick % schedule.per_recount,
        )
        source = Events(events)
        cursor = max(
            schedule.time_of(end_tick),
            get_stored_cursor(snapshot) or schedule.time_of(end_tick),
        )
        events_df, coverage = select_new_events(
            source, Coverage.of(snapshot), to_watermark_time(cursor), [ALL_DAYS]
        )
        delta_df = count_by_key(
            events_df,
            schedule.first_to_see(F.max("ingested_at"), committed_tick + 1).alias(
                "updated_at"
            ),
        )
        recounted_df = None
        if end_tick % schedule.per_recount == 0:
            recent_ranges = [to_day_range(get_recompute_start_day(cursor))]
            events_df, coverage = select_events_to_recount(
                source, coverage, to_watermark_time(cursor), recent_ranges
            )
            recounted_df = daily_counts(events_df, cursor)
        progress = {
            CURSOR_KEY: cursor.isoformat(),
            TICK_KEY: end_tick,
            **coverage.as_progress(),
        }
        upserted_count += _add_and_replace(
            rollup, snapshot, delta_df, recounted_df, progress
        )
    return _log_key_count(upserted_count)


def catch_up_rollup(
    warehouse: Warehouse,
    as_of: datetime,
    recount: tuple[date | None, date | None] | None = None,
    progress: dict | None = None,
) -> int:
    """Add all uncounted events in the warehouse's event table, regardless of which job wrote them.

    `recount` is a date range to recompute in the same commit, from the same table snapshot.
    Days that were not counted from this table are also recomputed.
    """
    snapshot = warehouse.rollup.snapshot()
    source = Events(warehouse.events)
    coverage = initial_coverage = Coverage.of(snapshot)
    incremental_ranges = []
    recount_ranges = [to_day_range(*recount)] if recount else []
    for watermark, day_ranges in initial_coverage.runs_by_mark().items():
        (
            recount_ranges
            if watermark is None or watermark.version is None
            else incremental_ranges
        ).extend(day_ranges)
    delta_df = recounted_df = None
    if incremental_ranges:
        events_df, coverage = select_new_events(
            source, coverage, EVERYTHING, incremental_ranges
        )
        delta_df = daily_counts(events_df, as_of)
    if recount_ranges:
        events_df, coverage = select_events_to_recount(
            source, coverage, EVERYTHING, recount_ranges
        )
        recounted_df = daily_counts(events_df, as_of)
    elif coverage == initial_coverage:
        return 0
    return _log_key_count(
        _add_and_replace(
            warehouse.rollup,
            snapshot,
            delta_df,
            recounted_df,
            (progress or {}) | coverage.as_progress(),
        )
    )


def reconcile_late_events(
    events: DataFrame | Table, rollup: Table, since: datetime, as_of: datetime
) -> DataFrame:
    """Recount the days before yesterday that have events ingested in `(since, as_of]`.

    Return each recounted key with its new `count`, its `old_count` and its `late_rows`.
    """
    snapshot = rollup.snapshot()
    source = Events(events)
    is_late = ingested_between(since, as_of)
    historical_df = source.on(
        [to_day_range(date.min, get_recompute_start_day(as_of) - timedelta(days=1))]
    )
    # Only one row per day is collected, so the result on the driver stays small.
    late_ranges = [
        to_day_range(day, day)
        for (day,) in historical_df.where(is_late)
        .select(utc_day())
        .distinct()
        .collect()
    ]
    events_df, coverage = select_events_to_recount(
        source, Coverage.of(snapshot), to_watermark_time(as_of), late_ranges
    )
    recounted_df = materialize(
        count_by_key(events_df, count_if(is_late).alias("late_rows"))
    )

    existing_df = rollup.read(
        count_rows_per_partition(rollup, recounted_df), snapshot
    ).select(*KEY_COLUMNS, col("count").alias("old_count"))
    updates_df = recounted_df.withColumn("updated_at", timestamp_literal(as_of))
    _log_key_count(
        upsert(
            rollup,
            updates_df,
            merge_replace,
            base=snapshot,
            progress=coverage.as_progress(),
        )
    )
    return recounted_df.join(existing_df, KEY_COLUMNS, "left").select(
        *KEY_COLUMNS, "count", "old_count", "late_rows"
    )


def load_and_recount(
    messages: DataFrame, warehouse: Warehouse, as_of: datetime, batch: BatchId
) -> int:
    """Load a message dump, once per `batch`, and recompute the counts for every affected day."""
    store_messages(messages, warehouse, as_of, batch)
    days = map(date.fromisoformat, warehouse.events.commits.of_batch(batch).partitions)
    return _recount(
        warehouse.events,
        warehouse.rollup,
        [to_day_range(day, day) for day in days],
        as_of,
    )


def get_stored_cursor(snapshot: Snapshot) -> datetime | None:
    """Return the run time of the latest incremental update, or None if no cursor is stored."""
    return (
        datetime.fromisoformat(snapshot.progress[CURSOR_KEY])
        if CURSOR_KEY in snapshot.progress
        else None
    )


def _recount(
    events: DataFrame | Table,
    rollup: Table,
    day_ranges: list[DayRange],
    as_of: datetime,
) -> int:
    """Recompute the counts for `day_ranges` from all their events, regardless of ingestion time."""
    snapshot = rollup.snapshot()
    source = Events(events)
    watermark_time = EVERYTHING
    if source.version is None:
        (watermark_time,) = (
            source.on(day_ranges)
            .agg(coalesce(unix_micros(F.max("ingested_at")), lit(NOTHING)))
            .collect()[0]
        )
    events_df, coverage = select_events_to_recount(
        source, Coverage.of(snapshot), watermark_time, day_ranges
    )
    return _log_key_count(
        upsert(
            rollup,
            daily_counts(events_df, as_of),
            merge_replace,
            base=snapshot,
            progress=coverage.as_progress(),
        )
    )


def _add_and_replace(
    rollup: Table,
    snapshot: Snapshot,
    delta: DataFrame | None,
    recounted: DataFrame | None,
    progress: dict,
) -> int:
    """Add the `delta` counts, then overwrite the keys in `recounted`, in one commit. At most one of them may be None."""
    if recounted is None:
        return upsert(rollup, delta, merge_add, base=snapshot, progress=progress)
    if delta is None:
        return upsert(
            rollup, recounted, merge_replace, base=snapshot, progress=progress
        )
    combined_df = delta.withColumn("recounted", lit(False)).unionByName(
        recounted.withColumn("recounted", lit(True))
    )
    updates_df = combined_df.groupBy(*KEY_COLUMNS).agg(
        *(
            max_by(name, "recounted").alias(name)
            for name in combined_df.drop(*KEY_COLUMNS).columns
        )
    )

    def merge_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return merge_add(
            existing.join(updates.where("recounted"), KEY_COLUMNS, "left_anti"), updates
        )

    return upsert(rollup, updates_df, merge_counts, base=snapshot, progress=progress)


def _log_key_count(key_count: int) -> int:
    log.info("%d rollup keys upserted", key_count)
    return key_count
