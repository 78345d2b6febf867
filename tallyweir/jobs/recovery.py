"""Jobs that recover pending messages after a crash and replay dead letters."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyweir import schemas
from tallyweir.functions.times import timestamp_literal
from tallyweir.operators.messages import (
    RecoveryRules,
    to_dead_letters,
    encode_messages,
    validate_messages,
    classify_dead_letters,
    normalize_replayed_events,
    apply_pending_triage,
    triage_pending,
)
from tallyweir.session import materialize
from tallyweir.sources.commits import BatchId
from tallyweir.sources.merging import filter_new_rows
from tallyweir.sources.table import TableLayout
from tallyweir.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PENDING_ENTRIES = TableLayout("pending_entries", schemas.PENDING_ENTRIES_SCHEMA)
# `dead_id` identifies the dead letter that this job replayed. It is null for manually added entries.
REPLAYED_DEAD_LETTERS = TableLayout(
    "replayed_letters",
    f"{schemas.REPLAYED_LETTERS_SCHEMA}, dead_id BIGINT",
    optional=("dead_id",),
)
INVALID_DEAD_LETTERS = TableLayout(
    "invalid_letters",
    f"original_id BIGINT, dead_id BIGINT, flaw STRING, {schemas.MESSAGE_FIELDS_DDL}",
)

REPLAY_CHECKPOINT_KEY = "replayed_letters_version"


def recover_pending(
    messages: DataFrame, warehouse: Warehouse, as_of: datetime, rules: RecoveryRules
) -> DataFrame:
    """Apply `triage_pending` to the warehouse's pending entries and return its decisions.

    Dead letters are written before their pending entries are removed, so a failure in between loses no data.
    """
    table = warehouse.table(PENDING_ENTRIES)
    snapshot = table.snapshot()
    pending_df = table.read(base=snapshot)
    triaged_df = materialize(triage_pending(pending_df, messages, as_of, rules))
    dead_letter_count = add_dead_letters(
        to_dead_letters(triaged_df, "reason", as_of), warehouse
    )
    pending_count = table.replace(
        apply_pending_triage(pending_df, triaged_df, as_of, rules), base=snapshot
    )
    log.info(
        "%d messages given up on, %d entries still pending",
        dead_letter_count,
        pending_count,
    )
    return triaged_df.select(
        "message_id", "action", "owner", "reason", *schemas.EVENT_FIELDS
    )


def add_dead_letters(dead_letters: DataFrame, warehouse: Warehouse) -> int:
    """Append dead letters, skipping messages that are already dead-lettered. Return the number appended."""
    return warehouse.dead_letters.append(
        filter_new_rows(warehouse.dead_letters, dead_letters, ["_original_id"])
    )


def replay_dead_letters(
    dead_letters: DataFrame, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Re-enqueue each valid dead-lettered message once, and return the outcome for every dead-lettered message.

    Replayed ids are recorded first, and the message log is then updated from that record. If a run
    fails at any point, the next run sends only the missing messages.
    """
    replayed_table = warehouse.table(REPLAYED_DEAD_LETTERS)
    outcome = col("outcome")
    classified_df = materialize(
        classify_dead_letters(dead_letters, replayed_table.read())
    )
    replayed_table.append(
        classified_df.where(outcome == "replayed").withColumn(
            "replayed_at", timestamp_literal(as_of)
        )
    )
    warehouse.table(INVALID_DEAD_LETTERS).replace(
        classified_df.where(outcome == "still_dead")
    )

    latest_version = replayed_table.snapshot().version
    checkpoint_version = warehouse.messages.snapshot().progress.get(
        REPLAY_CHECKPOINT_KEY, 0
    )
    unsent_df = dead_letters.join(
        replayed_table.read_appended(range(checkpoint_version + 1, latest_version + 1)),
        "dead_id",
        "left_semi",
    )
    messages_df = encode_messages(
        normalize_replayed_events(validate_messages(unsent_df))
    ).withColumn("enqueued_at", timestamp_literal(as_of))
    log.info(
        "%d dead letters replayed",
        warehouse.messages.append(
            messages_df, BatchId(REPLAY_CHECKPOINT_KEY, latest_version)
        ),
    )

    event_columns = ("event_type", "actor_id", "source", "event_time", "attributes")
    return normalize_replayed_events(classified_df).select(
        "original_id",
        "dead_id",
        "outcome",
        *(when(outcome == "replayed", col(name)).alias(name) for name in event_columns),
    )
