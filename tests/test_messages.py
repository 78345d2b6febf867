"""Test the message codec, quarantine, recovery and replay. The malformed messages are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tallyweir.jobs import recovery
from tallyweir.jobs.ingest import store_messages, store_queued_messages
from tallyweir.operators.messages import (
    RecoveryRules,
    decode_valid_messages,
    encode_messages,
    validate_messages,
)
from tests.rows import (
    HOUR,
    MINUTE,
    NOW,
    event,
    make_dataframe,
    message,
    collect_sorted_tuples,
)


def letter(dead_id, original_id, **fields):
    return (dead_id, NOW, *message(original_id, **fields)[2:], original_id, "why")


def test_encode_decode_round_trip(spark):
    timestamps = [
        NOW,
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(2099, 1, 1, 0, 0, 0, 500_000),
    ]
    rows = [
        event(n, ts, " padded ", "", "é", '{ "a" : 1.0 }', NOW)
        for n, ts in enumerate(timestamps)
    ]
    messages_df = encode_messages(make_dataframe(spark, "events_raw", rows)).withColumn(
        "message_id", col("id")
    )
    assert (
        collect_sorted_tuples(
            decode_valid_messages(validate_messages(messages_df), NOW)
        )
        == rows
    )


def test_every_message_is_stored_or_quarantined(spark, warehouse):
    rows = [
        message(1),
        message(2, "soon", source=None),
        message(3, "soon", attributes="["),
        message(4, attributes=""),
    ]
    assert store_messages(
        make_dataframe(spark, "stream_messages", rows), warehouse, NOW
    ) == (1, 3)
    assert collect_sorted_tuples(
        warehouse.events.read(), "message_id", "timestamp"
    ) == [(1, NOW - 2 * HOUR)]
    reasons = collect_sorted_tuples(
        warehouse.dead_letters.read(), "_original_id", "_reason"
    )
    assert reasons == [
        (2, "missing_field"),
        (3, "bad_timestamp"),
        (4, "bad_attributes"),
    ]


def test_messages_are_stored_exactly_once_when_log_grows_before_retry(
    spark, warehouse, failing_commit
):
    warehouse.messages.append(
        make_dataframe(spark, "stream_messages", [message(1), message(2, "soon")])
    )
    with failing_commit("dead_letters"):
        store_queued_messages(warehouse, NOW)
    warehouse.messages.append(make_dataframe(spark, "stream_messages", [message(3)]))
    store_queued_messages(warehouse, NOW)
    assert collect_sorted_tuples(warehouse.events.read(), "message_id") == [(1,), (3,)]
    assert collect_sorted_tuples(warehouse.dead_letters.read(), "_original_id") == [
        (2,)
    ]


def test_recovery_updates_pending_entries_without_duplicating_dead_letters(
    spark, warehouse, failing_commit
):
    stale_ts = NOW - 5 * MINUTE
    recent_ts = NOW - 4 * MINUTE
    deliveries = [
        (1, stale_ts, 2),
        (2, stale_ts, 3),
        (3, recent_ts, 9),
        (4, stale_ts, 1),
    ]
    other_group_entry = (2, "archive", "other", stale_ts, 7)
    pending_table = warehouse.table(recovery.PENDING_ENTRIES)
    entries = [
        (message_id, "batch_workers", "old", *rest) for message_id, *rest in deliveries
    ]
    pending_table.append(
        make_dataframe(spark, "pending_entries", [*entries, other_group_entry])
    )
    messages_df = make_dataframe(
        spark, "stream_messages", [message(1), message(2), message(3)]
    )

    with failing_commit("pending_entries"):
        recovery.recover_pending(messages_df, warehouse, NOW, RecoveryRules())
    decisions_df = recovery.recover_pending(
        messages_df, warehouse, NOW, RecoveryRules()
    )
    assert collect_sorted_tuples(decisions_df, "message_id", "action") == [
        (1, "claim"),
        (2, "dead"),
        (3, "wait"),
        (4, "gone"),
    ]
    assert collect_sorted_tuples(
        recovery.recover_pending(messages_df, warehouse, NOW, RecoveryRules()), "action"
    ) == [("wait",), ("wait",)]
    assert collect_sorted_tuples(pending_table.read()) == [
        (1, "batch_workers", "worker-1", NOW, 3),
        other_group_entry,
        entries[2],
    ]
    assert collect_sorted_tuples(
        warehouse.dead_letters.read(), "_original_id", "_reason"
    ) == [(2, "exceeded 3 delivery attempts")]


@pytest.mark.parametrize(
    "failing_table", ["replayed_letters", "invalid_letters", "messages"]
)
def test_dead_letter_is_replayed_exactly_once(
    spark, warehouse, failing_commit, failing_table
):
    rows = [
        letter(1, 10, timestamp="soon"),
        letter(2, 10, source=" mended "),
        letter(3, 20, source=" "),
    ]
    with failing_commit(failing_table):
        recovery.replay_dead_letters(
            make_dataframe(spark, "dead_letters", rows), warehouse, NOW
        )
    dead_letters_df = make_dataframe(
        spark, "dead_letters", [*rows, letter(4, 30, source="new")]
    )
    recovery.replay_dead_letters(dead_letters_df, warehouse, NOW)
    rerun_df = recovery.replay_dead_letters(dead_letters_df, warehouse, NOW)

    assert collect_sorted_tuples(rerun_df, "original_id", "outcome") == [
        (10, "skipped"),
        (20, "still_dead"),
        (30, "skipped"),
    ]
    assert collect_sorted_tuples(warehouse.messages.read(), "source") == [
        ("mended",),
        ("new",),
    ]
    assert collect_sorted_tuples(
        warehouse.table(recovery.REPLAYED_DEAD_LETTERS).read(), "original_id"
    ) == [(10,), (30,)]
    invalid_df = warehouse.table(recovery.INVALID_DEAD_LETTERS).read()
    assert collect_sorted_tuples(invalid_df, "dead_id", "flaw", "source") == [
        (3, "bad_source", " ")
    ]
