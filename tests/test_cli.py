"""End-to-end CLI tests, from request ingestion to query results."""

import json

import pytest

from tallyweir.cli import main
from tests.rows import (
    HOUR,
    NOW,
    event,
    make_request,
    make_client_event,
    write_parquet_file,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


def test_pipeline_from_ingestion_to_retention(run, tmp_path):
    inbox = tmp_path / "inbox"
    warehouse = tmp_path / "warehouse"
    events = [make_client_event(), make_client_event(timestamp="2024-01-01T00:00:00Z")]
    for request_no in (1, 2):
        write_parquet_file(
            inbox / f"{request_no}.parquet",
            "bulk_requests",
            [make_request(request_no, events)],
        )
    run("accept", inbox, warehouse, "--files-per-batch", 1)
    run("upkeep", warehouse, "--keep-message-days", 0, "--today", "2025-04-01")
    assert run("sql", warehouse, "SELECT * FROM messages") == []
    run("worker", warehouse, "--batch-size", 1)
    (retained_partition,) = run(
        "upkeep", warehouse, "--keep-days", 90, "--today", "2025-04-01"
    )
    assert (retained_partition["day"], retained_partition["files"]) == ("2025-03-31", 1)
    assert sum("/events/" in row["folder"] for row in run("unused", warehouse)) == 4
    run("backfill", warehouse, "2024-01-01", "2025-12-31")
    assert run("replay", warehouse) == []
    counts = run("sql", warehouse, "SELECT day, count FROM daily_rollup ORDER BY day")
    assert counts == [
        {"day": "2024-01-01", "count": 2},
        {"day": "2025-03-31", "count": 2},
    ]


def test_options_are_passed_to_plan(run, spark, tmp_path):
    input_dir = write_tables(tmp_path, events_raw=[event(1), event(2, NOW - HOUR)])
    args = [
        "actor_history",
        input_dir,
        "--actor-id",
        "ann",
        "--since",
        "2025-03-31T14:00+02:00",
    ]
    assert run(*args) == [
        {"row_no": 1, "event_type": "view", "timestamp": "2025-03-31T12:00:00.000000Z"}
    ]
    assert run(*args, "--save", tmp_path / "saved") == []
    assert spark.read.parquet(str(tmp_path / "saved")).count() == 1


def test_invalid_option_exits_with_error_message(run, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("daily_event_counts", write_tables(tmp_path), "--limit", 0)
    assert "limit must be between 1 and 10,000" in capsys.readouterr().err
