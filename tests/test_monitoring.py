"""Tests for step outcomes with tied timestamps or missing log entries. The errors are synthetic."""

from spokehouse.jobs.runs import ENTRY_SCHEMA
from spokehouse.plans.monitoring import summarize_step_outcomes
from tests.support import parse_timestamp, collect_sorted_tuples


def test_step_outcomes_handle_ties_retries_and_missing_entries(frame):
    entries_by_run = {
        "failure wins": [
            ("STARTED", 0, None),
            ("FINISHED", 2, None),
            ("FAILED", 2, "disk"),
        ],
        "finish wins": [
            ("STARTED", 1, None),
            ("STARTED", 1, None),
            ("FINISHED", 1, None),
        ],
        "no start": [("FAILED", 1, "disk"), ("FAILED", 2, None)],
        "retrying": [("STARTED", 0, None), ("FAILED", 1, "disk"), ("STARTED", 2, None)],
    }
    entries = [
        (
            execution_id,
            "nightly",
            "SNAPSHOT",
            status,
            parse_timestamp("2019-01-01").replace(second=second),
            context,
        )
        for execution_id, run_entries in entries_by_run.items()
        for status, second, context in run_entries
    ]
    outcomes_df = summarize_step_outcomes(frame(ENTRY_SCHEMA, entries))
    assert collect_sorted_tuples(
        outcomes_df, "execution_id", "status", "attempts", "duration_ms", "last_error"
    ) == [
        ("failure wins", "FAILED", 1, 2000, "disk"),
        ("finish wins", "FINISHED", 1, 0, None),
        ("no start", "FAILED", 0, None, None),
        ("retrying", "STARTED", 2, None, "disk"),
    ]
