"""Compare the time-bucketed window operators with a plain Python pass over the sorted rows."""

import random
from datetime import timedelta
from itertools import groupby

import pytest

from spokehouse.operators.sequences import group_consecutive_runs, with_previous_row
from tests.support import parse_timestamp, sort_rows, collect_sorted_tuples

SCHEMA = "key int, time timestamp_ntz, value string"


@pytest.fixture(scope="module")
def timelines() -> dict:
    """Build dense and sparse series with runs ending mid-hour, at hour boundaries or hours later."""
    rng, rows_by_key = random.Random(3), {}
    key_specs = (
        (1, 900, 0.02),
        (2, 200, 0.6),
        (3, 12, 0.4),
        (None, 30, 0.3),
        (5, 1, 0),
    )
    for key, row_count, change_probability in key_specs:
        value, rows_by_key[key] = "a", []
        for minute in sorted(rng.sample(range(3000), row_count)):
            value = (
                rng.choice(["a", "b", None])
                if rng.random() < change_probability
                else value
            )
            rows_by_key[key].append(
                (key, parse_timestamp("2019-03-09") + timedelta(minutes=minute), value)
            )
    return rows_by_key


@pytest.fixture
def rows(frame, timelines):
    return frame(
        SCHEMA, [row for timeline in timelines.values() for row in reversed(timeline)]
    )


def test_with_previous_row_matches_reference(rows, timelines):
    expected = [
        (*row, previous_row and previous_row[1:])
        for timeline in timelines.values()
        for row, previous_row in zip(timeline, [None, *timeline])
    ]
    assert collect_sorted_tuples(
        with_previous_row(rows, ["key"], "time", ["time", "value"])
    ) == sort_rows(expected)


def test_group_consecutive_runs_matches_reference(rows, timelines):
    expected = []
    for key, timeline in timelines.items():
        runs = [list(run) for _, run in groupby(timeline, key=lambda row: row[2])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for run_number, (run, end_time) in enumerate(zip(runs, end_times), start=1):
            expected.append((key, run_number, run[0][2], run[0][1], end_time, len(run)))
    assert collect_sorted_tuples(
        group_consecutive_runs(rows, ["key"], ["time"], ["value"])
    ) == sort_rows(expected)
