"""Tests for temporal matching against a brute-force reference implementation."""

import random
from datetime import timedelta

import pytest

from spokehouse.operators.matching import interval_join, temporal_match
from tests.support import parse_timestamp, sort_rows, collect_sorted_tuples

TOLERANCE = timedelta(minutes=31)
EVENT_SCHEMA = "id int, place int, start timestamp_ntz"
READING_SCHEMA = "place int, taken timestamp_ntz, name string"


@pytest.mark.parametrize(
    ("start", "taken", "pick", "kind", "chosen"),
    [
        ("10:00", ["09:29", "10:01"], "earliest", "window", "09:29"),
        ("10:00", ["09:29", "10:01"], "nearest", "window", "10:01"),
        ("10:00", ["09:28:59.999999", "10:31"], "earliest", "window", "10:31"),
        ("10:00", ["01:00", "10:32"], "earliest", "day", "01:00"),
        ("10:00", ["01:00", "10:32"], "nearest", "day", "10:32"),
        ("10:00", ["09:50", "10:10"], "nearest", "window", "09:50"),
        ("00:05", [], "earliest", "none", None),
    ],
)
def test_temporal_match_selects_expected_reading(
    frame, start, taken, pick, kind, chosen
):
    events_df = frame(EVENT_SCHEMA, [(0, 1, parse_timestamp(f"2019-01-02 {start}"))])
    previous_day_reading = (1, parse_timestamp("2019-01-01 23:55"), "yesterday")
    readings_df = frame(
        READING_SCHEMA,
        [
            previous_day_reading,
            *((1, parse_timestamp(f"2019-01-02 {t}"), t) for t in taken),
        ],
    )
    matched_df = temporal_match(
        events_df, readings_df, ["place"], "start", "taken", TOLERANCE, pick=pick
    )
    assert collect_sorted_tuples(matched_df, "match_kind", "name") == [(kind, chosen)]


@pytest.fixture(scope="module")
def scene():
    """Generate events and readings for sparse, dense and bursty locations, with nulls and many ties."""
    rng = random.Random(7)

    def sample_timestamp(span_minutes: int = 2880):
        jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
        return (
            parse_timestamp("2019-03-09")
            + timedelta(minutes=rng.randrange(span_minutes))
            + jitter
        )

    readings = [(1, sample_timestamp(), f"sparse {n}") for n in range(25)]
    readings += [(2, sample_timestamp(), f"dense {n}") for n in range(1500)]
    readings += [(3, sample_timestamp(20), f"burst {n}") for n in range(200)]
    readings += [(None, sample_timestamp(), "nowhere"), (1, None, "never")]
    events = [
        (n, rng.choice([1, 1, 2, 3, 4, None]), sample_timestamp()) for n in range(1500)
    ]
    return [*events, (-1, 1, None)], readings


def get_same_day_readings(event, readings):
    _, location, event_time = event
    candidates = (
        r
        for r in readings
        if None not in (location, event_time, r[1]) and r[0] == location
    )
    return sorted(
        (reading_time, name)
        for _, reading_time, name in candidates
        if reading_time.date() == event_time.date()
    )


@pytest.mark.parametrize("pick", ["earliest", "nearest"])
def test_temporal_match_equals_brute_force(frame, scene, pick):
    events, readings = scene

    def compute_expected_match(event):
        candidates = [
            (abs(r[0] - event[2]), *r) for r in get_same_day_readings(event, readings)
        ]
        if not candidates:
            return (*event, "none", None, None)
        sort_key = (
            None if pick == "nearest" else lambda candidate: candidate[0] > TOLERANCE
        )
        time_diff, *reading = min(candidates, key=sort_key)
        return (*event, "window" if time_diff <= TOLERANCE else "day", *reading)

    input_dfs = frame(EVENT_SCHEMA, events), frame(READING_SCHEMA, readings)
    matched_df = temporal_match(
        *input_dfs, ["place"], "start", "taken", TOLERANCE, pick=pick
    )
    assert collect_sorted_tuples(matched_df) == sort_rows(
        map(compute_expected_match, events)
    )


@pytest.mark.parametrize("tolerance", [TOLERANCE, timedelta(0)])
def test_interval_join_equals_brute_force(frame, scene, tolerance):
    events, readings = scene
    same_day_pairs = [
        (*event, *reading)
        for event in events
        for reading in get_same_day_readings(event, readings)
    ]
    matched_pairs = [
        pair for pair in same_day_pairs if abs(pair[3] - pair[2]) <= tolerance
    ]
    unmatched_events = set(events) - {pair[:3] for pair in matched_pairs}
    join_args = (
        frame(EVENT_SCHEMA, events),
        frame(READING_SCHEMA, readings),
        ["place"],
        "start",
        "taken",
    )
    assert collect_sorted_tuples(
        interval_join(*join_args, tolerance, "inner")
    ) == sort_rows(matched_pairs)
    assert collect_sorted_tuples(
        interval_join(*join_args, tolerance, "anti")
    ) == sort_rows(unmatched_events)
