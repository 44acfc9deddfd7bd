"""Generate a small export of edge cases: ties, boundaries, hot keys, nulls and unusual text.

All data is synthetic, including the corrupted values and malformed CSV lines.
Values are sampled from short lists to force key collisions and exercise tie-breaking.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spokehouse.plans.feeds import TRIP_COLUMNS
from spokehouse.queries.export import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Dates on calendar, window and watermark boundaries, plus a daylight saving transition.
EDGE_CASE_DATES = (
    "1899-12-31 2017-12-31 2018-01-01 2019-01-01 2019-01-31 2019-02-25 2019-03-10 2019-03-20"
    " 2019-03-25 2019-03-28 2019-04-24 2020-01-31 2020-02-01"
).split()
TIMES_OF_DAY = (
    "00:00:00 00:05:00.5 02:30:00.12 09:29:00.000 09:58:00 10:00:00.0000 10:00:00.0004"
    " 10:00:00.0005 10:00:59.999 10:31:00 10:31:00.001 11:33:00.001 12:00:00 12:00:00.250"
    " 13:45:10.5000000 18:00:00 23:29:00 23:55:00 23:59:59.9996"
).split()
INVALID_TIMESTAMPS = [
    None,
    "",
    " ",
    "2019-02-30 10:00:00",
    "2019-03-10",
    "2019-03-10 24:00:00",
    "soon",
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "1e3",
    "7.",
    ".5",
    "٣",
    "12\t",
    "99999999999999999999",
]
STATION_NAMES = [
    "Quay",
    "quay ",
    'Old "Crane", North',
    "Pier \\ B",
    "Höhe 🚲",
    "～",
    "é" * 300,
    "",
    None,
]
COORDINATES = [
    ("40.5", "-74.5"),
    ("40.7142725", "-74.505966"),
    ("41.4999996", "-74.6"),
    ("0", "-0.0"),
]
FILE_NAMES = [f"2019{month:02}01_area.csv" for month in range(1, 7)]


class _RowGenerator(random.Random):
    def mostly(
        self, common_values: list, rare_values: list, rare_probability: float = 0.08
    ):
        return self.choice(
            rare_values if self.random() < rare_probability else common_values
        )

    def number(self, *valid_values: str) -> str | None:
        return self.mostly(list(valid_values), INVALID_NUMBERS)

    def time(self) -> str | None:
        timestamp = f"{self.choice(EDGE_CASE_DATES)} {self.choice(TIMES_OF_DAY)}"
        return self.mostly(
            [timestamp] * 6 + [f" {timestamp} ", timestamp.replace(" ", "T") + "Z"],
            INVALID_TIMESTAMPS,
        )

    def trip(self) -> dict:
        latitude, longitude = self.choice(COORDINATES)
        end_latitude = f"{float(latitude) + self.choice([0, 0.004, 0.009, 0.02, 0.03, 0.04, 0.07]):.7f}"
        is_hot_key = self.random() < 0.2
        return {
            "tripduration": self.number(
                "659", "660", " 1500 ", "+3059", "3060", "-45", "90061"
            ),
            "starttime": "2019-03-28 10:00:00.0000" if is_hot_key else self.time(),
            "stoptime": self.time(),
            "start_station_id": self.number(
                "407.0", "407", "72.9", "9007199254740993.0", "-0.5"
            ),
            "start_station_name": self.mostly(STATION_NAMES[:1], STATION_NAMES, 0.3),
            "start_station_latitude": self.number(latitude),
            "start_station_longitude": self.mostly(
                [longitude], ["1000", *INVALID_NUMBERS]
            ),
            "end_station_id": self.number("407.0", "72", "505.0", "9007199254740993"),
            "end_station_name": self.choice(STATION_NAMES),
            "end_station_latitude": self.number(end_latitude),
            "end_station_longitude": self.number(longitude),
            "bikeid": (
                "7" if is_hot_key else self.number("7", "07", " 8", "9", "5000000000")
            ),
            "usertype": self.mostly(
                ["Subscriber", "Customer"], ["Customer ", "  ", *STATION_NAMES], 0.2
            ),
            "birth_year": self.number(
                "2002", "2001", "1985", "1954", "2030", "-2147483648"
            ),
            "gender": self.number("0", "1", "2"),
            "meta_filename": self.choice(FILE_NAMES),
        }

    def reading(self) -> dict:
        latitude, longitude = self.choice(COORDINATES)
        return {
            "time_readable": self.time(),
            "city_name": self.choice(STATION_NAMES),
            "country": self.choice(STATION_NAMES),
            "city_id": self.number("1", "2", "10"),
            "city_findname": self.choice([" QUAY", "two\nlines", "ends in \\", None]),
            "city_latitude": self.number(latitude),
            "city_longitude": self.number(longitude),
            "city_location": self.choice(["POINT(0 0)", ""]),
            "weather_description": self.choice(
                ["light RAIN", "éclaircies", " fog", *STATION_NAMES[-3:]]
            ),
            "weather_main": self.choice(["Rain", "rain", "Snow", "Clear", "", None]),
            "temperature": self.number("280.15", "265", "+290.5"),
            "humidity": self.mostly(["80", "81"], INVALID_NUMBERS, 0.3),
            "pressure": self.number("1012", "1013"),
            "wind_speed": self.number("3.5"),
            "wind_deg": self.number("270", "90"),
            "metadata_filename": self.choice(["a.csv", "b/c.csv", "", None]),
            "metadata_file_row_number": self.number("9", "10"),
            "metadata_file_last_modified": self.mostly(
                ["2019-05-01 00:00:00"], [self.time()], 0.4
            ),
        }

    def resent(self, rows: list[dict], row_factory, fraction: float) -> list[dict]:
        """Simulate redelivery by sampling ``rows`` and regenerating one column in each."""
        sampled_rows = self.sample(rows, int(len(rows) * fraction))
        return [
            row | dict([self.choice(list(row_factory().items()))])
            for row in sampled_rows
        ]

    def history(self, rows: list[dict]) -> list[dict]:
        run_timestamps = [datetime(2019, 2, day) for day in (12, 19, 26)]
        versions = [
            {"scd_key": self.choice("ab")}
            | row
            | {
                "scd_start_timestamp": self.choice(run_timestamps),
                "scd_end_timestamp": self.mostly([None], run_timestamps, 0.3),
                "scd_is_current": self.random() < 0.8,
            }
            for row in rows
        ]
        return versions + self.sample(versions, 20)

    def csv_line(self, values: list[str | None]) -> str:
        def format_field(value: str) -> str:
            if self.random() < 0.8 and not set(value) & set('",\\'):
                return value
            return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'

        return ",".join(format_field(value or "") for value in values)

    def file(self, path: str, header: list[str], trips: list[dict]) -> list[dict]:
        header_line = self.csv_line([name.replace("_", " ") for name in header])
        lines = [
            self.csv_line([row.get(name, "extra") for name in header]) for row in trips
        ]
        if lines:
            lines += [
                "",
                " ",
                header_line,
                lines[0],
                lines[1] + ",1",
                lines[2] + ',"open',
                "a\\,b\rc",
            ]
            self.shuffle(lines)
        numbered_lines = enumerate([header_line, *lines], start=1)
        return [
            {"file_path": path, "line_no": 3 * line_no, "line_text": text}
            for line_no, text in numbered_lines
        ]

    def log_entry(self) -> dict:
        offset_hours = self.choice([0, 0.5, 6, 11.999, 12, 18, 24, 24.001, 40])
        return {
            "execution_id": self.mostly(
                [f"run {n}" for n in range(40)] + ["hot"] * 20, [None]
            ),
            "pipeline_name": self.choice(["nightly", None]),
            "step_name": self.mostly(["SNAPSHOT", "snapshot"], [None]),
            "step_status": self.mostly(
                ["STARTED"] * 2 + ["FINISHED", "FAILED"], ["LOADED", None]
            ),
            "log_timestamp": datetime(2019, 3, 9, 20, 30, 0, self.choice([0, 0, 700]))
            + timedelta(hours=offset_hours),
            "additional_context": self.choice([None, "disk full", "two\nlines"]),
        }


def _generate_landing_rows(
    generator: _RowGenerator, bronze_trips: list[dict]
) -> list[dict]:
    default_header = list(TRIP_COLUMNS)
    headers = {
        f"old/{FILE_NAMES[0]}": default_header,
        "logged.csv": default_header,
        "new/b 50%+é[1].csv": default_header[::-1],
        "again/b 50%+é[1].csv": default_header,
        "day=1/c.csv": [
            *default_header[:-1],
            "frame_kind",
            "Gender",
            "bikeid",
            "frame_kind",
        ],
        "d.txt": default_header,
        "_late/e.csv": default_header,
        "x/2019-05-06T10:00_trips.csv": default_header,
        f"{'long ' * 60}/f.csv": default_header,
        "docks.csv": ["dock", "starttime"],
    }
    trips = generator.resent(bronze_trips, generator.trip, 0.05) + [
        generator.trip() for _ in range(60)
    ]
    files = [
        generator.file(path, header, generator.sample(trips, 40))
        for path, header in headers.items()
    ]
    files += [
        generator.file("bb.csv", default_header, []),
        generator.file("blank.csv", [], trips[:3]),
    ]
    return [line for lines in files for line in lines]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of each exported table, keyed by table name."""
    generator = _RowGenerator(seed)
    trips = [generator.trip() for _ in range(700)]
    readings = [generator.reading() for _ in range(400)]
    snapshot_trips = [
        row for row in trips if not (row["starttime"] or "").strip().startswith("2020")
    ]
    bronze_trips = trips[50:] + generator.resent(trips, generator.trip, 0.2)
    updated_at = datetime(2019, 5, 7)
    watermarks = [
        ("FACT_TRIPS", None, datetime(2019, 3, 28, 13, 45, 10, 500000), "SECOND"),
        ("DIM_WEATHER", date(2019, 3, 20), datetime(2020, 1, 1), " day "),
        ("BIKE_7", date(2019, 1, 1), datetime(2019, 3, 10, 2, 30), "hour"),
        ("BIKE_8", None, datetime(2019, 3, 25), "DAY"),
        ("BIKE_9", date(2019, 1, 31), datetime(2019, 3, 25), None),
        ("BIKE_404", None, None, "MINUTE"),
    ]
    window_start = datetime(2019, 3, 25, 12, 0, 0, 250000)
    snapshot_configs = [
        ("TRIPS", "bikeid , starttime", "starttime", window_start, 30, True),
        ("WEATHER", "time readable", "time readable", datetime(2019, 3, 1), 0, True),
        ("DOCKS", "dock", None, None, None, True),
        ("trips", "starttime,bikeid", None, None, None, None),
    ]
    loaded_entry = generator.log_entry()
    loaded_entry.update(step_status="LOADED", additional_context="logged.csv loaded.")
    tables = {
        "bronze_trips": bronze_trips,
        "trips_snapshot": generator.history(
            snapshot_trips[:500] + generator.resent(snapshot_trips, generator.trip, 0.3)
        ),
        "weather_feed": readings[30:]
        + generator.resent(readings, generator.reading, 0.4),
        "weather_snapshot": generator.history(readings[:300]),
        "trip_file_lines": _generate_landing_rows(generator, bronze_trips),
        "meta_execution_log": [
            loaded_entry,
            *(generator.log_entry() for _ in range(400)),
        ],
        "meta_control_watermark": [
            dict(enumerate((*watermark, updated_at))) for watermark in watermarks
        ],
        "meta_control_snapshot": [
            dict(enumerate(("bronze", "silver", *config, updated_at)))
            for config in snapshot_configs
        ],
    }
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


def write_export(folder: Path, tables: dict[str, list[dict]]) -> Path:
    """Write the export as Parquet. Row values must be in schema order; omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        columns = [column.split() for column in ddl.split(",")]
        schema = pa.schema(
            (column.strip("`"), _ARROW_TYPES[data_type])
            for column, data_type in columns
        )
        rows = [dict(zip(schema.names, row.values())) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return folder
