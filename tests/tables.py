"""Small input tables. All rows, the faulty bodies and lines included, are made up for the tests."""

import json
import math
import random
from datetime import date, datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq

from airtide.functions.categories import DEFAULT_PALETTE
from airtide.functions.scale import breakpoint_records, epa_scale
from airtide.schema import (
    AIR,
    FEATURES,
    MEASURES,
    OBSERVED_WEATHER,
    POLLUTANTS,
    WEATHER,
    from_records,
)
from airtide.sources.inputs import SCHEMAS

HOUR = timedelta(hours=1)
# DST starts the next day in the test session's time zone, so clocks skip from 02:00 to 03:00.
START = datetime(2025, 3, 8)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ARROW_TYPES.update(
    {f"array<{name}>": pa.list_(dtype) for name, dtype in _ARROW_TYPES.items()}
)


def make_input_df(spark, table_name, records):
    """Create a DataFrame from records using the named input table's schema."""
    return from_records(spark, records, SCHEMAS[table_name])


def arrow(table_name, records):
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[table_name].items()]
    )
    return pa.Table.from_pylist(records, schema)


def write(folder, **tables):
    """Write all input tables as Parquet.

    Omitted tables are empty, except AQI breakpoints and category colours, which use the defaults.
    """
    tables = {
        "aqi_breakpoints": breakpoints(),
        "category_colors": make_category_colors(),
        **tables,
    }
    for name in SCHEMAS:
        pq.write_table(arrow(name, tables.get(name, [])), f"{folder}/{name}.parquet")
    return str(folder)


def breakpoints():
    return breakpoint_records(epa_scale())


def make_category_colors():
    return [
        {"category": name, "color": color} for name, color in DEFAULT_PALETTE.items()
    ]


def make_reading(reading_id, location_id, time, **measures):
    return {
        "reading_id": reading_id,
        "location_id": location_id,
        "datetime": time,
        "inserted_at": (time or START) + timedelta(minutes=2),
        **dict.fromkeys(MEASURES, 1.0),
        **measures,
    }


def body(measures, times, first_value=1.0, **overrides):
    """Build a JSON response body in which each measure increments from ``first_value``."""
    hourly = {
        "time": [
            f"{t:%Y-%m-%dT%H:%M}" if isinstance(t, datetime) else t for t in times
        ],
        **{name: [first_value + i for i in range(len(times))] for name in measures},
        **overrides,
    }
    return json.dumps({"elevation": 12.0, "hourly": hourly})


def make_response(
    fetch_id, text, location_id=1, feed="live", fetched_at=START + 2.5 * HOUR, **fields
):
    return {
        "fetch_id": fetch_id,
        "location_id": location_id,
        "feed": feed,
        "fetched_at": fetched_at,
        "http_status": 200,
        "body": text,
        **fields,
    }


def hours(n_hours, start=START):
    return [start + i * HOUR for i in range(n_hours)]


def make_lines(file_id, location_id, *texts):
    file_fields = {"file_id": file_id, "location_id": location_id}
    return [
        {**file_fields, "line_id": 1000 * file_id + i, "line_text": t}
        for i, t in enumerate(texts)
    ]


def awkward():
    """Build input tables covering every edge case the jobs must handle."""
    rng = random.Random(7)
    weather, air = _responses(rng)
    return {
        "locations": _make_locations(),
        "weather_responses": weather,
        "air_responses": air,
        "readings": _make_readings(rng),
        "history_lines": _make_history_lines(rng),
        "observations": _make_observations(rng),
        "forecast_log": _make_forecast_log(rng),
        "model_versions": _make_model_versions(),
        "model_trees": [
            _make_tree(rng, tree_id, 1 + tree_id % 5) for tree_id in range(20)
        ],
        "category_colors": make_category_colors()[1:],
    }


def _make_locations():
    day = START.date()
    backfill_ranges = [
        (day, day + timedelta(1)),
        (day, day + timedelta(31)),
        (date(2024, 10, 21), date(2025, 10, 21)),
        (day, day),
        (day, day - timedelta(3)),
        (None, day),
        (day, day + timedelta(1)),
    ]
    names = [" Lahore ", "MÜNCHEN", None, "東京", "東京", "", "Nowhere"]
    return [
        {
            "location_id": location_id,
            "location_name": name,
            "latitude": 1.5,
            "longitude": -2.5,
            "backfill_start": start,
            "backfill_end": end,
        }
        for location_id, name, (start, end) in zip(
            [1, 2, 3, 4, 5, 6, 99], names, backfill_ranges
        )
    ]


def _make_readings(rng):
    ids, rows = count(1), []

    def add_readings(location_id, times, **overrides):
        level = 40.0
        for time in times:
            level = abs(level + rng.gauss(0, 9))
            values = {name: round(rng.uniform(0, 30), 1) for name in MEASURES}
            values["pm2_5"] = round(level, 1)
            if rng.random() < 0.08:
                edge_values = [
                    None,
                    math.nan,
                    math.inf,
                    -math.inf,
                    -999.0,
                    12.05,
                    54.5,
                    9000.0,
                ]
                values[rng.choice(MEASURES + POLLUTANTS * 3)] = rng.choice(edge_values)
            if rng.random() < 0.01:
                values.update(dict.fromkeys(POLLUTANTS))
            rows.append(
                make_reading(next(ids), location_id, time, **{**values, **overrides})
            )

    # Cover a high-frequency location with sub-second timestamps, hourly series that have long gaps
    # or fall around New Year, a sparse series, and series with constant, missing or too few values.
    add_readings(
        1,
        sorted(
            START + timedelta(seconds=rng.uniform(0, 5 * 86_400)) for _ in range(450)
        ),
    )
    add_readings(
        2, [t for t in hours(150) if rng.random() < 0.9] + hours(40, START + 700 * HOUR)
    )
    add_readings(3, hours(70, datetime(2024, 12, 28)))
    add_readings(4, [START + timedelta(days=4 * i) for i in range(40)])
    add_readings(5, hours(60), **dict.fromkeys(POLLUTANTS, 7.3))
    add_readings(6, hours(50), dust=None)
    add_readings(7, hours(25), **dict.fromkeys(MEASURES, 2.0))
    add_readings(8, hours(27), **dict.fromkeys(MEASURES, 0.0))
    add_readings(9, [None, None])
    add_readings(10, hours(3), **dict.fromkeys(POLLUTANTS, math.nan))
    for revised in rng.sample(rows[:600], 40):
        add_readings(revised["location_id"], [revised["datetime"]])
    for row in rng.sample(rows, 60):
        row["inserted_at"] += timedelta(
            seconds=rng.choice([-120.5, 3480, 3480.5, 400_000])
        )
    rows += rng.sample(rows, 30) + [rows[500]] * 300
    rng.shuffle(rows)
    return rows


def _responses(rng):
    weather, air = [], []
    for fetch_id in range(1, 61):
        fields = {
            "location_id": rng.choice([1, 2, 11, 99]),
            "feed": ("archive", "live", "same_day")[fetch_id % 3],
            "fetched_at": START
            + rng.uniform(-1, 5) * HOUR
            + 24 * HOUR * (fetch_id % 2),
            "start_date": START.date(),
            "end_date": START.date() + timedelta(1),
        }
        for responses, measures in ((weather, WEATHER), (air, AIR)):
            times = hours(48)
            edge_values = [
                None,
                " 2.5 ",
                "n/a",
                "NaN",
                "",
                "3d",
                True,
                "1e999",
                "-1E2",
                [1],
            ]
            valid_body = body(measures, times, fetch_id + 0.25)
            text = rng.choice(
                [valid_body] * 9
                + [
                    body(
                        measures, times, **{measures[1]: rng.choices(edge_values, k=48)}
                    )
                ]
                * 3
                + [body(measures, rng.choices(times, k=40))] * 4
                + [
                    body(measures, []),
                    body(measures, ["2025-02-30T00:00"]),
                    valid_body[:-1],
                    None,
                ]
                + [
                    body(measures, times, **{measures[0]: [1]}),
                    '{"error": true}',
                    valid_body + "x",
                ]
            )
            status = rng.choice([200] * 15 + [429, None])
            response = make_response(fetch_id, text, http_status=status, **fields)
            responses += [response] * rng.choice([0, 1, 1, 1, 1, 1, 1, 2])
    return weather, air


def _make_history_lines(rng):
    header = ",".join(["datetime", *MEASURES])

    def make_csv_line(time):
        return ",".join([str(time), *(f"{rng.uniform(0, 90):.1f}" for _ in MEASURES)])

    return [
        *make_lines(
            1,
            11,
            header,
            *map(make_csv_line, hours(60)),
            header,
            "",
            "   ",
            make_csv_line(START),
            "NaT,1",
        ),
        *make_lines(
            2,
            2,
            header,
            *map(make_csv_line, hours(5)),
            make_csv_line(START + 999 * HOUR) + ",1",
        ),
        *make_lines(
            3,
            9,
            " pm10 ,extra, datetime,pm10,Ozone,dust",
            " 1.5e1 ,x, 2025-03-09T02:00 ,99,3,3d",
            "inf,,2025-03-09 02:30:00",
            ".5,,2025-03-09 04:00:00,,,1e999",
            "1,,2025-02-30 00:00:00",
        ),
        *make_lines(4, 12, header),
        *make_lines(5, 12, "", "a,b"),
        *make_lines(6, 7, header, f"{START}" + ",2" * 20),
    ]


def _make_observations(rng):
    labels = ["Clear"] * 5 + [
        "clear",
        "Clear ",
        "",
        "nan",
        "🌫 Haze",
        "Ｈａｚｅ",
        None,
        None,
    ]
    rows = []
    for observation_id in rng.sample(range(10_000), 400):
        values = {
            name: round(rng.uniform(0, 80), 1) for name in OBSERVED_WEATHER + POLLUTANTS
        }
        values.update(pm2_5=0.6 * values["pm10"] + rng.gauss(5, 2), pressure=1013.1)
        if rng.random() < 0.3:
            values[rng.choice([*values])] = rng.choice([None, math.nan, math.inf])
        rows.append(
            {
                "observation_id": observation_id,
                "location_id": rng.choice([1] * 8 + [*range(2, 14)]),
                "datetime": START + rng.randrange(300) * HOUR,
                "weather": rng.choice(labels),
                **values,
            }
        )
    return rows


def _make_forecast_log(rng):
    ids, rows = count(1), []
    runs = [
        (1, 1, 3),
        (1, 1, 9),
        (2, 2, 0),
        (2, 77, 30),
        (5, 3, 1),
        (8, 4, 0),
        (50, 1, -20),
    ]
    for location_id, model_id, issue_offset_hours in runs:
        for step in range(1, 73):
            edge_values = [None, math.nan, 50.0, 87.25, 1234.75, 0.0]
            rows.append(
                {
                    "point_id": next(ids),
                    "location_id": location_id,
                    "model_id": model_id,
                    "issued_at": START + issue_offset_hours * HOUR,
                    "step": step,
                    "datetime": START + (step + 0.3 * (location_id == 1)) * HOUR,
                    "pred_aqi": (
                        rng.choice(edge_values)
                        if rng.random() < 0.2
                        else rng.uniform(0, 350)
                    ),
                }
            )
    return rows + rng.sample(rows, 20)


def _make_model_versions():
    versions = [
        ("aqi_forest", 1, 90.0),
        ("aqi_forest", 2, 90.0),
        ("aqi_forest", 2, math.nan),
        ("AQI_Forest", 9, math.inf),
        ("other", 1, None),
        ("aqi_forest", 3, 12.0),
    ]
    return [
        {
            "model_id": model_id,
            "model_name": name,
            "model_version": version,
            "model_kind": "Random Forest",
            "trained_at": START + 13 * HOUR,
            "accuracy": accuracy,
        }
        for model_id, (name, version, accuracy) in enumerate(versions, start=1)
    ]


def _make_tree(rng, tree_id, model_id):
    """Build a full decision tree of depth 4 that often splits on calendar and lag features."""
    n_internal, n_nodes = 15, 31
    candidate_splits = [
        ("hour", 11.0),
        ("day", 12.0),
        ("month", 3.0),
        ("aqi_lag_1", 100.0),
    ] * 6
    candidate_splits += [(name, 100.0 if "lag" in name else 15.0) for name in FEATURES]
    splits = rng.choices(candidate_splits, k=n_internal) + [("meaningless", 0.0)] * (
        n_nodes - n_internal
    )
    return {
        "tree_id": tree_id,
        "model_id": model_id,
        "feature": [name for name, _ in splits],
        "threshold": [threshold for _, threshold in splits],
        "low_child": [2 * n + 1 if n < n_internal else -1 for n in range(n_nodes)],
        "high_child": [2 * n + 2 if n < n_internal else -1 for n in range(n_nodes)],
        "node_value": [rng.uniform(20, 200) for _ in range(n_nodes)],
    }
