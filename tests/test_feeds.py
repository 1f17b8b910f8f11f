"""Provider responses. All bodies, the broken ones included, are made up for the tests."""

import json

from airtide.schema import AIR, WEATHER
from airtide.sources import feeds
from tests.tables import HOUR, START, body, make_input_df, hours, make_response

VALID_BODY = body(AIR, hours(2))
REJECTION_CASES = [
    (VALID_BODY, None),
    (json.dumps(json.loads(VALID_BODY), indent=2, sort_keys=True), None),
    (body(AIR, []), None),
    (body(AIR, [START, START], unknown=[1]), None),
    (body(AIR, hours(2), dust=["n/a", {"a": [1]}]), None),
    (None, "bad_json"),
    ("", "bad_json"),
    ("null", "bad_json"),
    ("<html>busy</html>", "bad_json"),
    (VALID_BODY[:-1], "bad_json"),
    (VALID_BODY + "}", "bad_json"),
    (VALID_BODY + VALID_BODY, "bad_json"),
    (f"[{VALID_BODY}]", "bad_json"),
    (VALID_BODY + ',"x":1', "bad_json"),
    (VALID_BODY + ',"closed":true} junk', "bad_json"),
    ('null,"answer":' + VALID_BODY, "bad_json"),
    (f"{VALID_BODY},{VALID_BODY}", "bad_json"),
    (VALID_BODY + ',{"seal":0}]} junk', "bad_json"),
    (VALID_BODY + '],"items":[{},' + VALID_BODY, "bad_json"),
    (VALID_BODY.replace('"', "'"), "bad_json"),
    ('{"error": true}', "no_hourly"),
    ('{"hourly": [1]}', "no_hourly"),
    ('{"hourly": "{}"}', "no_hourly"),
    (VALID_BODY.replace("hourly", "Hourly"), "no_hourly"),
    ('{"hourly": {}}', "missing_array"),
    (VALID_BODY.replace("dust", "Dust"), "missing_array"),
    (body(AIR, hours(2), dust=5), "missing_array"),
    (body(AIR, hours(2), dust="[1, 2]", ozone=[1]), "missing_array"),
    (body(AIR, ["never"], dust=[1, 2]), "unequal_lengths"),
    (body(AIR, [None]), "bad_time"),
    (body(AIR, ["2025-02-29T00:00"]), "bad_time"),
    (body(AIR, ["2025-01-01T24:00"]), "bad_time"),
    (body(AIR, ["2025-01-01T00:00:00"]), "bad_time"),
    (body(AIR, ["2025-01-01T00:00\n"]), "bad_time"),
]


def landed(spark, *responses):
    return make_input_df(spark, "air_responses", responses)


def test_malformed_responses_get_expected_rejection_reason(spark):
    responses_df = landed(
        spark,
        *(make_response(i, payload) for i, (payload, _) in enumerate(REJECTION_CASES)),
    )
    parsed_rows = (
        feeds.parse_responses(responses_df, feeds.AIR_PROVIDER)
        .orderBy("fetch_id")
        .collect()
    )
    assert [(row.body, row.reason) for row in parsed_rows] == REJECTION_CASES
    exploded_fetch_ids = {
        row.fetch_id
        for row in feeds.explode_responses(responses_df, feeds.AIR_PROVIDER).collect()
    }
    assert {REJECTION_CASES[fetch_id][1] for fetch_id in exploded_fetch_ids} == {None}


def test_values_are_finite_numbers_or_null(spark):
    raw_values = [
        1,
        -2.5e3,
        " 7 ",
        "+.5",
        "1.",
        None,
        "",
        "NaN",
        "3d",
        "0x10",
        "1e999",
        "\t1",
        True,
    ]
    responses_df = landed(
        spark,
        make_response(1, body(AIR, hours(len(raw_values)), dust=raw_values)),
        make_response(2, body(AIR, hours(3), dust=["NaN", "Infinity", 4])),
    )
    exploded_df = feeds.explode_responses(responses_df, feeds.AIR_PROVIDER).orderBy(
        "fetch_id", "hour_index"
    )
    assert [row.dust for row in exploded_df.collect()] == [1, -2500, 7, 0.5, 1] + [
        None
    ] * 10 + [4]


def test_hours_join_on_timestamp_and_keep_last_duplicate(spark):
    first, second, third = hours(3)
    weather_df = landed(
        spark, make_response(1, body(WEATHER, [second, first, second, third]), 5)
    )
    air_df = landed(
        spark, make_response(1, body(AIR, [first, second], 10.0), location_id=6)
    )
    joined_rows = (
        feeds.explode_shared_hours(feeds.join_valid_responses(weather_df, air_df))
        .orderBy("datetime")
        .collect()
    )
    assert [(r.location_id, r.datetime, r.rain, r.dust) for r in joined_rows] == [
        (5, first, 2.0, 10.0),
        (5, second, 3.0, 11.0),
    ]


def test_current_hour_is_never_after_fetch_time(spark):
    fetch_times = {1: START - HOUR / 60, 2: START + HOUR, 3: START + 9 * HOUR}
    weather = [
        make_response(i, body(WEATHER, hours(3)), fetched_at=ts)
        for i, ts in fetch_times.items()
    ]
    air = [make_response(i, body(AIR, hours(3))) for i in fetch_times]
    current_hours_df = feeds.select_current_hours(
        feeds.join_valid_responses(landed(spark, *weather), landed(spark, *air))
    )
    actual = {row.fetch_id: row.datetime for row in current_hours_df.collect()}
    assert actual == {2: START + HOUR, 3: START + 2 * HOUR}
