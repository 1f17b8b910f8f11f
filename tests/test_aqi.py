import math

import pytest
from pyspark.sql import functions as F

from airtide.functions import categories
from airtide.functions.numbers import one_decimal_text
from airtide.functions.scale import MAX_BANDS, epa_scale, read_scale
from airtide.operators.aqi import with_aqi, with_aqi_labels
from airtide.operators.readings import add_aqi_and_completeness
from airtide.schema import MEASURES, POLLUTANTS, double_fields, from_records
from airtide.sources.inputs import InputTables
from tests import tables

AQI_CASES = [
    ({"pm2_5": 0.0}, 0.0, "PM2.5"),
    ({"pm2_5": 12.0}, 50.0, "PM2.5"),
    ({"pm2_5": 12.05}, None, "N/A"),
    ({"pm2_5": 12.1}, 51.0, "PM2.5"),
    ({"pm2_5": 500.4}, 500.0, "PM2.5"),
    ({"pm2_5": 500.5}, None, "N/A"),
    ({"pm2_5": -1.0}, None, "N/A"),
    ({"pm2_5": 1.5}, 6.2, "PM2.5"),
    ({"pm10": 54.5, "ozone": 108.0}, 50.0, "O3"),
    ({"ozone": 109.0}, None, "N/A"),
    ({"carbon_monoxide": 5038.0}, 50.0, "CO"),
    ({"carbon_monoxide": 5039.0}, None, "N/A"),
    ({"pm2_5": 12.0, "pm10": 54.0}, 50.0, "PM2.5"),
    ({"pm2_5": 11.999, "pm10": 54.0}, 50.0, "PM10"),
    (dict.fromkeys(POLLUTANTS, math.nan), None, "N/A"),
    ({"pm2_5": math.inf, "sulphur_dioxide": 0.0}, 0.0, "SO2"),
]


def evaluate(spark, column_fn, values):
    df = from_records(
        spark, [{"value": value} for value in values], {"value": "double"}
    )
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_aqi_handles_band_boundaries_gaps_and_ties(spark):
    df = from_records(spark, [case[0] for case in AQI_CASES], double_fields(POLLUTANTS))
    result = with_aqi_labels(with_aqi(df, epa_scale())).collect()
    assert [(r.aqi, r.dominant_pollutant) for r in result] == [
        case[1:] for case in AQI_CASES
    ]


def test_default_scale_and_palette_match_input_tables(spark, tiny, tmp_path):
    with_tables = InputTables(spark, tiny)
    without_tables = InputTables(spark, str(tmp_path))
    assert with_tables.scale == without_tables.scale
    assert with_tables.palette == without_tables.palette


def test_custom_breakpoints_change_aqi(spark):
    scaled_bands = [
        {**band, "divisor": 2 * band["divisor"]}
        for band in reversed(tables.breakpoints())
    ]
    scale = read_scale(tables.make_input_df(spark, "aqi_breakpoints", scaled_bands))
    df = from_records(spark, [{"pm2_5": 24.0}], double_fields(POLLUTANTS))
    assert with_aqi(df, scale).first().aqi == 50.0


@pytest.mark.parametrize(
    "bands, complaint",
    [
        (tables.breakpoints()[:7], "no bands for PM10"),
        (tables.breakpoints()[:1] * (MAX_BANDS + 1), "at most"),
    ],
)
def test_rejects_invalid_breakpoint_tables(spark, bands, complaint):
    with pytest.raises(ValueError, match=complaint):
        read_scale(tables.make_input_df(spark, "aqi_breakpoints", bands))


def test_preserves_existing_aqi_and_adds_missing_measure_columns(spark):
    df = from_records(
        spark, [{"pm2_5": 12.0, "aqi": 7.0}], double_fields(["pm2_5", "aqi"])
    )
    row = add_aqi_and_completeness(df, epa_scale()).first()
    assert (row.aqi, row.complete) == (7.0, False)
    assert set(MEASURES) < row.asDict().keys()
    assert add_aqi_and_completeness(df.drop("aqi"), epa_scale()).first().aqi == 50.0


def test_category_upper_bounds_are_inclusive(spark):
    values = [50.0, 50.1, 150.0, 200.0, 300.0, 300.1, None, math.nan]
    assert evaluate(spark, categories.category, values) == [
        "Good",
        "Moderate",
        "Unhealthy for Sensitive Groups",
        "Unhealthy",
        "Very Unhealthy",
        "Hazardous",
        "No data",
        "No data",
    ]


def test_colours_and_emoji(spark):
    def render(formatter, *args):
        return evaluate(
            spark, lambda v: formatter(categories.category(v), *args), [1.0, None]
        )

    assert render(categories.color) == ["#2ECC71", "#95A5A6"]
    assert render(categories.color, {}) == ["#34495E", "#34495E"]
    assert render(categories.decorated) == ["Good 😊", "No data"]


def test_display_text_rounds_half_to_even(spark):
    values = [87.0, 0.25, 0.75, 1234.25, None]
    assert evaluate(spark, one_decimal_text, values) == [
        "87.0",
        "0.2",
        "0.8",
        "1234.2",
        "N/A",
    ]
