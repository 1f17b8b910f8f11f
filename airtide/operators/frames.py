"""Build the training and serving DataFrames for the AQI forecaster.

Inputs are current readings with AQI and completeness (see :mod:`airtide.operators.readings`). Lags
are row-based, so they skip over missing hours. Training and serving differ in one way: training
drops incomplete readings before computing lags, while serving drops them afterwards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.functions.clock import calendar_features
from airtide.functions.numbers import all_present, null_count
from airtide.operators.columns import without_whole_stage_codegen
from airtide.operators.hourly import interpolate_hourly_aqi, with_hour_start
from airtide.operators.imputation import forward_fill_across_columns
from airtide.operators.keys import get_latest_rows
from airtide.operators.series import filter_by_run_length, with_lags
from airtide.operators.splits import chronological_split_label
from airtide.schema import CALENDAR, FEATURES, KEY, LAG_COUNT, LAGS, MODEL_MEASURES


def build_training_frame(readings: DataFrame) -> DataFrame:
    """Return the train and test rows of :func:`assign_training_roles` with ``aqi`` and features."""
    return (
        with_lags(readings, "aqi", LAG_COUNT, among=_is_usable())
        .filter(F.col("position") > LAG_COUNT)
        .withColumns({"split": _role(), **calendar_features("datetime")})
        .select(*KEY, "aqi", "split", *FEATURES)
    )


def assign_training_roles(readings: DataFrame) -> DataFrame:
    """Return the key, ``role`` and ``previous`` timestamp for each complete reading with an AQI.

    A location's first 24 rows only supply lags (``warmup``). The rest are split chronologically
    into ``train`` and ``test``.
    """
    lagged = with_lags(readings, "datetime", 1, among=_is_usable())
    return lagged.select(
        *KEY, _role().alias("role"), F.col("datetime_lag_1").alias("previous")
    )


def build_serving_frame(readings: DataFrame) -> DataFrame:
    """Return the rows of :func:`select_serving_rows` with ``aqi`` and all model features."""
    return (
        with_lags(readings, "aqi", LAG_COUNT)
        .filter(_is_usable() & all_present(LAGS))
        .withColumns(calendar_features("datetime"))
        .select(*KEY, "aqi", *FEATURES)
    )


def select_serving_rows(readings: DataFrame) -> DataFrame:
    """Select complete readings whose AQI and 24 preceding AQIs are non-null, adding ``aqi_lag_1``.

    Counting consecutive non-null values is much cheaper than building the lags.
    """
    return filter_by_run_length(
        readings, "aqi", LAG_COUNT + 1, eligible=F.col("complete")
    )


def build_imputed_frame(readings: DataFrame) -> DataFrame:
    """Build null-free features for every reading; ``filled_features`` counts the imputed values."""
    # Calendar features sit between measures and lags and are never null, so no fill crosses them.
    imputation_exprs = {
        "filled_features": without_whole_stage_codegen(
            null_count(MODEL_MEASURES + LAGS)
        ),
        **forward_fill_across_columns(MODEL_MEASURES),
        **forward_fill_across_columns(LAGS, otherwise=CALENDAR[-1]),
    }
    return (
        with_lags(readings, "aqi", LAG_COUNT)
        .withColumns(calendar_features("datetime"))
        .withColumns(imputation_exprs)
        .select(*KEY, "filled_features", *FEATURES)
    )


def build_hourly_lag_frame(readings: DataFrame) -> DataFrame:
    """Return hourly ``aqi`` with gaps interpolated and lags exactly one hour apart.

    ``interpolated_values`` counts the interpolated values among ``aqi`` and its lags.
    """
    window = "PARTITION BY location_id ORDER BY hour_no"
    lagged = interpolate_hourly_aqi(readings).selectExpr(
        "location_id",
        "hour_no",
        "aqi",
        f"int(count_if(interpolated) OVER ({window} ROWS {LAG_COUNT} PRECEDING))"
        " AS interpolated_values",
        *(
            f"lag(aqi, {k}) OVER ({window}) AS {name}"
            for k, name in enumerate(LAGS, start=1)
        ),
    )
    return with_hour_start(lagged.filter(F.col(LAGS[-1]).isNotNull()))


def get_latest_seeds(serving_df: DataFrame) -> DataFrame:
    """Return each location's seed, the initial state for its forecast.

    A seed holds the latest serving row's datetime, measures and calendar features, with the AQI of
    the last ``seed_rows`` serving rows as lags. Remaining lags are padded with the oldest value.
    """
    return _build_seeds(_collect_recent_aqi(serving_df, ["location_id"]))


def get_daily_seeds(serving_df: DataFrame) -> DataFrame:
    """Return the result of :func:`get_latest_seeds` as of the end of each day with a serving row."""
    daily = _collect_recent_aqi(
        serving_df.withColumn("_date", F.to_date("datetime")), ["location_id", "_date"]
    )
    window = f"PARTITION BY location_id ORDER BY _date ROWS {LAG_COUNT - 1} PRECEDING"
    recent_aqi_sql = (
        f"slice(flatten(reverse(collect_list(_tail) OVER ({window}))), 1, {LAG_COUNT})"
    )
    return _build_seeds(daily.withColumn("_tail", F.expr(recent_aqi_sql)))


def _is_usable() -> Column:
    return F.expr("complete AND aqi IS NOT NULL")


def _role() -> Column:
    position = F.col("position") - LAG_COUNT
    length = F.col("series_length") - LAG_COUNT
    return F.when(position <= 0, "warmup").otherwise(
        chronological_split_label(position, length)
    )


def _collect_recent_aqi(serving_df: DataFrame, group_columns: list[str]) -> DataFrame:
    """Return each group's latest row, with its recent AQI values in ``_tail``, newest first."""
    return (
        get_latest_rows(serving_df, LAG_COUNT, group_columns)
        .groupBy(*group_columns)
        .agg(
            F.expr("sort_array(collect_list(struct(recency, aqi))).aqi AS _tail"),
            F.expr(
                f"min_by(struct(datetime, {', '.join(MODEL_MEASURES)}), recency) AS _last"
            ),
        )
    )


def _build_seeds(recent_aqi: DataFrame) -> DataFrame:
    lag_exprs = (
        f"coalesce(get(_tail, {k}), _oldest) AS {name}" for k, name in enumerate(LAGS)
    )
    return (
        recent_aqi.selectExpr(
            "location_id", "_last.*", "_tail", "element_at(_tail, -1) AS _oldest"
        )
        .selectExpr("*", "size(_tail) AS seed_rows", *lag_exprs)
        .withColumns(calendar_features("datetime"))
        .select(*KEY, "seed_rows", *FEATURES)
    )
