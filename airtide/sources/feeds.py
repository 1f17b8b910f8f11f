"""Validate landed provider responses, parse hourly rows and join weather with air quality.

A response has a JSON ``body`` whose ``hourly`` object has parallel arrays: ``time`` and one per
measure. Each fetch calls both providers, so ``fetch_id`` is the join key of the two tables, and
rows of one table with the same ``fetch_id`` are duplicates. Hours are matched within the joined
row, so the only shuffle is of whole responses by ``fetch_id``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.functions.clock import FEED_TIME_PATTERN, parse_time
from airtide.functions.numbers import finite_or_null_columns, parse_number
from airtide.operators.columns import with_column_no_pushdown
from airtide.schema import AIR, MEASURES, WEATHER

# The feeds: a backfill window, the hourly poll for the whole day, the hourly poll of the archive.
ARCHIVE = "archive"
LIVE = "live"
SAME_DAY = "same_day"

_CURRENT_HOUR_SQL = "array_max(filter(shared_times, t -> t <= fetched_at))"
_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "mismatch"}


@dataclass(frozen=True)
class Provider:
    """One of the two APIs called by each fetch."""

    name: str
    measures: tuple[str, ...]


WEATHER_PROVIDER = Provider("weather", WEATHER)
AIR_PROVIDER = Provider("air", AIR)


def filter_by_feed(responses: DataFrame, feed: str) -> DataFrame:
    """Filter responses to one feed. A joined pair belongs to the feed of its weather response."""
    return responses.filter(F.col("feed") == feed)


def parse_responses(responses: DataFrame, provider: Provider) -> DataFrame:
    """Add the ``times`` and ``values`` arrays and a rejection ``reason`` (null if valid).

    ``values`` has one struct of the provider's measures per timestamp. The reason is the first
    match among ``http_error``, ``bad_json``, ``no_hourly``, ``missing_array``, ``unequal_lengths``
    and ``bad_time``. A non-numeric measure value becomes null without invalidating the response.
    """
    decoded_df = with_column_no_pushdown(responses, "_answer", _answer(provider))
    times = F.transform(
        "_answer.hourly.time", lambda text: parse_time(text, FEED_TIME_PATTERN)
    )
    arrays = [f"_answer.hourly.{name}" for name in provider.measures]
    reason = f"""CASE
        WHEN NOT http_status <=> 200 THEN 'http_error'
        WHEN _answer IS NULL THEN 'bad_json'
        WHEN _answer.hourly IS NULL THEN 'no_hourly'
        WHEN {' OR '.join(f'{a} IS NULL' for a in ['times', *arrays])} THEN 'missing_array'
        WHEN {' OR '.join(f'size({a}) != size(times)' for a in arrays)} THEN 'unequal_lengths'
        WHEN exists(times, t -> t IS NULL) THEN 'bad_time'
    END"""
    return with_column_no_pushdown(decoded_df, "times", times).selectExpr(
        "* EXCEPT (_answer)",
        f"{reason} AS reason",
        f"arrays_zip({', '.join(arrays)}) AS values",
    )


def explode_responses(responses: DataFrame, provider: Provider) -> DataFrame:
    """Explode each valid response into one typed row per array position (``hour_index``)."""
    return (
        parse_responses(_deduplicate_successful_responses(responses), provider)
        .filter("reason IS NULL")
        .selectExpr("*", "posexplode(arrays_zip(times, values)) AS (hour_index, at)")
        .selectExpr(
            "fetch_id",
            "hour_index",
            "location_id",
            "feed",
            "at.times AS datetime",
            "at.values.*",
        )
        .withColumns(finite_or_null_columns(provider.measures))
    )


def get_rejected_responses(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Return the raw invalid responses, deduplicated, with their ``source`` and ``reason``."""
    rejected_weather, rejected_air = (
        parse_responses(responses, provider)
        .filter("reason IS NOT NULL")
        .select(F.lit(provider.name).alias("source"), *responses.columns, "reason")
        for responses, provider in ((weather, WEATHER_PROVIDER), (air, AIR_PROVIDER))
    )
    return rejected_weather.unionByName(rejected_air).dropDuplicates(
        ["source", "fetch_id"]
    )


def join_valid_responses(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Join weather and air responses into one row per fetch where both are valid.

    Each row has the weather row's columns, ``shared_times`` (the distinct times in both bodies)
    and each side's arrays for :func:`explode_shared_hours` and :func:`select_current_hours`.
    """
    valid_weather = decode_valid_responses(
        _deduplicate_successful_responses(weather), WEATHER_PROVIDER
    )
    # Decode air bodies after the join to avoid decoding those of other feeds.
    air_bodies = (
        _deduplicate_successful_responses(air)
        .select("fetch_id", "http_status", "body")
        .hint("merge")
    )
    pairs = decode_valid_responses(
        valid_weather.join(air_bodies, "fetch_id"), AIR_PROVIDER
    )
    return pairs.withColumn(
        "shared_times", F.array_intersect("weather_times", "air_times")
    )


def explode_shared_hours(pairs: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each pair's ``shared_times`` into rows with all measures and ``extra_columns``."""
    hours = f"""CASE
        WHEN weather_times = shared_times AND air_times = shared_times
            THEN arrays_zip(shared_times, weather_values, air_values)
        ELSE transform(shared_times, t -> struct(t AS shared_times, {_values_at_sql('t')}))
    END"""
    exploded_df = pairs.selectExpr(
        "fetch_id", "location_id", "feed", *extra_columns, f"inline({hours})"
    )
    return _flatten(exploded_df.withColumnRenamed("shared_times", "datetime"))


def explode_all_hours(pairs: DataFrame) -> DataFrame:
    """Explode each fetch into one row per timestamp in either response.

    Each side comes from :func:`decode_valid_responses`, and one may be null. ``status`` indicates
    which sides contain the timestamp. The measures of a missing side are null.
    """
    times = (
        "array_union(coalesce(weather_times, array()), coalesce(air_times, array()))"
    )
    hours = f"""CASE
        WHEN coalesce(weather_times, times) = times AND coalesce(air_times, times) = times
            THEN transform(times, (t, i) -> struct(
                t, get(weather_values, i) AS weather_values, get(air_values, i) AS air_values
            ))
        ELSE transform(times, t -> struct(t, {_values_at_sql('t')}))
    END"""
    status = """CASE WHEN air_values IS NULL THEN 'weather_only'
                     WHEN weather_values IS NULL THEN 'air_only' ELSE 'paired' END"""
    return _flatten(
        pairs.withColumn("times", F.expr(times))
        .selectExpr("fetch_id", "location_id", "fetched_at", f"inline({hours})")
        .selectExpr(
            "fetch_id", "t AS datetime", f"{status} AS status", "* EXCEPT (fetch_id, t)"
        )
    )


def select_hours_to_store(pairs: DataFrame) -> DataFrame:
    """Select the hourly rows to write to the feature table, with their ``fetched_at``.

    Backfills contribute all shared hours (:func:`explode_shared_hours`) and polls only the
    current hour (:func:`select_current_hours`).
    """
    times_to_store = f"IF(feed = '{ARCHIVE}', shared_times, array_compact(array({_CURRENT_HOUR_SQL})))"
    known_feed_pairs = pairs.filter(F.col("feed").isin(ARCHIVE, LIVE, SAME_DAY))
    return explode_shared_hours(
        known_feed_pairs.withColumn("shared_times", F.expr(times_to_store)),
        "fetched_at",
    )


def select_current_hours(pairs: DataFrame) -> DataFrame:
    """Return each valid pair's latest shared hour at or before ``fetched_at``, if any."""
    current_df = with_column_no_pushdown(pairs, "datetime", F.expr(_CURRENT_HOUR_SQL))
    current_df = current_df.filter("datetime IS NOT NULL")
    values = f"inline(array(struct({_values_at_sql('datetime')})))"
    return _flatten(
        current_df.selectExpr(
            "fetch_id", "location_id", "fetched_at", "datetime", values
        )
    )


def decode_valid_responses(responses: DataFrame, provider: Provider) -> DataFrame:
    """Return valid responses, with bodies decoded to ``<provider>_times`` and ``<provider>_values``.

    Both arrays are reversed so that a lookup finds the last occurrence of a duplicate timestamp.
    """
    valid_df = parse_responses(responses, provider).filter("reason IS NULL")
    return valid_df.selectExpr(
        "* EXCEPT (http_status, body, reason, times, values)",
        f"reverse(times) AS {provider.name}_times",
        f"reverse(values) AS {provider.name}_values",
    )


def _deduplicate_successful_responses(responses: DataFrame) -> DataFrame:
    return responses.filter("http_status = 200").dropDuplicates(["fetch_id"])


def _values_at_sql(time_expr: str) -> str:
    return ", ".join(
        f"get({side}_values, int(array_position({side}_times, {time_expr})) - 1) AS {side}_values"
        for side in ("weather", "air")
    )


def _flatten(hourly_df: DataFrame) -> DataFrame:
    flattened_df = hourly_df.selectExpr(
        "* EXCEPT (weather_values, air_values)", "weather_values.*", "air_values.*"
    )
    return flattened_df.withColumns(finite_or_null_columns(MEASURES))


def _answer(provider: Provider) -> Column:
    """Parse the body as ``struct<hourly: struct<time, measures...>>``; null unless a single object.

    Nearly all bodies contain unquoted numbers and are decoded directly to doubles. Only those with
    a schema mismatch fall back to string parsing, which is several times slower.
    """
    # The parser stops after the first JSON value, so wrap the body in an array between two sentinels.
    # They hold the body's hash, which it cannot contain, so it cannot inject items or spoof the end.
    body_hash = F.xxhash64("body")
    sentinel = F.format_string('{"seal":%d}', body_hash)
    wrapped = F.concat(
        F.lit('{"items":['), F.concat_ws(",", sentinel, "body", sentinel), F.lit("]}")
    )

    def decode(element_type: str) -> Column:
        array_fields = ", ".join(
            f"{name}: array<{element_type}>" for name in provider.measures
        )
        item_type = (
            f"struct<seal: bigint, hourly: struct<time: array<string>, {array_fields}>>"
        )
        return F.from_json(
            wrapped, f"items array<{item_type}>, mismatch string", _JSON_OPTIONS
        )

    def extract_payload(decoded: Column, convert: Callable[[Column], Column]) -> Column:
        first, payload, last = (F.get(decoded["items"], index) for index in range(3))
        is_single_object = (
            (first["seal"] == body_hash)
            & (last["seal"] == body_hash)
            & payload.isNotNull()
        )
        return F.when(
            is_single_object, F.struct(convert(payload["hourly"]).alias("hourly"))
        )

    def parse_measures(hourly: Column) -> Column:
        numbers = (
            F.transform(hourly[m], parse_number).alias(m) for m in provider.measures
        )
        return F.when(
            hourly.isNotNull(), F.struct(hourly["time"].alias("time"), *numbers)
        )

    def extract_with_fallback(decoded: Column) -> Column:
        from_strings = _evaluate_once(
            decode("string"), lambda strings: extract_payload(strings, parse_measures)
        )
        from_doubles = extract_payload(decoded, lambda hourly: hourly)
        return F.when(decoded["mismatch"].isNull(), from_doubles).otherwise(
            from_strings
        )

    return _evaluate_once(decode("double"), extract_with_fallback)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]
