"""Build the feature table directly from raw provider responses in the landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.schema import align_to_schema
from airtide.session import run_concurrently, stage
from airtide.sources import feeds
from airtide.sources.landing import Landing
from airtide.sources.store import FEATURE_ROWS, Store

_PROVIDERS = feeds.WEATHER_PROVIDER, feeds.AIR_PROVIDER


def ingest_landed_files(landing: Landing, store: Store) -> None:
    """Run :func:`store_fetches` and :func:`quarantine_files` on all files, reading each once.

    Both merge by key, so reruns are idempotent, even after an interrupted run.
    """
    landed_df = stage(landing.read())
    run_concurrently(
        store.spark,
        lambda: store_fetches(*_split_by_provider(landed_df), store),
        lambda: quarantine_files(landed_df, store),
    )


def store_fetches(weather_df: DataFrame, air_df: DataFrame, store: Store) -> None:
    """Upsert all hours from valid backfills and the current hour from valid polls.

    For each hour, the entire row comes from the highest ``fetch_id``, regardless of feed.
    """
    hourly_df = feeds.select_hours_to_store(
        feeds.join_valid_responses(weather_df, air_df)
    ).withColumn(
        "inserted_at", F.when(F.col("feed") != feeds.ARCHIVE, F.col("fetched_at"))
    )
    store.features.upsert(
        align_to_schema(hourly_df, FEATURE_ROWS), [F.desc_nulls_last("fetch_id")]
    )


def quarantine_files(landed_df: DataFrame, store: Store) -> None:
    """Quarantine invalid files with a reason; paths outside the landing layout get ``bad_path``."""
    quarantine_df = landed_df.filter("source IS NULL").withColumn(
        "reason", F.lit("bad_path")
    )
    for provider_df, provider in zip(_split_by_provider(landed_df), _PROVIDERS):
        invalid_df = feeds.parse_responses(provider_df, provider).filter(
            "reason IS NOT NULL"
        )
        quarantine_df = quarantine_df.unionByName(
            invalid_df.select(*quarantine_df.columns)
        )
    store.bad_files.insert_absent(stage(quarantine_df))


def _split_by_provider(landed_df: DataFrame) -> list[DataFrame]:
    return [
        landed_df.filter(F.col("source") == provider.name) for provider in _PROVIDERS
    ]
