"""Command-line interface for running airtide jobs against persistent storage."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from airtide.jobs import backfill, ingest, landed, repair, serving, training
from airtide.jobs.service import Service
from airtide.models.forecast import DEFAULT_HORIZON, HORIZONS
from airtide.models.forest import Forest
from airtide.models.pipeline import AqiForecaster, NoTrainRowsError
from airtide.models.portable import to_spark_model
from airtide.models.registry import (
    FORECASTER,
    PM25_BEST,
    ModelNotFoundError,
    Registry,
    load_for_serving,
    find_stored_forest,
)
from airtide.models.training import AQI_FOREST, PM25_FOREST, ForestSettings
from airtide.operators.aqi import with_aqi, with_aqi_labels
from airtide.operators.frames import build_serving_frame, select_serving_rows
from airtide.operators.keys import get_latest_rows
from airtide.operators.readings import add_aqi_and_completeness
from airtide.plans.catalog import discover_queries
from airtide.reports.air_quality import DEFAULT_ROLLING_WINDOW, ROLLING_WINDOWS
from airtide.reports.explanations import compute_feature_contributions
from airtide.reports.forecasts import build_latest_daily_view
from airtide.session import build_session
from airtide.sources.day_archive import DayArchive
from airtide.sources.exports import export_parquet
from airtide.sources.fallback import NoReadingsError
from airtide.sources.feeds import LIVE, SAME_DAY
from airtide.sources.inputs import InputTables
from airtide.sources.landing import Landing
from airtide.sources.store import Store
from airtide.streaming import closing, feeds, forecasts, pairing, readings, repeats

_USER_ERRORS = (
    AnalysisException,
    FileNotFoundError,
    ModelNotFoundError,
    NoReadingsError,
    NoTrainRowsError,
)


class RunContext:
    """Parsed arguments of a CLI invocation, with access to the tables and models they specify."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args

    @cached_property
    def inputs(self) -> InputTables:
        return InputTables(self.spark, self.args.input)

    @property
    def store(self) -> Store:
        return Store(
            self.spark, self.args.store, self.args.table, self.args.table_version
        )

    @property
    def registry(self) -> Registry:
        return Registry(self.spark, self.args.registry)

    def hours(self, default: timedelta) -> timedelta:
        """Return ``--hours`` as a timedelta, or ``default`` if it is not set."""
        return default if self.args.hours is None else timedelta(hours=self.args.hours)

    def readings(self) -> DataFrame:
        """Load readings with AQI from the ``--store`` feature table, or else the input table."""
        if self.args.store:
            return add_aqi_and_completeness(
                self.store.features.read_existing(), self.inputs.scale
            )
        return self.inputs.indexed_readings()

    def readings_or_history(self) -> DataFrame:
        """Like :meth:`readings`, but fall back to CSV history for locations without readings."""
        source = self.store if self.args.store else self.inputs
        return source.readings_or_history(self.inputs.scale)

    def observations(self) -> DataFrame:
        """Load the training data for the PM2.5 models."""
        return self.inputs.read("observations")

    def settings(self, base_settings: ForestSettings = AQI_FOREST) -> ForestSettings:
        """Return the forest settings with ``--task-rows`` and ``--edge-rows`` applied."""
        return replace(
            base_settings, task_rows=self.args.task_rows, edge_rows=self.args.edge_rows
        )

    def forest(self) -> Forest:
        """Load the selected model from ``--registry`` or its backup, or else the input tables."""
        name = self.args.model
        version = self.args.model_version
        if self.args.registry:
            return load_for_serving(self.registry, self.args.model_copy, name, version)
        forest = find_stored_forest(*self.inputs.models(), name, version)
        if forest is None:
            raise ModelNotFoundError(
                f"{self.args.input} holds no trees for that version of {name}"
            )
        return forest


_STREAMING_JOBS = {
    "hourly-ingest": lambda ctx, inputs, output_dir: feeds.hourly_ingest(
        *inputs.response_streams(), inputs.scale, output_dir
    ),
    "feed-join": lambda ctx, inputs, output_dir: feeds.feed_join(
        *inputs.response_streams(), output_dir
    ),
    "history": lambda ctx, inputs, output_dir: readings.append_new_readings(
        inputs.stream("readings"), output_dir
    ),
    "hourly-means": lambda ctx, inputs, output_dir: readings.build_hourly_means_job(
        inputs.stream("readings"), output_dir
    ),
    "board": lambda ctx, inputs, output_dir: readings.build_latest_aqi_job(
        inputs.stream("readings"), inputs.scale, output_dir, inputs.palette
    ),
    "forecasts": lambda ctx, inputs, output_dir: forecasts.build_forecast_job(
        inputs.stream("readings"),
        inputs.scale,
        ctx.forest(),
        output_dir,
        ctx.args.horizon,
    ),
    "errors": lambda ctx, inputs, output_dir: forecasts.build_forecast_error_job(
        inputs.stream("forecast_log"),
        inputs.stream("readings"),
        inputs.scale,
        output_dir,
    ),
    "pairing": lambda ctx, inputs, output_dir: pairing.pair_within(
        *inputs.response_streams(), output_dir, ctx.hours(pairing.DEFAULT_WAIT)
    ),
    "closed-hours": lambda ctx, inputs, output_dir: closing.closed_hours(
        inputs.stream("readings"),
        inputs.scale,
        output_dir,
        ctx.hours(closing.DEFAULT_WATERMARK_DELAY),
    ),
    "first-inserts": lambda ctx, inputs, output_dir: repeats.append_first_inserts(
        inputs.stream("readings"), output_dir, ctx.hours(repeats.DEFAULT_DISORDER)
    ),
}
_TRAINING_JOBS = {
    "forecaster": lambda ctx: training.train_forecaster(
        ctx.readings(), ctx.registry, ctx.settings()
    ),
    "per-location": lambda ctx: training.train_per_location(
        ctx.readings(), ctx.registry, ctx.settings()
    ),
    "aqi-ridge": lambda ctx: training.train_aqi_ridge(ctx.readings(), ctx.registry),
    "pm25-best": lambda ctx: training.train_pm25_best(
        ctx.observations(), ctx.registry, ctx.settings(PM25_FOREST)
    ),
    "pm25-ridge": lambda ctx: training.fit_pm25_ridge(ctx.observations(), ctx.registry),
}
_OPTIONS = {
    "input": dict(
        default=".", help="folder of the input tables; by default the current one"
    ),
    "output": dict(help="folder to write to"),
    "store": dict(
        help="root of the feature table, the CSV history and the quarantines"
    ),
    "table": dict(default=Store.table_name, help="name of the feature table"),
    "table-version": dict(type=int, default=Store.table_version, help="its version"),
    "csv-files": dict(
        help="folder of CSV files with a column or subfolder location_id"
    ),
    "landing": dict(help="folder of the providers' raw JSON files"),
    "follow": dict(
        metavar="FOLDER", help="read only new files, keeping track of them here"
    ),
    "new-files": dict(
        action="store_true", help="read only response files that are new"
    ),
    "archive": dict(help="folder of the archive of readings by date"),
    "days": dict(help="a date, or a Parquet table of location_id and reading_date"),
    "package": dict(help="folder of a forecaster saved as a Spark ML pipeline"),
    "jvm": dict(
        action="store_true", help="walk the trees without Python on the executors"
    ),
    "hours": dict(type=float, help="how long a stream with a watermark waits"),
    "batches": dict(type=int, default=1, help="number of separately published batches"),
    "feed": dict(choices=[LIVE, SAME_DAY], default=LIVE, help="which polls to ingest"),
    "registry": dict(help="folder of the model registry"),
    "model": dict(default=FORECASTER, help="name of the forest to serve"),
    "model-version": dict(type=int, help="its version; by default the newest stored"),
    "model-copy": dict(help="folder of the copy that stands in for the registry"),
    "horizon": dict(
        type=int, choices=HORIZONS, default=DEFAULT_HORIZON, help="hours ahead"
    ),
    "rolling-window": dict(
        type=int,
        choices=ROLLING_WINDOWS,
        metavar="HOURS",
        default=DEFAULT_ROLLING_WINDOW,
    ),
    "rows": dict(
        type=int, help="use only this many of each location's newest readings"
    ),
    "task-rows": dict(
        type=int,
        default=ForestSettings.task_rows,
        help="train rows in a task; changes no result",
    ),
    "edge-rows": dict(
        type=int,
        default=ForestSettings.edge_rows,
        help="train rows that place the bin edges",
    ),
    "now": dict(
        type=datetime.fromisoformat, help="time of the run; by default catch up"
    ),
    "every": dict(help="keep running, with a batch per interval such as '5 minutes'"),
    "files-per-batch": dict(
        type=int, default=InputTables.files_per_batch, help="micro-batch size"
    ),
    "kind": dict(choices=list(_TRAINING_JOBS), help="which model to train"),
    "job": dict(choices=list(_STREAMING_JOBS), help="which stream to run"),
    "name": dict(
        choices=sorted(discover_queries()), metavar="QUERY", help="which query to run"
    ),
}
_TABLE = "table table-version"
_MODEL = "registry model model-version model-copy"
_FOREST_OPTIONS = "task-rows edge-rows"

_parser = argparse.ArgumentParser(prog="airtide", description=__doc__)
_commands = _parser.add_subparsers(required=True, metavar="COMMAND")


def _command(name: str, required: str, optional: str = "") -> Callable:
    """Register the decorated function as a subcommand with ``--input`` and the listed options."""

    def register(handler: Callable[[RunContext], None]) -> Callable[[RunContext], None]:
        subparser = _commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        for option in ["input", *optional.split()]:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.set_defaults(action=handler)
        return handler

    return register


@_command("backfill", "store", _TABLE)
def _backfill(ctx: RunContext) -> None:
    """Convert landed archive responses to CSV and merge them into the store."""
    backfill.backfill(*ctx.inputs.responses(), ctx.store)
    backfill.load_archive(ctx.store)


@_command("plan-backfill", "output")
def _plan_backfill(ctx: RunContext) -> None:
    """Export the backfill windows that have not been fetched yet."""
    backfill.resume_backfill(
        ctx.inputs.read("locations"), *ctx.inputs.responses(), ctx.args.output
    )


@_command("load-csv", "store", f"csv-files {_TABLE}")
def _load_csv(ctx: RunContext) -> None:
    """Load CSV files, or else the history_lines table, into the feature table and CSV history."""
    if ctx.args.csv_files:
        ingest.import_csv_files(ctx.args.csv_files, ctx.store).groupBy(
            "status"
        ).count().show()
    else:
        ingest.load_csv_files(ctx.inputs.read("history_lines"), ctx.store)
        ingest.adopt_csv_files(ctx.inputs.read("history_lines"), ctx.store)


@_command("load-json", "landing store", f"follow every {_TABLE}")
def _load_json(ctx: RunContext) -> None:
    """Build the feature table from raw provider files, in batch or streaming mode."""
    landing = Landing(ctx.spark, ctx.args.landing)
    if ctx.args.follow:
        feeds.follow_landing(landing, ctx.store, ctx.args.follow).run(ctx.args.every)
    else:
        landed.ingest_landed_files(landing, ctx.store)


@_command("load-readings", "store", f"batches {_TABLE}")
def _load_readings(ctx: RunContext) -> None:
    """Upsert the input readings into the feature table and update the CSV history."""
    ingest.upsert_in_batches(ctx.inputs.read("readings"), ctx.store, ctx.args.batches)
    ingest.catch_up_history(ctx.inputs.read("readings"), ctx.store)


@_command("load-models", "registry")
def _load_models(ctx: RunContext) -> None:
    """Initialise a registry from the input tables of model versions and trees."""
    ctx.registry.adopt(*ctx.inputs.models())


@_command("ingest", "store", f"feed new-files {_TABLE}")
def _ingest(ctx: RunContext) -> None:
    """Ingest the current hour of every poll that has landed since the last run."""
    if ctx.args.new_files:
        streams = ctx.inputs.response_streams()
        feeds.follow_polls(*streams, ctx.store, datetime.now(), ctx.args.feed).run()
    else:
        ingest.ingest_new_polls(*ctx.inputs.responses(), ctx.store, feed=ctx.args.feed)


@_command("repair", "store output", _TABLE)
def _repair(ctx: RunContext) -> None:
    """Fill missing hours from responses and the CSV history; export the dates still to fetch."""
    history_df = ctx.store.history.read().drop("fetch_id")
    repair.repair_gaps(ctx.store, *ctx.inputs.responses(), history_df, ctx.args.output)


@_command("archive", "archive", f"store {_TABLE}")
def _archive(ctx: RunContext) -> None:
    """Write all current readings to an archive partitioned by date."""
    DayArchive(ctx.spark, ctx.args.archive).write(ctx.readings())


@_command("look-up", "archive days output")
def _look_up(ctx: RunContext) -> None:
    """Export archived readings with AQI for the given days, scanning only those partitions."""
    archive = DayArchive(ctx.spark, ctx.args.archive)
    days = ctx.args.days
    try:
        readings_df = archive.on(date.fromisoformat(days))
    except ValueError:
        readings_df = archive.look_up(ctx.spark.read.parquet(days))
    export_parquet(
        with_aqi_labels(with_aqi(readings_df, ctx.inputs.scale)), ctx.args.output
    )


@_command("quarantine", "store", _TABLE)
def _quarantine(ctx: RunContext) -> None:
    """Quarantine invalid responses from all feeds."""
    ingest.quarantine_responses(*ctx.inputs.responses(), ctx.store)


@_command("train", "kind registry", f"{_FOREST_OPTIONS} store {_TABLE}")
def _train(ctx: RunContext) -> None:
    """Train, evaluate and register a model."""
    _TRAINING_JOBS[ctx.args.kind](ctx)


@_command(
    "retrain", "registry model-copy output", f"horizon {_FOREST_OPTIONS} store {_TABLE}"
)
def _retrain(ctx: RunContext) -> None:
    """Train a new version of the forecaster and publish its forecast."""
    args = ctx.args
    serving.retrain_and_publish(
        ctx.readings(),
        ctx.registry,
        args.model_copy,
        args.output,
        args.horizon,
        ctx.settings(),
    )


@_command("forecast", "output", f"horizon store {_TABLE} {_MODEL}")
def _forecast(ctx: RunContext) -> None:
    """Export every location's forecast as CSV."""
    serving_df = select_serving_rows(ctx.readings())
    serving.publish_forecast(
        serving_df, ctx.forest(), ctx.args.output, ctx.args.horizon
    )


@_command("forecast-partial", "output", f"horizon store {_TABLE} {_MODEL}")
def _forecast_partial(ctx: RunContext) -> None:
    """Export forecasts as CSV, including locations where some measures are entirely missing."""
    args = ctx.args
    readings_df = ctx.readings_or_history()
    serving.publish_despite_absent_measures(
        readings_df, ctx.forest(), args.output, args.horizon
    )


@_command("forecast-per-location", "registry output", f"horizon store {_TABLE}")
def _forecast_per_location(ctx: RunContext) -> None:
    """Export forecasts from the per-location forests as CSV."""
    serving_df = select_serving_rows(ctx.readings())
    serving.publish_location_forecasts(
        serving_df, ctx.registry, ctx.args.output, ctx.args.horizon
    )


@_command("score", "output", f"jvm store {_TABLE} {_MODEL}")
def _score(ctx: RunContext) -> None:
    """Export a forest's prediction for every serving row as Parquet."""
    scored_df = serving.score(
        build_serving_frame(ctx.readings()), ctx.forest(), ctx.args.jvm
    )
    export_parquet(scored_df, ctx.args.output)


@_command("explain", "output", f"store {_TABLE} {_MODEL}")
def _explain(ctx: RunContext) -> None:
    """Export the feature contributions to each location's predictions as Parquet."""
    report_df = compute_feature_contributions(
        build_serving_frame(ctx.readings()), ctx.forest()
    )
    export_parquet(report_df, ctx.args.output)


@_command("package", "package", _FOREST_OPTIONS)
def _package(ctx: RunContext) -> None:
    """Train the forecaster and save it with its preprocessing as a Spark ML pipeline model."""
    row_limits = {"task_rows": ctx.args.task_rows, "edge_rows": ctx.args.edge_rows}
    forecaster = AqiForecaster(ctx.inputs.breakpoints(), **row_limits)
    forecaster.fit(ctx.inputs.read("readings")).save(ctx.args.package)


@_command("score-package", "package output")
def _score_package(ctx: RunContext) -> None:
    """Score the raw readings with a saved Spark ML pipeline and export the result as Parquet."""
    model = PipelineModel.load(ctx.args.package)
    export_parquet(model.transform(ctx.inputs.read("readings")), ctx.args.output)


@_command("export-model", "output", _MODEL)
def _export_model(ctx: RunContext) -> None:
    """Save a forest as a native Spark ML model that can be loaded without this library."""
    to_spark_model(ctx.forest()).save(ctx.args.output)


@_command("score-pm25", "registry output", "model-version")
def _score_pm25(ctx: RunContext) -> None:
    """Score all observations with the best registered PM2.5 model and export them as Parquet."""
    model = ctx.registry.load(PM25_BEST, ctx.args.model_version)
    export_parquet(model.score(ctx.observations()), ctx.args.output)


@_command("daily-view", "output")
def _daily_view(ctx: RunContext) -> None:
    """Export a daily view of each location's latest logged forecast as CSV."""
    serving.publish_days(
        build_latest_daily_view(ctx.inputs.read("forecast_log")), ctx.args.output
    )


@_command("dashboard", "output", f"horizon rolling-window rows store {_TABLE} {_MODEL}")
def _dashboard(ctx: RunContext) -> None:
    """Export all dashboard datasets."""
    args = ctx.args
    readings_df = ctx.readings_or_history()
    serving.refresh_dashboard(
        get_latest_rows(readings_df, args.rows) if args.rows else readings_df,
        ctx.forest(),
        args.output,
        args.horizon,
        args.rolling_window,
        ctx.inputs.palette,
    )


@_command(
    "cold-start",
    "store registry model-copy output",
    f"horizon {_FOREST_OPTIONS} {_TABLE}",
)
def _cold_start(ctx: RunContext) -> None:
    """Bootstrap the service from landed responses and publish its first forecast."""
    service = Service(ctx.store, ctx.registry, ctx.inputs.scale, ctx.settings())
    args = ctx.args
    service.cold_start(
        *ctx.inputs.responses(), args.model_copy, args.output, args.horizon
    )


@_command("service", "store registry", f"now new-files {_FOREST_OPTIONS} {_TABLE}")
def _service(ctx: RunContext) -> None:
    """Run any hourly ingestion and twelve-hourly retraining jobs that are due."""
    service = Service(ctx.store, ctx.registry, ctx.inputs.scale, ctx.settings())
    if ctx.args.new_files:
        service.run_on_new_files(
            *ctx.inputs.response_streams(), ctx.args.now or datetime.now()
        )
    elif ctx.args.now:
        service.run(*ctx.inputs.responses(), ctx.args.now)
    else:
        service.catch_up(*ctx.inputs.responses())


@_command("stream", "job output", f"every files-per-batch horizon hours {_MODEL}")
def _stream(ctx: RunContext) -> None:
    """Run a streaming job until all available data is processed, or indefinitely."""
    inputs = replace(ctx.inputs, files_per_batch=ctx.args.files_per_batch)
    _STREAMING_JOBS[ctx.args.job](ctx, inputs, ctx.args.output).run(ctx.args.every)


@_command("release", "now output", "hours")
def _release(ctx: RunContext) -> None:
    """Run the pairing stream and flush timed-out responses, even if a provider is idle."""
    _STREAMING_JOBS["pairing"](ctx, ctx.inputs, ctx.args.output).advance_clock(
        ctx.args.now
    )


@_command("pending", "job output", "hours")
def _pending(ctx: RunContext) -> None:
    """Export a stream's buffered responses or open hours to OUTPUT/pending, even while it runs."""
    match job := _STREAMING_JOBS[ctx.args.job](ctx, ctx.inputs, ctx.args.output):
        case pairing.Pairing():
            pending_df = job.waiting()
        case closing.ClosedHoursJob():
            pending_df = job.open_hours()
        case _:
            _parser.error(
                "only pairing and closed-hours hold rows back until a deadline"
            )
    export_parquet(pending_df, f"{ctx.args.output}/pending")


@_command("recover", "job output", "hours")
def _recover(ctx: RunContext) -> None:
    """Process a stopped stream's backlog and export dropped late data to OUTPUT/recovered."""
    match job := _STREAMING_JOBS[ctx.args.job](ctx, ctx.inputs, ctx.args.output):
        case pairing.Pairing():
            recovered_df = job.dropped_hours(*ctx.inputs.responses())
        case closing.ClosedHoursJob():
            job.run()
            recovered_df = job.corrections(ctx.inputs.read("readings"))
        case repeats.FirstInsertsJob():
            recovered_df = job.recover(ctx.inputs.read("readings"))
        case _:
            _parser.error(f"{ctx.args.job} has no watermark and drops nothing")
    export_parquet(recovered_df, f"{ctx.args.output}/recovered")


@_command("list-files", "store", _TABLE)
def _list_files(ctx: RunContext) -> None:
    """Print the current data files of every table in the store."""
    print(*(path for table in ctx.store.tables() for path in table.files()), sep="\n")


@_command("query", "name", "output")
def _query(ctx: RunContext) -> None:
    """Show the first rows of a named query, or write the full result to a new Parquet directory."""
    result_df = discover_queries()[ctx.args.name](ctx.spark, ctx.args.input)
    if ctx.args.output:
        result_df.write.parquet(ctx.args.output)
    else:
        result_df.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airtide").setLevel(logging.INFO)
    try:
        args.action(RunContext(build_session(), args))
    except _USER_ERRORS as error:
        _parser.exit(1, f"airtide: {error}\n")
