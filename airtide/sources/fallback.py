"""Load readings from the feature table, falling back to the CSV history."""

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.functions.scale import Scale
from airtide.operators.readings import add_aqi_and_completeness, with_fallback

log = logging.getLogger(__name__)

SourceLoader = Callable[[], DataFrame]


class NoReadingsError(RuntimeError):
    """Raised when neither the feature table nor the CSV history can be read."""


def load_readings(
    load_table: SourceLoader, load_csv: SourceLoader, scale: Scale | None = None
) -> DataFrame:
    """Load each location's readings from the table, or from the CSV history if the table has none.

    The ``source`` column is ``table`` or ``csv``. A source that fails to load is logged and
    skipped; if both fail, :class:`NoReadingsError` reports both causes. If ``scale`` is given,
    :func:`add_aqi_and_completeness` runs per source, since only one of them may already have an AQI.
    """
    source_dfs, failures = [], []
    for source, load_source in (("table", load_table), ("csv", load_csv)):
        try:
            source_dfs.append(load_source().withColumn("source", F.lit(source)))
        except (PySparkException, Py4JJavaError, FileNotFoundError) as error:
            failures.append(f"{source}: {str(error).splitlines()[0]}")
            log.warning("cannot read readings from %s", failures[-1])
    if not source_dfs:
        raise NoReadingsError(
            f"no source of readings can be read ({'; '.join(failures)})"
        )
    if scale is not None:
        source_dfs = [add_aqi_and_completeness(df, scale) for df in source_dfs]
    return with_fallback(*source_dfs) if len(source_dfs) == 2 else source_dfs[0]
