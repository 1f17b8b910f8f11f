"""The breakpoint scale that maps pollutant concentrations to AQI values."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# US EPA breakpoints by pollutant, in tie-break order: the column name, the divisor that converts
# µg/m³ to the unit of its bands, and the bands as (c_lo, c_hi, i_lo, i_hi).
_EPA_BREAKPOINTS = {
    "PM2.5": (
        "pm2_5",
        1.0,
        [
            (0.0, 12.0, 0, 50),
            (12.1, 35.4, 51, 100),
            (35.5, 55.4, 101, 150),
            (55.5, 150.4, 151, 200),
            (150.5, 250.4, 201, 300),
            (250.5, 350.4, 301, 400),
            (350.5, 500.4, 401, 500),
        ],
    ),
    "PM10": (
        "pm10",
        1.0,
        [
            (0, 54, 0, 50),
            (55, 154, 51, 100),
            (155, 254, 101, 150),
            (255, 354, 151, 200),
            (355, 424, 201, 300),
            (425, 504, 301, 400),
            (505, 604, 401, 500),
        ],
    ),
    "O3": (
        "ozone",
        2.0,
        [
            (0, 54, 0, 50),
            (55, 70, 51, 100),
            (71, 85, 101, 150),
            (86, 105, 151, 200),
            (106, 200, 201, 300),
        ],
    ),
    "NO2": (
        "nitrogen_dioxide",
        1.88,
        [
            (0, 53, 0, 50),
            (54, 100, 51, 100),
            (101, 360, 101, 150),
            (361, 649, 151, 200),
            (650, 1249, 201, 300),
        ],
    ),
    "SO2": (
        "sulphur_dioxide",
        2.62,
        [
            (0, 35, 0, 50),
            (36, 75, 51, 100),
            (76, 185, 101, 150),
            (186, 304, 151, 200),
            (305, 604, 201, 300),
        ],
    ),
    "CO": (
        "carbon_monoxide",
        1145.0,
        [
            (0.0, 4.4, 0, 50),
            (4.5, 9.4, 51, 100),
            (9.5, 12.4, 101, 150),
            (12.5, 15.4, 151, 200),
            (15.5, 30.4, 201, 300),
        ],
    ),
}

POLLUTANT_NAMES = tuple(_EPA_BREAKPOINTS)

# Scales with up to this many bands are inlined in the query. Larger ones use a join.
MAX_BANDS = 1_000


class Band(NamedTuple):
    """Maps the inclusive concentration range ``[c_lo, c_hi]`` to the AQI range ``[i_lo, i_hi]``."""

    c_lo: float
    c_hi: float
    i_lo: float
    i_hi: float
    band_id: int


@dataclass(frozen=True)
class Pollutant:
    """A pollutant's column name, unit conversion and bands in ascending order."""

    name: str
    measure: str
    divisor: float
    bands: tuple[Band, ...]

    @property
    def concentration(self) -> str:
        """SQL expression that converts the measure to the unit of the bands."""
        return f"(`{self.measure}` / {self.divisor!r}D)"

    def sub_index(self, band: Band) -> str:
        """Build a SQL expression that linearly interpolates the sub-index within a band."""
        slope = (band.i_hi - band.i_lo) / (band.c_hi - band.c_lo)
        return f"{slope!r}D * ({self.concentration} - {band.c_lo!r}D) + {band.i_lo!r}D"

    def by_band(
        self,
        inside: Callable[[Band], str],
        past: Callable[[Band], str] = lambda band: "NULL",
        below: str = "NULL",
    ) -> str:
        """Build a SQL ``CASE`` expression that branches on the concentration's band.

        Uses ``inside`` within a band, ``past`` above a band but below the next (if any), and
        ``below`` under the first band. Null, NaN and positive infinity evaluate to null.
        """
        branches, gap_expr = [], below
        for band in self.bands:
            branches.append(
                f"WHEN {self.concentration} < {band.c_lo!r}D THEN {gap_expr}"
            )
            branches.append(
                f"WHEN {self.concentration} <= {band.c_hi!r}D THEN {inside(band)}"
            )
            gap_expr = past(band)
        branches.append(
            f"WHEN {self.concentration} < double('Infinity') THEN {gap_expr}"
        )
        return f"CASE {' '.join(branches)} END"


class PollutantGrid(NamedTuple):
    """A pollutant's range from ``bottom`` to ``top``, split into ``cells`` equal-width bins."""

    name: str
    measure: str
    divisor: float
    bottom: float
    top: float
    cells: int

    def cell(self, concentration: Column) -> Column:
        """Return the grid cell index of a concentration, clamped to ``[0, cells]``."""
        position = (concentration - self.bottom) / (self.top - self.bottom) * self.cells
        return F.greatest(F.least(position, F.lit(self.cells)), F.lit(0)).cast("bigint")


@dataclass(frozen=True)
class BandTable:
    """A scale of any size, backed by a ``bands`` DataFrame of ``size`` rows keyed by grid cell."""

    axes: Sequence[PollutantGrid]
    bands: DataFrame
    size: int


# Both representations list the six pollutants in POLLUTANT_NAMES order.
Scale = Sequence[Pollutant] | BandTable


def epa_scale() -> list[Pollutant]:
    """Return the built-in US EPA scale."""
    band_ids = count(1)
    return [
        Pollutant(
            name, measure, divisor, tuple(Band(*band, next(band_ids)) for band in bands)
        )
        for name, (measure, divisor, bands) in _EPA_BREAKPOINTS.items()
    ]


def breakpoint_records(scale: Sequence[Pollutant]) -> list[dict]:
    """Convert a scale to breakpoint table records in the format :func:`read_scale` expects."""
    return [
        {
            "pollutant": p.name,
            "measure_name": p.measure,
            "divisor": p.divisor,
            **band._asdict(),
        }
        for p in scale
        for band in p.bands
    ]


def read_scale(breakpoints_df: DataFrame) -> list[Pollutant]:
    """Read a scale from a small breakpoint table with one row per band."""
    rows = breakpoints_df.take(MAX_BANDS + 1)
    if len(rows) > MAX_BANDS:
        raise ValueError(f"a breakpoint table may hold at most {MAX_BANDS} bands")
    scale = []
    for name in POLLUTANT_NAMES:
        band_rows = [row for row in rows if row.pollutant == name]
        if not band_rows:
            raise ValueError(f"the breakpoint table has no bands for {name}")
        bands = sorted(
            Band(*(row[field] for field in Band._fields)) for row in band_rows
        )
        scale.append(
            Pollutant(
                name, band_rows[0].measure_name, band_rows[0].divisor, tuple(bands)
            )
        )
    return scale


def pollutant_name(index: Column) -> Column:
    """Return the name at ``index`` in :data:`POLLUTANT_NAMES`, or ``N/A`` for null."""
    return F.coalesce(F.get(F.lit(list(POLLUTANT_NAMES)), index), F.lit("N/A"))
