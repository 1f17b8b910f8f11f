"""DuckDB reference SQL that the tests use to verify the Spark query results.

The statements favour clarity over scalability. A file that starts with ``-- uses: a, b`` can
reference statements ``a`` and ``b`` as CTEs. Template variables such as ``$measures`` expand to
column groups, ``$measure_names`` to a list of column names, and ``$lags_as_columns`` to one column
per list element.
"""

import re
from pathlib import Path
from string import Template

from airtide import schema

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_COLUMN_GROUPS = {
    "weather_measure": schema.WEATHER,
    "air_measure": schema.AIR,
    "pollutant": schema.POLLUTANTS,
    "other_measure": [
        name for name in schema.MEASURES if name not in schema.POLLUTANTS
    ],
    "measure": schema.MEASURES,
    "model_measure": schema.MODEL_MEASURES,
    "observed_measure": schema.OBSERVED_WEATHER,
    "feature": schema.FEATURES,
}
_TEMPLATE_VARS = {
    **{
        f"{group}s": f"COLUMNS({list(names)})"
        for group, names in _COLUMN_GROUPS.items()
    },
    **{f"{group}_names": str(list(names)) for group, names in _COLUMN_GROUPS.items()},
    "lags_as_columns": ", ".join(
        f"lags[{i}] AS {c}" for i, c in enumerate(schema.LAGS, 1)
    ),
    "inputs_as_columns": ", ".join(
        f"inputs[{i}] AS {c}" for i, c in enumerate(schema.FEATURES, 1)
    ),
    "amounts_as_columns": ", ".join(f"amounts['{c}'] AS {c}" for c in schema.MEASURES),
}


def has_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL file."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build a self-contained statement over the input tables, with dependencies as CTEs."""
    dependencies = _resolve_dependencies(name)
    ctes = ",\n".join(
        f"{table} AS (\n{_render_template(table)})" for table in dependencies
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_render_template(name)})"
        if dependencies
        else _render_template(name)
    )


def _render_template(name: str) -> str:
    return Template(_SQL_FILES[name].read_text(encoding="utf-8")).substitute(
        _TEMPLATE_VARS
    )


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    header = re.match(r"-- uses: (.*)", _render_template(name))
    direct_deps = header.group(1).split(", ") if header else []
    return list(
        dict.fromkeys(
            dep
            for table in direct_deps
            for dep in [*_resolve_dependencies(table), table]
        )
    )
