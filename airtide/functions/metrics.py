"""Regression metrics as aggregate expressions, computable in a single pass for any grouping."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def mae(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute error."""
    return F.avg(F.abs(predicted - actual))


def rmse(actual: Column, predicted: Column) -> Column:
    """Compute the root mean squared error."""
    return F.sqrt(_mean_squared_error(actual, predicted))


def r2(actual: Column, predicted: Column) -> Column:
    """Compute R-squared. For constant actuals, return 1 for a perfect fit and 0 otherwise."""
    mse = _mean_squared_error(actual, predicted)
    r_squared = 1 - F.try_divide(mse, F.var_pop(actual))
    return F.when(has_multiple_values(actual), r_squared).otherwise(
        (mse == 0).cast("double")
    )


def accuracy(actual: Column, predicted: Column) -> Column:
    """Compute ``100 * (1 - MAE / mean actual)`` clamped to [0, 100]; null if the mean is 0."""
    score = 100 * (1 - F.try_divide(mae(actual, predicted), F.avg(actual)))
    return clamp(score, 0.0, 100.0)


def scores(actual: str, predicted: str) -> list[Column]:
    """Return ``mae``, ``rmse``, ``r2`` and ``accuracy`` aggregates for the two named columns."""
    columns = F.col(actual), F.col(predicted)
    return [
        metric(*columns).alias(metric.__name__) for metric in (mae, rmse, r2, accuracy)
    ]


def select_most_accurate(results: Sequence[dict]) -> dict:
    """Return the first result with the highest ``accuracy``, ranking nulls last."""
    return max(
        results,
        key=lambda result: -1 if result["accuracy"] is None else result["accuracy"],
    )


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has multiple distinct values. Unlike variance > 0, this is exact."""
    return F.min(value) < F.max(value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _mean_squared_error(actual: Column, predicted: Column) -> Column:
    return F.avg((predicted - actual) * (predicted - actual))
