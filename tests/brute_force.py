"""Row-by-row reference implementations for logic that cannot be expressed in SQL."""

from datetime import timedelta
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq

from airtide.schema import LAGS


def load_trees(data_dir, model_id):
    trees = pq.read_table(f"{data_dir}/model_trees.parquet").to_pylist()
    return [tree for tree in trees if tree["model_id"] == model_id]


def find_leaf(tree, row):
    node = 0
    while tree["low_child"][node] >= 0:
        use_low_child = row[tree["feature"][node]] <= tree["threshold"][node]
        node = tree["low_child" if use_low_child else "high_child"][node]
    return node


def predict(trees, row):
    return fmean(tree["node_value"][find_leaf(tree, row)] for tree in trees)


def forecast(trees, seed_row, hours=72, advance_calendar=False):
    """Forecast recursively from a seed row and return (time, prediction) for each hour."""
    row, predictions = dict(seed_row), []
    for step in range(1, hours + 1):
        time = seed_row["datetime"] + timedelta(hours=step)
        if advance_calendar:
            row.update(hour=time.hour, day=time.day, month=time.month)
        else:
            row.update(hour=(seed_row["hour"] + step - 1) % 24)
        prediction = predict(trees, row)
        row.update(zip(LAGS, [prediction, *(row[name] for name in LAGS)]))
        predictions.append((time, prediction))
    return predictions


def fit_reference_ridge(x, y):
    """Fit ridge by augmented least squares and return (means, stds, coefficients, intercept)."""
    means = x.mean(axis=0)
    stds = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1.0)
    design = np.column_stack([(x - means) / stds, np.ones(len(x))])
    penalty = np.eye(x.shape[1], x.shape[1] + 1)
    solution = np.linalg.lstsq(
        np.vstack([design, penalty]), np.pad(y, (0, x.shape[1]))
    )[0]
    return means, stds, solution[:-1], solution[-1]
