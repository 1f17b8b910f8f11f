import json
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from airtide.operators.frames import build_training_frame
from airtide.operators.splits import random_split
from airtide.schema import FEATURES, KEY, OBSERVED_WEATHER
from tests import brute_force
from tests.compare import run_reference_query


def as_pandas(df, sort_cols):
    return df.toArrow().to_pandas().sort_values([*sort_cols], ignore_index=True)


def read_train_test_split(input_dir):
    pdf = (
        run_reference_query("aqi_training_frame", input_dir)
        .to_pandas()
        .sort_values([*KEY])
    )
    return (
        pdf[pdf["split"] == split].reset_index(drop=True) for split in ("train", "test")
    )


def ridge_predictions(train_pdf, scoring_pdf, feature_cols, label_col):
    x = train_pdf[[*feature_cols]].to_numpy(float)
    means, stddevs, coefficients, intercept = brute_force.fit_reference_ridge(
        x, train_pdf[label_col].to_numpy()
    )
    return (
        scoring_pdf[[*feature_cols]].to_numpy(float) - means
    ) / stddevs @ coefficients + intercept


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


@pytest.mark.parametrize("size", [1, 5, 6, 1_001, 300_001])
def test_random_split_has_exact_size_and_ignores_row_order(spark, size):
    def summarize_test_split(df):
        return (
            random_split(df, "id")
            .where("split = 'test'")
            .selectExpr("count(*)", "sum(id)")
        )

    row_count, id_sum = summarize_test_split(spark.range(size)).first()
    assert row_count == math.ceil(size / 5)
    assert summarize_test_split(spark.range(size - 1, -1, -1, 3)).first() == (
        row_count,
        id_sum,
    )
    assert size < 1_000 or id_sum / row_count == pytest.approx(size / 2, rel=0.1)
