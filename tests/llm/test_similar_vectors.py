import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from airtide.llm import similar_vectors, tiles
from airtide.llm.rotation_codes import Quantizer
from airtide.llm.similar_vectors import VectorSearchConfig, similar_vector_groups
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns

COLUMNS = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(noise - np.vecdot(noise, vectors)[:, None] * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("cosine", [0.0, 0.9])
def test_cosine_estimates_are_unbiased_and_match_reported_standard_error(cosine):
    rng = np.random.default_rng(0)
    quantizer = Quantizer(64)
    vectors = normalize_vectors(rng.standard_normal((2000, 64)))
    left = quantizer.encode(vectors)
    right = quantizer.encode(make_vectors_at_cosine(vectors, cosine, rng))
    std_errors = quantizer.error(left[1], right[1], cosine)
    z_scores = (quantizer.estimate(*left, *right) - cosine) / std_errors
    assert np.diag(z_scores).mean() == pytest.approx(0, abs=0.08)
    assert np.diag(z_scores).std() == pytest.approx(1, abs=0.08)


@pytest.mark.parametrize("table_rows", [10**4, 10**9])
def test_lsh_banding_maintains_recall_as_table_grows(table_rows):
    rng = np.random.default_rng(0)
    config = VectorSearchConfig()
    vectors = normalize_vectors(rng.standard_normal((2000, 64)))
    left_keys, right_keys = (
        config.banding(table_rows).keys(config.quantizer(64).encode(side)[0])
        for side in (vectors, make_vectors_at_cosine(vectors, 0.9, rng))
    )
    assert (left_keys == right_keys).any(axis=1).mean() >= 0.999


def test_similarity_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.standard_normal((200, 24)))
    repeated_center = np.repeat(base_vectors[:1], 400, axis=0)
    vectors = [
        *base_vectors.tolist(),
        *(
            7
            * make_vectors_at_cosine(
                base_vectors, rng.uniform(0.89, 0.91, (200, 1)), rng
            )
        ).tolist(),
        *make_vectors_at_cosine(
            repeated_center, 1 - rng.exponential(0.012, (400, 1)), rng
        ).tolist(),
        *[None, [], [0.0] * 24, [1.0, None], [1.0, math.nan], [1.0, math.inf]] * 2,
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0, 0.0],
    ]
    rows = [*enumerate(vectors), (5, vectors[5]), (6, vectors[7]), (None, vectors[8])]
    df = with_conflicting_columns(spark.createDataFrame(rows, COLUMNS))
    actual = similar_vector_groups(df, VectorSearchConfig(block_rows=64)).collect()
    assert Counter(actual) == Counter(brute_force.similar_vectors(rows))


def test_rows_per_band_scale_linearly_for_loose_cluster(spark, monkeypatch):
    def spy_tile_assignment(members, block_rows):
        tiled_df = assign_tiles(members, block_rows)
        rows_by_band.update(tiled_df.groupBy("band").count().collect())
        return tiled_df

    assign_tiles = tiles.deal
    rows_by_band = {}
    rng = np.random.default_rng(2)
    monkeypatch.setattr(tiles, "deal", spy_tile_assignment)
    monkeypatch.setattr(similar_vectors, "BANDS_AT_ONCE", 10)
    base_vectors = normalize_vectors(rng.standard_normal((200, 64)))
    cluster = make_vectors_at_cosine(
        np.repeat(base_vectors[:1], 2_000, axis=0), math.sqrt(0.92), rng
    )
    vectors = [*base_vectors.tolist(), *cluster.tolist()]
    df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors})
    )
    actual = similar_vector_groups(df, VectorSearchConfig(block_rows=128)).collect()
    diff = np.array(brute_force.similar_vectors([*enumerate(vectors)])) - sorted(actual)
    # With two million links this close to the threshold, the confidence bound may prune one or two.
    assert not diff[:, [0, 2, 3]].any() and diff.min() == 0 and diff.sum() <= 2 * 2
    assert max(
        row_count for band, row_count in rows_by_band.items() if band >= 0
    ) < 1.3 * len(vectors)


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [9.0, -3.0, -3.0, -1.001]),
    ]
    actual = similar_vector_groups(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted(actual) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


def test_empty_input_returns_no_groups(spark):
    assert similar_vector_groups(spark.createDataFrame([], COLUMNS)).collect() == []
