import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airtide.llm import angle_bounds
from airtide.llm.angle_bounds import (
    Vectors,
    compute_reference_angles,
    fit_reference_directions,
    score_bounds,
)
from airtide.llm.hard_negatives import build_angle_index, mine_hard_negatives
from tests.llm.corpus import with_conflicting_columns


def reference_triples(rows):
    """Compute triples by brute force from (id, vector, label) rows for anchor ids 0, 10, 20, etc."""
    quantized = {
        i: ([math.floor(256 * x) for x in vector], label) for i, vector, label in rows
    }
    triples = []
    for anchor in (i for i in quantized if i % 10 == 0):
        anchor_vector, anchor_label = quantized[anchor]
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(anchor_vector, vector)),
                i,
                label == anchor_label,
            )
            for i, (vector, label) in quantized.items()
            if i != anchor
        )
        for pos_score, positive in [
            (-s, i) for s, i, same_label in ranked if same_label
        ][:5]:
            negatives = [
                (i, -s)
                for s, i, same_label in ranked
                if not same_label and 4 * pos_score <= -5 * s <= 5 * pos_score
            ]
            triples += [
                (anchor, positive, n, i, pos_score, s)
                for n, (i, s) in enumerate(negatives[:5], 1)
            ]
    return sorted(triples)


def collect_hard_negatives(spark, rows, **options):
    column_types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "own_label": pa.int32(),
    }
    table = pa.table(
        [[row[i] for row in rows] for i in range(3)], pa.schema(column_types)
    )
    embeddings = with_conflicting_columns(spark.createDataFrame(table)).withColumns(
        {"label": F.col("own_label"), "vector": F.lit("mine"), "norm": F.lit("mine")}
    )
    index = build_angle_index(embeddings, F.expr("vec_id % 10 = 0"), sample_rows=50)
    return sorted(mine_hard_negatives(index, **options).collect())


def make_clustered_vectors(count, spread, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(8, 24))[rng.integers(8, size=count)]
    scales = rng.uniform(0.2, 0.22, (count, 1))
    return (centroids + spread * rng.normal(size=centroids.shape)) * scales


def make_vector_index(components, labels, references):
    norms = np.linalg.norm(components.astype(float), axis=1)
    angles = compute_reference_angles(references, components, norms)
    return Vectors(np.arange(len(labels)), labels, components, norms, angles)


@pytest.mark.parametrize("scale", [2, 256, 2**26])
def test_bounds_contain_all_scores_despite_rounding(scale):
    base = np.floor(scale * make_clustered_vectors(150, 1e-4)).astype(np.int64)
    components = np.vstack([base, -base[:30], 3 * base[:30], 0 * base[:1]])
    vectors = make_vector_index(
        components, np.zeros(len(components)), fit_reference_directions(base, 8)
    )
    lower, upper = score_bounds(vectors, vectors)
    scores = components @ components.T
    assert (lower <= scores).all() and (scores <= upper).all()


@pytest.mark.parametrize("size", [1, 7, 1_000])
def test_block_bounds_contain_all_scores_in_block(size):
    base = np.floor(256 * make_clustered_vectors(150, 0.05)).astype(np.int64)
    base = base[np.argsort(base[:, 0])]
    components = np.vstack([base, -base, 0 * base[:1], base * np.arange(150)[:, None]])
    vectors = make_vector_index(
        components, np.zeros(len(components)), fit_reference_directions(base, 8)
    )
    block_ids = np.arange(len(components)) // size
    scores = components @ components.T
    lower, upper = angle_bounds.compute_block_bounds(vectors, vectors, size)
    assert (lower[:, block_ids] <= scores).all() and (
        scores <= upper[:, block_ids]
    ).all()


def test_prunes_distant_blocks_without_computing_row_bounds(monkeypatch):
    components = np.floor(256 * make_clustered_vectors(16_000, 0.15)).astype(np.int64)
    components[8_000:] = components[:8_000]
    vectors = make_vector_index(
        components, np.zeros(16_000), fit_reference_directions(components[:500], 8)
    )
    anchors = vectors.take(slice(1_000))
    pair_counts = []

    def score_bounds_spy(anchor_batch, block):
        pair_counts.append(len(anchor_batch.ids) * len(block.ids))
        return score_bounds(anchor_batch, block)

    monkeypatch.setattr(angle_bounds, "score_bounds", score_bounds_spy)
    max_scores = np.full((1_000, 1), 2**62)
    hits = angle_bounds.search_tile(anchors, -max_scores, max_scores, vectors, True, 5)
    assert sum(pair_counts) < 0.3 * 1_000 * 16_000
    for anchor in range(0, 1_000, 10):
        ranked = np.argsort(-(components @ components[anchor]), kind="stable")
        assert (
            hits.row_id[hits.window == anchor].tolist()
            == ranked[ranked != anchor][:5].tolist()
        )


def test_prunes_most_dot_products_for_clustered_vectors(monkeypatch):
    components = np.floor(256 * make_clustered_vectors(16_000, 0.15)).astype(np.int64)
    vectors = make_vector_index(
        components, np.arange(16_000) % 3, fit_reference_directions(components[:500], 8)
    )
    anchors = vectors.take(slice(2_000))
    products = []
    score_fn = angle_bounds.exact_scores
    monkeypatch.setattr(
        angle_bounds,
        "exact_scores",
        lambda a, b: products.append(score_fn(a, b)) or products[-1],
    )
    upper = (0.95 * anchors.norms[:, None] ** 2).astype(np.int64)
    hits = angle_bounds.search_tile(anchors, upper * 4 // 5, upper, vectors, False, 5)
    scores = score_fn(anchors, vectors)
    is_candidate = (
        (scores <= upper)
        & (scores >= upper * 4 // 5)
        & (anchors.labels[:, None] != vectors.labels)
    )
    assert len(hits.window) == is_candidate.sum(axis=1).clip(max=5).sum() > 9_000
    assert sum(scores.size for scores in products) < 0.3 * 2_000 * 16_000


@pytest.mark.parametrize("spread, tile_rows", [(0.3, 25), (5, 16_384)])
def test_triples_match_brute_force_with_duplicates_and_label_skew(
    spark, spread, tile_rows
):
    vectors = make_clustered_vectors(900, spread)
    vectors[::3] = vectors[0]
    rows = [(i, vector, max(i % 7 - 2, 0)) for i, vector in enumerate(vectors.tolist())]
    expected = reference_triples(rows)
    assert len(expected) > 1_000
    assert collect_hard_negatives(spark, rows, tile_rows=tile_rows) == expected


def test_edge_case_rows(spark):
    unit, large = 1 / 256, 2.0**22
    valid_rows = [
        # Negatives on and just outside both score window boundaries, with mixed vector dimensions.
        *[(0, [unit], 0), (1, [100 * unit, 9.0], 0)],
        *(
            (2 + n, [score * unit, 1.0, 1.0], 1)
            for n, score in enumerate([79, 80, 100, 100, 101])
        ),
        # Positives scoring zero and below zero, and an anchor with a unique label.
        *[
            (10, [], 2),
            (11, [0.0, 0.0], 2),
            (20, [-1.0], 3),
            (21, [1.0], 3),
            (30, [1.0], 4),
        ],
        # Scores that are indistinguishable in double precision.
        *[(40, [0, 0, 0, large, unit], 5), (41, [0, 0, 0, large, 2 * unit], 5)],
        *((42 + n, [0, 0, 0, large, n * unit], 6) for n in range(4)),
    ]
    invalid_rows = [
        *[(50, None, 0), (51, [0.35, None], 1), (52, [0.35, math.nan], 1)],
        (53, [0.35, math.inf], 1),
        *[
            (54, [0.35], None),
            (None, [0.35], 1),
            (55, [0.35, 1e30], 1),
            valid_rows[3],
            (3, [0.35], 9),
        ],
    ]
    expected = reference_triples(valid_rows)
    assert [row[3] for row in expected if row[0] in (0, 40)] == [4, 5, 3, 44, 43, 42]
    assert collect_hard_negatives(spark, valid_rows + invalid_rows) == expected
    assert collect_hard_negatives(spark, []) == []
