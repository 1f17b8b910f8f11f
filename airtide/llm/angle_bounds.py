"""Angle-based bounds on integer inner products, and a top-k tile search that prunes with them.

Angles obey the triangle inequality. If two vectors lie at angles a and b to a reference direction,
the angle between them is at least ``|a - b|`` and at most ``pi - |pi - a - b|``. The tightest bounds
over all references give a cosine interval, which both norms scale to a score interval. The same
holds for a whole block of rows, given the range of its angles and norms, so per-row bounds are only
computed for blocks whose bounds overlap one of the anchor's score windows.

:mod:`airtide.llm.hard_negatives` assigns anchors and rows to tiles.
"""

from typing import NamedTuple

import numpy as np

# Tolerance added to both ends of a cosine interval. It far exceeds the error of float32 angles.
COSINE_SLACK = 1e-4

# Number of anchors and rows per block, sized for the CPU cache.
_ANCHORS, _ROWS = 128, 512


class Vectors(NamedTuple):
    """Integer vectors, one per row of ``components``, with their ids, labels, norms and angles."""

    ids: np.ndarray
    labels: np.ndarray
    components: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Vectors":
        """Return the vectors at ``indices``."""
        return Vectors(*(field[indices] for field in self))


class Hits(NamedTuple):
    """Rows that match the anchors' score windows. ``window`` is a flat index over all windows."""

    window: np.ndarray
    row_id: np.ndarray
    score: np.ndarray


def fit_reference_directions(
    sample: np.ndarray, count: int, iterations: int = 8
) -> np.ndarray:
    """Cluster the sample with spherical k-means and return the unit-length centroids.

    Bounds are tight for vectors near a reference. Centroids use farthest-first initialisation.
    """
    normalized = _l2_normalize(sample[sample.any(axis=1)])
    if not len(normalized):
        return np.eye(1, max(sample.shape[1], 1))
    centroids = normalized[:1]
    while len(centroids) < min(count, len(normalized)):
        centroids = np.vstack(
            [centroids, normalized[(normalized @ centroids.T).max(axis=1).argmin()]]
        )
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (normalized @ centroids.T).argmax(axis=1), normalized)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), _l2_normalize(sums), centroids
        )
    return centroids


def compute_reference_angles(
    references: np.ndarray, components: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    """Return each vector's angle to each reference. A zero vector is orthogonal to all of them."""
    cosines = components @ references.T / np.maximum(norms, 1)[:, None]
    return np.arccos(cosines.clip(-1, 1)).astype(np.float32)


def score_bounds(anchors: Vectors, rows: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """Return integer-valued lower and upper bounds on each anchor-row inner product."""
    min_angle, pi_margin, gap = np.zeros(
        (3, len(anchors.ids), len(rows.ids)), np.float32
    )
    for anchor_angles, row_angles in zip(
        anchors.angles.T[:, :, None], np.ascontiguousarray(rows.angles.T)
    ):
        np.maximum(
            min_angle,
            np.abs(np.subtract(anchor_angles, row_angles, out=gap), out=gap),
            out=min_angle,
        )
        np.subtract(np.pi - anchor_angles, row_angles, out=gap)
        np.maximum(pi_margin, np.abs(gap, out=gap), out=pi_margin)
    norms = np.outer(anchors.norms, rows.norms)
    lower = -np.cos(pi_margin) - COSINE_SLACK
    upper = np.cos(min_angle) + COSINE_SLACK
    return np.floor(norms * lower), np.ceil(norms * upper)


def compute_block_bounds(
    anchors: Vectors, rows: Vectors, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return integer-valued lower and upper score bounds per anchor and block of ``size`` rows."""
    block_starts = np.arange(0, len(rows.ids), size)
    reducers = (np.minimum, np.maximum)
    min_angles, max_angles = (op.reduceat(rows.angles, block_starts) for op in reducers)

    def max_angle_gap(angles: np.ndarray) -> np.ndarray:
        return np.maximum(
            min_angles - angles[:, None], angles[:, None] - max_angles
        ).max(axis=2, initial=0)

    lower = -np.cos(max_angle_gap(np.pi - anchors.angles)) - COSINE_SLACK
    upper = np.cos(max_angle_gap(anchors.angles)) + COSINE_SLACK
    norms = np.stack(
        [
            np.outer(anchors.norms, op.reduceat(rows.norms, block_starts))
            for op in reducers
        ]
    )
    return np.floor((norms * lower).min(axis=0)), np.ceil((norms * upper).max(axis=0))


def exact_scores(anchors: Vectors, rows: Vectors) -> np.ndarray:
    """Compute all integer inner products, using much faster float64 math where it is exact."""
    if anchors.norms.max() * rows.norms.max() >= 2**52:
        return anchors.components @ rows.components.T
    return (anchors.components.astype(float) @ rows.components.astype(float).T).astype(
        np.int64
    )


def search_tile(
    anchors: Vectors,
    low: np.ndarray,
    high: np.ndarray,
    rows: Vectors,
    same_label: bool,
    count: int,
) -> Hits:
    """Return the top ``count`` rows by score in each window, breaking ties by lower id.

    ``low`` and ``high`` hold one row of inclusive window bounds per anchor. ``same_label`` selects
    rows with the anchor's label or with a different one; an anchor never matches itself. Both sides
    are sorted by nearest reference, so a bound that prunes one pair tends to prune its neighbours.
    """
    rows = rows.take(_argsort_by_reference(rows))
    order = _argsort_by_reference(anchors)
    results = []
    for batch_idx in np.split(order, range(_ANCHORS, len(order), _ANCHORS)):
        hits = _scan_blocks(
            anchors.take(batch_idx),
            low[batch_idx],
            high[batch_idx],
            rows,
            same_label,
            count,
        )
        anchor_idx, window_idx = np.divmod(hits.window, low.shape[1])
        results.append(
            hits._replace(window=batch_idx[anchor_idx] * low.shape[1] + window_idx)
        )
    return Hits(*np.concatenate(results, axis=1))


def _scan_blocks(
    anchors: Vectors,
    low: np.ndarray,
    high: np.ndarray,
    rows: Vectors,
    same_label: bool,
    count: int,
) -> Hits:
    """Scan row blocks for each window's top hits, in descending order of summed upper bounds.

    Once a window has ``count`` hits, its lowest score becomes its lower bound, which prunes more of
    the later blocks.
    """
    top_hits, cutoff_id = Hits(*np.empty((3, 0), np.int64)), np.full(
        low.shape, np.iinfo(np.int64).max
    )
    block_lower, block_upper = compute_block_bounds(anchors, rows, _ROWS)
    for i in np.argsort(-block_upper.sum(axis=0)):
        active = np.flatnonzero(
            ((block_upper[:, [i]] >= low) & (block_lower[:, [i]] <= high)).any(axis=1)
        )
        if not len(active):
            continue
        active_anchors, block = anchors.take(active), rows.take(
            slice(i * _ROWS, (i + 1) * _ROWS)
        )
        lower, upper = (bound[:, None] for bound in score_bounds(active_anchors, block))
        eligible = (active_anchors.labels[:, None] == block.labels) == same_label
        eligible &= active_anchors.ids[:, None] != block.ids
        overlaps = (
            eligible[:, None]
            & (upper >= low[active, :, None])
            & (lower <= high[active, :, None])
        )
        candidate_anchors, candidate_rows = (
            np.flatnonzero(overlaps.any(axis=axes)) for axes in ((1, 2), (0, 1))
        )
        if not len(to_score := active[candidate_anchors]):
            continue
        block, floor = block.take(candidate_rows), low[to_score, :, None]
        scores = exact_scores(anchors.take(to_score), block)[:, None]
        in_window = overlaps[candidate_anchors][..., candidate_rows] & (
            scores <= high[to_score, :, None]
        )
        in_window &= (scores > floor) | (scores == floor) & (
            block.ids <= cutoff_id[to_score, :, None]
        )
        anchor_idx, window_idx, row_idx = np.nonzero(in_window)
        new_hits = (
            to_score[anchor_idx] * low.shape[1] + window_idx,
            block.ids[row_idx],
            scores[anchor_idx, 0, row_idx],
        )
        top_hits, rank = _top_k_hits(
            Hits(*np.concatenate([top_hits, new_hits], axis=1)), count
        )
        kth_hits = Hits(*(field[rank == count] for field in top_hits))
        low.flat[kth_hits.window], cutoff_id.flat[kth_hits.window] = (
            kth_hits.score,
            kth_hits.row_id,
        )
    return top_hits


def _top_k_hits(hits: Hits, count: int) -> tuple[Hits, np.ndarray]:
    """Return the top ``count`` hits per window and their 1-based ranks."""
    order = np.lexsort((hits.row_id, -hits.score, hits.window))
    window = hits.window[order]
    rank = np.arange(1, len(order) + 1) - window.searchsorted(window)
    return Hits(*(field[order[rank <= count]] for field in hits)), rank[rank <= count]


def _argsort_by_reference(vectors: Vectors) -> np.ndarray:
    return np.lexsort(
        (vectors.ids, vectors.angles.min(axis=1), vectors.angles.argmin(axis=1))
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
