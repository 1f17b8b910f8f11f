"""Brute-force reference implementations of the operators, using all-pairs comparison."""

import re
from collections import defaultdict
from itertools import combinations

import numpy as np


def _ascii_lower(text):
    return (text or "").encode().lower().decode()


def label_connected_components(ids, edges):
    """Label each node with the smallest non-null id in its component. Edges are index pairs."""
    components = {i: {i} for i in range(len(ids))}
    for i, j in edges:
        if components[i] is not components[j]:
            merged = components[i] | components[j]
            components.update(dict.fromkeys(merged, merged))
    return [
        min((ids[j] for j in components[i] if ids[j] is not None), default=None)
        for i in components
    ]


def shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", _ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def near_duplicates(rows):
    ids = [i for i, _ in rows]
    sets = [{hash(shingle) for shingle in shingles(text)} for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 175 * len(a & b) >= 75 * (len(a) + len(b))
    ]
    return [
        (i, len(s), c, i == c)
        for i, s, c in zip(ids, sets, label_connected_components(ids, edges))
    ]


def similar_vectors(rows, threshold=0.9):
    vectors_by_dim, edges = defaultdict(dict), []
    for index, (_, vector) in enumerate(rows):
        vector = np.array(vector or [], float)
        if np.isfinite(vector).all() and vector.any():
            vector /= np.abs(vector).max()
            vectors_by_dim[len(vector)][index] = vector / np.linalg.norm(vector)
    for unit_vectors in vectors_by_dim.values():
        matrix = np.array(list(unit_vectors.values()))
        similar_pairs = np.argwhere(np.triu(matrix @ matrix.T >= threshold, 1))
        edges += np.array(list(unit_vectors))[similar_pairs].tolist()
    ids = [i for i, _ in rows]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows))
    return [
        (i, n, c, i == c)
        for i, n, c in zip(ids, degrees, label_connected_components(ids, edges))
    ]


def contamination(docs, items, width=13):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        item_words = tokenize(text)
        for i in range(max(len(item_words) - width + 1, bool(item_words))):
            ngram_index[item_words[i : i + width]].add(item_id)
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in {len(ngram) for ngram in ngram_index}:
            for i in range(len(words) - size + 1):
                if words[i : i + size] in ngram_index:
                    matched_positions.update(range(i, i + size))
                    matched_ids |= ngram_index[words[i : i + size]]
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(matched_ids - {None})
        ), contaminated
