"""A z-fast trie over the paths in one task (Belazzougui, Boldi and Vigna, 2010).

A *path* is a slice of an array of prefix hashes: the element at ``start + d`` is the hash of its
first d turns. A compacted node covers the depth interval ``(top, bottom]`` and is indexed by its
*handle*: its prefix at the unique depth in that interval with the most trailing zero bits. A binary
search that always probes these two-fattest depths finds where a path exits the trie in a
logarithmic number of lookups, regardless of the number of ancestor nodes.

:mod:`airtide.llm.prefix_trie` partitions the paths across tasks.
"""

from typing import NamedTuple

import numpy as np

from airtide.llm.batches import sizes_to_offsets, find_run_starts

PREFIX_DTYPE = np.dtype("S16")
ROOT = 0


class Paths(NamedTuple):
    """Paths of ``length`` turns, each at offset ``start`` in the shared ``prefixes`` array."""

    prefixes: np.ndarray
    start: np.ndarray
    length: np.ndarray

    def take(self, indices: np.ndarray) -> "Paths":
        """Return the paths at ``indices``."""
        return Paths(self.prefixes, self.start[indices], self.length[indices])


class SubtreeStats(NamedTuple):
    """Aggregates for each node's subtree. ``saved_bytes`` excludes the node's own turn."""

    conv_id: np.ndarray
    n_convs: np.ndarray
    n_children: np.ndarray
    n_leaves: np.ndarray
    saved_bytes: np.ndarray


class PrefixIndex:
    """A sorted index for vectorized lookups of prefix hashes."""

    def __init__(self, keys: np.ndarray):
        self._places = np.argsort(keys)
        self._keys = keys[self._places]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return a position of each key in the original array, or -1 if it is not found."""
        idx = self._keys.searchsorted(keys).clip(max=len(self._keys) - 1)
        return np.where(self._keys[idx] == keys, self._places[idx], -1)


def two_fattest(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the integer in ``(low, high]`` with most trailing zero bits, or ``high`` if empty."""
    highest_diff_bit = np.maximum(np.frexp(low ^ high)[1] - 1, 0)
    return high >> highest_diff_bit << highest_diff_bit


class ZFastTrie:
    """A compacted trie with a node wherever paths diverge or a path ends.

    A node's ``start`` is the offset of one path through it, which supplies its prefix hashes.
    """

    def __init__(self, paths: Paths):
        self.prefixes = paths.prefixes
        self.start, self.top, self.bottom = np.zeros((3, 1), np.int64)
        self._file_nodes()
        # Random order keeps deferred inserts rare. Trie-sized batches amortize the index rebuilds.
        pending = np.random.default_rng(0).permutation(len(paths.start))
        while len(pending):
            batch, remaining = np.split(pending, [max(len(self.start), 16)])
            pending = np.append(batch[self._insert(paths.take(batch))], remaining)

    def locate(self, paths: Paths) -> tuple[np.ndarray, np.ndarray]:
        """Return each path's exit node (the deepest it enters) and its matched length in turns."""
        prefixes, start, length = paths
        node = np.full(len(start), ROOT)
        low = np.zeros_like(length)
        high = length.copy()
        while len(active := np.flatnonzero(low < high)):
            depth = two_fattest(low[active], high[active])
            found = self._by_handle.find(prefixes[start[active] + depth])
            hit = found > ROOT
            node[active[hit]], low[active[hit]] = found[hit], self.bottom[found[hit]]
            high[active[~hit]] = depth[~hit] - 1

        # The search ends at the exit node, or at its parent if the path diverges before the handle.
        active = np.flatnonzero(low < length)
        child = self._by_first_turn.find(prefixes[start[active] + low[active] + 1])
        node[active[child > ROOT]] = child[child > ROOT]

        low = self.top[node]
        high = np.minimum(self.bottom[node], length)
        while len(active := np.flatnonzero(low < high)):
            depth = (low[active] + high[active] + 1) // 2
            is_match = (
                prefixes[start[active] + depth]
                == self.prefixes[self.start[node[active]] + depth]
            )
            low[active[is_match]], high[active[~is_match]] = (
                depth[is_match],
                depth[~is_match] - 1,
            )
        return node, low

    def expand(
        self, paths: Paths, path_stats: SubtreeStats, turn_bytes: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return columns of subtree totals, with a row for the root and then each turn of each edge.

        ``path_stats`` applies at the terminal nodes of ``paths``, which are the inserted paths.
        ``turn_bytes`` is parallel to the prefix array, and ``place`` is a node's index in both.
        """
        parent = PrefixIndex(self._at(self.bottom)).find(self._at(self.top))
        parent[self.top == 0] = ROOT
        cum_bytes = np.cumsum(turn_bytes, dtype=np.int64)
        edge_bytes = (
            cum_bytes[self.start + self.bottom] - cum_bytes[self.start + self.top]
        )
        totals = self._totals(self.locate(paths)[0], path_stats, parent, edge_bytes)

        edge_lengths = np.maximum(self.bottom - self.top, 1)
        node = np.repeat(np.arange(len(edge_lengths)), edge_lengths)
        turns_left = sizes_to_offsets(edge_lengths)[1:][node] - np.arange(len(node)) - 1
        position = (self.start + self.bottom)[node] - turns_left
        bytes_left = (
            cum_bytes[position + turns_left]
            - cum_bytes[position]
            + turn_bytes[position]
        )
        return {
            "place": position,
            "depth": self.bottom[node] - turns_left,
            "conv_id": totals.conv_id[node],
            "parent_conv_id": totals.conv_id[
                np.where(turns_left + 1 < edge_lengths[node], node, parent[node])
            ],
            "n_convs": totals.n_convs[node],
            "n_children": np.where(turns_left > 0, 1, totals.n_children[node]),
            "n_leaves": totals.n_leaves[node],
            "saved_bytes": totals.saved_bytes[node]
            + (totals.n_convs[node] - 1) * bytes_left,
        }

    def _totals(
        self,
        terminal_nodes: np.ndarray,
        path_stats: SubtreeStats,
        parent: np.ndarray,
        edge_bytes: np.ndarray,
    ) -> SubtreeStats:
        """Aggregate ``path_stats`` bottom-up from ``terminal_nodes`` into per-node totals."""
        totals = SubtreeStats(
            *np.zeros((len(SubtreeStats._fields), len(parent)), np.int64)
        )
        totals.conv_id[:] = np.iinfo(np.int64).max

        def accumulate(nodes: np.ndarray, stats: SubtreeStats) -> None:
            np.minimum.at(totals.conv_id, nodes, stats.conv_id)
            for total, values in zip(totals[1:], stats[1:]):
                np.add.at(total, nodes, values)

        accumulate(terminal_nodes, path_stats)
        deepest_first = np.argsort(-self.bottom)
        for level in np.split(
            deepest_first, find_run_starts(self.bottom[deepest_first])[1:]
        ):
            totals.n_leaves[level] += totals.n_children[level] == 0
            if level[0] != ROOT:
                level_stats = SubtreeStats(*(total[level] for total in totals))
                saved = (
                    level_stats.saved_bytes
                    + (level_stats.n_convs - 1) * edge_bytes[level]
                )
                accumulate(
                    parent[level], level_stats._replace(n_children=1, saved_bytes=saved)
                )
        return totals

    def _insert(self, batch: Paths) -> np.ndarray:
        """Insert a batch and return the indices of the paths deferred to a later batch.

        When several paths exit the trie on the same turn, only the first is inserted.
        """
        node, depth = self.locate(batch)
        needs_split = depth < self.bottom[node]
        self._split(*np.unique([node[needs_split], depth[needs_split]], axis=1))
        exiting = np.flatnonzero(depth < batch.length)
        _, first_idx = np.unique(
            self.prefixes[(batch.start + depth + 1)[exiting]], return_index=True
        )
        leaves = exiting[first_idx]
        self._add(batch.start[leaves], depth[leaves], batch.length[leaves])
        self._file_nodes()
        return np.delete(exiting, first_idx)

    def _split(self, node: np.ndarray, depth: np.ndarray) -> None:
        """Split edges at sorted, distinct (node, depth) pairs. Nodes keep their deepest segment."""
        top = np.roll(depth, 1)
        run_starts = find_run_starts(node)
        top[run_starts] = self.top[node[run_starts]]
        np.maximum.at(self.top, node, depth)
        self._add(self.start[node], top, depth)

    def _add(self, start: np.ndarray, top: np.ndarray, bottom: np.ndarray) -> None:
        extended = np.append(
            [self.start, self.top, self.bottom], [start, top, bottom], axis=1
        )
        self.start, self.top, self.bottom = extended

    def _file_nodes(self) -> None:
        self._by_handle = PrefixIndex(self._at(two_fattest(self.top, self.bottom)))
        self._by_first_turn = PrefixIndex(
            self._at(np.minimum(self.top + 1, self.bottom))
        )

    def _at(self, depth: np.ndarray) -> np.ndarray:
        return self.prefixes[self.start + depth]
