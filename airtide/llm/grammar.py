"""Re-Pair compression (Larsson and Moffat, 1999) of one shard of token ids.

Frequent pairs of adjacent symbols are repeatedly replaced by new symbols. Each pass replaces many
of the most frequent pairs at once; where two overlap, the more frequent one takes priority.
"""

from dataclasses import dataclass

import numpy as np

from airtide.llm.batches import sizes_to_offsets, find_run_starts

# Number of symbols between stored offsets, so a read starts at most this many symbols early.
SAMPLE_STEP = 256
# Storing a rule costs as much as four symbols, and each use saves one.
MIN_USES = 5

_FIRST_PASS_RULES = 256
# Stop once a pass stays well under its rule limit and removes less than this fraction of symbols.
_MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of token ids.

    Terminal symbol s encodes id ``alphabet[s]``. Each higher symbol is a nonterminal: ``rules``
    holds its pair of earlier symbols, and ``lengths`` the number of ids it expands to. ``samples``
    holds the token offset of every :data:`SAMPLE_STEP`-th entry of ``symbols``.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    samples: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> "Grammar":
        """Build a grammar from a non-empty array of token ids."""
        seen = np.bincount(ids) > 0
        alphabet = np.flatnonzero(seen).astype("<u4")
        dtype = _symbol_dtype(len(alphabet))
        symbols = (np.cumsum(seen) - 1).astype(dtype).take(ids)
        rules = [np.empty((0, 2), dtype)]
        lengths = np.ones(len(alphabet), "<u4")
        max_rules = _FIRST_PASS_RULES
        while free_symbols := np.iinfo(dtype).max + 1 - len(lengths):
            prev_length = len(symbols)
            symbols, pairs = _replace_pairs(
                symbols, len(lengths), min(max_rules, free_symbols)
            )
            rules.append(pairs)
            lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1, dtype="<u4")])
            if (
                len(symbols) > (1 - _MIN_GAIN) * prev_length
                and 4 * len(pairs) < max_rules
            ):
                break
            max_rules *= 4
        sample_starts = np.arange(0, len(symbols), SAMPLE_STEP)
        samples = sizes_to_offsets(
            np.add.reduceat(lengths.take(symbols), sample_starts)
        )[:-1].astype("<u4")
        rules = np.concatenate(rules).ravel()
        return cls(alphabet, rules, lengths[len(alphabet) :], symbols, samples)

    @classmethod
    def from_bytes(cls, fields: dict[str, bytes]) -> "Grammar":
        """Deserialise a grammar from the output of :meth:`to_bytes`."""
        symbol_dtype = _symbol_dtype(len(fields["alphabet"]) // 4)
        dtypes = {"rules": symbol_dtype, "symbols": symbol_dtype}
        return cls(
            **{
                name: np.frombuffer(fields[name], dtypes.get(name, "<u4"))
                for name in FIELDS
            }
        )

    def to_bytes(self) -> dict[str, bytes]:
        """Serialise each array as little-endian unsigned integers."""
        return {name: getattr(self, name).tobytes() for name in FIELDS}

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only the rules that overlap that range."""
        n_terminals = len(self.alphabet)
        ids = np.empty(stop - start, "<u4")
        lengths = np.concatenate([np.ones(n_terminals, np.int64), self.lengths])
        start_sample = np.searchsorted(self.samples, start, "right") - 1
        stop_sample = np.searchsorted(self.samples, stop)
        symbols = self.symbols[
            start_sample * SAMPLE_STEP : stop_sample * SAMPLE_STEP
        ].astype(np.intp)
        offsets = sizes_to_offsets(lengths.take(symbols))[:-1] + (
            int(self.samples[start_sample]) - start
        )
        while len(symbols):
            in_range = (offsets < len(ids)) & (offsets + lengths.take(symbols) > 0)
            is_rule = symbols >= n_terminals
            terminal_idx = np.flatnonzero(in_range & ~is_rule)
            nonterminal_idx = np.flatnonzero(in_range & is_rule)
            ids[offsets.take(terminal_idx)] = self.alphabet.take(
                symbols.take(terminal_idx)
            )
            rule_idx = 2 * (symbols.take(nonterminal_idx) - n_terminals)
            offsets = offsets.take(nonterminal_idx)
            left = self.rules.take(rule_idx)
            right = self.rules.take(rule_idx + 1)
            symbols = np.concatenate([left, right], dtype=np.intp)
            offsets = np.concatenate([offsets, offsets + lengths.take(left)])
        return ids


FIELDS = tuple(Grammar.__annotations__)


def _symbol_dtype(n_terminals: int) -> np.dtype:
    """Return uint16 if that leaves at least half of the symbol range for rules, else uint32."""
    return np.dtype("<u2" if n_terminals <= 1 << 15 else "<u4")


def _replace_pairs(
    symbols: np.ndarray, next_symbol: int, max_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one pass and return the new sequence and its new rules, numbered from ``next_symbol``."""
    pair_dtype = np.dtype(f"<u{2 * symbols.itemsize}")
    keys = symbols[1:].astype(pair_dtype) << 8 * symbols.itemsize | symbols[:-1]
    sorted_keys = np.sort(keys)
    starts = find_run_starts(sorted_keys)
    counts = np.diff(starts, append=len(sorted_keys))
    frequent = np.flatnonzero(counts >= MIN_USES)
    candidates = sorted_keys[
        starts[frequent[np.argsort(counts[frequent], kind="stable")[-max_rules:]]]
    ]

    # Rank 0 means no candidate. On a hash collision, the rarer pair is deferred to the next pass.
    bits = (16 * len(candidates) + 1).bit_length()
    table = np.zeros(1 << bits, np.int32)
    np.maximum.at(
        table,
        _fibonacci_hash(candidates, bits),
        np.arange(1, len(candidates) + 1, dtype=np.int32),
    )
    rank = table.take(_fibonacci_hash(keys, bits))
    rank *= np.insert(candidates, 0, 0).take(rank) == keys

    # Pairs tie in a run of one symbol. Prefer even positions so that replacements do not overlap.
    priority = np.zeros(len(keys) + 2, np.int32)
    priority[1:-1] = 2 * rank
    priority[1:-1:2] += rank[::2] > 0
    positions = np.flatnonzero(
        (priority[1:-1] > priority[:-2]) & (priority[1:-1] > priority[2:])
    )
    pair_idx = rank.take(positions) - 1
    meets_min_uses = np.bincount(pair_idx, minlength=len(candidates)) >= MIN_USES
    accepted_idx = np.flatnonzero(meets_min_uses.take(pair_idx))
    positions = positions.take(accepted_idx)
    pair_idx = pair_idx.take(accepted_idx)

    symbols, keep_mask = symbols.copy(), np.ones(len(symbols), bool)
    symbols[positions] = (next_symbol + np.cumsum(meets_min_uses) - 1).take(pair_idx)
    keep_mask[positions + 1] = False
    return symbols.compress(keep_mask), candidates[meets_min_uses].view(
        symbols.dtype
    ).reshape(-1, 2)


def _fibonacci_hash(keys: np.ndarray, bits: int) -> np.ndarray:
    """Hash ``keys`` to ``bits`` bits with golden-ratio multiplicative hashing."""
    width = 8 * keys.itemsize
    return keys * keys.dtype.type(0x9E3779B97F4A7C15 >> 64 - width) >> width - bits
