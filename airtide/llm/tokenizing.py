"""Batch tokenization that exactly matches the token ids of a ``tokenizers`` JSON file.

Most words in a corpus repeat. If a tokenizer's config shows that it is *wordwise* (it encodes words
independently of their neighbours), each distinct word is encoded once and cached.
Other tokenizers fall back to encoding whole texts.
"""

import hashlib
import json
import os
import string
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from airtide.llm.batches import flatten_bytes, prepare_workers, slices, to_binary_array

# Maximum number of words cached per worker. The least frequently used are evicted first.
WORD_CACHE_SIZE = 220_000

# `tokenizers` uses on the order of a hundred bytes per token and per text, so keep batches small.
_TOKENIZER_BATCH_BYTES = 1 << 16

# Tokenizer steps that never look across a word boundary, as defined by `_word_starts`.
_WORDWISE_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
# Steps that also start a new pre-token at every such boundary.
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
# Bytes that can be second to last in the UTF-8 encoding of a non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), (0x80, 0x81, 0x9A, 0xA0, 0xC2))
# Latin letters through Extended-A. The steps above transform each independently of its neighbours.
_LETTERS = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class AlphabeticWordEncoder:
    """Encodes alphabetic words, with an optional leading space or newline, directly with the model.

    Normalising and splitting a word costs several times as much as merging its symbols. A wordwise
    tokenizer maps a letter to the same symbols in every such word, so the mapping is precomputed.
    """

    def __init__(self, tokenizer: Tokenizer):
        def pre_tokenize(text: str) -> list[str]:
            if tokenizer.normalizer is not None:
                text = tokenizer.normalizer.normalize_str(text)
            return [
                piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            ]

        self._merge = tokenizer.model.tokenize
        probes = {letter: pre_tokenize(f"a{letter}a") for letter in _LETTERS}
        char_map = {
            letter: pieces[0][1:-1]
            for letter, pieces in probes.items()
            if len(pieces) == 1
        }
        self.pattern = rf"\A[ \n]?[{''.join(char_map)}]+\z"
        self._lead_ids = {}
        for prefix in " \n":
            *leading_pieces, last_piece = pre_tokenize(f"{prefix}a")
            char_map[prefix] = last_piece[:-1]
            self._lead_ids[prefix] = [
                token.id for piece in leading_pieces for token in self._merge(piece)
            ]
        self._spelling = str.maketrans(char_map)

    def ids(self, word: str) -> list[int]:
        """Return the token ids of a word that matches ``pattern``."""
        tokens = self._merge(word.translate(self._spelling))
        return self._lead_ids.get(word[0], []) + [token.id for token in tokens]


class Encoder:
    """A tokenizer with a word cache. It does not truncate, pad or add special tokens."""

    def __init__(self, definition: str, remembered_words: int = WORD_CACHE_SIZE):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.wordwise = _is_wordwise(json.loads(definition))
        # An added token without punctuation could occur inside an alphabetic word.
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        all_punctuated = all(
            set(content) & set(string.punctuation) for content in added_tokens
        )
        self._plain = (
            AlphabeticWordEncoder(self.tokenizer)
            if self.wordwise and all_punctuated
            else None
        )
        self._capacity = remembered_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int64)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset. Nulls are treated as empty.

        If ``end_id`` is given, it is appended to every text.
        """
        # Otherwise Arrow retains the previous batch's memory while processing this one.
        pa.default_memory_pool().release_unused()
        data, offsets = flatten_bytes(texts)
        if self.wordwise:
            is_word_start = _word_starts(data)
            is_word_start[offsets] = True
            word_offsets = np.flatnonzero(is_word_start)
            id_lists = self._look_up(to_binary_array(data, word_offsets))
            token_offsets = id_lists.offsets.to_numpy()[
                np.searchsorted(word_offsets, offsets)
            ]
        else:
            id_lists = self._by_library(to_binary_array(data, offsets))
            token_offsets = id_lists.offsets.to_numpy()
        ids = id_lists.values.to_numpy()
        token_offsets = token_offsets.astype(np.int64)
        if end_id is None:
            return ids, token_offsets
        return np.insert(ids, token_offsets[1:], end_id), token_offsets + np.arange(
            len(token_offsets)
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        word_indices = dict_encoded.indices[n_cached:]
        ids = pa.concat_arrays(
            [self._ids, self._of_new_words(dict_encoded.dictionary[n_cached:])]
        )
        use_counts = np.bincount(word_indices.to_numpy(), minlength=len(ids))
        use_counts[:n_cached] += self._uses
        cache = dict_encoded.dictionary, ids, use_counts
        if len(ids) > self._capacity:
            # Evict down to three quarters of capacity so that most batches skip the sort.
            most_frequent = np.argsort(-use_counts)[: self._capacity * 3 // 4]
            cache = (column.take(most_frequent) for column in cache)
        self._words, self._ids, self._uses = cache
        return ids.take(word_indices)

    def _of_new_words(self, words: pa.Array) -> pa.ListArray:
        if self._plain is None:
            return self._by_library(words)
        words = words.cast(pa.string())
        is_alpha = pc.match_substring_regex(words, self._plain.pattern).to_numpy(
            zero_copy_only=False
        )
        alpha_ids = map(
            self._plain.ids, words.filter(is_alpha).to_numpy(zero_copy_only=False)
        )
        parts = self._by_library(words.filter(~is_alpha)), pa.array(
            alpha_ids, self._ids.type
        )
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(is_alpha, kind="stable"))
        )

    def _by_library(self, texts: pa.Array) -> pa.ListArray:
        parts = [self._ids[:0]]
        for rows in slices(texts, _TOKENIZER_BATCH_BYTES):
            strings = texts[rows].cast(pa.string()).to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(parts)


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer definition, broadcast so that executors do not need a local copy of the file."""

    digest: str
    largest_id: int
    definition: Broadcast = field(compare=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SharedTokenizer":
        """Load and broadcast the tokenizer JSON file at a local ``path``."""
        prepare_workers(spark)
        text = Path(path).read_text(encoding="utf-8")
        digest = hashlib.sha256(text.encode()).hexdigest()
        largest_id = max(Tokenizer.from_str(text).get_vocab().values())
        return cls(digest, largest_id, spark.sparkContext.broadcast(text))

    def encoder(self) -> Encoder:
        """Return this worker process's encoder, which is cached across tasks."""
        return _get_encoder(self)


@lru_cache(maxsize=1)
def _get_encoder(tokenizer: SharedTokenizer) -> Encoder:
    # Disable tokenizer parallelism because Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer.definition.value)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed word starts over UTF-8 byte positions, including the end.

    A word starts at a space or newline that follows a visible character, and at a full stop or
    comma that follows a lowercase ASCII letter.
    """
    second_previous = data[:-2]
    previous = data[1:-1]
    current = data[2:]
    after_visible = (previous > 0x20) & (previous < 0x7F)
    non_ascii = np.flatnonzero(previous > 0x7F)
    after_visible[non_ascii] = ~_IS_UNICODE_SPACE_BYTE[second_previous[non_ascii]]
    after_lowercase = (previous >= ord("a")) & (previous <= ord("z"))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[2:-1] = after_visible & (
        (current == ord(" ")) | (current == ord("\n"))
    )
    is_word_start[2:-1] |= after_lowercase & (
        (current == ord(".")) | (current == ord(","))
    )
    return is_word_start


def _is_wordwise(config: dict) -> bool:
    """Return whether encoding word by word gives the same ids as encoding the whole text."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        step = config.get(stage)
        return step.get(sequence_key, [step]) if step else []

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(name) == value for name, value in spec.items())
            for spec in specs
        )

    def is_boundary_safe(token: dict) -> bool:
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not depends_on_context and not set(token["content"]) & set(" \n.,")

    pipeline = get_steps("normalizer", "normalizers") + get_steps(
        "pre_tokenizer", "pretokenizers"
    )
    return (
        all(matches_any(step, _WORDWISE_STEPS + _SPLITTING_STEPS) for step in pipeline)
        and any(matches_any(step, _SPLITTING_STEPS) for step in pipeline)
        and all(map(is_boundary_safe, config.get("added_tokens", [])))
        and not config["model"].get("dropout")
    )
