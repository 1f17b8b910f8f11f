"""Check token IDs and counts against encoding each full text with the tokenizers library."""

import json
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airtide.llm import token_counts
from airtide.llm.batches import BATCH_BYTES
from airtide.llm.token_counts import count_tokens
from airtide.llm.tokenizing import Encoder
from tests.llm.corpus import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    WORD_BPE,
    make_text_df,
    reference_token_ids,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    ".",
    ",",
    "'",
    "s",
    "re",
    "A",
    "7",
    "é",
    "\u0301",
    "Σ",
    "<|endoftext|>",
]
UNICODE_SPACES = list("\x1c\x85\xa0\u1680\u180e\u2003\u2028\u202f\u205f\u3000")
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS + UNICODE_SPACES) | st.text(max_size=3)
).map("".join)


@cache
def forgetful(path):
    return Encoder(Path(path).read_text(encoding="utf-8"), remembered_words=20)


def encode_to_lists(encoder, texts, eos_id=None):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), eos_id)
    return [part.tolist() for part in np.split(ids, offsets[1:])[:-1]]


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE])
@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS | st.sampled_from(EDGE_CASE_TEXTS), max_size=5))
def test_cached_word_encoding_matches_full_text_encoding(path, texts):
    assert forgetful(path).wordwise
    assert encode_to_lists(forgetful(path), texts, 2) == [
        [*reference_token_ids(path, text), 2] for text in texts
    ]


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE])
def test_all_latin_letter_pairs_match_full_text_encoding(path):
    letters = [letter for letter in map(chr, range(0x190)) if letter.isalpha()]
    texts = [
        sep.join(first + second for second in letters)
        for first in letters
        for sep in " \n"
    ]
    assert encode_to_lists(forgetful(path), texts) == [
        reference_token_ids(path, text) for text in texts
    ]


def test_added_token_is_matched_inside_word(tmp_path):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    path = str(tmp_path / "extended.json")
    tokenizer.add_tokens(["qzq"])
    tokenizer.save(path)
    [ids] = encode_to_lists(Encoder(tokenizer.to_str()), ["one aqzqb two"])
    assert ids == reference_token_ids(path, "one aqzqb two")
    assert tokenizer.token_to_id("qzq") in ids


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(BYTE_BPE).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    encoder = Encoder(path.read_text())
    assert not encoder.wordwise
    assert encode_to_lists(encoder, EDGE_CASE_TEXTS) == [
        reference_token_ids(str(path), text) for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE])
def test_chunked_counts_match_full_text_counts(spark, path):
    mixed_text = "".join(
        np.random.default_rng(1).choice(
            TEXT_FRAGMENTS + UNICODE_SPACES + ["😀", " word"], 4000
        )
    )
    rows = make_edge_case_rows(
        random_text(1, 3000),
        mixed_text,
        "ab" * 900,
        f"{random_text(2, 40)}{' ' * 700}{random_text(3, 40)}",
        "x  <|endoftext|>" * 150,
        *(random_text(4, 100)[:size] for size in (159, 160, 161, 256, 257)),
    )
    actual = count_tokens(
        with_conflicting_columns(make_text_df(spark, rows)), path, 160, 64
    ).collect()
    expected = [
        (i, len((text or "").encode()), len(reference_token_ids(path, text)))
        for i, text in rows
    ]
    assert Counter(row[:3] for row in actual) == Counter(expected)
    chunk_counts_by_size = {row.n_bytes: row.n_chunks for row in actual}
    assert chunk_counts_by_size[len(rows[0][1])] > 100
    assert chunk_counts_by_size[1800] == 1


def test_failed_boundary_merge_reencodes_only_adjacent_chunks(spark, monkeypatch):
    def spy_encode(*args, **kwargs):
        chunks_df = original_encode(*args, **kwargs)
        chunks_per_pass.append(chunks_df.count())
        return chunks_df

    original_encode = token_counts._encoded
    chunks_per_pass = []
    monkeypatch.setattr(token_counts, "_encoded", spy_encode)
    text = f"{random_text(1, 3_000)[:9_990]}{'x' * 100} {random_text(2, 9_000)}"
    (row,) = count_tokens(
        make_text_df(spark, [(1, text)]), BYTE_BPE, 1_064, 64
    ).collect()
    assert row.n_tokens == len(reference_token_ids(BYTE_BPE, text))
    assert row.n_chunks > 50 and chunks_per_pass == [row.n_chunks, 2]


def test_counts_tokens_when_partition_exceeds_batch_size(spark):
    texts = [random_text(1, 8_000), random_text(2, 3_000), None]
    docs_df = make_text_df(spark, enumerate(texts * 250)).coalesce(1)
    actual = count_tokens(docs_df, BYTE_BPE).orderBy("doc_id").collect()
    assert sum(row.n_bytes for row in actual) > 2 * BATCH_BYTES
    assert [row.n_tokens for row in actual] == [
        len(reference_token_ids(BYTE_BPE, t)) for t in texts
    ] * 250


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(make_text_df(spark, []), BYTE_BPE).collect() == []


def test_rejects_overlap_larger_than_half_chunk_size(spark):
    with pytest.raises(ValueError, match="overlap_chars"):
        count_tokens(make_text_df(spark, []), BYTE_BPE, 100, 51)
