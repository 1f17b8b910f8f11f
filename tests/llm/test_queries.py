"""Tests for the named corpus queries and the pipeline, run against the generated tables."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airtide.llm import queries, statements, urls
from airtide.session import stage
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    BYTE_BPE,
    WORD_BPE,
    replace_random_words,
    make_text_df,
    reference_token_ids,
    make_edge_case_rows,
    with_conflicting_columns,
)


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def documents(small):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{small}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_documents",
        "near_duplicate_embeddings",
        "benchmark_contamination",
    ],
)
def test_query_matches_reference_sql(spark, small, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(f"{small}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(statements, name.upper())).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, small), expected)


def test_stored_ids_and_counts_match_reference_tokenizer(spark, small, documents):
    ids_by_doc = {
        i: reference_token_ids(BYTE_BPE, documents[i]["text"])
        for i in sorted(documents)
    }
    offsets = np.cumsum([0, *(len(ids) + 1 for ids in ids_by_doc.values())])
    assert sorted(queries.stored_token_ids(spark, small).collect()) == [
        (i, offset, len(ids) + 1, checksum([*ids, 2]))
        for (i, ids), offset in zip(ids_by_doc.items(), offsets)
    ]
    assert sorted(
        row[:4] for row in queries.document_token_counts(spark, small).collect()
    ) == [
        (i, len(documents[i]["text"].encode()), len(ids), len(ids) > 1024)
        for i, ids in ids_by_doc.items()
    ]


def test_packing_leaves_almost_no_padding(spark, small, documents):
    ids_by_doc = {
        i: [*reference_token_ids(WORD_BPE, row["text"]), 1]
        for i, row in documents.items()
    }
    sequence_lengths = Counter()
    for chunk in queries.packed_sequences(spark, small).collect():
        assert chunk.ids_crc32 == checksum(
            ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sequence_lengths.total()
        == sum(map(len, ids_by_doc.values()))
        > 0.995 * 2048 * len(sequence_lengths)
    )


def test_adding_shard_only_moves_rows_to_new_shard(spark, small, documents):
    rows = queries.document_shards(spark, small).collect()
    assert len(rows) == len(documents) and {row.shard for row in rows} == set(range(24))
    for row in rows:
        content = documents[row.doc_id]["text"].encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(content) + 8,
            zlib.crc32(content),
            "key",
        )
        assert row.grown_shard in (row.shard, 24)


def test_language_detection_is_accurate_on_held_out_documents(spark, small, documents):
    rows = queries.document_languages(spark, small).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    predictions = [row for row in rows if row.held_out and row.lang_pred != "und"]
    assert (
        np.mean([row.lang_pred == documents[row.doc_id]["lang"] for row in predictions])
        > 0.98
    )


def test_url_model_mostly_agrees_with_rules(spark, small):
    rule_matches = (
        queries.url_verdicts(spark, small).filter("rule IS NOT NULL").collect()
    )
    assert (
        np.mean(
            [
                (row.block_score > 0.5) == (row.verdict == "block")
                for row in rule_matches
            ]
        )
        > 0.9
    )


def test_url_model_agrees_with_rules_on_held_out_pages(spark, small):
    pages_df = queries.read_table(spark, small, "pages")
    train_df = urls.label_by_rules(
        pages_df.filter("page_id % 4 > 0"), queries.URL_RULES
    )
    model = urls.train_url_model(train_df)
    classified_df = urls.classify_urls(
        pages_df.filter("page_id % 4 = 0"), queries.URL_RULES, model
    )
    rule_matches = (
        classified_df.filter("rule IS NOT NULL")
        .select("block_score", "verdict")
        .collect()
    )
    assert (
        np.mean(
            [(score > 0.5) == (verdict == "block") for score, verdict in rule_matches]
        )
        > 0.9
    )


def test_contamination_matches_brute_force(spark, small, documents):
    benchmark_items = queries.read_table(spark, small, "benchmark").collect()
    expected = []
    for *counts, matches, verdict in brute_force.contamination(
        [(i, documents[i]["text"]) for i in sorted(documents)], benchmark_items
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matches))).encode()
        ).hexdigest()
        expected.append((*counts, len(matches), digest, verdict))
    assert sorted(queries.benchmark_contamination(spark, small).collect()) == expected


def test_near_duplicate_embeddings_match_brute_force(spark, tiny, tmp_path):
    embeddings = np.array(
        pq.read_table(f"{tiny}/embeddings.parquet")["embedding"].to_pylist()
    )
    perturbed = embeddings + np.random.default_rng(0).normal(
        0, 0.45 * embeddings.std(), embeddings.shape
    )
    rows = list(enumerate([*embeddings.tolist(), *perturbed.tolist()]))
    table = pa.table([*map(list, zip(*rows))], ["vec_id", "embedding"])
    pq.write_table(table, tmp_path / "embeddings.parquet")
    actual = sorted(queries.near_duplicate_embeddings(spark, str(tmp_path)).collect())
    assert actual == brute_force.similar_vectors(rows) and {
        row.n_links for row in actual
    } == {0, 1}


def test_sharding_treats_null_text_as_empty(spark, tmp_path):
    make_text_df(spark, [(1, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.document_shards(spark, str(tmp_path)).first()[:3] == (1, 8, 0)


def test_detects_all_license_notices_without_false_positives(spark, small, documents):
    phrases = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    for row in queries.document_licenses(spark, small).collect():
        expected = [
            family
            for family, phrase in phrases.items()
            if phrase in documents[row.doc_id]["text"]
        ]
        assert row.families == ",".join(expected) and row.license in (
            expected or ["unknown"]
        )


def test_each_stage_processes_previous_stage_output(spark, tiny):
    docs_df = queries.read_table(spark, tiny, "documents")
    longest_text = max((text for (text,) in docs_df.select("text").collect()), key=len)
    large_text = " ".join(random.Random(0).choices(longest_text.split(), k=200_000))
    edge_df = make_text_df(
        spark,
        make_edge_case_rows(
            docs_df.first().text, large_text, replace_random_words(large_text, 40, 0)
        ),
    )
    edge_df = edge_df.withColumn("doc_id", -1 - F.col("doc_id"))
    docs_df = with_conflicting_columns(
        docs_df.unionByName(edge_df, allowMissingColumns=True)
    )
    columns, stage_inputs = docs_df.columns, []
    for _, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage_inputs.append([(row.doc_id, row.text) for row in docs_df.collect()])
        docs_df = stage(transform(spark, docs_df, tiny))
    raw, lang_filtered, deduplicated, decontaminated = stage_inputs

    prose_rows = {
        row for row in raw if (row[0] or -1) >= 0 and any(map(str.isalpha, row[1]))
    }
    assert prose_rows <= set(lang_filtered) and all(
        any(map(str.isalpha, text)) for _, text in lang_filtered
    )
    groups = brute_force.near_duplicates(lang_filtered)
    assert Counter(deduplicated) == Counter(
        {row for row, group in zip(lang_filtered, groups) if group[-1]}
    )
    benchmark_items = queries.read_table(spark, tiny, "benchmark").collect()
    verdicts = brute_force.contamination(deduplicated, benchmark_items)
    assert set(decontaminated) == {
        row for row, verdict in zip(deduplicated, verdicts) if not verdict[-1]
    }
    assert len(raw) > len(lang_filtered) > len(deduplicated) > len(decontaminated)
    large_text_counts = [
        sum(len(text or "") > len(large_text) / 2 for _, text in rows)
        for rows in stage_inputs
    ]
    assert large_text_counts == [2, 2, 1, 1]

    packed_ids = defaultdict(list)
    for chunk in docs_df.orderBy("start").collect():
        packed_ids[chunk.doc_id, chunk.doc_tokens] += np.frombuffer(
            chunk.ids, "<u4"
        ).tolist()
    assert sorted(packed_ids.values()) == sorted(
        [*reference_token_ids(WORD_BPE, text), 1] for _, text in decontaminated
    )


def test_pipeline_handles_empty_table(spark, tiny, tmp_path):
    pq.write_table(
        pq.read_table(f"{tiny}/documents.parquet")[:0], tmp_path / "documents.parquet"
    )
    os.symlink(f"{tiny}/benchmark.parquet", tmp_path / "benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_writes_padded_sequences_and_removes_intermediate_checkpoints(
    spark, tiny, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("st*"))
    corpus_pipeline.main([tiny, str(tmp_path / "sequences")])
    sequences = pq.read_table(tmp_path / "sequences").to_pylist()
    assert sequences and len(set(checkpoint_dir.glob("st*")) - existing_paths) == 1
    for row in sequences:
        assert len(row["ids"]) == 4 * (
            2048 if row["n_tokens"].bit_count() > 1 else row["n_tokens"]
        )
