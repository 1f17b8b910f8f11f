"""Queries that run each corpus operator with production settings on the full tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.llm import (
    decontamination,
    languages,
    licenses,
    near_duplicates,
    packing,
    quality,
    sharding,
    similar_vectors,
    token_counts,
    token_files,
    urls,
)
from airtide.llm.tokenizing import resolve_tokenizer_path
from airtide.session import new_work_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
STORED_END_ID = 2
PACKED_END_ID = 1
TOKEN_LIMIT = 1024
SHARDS = 24
MIN_QUALITY = 0.3
URL_RULES = (
    urls.UrlRule(urls.ALLOW, "org", "/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/es/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/en/1"),
    urls.UrlRule(urls.ALLOW, "com", "/fr/"),
    urls.UrlRule(urls.BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a tree model trained on rule labels."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    model = urls.train_url_model(urls.label_by_rules(pages, URL_RULES))
    classified = urls.classify_urls(pages, URL_RULES, model)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and its checksum."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), PACKED_END_ID
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's most probable confirmed licence family and all families it mentions.

    ``license`` is ``unknown`` if no finding is confirmed.
    """
    docs = read_table(spark, folder, "documents")
    confirmed = F.filter("findings", lambda finding: finding.confirmed)
    best_finding = licenses.best_confirmed_finding(F.col("findings"))
    return licenses.scan_licenses(docs, licenses.train_license_model(docs)).select(
        "doc_id",
        F.coalesce(best_finding["family"], F.lit(licenses.UNKNOWN)).alias("license"),
        best_finding["probability"].alias("probability"),
        F.array_join("families", ",").alias("families"),
        F.size(confirmed).cast("long").alias("n_confirmed"),
        (F.size("findings") - F.size(confirmed)).cast("long").alias("n_unconfirmed"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's neighbour count, near-duplicate group and whether it is kept."""
    return similar_vectors.similar_vector_groups(
        read_table(spark, folder, "embeddings")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, folder, "documents")
    model = languages.train_language_model(docs.filter(~_is_held_out()))
    predictions = languages.identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    joined_item_ids = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(joined_item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard if one more shard were added."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    manifest = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 8).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assigned = sharding.assign_shards(
        manifest, SHARDS, order_by=("doc_id", "size", "text_crc32")
    )
    return assigned.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", SHARDS + 1)
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files, then read them back and summarise each one."""
    docs = read_table(spark, folder, "documents")
    path = new_work_folder(spark, "tokens")
    token_files.write_token_files(
        docs, path, resolve_tokenizer_path(BYTE_TOKENIZER), STORED_END_ID
    )
    stored = token_files.read_documents(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context limit."""
    docs = read_table(spark, folder, "documents")
    return token_counts.count_tokens(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER)
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        "n_chunks",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    model = quality.train_quality_model(docs, labels.filter(~_is_held_out()))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
