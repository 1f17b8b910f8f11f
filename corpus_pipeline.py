"""Clean raw documents and pack them into training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` is the folder with ``documents.parquet`` and ``benchmark.parquet``. Each stage reads the
previous stage's output, never truncates text, and returns empty output for empty input. The first
three only filter rows and preserve all columns. The padded sequences are written to ``OUTPUT``.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airtide.llm import decontamination, languages, near_duplicates, packing
from airtide.llm.queries import PACKED_END_ID, WORD_TOKENIZER, read_table
from airtide.llm.tokenizing import resolve_tokenizer_path
from airtide.session import build_session, run_staged_steps


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or match no language in the labeled rows.

    A text tied between two languages is kept. Duplicate rows are all kept or all dropped.
    """
    return languages.drop_unidentified(docs, languages.train_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, near duplicates and repeated rows, keeping the lowest ``doc_id``.

    A text that is null or has no words is deduplicated only against repeats of the same row.
    """
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text.

    Texts that are null or have no words are kept. Duplicate rows are all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token IDs and positions in 2048-token sequences.

    A null or empty text yields only the end token, and duplicate rows are each packed. Chunks of
    equal length are ordered by ``doc_id``. Only the ``doc_id`` and ``text`` columns are used.
    """
    return packing.pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), PACKED_END_ID
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each stage's output in the shared folder."""
    steps = [partial(stage_fn, spark, sf_dir=sf_dir) for _, stage_fn in STAGES]
    return run_staged_steps(read_table(spark, sf_dir, "documents"), steps)


def main(argv: list[str] | None = None) -> None:
    """Run the stages and write the padded sequences."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--pad-id", type=int, default=PACKED_END_ID, help="fills sequences up"
    )
    args = parser.parse_args(argv)
    chunks_df = run(build_session(), args.tables)
    packing.to_sequences(chunks_df, args.pad_id).write.parquet(args.output)


if __name__ == "__main__":
    main()
