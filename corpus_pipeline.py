"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, decontamination and tokenization.

Each stage takes a Spark session, the previous stage's output and the data directory.
The first four stages only filter rows: they preserve all input columns and return empty output for empty input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stagebook.cli import main
from stagebook.llm import byte_bpe, decontamination, exact_dedup, quality, simhash
from stagebook.llm.corpus import (
    BYTE_RANKS,
    read_corpus_table,
    read_documents,
    tokenizer_file,
    train_quality_model,
)
from stagebook.sources.folders import (
    Location,
    publishing,
    create_scratch_folder,
    short_lived_scratch,
)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Null or empty text is scored with the positive class prior. If there are no labels, all rows are kept.
    """
    return quality.filter_by_quality(docs, train_quality_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the lowest id. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a single row with the lowest id per SimHash cluster. All texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded bytes. Null text has no tokens."""
    return byte_bpe.round_trip(
        docs, byte_bpe.read_ranks(spark, tokenizer_file(BYTE_RANKS))
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, *, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in the data directory, checkpointing each stage's output as Parquet.

    Outputs are written to ``target``, or to a scratch directory by default. A rerun with the same target
    resumes after the last completed stage.
    """
    output_dir = target or create_scratch_folder(spark)
    docs = read_documents(spark, sf_dir)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        path = f"{output_dir}/{stage_number}_{name}"
        if not Location(spark, path).exists():
            with publishing(spark, path) as staging_path, short_lived_scratch(spark):
                stage(spark, docs, sf_dir).write.parquet(staging_path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    main(commands={"run": run})
