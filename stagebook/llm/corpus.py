"""Inputs for a corpus run: tables, the held-out split and vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagebook.llm import quality
from stagebook.sources.folders import materialize

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"

_SMALL_CORPUS_ROWS = 100_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning across all cores if it is small and has fewer files than cores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    needs_repartition = (
        len(docs.inputFiles()) < parallelism and docs.count() <= _SMALL_CORPUS_ROWS
    )
    return (
        materialize(docs.repartition(parallelism, "doc_id"))
        if needs_repartition
        else docs
    )


def tokenizer_file(name: str) -> str:
    """Return the URI of a vocabulary file in ``TOKENIZER_DIR``, which is a driver-local directory or a URL."""
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return (
        f"{tokenizer_dir}/{name}"
        if "://" in tokenizer_dir
        else f"file://{Path(tokenizer_dir, name).absolute()}"
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the deterministic 25% test split. Null ids are never held out."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % 4).eqNullSafe(2)


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train a quality model on the corpus, excluding held-out labels."""
    labels = read_corpus_table(spark, data_dir, "labels").where(
        ~is_held_out(F.col("doc_id"))
    )
    return quality.train(read_corpus_table(spark, data_dir, "documents"), labels)
