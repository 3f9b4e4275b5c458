"""Queries that run each corpus operator on a directory of ``documents``, ``pages``, ``labels`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagebook.llm import (
    byte_bpe,
    decontamination,
    exact_dedup,
    quality,
    simhash,
    substring_dedup,
    token_files,
    warc,
)
from stagebook.llm.corpus import (
    BYTE_RANKS,
    WORD_TOKENIZER,
    is_held_out,
    read_corpus_table,
    read_documents,
    tokenizer_file,
    train_quality_model,
)
from stagebook.llm.html_text import host_of, visible_text
from stagebook.llm.line_dedup import BOILERPLATE_RATIO, drop_boilerplate
from stagebook.llm.pii import replace_personal_data
from stagebook.llm.rows import store
from stagebook.sources.folders import create_scratch_folder

SECRET_SETTING = "spark.stagebook.pii.secret"
TRIAL_SECRET = "public key for trial runs"
END_OF_DOCUMENT = 2


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, and report the amount and types of PII found.

    The key is read from spark.stagebook.pii.secret. If unset, a publicly known key is used, suitable only for trials.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return replace_personal_data(docs, spark.conf.get(SECRET_SETTING, TRIAL_SECRET))


def warc_round_trip(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the pages as WARC, with revisit records for duplicate payloads, then read back and list the captures."""
    output_dir = target or f"{create_scratch_folder(spark)}/archives"
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir)
    captures = warc.index_captures(warc.read_archives(spark, output_dir))
    return captures.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "error",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and summarize the matching items."""
    docs = read_documents(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.mark_contamination(
        docs.select("doc_id", "text"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that nearly duplicate an earlier document, along with their sources."""
    marked = substring_dedup.mark_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    shares_passage = ((F.col("n_repeated") > 0) | (F.col("n_repeaters") > 0)).alias(
        "shares_passage"
    )
    return marked.select(
        "doc_id", shares_passage, "n_repeated", "spans", "source_ids", "n_repeaters"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace differences."""
    return exact_dedup.duplicate_groups(read_documents(spark, data_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, *, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of the token ids and decoded bytes."""
    ranks = byte_bpe.read_ranks(spark, ranks_file or tokenizer_file(BYTE_RANKS))
    return byte_bpe.round_trip(read_documents(spark, data_dir), ranks).drop("ids")


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write the documents as token files, then read back each document's offset, token count and checksum."""
    docs = read_documents(spark, data_dir)
    output_dir = target or f"{create_scratch_folder(spark)}/tokens"
    tokenizer_path = tokenizer or tokenizer_file(WORD_TOKENIZER)
    token_files.write_tokens(
        docs,
        output_dir,
        tokenizer_path,
        end_id=END_OF_DOCUMENT,
        by_word=tokenizer is None,
    )
    tokens = token_files.read_tokens(spark, output_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 25% holdout set."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return quality.score(docs, train_quality_model(spark, data_dir)).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= quality.KEEP_THRESHOLD).cast("int").alias("predicted"),
    )


def pages_without_boilerplate(
    spark: SparkSession, data_dir: str, *, ratio: float = BOILERPLATE_RATIO
) -> DataFrame:
    """Extract each page's visible text and drop lines that appear in more than ``ratio`` of its host's pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id",
        host_of(F.col("url")).alias("host"),
        visible_text(F.col("html")).alias("text"),
    )
    # The texts are read twice, to count lines and to drop them, and materializing is cheaper than re-extracting.
    return drop_boilerplate(store(texts), ratio=ratio)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its connected component (Hamming distance <= 3 per edge)."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
