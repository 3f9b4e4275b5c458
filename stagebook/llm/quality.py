"""Document quality classifier using attention-based multiple instance learning.

Labels apply to whole documents, but a single passage can make a document low quality. Each document is
therefore modelled as a bag of passages and scored from the attention-weighted mean of their encodings.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagebook.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    parent_indices,
    local_indices,
    run_starts,
    slice_batches,
    iter_slices,
)
from stagebook.llm.attention import AttentionModel, fit
from stagebook.llm.rows import store, sanitize_text, select_id_and_text, unpack_row
from stagebook.llm.words import WHITE_SPACE, ngram_hashes, split_words
from stagebook.sources.folders import Location

KEEP_THRESHOLD = 0.7
PASSAGE_BYTES = 512
SAMPLE_DOCUMENTS = 20_000
SAMPLE_PASSAGES = 100_000

# Character classes: lowercase, vowels, uppercase, digits, spaces, newlines, and punctuation grouped by function.
# Two additional classes cover the remaining ASCII characters and all non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    "aeiou",
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
)
_CHAR_CLASSES += (".", ",;:", "!?", "\"'()[]-", "|/\\_=<>{}")
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = bytes(
    max(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        default=len(_CHAR_CLASSES) + (byte > 127),
    )
    for byte in range(256)
)
_LONGEST_WORD, _WORD_BUCKETS = 16, 64


class QualityModel(NamedTuple):
    """Trained classifier. ``prior`` is the score for texts without words, or for all texts if ``network`` is None."""

    prior: float
    network: AttentionModel | None

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        network = self.network and {
            name: values.tolist() for name, values in self.network._asdict().items()
        }
        Location(spark, path).write_text(
            json.dumps({"prior": self.prior, "network": network})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        saved = json.loads(Location(spark, path).read_text())
        arrays = {
            name: np.array(values, np.float32)
            for name, values in (saved["network"] or {}).items()
        }
        return cls(saved["prior"], AttentionModel(**arrays) if arrays else None)


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_documents: int = SAMPLE_DOCUMENTS,
    max_passages: int = SAMPLE_PASSAGES,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict a 0/1 column of ``labels``, joined on ``doc_id``, from the text alone.

    The model is fitted on a random sample of whole documents, capped at ``max_documents`` documents and
    ``max_passages`` total passages. Features take 0.5 kB per passage. Null or conflicting labels and texts
    without words are ignored, and rows are deduplicated by id. If either class is missing from the sample,
    the model always predicts the prior, which is 1 when there are no negative examples.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            features, bag_sizes, _ = passage_features(batch["text"])
            packed = to_binary_array(
                features.astype(np.float16).ravel(),
                lengths_to_offsets(bag_sizes) * features.shape[1],
            )
            yield batch.drop_columns("text").append_column(
                "size", pa.array(bag_sizes)
            ).append_column("features", packed)

    sample = _sample_labelled_documents(
        docs, labels, label, max_documents, max_passages, seed
    )
    encoded = sample.mapInArrow(
        extract_features, "draw bigint, label int, size bigint, features binary"
    )
    bags = encoded.toArrow().sort_by("draw")
    targets = bags["label"].to_numpy()
    prior = float(targets.sum() + 1) / (len(targets) + 1)
    if len(set(targets)) < 2:
        return QualityModel(prior, None)
    bag_sizes = bags["size"].to_numpy()
    features = (
        flatten_bytes(bags["features"].combine_chunks())[0]
        .view(np.float16)
        .reshape(bag_sizes.sum(), -1)
    )
    return QualityModel(prior, fit(features, bag_sizes, targets, seed))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``attention``, the per-passage attention weights.

    Only the text is used, split in full into equal passages of at most ``PASSAGE_BYTES``. Null texts and texts
    without words get the model's prior. Returns one row per input row, without a shuffle.
    """
    scored = docs.select(
        F.struct("*").alias("row"), _predict_quality(model).alias("verdict")
    )
    return unpack_row(
        scored, score=F.col("verdict.score"), attention=F.col("verdict.attention")
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, *, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the rows whose ``score`` is at least ``threshold``, without adding columns."""
    return docs.where(_predict_quality(model)["score"] >= threshold)


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage feature matrix, plus the passage count (at least one) and word count of each text.

    The features are normalized histograms of character-class bigrams, word lengths and hashed word buckets,
    the ratios of repeated words and word bigrams within the passage, and the passage length.
    """
    raw_bytes, text_offsets = flatten_bytes(texts)
    lengths = np.diff(text_offsets)
    bag_sizes = np.maximum(-(-lengths // PASSAGE_BYTES), 1)
    text_idx = parent_indices(bag_sizes)
    n_passages = int(bag_sizes.sum())
    offsets = np.append(
        text_offsets[text_idx]
        + lengths[text_idx] * local_indices(bag_sizes) // bag_sizes[text_idx],
        len(raw_bytes),
    )

    def compute_frequencies(
        values: np.ndarray, counts: np.ndarray, bins: int
    ) -> np.ndarray:
        bin_indices = np.repeat(np.arange(0, n_passages * bins, bins), counts) + values
        return (
            np.bincount(bin_indices, minlength=n_passages * bins).reshape(-1, bins)
            / np.maximum(counts, 1)[:, None]
        )

    char_classes = np.frombuffer(
        raw_bytes.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    prev_classes = np.roll(char_classes, 1)
    prev_classes[text_offsets[:-1][lengths > 0]] = _BYTE_TO_CHAR_CLASS[ord("\n")]
    words = split_words(to_binary_array(raw_bytes, offsets), WHITE_SPACE)
    hashes = words.hashes()
    word_counts = words.counts()
    columns = [
        compute_frequencies(
            prev_classes * _NUM_CHAR_CLASSES + char_classes,
            np.diff(offsets),
            _NUM_CHAR_CLASSES**2,
        ),
        compute_frequencies(
            np.minimum(np.diff(words.starts) - 1, _LONGEST_WORD) - 1,
            word_counts,
            _LONGEST_WORD,
        ),
        compute_frequencies(
            (hashes % _WORD_BUCKETS).view(np.int64), word_counts, _WORD_BUCKETS
        ),
        *(_repeated_ngram_ratio(hashes, word_counts, n) for n in (1, 2)),
        np.diff(offsets) / PASSAGE_BYTES,
    ]
    return (
        np.sqrt(np.column_stack(columns), dtype=np.float32),
        bag_sizes,
        np.diff(words.bounds[lengths_to_offsets(bag_sizes)]),
    )


def _repeated_ngram_ratio(
    hashes: np.ndarray, word_counts: np.ndarray, n: int
) -> np.ndarray:
    """Return the fraction of each passage's word n-grams that already occurred in that passage."""
    ngram_counts = np.maximum(word_counts - n + 1, 0)
    passage_idx = parent_indices(ngram_counts)
    ngrams = ngram_hashes(hashes, n)[
        lengths_to_offsets(word_counts)[passage_idx] + local_indices(ngram_counts)
    ]
    keys = np.sort(passage_idx.view(np.uint64) << 32 | mix64(ngrams) >> 32)
    return (
        ngram_counts
        - np.bincount(passage_idx[run_starts(keys)], minlength=len(word_counts))
    ) / np.maximum(ngram_counts, 1)


def _predict_quality(model: QualityModel) -> Column:
    prior, network = model

    @F.arrow_udf("struct<score: double, attention: array<float>>")
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_slices(texts):
                features, bag_sizes, n_words = passage_features(texts[batch_slice])
                scores = np.full(len(bag_sizes), prior)
                weights = np.repeat(1 / bag_sizes, bag_sizes)
                if network:
                    predictions, weights = network.predict(features, bag_sizes)
                    scores[n_words > 0] = predictions[n_words > 0]
                attention = pa.ListArray.from_arrays(
                    lengths_to_offsets(bag_sizes).astype(np.int32),
                    weights.astype(np.float32),
                )
                yield pa.StructArray.from_arrays(
                    [scores, attention], ["score", "attention"]
                )

    return predict_batches(sanitize_text())


def _sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_documents: int,
    max_passages: int,
    seed: int,
) -> DataFrame:
    """Sample the labelled documents with the lowest seeded id hash. Return ``draw`` (the hash), ``label``, ``text``."""
    valid_labels = labels.select(
        "doc_id", F.col(label).cast("int").alias("label")
    ).where(F.col("label").isin(0, 1))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    eligible = label_ranges.where(F.col("label") == F.col("highest")).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    hashed = eligible.select(
        "doc_id", "label", F.xxhash64(F.lit(seed), "doc_id").alias("draw")
    )
    sampled_labels = F.broadcast(hashed.orderBy("draw").limit(max_documents))

    n_passages = F.ceil(F.octet_length("text") / PASSAGE_BYTES).alias("passages")
    texts = (
        select_id_and_text(docs)
        .join(sampled_labels, "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )
    sample = store(
        texts.where(
            F.col("text").rlike(f"[^{WHITE_SPACE}]") & (n_passages <= max_passages)
        )
    )
    bag_sizes = sample.select("draw", n_passages).toArrow().sort_by("draw")
    over_limit = bag_sizes["draw"].to_numpy()[
        np.cumsum(bag_sizes["passages"].to_numpy()) > max_passages
    ]
    return (
        sample.where(F.col("draw") < int(over_limit[0])) if len(over_limit) else sample
    )
