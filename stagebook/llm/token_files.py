"""Read and write token ids in document order, encoding the most frequent ids in the fewest bytes.

Each id is replaced by its corpus-wide frequency rank, and ranks are encoded with Stream VByte
(Lemire, Kurz and Rupp, 2018): one to four data bytes per value, with four lengths per control byte.

A directory contains ``.tokens`` files, ordered by name, and a Parquet ``_manifest`` with each file's start
offset in the corpus. The file layout is (little-endian)::

    "SBTOKEN1", uint32 number of ranks, uint32 id of each rank, then any number of blocks:
    uint64 counts of documents, tokens and data bytes; per-document arrays of int64 doc_id, uint8 doc_id
    validity flag and uint32 token count; control bytes; data bytes
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagebook.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    run_starts,
    slice_batches,
    unaligned_view,
)
from stagebook.llm.files import resolve_new_output_dir, open_input, writing
from stagebook.llm.rows import store, select_id_and_text
from stagebook.llm.tokenizing import (
    WordTokenCache,
    encode_whole,
    ignores_spacing,
    load_tokenizer,
)
from stagebook.sources.folders import Location, short_lived_scratch

_MAGIC = b"SBTOKEN1"
_BLOCK_HEADER = "<QQQ"
_MANIFEST_SCHEMA = "file string, n_documents bigint, n_tokens bigint"

_CODE_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_CONTROL_BYTE_LENGTHS = (
    np.arange(256, dtype=np.uint8)[:, None] >> _CODE_SHIFTS & 3
) + 1
_CONTROL_BYTE_MASKS = ((1 << 8 * _CONTROL_BYTE_LENGTHS.astype(np.uint64)) - 1).astype(
    np.uint32
)

_TEXT_SLICE_BYTES = 4 << 20


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    by_word: bool = False,
    specials_as_text: bool = False,
) -> None:
    """Tokenize each text in full with a ``tokenizers`` file, append ``end_id``, and write the ids to a new directory.

    Documents are sorted by ascending ``doc_id``, nulls first, with ties broken by a hash of the text. A null
    or empty text produces only ``end_id``. Duplicate rows are all written, and empty input writes no token files.

    Set ``by_word`` if the tokenizer discards whitespace and never merges across it. Each distinct word is then
    tokenized once per task, which is several times faster. With ``specials_as_text``, special token strings
    in a document are encoded as ordinary text.
    """
    spark = docs.sparkSession
    folder = resolve_new_output_dir(spark, folder)
    tokenizer_json = Location(spark, tokenizer_path).read_text()
    tokenizer = load_tokenizer(tokenizer_json)
    if by_word and not ignores_spacing(tokenizer):
        raise ValueError(
            "this tokenizer's ids depend on white space, so it can't be applied word by word"
        )
    vocab_size = max(*tokenizer.get_vocab().values(), end_id) + 1
    dtype = "H" if vocab_size <= 1 << 16 else "I"
    with short_lived_scratch(spark):
        tokenized = store(
            _sort_and_tokenize(
                docs, tokenizer_json, end_id, by_word, specials_as_text, dtype
            )
        )
        manifest = _write_token_files(
            tokenized, folder, _ids_by_frequency(tokenized, vocab_size, dtype), dtype
        )
        # The unpartitioned window is cheap: it covers one row per file, not per document.
        preceding_files = Window.orderBy("file").rowsBetween(
            Window.unboundedPreceding, -1
        )
        start = F.coalesce(F.sum("n_tokens").over(preceding_files), F.lit(0))
        manifest.withColumn("start", start).write.parquet(f"{folder}/_manifest/files")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids`` (little-endian uint32 bytes)."""
    folder = Location(spark, folder).qualified()
    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        f"{folder}/_manifest/files"
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_file(
                f"{folder}/{entry['file']}", entry["start"], entry["n_tokens"]
            )

    partitioned_manifest = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    return partitioned_manifest.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode uint32 values with Stream VByte, returning the control bytes and the data bytes."""
    length_codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    for byte_idx in (1, 2, 3):
        length_codes[: len(values)] += values >= 1 << 8 * byte_idx
    offsets = lengths_to_offsets(length_codes[: len(values)] + 1)
    data = np.empty(offsets[-1], np.uint8)
    data[offsets[:-1]] = values.astype(np.uint8)
    for byte_idx in (1, 2, 3):
        value_idx = np.flatnonzero(length_codes >= byte_idx)
        data[offsets[value_idx] + byte_idx] = (
            values[value_idx] >> 8 * byte_idx
        ).astype(np.uint8)
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` values encoded by ``pack``, using length and mask lookup tables indexed by control byte."""
    control_bytes = np.frombuffer(control, np.uint8)
    offsets = lengths_to_offsets(
        _CONTROL_BYTE_LENGTHS.take(control_bytes, axis=0).ravel()[:count]
    )
    return (
        unaligned_view(data, "<u4")[offsets[:-1]]
        & _CONTROL_BYTE_MASKS.take(control_bytes, axis=0).ravel()[:count]
    )


def _sort_and_tokenize(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    by_word: bool,
    specials_as_text: bool,
    dtype: str,
) -> DataFrame:
    """Return each document's packed ``ids`` and a ``place`` that follows ``doc_id`` order, consecutive per partition.

    Sorting comes before tokenization because range partitioning reads its input twice.
    """
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end_bytes = np.array(end_id, dtype).tobytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(broadcast_json.value, specials_as_text)
        encode = (
            WordTokenCache(tokenizer, dtype).encode
            if by_word
            else partial(encode_whole, tokenizer, typecode=dtype)
        )
        for batch in slice_batches(batches, "text", _TEXT_SLICE_BYTES):
            ids = pc.binary_join_element_wise(encode(batch["text"]), end_bytes, b"")
            yield batch.drop_columns("text").append_column("ids", ids)

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    tokenized = sorted_docs.mapInArrow(tokenize_partition, "doc_id bigint, ids binary")
    return tokenized.withColumn("place", F.monotonically_increasing_id())


def _ids_by_frequency(tokenized: DataFrame, vocab_size: int, dtype: str) -> np.ndarray:
    """Return the ids in use by descending frequency, then ascending id. Collects at most one count per id."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                flatten_bytes(batch["ids"])[0].view(dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_tokens, "id bigint, uses bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    return (
        totals.sort_by([("uses", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
        .astype("<u4")
    )


def _write_token_files(
    tokenized: DataFrame, folder: str, ids_by_rank: np.ndarray, dtype: str
) -> DataFrame:
    """Write each run of consecutive documents in a partition to a file named after its first ``place``."""
    broadcast_ids = tokenized.sparkSession.sparkContext.broadcast(ids_by_rank)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run_start, run in groupby(
            _split_into_runs(slice_batches(batches, "ids")), key=lambda entry: entry[0]
        ):
            filename = f"part-{run_start:020d}.tokens"
            n_documents, n_tokens = _write_file(
                f"{folder}/{filename}",
                (block for _, block in run),
                broadcast_ids.value,
                dtype,
            )
            yield pa.record_batch(
                {
                    "file": [filename],
                    "n_documents": [n_documents],
                    "n_tokens": [n_tokens],
                }
            )

    return tokenized.mapInArrow(write_partition, _MANIFEST_SCHEMA)


def _split_into_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches where ``place`` isn't consecutive, yielding each slice with the first ``place`` of its run."""
    run_start = next_position = None
    for batch in batches:
        positions = batch["place"].to_numpy()
        for start, end in pairwise(
            [*run_starts(positions - np.arange(len(positions))), len(positions)]
        ):
            run_start = (
                run_start
                if positions[start] == next_position
                else int(positions[start])
            )
            next_position = positions[end - 1] + 1
            yield run_start, batch[start:end]


def _write_file(
    path: str, blocks: Iterable[pa.RecordBatch], ids_by_rank: np.ndarray, dtype: str
) -> tuple[int, int]:
    rank_by_id = np.zeros(int(ids_by_rank.max()) + 1, np.uint32)
    rank_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
    n_documents = n_tokens = 0
    with writing(path) as file:
        file.write(_MAGIC + struct.pack("<I", len(ids_by_rank)) + ids_by_rank.tobytes())
        for block in blocks:
            id_bytes, offsets = flatten_bytes(block["ids"])
            ids = id_bytes.view(dtype)
            control, data = pack(rank_by_id.take(ids))
            file.write(struct.pack(_BLOCK_HEADER, len(block), len(ids), len(data)))
            file.write(block["doc_id"].fill_null(0).to_numpy().astype("<i8").tobytes())
            file.write(
                block["doc_id"].is_valid().to_numpy(zero_copy_only=False).tobytes()
            )
            file.write((np.diff(offsets) // ids.itemsize).astype("<u4").tobytes())
            file.write(control + data)
            n_documents, n_tokens = n_documents + len(block), n_tokens + len(ids)
    return n_documents, n_tokens


def _read_file(path: str, start: int, n_tokens: int) -> Iterator[pa.RecordBatch]:
    with open_input(path) as file:

        def read_exact(size: int) -> bytes:
            data = file.read(size)
            if len(data) < size:
                raise EOFError(f"{path} is cut short")
            return data

        if read_exact(len(_MAGIC)) != _MAGIC:
            raise ValueError(f"{path} is not a token file")
        ids_by_rank = np.frombuffer(
            read_exact(4 * int.from_bytes(read_exact(4), "little")), "<u4"
        )
        end = start + n_tokens
        while start < end:
            n_block_docs, n_block_tokens, data_size = struct.unpack(
                _BLOCK_HEADER, read_exact(struct.calcsize(_BLOCK_HEADER))
            )
            doc_ids = pa.array(
                np.frombuffer(read_exact(8 * n_block_docs), "<i8"),
                mask=~np.frombuffer(read_exact(n_block_docs), bool),
            )
            offsets = lengths_to_offsets(
                np.frombuffer(read_exact(4 * n_block_docs), "<u4")
            )
            ids = to_binary_array(
                ids_by_rank.take(
                    unpack(
                        read_exact(-(-n_block_tokens // 4)),
                        read_exact(data_size),
                        n_block_tokens,
                    )
                ),
                offsets,
            )
            starts, lengths = start + offsets[:-1], np.diff(offsets)
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": starts, "n_tokens": lengths, "ids": ids}
            )
            start += n_block_tokens
