"""Test token files against the tokenizers library, and their binary encoding against known bytes."""

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stagebook.llm import queries
from stagebook.llm.corpus import WORD_TOKENIZER, tokenizer_file
from stagebook.llm.token_files import pack, read_tokens, unpack, write_tokens
from stagebook.llm.tokenizing import WordTokenCache, encode_whole, load_tokenizer
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    read_rows,
    with_conflicting_columns,
)
from tests.support import bag

WHITESPACE_PRESERVING_TOKENIZER = "byte_bpe_50k.json"


def encode_with_reference_tokenizer(name, texts, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file(name).removeprefix("file://"))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def test_pack_uses_minimum_bytes_per_value():
    assert pack(np.array([1, 256, 65_536, 2**24, 255], np.uint32)) == (
        bytes([0b11100100, 0]),
        bytes([1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255]),
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1)))
def test_pack_unpack_round_trip(values):
    assert unpack(*pack(np.array(values, np.uint32)), len(values)).tolist() == values


@pytest.mark.parametrize("specials_as_text", [False, True])
def test_per_word_encoding_matches_full_text_encoding(specials_as_text):
    tokenizer_json = Path(
        tokenizer_file(WORD_TOKENIZER).removeprefix("file://")
    ).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(tokenizer_json, specials_as_text)
    rng = Random(1)
    parts = [*"aeStdÉßİǅΣσж語7  \n\u00a0\u0301.,!'<|>", "<|endoftext|>"]
    texts = pa.array(
        ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(500)]
    )
    assert WordTokenCache(tokenizer, "H").encode(texts) == encode_whole(
        tokenizer, texts, "H"
    )
    assert (len(tokenizer.encode("<|endoftext|>").ids) > 1) == specials_as_text


@pytest.mark.parametrize(
    ("tokenizer", "by_word", "end_id"),
    [(WORD_TOKENIZER, True, 2), (WHITESPACE_PRESERVING_TOKENIZER, False, 70_000)],
)
def test_edge_case_documents_round_trip_in_order(
    spark, as_if_huge, tmp_path, tokenizer, by_word, end_id
):
    docs = [*EDGE_CASE_DOCUMENTS, (7, "It's <|endoftext|>e \u0301 ΟΔΟΣ\x1cΣ")]
    output_dir = str(tmp_path / "two words %20")
    docs_df = with_conflicting_columns(create_documents_df(spark, docs))
    write_tokens(
        docs_df, output_dir, tokenizer_file(tokenizer), end_id=end_id, by_word=by_word
    )
    rows = sorted(read_tokens(spark, output_dir).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(doc_id for doc_id, _ in docs if doc_id is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    expected = encode_with_reference_tokenizer(
        tokenizer, (text for _, text in docs), end_id
    )
    assert bag((row.doc_id, row.n_tokens, row.ids) for row in rows) == bag(
        (doc_id, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), ids in zip(docs, expected)
    )


def test_query_matches_reference_tokenizer_and_ranks_tokens_by_frequency(
    spark, sample_dir, tmp_path
):
    doc_ids, texts = zip(*sorted(read_rows(sample_dir, "documents", "doc_id", "text")))
    expected = encode_with_reference_tokenizer(WORD_TOKENIZER, texts, 2)
    checksums = (zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in expected)
    result_df = queries.token_file_round_trip(
        spark, sample_dir, target=str(tmp_path / "tokens")
    )
    assert bag(result_df) == bag(
        zip(
            doc_ids,
            accumulate(map(len, expected), initial=0),
            map(len, expected),
            checksums,
        )
    )

    token_counts = Counter(token for ids in expected for token in ids)
    files = list(tmp_path.glob("tokens/*.tokens"))
    for file in files:
        lookup_table = np.frombuffer(
            file.read_bytes(), "<u4", len(token_counts), offset=12
        )
        assert lookup_table.tolist() == sorted(
            token_counts, key=lambda token: (-token_counts[token], token)
        )
    assert sum(file.stat().st_size for file in files) < 1.7 * token_counts.total()


def test_empty_input_round_trips_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    args = (
        create_documents_df(spark, []),
        str(tmp_path / "tokens"),
        tokenizer_file(WORD_TOKENIZER),
    )
    write_tokens(*args, end_id=2)
    assert read_tokens(spark, args[1]).isEmpty()
    with pytest.raises(FileExistsError):
        write_tokens(*args, end_id=2)


def test_rejects_incompatible_tokenizer_and_truncated_file(spark, tmp_path):
    docs_df = create_documents_df(spark, [(1, "some words")])
    output_dir = str(tmp_path / "tokens")
    with pytest.raises(ValueError, match="white space"):
        write_tokens(
            docs_df,
            output_dir,
            tokenizer_file(WHITESPACE_PRESERVING_TOKENIZER),
            end_id=2,
            by_word=True,
        )
    write_tokens(docs_df, output_dir, tokenizer_file(WORD_TOKENIZER), end_id=2)
    (file,) = tmp_path.glob("tokens/*.tokens")
    # Truncate the file to simulate corruption.
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(Exception, match="cut short"):
        read_tokens(spark, output_dir).collect()
