"""Test byte-level BPE against tiktoken."""

import hashlib
import heapq
from itertools import product
from random import Random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stagebook.llm import queries
from stagebook.llm.byte_bpe import (
    SPLIT_PATTERN,
    Encoder,
    RankQueue,
    decode,
    encode,
    read_ranks,
)
from stagebook.llm.corpus import BYTE_RANKS, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    read_rows,
    with_conflicting_columns,
)
from tests.support import bag

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
ASSIGNED_CHARACTERS = st.characters(exclude_categories=["Cn", "Cs"])


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks(spark):
    return read_ranks(spark, tokenizer_file(BYTE_RANKS))


@pytest.fixture(scope="module")
def encoders(ranks):
    return Encoder(ranks), build_tiktoken_encoder(ranks)


def test_rank_queue_matches_heap_order_with_inserts_during_drain():
    rng = Random(1)
    queue = RankQueue(300_000)
    heap = []

    def push_random_entry():
        entry = (
            rng.choice([0, 63, 64, 4096, 299_999, rng.randrange(300_000)]),
            rng.randrange(1000),
        )
        if entry[0] != current_rank:
            queue.bucket(entry[0]).append(entry[1])
            heapq.heappush(heap, entry)

    current_rank = None
    for _ in range(500):
        push_random_entry()
    for num_popped, (current_rank, position) in enumerate(queue.drain()):
        assert (current_rank, position) == heapq.heappop(heap)
        if num_popped < 2000:
            push_random_entry()
    assert not heap


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("at he's'LL1 \n\t\x1c\x85\u00a0\u180eé語🎭")
        | st.text(ASSIGNED_CHARACTERS)
    )
)
def test_token_ids_match_tiktoken(encoders, texts):
    encoder, tiktoken_encode = encoders
    assert encoder.encode(texts).to_pylist() == [
        tiktoken_encode(text) for text in texts
    ]


def test_merges_that_outrank_their_parts_are_applied_first():
    rng = Random(2)
    tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    for _ in range(20):
        ranks = SINGLE_BYTES | {
            token: rank for rank, token in enumerate(rng.sample(tokens, 35), 256)
        }
        texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(40)]
        assert Encoder(ranks).encode(texts).to_pylist() == list(
            map(build_tiktoken_encoder(ranks), texts)
        )


def test_very_long_pre_tokens(encoders):
    encoder, tiktoken_encode = encoders
    texts = [
        "a" * 50_001,
        "".join(Random(3).choices("theronain", k=50_000)),
        "=" * 30_000,
        " " * 9000 + "x",
    ]
    assert encoder.encode(texts).to_pylist() == [
        tiktoken_encode(text) for text in texts
    ]


def test_edge_case_rows_round_trip_losslessly(spark, ranks, encoders):
    rows = decode(
        encode(
            with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS)),
            ranks,
        ),
        ranks,
    ).collect()
    assert bag(row[:2] for row in rows) == bag(EDGE_CASE_DOCUMENTS)
    assert all(
        row.ids == encoders[1](row.text or "")
        and row.decoded == (row.text or "").encode()
        for row in rows
    )
    assert_conflicting_columns_preserved(rows)
    assert decode(encode(create_documents_df(spark, []), ranks), ranks).isEmpty()


def test_null_ids_unknown_ids_and_missing_bytes(spark):
    assert (
        decode(spark.sql("SELECT CAST(NULL AS array<int>) AS ids"), SINGLE_BYTES)
        .first()
        .decoded
        == b""
    )
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode(
            spark.sql("SELECT array(256) AS ids"), SINGLE_BYTES | {b"ab": 257}
        ).collect()
    with pytest.raises(ValueError):
        encode(create_documents_df(spark, []), {b"a": 0})


def test_query_digests_match_tiktoken(spark, sample_dir, encoders):
    def build_expected_row(doc_id, text):
        ids = encoders[1](text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    result_df = queries.byte_bpe_round_trip(spark, sample_dir)
    assert bag(result_df) == bag(
        build_expected_row(*row)
        for row in read_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
