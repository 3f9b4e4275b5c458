"""Test generated and hand-built WARC archives, both valid and corrupt. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from random import Random

import pytest

from stagebook.llm import queries, warc, warc_format
from stagebook.llm.warc import index_captures, read_archives, write_archives
from stagebook.llm.warc_format import member, records
from tests.llm.support import LONG_TEXT, read_rows, with_conflicting_columns
from tests.support import bag

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORD_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"


def compute_payload_digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_raw_record(block, *headers, length=None):
    header_text = "\r\n".join(
        [
            "WARC/1.0",
            *headers,
            f"content-LENGTH:{len(block) if length is None else length}",
        ]
    )
    return header_text.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_payloads_or_errors(archive):
    return [record.error or record.payload for record in records(io.BytesIO(archive))]


@pytest.mark.parametrize("read_bytes", [1, 37, 1 << 20])
def test_records_are_framed_by_content_length_for_any_read_size(
    monkeypatch, read_bytes
):
    monkeypatch.setattr(warc_format, "_READ_BYTES", read_bytes)
    blocks = [
        b"",
        RECORD_LIKE_PAYLOAD.encode(),
        Random(1).randbytes(30_000),
        member({}, b"nested"),
    ]
    members = [member({"WARC-Type": "resource"}, block) for block in blocks]
    actual = list(records(io.BytesIO(b"".join(members))))
    assert [(record.payload, record.error) for record in actual] == [
        (block, None) for block in blocks
    ]
    assert [record.offset for record in actual] == [
        sum(map(len, members[:i])) for i in range(len(members))
    ]


def test_archive_is_read_lazily():
    stream = io.BytesIO(member({}, Random(2).randbytes(100_000)) * 100)
    next(records(stream))
    assert stream.tell() < len(stream.getvalue()) / 5


def test_multi_record_gzip_member_is_not_fully_buffered():
    rng = Random(3)
    archive = member({}, b"first") + gzip.compress(
        b"".join(build_raw_record(rng.randbytes(100_000)) for _ in range(200)), 1
    )
    tracemalloc.start()
    actual = [(record.offset, record.error) for record in records(io.BytesIO(archive))]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual == [(0, None), *[(len(member({}, b"first")), None)] * 200]
    assert peak_bytes < len(archive) / 4


@pytest.mark.parametrize(
    ("sent", "payload"),
    [
        (
            b"4\r\nbo\r\n\r\nA;note=1\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n",
            b"bo\r\n0123456789",
        ),
        (b"0\r\n\r\n", b""),
        (b"stored without its chunks", b"stored without its chunks"),
        (b"ff\r\ncut short", b"ff\r\ncut short"),
    ],
)
def test_decodes_chunked_body_and_accepts_raw_or_decoded_digest(sent, payload):
    def read_with_digest(digest_input):
        http_response = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n" + sent
        headers = (
            "Content-Type: application/http",
            f"WARC-Payload-Digest: sha1:{compute_payload_digest(digest_input)}",
        )
        return read_payloads_or_errors(
            gzip.compress(build_raw_record(http_response, *headers))
        )

    assert read_with_digest(sent) == read_with_digest(payload) == [payload]
    assert read_with_digest(b"other") == ["the payload digest doesn't match"]


def test_reads_records_from_third_party_writers():
    http_response = b"HTTP/1.0 200 OK\nServer: x\n\nbody"
    digest_header = (
        f"WARC-Payload-Digest:\r\n  SHA-256:{hashlib.sha256(b'body').hexdigest()}"
    )
    raw_records = build_raw_record(b"info") + build_raw_record(
        http_response, "Content-Type: application/http;msgtype=response", digest_header
    )
    assert read_payloads_or_errors(gzip.compress(raw_records)) == [b"info", b"body"]


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (
            gzip.compress(
                build_raw_record(
                    b"x", f"WARC-Block-Digest: sha1:{compute_payload_digest(b'y')}"
                )
            ),
            "block digest doesn't match",
        ),
        (
            gzip.compress(
                build_raw_record(
                    b"x", f"WARC-Payload-Digest: sha1:{compute_payload_digest(b'y')}"
                )
            ),
            "payload digest doesn't match",
        ),
        (
            gzip.compress(build_raw_record(b"abcdef", length=2)),
            "doesn't end at its Content-Length",
        ),
        (
            gzip.compress(build_raw_record(b"abcdef", length=10**12)),
            "shorter than its Content-Length",
        ),
        (
            gzip.compress(build_raw_record(b"abcdef", length=-1)),
            "no valid Content-Length",
        ),
        (gzip.compress(b"<html>\r\n\r\n"), "WARC version"),
        (member({}, b"abc")[:-8] + bytes(8), "incorrect data check"),
        (b"stray bytes \x1f\x8b\x08 and more", "incorrect header check"),
    ],
)
def test_corruption_is_reported_once_without_affecting_other_records(damaged, error):
    before, actual_error, after = read_payloads_or_errors(
        member({}, b"before") + damaged + member({}, b"after")
    )
    assert (before, after) == (b"before", b"after") and error in actual_error


def test_handles_truncated_and_empty_archives():
    assert read_payloads_or_errors(member({}, b"whole") + member({}, b"cut")[:-3]) == [
        b"whole",
        "the file ends inside a record",
    ]
    assert read_payloads_or_errors(b"") == []


@pytest.mark.parametrize("streamed", [True, False])
def test_edge_case_pages_round_trip(spark, tmp_path, monkeypatch, streamed):
    monkeypatch.setattr(warc, "can_stream", lambda uri: streamed)
    pages = [
        (3, "http://example.com/a b\r\nWARC-Type: x", RECORD_LIKE_PAYLOAD),
        (4, "http://example.com/again", RECORD_LIKE_PAYLOAD),
        (4, "http://example.com/again", RECORD_LIKE_PAYLOAD),
        (None, "http://example.com/", RECORD_LIKE_PAYLOAD),
        (5, None, None),
        (6, "", ""),
        (7, "http://example.com/long", LONG_TEXT),
    ]
    output_dir = str(tmp_path / "two words %20")
    payload_size = len(RECORD_LIKE_PAYLOAD.encode())
    write_archives(
        with_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA)),
        output_dir,
        min_revisit_bytes=1,
    )
    records_df = read_archives(spark, output_dir)
    assert bag(
        index_captures(records_df).select(
            "page_id", "url", "record_type", "refers_to", "payload_bytes"
        )
    ) == bag(
        [
            (
                3,
                "http://example.com/a%20b%0D%0AWARC-Type:%20x",
                "response",
                None,
                payload_size,
            ),
            *[(4, "http://example.com/again", "revisit", 3, payload_size)] * 2,
            (None, "http://example.com/", "revisit", 3, payload_size),
            (5, "about:blank", "response", None, 0),
            (6, "about:blank", "response", None, 0),
            (7, "http://example.com/long", "response", None, len(LONG_TEXT.encode())),
        ]
    )
    payloads_df = records_df.where("length(payload) > 0 OR error IS NOT NULL").select(
        "page_id", "payload"
    )
    assert bag(payloads_df) == bag(
        [(3, RECORD_LIKE_PAYLOAD.encode()), (7, LONG_TEXT.encode())]
    )


def test_empty_input_round_trips_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    pages_df = spark.createDataFrame([], PAGES_SCHEMA)
    output_dir = str(tmp_path / "archives")
    write_archives(pages_df, output_dir)
    assert index_captures(read_archives(spark, output_dir)).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


def test_query_resolves_duplicate_payloads_to_lowest_page_id(
    spark, sample_dir, tmp_path, as_if_huge
):
    pages = read_rows(sample_dir, "pages", "page_id", "url", "html")
    pages += [
        (-i, "http://example.com/", [pages[9][2], None, ""][i % 3])
        for i in range(1, 90)
    ]
    spark.createDataFrame(pages, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    min_id_by_payload, expected = {}, []
    for page_id, url, html in sorted(pages):
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", min_id_by_payload[payload])
            if payload in min_id_by_payload
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                compute_payload_digest(payload),
                *type_and_reference,
                url,
                None,
            )
        )
        min_id_by_payload.setdefault(payload, page_id)
    assert bag(
        queries.warc_round_trip(spark, str(tmp_path), target=str(tmp_path / "archives"))
    ) == bag(expected)
    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in tmp_path.glob("archives/*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\n") == len(pages)
