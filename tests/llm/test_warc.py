import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tallyboard.llm import warc
from tallyboard.schemas import InputError
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import assert_same_rows, frame, collect_tuples

SCHEMA = "page_id bigint, url string, html string"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def summary(archives, *columns):
    return collect_tuples(
        warc.summarise_records(warc.read_chunks(archives, chunk_bytes=1000)), *columns
    )


def test_payloads_round_trip_in_chunks_with_running_digests(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
        "é" * 1000,
    ]
    pages = frame(
        spark,
        [
            (page_id, f"http://example.org/{page_id}", text)
            for page_id, text in enumerate(texts)
        ],
        SCHEMA,
    )
    warc.write_archives(pages.repartition(3), str(tmp_path / "out"), chunk_bytes=333)
    payloads, completed_ids = defaultdict(bytes), []
    chunks = warc.read_chunks(
        warc.list_archives(spark, str(tmp_path)), chunk_bytes=1000
    )
    for chunk in chunks.orderBy("record_id", "chunk_no").collect():
        payloads[chunk.page_id] += chunk.data
        prefix = payloads[chunk.page_id]
        assert len(chunk.data) <= 1000 and (
            chunk.bytes_so_far,
            chunk.digest_so_far,
        ) == (len(prefix), digest(prefix))
        completed_ids += [chunk.page_id] * chunk.is_last
    assert payloads == {
        page_id: text.encode() for page_id, text in enumerate(texts)
    } and sorted(completed_ids) == sorted(payloads)


def test_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    rows = [
        (page_id, f"http://example.org/{page_id}", "hot") for page_id in range(60)
    ] + [(59, "http://example.org/59", "hot")]
    rows += [
        (None, None, "hot"),
        (70, "a b\r\nWARC-Type: x", None),
        (71, "", ""),
        (None, None, "alone"),
    ]
    pages = add_conflicting_columns(
        frame(spark, rows, SCHEMA), "payload", "size", "record_id", "salt"
    )
    archives = warc.write_archives(pages, str(tmp_path / "out"))
    expected = [
        (page_id, 3, digest(b"hot"), "revisit", 59, True)
        for page_id in [*range(59), None]
    ]
    expected += [(59, 3, digest(b"hot"), "response", None, True)] * 2
    expected += [
        (70, 0, digest(b""), "revisit", 71, True),
        (71, 0, digest(b""), "response", None, True),
    ]
    expected += [(None, 5, digest(b"alone"), "response", None, True)]
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )
    assert_same_rows(summary(archives, *columns), expected)
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "out").iterdir()
    )
    assert (
        archive_bytes.count(b"hot") == 2
        and b"a%20b%0D%0AWARC-Type:%20x\r\n" in archive_bytes
    )


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    pages = frame(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        SCHEMA,
    )
    archives = warc.write_archives(pages, str(tmp_path / "out"), revisit_from=3)
    assert_same_rows(
        summary(archives, "page_id", "refers_to"),
        [(1, None), (2, None), (3, 4), (4, None)],
    )


def test_record_follows_warc_format(spark, tmp_path):
    captured_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    pages = frame(spark, [(7, "http://example.org/", "<p>é</p>")], SCHEMA)
    warc.write_archives(pages, str(tmp_path / "out"), captured_at=captured_at)
    (path,) = (tmp_path / "out").iterdir()
    header, block = gzip.decompress(path.read_bytes()).split(b"\r\n\r\n", 1)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1" and fields["WARC-Date"] == "2024-05-06T07:08:09Z"
    assert (
        fields["WARC-Record-ID"].startswith("<urn:uuid:")
        and int(fields["Content-Length"]) == len(block) - 4
    )
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        "\r\n\r\n<p>é</p>\r\n\r\n".encode()
    )
    with pytest.raises(InputError):
        warc.write_archives(pages, str(tmp_path / "out"))


def test_reads_external_archive_with_digest_mismatch_and_dangling_revisit(
    spark, tmp_path
):
    # Handwritten archive with intentional errors.
    (tmp_path / "a b.warc").write_bytes(
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <a>\r\nWARC-Payload-Digest: sha1:WRONG\r\n"
        b"Content-Length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <b>\r\nWARC-Refers-To: <c>\r\n"
        b"Content-Length: 0\r\n\r\n\r\n\r\n"
    )
    actual = summary(
        warc.list_archives(spark, str(tmp_path)), "record_id", "payload_bytes", "intact"
    )
    assert_same_rows(actual, [("<a>", 2, False), ("<b>", None, None)])


@pytest.mark.parametrize(
    "content", [b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort", b"plain text\r\n\r\n"]
)
def test_rejects_corrupt_archive(content):
    with pytest.raises(ValueError, match="record 0 of name"):
        list(warc.iter_record_chunks(io.BytesIO(content), "name", 4))


def test_reader_streams_payload_with_bounded_memory():
    size = 50 << 20
    compressed = gzip.compress(
        f"WARC/1.1\r\nContent-Length: {size}\r\n\r\n".encode() + bytes(size), 1
    )
    tracemalloc.start()
    n_chunks = sum(
        1
        for _ in warc.iter_record_chunks(
            gzip.GzipFile(fileobj=io.BytesIO(compressed)), "name", 1 << 16
        )
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_chunks == 800 and peak_bytes < 2 << 20


def record(record_type, block, content_type="text/plain"):
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nContent-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


# Synthetic crawl records for testing.
CRAWL_RECORDS = [
    record("request", b"GET / HTTP/1.1\r\n\r\n", "application/http"),
    record(
        "response",
        b"HTTP/1.1 404 Gone\r\nX-Own: kept\r\n\r\n" + bytes(range(256)) * 40,
        "application/http",
    ),
    record("metadata", b""),
    record("resource", b"WARC/1.0\r\n\r\n"),
]


@pytest.fixture
def crawl_chunks(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(b"".join(CRAWL_RECORDS))
    return warc.read_chunks(warc.list_archives(spark, str(tmp_path)), chunk_bytes=1000)


def test_rewrites_selected_records_byte_for_byte_from_shuffled_duplicate_chunks(
    crawl_chunks, tmp_path
):
    selected_df = (
        crawl_chunks.union(crawl_chunks)
        .filter("record_type != 'request'")
        .repartition(3, "chunk_no")
    )
    archives = warc.write_chunks(
        add_conflicting_columns(selected_df, "path", "draft"), str(tmp_path / "out")
    )
    (path,) = (tmp_path / "out").iterdir()
    assert collect_tuples(archives, "records") == [(3,)] and gzip.decompress(
        path.read_bytes()
    ) == b"".join(CRAWL_RECORDS[1:])


@pytest.mark.parametrize("lost", ["chunk_no = 0", "chunk_no = 4", "is_last", None])
def test_missing_or_altered_chunk_fails_without_publishing_archive(
    crawl_chunks, tmp_path, lost
):
    altered_df = crawl_chunks.withColumn("data", F.expr("if(chunk_no = 4, NULL, data)"))
    with pytest.raises(Exception, match="incomplete or altered"):
        warc.write_chunks(
            crawl_chunks.filter(f"NOT {lost}") if lost else altered_df,
            str(tmp_path / "out"),
        )
    assert not list(tmp_path.glob("out/*.warc.gz"))


def test_empty_input(spark, tmp_path):
    archives = warc.write_archives(frame(spark, [], SCHEMA), str(tmp_path / "out"))
    assert summary(archives, "page_id") == []
    assert warc.write_chunks(
        warc.read_chunks(archives), str(tmp_path / "again")
    ).isEmpty()
