"""Round-trip tests for WARC archives. All pages are synthetic, and some records are deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import random
import zlib
from collections import Counter

import pytest

from beatbook.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from beatbook.llm.warc import read_archives, write_archives
from beatbook.llm.warc_format import CorruptRecordError, compress_record, read_records
from tests.llm.support import documents, with_colliding_columns
from tests.support.city import write_parquet
from tests.support.compare import assert_matches_sql, collect_rows

SCHEMA = "page_id bigint, url string, html string"
WARC_LIKE_HTML = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x1f\x8b\0</p>"
HTML = [
    None,
    "",
    WARC_LIKE_HTML,
    "a" * 99,
    "é" * 50,
    random.Random(1).randbytes(600_000).hex(),
]
PAGES = [
    *(
        (page_id, f"https://example.com/{page_id}", html)
        for page_id, html in enumerate(HTML * 2 + ["é" * 50] * 20)
    ),
    (4, "https://example.com/4", "é" * 50),
    (-7, "https://example.com/a b\r\nWARC-Type: forged", "<p>"),
    (None, None, "é" * 50),
    *[(None, None, "b" * 100)] * 2,
]


def make_gzip_member(block, **fields):
    return compress_record({"WARC-Type": "resource", **fields}, block, level=6)


def outcomes(archive, **options):
    records = read_records(io.BytesIO(archive), **options)
    return [
        str(record) if isinstance(record, CorruptRecordError) else record.payload
        for _, record in records
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd pages", "no pages"])
def test_records_match_sql(spark, tmp_path, pages):
    write_parquet(
        [dict(zip(("page_id", "url", "html"), page)) for page in pages],
        SCHEMA,
        tmp_path / "pages.parquet",
    )
    assert_matches_sql(
        archived_pages(spark, str(tmp_path)), ARCHIVED_PAGES_SQL, str(tmp_path)
    )


def test_payloads_round_trip_and_each_record_is_a_gzip_member(spark, tmp_path):
    output_dir = tmp_path / "crawl 100%"
    write_stats = collect_rows(
        write_archives(
            with_colliding_columns(documents(spark, PAGES, SCHEMA)), str(output_dir)
        )
    )
    records = collect_rows(read_archives(spark, str(output_dir)))
    assert sum(row["records"] for row in write_stats) == len(records)
    assert sum(row["bytes"] for row in write_stats) == sum(
        path.stat().st_size for path in output_dir.iterdir()
    )

    payload_by_id = {
        row["page_id"]: row["payload"] for row in records if row["page_id"] is not None
    }
    payloads = (
        (row["page_id"], payload_by_id.get(row["refers_to"], row["payload"]))
        for row in records
    )
    assert Counter(payloads) == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in PAGES
    )
    for row in records:
        archive = (output_dir / row["archive"].rpartition("/")[2]).read_bytes()
        record = zlib.decompressobj(31).decompress(archive[row["offset"] :])
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {row['record_type']}\r\n".encode()
        )
    with pytest.raises(FileExistsError):
        write_archives(documents(spark, PAGES, SCHEMA), str(output_dir))


def test_reads_third_party_record_with_base32_digest_and_folded_header():
    digest = base64.b32encode(hashlib.sha1(b"hello").digest())
    block = b"HTTP/1.0 200 OK\r\n\r\nhello"
    record = (
        b"WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http;\r\n msgtype=response\r\n"
        b"WARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (digest, len(block), block)
    )
    archive = gzip.compress(record) + gzip.compress(record.replace(b"hello", b"jello"))
    assert outcomes(archive) == [b"hello", "the payload does not match its digest"]


@pytest.mark.parametrize(
    ("damaged", "finding"),
    [
        (
            gzip.compress(
                gzip.decompress(make_gzip_member(b"text")).replace(b"text", b"test")
            ),
            "block does not match",
        ),
        (
            gzip.compress(
                gzip.decompress(make_gzip_member(b"text")).replace(
                    b"Length: 4", b"Length: 3"
                )
            ),
            "Content-Length",
        ),
        (gzip.compress(b"plain text"), "no WARC record"),
        (
            make_gzip_member(b"text", **{"WARC-Payload-Digest": "crc:1"}),
            "unknown digest",
        ),
        (make_gzip_member(b"text")[:-6] + bytes(6), "bad gzip data"),
        (b"\x1f\x8b\x08 stray bytes \x1f\x8b\x08" + bytes(40_000), "bad gzip data"),
        (make_gzip_member(bytes(2_000_000)), "more than 1,000,000 bytes"),
    ],
    ids=[
        "digest",
        "length",
        "no record",
        "algorithm",
        "checksum",
        "stray bytes",
        "too large",
    ],
)
def test_corruption_is_reported_once_without_affecting_other_records(damaged, finding):
    first, error_message, last = outcomes(
        make_gzip_member(b"first") + damaged + make_gzip_member(b"last"),
        max_bytes=1_000_000,
    )
    assert (first, last) == (b"first", b"last") and finding in error_message


def test_truncated_archive_raises_unless_keep_damaged_is_set(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        make_gzip_member(b"whole") + make_gzip_member(b"cut short")[:-9]
    )
    with pytest.raises(Exception, match="ends inside a record"):
        read_archives(spark, str(tmp_path)).collect()
    actual = (
        read_archives(spark, str(tmp_path), keep_damaged=True)
        .select("offset", "payload", "damage")
        .collect()
    )
    assert actual == [
        (0, b"whole", None),
        (len(make_gzip_member(b"whole")), None, "the archive ends inside a record"),
    ]
