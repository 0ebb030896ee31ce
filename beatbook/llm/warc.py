"""Read and write web pages as ``.warc.gz`` archives.

Each task writes one archive and streams its reads, so only a few records are in memory regardless of file size. Tasks
open files through PyArrow, which supports shared disks, HDFS, S3 and GCS.
"""

import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from beatbook.llm.documents import whole_text
from beatbook.llm.steps import stored, stored_step
from beatbook.llm.warc_format import (
    CorruptRecordError,
    WarcRecord,
    compress_record,
    header,
    read_records,
)
from beatbook.storage.files import Location

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "damage": pa.string(),
    }
)

# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters left unescaped in a URL. Spaces and line breaks must be escaped, or they would break the header.
_URL_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_BUFFER_BYTES = 2**20
_BATCH_BYTES = 2**23


@stored_step
def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    compression_level: int = 4,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder and return the archive sizes.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the smallest id become response records, and
    the rest become revisit records that reference that id and omit the payload. Null ids sort last and are never
    referenced. A null html is written as an empty payload, and a null url as ``about:blank``.

    An archive is renamed to its final path only once complete, and a retried task overwrites its own output.
    """
    target = Location(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(folder)
    uri = target.make_folder()
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if (first_row := next(rows, None)) is not None:
            members = (
                compress_record(*_build_page_record(page, date), compression_level)
                for page in chain([first_row], rows)
            )
            yield pa.RecordBatch.from_pylist(
                [_write_archive(uri, TaskContext.get().partitionId(), members)]
            )

    return _with_revisit_targets(pages, min_revisit_bytes).mapInArrow(
        write_partition, "archive string, records bigint, bytes bigint"
    )


def read_archives(
    spark: SparkSession, path: str, keep_damaged: bool = False
) -> DataFrame:
    """Read the ``.warc.gz`` files at a path into one `RECORD_SCHEMA` row per record, verifying framing and digests.

    ``payload_bytes`` and ``payload_digest`` (SHA-256, hex) describe the full payload. A revisit has a null ``payload``
    and takes both from its headers, or null if absent. ``page_id`` and ``refers_to`` are null in third-party archives.
    A corrupt record fails the job or, with ``keep_damaged``, yields a row with only its location and ``damage``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (
            archive for batch in batches for archive in batch["path"].to_pylist()
        ):
            for row in _iter_archive_rows(archive, keep_damaged):
                rows.append(row)
                buffered_bytes += len(row.get("payload") or b"") + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    # Spark lists the files and packs them into tasks by size, but does not load them.
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .select("path")
    )
    return archives.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Replace duplicate payloads with ``refers_to``. Finding them shuffles only digests, after map-side aggregation."""
    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        whole_text("html").cast("binary").alias("payload"),
    )
    hashed = payloads.withColumns(
        {"digest": F.sha2("payload", 256), "size": F.octet_length("payload")}
    )
    groups = hashed.filter(F.col("size") >= min_revisit_bytes).groupBy("digest")
    duplicates = groups.agg(
        F.min("page_id").alias("original"), F.count("*").alias("pages")
    ).filter(F.col("pages") > 1)
    refers_to = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")
    )
    return hashed.join(
        stored(duplicates.drop("pages"), "originals"), "digest", "left"
    ).select(
        "page_id",
        F.make_valid_utf8("url").alias("url"),
        "digest",
        "size",
        refers_to.alias("refers_to"),
        F.when(refers_to.isNull(), F.col("payload")).alias("payload"),
    )


def _build_page_record(page: Mapping, date: str) -> tuple[dict, bytes]:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, page['digest'] + str(page_id)).urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-Number": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["refers_to"] is not None:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["refers_to"]),
            "Refers-To-Page-Number": page["refers_to"],
        }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    return fields, header("HTTP/1.1 200 OK", http_fields) + (page["payload"] or b"")


def _write_archive(
    folder_uri: str, partition_id: int, members: Iterable[bytes]
) -> dict:
    fs, folder = _resolve_uri(folder_uri)
    name = f"part-{partition_id:05d}.warc.gz"
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    record_count = size = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        for member in members:
            archive.write(member)
            record_count, size = record_count + 1, size + len(member)
    fs.move(temp_path, f"{folder}/{name}")
    return {"archive": f"{folder_uri}/{name}", "records": record_count, "bytes": size}


def _iter_archive_rows(uri: str, keep_damaged: bool) -> Iterator[dict]:
    fs, path = _resolve_uri(uri)
    with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as archive:
        for offset, record in read_records(archive):
            if not isinstance(record, CorruptRecordError):
                yield {"archive": uri, "offset": offset, **_record_to_row(record)}
            elif keep_damaged:
                yield {"archive": uri, "offset": offset, "damage": str(record)}
            else:
                raise CorruptRecordError(f"{uri}, at byte {offset}: {record}")


def _record_to_row(record: WarcRecord) -> dict:
    fields = record.fields
    row = {
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "page_id": _parse_int64(fields.get("page-number")),
        "refers_to": _parse_int64(fields.get("refers-to-page-number")),
    }
    if row["record_type"] != "revisit":
        digest = hashlib.sha256(record.payload).hexdigest()
        return row | {
            "payload": record.payload,
            "payload_bytes": len(record.payload),
            "payload_digest": digest,
        }
    digest_match = re.fullmatch(
        "sha256:([0-9a-f]{64})", fields.get("warc-payload-digest", "").lower()
    )
    size = _parse_int64(record.http_fields.get("content-length"))
    return row | {
        "payload_bytes": size,
        "payload_digest": digest_match and digest_match[1],
    }


def _parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if re.fullmatch("-?[0-9]{1,19}", text or "") and -(2**63) <= int(text) < 2**63
        else None
    )


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path. Hadoop leaves paths unescaped and uses ``s3a`` for S3."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", quote(uri, safe="/:@")))
