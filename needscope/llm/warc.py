"""WARC source and sink. File I/O goes through Spark, so archives can be stored on any Hadoop file system."""

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needscope.llm.scratch import ScratchDirectory
from needscope.llm.tasks import Rows, map_rows, encode_utf8
from needscope.llm.warc_format import (
    MAX_MEMBER_BYTES,
    CorruptRange,
    serialize_record,
    recover_records,
    format_sha1_digest,
)
from needscope.sources.files import FileSystemClient

ARCHIVE_BYTES = 32 * 1024 * 1024

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ENTRY_SCHEMA = """
    archive string, start long, end long, damage string, record_type string, headers map<string, string>,
    http_header string, payload binary, payload_bytes long, payload_digest string
"""

# Delimiters that split an archive into chunks, by file extension. In gzipped data, CRLF occurs about every 64 KiB.
_CHUNK_DELIMITERS = {"gz": "\r\n", "warc": "\r\n\r\n"}
_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    fetched_at: datetime | None = None,
) -> None:
    """Write one gzipped record per row of ``page_id``, ``url`` and ``html`` to archives in a new ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes the
    response record and the others become revisit records. Each archive holds up to roughly ``archive_bytes`` of
    payload. The ids are stored in the ``WARC-Page-ID`` and ``WARC-Refers-To-Page-ID`` headers.

    A null ``html`` is treated as empty, and payloads are never truncated. A null ``url`` becomes ``about:blank``;
    spaces and control characters in URLs are percent-encoded. A page with a null id is written as a response that
    no revisit refers to. Duplicate rows produce duplicate records, other columns are ignored, and empty input
    produces a directory with no archives.
    """
    spark = pages.sparkSession
    page_id = F.col("page_id")
    pages = pages.select("page_id", "url", encode_utf8("html").alias("payload"))
    pages = pages.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    with ScratchDirectory(spark, "warc") as scratch:
        sizes = scratch.table(
            pages.select("page_id", "digest", F.length("payload").alias("size"))
        )
        groups = sizes.filter(F.col("size") >= min_revisit_bytes).groupBy("digest")
        groups = groups.agg(
            F.min(page_id).alias("original"), F.max(page_id).alias("last")
        )
        duplicate_groups = scratch.table(
            groups.filter(F.col("original") < F.col("last"))
        )
        revisits = sizes.join(duplicate_groups, "digest").filter(
            page_id > F.col("original")
        )
        revisits = scratch.table(
            revisits.select("page_id", "digest", "original").distinct()
        )

        min_partitions = (sizes.agg(F.sum("size")).first()[0] or 0) // archive_bytes + 1
        partitioned = pages.repartition(
            max(min_partitions, spark.sparkContext.defaultParallelism),
            "page_id",
            "digest",
        )
        records = partitioned.join(revisits, ["page_id", "digest"], "left").select(
            "page_id", "url", "payload", "original"
        )
        members = map_rows(
            records, partial(_encode_gzip_members, date=date), "member binary"
        )
        # The text sink commits each task's file exactly once. Its line separator restores each member's last byte.
        members.select(F.col("member").cast("string")).write.text(
            output_dir, compression="none", lineSep="\0"
        )

    fs = FileSystemClient(spark)
    for path in list(fs.data_files(output_dir)):
        fs.rename(path, path.removesuffix(".txt") + ".warc.gz")


def read_archives(
    spark: SparkSession, path: str, max_member_bytes: int = MAX_MEMBER_BYTES
) -> DataFrame:
    """Read the archives at ``path``, returning one row per valid record or quarantined corrupt range.

    Every row has the ``archive`` and a byte range from ``start`` to ``end``. A corrupt range adds only its reason,
    in ``damage``. A record has ``headers`` keyed by lowercased name and its block, split into ``http_header``
    and ``payload``. ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed from the bytes read; a
    revisit record reports the values it declares for the original payload.

    A ``*.gz`` or ``*.warc`` archive is streamed through a single task and can be any size; its offsets exclude
    a leading byte-order mark. Any other file is loaded into memory whole. Empty files produce no rows.
    """
    return map_rows(
        _chunks(spark, path),
        partial(_parse_entries, max_member_bytes=max_member_bytes),
        _ENTRY_SCHEMA,
    )


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read files as ordered rows of path, file size and byte chunk. The last chunk may extend past the file size.

    Hadoop's pass-through codec stops the text source from decompressing a file or splitting it across tasks.
    """
    metadata_cols = ["_metadata.file_path", "_metadata.file_size"]
    suffix = F.substring_index("_metadata.file_name", ".", -1)
    chunks = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(~suffix.isin(*_CHUNK_DELIMITERS))
        .select(*metadata_cols, "content")
    )
    # Shaded builds of Hadoop rename this setting.
    extension_setting = getattr(spark._jvm, _PASSTHROUGH_CODEC).OPT_EXTENSION
    for extension, delimiter in _CHUNK_DELIMITERS.items():
        reader = spark.read.option("io.compression.codecs", _PASSTHROUGH_CODEC).option(
            extension_setting, f".{extension}"
        )
        lines = reader.text(path, lineSep=delimiter).filter(suffix == extension)
        chunks = chunks.union(
            lines.select(
                *metadata_cols, F.concat("value", F.lit(delimiter)).cast("binary")
            )
        )
    return chunks


def _encode_gzip_members(rows: Rows, date: str) -> Rows:
    """Encode each page as a gzip member, omitting the trailing zero byte."""

    def make_record_id(page_id: object, digest: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {page_id} {digest}').urn}>"

    for page_id, url, payload, original_id in rows:
        digest, block = format_sha1_digest(payload), _HTTP_HEADER % len(payload)
        headers = {
            "WARC-Type": "response" if original_id is None else "revisit",
            "WARC-Record-ID": make_record_id(
                url if page_id is None else page_id, digest
            ),
            "WARC-Date": date,
            "WARC-Target-URI": re.sub(
                r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
            ),
            "WARC-Page-ID": page_id,
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http; msgtype=response",
        }
        if original_id is None:
            block += payload
        else:
            headers["WARC-Profile"] = _REVISIT_PROFILE
            headers["WARC-Refers-To"] = make_record_id(original_id, digest)
            headers["WARC-Refers-To-Page-ID"] = original_id
        member = zlib.compress(serialize_record(headers, block), 3, wbits=31)
        # A member ends with the high byte of its uncompressed size. From 16 MiB, append an empty member to end in zero.
        if member[-1]:
            member += zlib.compress(b"", wbits=31)
        yield (member[:-1],)


def _iter_file_chunks(chunks: Rows) -> Iterator[bytes]:
    """Yield the chunks of one file, truncated to the file size."""
    offset = 0
    for _, file_size, chunk in chunks:
        yield chunk[: file_size - offset]
        offset += len(chunk)


def _parse_entries(chunks: Rows, max_member_bytes: int) -> Rows:
    for path, file_chunks in groupby(chunks, itemgetter(0)):
        for entry in recover_records(_iter_file_chunks(file_chunks), max_member_bytes):
            if isinstance(entry, CorruptRange):
                yield path, entry.start, entry.end, entry.reason, *[None] * 6
                continue
            record_type = entry.headers["warc-type"]
            http_header = None
            payload = entry.block
            if entry.headers.get("content-type", "").startswith("application/http"):
                raw_header, _, payload = entry.block.partition(b"\r\n\r\n")
                http_header = raw_header.decode("latin-1")
            if record_type == "revisit":
                length_match = re.search(
                    r"(?im)^content-length: *([0-9]{1,18})\b", http_header or ""
                )
                size = length_match and int(length_match[1])
                digest = entry.headers.get("warc-payload-digest")
            else:
                size = len(payload)
                digest = format_sha1_digest(payload)
            digest = digest and digest.removeprefix("sha1:")
            yield path, entry.start, entry.end, None, record_type, list(
                entry.headers.items()
            ), http_header, payload, size, digest
