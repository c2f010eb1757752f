"""The WARC 1.1 (ISO 28500) format: record serialization and recovery of records from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

MAX_MEMBER_BYTES = 1024**3

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RESYNC_PATTERN = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_FIELD = re.compile(r"([\w-]+):(.*)", re.DOTALL)
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_MAX_HEADER_BYTES = 16 * 1024 * 1024
_VERSION_BYTES = len(b"WARC/1.1\r\n")
_STEP_BYTES = 8 * 1024


@dataclass(frozen=True)
class Record:
    """A validated record. If it is gzipped, ``start`` and ``end`` are the offsets of its gzip member."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


@dataclass(frozen=True)
class CorruptRange:
    """A byte range of an archive that failed validation, with the reason for the first failure."""

    start: int
    end: int
    reason: str


class _CorruptionError(Exception):
    """A validation failure, carrying any bytes decompressed before it occurred."""

    def __init__(self, reason: str, inflated: bytes = b""):
        super().__init__(reason)
        self.inflated = inflated


class _ChunkReader:
    """Offset-based reader over a stream of chunks. Buffers only bytes that were read and not yet released."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = iter(chunks)
        self._held = bytearray()
        self._first = 0

    def read(self, start: int, size: int) -> bytes:
        """Read ``size`` bytes from ``start``, or fewer at the end of the stream."""
        end = start + size - self._first
        while len(self._held) < end and (chunk := next(self._chunks, None)) is not None:
            self._held += chunk
        return bytes(self._held[start - self._first : end])

    def release(self, offset: int) -> None:
        """Discard the buffered bytes before ``offset``."""
        del self._held[: offset - self._first]
        self._first = offset


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's digest and length and omitting headers whose value is None."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, _BLANK_LINE])


def recover_records(
    data: bytes | Iterable[bytes], max_member_bytes: int = MAX_MEMBER_BYTES
) -> Iterator[Record | CorruptRange]:
    """Yield every valid record in a plain or gzipped archive, and the corrupt ranges between them.

    The archive can be streamed in chunks of any size, in which case only the current record is held in memory.

    After a validation failure, reading resumes at the next gzip member or version line that passes all checks.
    Records with a matching block digest are still recovered from a corrupt member. A member is treated as corrupt
    once it decompresses beyond ``max_member_bytes``, as is a plain record over that length. Corruption in a record
    that embeds an archive can expose the embedded records, which are then indistinguishable from top-level ones.
    """
    return _scan_records(
        _ChunkReader([data] if isinstance(data, bytes) else data),
        max_member_bytes,
        has_members=True,
    )


def _scan_records(
    reader: _ChunkReader, max_bytes: int, has_members: bool = False
) -> Iterator[Record | CorruptRange]:
    offset, corrupt_range = 0, None
    while magic := reader.read(offset, len(_GZIP_MAGIC)):
        try:
            if has_members and magic == _GZIP_MAGIC:
                inflated, end = _read_gzip_member(reader, offset, max_bytes)
                entries = (
                    replace(entry, start=offset, end=end)
                    for entry in _scan_records(_ChunkReader([inflated]), max_bytes)
                )
            else:
                record = _read_record(reader, offset, max_bytes)
                entries, end = [record], record.end
        except _CorruptionError as error:
            end = _resync(reader, offset + 1)
            corrupt_range = replace(
                corrupt_range or CorruptRange(offset, end, str(error)), end=end
            )
            for entry in _scan_records(_ChunkReader([error.inflated]), max_bytes):
                if isinstance(entry, Record) and _digest_matches(
                    entry.headers, entry.block
                ):
                    yield replace(entry, start=offset, end=end)
        else:
            if corrupt_range:
                yield corrupt_range
            corrupt_range = None
            yield from entries
        offset = end
        reader.release(offset)
    if corrupt_range:
        yield corrupt_range


def _resync(reader: _ChunkReader, offset: int) -> int:
    """Return the offset of the next gzip member or version line, or the end of the archive if there is none."""
    while True:
        lookahead = reader.read(offset, _STEP_BYTES + _VERSION_BYTES)
        if match := _RESYNC_PATTERN.search(lookahead):
            return offset + match.start()
        if len(lookahead) <= _STEP_BYTES:
            return offset + len(lookahead)
        offset += _STEP_BYTES
        reader.release(offset)


def _read_gzip_member(
    reader: _ChunkReader, start: int, max_bytes: int
) -> tuple[bytes, int]:
    inflater = zlib.decompressobj(wbits=31)
    inflated = bytearray()
    offset = start
    while not inflater.eof:
        chunk = reader.read(offset, _STEP_BYTES)
        if not chunk or len(inflated) > max_bytes:
            raise _CorruptionError(
                "oversized member" if len(inflated) > max_bytes else "truncated member",
                bytes(inflated),
            )
        offset += len(chunk)
        try:
            inflated += inflater.decompress(chunk)
        except zlib.error:
            raise _CorruptionError("corrupt member", bytes(inflated)) from None
    return bytes(inflated), offset - len(inflater.unused_data)


def _read_record(reader: _ChunkReader, start: int, max_bytes: int) -> Record:
    headers, block_start = _read_headers(reader, start)
    if not re.fullmatch(r"[0-9]{1,18}", headers["content-length"]):
        raise _CorruptionError("malformed length")
    if (length := int(headers["content-length"])) > max_bytes:
        raise _CorruptionError("oversized record")
    if reader.read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptionError("wrong length")
    block = reader.read(block_start, length)
    if _digest_matches(headers, block) is False:
        raise _CorruptionError("wrong block digest")
    return Record(start, block_start + length + len(_BLANK_LINE), headers, block)


def _read_headers(reader: _ChunkReader, start: int) -> tuple[dict[str, str], int]:
    """Return a record's headers, keyed by lowercased name, and the start offset of its block."""
    size = _STEP_BYTES
    if not _VERSION_LINE.match(lookahead := reader.read(start, size)):
        raise _CorruptionError("no version line")
    while (end := lookahead.find(_BLANK_LINE)) < 0:
        if len(lookahead) < size or size >= _MAX_HEADER_BYTES:
            raise _CorruptionError("unterminated header")
        size *= 2
        lookahead = reader.read(start, size)
    unfolded = re.sub(
        r"\r\n[ \t]+", " ", lookahead[_VERSION_BYTES:end].decode(errors="replace")
    )
    fields = [_FIELD.fullmatch(line) for line in unfolded.split("\r\n")]
    if not all(fields):
        raise _CorruptionError("malformed header")
    names = [field[1].lower() for field in fields]
    if any(names.count(name) != 1 for name in _REQUIRED_FIELDS):
        raise _CorruptionError("missing or repeated field")
    return dict(
        zip(names, (field[2].strip(" \t") for field in fields))
    ), start + end + len(_BLANK_LINE)


def _digest_matches(headers: Mapping[str, str], block: bytes) -> bool | None:
    """Check the block against its declared base32 or hex digest. Return None if it is missing or unsupported."""
    algorithm, _, expected = headers.get("warc-block-digest", "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digest = hashlib.new(algorithm, block).digest()
    return expected.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
