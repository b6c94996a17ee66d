"""Encode and parse WARC records (ISO 28500), uncompressed or with one gzip member per record."""

import io
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from math import inf
from struct import calcsize, pack, unpack
from typing import BinaryIO

VERSION = b"WARC/1.1\r\n"
RECORD_END = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
# Maximum size of a stored (uncompressed) DEFLATE block.
MAX_STORED_BLOCK_BYTES = 2**16 - 1
# A gzip header up to the data of its `sl` extra field. The standard suggests storing the member's
# compressed and uncompressed lengths there, so that readers can skip it without decompressing.
SKIPPABLE_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
EXTRA_FIELD = slice(10, len(SKIPPABLE_HEADER))
UINT32_PAIR_FORMAT = "<II"
# Read headers through a small buffer to avoid decompressing much of a block that will be skipped.
HEADER_BYTES = 512
COMPRESSED_READ_BYTES = 4096
SKIP_CHUNK_BYTES = 2**20
LINE_BREAK_ESCAPES = {ord("\r"): "%0D", ord("\n"): "%0A"}

Headers = dict[str, str]
Record = tuple[int, Headers, bytes | None]


def encode_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record, adding `Content-Length` and percent-encoding line breaks in headers."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (
        f"{name}: {value}".translate(LINE_BREAK_ESCAPES) + "\r\n"
        for name, value in fields.items()
    )
    record = b"".join([VERSION, "".join(lines).encode(), b"\r\n", block, RECORD_END])
    if not compress:
        return record
    compressed = zlib.compress(record, wbits=-zlib.MAX_WBITS)
    member_size = (
        len(SKIPPABLE_HEADER) + len(compressed) + 2 * calcsize(UINT32_PAIR_FORMAT)
    )
    lengths = pack(UINT32_PAIR_FORMAT, member_size, len(record))
    return (
        SKIPPABLE_HEADER
        + lengths
        + compressed
        + pack(UINT32_PAIR_FORMAT, zlib.crc32(record), len(record))
    )


def read_records(
    file: BinaryIO, needs_block: Callable[[Headers], bool], stop: float = inf
) -> Iterator[Record]:
    """Yield each record's offset, headers (with lowercase names) and block (None if not needed).

    In a gzip file, the offset is that of the member. Unneeded blocks are skipped, or decompressed
    and discarded if the member does not declare its length. Raises if the file is corrupt.
    """
    prefix_size = len(SKIPPABLE_HEADER) + calcsize(UINT32_PAIR_FORMAT)
    while file.tell() < stop and (prefix := _peek(file, file.tell(), prefix_size)):
        offset = file.tell()
        is_gzip = prefix.startswith(GZIP_MAGIC)
        stream = (
            io.BufferedReader(_GzipMemberReader(file), HEADER_BYTES)
            if is_gzip
            else file
        )
        while headers := _read_headers(stream):
            length = int(headers["content-length"])
            block = None
            if needs_block(headers):
                block = stream.read(length)
            elif not is_gzip:
                file.seek(length, io.SEEK_CUR)
            elif member_end := _get_declared_member_end(file, offset, prefix, length):
                file.seek(member_end)
                yield offset, headers, None
                break
            else:
                for skipped_bytes in range(0, length, SKIP_CHUNK_BYTES):
                    stream.read(min(SKIP_CHUNK_BYTES, length - skipped_bytes))
            if stream.read(len(RECORD_END)) != RECORD_END:
                raise ValueError(
                    f"the record at {offset} is cut off or longer than it says"
                )
            yield offset, headers, block
            offset = offset if is_gzip else file.tell()


def read_range(
    file: BinaryIO, needs_block: Callable[[Headers], bool], start: int, stop: int
) -> Iterator[Record]:
    """Like `read_records`, for the gzip members that begin in the byte range `[start, stop)`.

    Contiguous ranges covering a file yield each record exactly once. Raises if a range does not
    end exactly at the next range's first member. An uncompressed or single-member file is read
    entirely by its first range.
    """
    file_size = file.seek(0, io.SEEK_END)
    first_offset = _find_next_member(file, start, stop) if start else 0
    if first_offset < stop:
        end = _find_next_member(file, stop, file_size)
        file.seek(first_offset)
        yield from read_records(file, needs_block, end)
        if file.tell() != end:
            raise ValueError(f"what looks like a member at {end} lies inside a record")


def _find_next_member(file: BinaryIO, start: int, stop: int) -> int:
    """Return the offset of the first gzip member in `[start, stop)`, or `stop` if there is none."""
    if _peek(file, 0, len(GZIP_MAGIC)) != GZIP_MAGIC:
        return stop
    for offset in range(start, stop, SKIP_CHUNK_BYTES):
        window = _peek(
            file, offset, min(SKIP_CHUNK_BYTES, stop - offset) + len(GZIP_MAGIC) - 1
        )
        for match in re.finditer(GZIP_MAGIC, window):
            if _opens_members(file, offset + match.start()):
                return offset + match.start()
    return stop


def _opens_members(file: BinaryIO, offset: int) -> bool:
    """Return whether valid gzip members run from `offset` to EOF or past the stored block limit.

    Reading that far guards against gzip data in a payload, which a stored block holds verbatim.
    """
    file.seek(offset)
    try:
        while file.tell() <= offset + MAX_STORED_BLOCK_BYTES and _peek(
            file, file.tell(), 1
        ):
            member = _GzipMemberReader(file)
            while member.read(MAX_STORED_BLOCK_BYTES):
                pass
    except (ValueError, zlib.error):
        return False
    return True


def _read_headers(stream: BinaryIO) -> Headers | None:
    first_line = next(
        (line for line in iter(stream.readline, b"") if line.strip()), None
    )
    if first_line is None:
        return None
    if not first_line.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {first_line[:20]!r}")
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no length")
    return headers


def _get_declared_member_end(
    file: BinaryIO, offset: int, prefix: bytes, block_length: int
) -> int | None:
    """Return a single-record member's declared end offset if its trailer confirms it, else None."""
    if prefix[EXTRA_FIELD] != SKIPPABLE_HEADER[EXTRA_FIELD]:
        return None
    size, uncompressed_size = unpack(
        UINT32_PAIR_FORMAT, prefix[len(SKIPPABLE_HEADER) :]
    )
    plausible = size > len(prefix) and uncompressed_size > block_length
    return (
        offset + size
        if plausible and _peek(file, offset + size - 4, 4) == prefix[-4:]
        else None
    )


def _peek(file: BinaryIO, offset: int, size: int) -> bytes:
    position = file.tell()
    file.seek(offset)
    data = file.read(size)
    file.seek(position)
    return data


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at the file's current position."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                COMPRESSED_READ_BYTES
            )
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not data and not compressed:
                raise ValueError("a gzip member is cut off")
        buffer[: len(data)] = data
        return len(data)
