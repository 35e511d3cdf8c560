"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping

_GZIP_MAGIC = b"\x1f\x8b"
# Tells zlib to use the gzip framing and the largest window.
_GZIP_WBITS = 31
_READ_CHUNK_BYTES = 8192

EMPTY_GZIP_MEMBER = zlib.compress(b"", wbits=_GZIP_WBITS)


def sha1_base32(data: bytes) -> str:
    """Return the Base32 SHA-1 digest used by web archives, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(
    fields: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as its own gzip member, so that readers can seek to any record."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(
        header.encode() + block + b"\r\n\r\n", compression_level, _GZIP_WBITS
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Yield each record's header fields, keyed by lower-case name, and its content block.

    Gzipped archives are decompressed one record at a time. Corrupt input raises an error; nothing
    is skipped silently.
    """
    is_gzipped = archive.startswith(_GZIP_MAGIC)
    stream = (
        io.BufferedReader(_GzipMemberReader(archive))
        if is_gzipped
        else io.BytesIO(archive)
    )
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a record, but found {version[:40]!r}")
        fields, values = {}, [""]
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t":
                values[-1] = f"{values[-1]} {line.strip()}".lstrip()
            else:
                name, _, value = line.partition(":")
                values = fields.setdefault(name.lower(), [])
                values.append(value.strip())
        length = int(fields.get("content-length", ["-1"])[0])
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError("A record is cut short")
        yield fields, block


class _GzipMemberReader(io.RawIOBase):
    """Decompresses concatenated gzip members, avoiding ``gzip``'s overhead on small members."""

    def __init__(self, data: bytes):
        self._rest, self._member = memoryview(data), None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while self._rest and not data:
            decompressor = self._member or zlib.decompressobj(_GZIP_WBITS)
            chunk = self._rest[:_READ_CHUNK_BYTES]
            data = decompressor.decompress(chunk, len(buffer))
            unconsumed = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self._rest = self._rest[len(chunk) - len(unconsumed) :]
            self._member = None if decompressor.eof else decompressor
        if self._member and not data:
            raise ValueError("A gzip member is cut short")
        buffer[: len(data)] = data
        return len(data)
