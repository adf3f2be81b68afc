"""Parses and serializes WARC records, and decodes the HTTP responses they contain."""

import base64
import codecs
import hashlib
import re
import zlib
from contextlib import suppress
from dataclasses import dataclass

RECORD_END = b"\r\n\r\n"
BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")
HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
CONTENT_LENGTH_PATTERN = re.compile("[0-9]{1,18}")
STATUS_LINE_PATTERN = re.compile(r"(HTTP/[0-9.]+) +([0-9]{3}) *(.*)")
CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9A-Fa-f]{1,8})(?:;[^\n]*)?\r?\n")
CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)

# Payloads that decompress beyond this size are treated as decompression bombs.
MAX_DECOMPRESSED_BYTES = 256 << 20
CHARSET_SNIFF_BYTES = 1024

# Pages that declare these charsets use a superset in practice, so decode with the superset, as browsers do.
EXTENDED_CHARSETS = {
    "ascii": "cp1252",
    "euc_kr": "cp949",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "shift_jis": "cp932",
}

# Python codecs that are not valid web page encodings.
NON_CHARSET_CODECS = (
    "idna",
    "punycode",
    "raw-unicode-escape",
    "unicode-escape",
    "utf-7",
)


class MalformedRecordError(ValueError):
    """Raised when a record cannot be read. The message is the problem code."""


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP response, consisting of a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        """Split headers from the body at the first blank line, preserving field order and duplicates."""
        header_bytes, body = [*BLANK_LINE_PATTERN.split(data, maxsplit=1), b""][:2]
        try:
            header_text = header_bytes.decode()
        except UnicodeDecodeError:
            header_text = header_bytes.decode("latin-1")
        first_line, *lines = HEADER_FOLD_PATTERN.sub(" ", header_text).split("\n")
        fields = [line.partition(":") for line in lines]
        return cls(
            first_line.strip(),
            [(name.strip(), value.strip()) for name, colon, value in fields if colon],
            body,
        )

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def parse_record(data: bytes) -> Message:
    """Parse one WARC record, trimming its body to the declared ``Content-Length``."""
    if not data.startswith(b"WARC/"):
        raise MalformedRecordError("not_a_record")
    record = Message.parse(data)
    length = record.by_name().get("content-length", "")
    if not CONTENT_LENGTH_PATTERN.fullmatch(length):
        raise MalformedRecordError("no_length")
    if len(record.body) < int(length):
        raise MalformedRecordError("cut_off")
    return Message(record.first_line, record.fields, record.body[: int(length)])


def get_declared_end_offset(data: bytes) -> int:
    """Return the end offset of a record's block based on ``Content-Length``, or 0 if that is missing or invalid."""
    blank_line = BLANK_LINE_PATTERN.search(data) if data.startswith(b"WARC/") else None
    length = (
        Message.parse(data[: blank_line.end()]).by_name().get("content-length", "")
        if blank_line
        else ""
    )
    return (
        blank_line.end() + int(length)
        if CONTENT_LENGTH_PATTERN.fullmatch(length)
        else 0
    )


def serialize_record(
    version: str, fields: list[tuple[str, str | None]], block: bytes
) -> bytes:
    """Serialize a WARC record, adding its block digest and length and omitting fields without a value."""
    fields = [
        *fields,
        ("WARC-Block-Digest", digest(block)),
        ("Content-Length", str(len(block))),
    ]
    header_text = "\r\n".join(
        [version, *(f"{name}: {value}" for name, value in fields if value)]
    )
    return b"".join([header_text.encode(), RECORD_END, block, RECORD_END])


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by crawlers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def has_digest_mismatch(declared_digest: str | None, data: bytes) -> bool:
    """Return whether ``data`` fails a declared hex or base32 digest. Missing digests and unknown algorithms pass."""
    algorithm, _, expected = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, data).digest()
    return expected != actual.hex() and expected.rstrip("=") != base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding. A body that the crawler already decoded is returned unchanged."""
    chunks, position = [], 0
    while (size_match := CHUNK_SIZE_PATTERN.match(body, position)) and (
        length := int(size_match[1], 16)
    ):
        position = size_match.end() + length
        chunks.append(body[size_match.end() : position])
    return b"".join(chunks) if chunks or size_match else body


def decompress_payload(
    payload: bytes, content_encoding: str, is_truncated: bool = False
) -> bytes:
    """Decompress a payload using its content encoding. If the crawler truncated it, return the partial content."""
    if content_encoding in ("", "identity"):
        return payload
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        # Try a gzip or zlib header first, then fall back to raw deflate, which some servers send.
        for window_bits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
            try:
                decompressor = zlib.decompressobj(window_bits)
                content = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES)
            except zlib.error:
                continue
            if decompressor.eof or (
                is_truncated and 0 < len(content) < MAX_DECOMPRESSED_BYTES
            ):
                return content
    raise MalformedRecordError("undecodable_payload")


def decode_text(content: bytes, content_type: str) -> str:
    """Decode using the byte order mark, HTTP header or in-page charset, in that order, falling back to UTF-8."""
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace")
    # If the in-page declaration is readable as single-byte text, the page cannot be UTF-16 or UTF-32.
    declarations = (content_type, ()), (
        content[:CHARSET_SNIFF_BYTES].decode("latin-1"),
        ("utf-16", "utf-32"),
    )
    for declaration, excluded_charsets in (
        () if content.startswith(codecs.BOM_UTF8) else declarations
    ):
        if charset_match := CHARSET_PATTERN.search(declaration):
            with suppress(LookupError, UnicodeError):
                if not (charset := codecs.lookup(charset_match[1]).name).startswith(
                    (*NON_CHARSET_CODECS, *excluded_charsets)
                ):
                    return content.decode(
                        EXTENDED_CHARSETS.get(charset, charset), "replace"
                    )
    return content.decode("utf-8-sig", "replace")
