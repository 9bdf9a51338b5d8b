"""Single WARC 1.1 records: writing them as gzip members, and reading an archive record by record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

CHUNK = 1 << 16
#: Longest header block that is taken for one.
MOST_HEADER = 1 << 20
END = b"\r\n\r\n"


def digest_text(sha1: bytes) -> str:
    """A SHA-1 digest as archives write it: upper-case base32."""
    return base64.b32encode(sha1).decode()


def member(fields: list[tuple[str, str | None]], block: bytes) -> bytes:
    """One record as a gzip member of its own; fields without a value are left out."""
    named = [f"{name}: {re.sub(r'[\x00-\x1f\x7f]', lambda c: f'%{ord(c[0]):02X}', value)}" for name, value in fields if value is not None]
    head = "\r\n".join(["WARC/1.1", *named, f"Content-Length: {len(block)}"]).encode()
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head + END + block + END) + packer.flush()


def page_member(record_id: str, url: str | None, captured: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """A captured page; with ``refers_to``, a revisit that leaves out the payload its target holds."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = [
        ("WARC-Type", "revisit" if refers_to else "response"),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", captured),
        ("WARC-Target-URI", url),
        ("WARC-Refers-To", refers_to),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None),
        ("WARC-Payload-Digest", f"sha1:{digest_text(hashlib.sha1(payload).digest())}"),
        ("WARC-Block-Digest", f"sha1:{digest_text(hashlib.sha1(block).digest())}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    return member(fields, block)


class Members:
    """The plain bytes of a file of gzip members, one member after the other, in pieces."""

    def __init__(self, raw: BinaryIO):
        self.raw, self.packed, self.plain = raw, b"", b""
        self.inflate = None

    def next(self) -> bool:
        """Go to the next member; False at the end of the file."""
        self.packed = self.packed or self.raw.read(CHUNK)
        self.inflate, self.plain = zlib.decompressobj(wbits=31), b""
        return bool(self.packed)

    def more(self) -> bool:
        """Inflate another piece; False at the end of the member."""
        while not self.inflate.eof:
            packed = self.packed or self.raw.read(CHUNK)
            piece = self.inflate.decompress(packed, CHUNK)
            self.packed = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
            if piece:
                self.plain += piece
                return True
            if not packed and not self.inflate.eof:
                raise ValueError("the archive ends inside a record")
        return False

    def head(self) -> bytes:
        """Bytes up to and without the next empty line."""
        while END not in self.plain:
            if len(self.plain) > MOST_HEADER or not self.more():
                raise ValueError("a record has no end of its header")
        head, self.plain = self.plain.split(END, 1)
        return head

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in pieces."""
        while size:
            if not self.plain and not self.more():
                raise ValueError("a record is shorter than it says")
            piece, self.plain = self.plain[:size], self.plain[size:]
            size -= len(piece)
            yield piece


def _fields(head: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _agrees(stated: str | None, sha1: bytes) -> bool:
    """False where a stated SHA-1 digest is another one; other algorithms aren't checked."""
    name, _, value = (stated or "").partition(":")
    return name.lower() != "sha1" or value.upper() == digest_text(sha1)


def _http_head(pieces: Iterator[bytes]) -> tuple[bytes, bytes]:
    """The header of an HTTP response, with its empty line, and what was read beyond it."""
    start = b""
    while END not in start:
        piece = next(pieces, None)
        if piece is None:
            raise ValueError("a response has no end of its header")
        start += piece
    cut = start.index(END) + len(END)
    return start[:cut], start[cut:]


def _read_record(members: Members, keep_payload: bool) -> dict:
    fields = _fields(members.head())
    pieces = members.take(int(fields["content-length"]))
    http, first = b"", b""
    if fields.get("content-type", "").startswith("application/http"):
        http, first = _http_head(pieces)
    block, payload, length, kept = hashlib.sha1(http), hashlib.sha1(), 0, []
    for piece in chain([first], pieces):
        block.update(piece)
        payload.update(piece)
        length += len(piece)
        if keep_payload:
            kept.append(piece)
    closed = b"".join(members.take(len(END))) == END and not members.plain and not members.more()
    stated, found = fields.get("warc-payload-digest"), payload.digest()
    revisit = fields.get("warc-type") == "revisit"
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "captured": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_bytes": int(_fields(http).get("content-length", 0)) if revisit else length,
        "payload_digest": (stated or "").partition(":")[2] or None if revisit else digest_text(found),
        "intact": closed and _agrees(fields.get("warc-block-digest"), block.digest()) and (revisit or _agrees(stated, found)),
        "payload": b"".join(kept) if keep_payload and not revisit else None,
    }


def read_records(raw: BinaryIO, keep_payload: bool = True) -> Iterator[dict]:
    """The records of an archive, in order, holding no more than one payload at a time.

    A revisit holds no payload; its length and digest are those that it states. ``intact`` is
    False where a digest or the framing of a record is wrong. What follows a record that can't
    be framed or inflated can't be told apart, so such a record, with no other value, is the last.
    """
    members = Members(raw)
    try:
        while members.next():
            yield _read_record(members, keep_payload)
    except (ValueError, KeyError, zlib.error):
        yield {"intact": False}
