"""Serialize and parse WARC 1.1 records: responses, and revisits that reference a response with the same payload."""

from __future__ import annotations

from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_TARGET_URI = "about:blank"

_DOUBLE_CRLF = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A response or revisit record. A revisit has no `payload`, only the size and digest of the one it `refers_to`."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_record: str | None
    refers_to_url: str | None

    def serialize(self, date: str) -> bytes:
        http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {self.payload_bytes}"
        block = http_header.encode() + _DOUBLE_CRLF + (self.payload or b"")
        fields = {
            "WARC-Type": self.record_type,
            "WARC-Record-ID": f"<{self.record_id}>",
            "WARC-Date": date,
            "WARC-Target-URI": _encode_target_uri(self.url),
            "WARC-Payload-Digest": f"sha256:{self.payload_digest}",
            "Page-ID": self.page_id,
        }
        if self.record_type == "revisit":
            fields |= {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": f"<{self.refers_to_record}>",
                "WARC-Refers-To-Target-URI": _encode_target_uri(self.refers_to_url),
                "WARC-Refers-To-Date": date,
                "WARC-Truncated": "length",
                "Refers-To-Page-ID": self.refers_to,
            }
        fields |= {
            "Content-Type": "application/http;msgtype=response",
            "Content-Length": len(block),
        }
        header = "\r\n".join(
            [
                "WARC/1.1",
                *[
                    f"{name}: {value}"
                    for name, value in fields.items()
                    if value is not None
                ],
            ]
        )
        return header.encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF

    @classmethod
    def parse(cls, content: bytes) -> WarcRecord:
        header, _, rest = content.partition(_DOUBLE_CRLF)
        version, *lines = header.decode().split("\r\n")
        fields = dict([line.split(": ", 1) for line in lines])
        content_length = int(fields["Content-Length"])
        if not version.startswith("WARC/") or rest[content_length:] != _DOUBLE_CRLF:
            raise ValueError("not a whole WARC record")
        http_header, _, payload = rest[:content_length].partition(_DOUBLE_CRLF)
        is_revisit = fields["WARC-Type"] == "revisit"
        return cls(
            record_id=fields["WARC-Record-ID"][1:-1],
            record_type=fields["WARC-Type"],
            page_id=_parse_optional_int(fields.get("Page-ID")),
            url=fields["WARC-Target-URI"],
            payload=None if is_revisit else payload,
            payload_bytes=(
                int(http_header.rpartition(b"Content-Length: ")[2])
                if is_revisit
                else len(payload)
            ),
            payload_digest=fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            refers_to=_parse_optional_int(fields.get("Refers-To-Page-ID")),
            refers_to_record=fields["WARC-Refers-To"][1:-1] if is_revisit else None,
            refers_to_url=fields.get("WARC-Refers-To-Target-URI"),
        )


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode the URL so that line breaks in it cannot terminate the header."""
    return quote(url, safe=punctuation) if url else DEFAULT_TARGET_URI


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
