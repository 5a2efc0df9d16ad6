"""Serialize and parse WARC 1.1 (ISO 28500) response and revisit records."""

import re
import uuid
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for pages without a URL, since WARC requires a target URI in every response.
NO_URL = "about:invalid"

_BLANK_LINE = b"\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so that a URL cannot terminate its header line."""
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url or NO_URL)


def record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """Return a deterministic record ID, so the same page has the same ID in every run."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{target_uri(url)} {page_id} {digest}").urn


def revisited_id(page: dict) -> str | None:
    """Return the ID of the response record that holds the page's payload, or None if it has no ``original``."""
    original = page["original"]
    return original and record_id(original["page_id"], original["url"], page["digest"])


def format_record(page: dict, date: str) -> tuple[str, bytes]:
    """Return a page's record ID and serialized record: a revisit if ``original`` is set, otherwise a response."""
    identifier = record_id(page["page_id"], page["url"], page["digest"])
    original = page["original"]
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}"
    block = http_headers.encode() + _BLANK_LINE + (b"" if original else page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{identifier}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{revisited_id(page)}>"
        fields["WARC-Refers-To-Target-URI"] = target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return identifier, b"".join(
        ["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def parse_record(data: bytes, offset: int) -> tuple[dict, int]:
    """Parse the record at ``offset`` and return it with the next record's offset. Revisit records have no payload."""
    block_start = data.index(_BLANK_LINE, offset) + len(_BLANK_LINE)
    version, *lines = (
        data[offset : block_start - len(_BLANK_LINE)].decode().split("\r\n")
    )
    if not version.startswith("WARC/"):
        raise ValueError(f"no WARC record starts at byte {offset}")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    block_stop = block_start + int(fields["content-length"])
    if not data.startswith(_BLANK_LINE, block_stop):
        raise ValueError(f"the WARC record at byte {offset} does not end where it says")
    is_response = fields["warc-type"] == "response"
    page_id = fields.get("warc-page-id")
    record = {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields["warc-type"],
        "page_id": None if page_id is None else int(page_id),
        "url": fields["warc-target-uri"],
        "digest": fields["warc-payload-digest"].removeprefix("sha256:"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload": (
            data[block_start:block_stop].partition(_BLANK_LINE)[2]
            if is_response
            else None
        ),
    }
    return record, block_stop + len(_BLANK_LINE)
