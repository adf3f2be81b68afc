"""Converts each WARC response record into a metadata record and a plain-text conversion record.

Both reference the response in ``WARC-Refers-To`` and copy its target URI and date. Their record IDs are derived
from the response and the system clock is never used, so task retries produce byte-identical output.
"""

import json
import uuid
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewatch.functions.names import column
from quotewatch.llm.frames import with_arrow_columns
from quotewatch.llm.markup import (
    BLOCK_TAGS,
    parse_attributes,
    decode_entities,
    collapse_white_space,
    tokenise_html,
)
from quotewatch.llm.warc.records import (
    STATUS_LINE_PATTERN,
    MalformedRecordError,
    Message,
    decode_text,
    has_digest_mismatch,
    digest,
    decompress_payload,
    parse_record,
    decode_chunked_body,
    serialize_record,
)

COLUMNS = {
    "response_id": "string",
    "target_uri": "string",
    "payload_digest": "string",
    "metadata_id": "string",
    "conversion_id": "string",
    "metadata_record": "binary",
    "conversion_record": "binary",
    "problem": "string",
}

# Maps each linking HTML tag to the attribute that holds its URL.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "base": "href",
    "form": "action",
    "img": "src",
    "link": "href",
}
LINE_BREAKS = frozenset({"br", *BLOCK_TAGS, *(f"/{tag}" for tag in BLOCK_TAGS)})

# WARC header fields copied from the response to both derivatives.
INHERITED_FIELDS = (
    "WARC-Target-URI",
    "WARC-Date",
    "WARC-Truncated",
    "WARC-Identified-Content-Language",
)


def build_derivatives(archive: DataFrame, record_column: str = "record") -> DataFrame:
    """Build metadata and conversion records for each raw response record, in one pass without a shuffle.

    The metadata record is JSON containing the response's WARC and HTTP headers (order and duplicates preserved),
    its digests, and the page's title, meta tags and links. The conversion record contains all visible text, one
    line per block, and is empty for an empty page. The output is deterministic.

    Returns:
        ``archive`` with ``COLUMNS`` added. If a derived record is null, ``problem`` gives the reason. Both are null
        for ``not_a_record`` (including null and empty input), ``no_length``, ``cut_off``, ``not_a_response``,
        ``no_id``, ``not_http`` and ``digest_mismatch``. Only the metadata record is built for ``not_text`` and
        ``undecodable_payload``.
    """

    def derive_batch(batch: pa.Array) -> dict:
        rows = [derive(record) for record in batch.to_pylist()]
        return {
            name: pa.array([row.get(name) for row in rows], dtype)
            for name, dtype in COLUMNS.items()
        }

    schema = ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS.items())
    return with_arrow_columns(
        archive,
        derive_batch,
        schema,
        F.coalesce(column(record_column).cast("binary"), F.lit(b"")),
    )


def derive(raw_record: bytes) -> dict:
    """Compute the ``COLUMNS`` values for one raw record."""
    row: dict = {}
    try:
        record = parse_record(raw_record)
        warc_headers = record.by_name()
        row |= {
            "response_id": warc_headers.get("warc-record-id"),
            "target_uri": warc_headers.get("warc-target-uri"),
        }
        response, payload = _parse_verified_response(record, warc_headers)
    except MalformedRecordError as error:
        return row | {"problem": str(error)}

    row["payload_digest"] = warc_headers.get("warc-payload-digest") or digest(payload)
    shared_fields = [
        *((name, warc_headers.get(name.lower())) for name in INHERITED_FIELDS),
        ("WARC-Refers-To", row["response_id"]),
    ]

    def add_record(
        warc_type: str, content_type: str, block: str, concurrent_id: str | None = None
    ) -> None:
        record_id = row[f"{warc_type}_id"] = (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, warc_type + row['response_id']).urn}>"
        )
        fields = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", record_id),
            *shared_fields,
            ("WARC-Concurrent-To", concurrent_id),
        ]
        fields.append(("Content-Type", content_type))
        row[f"{warc_type}_record"] = serialize_record(
            record.first_line, fields, block.encode(errors="replace")
        )

    page = None
    try:
        page = _read_page(payload, response.by_name(), "warc-truncated" in warc_headers)
        add_record("conversion", "text/plain; charset=utf-8", "\n".join(page.lines))
    except MalformedRecordError as error:
        row["problem"] = str(error)
    digests = (
        warc_headers.get("warc-block-digest") or digest(record.body),
        row["payload_digest"],
    )
    envelope = json.dumps(
        _build_wat_envelope(record, response, page, *digests),
        ensure_ascii=False,
        separators=(",", ":"),
    )
    add_record("metadata", "application/json", envelope, row.get("conversion_id"))
    return row


@dataclass
class _Page:
    """The visible text, title, meta tags and links extracted from a text payload."""

    lines: list[str] = field(default_factory=list)
    title: str | None = None
    metas: list[dict] = field(default_factory=list)
    links: list[dict] = field(default_factory=list)


def _parse_verified_response(
    record: Message, warc_headers: dict[str, str]
) -> tuple[Message, bytes]:
    """Return a record's HTTP response and payload after validating both against the declared digests."""
    if warc_headers.get("warc-type", "").lower() != "response":
        raise MalformedRecordError("not_a_response")
    if not warc_headers.get("warc-record-id"):
        raise MalformedRecordError("no_id")
    response = Message.parse(record.body)
    if not STATUS_LINE_PATTERN.match(response.first_line):
        raise MalformedRecordError("not_http")
    is_chunked = "chunked" in response.by_name().get("transfer-encoding", "").lower()
    payload = decode_chunked_body(response.body) if is_chunked else response.body
    # Crawlers compute the payload digest either before or after decoding chunked transfers, so accept both.
    payload_mismatch = all(
        has_digest_mismatch(warc_headers.get("warc-payload-digest"), data)
        for data in (payload, response.body)
    )
    if (
        payload_mismatch and "warc-truncated" not in warc_headers
    ) or has_digest_mismatch(warc_headers.get("warc-block-digest"), record.body):
        raise MalformedRecordError("digest_mismatch")
    return response, payload


def _read_page(payload: bytes, headers: dict[str, str], is_truncated: bool) -> _Page:
    content_type = headers.get("content-type", "text/html").lower()
    if "html" not in content_type and not content_type.startswith("text/plain"):
        raise MalformedRecordError("not_text")
    text = decode_text(
        decompress_payload(
            payload, headers.get("content-encoding", "").lower(), is_truncated
        ),
        content_type,
    )
    return _read_html(text) if "html" in content_type else _Page(text.splitlines())


def _read_html(html: str) -> _Page:
    page = _Page()
    text_nodes = []
    line_start = 0
    anchor = None
    for text, tag, raw_markup in tokenise_html(html):
        if text:
            text_nodes.append(decode_entities(text))
        if tag in LINE_BREAKS:
            if line_start < len(text_nodes):
                page.lines.append(collapse_white_space(text_nodes[line_start:]))
                line_start = len(text_nodes)
        elif tag in LINK_ATTRIBUTES:
            if url := parse_attributes(raw_markup).get(LINK_ATTRIBUTES[tag]):
                page.links.append(
                    {"path": f"{tag.upper()}@/{LINK_ATTRIBUTES[tag]}", "url": url}
                )
                anchor = (page.links[-1], len(text_nodes)) if tag == "a" else anchor
        elif tag == "/a" and anchor:
            anchor[0]["text"], anchor = (
                collapse_white_space(text_nodes[anchor[1] :]),
                None,
            )
        elif tag == "meta":
            page.metas.append(parse_attributes(raw_markup))
        elif tag == "title" and page.title is None:
            page.title = collapse_white_space([decode_entities(raw_markup)])
    page.lines = list(
        filter(None, [*page.lines, collapse_white_space(text_nodes[line_start:])])
    )
    return page


def _build_wat_envelope(
    record: Message,
    response: Message,
    page: _Page | None,
    block_digest: str,
    payload_digest: str,
) -> dict:
    """Build a response's metadata envelope, using the field names that WAT (web archive metadata) readers expect."""
    version, status, reason = STATUS_LINE_PATTERN.match(response.first_line).groups()
    http_metadata = {
        "Response-Message": {"Version": version, "Status": status, "Reason": reason},
        "Headers": _group_fields_by_name(response.fields),
        "Entity-Length": len(response.body),
        "Entity-Digest": payload_digest,
    }
    if page:
        http_metadata["HTML-Metadata"] = {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
    payload_metadata = {
        "Actual-Content-Length": len(record.body),
        "Block-Digest": block_digest,
    }
    return {
        "Envelope": {
            "Format": record.first_line,
            "WARC-Header-Metadata": _group_fields_by_name(record.fields),
            "Payload-Metadata": payload_metadata
            | {"HTTP-Response-Metadata": http_metadata},
        }
    }


def _group_fields_by_name(fields: list[tuple[str, str]]) -> dict[str, str | list[str]]:
    """Map each field name to its value, or to a list of values if the name is repeated."""
    grouped: dict[str, list[str]] = {}
    for name, value in fields:
        grouped.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in grouped.items()
    }
