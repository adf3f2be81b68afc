"""Tests for WARC derivative records: source references, header and digest preservation, and archive round trips.

All records, addresses and cookies are synthetic test data.
"""

import base64
import gzip
import hashlib
import json
import zlib

import pytest

from quotewatch.llm.warc import build_derivatives, read_archives, write_archives
from quotewatch.llm.warc.archives import MEMBER_BYTES
from quotewatch.llm.warc.derivatives import derive
from tests.llm.support import VERY_LONG_TEXT, collect_ordered, create_indexed_df

PAGE = """<title>T &amp; U</title><meta name=a content="b"><script>"<p>"</script>
    <p>Café <a href="/x?a&amp;b">go <b>on</a><br>end"""


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_warc_response(
    body: bytes, headers: str = "Content-Type: text/html", kind: str = "response"
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{sha1(block)}>\r\n"
        "WARC-Date: 2025-01-02T03:04:05Z\r\nWARC-Target-URI: http://example.com/\r\nWARC-IP-Address: 192.0.2.1\r\n"
        f"WARC-Payload-Digest: {sha1(body)}\r\nWARC-Block-Digest: {sha1(block)}\r\nContent-Length: {len(block)}"
    )
    return warc_header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_warc_record(record: bytes) -> tuple[dict, str]:
    warc_header, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(
        line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
    )
    block = rest[: int(fields["Content-Length"])]
    terminator = rest[int(fields["Content-Length"]) :]
    assert terminator == b"\r\n\r\n" and fields["WARC-Block-Digest"] == sha1(block)
    return fields, block.decode()


def test_derivatives_are_linked_and_preserve_source_metadata():
    raw = build_warc_response(
        PAGE.encode(),
        "Content-Type: text/html\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2;\r\n  Secure",
    )
    row, (source, _) = derive(raw), parse_warc_record(raw)
    (metadata, metadata_json), (conversion, text) = parse_warc_record(
        row["metadata_record"]
    ), parse_warc_record(row["conversion_record"])
    assert text == "Café go on\nend"
    for fields, record_type in ((metadata, "metadata"), (conversion, "conversion")):
        assert (fields["WARC-Type"], fields["WARC-Refers-To"]) == (
            record_type,
            source["WARC-Record-ID"],
        )
        assert all(
            fields[name] == source[name] for name in ("WARC-Date", "WARC-Target-URI")
        )
    assert (
        metadata["WARC-Concurrent-To"]
        == conversion["WARC-Record-ID"]
        != metadata["WARC-Record-ID"]
    )
    envelope = json.loads(metadata_json)["Envelope"]
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert list(envelope["WARC-Header-Metadata"].items()) == list(source.items())
    assert (http["Entity-Digest"], http["Headers"]["Set-Cookie"]) == (
        sha1(PAGE.encode()),
        ["a=1", "b=2; Secure"],
    )
    assert http["HTML-Metadata"] == {
        "Head": {"Title": "T & U", "Metas": [{"name": "a", "content": "b"}]},
        "Links": [{"path": "A@/href", "url": "/x?a&b", "text": "go on"}],
    }
    assert derive(raw) == row


@pytest.mark.parametrize(
    ("body", "headers"),
    [
        (gzip.compress("é ok".encode()), "Content-Encoding: gzip"),
        (b"2\r\n\xc3\xa9\r\n3;x=y\r\n ok\r\n0\r\n\r\n", "Transfer-Encoding: chunked"),
        (b"\xe9 ok", "Content-Type: text/plain; charset=ISO-8859-1"),
        (b"<meta charset='windows-1252'>\xe9 ok", "Server: x"),
        ("é ok".encode("utf-16"), "Server: x"),
        ("é ok".encode(), "Content-Type: text/html; charset=nonsense"),
        ("é ok".encode(), "Content-Type: text/html; charset=unicode_escape"),
        ("<meta charset=utf-16>é ok".encode(), "Server: x"),
        (b"<meta charset=latin1>\xe9 ok", "Content-Type: text/html; charset=nonsense"),
    ],
)
def test_payloads_are_decoded(body, headers):
    assert (
        parse_warc_record(
            derive(build_warc_response(body, headers))["conversion_record"]
        )[1]
        == "é ok"
    )


def test_latin_1_is_decoded_as_windows_1252():
    row = derive(
        build_warc_response(
            b"\x93a\x94 \x80", "Content-Type: text/html; charset=iso-8859-1"
        )
    )
    assert parse_warc_record(row["conversion_record"])[1] == "“a” €"


def test_partial_gzip_payload_is_decoded_only_if_marked_truncated():
    unmarked = build_warc_response(
        gzip.compress(VERY_LONG_TEXT.encode())[:5000], "Content-Encoding: gzip"
    )
    assert derive(unmarked)["problem"] == "undecodable_payload"
    marked = unmarked.replace(b"WARC-Date", b"WARC-Truncated: length\r\nWARC-Date")
    fields, text = parse_warc_record(derive(marked)["conversion_record"])
    assert (
        fields["WARC-Truncated"] == "length"
        and len(text) > 5000
        and VERY_LONG_TEXT.startswith(text[:-1])
    )


def test_malformed_and_edge_case_records_each_produce_a_row(spark):
    # Deliberately corrupted records.
    valid_record = build_warc_response(b"text")
    cases = [
        (None, "not_a_record"),
        (b"", "not_a_record"),
        (b"WARC/1.0", "no_length"),
        (valid_record[:-6], "cut_off"),
        (build_warc_response(b"", kind="request"), "not_a_response"),
        (valid_record.replace(b"WARC-Record-ID", b"X"), "no_id"),
        (valid_record.replace(b"HTTP/", b"SMTP/"), "not_http"),
        (valid_record.replace(b"\ntext", b"\ntest"), "digest_mismatch"),
        (build_warc_response(b"\x89PNG", "Content-Type: image/png"), "not_text"),
        (build_warc_response(b"junk", "Content-Encoding: gzip"), "undecodable_payload"),
        (build_warc_response(b""), None),
        (build_warc_response(VERY_LONG_TEXT.encode()), None),
    ]
    derived_df = build_derivatives(
        create_indexed_df(spark, [record for record, _ in cases], "record")
    )
    problems, metadata, conversions = zip(
        *collect_ordered(derived_df, "problem", "metadata_record", "conversion_record")
    )
    assert list(problems) == [problem for _, problem in cases]
    assert [record is not None for record in metadata] == [False] * 8 + [True] * 4
    assert [record and parse_warc_record(record)[1] for record in conversions] == [
        None
    ] * 10 + ["", VERY_LONG_TEXT]


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_preserves_binary_and_nested_warc_payloads(
    spark, tmp_path, compress
):
    records = [build_warc_response(bytes(range(256)) * n) for n in range(20)] + [
        build_warc_response(build_warc_response(b"inner") * 2)
    ]
    write_archives(
        create_indexed_df(spark, [*records, None], "record"),
        str(tmp_path / "out"),
        compress=compress,
    )
    assert sorted(
        collect_ordered(read_archives(spark, str(tmp_path / "out")), "record")
    ) == sorted(records)


def test_reads_multi_member_gzip_and_split_uncompressed_files(spark, tmp_path):
    records = [build_warc_response(b"x" * n) for n in range(200)]
    session = spark.newSession()
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "b.warc").write_bytes(b"".join(records))
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert sorted(
        collect_ordered(read_archives(session, str(tmp_path)), "record")
    ) == sorted(records * 2)


def test_corrupt_record_does_not_affect_other_records(spark, tmp_path):
    # Deliberately corrupted records, each followed by an intact one.
    base_record = build_warc_response(b"y" * 700)
    length_header = b"Content-Length: "
    corrupt_records = [
        base_record.replace(length_header, length_header + b"1"),
        base_record.replace(length_header, length_header + b"99"),
        base_record.replace(length_header, length_header + b"999999999"),
        base_record.replace(length_header + b"7", length_header),
        base_record.replace(length_header, b"X: "),
        base_record[:-300],
        base_record[:60],
        b"stray bytes",
    ]
    records = [
        record
        for n, corrupt in enumerate(corrupt_records)
        for record in (corrupt, build_warc_response(b"page %d" % n))
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records[:-2]))
    (tmp_path / "b.warc").write_bytes(b"".join(records[-2:]))
    assert sorted(
        collect_ordered(read_archives(spark, str(tmp_path)), "record")
    ) == sorted(records)


def test_splits_records_with_nonstandard_separators(spark, tmp_path):
    records = [build_warc_response(b"page %d" % n) for n in range(5)]
    separators = [b"\r\n", b"\n\n", b"", b"\r\n" * 3, b""]
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            record[:-4] + separator for record, separator in zip(records, separators)
        )
    )
    assert sorted(
        collect_ordered(read_archives(spark, str(tmp_path)), "record")
    ) == sorted(records)


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    records = [build_warc_response(b"page %d" % n) for n in range(9)]
    members = []
    write_archives(
        create_indexed_df(spark, [*records, b""], "record"), str(tmp_path / "out")
    )
    for file in (tmp_path / "out").glob("part-*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert sorted(members) == sorted(records)


@pytest.mark.parametrize("body_sizes", [(), (MEMBER_BYTES, 1, 2)])
def test_round_trip_handles_empty_input_and_oversized_records(
    spark, tmp_path, body_sizes
):
    records = [build_warc_response(b"z" * size) for size in body_sizes]
    write_archives(
        create_indexed_df(spark, records, "record").coalesce(1), str(tmp_path / "out")
    )
    assert sorted(
        collect_ordered(read_archives(spark, str(tmp_path / "out")), "record")
    ) == sorted(records)
