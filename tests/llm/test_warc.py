"""Test derived WARC records. All pages are synthetic, and some are deliberately malformed."""

import base64
import gzip
import hashlib
import json
import random
import zlib
from email.parser import BytesHeaderParser

import pyarrow as pa
import pytest

from eventlens.llm.warc.archives import (
    read_archives,
    split_records,
    write_derived_records,
)
from eventlens.llm.warc.derivatives import derive_records
from eventlens.llm.warc.pages import parse_html
from tests.builders import make_df
from tests.comparison import assert_rows

DATE = "2024-03-05T04:00:00Z"
HTML_PAGE = """<!DOCTYPE html><html><head><title> Café &amp; bar </title><style>p{}</style>
<script>var t="</p>";</script></head><body><!-- <p>no</p> --><p>One <b>bold</b>
line<br>two</p><A class="a>b" HREF='/x?a=1&amp;b=2'>link</A><img src=y.png></body></html>"""


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(number: int, block: bytes, *headers: str, kind: str = "response") -> bytes:
    lines = [
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:test:{number}>",
        f"WARC-Date: {DATE}",
    ]
    lines += [f"WARC-Target-URI: https://example.org/{number}", *headers]
    head = "\r\n".join(["WARC/1.0", *lines, f"Content-Length: {len(block)}"])
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def http(body: bytes, content_type: str = "text/html", *headers: str) -> bytes:
    head = "\r\n".join(["HTTP/1.1 200 OK", f"Content-Type: {content_type}", *headers])
    return head.encode() + b"\r\n\r\n" + body


def parse_warc_record(data: bytes) -> tuple[dict, bytes]:
    """Return a record's headers and block, using a parser independent of the code under test."""
    head, rest = data.split(b"\r\n\r\n", 1)
    headers = dict(BytesHeaderParser().parsebytes(head.removeprefix(b"WARC/1.1\r\n")))
    assert rest[int(headers["Content-Length"]) :] == b"\r\n\r\n"
    assert headers["WARC-Block-Digest"] == sha1(rest[:-4])
    return headers, rest[:-4]


def run_derive_records(spark, records: list):
    rows = [(n, data, "mine") for n, data in enumerate(records)]
    return derive_records(
        make_df(spark, rows, "n long, record binary, date string"), ["n", "date"]
    )


def test_derived_records_reference_response_and_preserve_headers_and_digests(spark):
    block = http(
        HTML_PAGE.encode(),
        "text/html",
        "Set-Cookie: a",
        "set-cookie: b",
        "X-Long: c",
        "\td",
    )
    hex_digest = hashlib.sha256(HTML_PAGE.encode()).hexdigest()
    digests = {"block": sha1(block), "payload": f"sha256:{hex_digest}"}
    digest_headers = [
        f"WARC-{part.title()}-Digest: {digest}" for part, digest in digests.items()
    ]
    rows = (
        run_derive_records(spark, [record(7, block, *digest_headers)])
        .orderBy("record_type")
        .collect()
    )
    (conversion_headers, text), (metadata_headers, metadata_json) = (
        parse_warc_record(row.record) for row in rows
    )

    for row, headers, kind in zip(
        rows, (conversion_headers, metadata_headers), ("conversion", "metadata")
    ):
        header_names = (
            "Type",
            "Record-ID",
            "Refers-To",
            "Target-URI",
            "Date",
            "Block-Digest",
        )
        assert row[:-1] == (
            0,
            *(headers[f"WARC-{n}"] for n in header_names),
            digests["payload"],
            None,
        )
        assert (row.record_type, row.refers_to, row.date) == (
            kind,
            "<urn:test:7>",
            DATE,
        )
    assert text.decode() == "Café & bar\nOne bold line\ntwo\nlink"

    metadata = json.loads(metadata_json)
    assert [
        ": ".join(header) for header in metadata["warc"]["headers"][4:6]
    ] == digest_headers
    http_headers = [": ".join(header) for header in metadata["http"]["headers"]]
    assert http_headers == [
        "Content-Type: text/html",
        "Set-Cookie: a",
        "set-cookie: b",
        "X-Long: c d",
    ]
    assert metadata["digests"] == digests | {
        "block_verified": True,
        "payload_verified": True,
    }
    assert metadata["conversion"] == {
        "id": conversion_headers["WARC-Record-ID"],
        "digest": sha1(text),
    }
    links = [["a", "/x?a=1&b=2"], ["img", "y.png"]]
    assert metadata["page"] == {"title": "Café & bar", "links": links}
    assert conversion_headers["WARC-Record-ID"] != metadata_headers["WARC-Record-ID"]


def test_decodes_http_encodings_and_charsets(spark):
    gzipped = gzip.compress("<p>é</p>".encode())
    long_text = "é " * 2_000_000
    chunked = b"3;x\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:3],
        len(gzipped) - 3,
        gzipped[3:],
    )
    expected_texts = {
        http(
            chunked, "text/html", "Transfer-Encoding: chunked", "Content-Encoding: gzip"
        ): "é",
        http(
            zlib.compress(b"raw", wbits=-15), "text/html", "Content-Encoding: deflate"
        ): "raw",
        http(b"joined", "text/html", "Transfer-Encoding: chunked"): "joined",
        http(b"\xe9", "TEXT/HTML; charset=ISO-8859-1"): "é",
        http(b'<meta charset="koi8-r">\xc4\xc1', "text/html; charset=none"): "да",
        http("é".encode("utf-16"), "text/html; charset=ascii"): "é",
        http(b"a\xffb"): "a\ufffdb",
        http(
            b"<kept>  as is\r\n\r\nWARC/1.0", "text/plain"
        ): "<kept>  as is\r\n\r\nWARC/1.0",
        http(b""): "",
        http(long_text.encode()): long_text.strip(),
    }
    derived_df = run_derive_records(
        spark, [record(n, block) for n, block in enumerate(expected_texts)]
    )
    conversions = (
        derived_df.filter(derived_df.record_type == "conversion").orderBy("n").collect()
    )
    assert [parse_warc_record(row.record)[1].decode() for row in conversions] == list(
        expected_texts.values()
    )


def test_edge_case_records_produce_expected_types_and_errors(spark):
    page = record(0, http(b"text"))
    records = [
        *(
            None,
            b"",
            page[:-9],
            page.replace(b"WARC-Date", b"Other"),
            record(1, b"no http"),
        ),
        record(2, b"GET / HTTP/1.1", kind="request"),
        record(3, http(b"\x89PNG", "image/png")),
        record(4, http(b"\x1f\x8bbroken", "text/html", "Content-Encoding: gzip")),
        record(5, http(b"text"), f"WARC-Payload-Digest: {sha1(b'other')}"),
    ]
    assert_rows(
        run_derive_records(spark, records).select("n", "record_type", "problem"),
        [
            *[(0, None, "no WARC header"), (1, None, "no WARC header")],
            *[
                (2, None, "block is cut off"),
                (3, None, "no WARC-Record-ID or WARC-Date"),
            ],
            *[(4, None, "no HTTP header"), (6, "metadata", None)],
            (7, "metadata", "body does not decompress"),
            *[(8, "metadata", "digest differs"), (8, "conversion", "digest differs")],
        ],
    )
    assert_rows(
        run_derive_records(spark, [page, page])
        .groupBy("record")
        .count()
        .select("count"),
        [(2,)] * 2,
    )
    assert_rows(run_derive_records(spark, []), [])


def test_corrupt_records_do_not_fail_the_job(spark):
    rng, corrupt_records = random.Random(1), []
    charsets = ["utf-7", "idna", "hex", "utf-16", "punycode", "undefined"]
    headers = ["Transfer-Encoding: chunked", "Content-Encoding: deflate", "X: y"]
    for number in range(3000):
        content_type = f"text/html; charset={rng.choice(charsets)}"
        block = http(
            f"-5\r\n+2AA-{HTML_PAGE}".encode(), content_type, rng.choice(headers)
        )
        data = bytearray(record(number, block))
        for _ in range(rng.randrange(6)):
            data[rng.randrange(40, len(data))] = rng.choice(b'\0\r\n :<>&#"=\xff9')
        corrupt_records.append(bytes(data))
    assert run_derive_records(spark, corrupt_records).select(
        "n"
    ).distinct().count() == len(corrupt_records)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("a < b <3 &lt;c&gt;", "a < b <3 <c>"),
        ("<td>a</td><td>b</td>", "a b"),
        ("seen<script>never closed", "seen"),
        ("seen<!-- never closed", "seen"),
        ("<p title=it's>one</p><p>it's two", "one\nit's two"),
        ("<titles>not a title</titles>", "not a title"),
        pytest.param("x" + "<a b='" * 200_000, "x", id="unclosed tags"),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'1' * 5000};", "A\ufffd", id="long references"
        ),
    ],
)
def test_parses_malformed_html(html, text):
    assert parse_html(html).text == text


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_reads_archives_and_round_trips_derived_records(
    spark, tmp_path, root, compression
):
    block = http("é\r\n\r\nWARC/1.0\r\n".encode(), "text/plain")
    records = [record(n, block) for n in range(6)]
    (crawl_dir := tmp_path / "crawl").mkdir()
    (crawl_dir / "a.warc").write_bytes(b"".join(records[:3]))
    (crawl_dir / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[3:])))
    records_df = read_archives(spark, str(crawl_dir))
    assert_rows(
        records_df.drop("file"), [(n % 3, data[:-4]) for n, data in enumerate(records)]
    )

    write_derived_records(derive_records(records_df), root, compression)
    expected = [(row.record[:-4],) for row in derive_records(records_df).collect()]
    assert len(expected) == 12
    assert_rows(read_archives(spark, root).select("record"), expected)


def test_split_records_skips_corrupt_bytes_and_signals_truncation():
    first = record(1, b"one")
    second = record(2, b"other")
    assert list(split_records(pa.py_buffer(first + b"noise\n" + second))) == [
        first[:-4],
        second[:-4],
    ]
    truncated = gzip.compress(first) + gzip.compress(second)[:30]
    assert list(split_records(pa.py_buffer(truncated))) == [first[:-4], b""]
