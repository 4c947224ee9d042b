"""Tests for ARC-to-WARC conversion and round trips. All files are synthetic; some are deliberately corrupted."""

import gzip
import uuid
import zlib
from datetime import datetime
from hashlib import sha256

import pytest

from tallyhouse.llm.__main__ import main
from tallyhouse.llm.arc import convert_to_warc, read_arc
from tallyhouse.llm.warc import (
    REVISIT_PROFILE,
    mark_revisits,
    read_warc,
    resolve_revisits,
    write_warc,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, table

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: caf\xe9\r\n\r\n"
RECORD_LIKE_PAYLOAD = (
    b"\nhttp://inner/ 1.2.3.4 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n"
    + bytes(range(256))
)


def make_arc_record(url, block, date="19961104142103", kind="text/html", more=""):
    return (
        f"{url} 192.0.2.1 {date} {kind}{more} {len(block)}\n".encode() + block + b"\n"
    )


def make_version_block(version):
    extra_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return make_arc_record(
        "filedesc://old.arc",
        b"%d 0 Tests\nURL IP-address\n" % version,
        kind="text/plain",
        more=extra_fields,
    )


def write_and_read_arc(spark, tmp_path, **files):
    (tmp_path / "arc").mkdir()
    for name, content in files.items():
        (tmp_path / "arc" / name).write_bytes(content)
    return read_arc(spark, str(tmp_path / "arc"))


def read_gzip_members(folder):
    for path in sorted(folder.glob("*.warc.gz")):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def test_read_arc_parses_v1_and_v2_headers(spark, tmp_path):
    v1_content = make_version_block(1) + make_arc_record(
        "http://a.example/x y",
        HTTP_HEADERS + b"one",
        "199603100230",
        "text/html; charset=x",
    )
    v2_records = [
        make_version_block(2),
        make_arc_record(
            "dns:b.example",
            b"two",
            "19969999000000",
            more=" 302 ab12 http://c/ 209 old.arc",
        ),
    ]
    arc_df = write_and_read_arc(
        spark, tmp_path, joined=b"".join(map(gzip.compress, [v1_content, *v2_records]))
    )
    assert_rows(
        arc_df.filter("url NOT LIKE 'filedesc%'").drop(
            "archive", "offset", "status", "ip_address", "http_head"
        ),
        [
            (
                1,
                "http://a.example/x y",
                datetime(1996, 3, 10, 2, 30),
                "text/html; charset=x",
                None,
                None,
                None,
                b"one",
            ),
            (
                2,
                "dns:b.example",
                datetime(1996, 11, 4, 14, 21, 3),
                "text/html",
                "302",
                "ab12",
                "http://c/",
                b"two",
            ),
        ],
    )


def test_read_arc_reports_corrupt_records_and_continues(spark, tmp_path):
    valid = make_arc_record("http://a.example/", HTTP_HEADERS + b"whole")
    truncated = b"http://b.example/ 0 19990101000000 text/html 999999999999\nshort"
    arc_df = write_and_read_arc(
        spark,
        tmp_path,
        torn=valid + b"junk\nmore junk\n" + valid + truncated,
        packed=gzip.compress(valid)[:-6],
    )
    statuses = [row.status for row in arc_df.orderBy("archive", "offset").collect()]
    assert statuses == ["ok", "unreadable", "ok", "bad_header", "ok", "truncated"]
    truncated_df = convert_to_warc(arc_df).filter("truncated IS NOT NULL")
    assert_rows(truncated_df.select("ip_address", "payload"), [(None, b"short")])


def test_round_trip_preserves_bytes_and_adds_warc_fields(spark, tmp_path):
    blocks = {
        "http://a.example/": HTTP_HEADERS + RECORD_LIKE_PAYLOAD * 40_000,
        "ftp://b.example/": b"",
        "http://c.example/": HTTP_HEADERS,
    }
    content = make_version_block(1) + b"".join(
        make_arc_record(url, block, kind="no-type") for url, block in blocks.items()
    )
    arc_df = write_and_read_arc(spark, tmp_path, old=content)
    write_warc(
        with_conflicting_columns(convert_to_warc(arc_df)), str(tmp_path / "warc")
    )
    records_by_uri = {
        row.target_uri: row
        for row in read_warc(spark, str(tmp_path / "warc")).collect()
    }

    assert [records_by_uri[url].record_type for url in (None, *blocks)] == [
        "warcinfo",
        "response",
        "resource",
        "response",
    ]
    for archive, offset, url in (
        arc_df.filter("offset > 0").select("archive", "offset", "url").collect()
    ):
        row = records_by_uri[url]
        assert (
            row.http_head + row.payload == blocks[url]
            and row.date == "1996-11-04T14:21:03Z"
        )
        assert (
            row.record_id
            == f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}').urn}>"
        )
        assert row.block_digest == f"sha256:{sha256(blocks[url]).hexdigest()}"
        assert (
            row.payload_digest
            == f"sha256:{sha256(blocks[url].removeprefix(HTTP_HEADERS)).hexdigest()}"
        )
        assert content[offset:].startswith(url.encode())
    (warc_bytes,) = (
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "warc").glob("part-*")
    )
    assert warc_bytes.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert warc_bytes.endswith(
        b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (len(HTTP_HEADERS), HTTP_HEADERS)
    )


def test_duplicate_payloads_become_revisits_of_earliest_capture(spark, tmp_path):
    captures = [
        (1999, 100),
        (1997, 100),
        (1998, 100),
        (1999, 100),
        (2000, 99),
        (2001, 99),
        (2002, 101),
    ]
    content = b"".join(
        make_arc_record(f"http://{year}/", HTTP_HEADERS + b"x" * size, f"{year}0101")
        for year, size in captures
    )
    converted_df = with_conflicting_columns(
        convert_to_warc(write_and_read_arc(spark, tmp_path, old=content))
    )
    write_warc(mark_revisits(converted_df), str(tmp_path / "warc"))
    warc_df = read_warc(spark, str(tmp_path / "warc"))
    assert_rows(
        warc_df.filter("record_type = 'revisit'").select(
            "target_uri", "refers_to_uri", "profile", "http_head", "payload"
        ),
        [
            (f"http://{year}/", "http://1997/", REVISIT_PROFILE, HTTP_HEADERS, b"")
            for year in (1998, 1999, 1999)
        ],
    )
    assert_rows(
        resolve_revisits(warc_df, warc_df["target_uri"]).select(
            "name", "payload_bytes", "original_name"
        ),
        [
            (f"http://{year}/", size, "http://1997/" if year in (1998, 1999) else None)
            for year, size in captures
        ],
    )


def test_cli_compresses_each_record_separately_and_reports_corrupt_records(
    spark, tmp_path
):
    blocks = [HTTP_HEADERS + bytes([i]) * i for i in range(256)]
    content = b"".join(
        make_arc_record(f"http://{i}.example/", block) for i, block in enumerate(blocks)
    )
    write_and_read_arc(spark, tmp_path, old=content + b"junk\n")
    output_dir = tmp_path / "new crawl"
    main(["convert-archives", str(tmp_path / "arc"), str(output_dir)])

    for member, block in zip(
        read_gzip_members(output_dir / "warc"), blocks, strict=True
    ):
        assert member.startswith(b"WARC/1.1\r\n") and member.endswith(
            b"\r\n\r\n%b\r\n\r\n" % block
        )
    assert_rows(
        spark.read.parquet(str(output_dir / "damage")).drop("archive"),
        [(len(content), "bad_header")],
    )


@pytest.mark.parametrize("sizes", [[], [0, 17 << 20, 1]])
def test_round_trip_handles_empty_input_and_large_records(spark, tmp_path, sizes):
    payloads = [b"x" * size for size in sizes]
    write_warc(
        table(spark, "payload binary", zip(payloads)).coalesce(1), f"{tmp_path}/warc/"
    )
    digests_df = read_warc(spark, f"{tmp_path}/warc").selectExpr("sha2(payload, 256)")
    assert_rows(digests_df, [(sha256(payload).hexdigest(),) for payload in payloads])


def test_read_warc_raises_on_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")
    with pytest.raises(Exception, match="ends inside"):
        read_warc(spark, str(tmp_path)).collect()
