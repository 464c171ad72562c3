"""Tests for converting ARC v1 and v2 files to WARC and reading them back intact.

All crawl data in this file, including the corrupt records, is synthetic.
"""

import base64
import gzip
import hashlib
import io

import pytest

from trendmill.llm.archive_records import (
    read_arc_records,
    serialize_warc_record,
    read_warc_records,
)
from trendmill.llm.archives import convert_arc_folder, read_warc_folder

pytestmark = pytest.mark.usefixtures("merged_partitions")

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload containing bytes that look like ARC and WARC record headers.
FAKE_HEADER_PAYLOAD = b"\xff\x00\nhttp://decoy.example/ 192.0.2.9 19970101000000 text/html 3\nabc\r\n\r\nWARC/1.1"


def make_arc_record(
    url, block, version=1, date="19961104142103", kind="text/html", ip="192.0.2.1"
):
    v2_fields = " 200 fac069 - 209 old.arc" if version == 2 else ""
    return (
        f"{url} {ip} {date} {kind}{v2_fields} {len(block)}\n".encode() + block + b"\n"
    )


def make_filedesc_record(version):
    return make_arc_record(
        "filedesc://old.arc", b"%d 0 Test\nURL\n" % version, version, ip="0.0.0.0"
    )


@pytest.fixture(scope="module")
def crawl(tmp_path_factory):
    folder = tmp_path_factory.mktemp("crawl")
    v1_records = [
        make_arc_record(
            "http://a.example/x y",
            HTTP_HEADERS + FAKE_HEADER_PAYLOAD,
            kind="text/html; charset=x",
        ),
        make_arc_record("http://a.example/empty", HTTP_HEADERS),
        make_arc_record("http://a.example/empty", HTTP_HEADERS),
        make_arc_record(
            "dns:a.example",
            b"192.0.2.1",
            kind="no-type",
            ip="0.0.0.0",
            date="199611041421",
        ),
        make_arc_record("http://a.example/long", HTTP_HEADERS + b"long " * 1_000_000),
    ]
    v2_records = [
        make_arc_record(
            "http://b.example/", HTTP_HEADERS + FAKE_HEADER_PAYLOAD, 2, "19950101000000"
        ),
        b"junk\nmore junk\n",
    ]
    (folder / "part one").mkdir()
    (folder / "part one" / "é 100%.arc").write_bytes(
        b"".join([make_filedesc_record(1), *v1_records])
    )
    (folder / "b.arc.gz").write_bytes(
        b"".join(map(gzip.compress, [make_filedesc_record(2), *v2_records]))
    )
    (folder / "notes.txt").write_text("not an archive")
    return str(folder)


def test_converts_and_deduplicates_crawl(spark, crawl, tmp_path):
    result = convert_arc_folder(spark, crawl, f"{tmp_path}/warc")
    assert sorted(result.files.select("n_records", "n_revisits").collect()) == [
        (2, 0),
        (6, 2),
    ]
    assert [row.error for row in result.damage.collect()] == ["bad header line"]
    rows = read_warc_folder(spark, f"{tmp_path}/warc").collect()
    rows_by_key = {(row.url, row.record_type): row for row in rows}
    assert len({row.record_id for row in rows}) == len(rows) == 10

    original = rows_by_key["http://b.example/", "response"]
    revisit = rows_by_key["http://a.example/x%20y", "revisit"]
    sha1 = base64.b32encode(hashlib.sha1(FAKE_HEADER_PAYLOAD).digest()).decode()
    assert (original.payload, original.date) == (
        FAKE_HEADER_PAYLOAD,
        "1995-01-01T00:00:00Z",
    )
    assert original.payload_digest == revisit.payload_digest == f"sha1:{sha1}"
    assert (revisit.refers_to, revisit.payload) == (original.record_id, b"")
    assert revisit.http_head == HTTP_HEADERS.decode() and revisit.ip == "192.0.2.1"
    assert ("http://a.example/empty", "revisit") in rows_by_key
    assert rows_by_key["http://a.example/long", "response"].payload_bytes == 5_000_000
    dns_record = rows_by_key["dns:a.example", "resource"]
    assert (dns_record.ip, dns_record.content_type, dns_record.date) == (
        None,
        None,
        "1996-11-04T14:21:00Z",
    )


def test_conversion_is_deterministic_and_rejects_existing_output_dir(
    spark, crawl, tmp_path
):
    output_dirs = [tmp_path / "one", tmp_path / "two"]
    for output_dir in output_dirs:
        files_df = convert_arc_folder(
            spark, crawl, str(output_dir), min_revisit_bytes=1
        ).files
        assert sum(row.n_revisits for row in files_df.collect()) == 1
    first_output, second_output = (
        {path.name: path.read_bytes() for path in output_dir.iterdir()}
        for output_dir in output_dirs
    )
    assert first_output == second_output
    with pytest.raises(FileExistsError):
        convert_arc_folder(spark, crawl, str(output_dirs[0]))


def test_handles_empty_input_dir(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert (
        convert_arc_folder(spark, f"{tmp_path}/arc", f"{tmp_path}/warc").files.count()
        == 0
    )
    assert read_warc_folder(spark, f"{tmp_path}/warc").count() == 0


def test_reports_corrupt_records_and_continues_reading():
    valid_record = make_arc_record("http://a.example/", HTTP_HEADERS)
    data = (
        make_arc_record("http://a.example/", HTTP_HEADERS, date="19961399000000")
        + valid_record
        + valid_record[:-9]
    )
    errors = [record.error for record in read_arc_records(io.BytesIO(data))]
    assert errors == ["bad header line", None, "shorter than declared"]
    truncated_stream = gzip.GzipFile(
        fileobj=io.BytesIO(
            gzip.compress(valid_record) + gzip.compress(valid_record)[:30]
        )
    )
    assert [record.error for record in read_arc_records(truncated_stream)] == [
        None,
        "broken compression",
    ]


def test_rejects_warc_record_with_wrong_content_length():
    data = gzip.decompress(serialize_warc_record({"WARC-Type": "resource"}, b"12345"))
    with pytest.raises(ValueError, match="declared length"):
        list(read_warc_records(io.BytesIO(data.replace(b"Length: 5", b"Length: 4"))))
