import gzip
import hashlib
import zlib

import pytest

from playtrail.llm.warc import archive_pages, read_pages, run_archive_pages
from playtrail.llm.warc_files import normalise_archives, read_index, read_records
from tests.llm.corpora import with_conflicting_columns, write_table
from tests.support import make_df, sort_nulls_last, rows

PAGE_COLUMNS = {"page_id": "bigint", "url": "string", "html": "string"}


def make_resource_record(record_id, block):
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:{record_id}\r\n"
    )
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


# Includes a binary block that spans multiple reads and a block that is itself a WARC record.
BLOCKS = [b"", bytes(range(256)) * 9000, make_resource_record(9, b"inner"), b"\r\n\r\n"]
RECORDS = [
    make_resource_record(record_id, block) for record_id, block in enumerate(BLOCKS)
]
STREAM = b"".join(RECORDS)


def normalised(spark, tmp_path, **files):
    (tmp_path / "in put").mkdir(exist_ok=True)
    for name, content in files.items():
        (tmp_path / "in put" / f"{name}.warc.gz").write_bytes(content)
    return normalise_archives(
        spark, str(tmp_path / "in put"), str(tmp_path / "out put")
    )


@pytest.mark.parametrize(
    "cut", [0, 30], ids=["one member", "members cut inside a record"]
)
def test_each_record_becomes_an_indexed_gzip_member(spark, tmp_path, cut):
    compressed = b"".join(
        gzip.compress(part) for part in (STREAM[:cut], STREAM[cut:]) if part
    )
    for _ in range(2):
        assert rows(
            normalised(spark, tmp_path, crawl=compressed), "records", "fault"
        ) == [(4, None)]
    archive, _ = sorted((tmp_path / "out put").iterdir())
    index = read_index(spark, str(archive.parent))
    content = archive.read_bytes()
    members = [
        content[offset : offset + size]
        for offset, size in rows(index, "offset", "length")
    ]
    assert b"".join(members) == content
    assert [zlib.decompress(member, 31) for member in members] == RECORDS
    assert rows(read_records(index.filter("url = 'urn:2'")), "payload") == [
        (BLOCKS[2],)
    ]


def test_corrupt_files_are_reported_and_produce_no_output(spark, tmp_path):
    # All files except the first are intentionally corrupt.
    report = normalised(
        spark,
        tmp_path,
        sound=gzip.compress(STREAM),
        cut_stream=gzip.compress(STREAM)[:-20],
        cut_record=gzip.compress(STREAM[:-3]),
        cut_header=gzip.compress(STREAM[:20]),
        no_length=gzip.compress(b"WARC/1.0\r\n\r\n"),
        no_warc=gzip.compress(b"hello"),
        no_gzip=STREAM,
    )
    assert (
        rows(report.selectExpr("records", "fault IS NULL"))
        == [(4, True)] + [(None, False)] * 6
    )
    assert [file.name[:5] for file in (tmp_path / "out put").iterdir()] == ["sound"] * 2


def test_report_distinguishes_response_and_revisit_records(spark, tmp_path):
    large, small = "é" * 50, "x" * 99
    pages = [
        (5, large, 3),
        (3, large, None),
        (3, large, None),
        (None, large, 3),
        (10, large, 3),
    ]
    pages += [(1, small, None), (2, small, None), (-6, None, None), (7, "", None)]
    input_dir = write_table(
        tmp_path, "pages", PAGE_COLUMNS, [(n, None, h) for n, h, _ in pages]
    )
    expected = []
    for page_id, html, original_id in pages:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        digest = hashlib.sha256(payload).hexdigest()
        expected.append((page_id, len(payload), digest, record_type, original_id, None))
    report = run_archive_pages(spark, input_dir)
    assert rows(report) == sort_nulls_last(expected)
    assert dict(report.dtypes)["payload_bytes"] == "bigint"


def test_pages_round_trip(spark, tmp_path):
    texts = [
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        "\x00😀",
        "<p>long</p>" * 600_000,
    ]
    pages = [
        (n, f"https://example.org/é {n}\r\nX: y", text) for n, text in enumerate(texts)
    ]
    archive_pages(
        with_conflicting_columns(make_df(spark, PAGE_COLUMNS, pages)), str(tmp_path)
    )
    assert rows(read_pages(spark, str(tmp_path)), "page_id", "url", "html") == [
        (n, f"https://example.org/é%20{n}%0D%0AX:%20y", text)
        for n, text in enumerate(texts)
    ]


def test_empty_table_produces_empty_archive(spark, tmp_path):
    assert (
        rows(run_archive_pages(spark, write_table(tmp_path, "pages", PAGE_COLUMNS, [])))
        == []
    )
