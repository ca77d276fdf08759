"""Tests for WARC round trips, file format, deterministic output and the commit protocol."""

import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from loadloom.llm.warc import read_warc, write_warc
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import create_df, values

SMALL_FILE_OPTIONS = {"file_bytes": 8000, "shard_bytes": 60_000}


def make_pages_df(spark, rows: list[tuple]):
    return add_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )


def read_archives(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in folder.iterdir() if path.is_file()}


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Inject a fake record and header to check that neither is parsed as WARC structure.
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (1, None, None),
        (2, "", ""),
        (-3, "http://a.example/é", fake_record + "😀\0"),
    ]
    rows += [
        (None, "http://b.example", "x" * 2000),
        (4, "http://c.example", generate_text(0, 50_000)),
    ]
    rows += [(5, "u", "twice")] * 2 + [(6, "a b\r\nPage-ID: 7", "x" * 2000)]
    write_warc(make_pages_df(spark, rows), str(tmp_path / "a b"), **SMALL_FILE_OPTIONS)
    records = read_warc(spark, str(tmp_path / "a b")).collect()
    rows[-1] = (6, "a%20b%0D%0APage-ID:%207", "x" * 2000)
    expected = [(page_id, url, (html or "").encode()) for page_id, url, html in rows]
    actual = [(row.page_id, row.url, row.payload) for row in records]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    for row in records:
        assert row.payload_digest == hashlib.sha1(row.payload).hexdigest()
        assert (row.record_type, row.payload_bytes) == ("response", len(row.payload))


def test_large_duplicate_payloads_become_revisits_of_last_page(
    spark, tmp_path, as_on_a_cluster
):
    large_html, small_html = "é" * 500, "e" * 999
    rows = [(n, "u", large_html if n % 3 else small_html) for n in range(600)] + [
        (599, "u", large_html)
    ]
    write_warc(
        make_pages_df(spark, rows).repartition(4), str(tmp_path), **SMALL_FILE_OPTIONS
    )
    columns = "page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"
    assert values(read_warc(spark, str(tmp_path)), *columns) == [
        (
            n,
            *(
                ("revisit", 599)
                if html == large_html and n != 599
                else ("response", None)
            ),
            len(html.encode()),
            hashlib.sha1(html.encode()).hexdigest(),
        )
        for n, _, html in rows
    ]
    content = b"".join(map(gzip.decompress, read_archives(tmp_path).values()))
    (original_record_id,) = set(re.findall(rb"WARC-Refers-To: (\S+)", content))
    assert b"WARC-Type: response\r\nWARC-Record-ID: " + original_record_id in content


def test_files_are_sorted_size_limited_and_deterministic(spark, tmp_path):
    pages_df = make_pages_df(
        spark,
        [(n * n, f"http://example.org/{n}", generate_text(n, 80)) for n in range(250)],
    )
    manifest = sorted(
        write_warc(pages_df, str(tmp_path / "first"), **SMALL_FILE_OPTIONS).collect()
    )
    write_warc(pages_df.repartition(7), str(tmp_path / "second"), **SMALL_FILE_OPTIONS)
    files = read_archives(tmp_path / "first")
    assert files == read_archives(tmp_path / "second")
    assert [row.name for row in manifest] == sorted(files)
    assert 1 < len({name.split("-")[1] for name in files}) < len(files)

    all_page_ids = []
    for row in manifest:
        content = files[row.name]
        assert (len(content), hashlib.sha256(content).hexdigest()) == (
            row.bytes,
            row.sha256,
        )
        assert len(content) <= SMALL_FILE_OPTIONS["file_bytes"]
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        page_ids = list(
            map(int, re.findall(rb"\nPage-ID: (\d+)", gzip.decompress(content)))
        )
        assert (len(page_ids), page_ids[0], page_ids[-1]) == (
            row.records,
            row.first_id,
            row.last_id,
        )
        all_page_ids += page_ids
    assert all_page_ids == [n * n for n in range(250)]


def test_read_requires_committed_and_uncorrupted_archive(spark, tmp_path):
    path = str(tmp_path)
    pages_df = make_pages_df(spark, [(1, "u", "some text")])
    write_warc(pages_df, path)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, path)

    # Remove the _SUCCESS marker to simulate a run that failed before committing.
    next(tmp_path.glob("manifests/*/_SUCCESS")).unlink()
    with pytest.raises(FileNotFoundError):
        read_warc(spark, path)
    (tmp_path / "pages-00009-00000.warc.gz").write_bytes(b"left over")
    warc_file = tmp_path / write_warc(pages_df, path).first().name
    assert values(read_warc(spark, path), "page_id") == [(1,)]

    # Deliberately corrupt the file to trigger a digest mismatch.
    warc_file.write_bytes(
        gzip.compress(gzip.decompress(warc_file.read_bytes()).replace(b"some", b"same"))
    )
    with pytest.raises(PythonException, match="fails its digest"):
        read_warc(spark, path).collect()


def test_handles_empty_input(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()
