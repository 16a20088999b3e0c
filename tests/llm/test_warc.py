import gzip

import pytest

from runtally.frames import create_local_dataframe
from runtally.llm import warc
from runtally.llm.queries import archived_pages, read_archive_pages
from runtally.llm.warc import assemble_captures, read_records
from runtally.llm.warc_writer import write_archives
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import assert_matches_reference_sql, sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def write_pages(spark, source_dir, rows):
    with_clashing_columns(
        create_local_dataframe(spark, rows, PAGES_SCHEMA)
    ).write.parquet(str(source_dir / "pages.parquet"))
    return str(source_dir)


def make_warc_record(record_type, record_id, *concurrent_ids, block=b""):
    headers = [
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n <{record_id}>",
        f"Content-Length: {len(block)}",
    ]
    headers += [
        f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    return "\r\n".join(["WARC/1.0", *headers, "", ""]).encode() + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip(spark, tmp_path):
    # This page's content mimics a WARC record boundary.
    fake_boundary = (
        "\ufeff\r\n\r\n" + make_warc_record("response", "fake", block=b"x").decode()
    )
    htmls = [
        None,
        "",
        fake_boundary,
        *["é" * 500] * 3,
        *["x" * 999] * 2,
        "y" * 3_000_000,
        "y" * 3_000_000,
    ]
    urls = [None, "", "http://a/\r\nContent-Length: 0", "http://é/ x"] * 3
    rows = [(n - 4, url, html) for n, (url, html) in enumerate(zip(urls, htmls))]
    source = write_pages(spark, tmp_path, rows)
    assert_matches_reference_sql(
        archived_pages(spark, source, str(tmp_path / "warc")), archived_pages, source
    )
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "warc").rglob("part-*")
    )
    assert (
        archive_bytes.count(b"WARC-Type: revisit\r\n") == 3
        and archive_bytes.count("é".encode() * 500) == 1
    )


def test_handles_duplicate_rows_and_null_ids(spark, tmp_path):
    html = "x" * 1000
    source = write_pages(
        spark, tmp_path, [(1, "u", html), (1, "u", html), (None, "u", html)]
    )
    result = archived_pages(spark, source).drop("payload_digest")
    assert sorted_rows(result) == [
        (None, 1000, "revisit", 1),
        (1, 1000, "response", None),
    ]


def test_empty_input_returns_no_pages(spark, tmp_path):
    assert archived_pages(spark, write_pages(spark, tmp_path, [])).isEmpty()


def test_assembles_captures_across_files_and_link_directions(spark, tmp_path):
    plain_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("request", "q1"),
        make_warc_record("metadata", "m2", "r2", "r1"),
    ]
    gzip_records = [
        make_warc_record("response", "r1", "q1", block=b"one"),
        make_warc_record("metadata", "m1", "q1"),
    ]
    gzip_records += [
        make_warc_record("revisit", "r2"),
        make_warc_record("revisit", "r2"),
        make_warc_record("request", "lost", "gone"),
    ]
    # Deliberately corrupt the files with invalid lines and a truncated record.
    (tmp_path / "a.warc").write_bytes(
        plain_records[0] + b"stray\r\nlines\r\n" + b"".join(plain_records[1:])
    )
    truncated_record = gzip.compress(
        make_warc_record("response", "cut", block=b"12345")[:-7]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records)) + truncated_record
    )

    records = with_clashing_columns(read_records(spark, str(tmp_path)))
    assert records.filter("record_type = 'damaged'").count() == 2
    captures = assemble_captures(records)
    result = captures.select(
        "capture_id", "response.payload", "requests.record_id", "metadata.record_id"
    )
    assert sorted_rows(result) == [
        ("<lost>", None, ["<lost>"], []),
        ("<r1>", b"one", ["<q1>"], ["<m1>", "<m2>"]),
        ("<r2>", b"", [], []),
    ]


def test_reference_chains_resolve_to_nearest_response(spark):
    rows = [("r1", "response", []), ("r2", "response", ["q"]), ("q", "request", [])]
    rows += [
        ("m1", "metadata", ["r1", "m5"]),
        *[(f"m{n}", "metadata", [f"m{n - 1}"]) for n in range(2, 6)],
    ]
    rows += [("n2", "metadata", ["q"]), ("nearer", "metadata", ["m3", "n2"])]
    rows += [
        ("tied", "metadata", ["n2", "m2"]),
        ("x", "metadata", ["y"]),
        ("y", "metadata", ["x"]),
    ]
    records = create_local_dataframe(
        spark, rows, "record_id string, record_type string, concurrent_to array<string>"
    )
    assert sorted_rows(
        assemble_captures(records).select("capture_id", "metadata.record_id")
    ) == [
        ("r1", ["m1", "m2", "m3", "m4", "m5", "tied"]),
        ("r2", ["n2", "nearer"]),
        ("x", ["x"]),
        ("y", ["y"]),
    ]


def test_files_respect_size_limit_and_truncated_archive_raises(spark, tmp_path):
    rows = [
        (n, "http://a/", generate_text(n, (5, 900, 5, 5, 20_000)[n % 5]))
        for n in range(40)
    ]
    archive_dir = tmp_path / "warc"
    write_archives(
        create_local_dataframe(spark, rows, PAGES_SCHEMA).coalesce(1),
        str(archive_dir),
        None,
        1000,
        160,
        100_000,
    )
    contents = {
        path: gzip.decompress(path.read_bytes()) for path in archive_dir.rglob("part-*")
    }
    page_counts = {
        path: content.count(b"WARC-Type: response")
        for path, content in contents.items()
    }
    assert sum(page_counts.values()) == 40 and len(page_counts) < 20
    assert all(
        len(content) <= 100_000 or page_counts[path] == 1
        for path, content in contents.items()
    )

    # Deliberately truncate a copy of an archive to half its size.
    archive_bytes = max(page_counts, key=page_counts.get).read_bytes()
    (archive_dir / "cut.warc.gz").write_bytes(archive_bytes[: len(archive_bytes) // 2])
    with pytest.raises(Exception, match="cut.warc.gz is damaged"):
        read_archive_pages(spark, str(archive_dir))


def test_invalid_content_length_is_marked_damaged_and_memory_error_propagates(
    monkeypatch,
):
    # Deliberately corrupt the Content-Length header.
    corrupt_record = gzip.compress(
        make_warc_record("response", "r").replace(b"Length: 0", b"Length: " + b"9" * 30)
    )
    assert [row[1] for row in warc._parse_records(corrupt_record)] == ["damaged"]

    def raise_memory_error(*_):
        raise MemoryError

    monkeypatch.setattr(warc, "_read_block", raise_memory_error)
    with pytest.raises(MemoryError):
        list(warc._parse_records(make_warc_record("response", "r")))
