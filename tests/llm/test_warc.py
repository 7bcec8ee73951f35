import base64
import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests.compare import row_counter
from tests.frames import create_df
from tests.llm.corpora import generate_text, read_table_rows, with_conflicting_columns
from tidemark.llm.__main__ import main
from tidemark.llm.capture_index import to_surt_key
from tidemark.llm.jobs import web_archive
from tidemark.llm.staging import stage_and_measure
from tidemark.llm.warc import read_archive, write_archive

HOSTS = [
    "example.org",
    "www.example.org",
    "blog.example.org",
    "example.org:8080",
    "examples.org",
    "example.com",
]
SITE_PAGES = [
    (n, f"http://{HOSTS[n % 6]}/{'hot' if n % 5 < 2 else n}", f"<p>{n % 200}</p>")
    for n in range(600)
]


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "page_id BIGINT, url STRING, html STRING")
    )


def lookup_page_ids(spark, path, *urls, match="exact"):
    records_df = read_archive(
        create_df(spark, zip(urls), "url STRING"), str(path), match=match
    )
    return sorted(row.page_id for row in records_df.collect())


def expected_records(rows, min_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = min(
            (
                other_id
                for other_id, _, other_html in rows
                if (other_html or "") == (html or "") and other_id is not None
            ),
            default=page_id,
        )
        type_and_ref = (
            ("revisit", original_id)
            if original_id != page_id and len(payload) >= min_bytes
            else ("response", None)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


def summary(records_df):
    return row_counter(
        records_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Write an archive with many small files, index shards and blocks. Some URLs have captures in several of them."""
    session = spark.newSession()
    path = tmp_path_factory.mktemp("site") / "archive"
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_archive(
        pages(session, SITE_PAGES), str(path), max_file_bytes=9000, lines_per_block=7
    )
    return path


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://user@www.Example.org:443/A?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://blog.example.org:8080", "org,example,blog:8080)/"),
        ("example.org/ü b\r\n", "org,example)/%c3%bc%20b%0d%0a"),
        ("http://[::1]/x", "[::1])/x"),
    ],
)
def test_to_surt_key_canonicalizes_urls(url, key):
    assert to_surt_key(url) == key


def test_read_archive_returns_each_page_once(spark, site):
    assert summary(read_archive(pages(spark, SITE_PAGES), str(site))) == Counter(
        expected_records(SITE_PAGES)
    )
    assert (
        len(list(site.glob("*.warc.gz"))) > 8
        and len(list(site.glob("index/*.idx"))) > 1
    )


@pytest.mark.parametrize(
    ("match", "urls", "wanted"),
    [
        (
            "exact",
            ["https://EXAMPLE.org/hot#x", "example.org/none", "zzz.zz"],
            lambda n: n % 6 < 2 and n % 5 < 2,
        ),
        (
            "prefix",
            ["example.com/1", "example.com/11"],
            lambda n: n % 6 == 5 and n % 5 >= 2 and str(n)[0] == "1",
        ),
        ("host", ["example.org"], lambda n: n % 6 < 2),
        ("domain", ["example.org", "blog.example.org"], lambda n: n % 6 < 4),
    ],
)
def test_lookup_by_match_type(spark, site, match, urls, wanted):
    assert lookup_page_ids(spark, site, *urls, match=match) == list(
        filter(wanted, range(600))
    )


def test_lookup_reads_only_matching_block_and_record(spark, tmp_path):
    rows = [(n, f"http://example.org/{n:03}", generate_text(n, 50)) for n in range(100)]
    write_archive(pages(spark, rows), f"{tmp_path}/a", lines_per_block=5)
    (cdx_file,), (idx_file,) = tmp_path.glob("a/index/*.cdx.gz"), tmp_path.glob(
        "a/index/*.idx"
    )
    _, warc_name, *record_range = (
        gzip.decompress(cdx_file.read_bytes()).decode().splitlines()[42].split()
    )
    required_ranges = {
        warc_name: record_range,
        cdx_file.name: idx_file.read_text().splitlines()[42 // 5].split()[1:],
    }
    # Deliberately corrupt every byte outside the ranges the lookup needs.
    for file in tmp_path.rglob("*.gz"):
        content, (offset, length) = file.read_bytes(), map(
            int, required_ranges.get(file.name, (0, 0))
        )
        file.write_bytes(
            (b"x" * offset + content[offset : offset + length]).ljust(
                len(content), b"x"
            )
        )
    assert lookup_page_ids(spark, tmp_path / "a", "example.org/042") == [42]


def test_output_files_are_standard_warc(spark, tmp_path):
    rows = [
        (1, "http://example.org/a", "<p>é</p>"),
        (2, "http://example.org/b", "<p>é</p>"),
    ]
    write_archive(
        pages(spark, rows),
        f"{tmp_path}/a",
        captured_at=datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC),
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("a/*.warc.gz")
    )
    records = {}
    while content:
        header, _, content = content.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert (version, content[length : length + 4]) == ("WARC/1.1", b"\r\n\r\n")
        records[fields["WARC-Type"]], content = (fields, content[:length]), content[
            length + 4 :
        ]
    (response, response_block), (revisit, revisit_block) = (
        records["response"],
        records["revisit"],
    )
    assert (
        response_block == revisit_block + "<p>é</p>".encode()
        and response["WARC-Date"] == "2024-05-06T07:08:09Z"
    )
    assert (revisit["WARC-Refers-To"], revisit["WARC-Refers-To-Target-URI"]) == (
        response["WARC-Record-ID"],
        rows[0][1],
    )


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_edge_case_rows_round_trip(spark, as_if_large, tmp_path, min_bytes):
    injected_header = "\r\n\r\nWARC/1.1\r\nWARC-Type: made-up\r\n\r\n"
    rows = [
        (None, "a", "no id"),
        (None, "a", injected_header),
        (-1, None, None),
        (2, "", ""),
        (3, injected_header, injected_header),
    ]
    rows += [
        (4, "b", "twice"),
        (4, "b", "twice"),
        (5, "ü" * 5000, generate_text(0, 300_000)),
    ]
    write_archive(pages(spark, rows), f"{tmp_path}/a", min_revisit_bytes=min_bytes)
    records_df = read_archive(pages(spark, rows), f"{tmp_path}/a")
    assert summary(records_df) == Counter(expected_records(rows, min_bytes))
    payloads_df = records_df.filter("record_type = 'response'").selectExpr(
        "string(payload)"
    )
    assert set(row_counter(payloads_df)) == {(html or "",) for _, _, html in rows}


def test_orphaned_files_from_failed_attempt_do_not_duplicate_records(
    spark, tmp_path, monkeypatch
):
    def stage_after_failed_attempt(captures_df, **metrics):
        captures_df.collect()
        # Simulate an orphaned file: a retried task can split its output into files differently.
        Path(next(tmp_path.glob("_draft-*")), "part-0000000-stray.warc.gz").write_bytes(
            gzip.compress(b"WARC/1.1")
        )
        return stage_and_measure(captures_df, **metrics)

    monkeypatch.setattr(
        "tidemark.llm.warc.stage_and_measure", stage_after_failed_attempt
    )
    write_archive(pages(spark, SITE_PAGES[:9]), f"{tmp_path}/a")
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(b"WARC/1.1")
            for file in tmp_path.glob("a/*.warc.gz")
        )
        == 9
    )


def test_lookup_in_empty_archive_returns_no_rows(spark, tmp_path):
    write_archive(pages(spark, []), f"{tmp_path}/a")
    assert lookup_page_ids(spark, tmp_path / "a", "example.org") == []


def test_web_archive_job_returns_expected_records(spark, data_dir):
    rows = read_table_rows(spark, data_dir, "pages", "page_id", "url", "html")
    assert row_counter(web_archive(spark, data_dir)) == Counter(expected_records(rows))


def test_cli_writes_report_and_archive(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("tidemark.llm.__main__.get_session", lambda: spark)
    main(
        [
            "web_archive",
            data_dir,
            f"{tmp_path}/report",
            "--output",
            f"{tmp_path}/archive",
        ]
    )
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert row_counter(report_df, "page_id") == Counter(
        read_table_rows(spark, data_dir, "pages", "page_id")
    )
    assert list(tmp_path.glob("archive/*.warc.gz"))
