"""Archives are read back exactly, and are gzip members with well-formed records."""

from __future__ import annotations

import glob
import gzip
import hashlib

from pitwall.llm import jobs, web_archive
from pitwall.llm.tables import SharedTables

SCHEMA = "page_id long, url string, html string, file string"


def odd_pages() -> list[tuple]:
    """Made-up pages with equal, short, empty, null and very long payloads and odd addresses."""
    page = "<html>\r\n\r\n" + "é🎉 text " * 20
    rows = [(i, f"https://www.site{i % 7}.example.com/a/{i}?q={i}", f"{page}{i // 3}", "x") for i in range(200, 260)]
    return rows + [(1, "http://b.com/new\r\nline page", page, "x"), (2, None, page, None), (3, "no scheme", "short", "x"), (4, "HTTP://UP.com", "short", "x"),
                   (5, "http://b.com", None, "x"), (6, "http://b.com", "", "x"), (7, "http://b.com/long", "long é " * 300_000, "x"), (-8, "http://b.com/ü", page, "x"),
                   (9, "http://b.com/tab\there", "WARC/1.1\r\n\r\n" * 30, "x")]


def expected_records(rows: list[tuple]) -> set[tuple]:
    payloads = {r[0]: (r[2] or "").encode() for r in rows}
    found = set()
    for page, payload in payloads.items():
        first = min(p for p in payloads if payloads[p] == payload) if len(payload) >= 100 else page
        found.add((page, len(payload), hashlib.sha256(payload).hexdigest(), "response" if first == page else "revisit", None if first == page else first))
    return found


def test_pages_are_read_back(spark, tmp_path):
    rows = odd_pages()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    found = [tuple(r) for r in jobs.archived_pages(spark, str(tmp_path)).collect()]
    assert len(found) == len(rows) and set(found) == expected_records(rows)


def test_index_finds_wanted_captures_alone(spark, tmp_path):
    rows = odd_pages()
    tables = SharedTables(spark)
    pages = spark.createDataFrame(rows + [(None, "http://b.com", "lost", "x"), rows[0]], SCHEMA)
    archive = web_archive.write_archive(pages, f"{tmp_path}/archive", tables, block_lines=5)
    assert archive.directory.count() > 10
    wanted = spark.createDataFrame([(rows[0][1], 200), (rows[0][1], 201), ("http://nowhere.org", 5), ("http://b.com/long", 7), ("http://b.com/long", 7)], "url string, page_id long")
    found = archive.records(wanted, tables).collect()
    assert sorted(r["page_id"] for r in found) == [7, 200, 200]
    assert {bytes(r["payload"]).decode() for r in found} == {rows[0][2], "long é " * 300_000}
    text = b"".join(gzip.open(path).read() for path in glob.glob(f"{tmp_path}/archive/*.warc.gz"))
    assert text.count(b"WARC/1.1\r\nWARC-Type: ") == len(rows) + 1


def test_keys_put_pages_of_a_host_together():
    assert web_archive.url_key("https://WWW.Example.com:80/A?b#c") == "com,example,www:80)/A?b#c"
    assert web_archive.url_key("http://example.com") == "com,example)"
    assert web_archive.url_key(None) == "" and web_archive.url_key("a b") == "a%20b"


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert jobs.archived_pages(spark, str(tmp_path)).count() == 0
