import hashlib
import os

from tollgate.llm import jobs, warc


def test_archives_read_back_as_written(spark, tmp_path, monkeypatch):
    page = "<p>some page that is long enough to be worth a revisit record, with Content-Length: 3 inside</p>\r\n\r\n"
    pages = [(5, "http://a/", page), (3, "http://b/\r\nX: y", page), (9, None, page), (4, "u", None), (6, "u", ""), (7, "u", "short"), (8, "u", "short"), (None, "v", page + "é" * 900_000)]
    pages += [(100 + i, "http://c/", f"<html><body>{i} {'text ' * (i % 50)}</body></html>") for i in range(400)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    monkeypatch.setattr(warc, "TRAINING_BYTES", 20_000)
    assert warc.write_archives(warc.with_revisits(table), f"file://{tmp_path}") == len(pages)
    found = {r["record_id"]: r for r in warc.read_archives(spark, f"file://{tmp_path}").collect()}
    assert len(found) == len(pages)
    for key, url, html in pages:
        row, payload = found[None if key is None else str(key)], (html or "").encode()
        revisit = key in (5, 9)
        assert (row["record_type"], row["refers_to"]) == (("revisit", "3") if revisit else ("response", None))
        assert row["payload_bytes"] == len(payload) and row["digest"] == hashlib.sha256(payload).hexdigest()
        assert row["payload"] is None if revisit else bytes(row["payload"]) == payload
        assert row["url"] == (url.replace("\r\n", "%0D%0A") if url else None)
    files = [f.read_bytes() for f in tmp_path.glob("part-*.warc.zst")]
    assert files and all(f[:4] == warc.DICTIONARY_FRAME.to_bytes(4, "little") for f in files)


def test_an_empty_table_has_no_archives(spark, tmp_path):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.write_archives(warc.with_revisits(table), f"file://{tmp_path}") == 0
    assert warc.read_archives(spark, f"file://{tmp_path}").count() == 0


def test_whole_tables(spark, tables):
    pages = [tuple(r) for r in spark.read.parquet(os.path.join(tables, "pages.parquet")).select("page_id", "html").collect()]
    first = {}
    for key, html in sorted(pages):
        first.setdefault(html or "", key)
    expected = {}
    for key, html in pages:
        payload = (html or "").encode()
        same = first[html or ""] if len(payload) >= 100 else key
        expected[key] = (len(payload), hashlib.sha256(payload).hexdigest(), "response" if same == key else "revisit", None if same == key else same)
    assert {r[0]: tuple(r[1:]) for r in jobs.archived_pages(spark, tables).collect()} == expected
