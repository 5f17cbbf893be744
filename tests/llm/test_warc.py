import hashlib

from pyspark.sql import functions as F

from medlake.llm import warc


def test_every_payload_comes_back(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "READ", 4096)  # so that records span several reads
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 90
    pages = [(i, f"http://x/{i}", f"<html>{i}</html>\n" * i, "k") for i in range(60)]
    pages += [(100, "http://x/a b\n", long, "k"), (101, None, long, "k"), (102, "u", long, "k"), (103, "u", None, "k"),
              (104, "u", "", "k"), (105, "u", "short", "k"), (106, "u", "short", "k"), (107, "u", "x" * 50_000, "k"),
              (None, "u", long, "k"), (107, "u", "x" * 50_000, "k")]
    path = f"file://{tmp_path}/archives"
    warc.write_archives(table(pages, "page_id long, url string, html string, digest string"), path)
    index = warc.index_archives(spark, path)
    rows = index.collect()
    html = {p: (h or "").encode() for p, _, h, _ in pages}
    assert len(rows) == len(pages)
    revisits = {r.page_id: r.refers_to for r in rows if r.record_type == "revisit"}
    assert revisits == {100: 102, 101: 102, None: 102}
    for r in rows:
        assert r.payload_digest == hashlib.sha1(html[r.page_id]).hexdigest() and r.payload_bytes == len(html[r.page_id])
        assert not set(r.url or "") & set(" \n")
    got = warc.read_payloads(index.where("record_type = 'response'")).collect()
    assert sorted((r.page_id, bytes(r.payload)) for r in got) == sorted(
        (p, html[p]) for p, *_ in pages if p not in revisits)
    few = warc.read_payloads(index.where(F.col("page_id").isin(3, 50))).collect()
    assert {r.page_id: bytes(r.payload) for r in few} == {3: html[3], 50: html[50]}


def test_no_pages(spark, table, tmp_path):
    path = f"file://{tmp_path}/none"
    warc.write_archives(table([], "page_id long, url string, html string"), path)
    assert warc.read_payloads(warc.index_archives(spark, path)).collect() == []


def test_report_of_a_page_table(spark, odd):
    rows = warc.archived_pages(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/pages.parquet").count()
