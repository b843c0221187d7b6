"""Web archives: exact round trips, revisits, and records of other writers."""

from __future__ import annotations

import gzip
import hashlib

from labelkit.llm import jobs, warc
from labelkit.llm.common import stored

PAGE = "page_id long, url string, html string, type string, digest string"


def test_pages_come_back_as_they_were(spark, odd_texts, tmp_path):
    tricky = ["WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc", "ends\r\n\r\n", "ends\r", "\n", "\r\n\r\n\r\n"]
    texts = odd_texts + tricky
    rows = [(i, f"https://example.org/{i} a\nb?x", text, "x", "y") for i, text in enumerate(texts)] + [(None, None, "no id", None, None)]
    warc.write_archives(spark.createDataFrame(rows, PAGE).repartition(3), str(tmp_path / "archives"))
    captures = warc.assemble_captures(stored(warc.read_archives(spark, str(tmp_path / "archives")), "records")).collect()
    found = {bytes(c["metadata"][0]["payload"]): c for c in captures}
    assert len(captures) == len(rows) and len(found) == len(rows)
    for i, text in enumerate(texts):
        capture = found[f"page-id: {i}\r\n".encode()]
        assert bytes(capture["response"]["payload"]) == (text or "").encode()
        assert capture["response"]["url"] == f"https://example.org/{i}%20a%20b?x"
        assert capture["requests"][0]["http_head"].startswith(f"GET /{i}%20a%20b?x HTTP/1.1\r\nHost: example.org")
    assert bytes(found[b""]["response"]["payload"]) == b"no id" and found[b""]["response"]["url"] is None


def test_equal_payloads_refer_to_the_first_page(spark, tmp_path):
    long, short = "é" * 50, "e" * 99
    pages = [(3, long), (2, long), (9, long), (5, short), (4, short), (2, long), (7, None), (None, long)]
    spark.createDataFrame([(i, None, html) for i, html in pages], "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet"))
    found = jobs.page_captures(spark, str(tmp_path)).collect()
    digest = {html: hashlib.sha256((html or "").encode()).hexdigest() for _, html in pages}
    for row in found:
        html = next(html for i, html in pages if i == row["page_id"])
        assert (row["payload_bytes"], row["payload_digest"]) == (len((html or "").encode()), digest[html])
    kinds = sorted((str(r["page_id"]), r["record_type"], r["refers_to"]) for r in found if r["payload_digest"] == digest[long])
    assert kinds[0] == ("2", "response", None)  # one of two rows with the smallest id
    assert [k[:3] for k in kinds[1:]] == [(i, "revisit", 2) for i in ("2", "3", "9", "None")]
    assert sum(r["record_type"] == "response" for r in found) == 4


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert jobs.page_captures(spark, str(tmp_path)).count() == 0


def test_records_of_other_writers(spark, tmp_path):
    """Links in either direction, through a third record, or to a response that is missing."""

    def record(kind, name, *others):
        links = "".join(f"WARC-Concurrent-To: <{o}>\r\n" for o in others)
        return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\n{links}Content-Length: 1\r\n\r\n{name[-1]}\r\n\r\n".encode()

    records = [
        record("warcinfo", "info"), record("response", "r1", "q1"), record("request", "q1"), record("metadata", "m1", "q1"),
        record("metadata", "m2", "r2"), record("request", "q3", "r3"), record("response", "r2"), record("metadata", "m4")]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records[:5])))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[5:]) + record("response", "cut")[:-6]))
    captures = warc.assemble_captures(stored(warc.read_archives(spark, str(tmp_path)), "records")).collect()
    found = {c["capture_id"]: (c["response"] and c["response"]["record_id"],
                               *([r["record_id"] for r in c[part]] for part in ("requests", "metadata"))) for c in captures}
    assert found == {
        "<r1>": ("<r1>", ["<q1>"], ["<m1>"]), "<r2>": ("<r2>", [], ["<m2>"]), "<r3>": (None, ["<q3>"], []), "<m4>": (None, [], ["<m4>"])}
