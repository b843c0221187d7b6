"""Web archives (WARC 1.1): writing pages as records, reading records, assembling captures.

One visit to a page leaves several records: the request, the response and metadata, each with an
id of its own and the ids of the records it was made together with (WARC-Concurrent-To). Archives
may hold them in any order and in different files, so they are joined through these ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.llm.common import join_uneven, stored

RECORDS = ("record_id string, type string, url string, date string, concurrent_to array<string>, refers_to string, "
           "declared_digest string, content_type string, http_head string, payload binary")


def _header(name: str, value: Column | str) -> Column:
    """One header line; null, and so left out, where the value is null."""
    return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n"))


def _urn(uuid: Column) -> Column:
    return F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))


def _record(kind: Column | str, record_id: Column, content_type: str, headers: list[Column], head: Column,
            payload: Column | None = None) -> Column:
    """A whole record but for the two line breaks that end it."""
    length = F.octet_length(head) + (F.lit(0) if payload is None else F.octet_length(payload))
    lines = [_header("WARC-Type", kind), _header("WARC-Record-ID", _urn(record_id)), *headers,
             _header("Content-Type", content_type), _header("Content-Length", length.cast("string"))]
    return F.concat_ws("", F.lit("WARC/1.1\r\n"), *lines, F.lit("\r\n"), head, *([] if payload is None else [payload]))


def write_archives(pages: DataFrame, path: str, smallest_revisit: int = 100) -> None:
    """Write ``page_id``, ``url`` and ``html`` of every page to gzipped archives in the new folder ``path``.

    Each page becomes a request, a response with the html in UTF-8 as payload (null: empty), and
    metadata with its ``page_id``. Where pages have equal payloads of at least ``smallest_revisit``
    bytes, only the one with the smallest ``page_id`` (nulls last; of repeated ids, any one) is
    written in full; the others become revisit records that refer to it. Characters that can't
    stand in a header are written as %20 in a URL; a page without URL has no such header. Other
    columns are ignored; an empty table gives archives without records. Each archive is one gzip stream.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = stored(pages.select(
        F.expr("uuid()").alias("capture"), F.col("page_id").cast("string").alias("page_id"), F.col("page_id").alias("place"),
        F.regexp_replace(F.col("url").cast("string"), "[\\x00-\\x20\\x7f]", "%20").alias("url"),
        html.alias("html"), F.sha2(html, 256).alias("digest")), "pages")
    first = F.min(F.struct(F.col("place").isNull(), "place", "capture", "page_id", "url"))
    copies = stored(rows.where(F.octet_length("html") >= smallest_revisit).groupBy("digest")
                    .agg(first.alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-pages")
    rows = join_uneven(rows, copies, ["digest"])
    revisits = F.col("original").isNotNull() & (F.col("original.capture") != F.col("capture"))

    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    about = [_header("WARC-Target-URI", F.col("url")), _header("WARC-Date", now)]
    together = [_header("WARC-Concurrent-To", _urn(F.col("capture"))), *about]
    target = F.regexp_extract("url", "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^#]*)", 2)
    host = F.regexp_extract("url", "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    request = _record("request", F.expr("uuid()"), "application/http; msgtype=request", together, F.concat_ws(
        "", F.lit("GET "), F.when(target == "", "/").otherwise(F.coalesce(target, F.lit("/"))), F.lit(" HTTP/1.1\r\n"),
        _header("Host", host), F.lit("\r\n")))
    original = [F.when(revisits, line) for line in (
        _header("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        _header("WARC-Refers-To", _urn(F.col("original.capture"))), _header("WARC-Refers-To-Target-URI", F.col("original.url")))]
    response = _record(
        F.when(revisits, "revisit").otherwise("response"), F.col("capture"), "application/http; msgtype=response",
        [*about, _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")), *original],
        F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                 _header("Content-Length", F.octet_length("html").cast("string")), F.lit("\r\n")),
        F.when(revisits, "").otherwise(F.col("html")))
    metadata = _record("metadata", F.expr("uuid()"), "application/warc-fields", together, F.concat_ws(
        "", _header("page-id", F.col("page_id")), F.when(revisits, _header("original-page-id", F.col("original.page_id")))))
    end = "\r\n\r\n"
    rows.select(F.concat_ws(end, request, response, metadata)).write.option("lineSep", end).option("compression", "gzip").text(path)


def _parse(lines: Iterator[bytes]) -> Iterator[dict]:
    """Records of one archive, from its lines. A record cut off at the archive's end is left out."""
    for line in lines:
        if not line.startswith(b"WARC/"):
            continue
        fields: dict[str, list[str]] = {}
        for line in lines:
            if line in (b"\r", b""):
                break
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields.setdefault(name.strip().lower(), []).append(value.strip())
        length, got, parts = int(fields.get("content-length", ["0"])[0]), 0, []
        while got < length and (line := next(lines, None)) is not None:
            parts.append(line)
            got += len(line) + 1
        if got < length:
            return
        block, head = (b"\n".join(parts) + b"\n")[:length], None
        one = {name: values[0] for name, values in fields.items()}
        if one.get("content-type", "").startswith("application/http"):
            head, _, block = block.partition(b"\r\n\r\n")
        yield {
            "record_id": one.get("warc-record-id"), "type": one.get("warc-type"), "url": one.get("warc-target-uri"),
            "date": one.get("warc-date"), "concurrent_to": fields.get("warc-concurrent-to", []),
            "refers_to": one.get("warc-refers-to"), "declared_digest": one.get("warc-payload-digest"),
            "content_type": one.get("content-type"), "http_head": head and head.decode("utf-8", "replace"), "payload": block,
        }


def read_archives(spark: SparkSession, path: str, batch_bytes: int = 8_000_000) -> DataFrame:
    """All records of the gzipped archives in a folder, with the columns of ``RECORDS``.

    Spark reads a gzipped file in one task and in order, so records are put together line by line
    and a task holds a few of them at a time, however large its archive is. ``payload`` is what
    follows the HTTP head (``http_head``), or the whole block where there is none.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("archive"), F.col("value").cast("binary").alias("line"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = pa.string()
        schema = pa.schema([(n, text) for n in ("record_id", "type", "url", "date")] + [
            ("concurrent_to", pa.list_(text)), ("refers_to", text), ("declared_digest", text), ("content_type", text),
            ("http_head", text), ("payload", pa.binary())])
        rows = (pair for batch in batches for pair in zip(batch[0].to_pylist(), (line.as_py() for line in batch[1])))
        records, size = [], 0
        for _, archive in groupby(rows, key=lambda pair: pair[0]):
            for record in _parse(line for _, line in archive):
                records.append(record)
                size += len(record["payload"]) + 1000
                if size > batch_bytes:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, size = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    return lines.mapInArrow(run, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id``, ``response`` (a response or revisit record), and arrays of
    the ``requests`` and ``metadata`` made with it, each with all columns of ``records``.

    Records belong together if one names the other as concurrent, in either direction, or if both
    name the same third one. Requests and metadata whose response is missing form a capture with
    a null ``response``; they may also name nothing. Records of other types are left out.
    ``records`` should be stored, as it is read several times, and needs ``record_id``, ``type`` and
    ``concurrent_to``.
    """
    whole, responds = F.struct(*records.columns), F.col("type").isin("response", "revisit")
    others = F.col("type").isin("request", "metadata")
    named = records.where(responds | others).select("record_id", responds.alias("responds"), F.explode("concurrent_to").alias("other"))
    links = named.select(F.when(F.col("responds"), F.col("other")).otherwise(F.col("record_id")).alias("record_id"),
                         F.when(F.col("responds"), F.col("record_id")).otherwise(F.col("other")).alias("capture_id"))
    links = links.groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))
    further = links.select(F.col("record_id").alias("capture_id"), F.col("capture_id").alias("further"))
    links = links.join(further, "capture_id", "left").select("record_id", F.coalesce("further", "capture_id").alias("capture_id"))

    around = records.where(others).select("record_id", "type", whole.alias("record")).join(links, "record_id", "left")
    around = around.groupBy(F.coalesce("capture_id", "record_id").alias("capture_id")).agg(*(
        F.array_sort(F.collect_list(F.when(F.col("type") == kind, F.col("record")))).alias(name)
        for kind, name in (("request", "requests"), ("metadata", "metadata"))))
    responses = records.where(responds).select(F.col("record_id").alias("capture_id"), whole.alias("response"))
    return responses.join(around, "capture_id", "full_outer").select("capture_id", "response", *(
        F.coalesce(name, F.array()).alias(name) for name in ("requests", "metadata")))
