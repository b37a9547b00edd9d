"""Write web pages to WARC archives and put their records together again.

A payload that several pages share is stored once, in the record of the page with the smallest id; the
others get revisit records that refer to it. Long HTTP messages are cut into segments, which may lie in
different files: a response record and its continuations. Payloads travel in chunked transfer framing.
Every chunk ends before it could spell the line that starts a record, so Spark can cut archives into
records by that line alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .batches import read_corpus

VERSION = "WARC/1.1"
#: Shorter payloads are stored again rather than referred to.
LEAST_SHARED = 100
#: Characters in a chunk and in a segment at most.
CHUNK = 16_384
SEGMENT = 65_536

_CRLF = "\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def _text(*parts: str | Column) -> Column:
    return F.concat(*(F.lit(x) if isinstance(x, str) else x.cast("string") for x in parts))


def _pieces(text: Column, size: int) -> Column:
    """``text`` in pieces of ``size`` characters."""
    places = F.sequence(F.lit(0), F.floor(F.greatest(F.length(text) - 1, F.lit(0)) / size).cast("int"))
    return F.transform(places, lambda i: F.substring(text, i * size + 1, F.lit(size)))


def _chunked(payload: Column) -> Column:
    parts = F.flatten(F.transform(_pieces(payload, CHUNK), lambda x: F.split(x, r"(?<=WARC/1)(?=\.1)")))
    chunks = F.transform(F.filter(parts, lambda x: x != ""), lambda x: _text(F.hex(F.octet_length(x)), _CRLF, x, _CRLF))
    return _text(F.array_join(chunks, ""), "0", _CRLF, _CRLF)


def write_archive(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files in the new folder ``path``.

    A null page is empty. A page without an id is stored in full, as are rows that repeat the smallest id of
    their payload.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumns({"size": F.octet_length("html"), "digest": F.sha2(F.col("html").cast("binary"), 256)})
    shared = pages.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
    pages = pages.join(shared.hint("merge"), "digest", "left")
    revisits = F.coalesce(F.col("first") < F.col("page_id"), F.lit(False))

    def name(page: str) -> Column:
        return _text("<urn:page:", F.coalesce(F.col(page).cast("string"), F.lit("")), ":", F.col("digest"), ">")

    block = F.when(revisits, _text(_HTTP, "Content-Length: ", F.col("size"), _CRLF, _CRLF)).otherwise(
        _text(_HTTP, "Transfer-Encoding: chunked", _CRLF, _CRLF, _chunked(F.col("html"))))
    url = F.replace(F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20"), F.lit(VERSION), F.lit("WARC%2F1.1"))
    records = pages.select(name("page_id").alias("id"), name("first").alias("shared"), revisits.alias("revisits"),
                           url.alias("url"), "digest", block.alias("block"))
    records = records.select("*", F.octet_length("block").alias("total"), F.posexplode(_pieces(F.col("block"), SEGMENT)),
                             F.ceil(F.length("block") / SEGMENT).alias("segments"))
    continues = F.col("pos") > 0
    kind = F.when(continues, "continuation").when(F.col("revisits"), "revisit").otherwise("response")
    lines = {
        "WARC-Type": kind,
        "WARC-Record-ID": F.when(continues, F.replace("id", F.lit(">"), _text(":", F.col("pos"), ">"))).otherwise(F.col("id")),
        "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.when(~continues, _text("sha256:", F.col("digest"))),
        "WARC-Refers-To": F.when(F.col("revisits"), F.col("shared")),
        "WARC-Profile": F.when(F.col("revisits"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Segment-Number": F.when(F.col("segments") > 1, F.col("pos") + 1),
        "WARC-Segment-Origin-ID": F.when(continues, F.col("id")),
        "WARC-Segment-Total-Length": F.when(continues & (F.col("pos") + 1 == F.col("segments")), F.col("total")),
        "Content-Type": F.when(~continues, "application/http; msgtype=response"),
        "Content-Length": F.octet_length("col"),
    }
    head = F.concat(*(F.coalesce(_text(f"{k}: ", v, _CRLF), F.lit("")) for k, v in lines.items()))
    records.select(_text(VERSION, _CRLF, head, _CRLF, F.col("col"))).write.option(
        "lineSep", _CRLF + _CRLF).option("compression", "gzip").text(path)


def _payload(message: bytes) -> bytes:
    """The body of an HTTP message, without chunked transfer framing."""
    head, _, body = message.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        stop = body.index(b"\r\n", at)
        size = int(body[at:stop].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[stop + 2 : stop + 2 + size])
        at = stop + 4 + size


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = [_payload(x.as_buffer().to_pybytes()) for x in batch.column("message")]
        digests = [hashlib.sha256(x).hexdigest() for x in payloads]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("url"), batch.column("digest"), batch.column("refers_to"),
             batch.column("complete"), pa.array(payloads, pa.binary()), pa.array(digests)],
            ["id", "url", "digest", "refers_to", "complete", "payload", "found"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the pages of archives that :func:`write_archive` wrote.

    Returns ``id``, ``url``, ``record_type``, ``refers_to`` (an id), ``payload`` (null for revisits), ``payload_bytes``,
    ``payload_digest`` and ``intact``: all segments are there with the stated total length, and the payload has
    the stated digest.
    """
    records = spark.read.option("lineSep", VERSION + _CRLF).text(path).where("value != ''")
    head = F.substring_index("value", _CRLF + _CRLF, 1)

    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract("head", rf"(?m)^{name}: ([^\r]*)", 1), F.lit(""))

    records = records.withColumn("head", head)
    records = records.select(
        field("WARC-Type").alias("type"), field("WARC-Record-ID").alias("record"), field("WARC-Target-URI").alias("url"),
        F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("digest"), field("WARC-Refers-To").alias("refers_to"),
        field("WARC-Segment-Number").cast("int").alias("number"), field("WARC-Segment-Origin-ID").alias("origin"),
        field("WARC-Segment-Total-Length").cast("long").alias("total"),
        F.substring(F.col("value").cast("binary"), F.octet_length("head") + 5, field("Content-Length").cast("int")).alias("block"))

    whole = records.where("number is null and type = 'response'").select(
        F.col("record").alias("id"), "url", "digest", "refers_to", F.lit(True).alias("complete"), F.col("block").alias("message"))
    # a page that was written twice has every segment twice
    segments = records.where("number is not null").groupBy(F.coalesce("origin", "record").alias("id"), "number").agg(
        F.first("url").alias("url"), F.first("digest").alias("digest"), F.first("refers_to").alias("refers_to"),
        F.first("total").alias("total"), F.first("block").alias("block"), F.count(F.lit(1)).alias("copies"))
    joined = segments.groupBy("id").agg(
        F.max(F.when(F.col("number") == 1, F.col("url"))).alias("url"), F.max("digest").alias("digest"),
        F.max("refers_to").alias("refers_to"), F.max("total").alias("total"), F.max("number").alias("last"),
        F.min("copies").alias("copies"), F.sort_array(F.collect_list(F.struct("number", "block"))).alias("parts"))
    message = F.array_join(F.transform("parts", lambda x: x["block"].cast("string")), "").cast("binary")
    complete = (F.size("parts") == F.col("last")) & F.coalesce(F.octet_length(message) == F.col("total"), F.lit(False))
    joined = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        "id", "url", "digest", "refers_to", complete.alias("complete"), F.when(complete, message).otherwise(
            F.lit(_HTTP + _CRLF).cast("binary")).alias("message"))

    responses = whole.unionByName(joined).mapInArrow(
        _decode, "id string, url string, digest string, refers_to string, complete boolean, payload binary, found string")
    responses = responses.select(
        "id", "url", F.lit("response").alias("record_type"), "refers_to", "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.col("found").alias("payload_digest"),
        (F.col("complete") & (F.col("found") == F.col("digest"))).alias("intact"))
    length = F.regexp_extract(F.col("block").cast("string"), r"Content-Length: (\d+)", 1).cast("long")
    revisits = records.where("type = 'revisit'").select(
        F.col("record").alias("id"), "url", F.lit("revisit").alias("record_type"), "refers_to",
        F.lit(None).cast("binary").alias("payload"), length.alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.lit(True).alias("intact"))
    return responses.unionByName(revisits)


def page_of(name: str) -> Column:
    """The page id in a record's id; null for a page without one."""
    return F.nullif(F.regexp_extract(name, r"urn:page:(-?\d*):", 1), F.lit("")).cast("long")


def archive_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages and report what the archives hold for each."""
    path = scratch_path(spark, "warc")
    write_archive(read_corpus(spark, tables, "pages"), path)
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(where)
    return read_archive(spark, path).select(
        page_of("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of("refers_to").alias("refers_to"), "intact")
