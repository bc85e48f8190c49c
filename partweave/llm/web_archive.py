"""Write captured pages as web archives (WARC 1.1), and read archives back as one row per capture.

Each capture is three records: the request, the response (or, for a payload that an
earlier capture already holds, a revisit that refers to it) and metadata. Request and
metadata name the response in ``WARC-Concurrent-To``. Archives are text files written
by Spark itself, so a task that is repeated leaves no double.

Reading streams each archive, whatever its size, and parses records by their stated length; it then assembles transactions: records
are joined through their concurrent-to identifiers, whichever side names the other.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partweave.llm.scratch import numbered, stored
from partweave.llm.workers import ship_package
from partweave.sources.byte_ranges import storage_fn

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Captures in one archive file, which one task reads.
CAPTURES_PER_FILE = 4000
#: Payload after which the reader passes records on.
BATCH_BYTES = 8 << 20
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD = ("record_id string, type string, concurrent_to array<string>, refers_to string, target_uri string, "
          "date string, payload_digest string, payload_bytes long, fields map<string,string>, payload binary")


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: five hex digits at a time are four base-32 digits."""
    digest = F.sha1(data)
    quads = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*quads), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def _record(kind: str, fields: list[tuple[str, Column]], block: Column) -> Column:
    """One record without the two line ends that follow it; fields that are null are left out."""
    head = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\n")]
    head += [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields]
    size = F.octet_length(block).cast("string")
    return F.concat(*head, F.lit("Content-Length: "), size, F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_bytes: int = 0) -> None:
    """Write every row of ``pages`` as a capture into archives in the new folder ``folder``.

    A null page counts as empty. Of captures with equal payloads of ``least_bytes`` or more, that
    with the smallest id holds the payload and the others are revisits. Records are named by
    the id and the number of the row, so ids may repeat; a null id is written as ``none`` and is never revisited. Line ends in an address are written as spaces.
    """
    row = F.col("row")
    page = F.coalesce(row[html_col], F.lit(""))
    rows = numbered(pages, id_col, [url_col, html_col]).select(
        "key", F.regexp_replace(row[url_col], r"[\r\n]", " ").alias("url"),
        page.alias("html"), F.octet_length(page).alias("size"), base32_sha1(page).alias("digest"))
    named = rows.where((F.col("size") >= least_bytes) & F.col("key.id").isNotNull()).select("key", "digest")
    repeated = named.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = named.join(repeated, "digest").where("key != first").select("key", "first")
    rows = rows.join(again, "key", "left")
    name = lambda part, of: F.concat(F.lit("<urn:capture:"), F.coalesce(of["id"].cast("string"), F.lit("none")),
                                      F.lit(":"), of["at"].cast("string"), F.lit(f":{part}>"))
    own = F.col("key")
    date, url = ("WARC-Date", F.lit("1970-01-01T00:00:00Z")), ("WARC-Target-URI", F.col("url"))
    to = ("WARC-Concurrent-To", name("response", own))
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))
    request = _record("request", [("WARC-Record-ID", name("request", own)), date, url, to,
                                  ("Content-Type", F.lit("application/http; msgtype=request"))],
                      F.lit("GET / HTTP/1.1\r\n\r\n"))
    http = ("Content-Type", F.lit("application/http; msgtype=response"))
    response = _record("response", [("WARC-Record-ID", name("response", own)), date, url, digest, http],
                       F.concat(F.lit(_HTTP), "html"))
    revisit = _record("revisit", [("WARC-Record-ID", name("response", own)), date, url, digest, http,
                                  ("WARC-Refers-To", name("response", F.col("first"))),
                                  ("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))],
                      F.lit(_HTTP))
    about = _record("metadata", [("WARC-Record-ID", name("metadata", own)), date, url, to,
                                 ("Content-Type", F.lit("application/warc-fields"))],
                    F.concat(F.lit("payloadLength: "), F.col("size").cast("string"), F.lit("\r\n")))
    records = F.concat_ws("\r\n\r\n", request, F.when(F.col("first").isNotNull(), revisit).otherwise(response), about)
    (rows.select(records.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", CAPTURES_PER_FILE).text(folder))


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """The records of one archive, one after the other, each cut by its stated length."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record should begin here, not {line[:40]!r}")
        head: dict[str, list[str]] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            head.setdefault(name.lower(), []).append(value.strip())
        size = int(head["content-length"][0])
        body = stream.read(size)
        if len(body) < size:
            raise ValueError("the archive ends inside a record")
        get = lambda name, head=head: head.get(name, [None])[0]
        kind, fields = get("warc-type"), {}
        if get("content-type") == "application/warc-fields":
            fields = dict(line.split(": ", 1) for line in body.decode().splitlines() if ": " in line)
        elif (get("content-type") or "").startswith("application/http"):
            body = body.partition(b"\r\n\r\n")[2]
        own = f"sha1:{base64.b32encode(hashlib.sha1(body).digest()).decode()}"
        yield {"record_id": get("warc-record-id"), "type": kind, "concurrent_to": head.get("warc-concurrent-to", []),
               "refers_to": get("warc-refers-to"), "target_uri": get("warc-target-uri"), "date": get("warc-date"),
               "payload_digest": get("warc-payload-digest") if kind == "revisit" else own,
               "payload_bytes": None if kind == "revisit" else len(body), "fields": fields, "payload": body}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives (plain or gzip) in ``folder``; see ``RECORD`` for the columns.

    A revisit has the digest it states and no payload length of its own. ``payloads=False``
    leaves the payloads themselves out. A damaged archive fails the read. Spark lists the
    files; the tasks open them with ``pyarrow.fs`` (local or shared folders, HDFS, S3, GCS).
    """
    ship_package(spark)
    schema = RECORD if payloads else RECORD.removesuffix(", payload binary")
    names = [c.split(" ", 1)[0] for c in schema.replace("map<string,string>", "map").split(", ")]

    storage = storage_fn()

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                filesystem, path = storage(uri)
                with filesystem.open_input_stream(path, compression=None) as file:
                    raw = io.BufferedReader(file, 1 << 20)
                    stream = io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20) if raw.peek(2)[:2] == b"\x1f\x8b" else raw
                    held, size = [], 0
                    for record in parse_records(stream):
                        held.append([record[n] for n in names])
                        size += len(record["payload"])
                        if size > BATCH_BYTES or len(held) == 5000:
                            yield pa.RecordBatch.from_arrays(columns(held), names=names)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_arrays(columns(held), names=names)

    def columns(rows: list[list]) -> list[pa.Array]:
        special = {"concurrent_to": pa.list_(pa.string()), "payload_bytes": pa.int64(), "payload": pa.binary(),
                   "fields": pa.map_(pa.string(), pa.string())}
        return [pa.array([list(v.items()) if n == "fields" else v for v in column], special.get(n, pa.string()))
                for n, column in zip(names, zip(*rows))]

    return spark.read.format("binaryFile").load(folder).select("path").mapInArrow(parse, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: (``capture_id``, ``capture``, ``request``, ``others``), each part a nested record.

    A capture is a response or revisit record. Records belong to it if they name it in
    ``concurrent_to``, if it names them, or if a record between them links the two. Records that no link ties to a capture are left
    out; a capture without a request has a null one. ``others`` holds the metadata.
    """
    captures = records.where(F.col("type").isin("response", "revisit", "resource"))
    links = records.select(F.col("record_id").alias("a"), F.explode("concurrent_to").alias("b"))
    links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    first = captures.select(F.col("record_id").alias("capture_id"), F.col("record_id").alias("a")).distinct()
    near = first.join(links, "a").select("capture_id", F.col("b").alias("a"))
    far = near.join(links, "a").select("capture_id", F.col("b").alias("a"))
    others = near.unionByName(far).join(first.select("a"), "a", "left_anti").groupBy("a").agg(
        F.min("capture_id").alias("capture_id"))
    member = others.join(records.withColumnRenamed("record_id", "a"), "a")
    part = F.struct(F.col("a").alias("record_id"), *[c for c in records.columns if c != "record_id"])
    parts = member.groupBy("capture_id").agg(
        F.first(F.when(F.col("type") == "request", part), ignorenulls=True).alias("request"),
        F.collect_list(F.when(F.col("type") != "request", part)).alias("others"))
    return (captures.select(F.col("record_id").alias("capture_id"), F.struct(*records.columns).alias("capture"))
            .join(parts, "capture_id", "left"))


def archive_report(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` as archives, read them back, and report each capture.

    Columns: the id, ``payload_bytes`` and ``payload_digest`` (of the full payload),
    ``record_type`` (response or revisit) and ``refers_to``, the id of the response
    that a revisit repeats.
    """
    write_archives(pages, folder, id_col, url_col, html_col, least_bytes)
    records = stored(read_archives(pages.sparkSession, folder, payloads=False), "records")  # parsed once, joined often
    captures = assemble_captures(records)
    number = lambda name: F.regexp_extract(name, r"capture:(-?\d+):", 1).try_cast("long")
    stated = F.get("others", F.lit(0))["fields"]["payloadLength"].cast("long")
    return captures.select(
        number("capture_id").alias(id_col), F.coalesce("capture.payload_bytes", stated).alias("payload_bytes"),
        F.regexp_replace("capture.payload_digest", "^sha1:", "").alias("payload_digest"),
        F.col("capture.type").alias("record_type"), number("capture.refers_to").alias("refers_to"))
