"""WARC archives of web pages, with an index that is written first and read from.

Every task writes its own pages as gzip members, so that one record can be read without the rest.
The index names the archive, offset, length, URL and digest of each record.  Reading sorts the
wanted records by archive and offset and fetches neighbours together.
"""

from __future__ import annotations

import re
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.session import new_run_dir

REVISIT_BYTES = 100
"""Shorter payloads are stored every time they occur."""
SENT_DIGESTS = 100_000
"""Most repeated payloads whose list is sent to every executor; a longer one is joined by shuffle."""
READ_BYTES, GAP_BYTES = 8 << 20, 64 << 10
TASK_BYTES = 16 << 20
"""Compressed records that one reading task fetches, about."""
INDEX = ("page_id long, url string, payload_digest string, archive string, offset long, length long")
RECORD = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def full_path(spark: SparkSession, path: str) -> str:
    """The path with its scheme: one without a scheme lies on the file system that Spark writes to."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    default = hadoop.FileSystem.getDefaultUri(spark._jsparkSession.sessionState().newHadoopConf())
    return hadoop.Path(path).makeQualified(default, hadoop.Path("/")).toString()


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path else f"file://{path}")


def _record(page: int | None, url: str | None, payload: bytes, size: int, digest: str, first: int | None,
            revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP head, which tells the payload's size."""
    head = [b"WARC/1.1", b"WARC-Type: " + (b"revisit" if revisit else b"response"),
            f"WARC-Record-ID: <urn:page:{page}>".encode(), f"WARC-Date: {date}".encode(),
            f"WARC-Payload-Digest: sha256:{digest}".encode(), b"Content-Type: application/http;msgtype=response"]
    if url is not None:
        head.append(b"WARC-Target-URI: " + re.sub(rb"[\x00-\x20\x7f]", lambda m: b"%%%02X" % m[0][0], url.encode()))
    if revisit:
        head += [b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{first}>".encode()]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (b"" if revisit else payload)
    head.append(f"Content-Length: {len(block)}".encode())
    return b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str | None = None, *, id: str = "page_id", url: str = "url",
                   html: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page and return the index, stored beside the archives.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one with the smallest id keeps
    the payload and the others refer to it.  A null payload is empty, a null URL is left out, rows
    that repeat get a record each.  ``folder`` must be shared; without one, a new one beside the
    session's checkpoints is used.  A task that is repeated writes a new archive, and the index
    names only archives of tasks that ended well.
    """
    spark = pages.sparkSession
    folder = full_path(spark, folder or new_run_dir(spark, "archives"))
    rows = pages.select(F.col(id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.select("*", F.octet_length("payload").cast("long").alias("size"), F.sha2("payload", 256).alias("digest"))
    first = (rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    first.write.parquet(f"{folder}/repeated")
    first = spark.read.parquet(f"{folder}/repeated")
    if first.count() <= SENT_DIGESTS:
        first = F.broadcast(first)
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    rows = rows.join(first, "digest", "left").withColumn("revisit", revisit).withColumn(
        "payload", F.when(~F.col("revisit"), F.col("payload"))).select(
        "page_id", "url", "payload", "size", "digest", "first", "revisit")

    def write(batches):
        storage, root = _storage(f"{folder}/archives")
        storage.create_dir(root)
        path = f"{uuid.uuid4().hex}.warc.gz"
        offset, out = 0, None
        for batch in batches:
            made = []
            for page, address, payload, size, digest, origin, again in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or storage.open_output_stream(f"{root}/{path}", compression=None)
                pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                data = pack.compress(_record(page, address, payload, size, digest, origin, again, date)) + pack.flush()
                out.write(data)
                made.append((page, address, digest, f"{folder}/archives/{path}", offset, len(data)))
                offset += len(data)
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                    zip(*made), (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()))],
                    names=["page_id", "url", "payload_digest", "archive", "offset", "length"])
        if out:
            out.close()

    rows.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def _parse(data: bytes) -> tuple:
    head, _, block = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    field = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    http, _, payload = block[:int(field[b"Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: None if (v := field.get(name)) in (None, b"<urn:page:None>") else int(v[10:-1])
    revisit = field[b"WARC-Type"] == b"revisit"
    address = field.get(b"WARC-Target-URI")
    return (number(b"WARC-Record-ID"), address and address.decode(), None if revisit else payload,
            int(http.rpartition(b": ")[2]), field[b"WARC-Payload-Digest"][7:].decode(), field[b"WARC-Type"].decode(),
            number(b"WARC-Refers-To"))


def read_records(selected: DataFrame) -> DataFrame:
    """The archived records that rows of an index name.

    Records are sorted by archive and offset; those within ``GAP_BYTES`` of each other are fetched
    in one read of up to ``READ_BYTES``.  A revisit has no payload, but its size and digest.  The
    number of tasks follows from the records' length, as the index itself is small.
    """
    size = selected.agg(F.sum("length")).first()[0] or 0
    def read(batches):
        for batch in batches:
            places = list(zip(*(c.to_pylist() for c in batch.columns)))
            start = 0
            while start < len(places):
                archive, begin, length = places[start]
                stop, end = start + 1, begin + length
                while (stop < len(places) and places[stop][0] == archive and places[stop][1] - end <= GAP_BYTES
                       and places[stop][1] + places[stop][2] - begin <= READ_BYTES):
                    end = max(end, places[stop][1] + places[stop][2])
                    stop += 1
                storage, path = _storage(archive)
                with storage.open_input_file(path) as file:
                    data = file.read_at(end - begin, begin)
                found = [_parse(data[o - begin:o - begin + n]) for _, o, n in places[start:stop]]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                    zip(*found), (pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                    names=["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"])
                start = stop

    return (selected.select("archive", "offset", "length").repartitionByRange(1 + size // TASK_BYTES, "archive", "offset")
            .sortWithinPartitions("archive", "offset").mapInArrow(read, RECORD))
