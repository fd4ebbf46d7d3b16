"""Web archives: write pages as WARC records, and read archives back even where they are damaged.

The writer stores equal payloads once; later pages with that payload become
revisit records.  The reader checks each record and, where a check fails, looks
for the next valid gzip member or version line, goes on from there and reports
the bytes in between.  Of a damaged member it keeps the records before the damage.
"""

from __future__ import annotations

import base64
import contextlib
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "file string, start long, end long, problem string, record_type string, record_id string, refers_to string, "
    "target_uri string, payload_bytes long, payload_digest string, payload binary"
)


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in base 32, as archives write it: five bytes (ten hex digits) make eight letters."""
    hexed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexed, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(
    pages: DataFrame,
    folder: str,
    date: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    least_bytes: int = 0,
    records_per_file: int = 2000,
) -> None:
    """Write one WARC/1.1 record for each row to compressed files in ``folder``, a new folder.

    The page with the smallest key among equal payloads of ``least_bytes`` or
    more is a response; the others revisit it.  Shorter payloads are always
    responses, and so are rows without a key.  A null payload is an empty one
    and a null address is left out.  Rows that repeat a key and its payload are
    responses each.
    """
    rows = pages.select(
        F.col(key).alias("key"),
        F.regexp_replace(F.col(url), r"[\r\n]+", " ").alias("url"),
        F.coalesce(F.col(html), F.lit("")).alias("html"),
    )
    rows = rows.withColumn("digest", base32_sha1(F.col("html"))).withColumn("size", F.octet_length("html"))
    first = rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("key").alias("first"))
    # Dealt out anew, so that the join can split a payload that very many pages share.
    rows = rows.join(first.repartition("first"), "digest", "left")

    again = F.coalesce(F.col("first") < F.col("key"), F.lit(False))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("none")), F.lit(">"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("size").cast("string"), F.lit(END * 2)
    )
    block = F.when(again, http).otherwise(F.concat(http, F.col("html")))
    line = lambda k, v: F.concat(F.lit(f"{k}: "), v, F.lit(END))
    record = F.concat(
        F.lit(f"WARC/1.1{END}"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", name(F.col("key"))),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        F.when(again, F.concat(line("WARC-Refers-To", name(F.col("first"))), line("WARC-Profile", F.lit(REVISIT)))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit(END),
        F.col("block"),
    )
    lines = rows.withColumn("block", block).select(record.alias("value"))
    # Two line ends close each record: the separator of Spark's text writer.
    lines.write.option("lineSep", END * 2).option("maxRecordsPerFile", records_per_file).option("compression", "gzip").text(folder)


@dataclass
class Record:
    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    def payload(self) -> tuple[int, str, bytes]:
        """Size, SHA-1 digest and bytes of the payload; a revisit has only the first two."""
        head, _, body = self.block.partition(b"\r\n\r\n") if self.block.startswith(b"HTTP/") else (b"", b"", self.block)
        told = self.headers.get("warc-payload-digest", "").removeprefix("sha1:")
        if self.headers.get("warc-type") == "revisit":
            size = re.search(rb"(?im)^content-length:\s*(\d+)", head)
            return int(size[1]) if size else 0, told, b""
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        if told and told != digest:
            raise ValueError("payload digest differs")
        return len(body), digest, body


def parse_record(data: bytes, start: int) -> Record:
    """The record at ``start`` of an uncompressed archive; ValueError says which check it fails."""
    if not re.compile(rb"WARC/\d\.\d\r\n").match(data, start):
        raise ValueError("no version line")
    stop = data.find(b"\r\n\r\n", start)
    if stop < 0:
        raise ValueError("header without end")
    fields = (x.split(":", 1) for x in data[start:stop].decode("utf-8", "replace").split("\r\n")[1:] if ":" in x)
    headers = {k.strip().lower(): v.strip() for k, v in fields}
    if not re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", "")):
        raise ValueError("no content length")
    end = stop + 4 + int(headers["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record doesn't end where its length says")
    return Record(start, end + 4, headers, data[stop + 4 : end])


def parse_member(data: bytes, start: int) -> tuple[bytes, int, str]:
    """The content of the gzip member at ``start``, where the member ends, and what is wrong with it.

    A damaged member gives the content up to the damage, and ends there.
    """
    view, unzip, out = memoryview(data), zlib.decompressobj(31), []
    at, step = start, 1 << 20
    while not unzip.eof:
        if at >= len(data):
            return b"".join(out), len(data), "gzip member without end"
        before = unzip.copy()
        try:
            out.append(unzip.decompress(view[at : at + step]))
            at = min(at + step, len(data))
        except zlib.error as e:
            # A call that fails gives nothing, so the way up to the damage is taken in ever smaller steps.
            unzip = before
            if step > 1:
                step //= 2
                continue
            with contextlib.suppress(zlib.error):
                rest = view[at : at + 1]
                while byte := unzip.decompress(rest, 1):
                    out.append(byte)
                    rest = unzip.unconsumed_tail
            return b"".join(out), at, f"damaged gzip member: {e}"
    return b"".join(out), at - len(unzip.unused_data), ""


def salvage(data: bytes, members: bool = True) -> Iterator[tuple[Record | None, int, int, str]]:
    """Records of an archive in order, and gaps: (record or None, first byte, end, what failed at the gap's start).

    Plain records and gzip members may follow each other.  What a member holds
    is read like a plain archive; its records, and gaps between them, have the
    place of the member.  ``members`` says whether to look for members at all.
    """
    sign = re.compile(rb"\x1f\x8b\x08|WARC/" if members else rb"WARC/")
    at, gap, why = 0, -1, ""
    while at < len(data):
        found: list[Record] = []
        lost: list[str] = []
        if members and data.startswith(b"\x1f\x8b", at):
            content, end, problem = parse_member(data, at)
            for record, _, _, failed in salvage(content, members=False):
                if record:
                    found.append(record)
                else:
                    lost.append(failed)
        else:
            end, problem = at, ""
            try:
                record = parse_record(data, at)
                record.payload()
                found, end = [record], record.end
            except ValueError as e:
                problem = str(e)
        if found and gap >= 0:
            yield None, gap, at, why
            gap = -1
        for record in found:
            yield record, at, end, ""
        if not problem and (found or not lost):
            for failed in lost:
                yield None, at, end, failed
            at = end
            continue
        if gap < 0:
            gap, why = at, problem or lost[0]
        after = sign.search(data, at + 1)
        at = after.start() if after else len(data)
    if gap >= 0:
        yield None, gap, len(data), why


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archive files in ``folder``, and a row with ``problem`` for every gap that was skipped.

    Files are read whole, one at a time in each task, so they should be of a
    size that archives usually have (up to about 1 GB).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
        kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
        schema = pa.schema([(x.split()[0], kinds[x.split()[1]]) for x in RECORD_SCHEMA.split(", ")])
        for batch in batches:
            for path, data in zip(batch.column("path"), batch.column("content")):
                rows: list[tuple] = []
                for record, start, end, problem in salvage(data.as_py()):
                    if record is None:
                        rows.append((path.as_py(), start, end, problem, *[None] * 7))
                    else:
                        h = record.headers
                        of = h.get("warc-type"), h.get("warc-record-id"), h.get("warc-refers-to"), h.get("warc-target-uri")
                        rows.append((path.as_py(), start, end, None, *of, *record.payload()))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], names=names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], names=names)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(run, RECORD_SCHEMA)


def page_key(record_id: Column) -> Column:
    """The page's key that the writer put into a record's id."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
