"""WARC archives that keep each payload once.

A capture whose payload another capture also has becomes a revisit record, which names the record
that holds the payload.  Writing finds the originals by joining on the payload digest; reading
joins the revisits back to them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.store import saved, table
from orderlake.session import run_folder

LEAST_REVISITED = 1000  # bytes; a smaller payload is cheaper to repeat than to refer to
ARCHIVE_BYTES = 32 << 20  # payload in one archive, about
CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line ends inside a value are escaped."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(CRLF)), F.lit(""))


def _record_id(page: Column) -> Column:
    """A UUID named by page and payload, so that a revisit can name its original without a lookup."""
    h = F.md5(F.concat_ws(":", page.cast("string"), F.col("digest")).cast("binary"))
    return F.concat_ws("-", *(F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))


def with_originals(pages: DataFrame) -> DataFrame:
    """`pages` (page_id, url, html) with payload, digest and original: the page_id whose record
    holds the same payload, or null where a page keeps its own."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(F.encode(payload, "UTF-8")).alias("digest"))
    originals = (
        pages.where(F.octet_length("payload") >= LEAST_REVISITED)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    return pages.join(saved(originals, "repeated-payloads"), "digest", "left").withColumn(
        "original", F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original"))
    )


def write_archives(pages: DataFrame, folder: str, date: str) -> None:
    """Write one record per row of `pages` (page_id, url, html) as WARC files in a new folder.

    `date` (such as 2024-01-31T00:00:00Z) is stamped on the records.  A null html is an empty
    payload and a null url leaves its header out.  Rows may repeat a
    page_id or have none.  Other columns are ignored.
    """
    pages = with_originals(pages)
    revisit = F.col("original").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(CRLF + CRLF),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    record_id = lambda page: F.concat(F.lit("<urn:uuid:"), _record_id(page), F.lit(">"))
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", record_id(F.col("page_id"))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", F.when(revisit, record_id(F.col("original")))),
        _header("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        _header("X-Page-ID", F.col("page_id")),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length("block")),
        F.lit(CRLF),
        F.col("block"),
    )
    average = pages.agg(F.avg(F.octet_length("payload") + 1000)).first()[0] or 1000
    # each record ends with two line ends, which is what the text writer puts after each row
    (
        pages.withColumn("block", block)
        .select(record.alias("value"))
        .write.option("lineSep", CRLF + CRLF)
        .option("maxRecordsPerFile", int(ARCHIVE_BYTES / average) + 1)
        .text(folder)
    )


def records(archive: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Headers (names in lower case) and content block of every record, by the stated lengths."""
    at, view = 0, memoryview(archive)
    while (end := archive.find(b"\r\n\r\n", at)) >= 0:
        lines = archive[at:end].decode("utf-8").split(CRLF)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        begin = end + 4
        at = begin + int(headers["content-length"])
        yield headers, view[begin:at]
        at += 4


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in `folder`, revisits resolved to their originals.

    Returns page_id, url, payload_bytes, payload_digest (SHA-1 of the payload as read), record_type
    and refers_to (the page_id of a revisit's original)."""

    def parse(batches):
        kinds = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("record_id", pa.string()), ("refers", pa.string()), ("size", pa.int64()), ("digest", pa.string())]
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for headers, block in records(archive.as_py()):
                    payload = size = digest = None
                    if headers["warc-type"] == "response":
                        payload = block[bytes(block[:4096]).index(b"\r\n\r\n") + 4 :]
                        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                    rows.append((headers.get("x-page-id") and int(headers["x-page-id"]), headers.get("warc-target-uri"), headers["warc-type"], headers["warc-record-id"], headers.get("warc-refers-to"), size, digest))
                columns = zip(*rows) if rows else [[]] * len(kinds)
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, (_, kind) in zip(columns, kinds)], [name for name, _ in kinds])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    found = saved(files.mapInArrow(parse, "page_id long, url string, record_type string, record_id string, refers string, size long, digest string"), "archive-records")
    revisits = found.where("record_type = 'revisit'").select("page_id", "url", "record_type", "refers")
    originals = found.where("record_type = 'response'").select(
        F.col("record_id").alias("refers"), F.col("page_id").alias("refers_to"), F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest")
    ).distinct()  # equal rows have equal records
    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    whole = found.where("record_type != 'revisit'").withColumnsRenamed({"size": "payload_bytes", "digest": "payload_digest"})
    return whole.withColumn("refers_to", F.lit(None).cast("long")).select(columns).union(revisits.join(originals, "refers", "left").select(columns))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then list what the archives hold."""
    to = run_folder(spark, "llm/archives")
    write_archives(table(spark, folder, "pages"), to, "2024-01-01T00:00:00Z")
    return read_archives(spark, to)
