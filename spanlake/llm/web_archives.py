"""WARC archives: write and read them with Spark, and store repeated payloads only once.

Spark's text writer ends every row with a separator of choice.  With two line ends as separator, a folder of
archives is an ordinary distributed write, to any storage that Spark reaches and with any of its codecs.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads of fewer bytes are stored every time: a revisit record would not be smaller.
SMALLEST_SHARED_PAYLOAD = 100
RECORDS_PER_FILE = 2_000

_LINE = "\r\n"
_RECORD_URI = re.compile(r"<urn:record:(-?[0-9]+)>")


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null; line ends inside the value become blanks."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit(_LINE)), F.lit(""))


def _record_uri(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), record_id.cast("string"), F.lit(">"))


def mark_revisits(records: DataFrame) -> DataFrame:
    """``records`` (id, url, payload) with payload_digest, and original for those that repeat an earlier payload.

    Only digests and ids are grouped.  Among records with equal payloads of at least ``SMALLEST_SHARED_PAYLOAD``
    bytes the one with the smallest id is the original of all others; rows that repeat its id are originals too.
    A null payload counts as empty.  Only digests that occur more than once are joined back.
    """
    full = records.withColumn("payload", F.coalesce("payload", F.lit(""))).withColumn(
        "payload_digest", F.sha2("payload", 256)
    )
    originals = (
        full.where(F.octet_length("payload") >= SMALLEST_SHARED_PAYLOAD)
        .groupBy("payload_digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    other = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    return full.join(originals, "payload_digest", "left").withColumn("original", F.when(other, F.col("first"))).drop("first")


def write_archives(records: DataFrame, folder: str) -> None:
    """Write a new folder of gzipped WARC files with a record for each row of ``mark_revisits``.

    Originals become response records with their payload.  The others become revisit records, whose fresh headers
    name the digest and the original and which carry no payload.
    """
    revisit = F.col("original").isNotNull()
    http = F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}{_LINE}")
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    header = F.concat(
        F.lit(f"WARC/1.1{_LINE}"),
        _field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _field("WARC-Record-ID", F.coalesce(_record_uri(F.col("id")), F.lit("<urn:record:unnamed>"))),
        _field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ssXXX")),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        _field("WARC-Refers-To", _record_uri(F.col("original"))),
        _field(
            "WARC-Profile",
            F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ),
        F.lit(f"Content-Type: application/http; msgtype=response{_LINE}"),
        _field("Content-Length", F.octet_length(block).cast("string")),
        F.lit(_LINE),
    )
    writer = records.select(F.concat(header, block).alias("value")).write
    writer.option("lineSep", _LINE * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive, gzipped or not."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    view, at = memoryview(content), 0
    while (at := content.find(b"WARC/1.", at)) >= 0:
        end = content.index(b"\r\n\r\n", at) + 4
        lines = content[at:end].decode("utf-8", "replace").split(_LINE)[1:-2]
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = end + int(headers["content-length"])
        yield headers, bytes(view[end:at])


def _identifier(headers: dict[str, str], name: str) -> int | None:
    match = _RECORD_URI.fullmatch(headers.get(name, ""))
    return int(match[1]) if match else None


def read_archives(spark: SparkSession, folder: str, *, payloads: bool = True) -> DataFrame:
    """Every record of a folder of archives: id, url, record_type, payload_digest, refers_to, payload_bytes, payload.

    For responses the digest and the size are those of the payload read; revisit records have only the digest of
    their header.  Without ``payloads`` the payload column stays null, which saves carrying it along.
    """
    schema = (
        "id long, url string, record_type string, payload_digest string, refers_to long, "
        "payload_bytes long, payload binary"
    )
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    names = [column.split()[0] for column in schema.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for headers, block in parse_archive(content.as_py()):
                    kind, digest = headers["warc-type"], headers.get("warc-payload-digest", "").removeprefix("sha256:")
                    payload = None
                    if kind == "response":
                        payload = block.partition(b"\r\n\r\n")[2]
                        digest = hashlib.sha256(payload).hexdigest()
                    own, original = _identifier(headers, "warc-record-id"), _identifier(headers, "warc-refers-to")
                    size = None if payload is None else len(payload)
                    url = headers.get("warc-target-uri")
                    rows.append((own, url, kind, digest, original, size, payload if payloads else None))
                columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
                arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return files.mapInArrow(parse, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Headers of ``read_archives`` in which revisit records have the payload size of the original they refer to.

    Originals and revisits meet by payload digest; only headers are shuffled.
    """
    sizes = records.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("size"))
    joined = records.drop("payload").join(sizes, "payload_digest", "left")
    return joined.withColumn("payload_bytes", F.coalesce("payload_bytes", "size")).drop("size")
