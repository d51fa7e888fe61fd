"""WARC archives written and read by Spark.

Pages become response records with a chunked HTTP body; pages whose payload another
page has as well become revisit records. Blocks over ``SEGMENT_BYTES`` are cut into
continuation records. Reading takes the continuations of a record together by the
origin they name, orders them by segment number, checks the total length and undoes
the chunked framing. Files are written and opened by Spark alone, so archives can
lie in any store that it reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEGMENT_BYTES = 64 << 10
#: Bytes of one HTTP chunk, and records of one file (128 MB at most).
CHUNK_BYTES, FILE_RECORDS = 16 << 10, 2000
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_BATCH_BYTES = 8 << 20


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_chunks(payload: bytes) -> bytes:
    """``payload`` in HTTP's chunked framing."""
    parts = [payload[n : n + CHUNK_BYTES] for n in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def from_chunks(body: bytes) -> bytes:
    """The payload of a chunked body; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = body[end + 2 : end + 2 + size]
        if len(part) < size or body[end + 2 + size : end + 4 + size] != b"\r\n":
            raise ValueError("a chunk of an HTTP body is cut short")
        parts.append(part)
        at = end + 4 + size


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP response, its transfer encoding undone."""
    head, _, body = block.partition(b"\r\n\r\n")
    chunked = any(
        name.strip().lower() == b"transfer-encoding" and b"chunked" in value.lower()
        for name, _, value in (line.partition(b":") for line in head.split(b"\r\n")[1:])
    )
    return from_chunks(body) if chunked else body


def _record(fields: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in {**fields, "Content-Length": len(block)}.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n"


def page_records(page: str, url: str | None, html: str | None, refers_to: str | None, date: str) -> list[bytes]:
    """The records of one page, each but for its last line end."""
    payload = (html or "").encode()
    uri = "".join((url or "urn:page:unknown").split())
    shared = {"WARC-Date": date, "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    named = {"WARC-Record-ID": f"<urn:page:{page}>"}
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        return [_record({"WARC-Type": "revisit", **named, **shared, "WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": profile}, b"")]
    block = _HTTP + to_chunks(payload)
    parts = [block[n : n + SEGMENT_BYTES] for n in range(0, len(block), SEGMENT_BYTES)]
    first = {"WARC-Type": "response", **named, **shared, "Content-Type": "application/http; msgtype=response"}
    if len(parts) == 1:
        return [_record(first, block)]
    records = [_record({**first, "WARC-Segment-Number": "1"}, parts[0])]
    for n, part in enumerate(parts[1:], 2):
        fields = {
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page}:{n}>", "WARC-Date": date, "WARC-Target-URI": uri,
            "WARC-Segment-Origin-ID": f"<urn:page:{page}>", "WARC-Segment-Number": str(n),
        }
        records.append(_record(fields | ({"WARC-Segment-Total-Length": str(len(block))} if n == len(parts) else {}), part))
    return records


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least: int = 0) -> None:
    """Write every row of ``pages`` to gzipped archives in the new folder ``path``.

    Of pages with equal payloads of ``least`` bytes or more, the one with the largest
    id is the response that the others revisit. NULL html is an empty payload. Ids
    must be unique and not NULL.
    """
    rows = pages.select(F.col(id_col).cast("string").alias("page"), F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).alias("html"))
    payload = F.coalesce("html", F.lit(""))
    digests = rows.filter(F.octet_length(payload) >= least).select("id", F.sha2(payload, 256).alias("digest"))
    shared = digests.groupBy("digest").agg(F.max("id").alias("last"), F.count("*").alias("n")).filter("n > 1")
    revisits = digests.join(shared, "digest").filter("id <> last").select("id", F.col("last").cast("string").alias("refers_to")).checkpoint()
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches):
        for batch in batches:
            held, size = [], 0
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held += page_records(*row, date)
                size += len(held[-1])
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["record"])
                    held, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["record"])

    made = rows.join(revisits, "id", "left").select("page", "url", "html", "refers_to").mapInArrow(records, "record binary")
    # The text writer puts out the bytes as they are; its line end completes the record.
    (
        made.select(F.col("record").cast("string").alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip")
        .option("zlib.compress.level", "BEST_SPEED").option("maxRecordsPerFile", FILE_RECORDS).text(path)
    )


def parse_records(content: bytes):
    """Yield the header fields (lower-case names) and the block of every record of a
    WARC file, gzipped or not."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        yield fields, block


_FIELDS = ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to")


def _parsed(files: DataFrame, segmented: bool) -> DataFrame:
    """Records of which continuations exist, or the others."""

    def parse(batches):
        def batch(rows):
            kinds = [pa.string()] * 4 + [pa.string(), pa.int32(), pa.int64(), pa.binary()]
            columns = list(zip(*rows, strict=True)) or [()] * 8
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["id", "type", "uri", "refers_to", "origin", "part", "total", "block"])

        held, size = [], 0
        for files in batches:
            for content in files.column(0):
                for fields, block in parse_records(content.as_py()):
                    part = fields.get("warc-segment-number")
                    if (part is not None) != segmented:
                        continue
                    total = fields.get("warc-segment-total-length")
                    held.append((
                        *(fields.get(k) for k in _FIELDS), fields.get("warc-segment-origin-id", fields["warc-record-id"]),
                        part and int(part), total and int(total), block,
                    ))
                    size += len(block) + 500
                    if size >= _BATCH_BYTES:
                        yield batch(held)
                        held, size = [], 0
        yield batch(held)

    return files.select("content").mapInArrow(parse, "id string, type string, uri string, refers_to string, origin string, part int, total bigint, block binary")


@F.pandas_udf(T.BinaryType())
def _payload(blocks):
    return blocks.map(http_payload)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The response and revisit records of the archives in ``path``: ``record_id``,
    ``type``, ``uri``, ``refers_to`` and ``payload`` (of a revisit: NULL).

    Segments may lie in different files. The job fails if a segment is missing or
    repeated, or the total length is not that which the last one states.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    parts = _parsed(files, segmented=True).groupBy("origin").agg(
        F.array_sort(F.collect_list(F.struct("part", "block"))).alias("parts"), F.max("total").alias("total"),
        *[F.min_by(c, "part").alias(c) for c in ("type", "uri", "refers_to")],
    )
    # Joined as texts, in one go; their bytes stay as they are.
    block = F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary")
    whole = parts.withColumn("block", block).withColumn(
        "block", F.when((F.octet_length("block") == F.col("total")) & (F.element_at("parts", -1)["part"] == F.size("parts")), F.col("block"))
        .otherwise(F.raise_error(F.concat(F.lit("segments don't add up: "), "origin"))),
    )
    columns = ["type", "uri", "refers_to", "block"]
    records = _parsed(files, segmented=False).select("id", *columns).unionByName(whole.select(F.col("origin").alias("id"), *columns))
    kept = records.filter(F.col("type").isin("response", "revisit"))
    return kept.select(F.col("id").alias("record_id"), "type", "uri", "refers_to", F.when(F.col("type") == "response", _payload("block")).alias("payload"))


@F.pandas_udf(T.StringType())
def _base32(hexes):
    return hexes.map(lambda x: base64.b32encode(bytes.fromhex(x)).decode(), na_action="ignore")


def archived_pages(records: DataFrame, id_type: str = "bigint", id_col: str = "page_id") -> DataFrame:
    """One row per page written by ``write_warc``: its id, ``payload_bytes``,
    ``payload_digest``, ``record_type`` and ``refers_to``; a revisit has the size and
    digest of the payload that it refers to."""

    def page(record: str) -> Column:
        return F.regexp_extract(record, "^<urn:page:(.*)>$", 1).cast(id_type)

    rows = records.select(
        page("record_id").alias("id"), F.col("type").alias("record_type"), F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
        F.octet_length("payload").cast("long").alias("n"), F.sha1("payload").alias("sha1"),
    ).checkpoint()
    responses = rows.filter("record_type = 'response'")
    revisits = rows.filter("record_type = 'revisit'").drop("n", "sha1").join(responses.select(F.col("id").alias("refers_to"), "n", "sha1"), "refers_to", "left")
    return responses.unionByName(revisits).select(
        F.col("id").alias(id_col), F.col("n").alias("payload_bytes"), _base32("sha1").alias("payload_digest"), "record_type", "refers_to"
    )
