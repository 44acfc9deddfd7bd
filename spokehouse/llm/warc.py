"""Write web pages to WARC archives, and read archives of any size in parallel splits."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial
from itertools import chain

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import files
from spokehouse.llm.batches import Batches, Rows, map_batches, iter_tuples
from spokehouse.llm.warc_records import (
    Archive,
    Record,
    gzip_record,
    parse_header_fields,
)
from spokehouse.operators.joins import lookup_join
from spokehouse.session import checkpoint, materialized, get_shuffle_partitions

RECORD_SCHEMA = (
    "file string, offset long, stored_bytes long, record_type string, fields map<string, string>,"
    " http_status int, content_type string, payload binary"
)

_SUFFIX = ".warc.gz"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# WARC 1.1 profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Base32 alphabets used by Spark's ``conv`` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    level: int = 4,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> int:
    """Write one record per page to a new or empty ``folder`` and return the record count.

    Payloads are deduplicated: the page with the highest id is stored as a ``response``, and its
    duplicates become ``revisit`` records that refer to it and carry no payload.

    Null HTML is written as an empty payload, and a null id or URL omits that field; null ids rank
    lowest. Rows with the same id and payload are all written and share a record id. Other columns
    are ignored, and empty input produces an empty folder. Pages are never truncated.
    """
    output_folder = files.create_output_folder(pages.sparkSession, folder)
    payload = F.coalesce(pages[html_column], F.lit("")).cast("binary")
    hashed_pages = pages.select(
        pages[id_column].cast("long").alias("page_id"),
        pages[url_column].alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    groups = hashed_pages.groupBy("sha1").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")
    )
    date = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    write = partial(
        _write_partition,
        folder=output_folder,
        date=f"{date:%Y-%m-%dT%H:%M:%SZ}",
        level=level,
    )

    with materialized(groups.filter("n > 1").drop("n")) as duplicates:
        is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
            F.col("page_id")
        )
        records = hashed_pages.join(duplicates, "sha1", "left").select(
            "page_id",
            "url",
            _record_id("page_id").alias("record_id"),
            F.when(is_revisit, _record_id("original")).alias("refers_to"),
            _base32(F.col("sha1")).alias("digest"),
            F.octet_length("payload").alias("size"),
            F.when(~is_revisit, F.col("payload")).alias("payload"),
        )
        return map_batches(records, write, "n long").agg(F.sum("n")).first()[0] or 0


def read_warc(
    spark: SparkSession, folder: str, *, split_bytes: int = 64 << 20
) -> DataFrame:
    """Read all records from the ``.warc.gz`` files under ``folder`` as :data:`RECORD_SCHEMA`.

    Files are divided into splits of ``split_bytes``. Each task scans its split for the gzip magic
    bytes and validates candidates by decompressing them and parsing their headers. It reads every
    record that starts in the split, even one that ends beyond it, one gzip member at a time.

    ``fields`` holds the WARC headers, keyed by lowercase name. ``payload`` is the raw HTTP body,
    or the whole content block for non-HTTP records. Corrupt bytes produce a ``damaged`` row.
    """
    last_byte = F.greatest(F.col("file_bytes") - 1, F.lit(0))
    starts = F.explode(F.sequence(F.lit(0).cast("long"), last_byte, F.lit(split_bytes)))
    splits = files.list_files(spark, folder, f"*{_SUFFIX}").withColumn("start", starts)
    end = F.least(F.col("start") + split_bytes, "file_bytes")
    splits = splits.select("file", "start", end.alias("end"))
    return map_batches(
        splits.repartition(get_shuffle_partitions(spark)), _read_ranges, RECORD_SCHEMA
    )


def build_capture_index(records: DataFrame) -> DataFrame:
    """Index the responses and revisits from :func:`read_warc` with their payload size and digest.

    ``payload_bytes`` and ``payload_digest`` (Base32 SHA-1) are computed from the stored payload.
    A revisit inherits them from its response, whose page id is ``refers_to``; all three are null
    if that response is missing from ``records``.
    """
    fields = F.col("fields")
    captures = checkpoint(
        records.filter(F.col("record_type").isin("response", "revisit")).select(
            fields["page-id"].try_cast("long").alias("page_id"),
            fields["warc-target-uri"].alias("url"),
            F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response_id"
            ),
            "record_type",
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("sha1"),
        )
    )
    responses = captures.filter("record_type = 'response'")
    originals = responses.select(
        "response_id", "payload_bytes", "sha1", F.col("page_id").alias("refers_to")
    ).distinct()
    revisits = captures.filter("record_type = 'revisit'").drop("payload_bytes", "sha1")
    revisits = lookup_join(revisits, originals, ["response_id"])
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        _base32(F.col("sha1")).alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def _base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to Base32, ten hex digits (eight Base32 digits) at a time."""
    parts = (
        F.lpad(F.conv(sha1.substr(start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return F.translate(F.concat(*parts), _CONV_DIGITS, _BASE32_DIGITS)


def _record_id(id_column: str) -> Column:
    """Derive a UUID from the page id and payload hash, so task retries write identical bytes."""
    digest = F.md5(F.concat_ws(":", id_column, "sha1"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.*)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_partition(batches: Batches, folder: str, date: str, level: int) -> Rows:
    rows = iter_tuples(batches)
    if (first_row := next(rows, None)) is None:
        return
    n_records = 0
    file_name = f"pages-{TaskContext.get().partitionId():08}{_SUFFIX}"
    with files.create_file(folder, file_name) as stream:
        for page_id, url, record_id, refers_to, digest, size, payload in chain(
            [first_row], rows
        ):
            fields = {
                "WARC-Type": "revisit" if refers_to else "response",
                "WARC-Record-ID": record_id,
                "WARC-Date": date,
                "WARC-Target-URI": url,
                "WARC-Payload-Digest": f"sha1:{digest}",
                "WARC-Refers-To": refers_to,
                "WARC-Profile": _REVISIT_PROFILE if refers_to else None,
                "Page-ID": page_id,
                "Content-Type": "application/http; msgtype=response",
            }
            stream.write(
                gzip_record(fields, _HTTP_HEAD % size + (payload or b""), level)
            )
            n_records += 1
    yield (n_records,)


def _read_ranges(batches: Batches) -> Rows:
    for path, start, end in iter_tuples(batches):
        with files.open_file(path) as file:
            for member in Archive(file).members(start, end):
                location = path, member.start, member.end - member.start
                if not member.records:
                    yield *location, "damaged", None, None, None, None
                for record in member.records:
                    fields = list(record.fields.items())
                    yield *location, record.fields.get(
                        "warc-type"
                    ), fields, *_parse_content(record)


def _parse_content(record: Record) -> tuple[int | None, str | None, bytes]:
    """Return the record's HTTP status, content type and payload."""
    content_type = record.fields.get("content-type")
    if not (content_type or "").startswith("application/http"):
        return None, content_type, record.block
    header, _, body = record.block.partition(b"\r\n\r\n")
    status = header.partition(b" ")[2][:3]
    return (
        int(status) if status.isdigit() else None,
        parse_header_fields(header).get("content-type"),
        body,
    )
