"""Archive web pages in WARC files, deduplicating payloads by digest."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.warc import read_warc, write_warc
from shopstream.operators.relational.joins import join_dimension, union_by_name
from shopstream.operators.relational.ranking import first_per_key
from shopstream.session import materialize, passing_steps

# WARC 1.1 profile URI for a revisit record with an identical payload.
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)

# The base-32 alphabets of Spark's `conv` and of RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write a WARC record for every (`page_id`, `url`, `html`) row, timestamped with `date` (default: now).

    Among identical payloads of at least `min_revisit_bytes`, the one with the smallest `page_id` is written as a
    response and the rest as revisits of it. Ties are broken by ascending URL, a null `page_id` sorts last, and a
    duplicate row becomes a revisit of its first occurrence. Null `html` is written as an empty payload, and a
    null `url` as `about:blank`.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.col("url").cast("string"), F.lit("about:blank")).alias("url"),
        F.sha1(payload).alias("sha1"),
        F.length(payload).alias("size"),
        payload.alias("payload"),
    )
    should_dedup = F.col("size") >= min_revisit_bytes
    sort_keys = [F.asc_nulls_last("page_id"), "url"]

    # Each map task shuffles only one payload per digest; revisits need no payload.
    responses = first_per_key(
        captures.filter(should_dedup), ["sha1"], sort_keys
    ).withColumn("copy", F.lit(-1))
    with passing_steps(pages.sparkSession) as store:
        metadata = store(
            captures.filter(should_dedup)
            .drop("payload")
            .withColumn("copy", F.monotonically_increasing_id())
        )
        originals = first_per_key(metadata, ["sha1"], [*sort_keys, "copy"]).select(
            "sha1",
            F.col("copy").alias("original"),
            _record_id(F.lit(-1)).alias("refers_to"),
        )
        revisits = join_dimension(metadata, originals, ["sha1"]).filter(
            F.col("copy") != F.col("original")
        )
        records = union_by_name(responses, revisits)
        if min_revisit_bytes > 0:
            records = union_by_name(
                records,
                captures.filter(~should_dedup).withColumn(
                    "copy", F.monotonically_increasing_id()
                ),
            )
        write_warc(_to_warc_records(records, date or datetime.now(UTC)), location)


def archive_inventory(spark: SparkSession, location: str) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url` per archived page.

    Sizes and digests (base-32 SHA-1) are computed from the stored payloads. A revisit inherits them from the
    response it refers to, whose `page_id` is given in `refers_to`; the revisit's own content block is not read.
    """
    page_schema = "record_type string, page_id long, target_uri string"
    payloads = read_warc(
        spark,
        location,
        f"{page_schema}, record_id string, payload binary",
        "record_type = 'response'",
    )
    payload_stats = {
        "payload_bytes": F.length("payload").cast("long"),
        "sha1": F.sha1("payload"),
    }
    responses = materialize(payloads.withColumns(payload_stats).drop("payload"))
    originals = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), "payload_bytes", "sha1"
    ).distinct()
    revisits = read_warc(
        spark, location, f"{page_schema}, refers_to string", "record_type = 'revisit'"
    )
    resolved = join_dimension(
        revisits.withColumnRenamed("refers_to", "record_id"),
        originals,
        ["record_id"],
        "left",
    )
    return union_by_name(responses, resolved).select(
        "page_id",
        "payload_bytes",
        _base32("sha1").alias("payload_digest"),
        "record_type",
        "refers_to",
        F.col("target_uri").alias("url"),
    )


def _base32(sha1_col: str) -> Column:
    """Convert a 40-digit hex SHA-1 digest to base 32, ten hex digits at a time."""
    parts = (
        F.lpad(F.conv(F.substring(sha1_col, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(F.concat(*parts), _CONV_DIGITS, _BASE32_DIGITS)


def _record_id(copy_id: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id without joining to the response record."""
    digest = F.md5(
        F.to_json(
            F.struct("page_id", "url", "sha1", copy_id.cast("long").alias("copy"))
        )
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _to_warc_records(captures: DataFrame, date: datetime) -> DataFrame:
    is_revisit = F.isnotnull("refers_to")
    return captures.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(F.col("copy")).alias("record_id"),
        F.lit(date.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")).alias("date"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), _base32("sha1")).alias("payload_digest"),
        F.when(is_revisit, _SAME_PAYLOAD_PROFILE).alias("profile"),
        "refers_to",
        "page_id",
        F.lit("application/http;msgtype=response").alias("content_type"),
        F.format_string(_HTTP_HEAD, "size").alias("http_head"),
        "payload",
    )
