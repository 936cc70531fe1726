"""Read WARC archives and write web pages to them, deduplicating large payloads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    format_string,
    length,
    lit,
    md5,
    regexp_replace,
    sha1,
    when,
)

from tallyhouse.llm.frames import (
    materialize_and_clean_shuffle,
    ship_package_to_executors,
)
from tallyhouse.llm.warc_source import COLUMN_TYPES, WarcSource
from tallyhouse.operators.joins import lookup

_PAGE_ID_HEADER = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` data source with the session and enable filter pushdown."""
    ship_package_to_executors(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    **options,
) -> DataFrame:
    """Read records from one archive or from all archives under a directory.

    ``columns`` may include any header name, such as ``WARC-IP-Address``; missing headers are null.
    Header filters are applied before a block is decoded, and blocks are only decoded if ``payload``
    or ``http_head`` is selected. Filters on ``file`` prune archives without opening them. A corrupt
    archive fails the read with an error that reports the file and byte offset.

    Spark keeps one set of pushed-down filters per loaded source. To join or union differently
    filtered records in one query, call this function once for each side.
    """
    register_warc(spark)
    column_names = dict.fromkeys(["offset", *columns])
    schema = ", ".join(
        f"`{name}` {COLUMN_TYPES.get(name, 'string')}" for name in column_names
    )
    records_df = spark.read.format("warc").schema(schema).load(path, **options)
    # Always push a filter: an unfiltered query would inherit the previous query's filters.
    return records_df.filter(col("offset") >= 0).select(*columns)


def archive_pages(
    pages_df: DataFrame, path: str, min_dedup_bytes: int = 1000, **options
) -> None:
    """Append one WARC record per (``page_id``, ``url``, ``html``) row to an archive directory.

    Identical payloads of at least ``min_dedup_bytes`` are deduplicated: the page with the highest
    ID is written as a response, and the rest as revisits that refer to it. Smaller pages are always
    written as responses.

    Null HTML becomes an empty payload, and the header for a null URL or ID is omitted. Line breaks
    in URLs are percent-encoded. Duplicate rows produce identical records. A page without an ID is a
    revisit if one of its duplicates has an ID. Other columns are ignored, and empty input produces
    an empty directory.
    """
    payload = coalesce("html", lit("")).cast("binary")
    hashed_df = pages_df.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        sha1(payload).alias("sha1"),
    )
    originals_df = (
        hashed_df.filter(length("payload") >= min_dedup_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    records_df = lookup(hashed_df, originals_df, ["sha1"]).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(col("page_id")).alias("record_id"),
        col("url").alias("target_uri"),
        concat(lit("sha1:"), "sha1").alias("payload_digest"),
        when(is_revisit, _record_id(col("original"))).alias("refers_to"),
        lit("application/http; msgtype=response").alias("content_type"),
        create_map(
            lit(_PAGE_ID_HEADER),
            col("page_id").cast("string"),
            lit("WARC-Profile"),
            when(is_revisit, _REVISIT_PROFILE),
        ).alias("headers"),
        format_string(_HTTP_HEADER_TEMPLATE, length("payload"))
        .cast("binary")
        .alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    register_warc(pages_df.sparkSession)
    records_df.write.format("warc").mode("append").save(path, **options)


def read_page_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per record written by ``archive_pages``, resolving revisits to responses.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1), ``record_type``
    and ``refers_to`` (the page ID of a revisit's response). Size and digest are computed from the
    stored payload, so they are null for a revisit whose response is missing.
    """

    def read_records(record_type: str, *columns: str) -> DataFrame:
        df = read_warc(spark, path, ["record_type", _PAGE_ID_HEADER, *columns])
        page_id = col(_PAGE_ID_HEADER).cast("long")
        return df.filter(col("record_type") == record_type).withColumn(
            "page_id", page_id
        )

    responses_df = materialize_and_clean_shuffle(
        read_records("response", "record_id", "payload").select(
            "page_id",
            length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            "record_type",
            "record_id",
        )
    )
    targets_df = (
        responses_df.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits_df = read_records("revisit", "refers_to").withColumnRenamed(
        "refers_to", "record_id"
    )
    resolved_df = revisits_df.drop(_PAGE_ID_HEADER).join(
        targets_df, "record_id", "left"
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "record_id"
    )


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID from the page ID and payload hash.

    The ID is deterministic, so a revisit can refer to its response without reading that record.
    """
    digest = md5(concat_ws(":", page_id, "sha1"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
