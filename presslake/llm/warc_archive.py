"""Content-addressed web archive that stores each distinct payload once, keyed by its SHA-256.

The archive consists of two Parquet tables. `payloads` holds (address, payload), and `headers` holds
each record's exact header bytes and payload address. Joining on `address` reconstructs the records.
`payloads` is bucketed by address, so the join shuffles only the headers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    length,
    lit,
    raise_error,
    regexp_replace,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from presslake.llm.buckets import read_bucketed, write_bucketed
from presslake.llm.lookups import salted_left_join
from presslake.llm.staging import materialise, write_and_reload
from presslake.llm.warc_records import (
    CRLF,
    RECORD_END,
    base32_sha1,
    extract_warc_field,
    build_warc_header,
)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
COPIES_PER_SALT = 2000


@dataclass(frozen=True)
class ContentArchive:
    """Write-once archive at `root`. Writing to an existing archive raises an error."""

    spark: SparkSession
    root: str

    def store_records(self, records: DataFrame) -> None:
        """Store rows with binary `header` and `payload` columns, such as the output of `read_warc_files`.

        Null headers and payloads are treated as empty. Duplicate rows are preserved. Extra columns
        are stored in the headers table, except for one named `address`, which is overwritten.
        """
        records = records.withColumns(
            {name: coalesce(name, lit(b"")) for name in ("header", "payload")}
        )
        self._store_payloads(records)
        write_and_reload(
            records.withColumn("address", _address(col("payload"))).drop("payload"),
            f"{self.root}/headers",
        )

    def store_pages(
        self, pages: DataFrame, *, min_revisit_bytes: int = 0, date: str = UNKNOWN_DATE
    ) -> None:
        """Store one record per (page_id, url, html) row, using the UTF-8 encoded html as the payload.

        Among pages with identical payloads of at least `min_revisit_bytes`, the one with the largest
        page_id becomes a response record and the rest become revisit records that refer to it.
        Null html is treated as empty, a null url becomes `about:blank`, and a page with a null page_id
        is always a response. Duplicate rows produce duplicate records. Other columns are ignored.
        """
        payload = coalesce("html", lit("")).cast("binary")
        url = coalesce("url", lit("about:blank"))
        pages = pages.select(
            col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
        )
        self._store_payloads(pages)

        payload = col("payload")
        metadata_columns = {
            "digest": sha2(payload, 256),
            "sha1": base32_sha1(payload),
            "size": length(payload),
        }
        captures = materialise(
            pages.withColumns(metadata_columns).drop("payload"), "captures"
        )
        originals = captures.filter(col("size") >= min_revisit_bytes).groupBy("digest")
        originals = originals.agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        originals = materialise(originals.filter(col("copies") > 1), "originals")
        write_and_reload(
            _build_page_headers(salted_left_join(captures, originals, "digest"), date),
            f"{self.root}/headers",
        )

    def records(self) -> DataFrame:
        """Return the stored records byte for byte. Evaluation fails if a payload is missing or corrupted."""
        headers, payloads = (
            read_bucketed(self.spark, f"{self.root}/{name}")
            for name in ("headers", "payloads")
        )
        empty_payload_records = headers.filter(col("address").isNull()).withColumn(
            "payload", lit(b"")
        )
        joined = salted_left_join(
            headers.filter(col("address").isNotNull()),
            payloads,
            "address",
            COPIES_PER_SALT,
        )
        integrity_error = raise_error(
            concat(lit("The archive lacks an intact payload for "), F.hex("address"))
        )
        verified_payload = when(
            _address(col("payload")) == col("address"), col("payload")
        ).otherwise(integrity_error)
        return (
            joined.withColumn("payload", verified_payload)
            .unionByName(empty_payload_records)
            .drop("address")
        )

    def _store_payloads(self, rows: DataFrame) -> None:
        """Deduplicate and write non-empty payloads, comparing their bytes to detect hash collisions."""
        non_empty = rows.filter(length("payload") > 0).select(
            _address(col("payload")).alias("address"), "payload"
        )
        grouped = non_empty.groupBy("address").agg(collect_set("payload").alias("all"))
        collision_error = raise_error(
            lit("Two different payloads have the same SHA-256.")
        )
        payload = when(size("all") == 1, col("all")[0]).otherwise(collision_error)
        write_bucketed(
            grouped.select("address", payload.alias("payload")),
            f"{self.root}/payloads",
            "address",
        )


def build_page_index(records: DataFrame) -> DataFrame:
    """Index the records written by `store_pages` as (page_id, payload_bytes, payload_digest, record_type, refers_to).

    Size and digest are computed from each response's payload, and a revisit inherits them from the
    response it refers to. Evaluation fails if the computed digest differs from the declared one.
    """
    header = col("header")
    entries = records.select(
        extract_warc_field(header, "Page-ID").cast("long").alias("page_id"),
        extract_warc_field(header, "WARC-Type").alias("record_type"),
        coalesce(
            extract_warc_field(header, "WARC-Refers-To"),
            extract_warc_field(header, "WARC-Record-ID"),
        ).alias("response"),
        extract_warc_field(header, "WARC-Payload-Digest").alias("declared"),
        length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(col("payload")).alias("measured"),
    )
    entries = materialise(entries, "warc-entries")
    responses = entries.filter(col("record_type") == "response").withColumnRenamed(
        "page_id", "original"
    )
    responses = materialise(
        responses.select(
            "response", "original", "payload_bytes", "measured"
        ).distinct(),
        "responses",
    )

    integrity_error = raise_error(
        concat(lit("No intact response has the digest "), "declared")
    )
    digest = when(
        col("declared") == concat(lit("sha1:"), "measured"), col("measured")
    ).otherwise(integrity_error)
    return (
        salted_left_join(
            entries.drop("payload_bytes", "measured"), responses, "response"
        )
        .withColumn("refers_to", when(col("record_type") == "revisit", col("original")))
        .select(
            "page_id",
            "payload_bytes",
            digest.alias("payload_digest"),
            "record_type",
            "refers_to",
        )
    )


def _address(payload: Column) -> Column:
    """Return the payload's binary SHA-256, or null for an empty payload, which is not stored."""
    return when(length(payload) > 0, unhex(sha2(payload, 256)))


def _build_page_headers(captures: DataFrame, date: str) -> DataFrame:
    is_revisit = coalesce(col("page_id") < col("original.page_id"), lit(False))
    body_size = when(is_revisit, 0).otherwise(col("size"))
    http_prefix = CRLF.join(
        [
            "HTTP/1.1 200 OK",
            "Content-Type: text/html; charset=utf-8",
            "Content-Length: ",
        ]
    )
    http_headers = concat(lit(http_prefix), col("size").cast("string"), lit(RECORD_END))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id(col("page_id"), col("url"), date),
        "WARC-Date": date,
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit,
            _build_record_id(col("original.page_id"), col("original.url"), date),
        ),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(http_headers) + body_size.cast("long"),
    }
    address = when(body_size > 0, unhex("digest"))
    return captures.select(
        build_warc_header(fields, http_headers).alias("header"),
        address.alias("address"),
    )


def _build_record_id(page_id: Column, url: Column, date: str) -> Column:
    """Derive a deterministic version 8 UUID from the capture, so a retried task writes the same record."""
    hex_digest = sha2(
        concat_ws(" ", "digest", lit(date), page_id.cast("string"), url), 256
    )
    return regexp_replace(
        hex_digest,
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )
