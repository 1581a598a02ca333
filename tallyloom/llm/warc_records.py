"""Convert web pages to and from WARC 1.1 records using column expressions."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.corpus import text_or_empty
from tallyloom.llm.scratch import stored
from tallyloom.operators.skew import join_lookup
from tallyloom.runtime import broadcast_if_small

_ID_PREFIX = "<urn:tallyloom:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: Column | str) -> Column:
    """Return the WARC record id for a page."""
    return F.concat(F.lit(_ID_PREFIX), page_id, F.lit(">"))


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 100
) -> DataFrame:
    """Serialise each row of `pages` (`page_id`, `url`, `html`) to a `record_id` and a binary WARC `record`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id becomes a
    response record, and the others become revisit records with only the HTTP header. Null html becomes an empty
    payload, a null URL becomes `about:blank`, and whitespace or control characters in a URL become `%20`. Duplicate
    rows each produce a record, and rows with a null id are dropped.
    """
    payloads = pages.filter(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    )
    payloads = payloads.withColumn("digest", F.sha2("payload", 256))
    revisits = _find_revisits(payloads.filter(F.length("payload") >= min_revisit_bytes))
    joined = payloads.join(broadcast_if_small(revisits), ["page_id", "digest"], "left")

    is_revisit = F.col("original").isNotNull()
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    joined = joined.withColumn(
        "block",
        F.when(is_revisit, http_header).otherwise(F.concat(http_header, "payload")),
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id("page_id"),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.coalesce(
            F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20"), F.lit("about:blank")
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": record_id("original"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("block"),
    }
    record = F.concat(
        _build_header("WARC/1.1", warc_fields), "block", F.lit(b"\r\n\r\n")
    )
    return joined.select(
        record_id("page_id").alias("record_id"), record.alias("record")
    )


def parse_pages(records: DataFrame) -> DataFrame:
    """Parse the `header`, `http_header` and `payload` of archive records into typed columns.

    For responses, `payload_bytes` and `payload_digest` are computed from the bytes read. Revisits have a null
    `payload`; their size and digest come from the headers and describe the payload of the `refers_to` page.
    """
    is_response = _extract_header_field("header", "WARC-Type") == "response"
    declared_bytes = _extract_header_field("http_header", "Content-Length").cast("long")
    declared_digest = F.substring_index(
        _extract_header_field("header", "WARC-Payload-Digest"), ":", -1
    )
    return records.select(
        _parse_page_id(_extract_header_field("header", "WARC-Record-ID")).alias(
            "page_id"
        ),
        F.when(is_response, F.length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        F.when(is_response, F.sha2("payload", 256))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        _extract_header_field("header", "WARC-Type").alias("record_type"),
        _parse_page_id(_extract_header_field("header", "WARC-Refers-To")).alias(
            "refers_to"
        ),
        _extract_header_field("header", "WARC-Target-URI").alias("url"),
        F.when(is_response, F.col("payload")).alias("payload"),
    )


def _find_revisits(payloads: DataFrame) -> DataFrame:
    """Find pages that duplicate the payload of an `original` page. Only ids and digests are shuffled."""
    digests = stored(payloads.select("page_id", "digest"), "payload-digests")
    id_ranges = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("last")
    )
    duplicates = join_lookup(
        digests, id_ranges.filter("original < last").drop("last"), ["digest"], "inner"
    )
    return stored(duplicates.filter("page_id > original").distinct(), "revisits")


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a binary header, including the terminating blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def _extract_header_field(header: str, name: str) -> Column:
    return F.regexp_extract(header, rf"\r\n{name}: ([^\r]*)", 1)


def _parse_page_id(identifier: Column) -> Column:
    return F.regexp_extract(identifier, rf"^{_ID_PREFIX}(-?\d+)>$", 1).try_cast("long")
