"""Read and write web pages as WARC 1.1 records with payload deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    isnotnull,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    sha2,
    struct,
    substring_index,
    when,
    xxhash64,
)

from playtrail.llm.corpus import read_table
from playtrail.llm.text import text_or_empty
from playtrail.llm.warc_files import (
    RECORD_TERMINATOR,
    CorruptArchiveError,
    normalise_archives,
    read_index,
    read_records,
)
from playtrail.operators.joins import lookup
from playtrail.sources.scratch import materialize, create_scratch_dir

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a WARC or HTTP header, including its trailing blank line. Null fields are omitted."""
    lines = (concat(lit(f"{name}: "), lit(value)) for name, value in fields.items())
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _format_record_id(page: Column) -> Column:
    return format_string("<urn:page:%s:%016x>", page["page_id"], page["check"])


def _parse_page_id(record_id: Column) -> Column:
    return regexp_extract(record_id, "^<urn:page:(-?[0-9]+):", 1).try_cast("bigint")


def build_warc_records(
    pages: DataFrame,
    min_revisit_bytes: int = 100,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Build one WARC `record` string per row of `page_id`, `url` and `html`.

    Among pages sharing a payload of at least `min_revisit_bytes`, the one with the smallest id is
    a response and the rest are revisits that refer to it. Null ids sort last, and duplicates of the
    response row are also responses. Null html is treated as empty. A null URL becomes
    `about:invalid`, and spaces, tabs and line breaks in URLs are percent-encoded. Other columns
    are ignored.
    """
    html = text_or_empty("html")
    url = coalesce(col("url").cast("string"), lit(_PLACEHOLDER_URL))
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    page_id = col("page_id").cast("bigint").alias("page_id")
    hashed_pages = pages.select(
        struct(page_id.isNull(), page_id, xxhash64(url, html).alias("check")).alias(
            "page"
        ),
        url.alias("url"),
        html.alias("html"),
        sha2(html, 256).alias("digest"),
    )
    duplicates = (
        hashed_pages.filter(octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            count("*").alias("pages"),
            _format_record_id(F.min("page")).alias("original"),
        )
        .filter(col("pages") > 1)
    )
    joined = lookup(
        hashed_pages,
        materialize(duplicates.drop("pages"), "repeated-pages"),
        ["digest"],
    )

    record_id = _format_record_id(col("page"))
    is_revisit = col("original") != record_id
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": octet_length("html").cast("string"),
    }
    payload = when(is_revisit, "").otherwise(col("html"))
    block = concat(_format_header("HTTP/1.1 200 OK", http_fields), payload)
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id,
        "WARC-Date": captured_at,
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(block).cast("string"),
    }
    return joined.select(
        concat(_format_header("WARC/1.1", fields), block).alias("record")
    )


def write_warc_files(records: DataFrame, output_dir: str) -> None:
    """Write `build_warc_records` output to a new directory as WARC files, each gzipped whole."""
    writer = records.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(output_dir, compression="gzip", lineSep=RECORD_TERMINATOR)


def archive_pages(
    pages: DataFrame, output_dir: str, **record_options: int | str
) -> None:
    """Write pages to `output_dir` as seekable, indexed WARC files; see `build_warc_records`."""
    staging_dir = f"{create_scratch_dir(pages.sparkSession, 'warc')}/streams"
    write_warc_files(build_warc_records(pages, **record_options), staging_dir)
    report = normalise_archives(pages.sparkSession, staging_dir, output_dir)
    if failure := report.filter(isnotnull("fault")).first():
        raise CorruptArchiveError(f"{failure.source}: {failure.fault}")


def read_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read one row per response or revisit record from a directory of normalised archives.

    Responses include `html`, from which size and digest are recomputed. Revisits have null `html`
    and take both from their headers; `refers_to` is the id of the page that stores the payload.
    """
    index = read_index(spark, archive_dir).filter(
        col("type").isin("response", "revisit")
    )
    fields = col("fields")
    is_response = fields["warc-type"] == "response"
    declared_bytes = col("http_fields")["content-length"].try_cast("bigint")
    declared_digest = substring_index(fields["warc-payload-digest"], ":", -1)
    return read_records(index).select(
        _parse_page_id(fields["warc-record-id"]).alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        coalesce(when(is_response, sha2("payload", 256)), declared_digest).alias(
            "payload_digest"
        ),
        fields["warc-type"].alias("record_type"),
        _parse_page_id(fields["warc-refers-to"]).alias("refers_to"),
        nullif(fields["warc-target-uri"], lit(_PLACEHOLDER_URL)).alias("url"),
        when(is_response, col("payload").cast("string")).alias("html"),
    )


def run_archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read the archives back and return each page's record metadata."""
    archive_dir = create_scratch_dir(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return read_pages(spark, archive_dir).drop("html")
