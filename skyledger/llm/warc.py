"""Read WARC archives, and write web pages to them with payload deduplication."""

import json
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.corpus import text_or_empty
from skyledger.llm.warc_source import WarcSource
from skyledger.scratch import Workspace
from skyledger.sources.folders import qualify_path

# Below this size, the revisit headers would be larger than the payload they replace.
MIN_REVISIT_BYTES = 100
PAGE_ID_HEADER = "Page-ID"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URI = "about:blank"


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    payloads: bool = True,
    header_columns: Mapping[str, str] | None = None,
    **options: str | int,
) -> DataFrame:
    """Read the records matching `where` from a WARC file or all archives under a directory.

    Predicates on header columns are pushed down and evaluated before a record's block is read.
    `header_columns` adds more header columns, e.g. `{"address": "WARC-IP-Address"}`. If `payloads`
    is false, no blocks are decoded. Missing headers are null, and a directory without archives
    returns no rows. `options` are passed to `WarcSource`.
    """
    _register_data_source(spark)
    options = {
        "minPartitions": spark.sparkContext.defaultParallelism,
        "payloads": payloads,
        "headerColumns": json.dumps(dict(header_columns or {})),
        **options,
    }
    records = (
        spark.read.format(WarcSource.name())
        .options(**options)
        .load(qualify_path(spark, path))
    )
    # A loaded Python data source retains its last pushed filters, which would leak into the next
    # query. The nondeterministic filter is a pushdown barrier, so the source only sees `where`.
    return records.filter(where).filter(F.spark_partition_id() >= 0)


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    **options: str | int,
) -> None:
    """Append one WARC record to `output_dir` for each row of `page_id`, `url` and `html`.

    The payload is the UTF-8 HTML, of any length; null is treated as empty. Identical payloads of
    at least `min_revisit_bytes` are deduplicated: the first row by `page_id` (nulls last) and then
    `url` becomes a response record, and the rest become revisit records that refer to it. Non-null
    ids are written to the `Page-ID` header, and a null URL becomes `about:blank`. Empty input
    creates the directory but no files. Other columns are ignored regardless of name. `options`
    are passed to `WarcSource`.
    """
    spark = pages.sparkSession
    _register_data_source(spark)
    payload = text_or_empty("html").cast("binary")
    page = F.struct(F.isnull("page_id").alias("nameless"), "page_id", "url").alias(
        "page"
    )
    hashed_pages = pages.select(
        page,
        F.length(payload).alias("size"),
        F.sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )
    with Workspace() as workspace:
        candidates = hashed_pages.filter(F.col("size") >= min_revisit_bytes).drop(
            "payload"
        )
        candidates = workspace.store(
            candidates.withColumn("row", F.monotonically_increasing_id())
        )
        first_page = F.min(F.struct("page", "row")).alias("original")
        duplicates = candidates.groupBy("digest").agg(
            first_page, F.count("*").alias("copies")
        )
        duplicates = duplicates.filter("copies > 1").withColumn(
            "uuid", F.expr("uuid()")
        )
        originals = workspace.store(duplicates.drop("copies"))

        # Build revisits from the payload-free table, so only one copy of each payload is retained.
        revisits = (
            candidates.join(originals, "digest")
            .filter("row != original.row")
            .drop("row")
        )
        joined = hashed_pages.join(originals, "digest", "left")
        original_records = joined.filter("page = original.page").dropDuplicates(
            ["digest"]
        )
        records = joined.filter(F.isnull("uuid")).unionByName(original_records)
        records = records.unionByName(revisits, allowMissingColumns=True)
        writer = _to_warc_records(
            records, captured_at or datetime.now(UTC)
        ).write.options(**options)
        writer.format(WarcSource.name()).mode("append").save(
            qualify_path(spark, output_dir)
        )


def _to_warc_records(df: DataFrame, captured_at: datetime) -> DataFrame:
    is_revisit = F.isnull("payload")
    original_id = F.concat(F.lit("<urn:uuid:"), "uuid", F.lit(">"))
    date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.when(~is_revisit, original_id),
        "WARC-Date": date,
        "WARC-Target-URI": F.coalesce("page.url", F.lit(UNKNOWN_URI)),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, original_id),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.page.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        PAGE_ID_HEADER: F.col("page.page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    http_header = F.format_string(HTTP_HEADER_TEMPLATE, "size").cast("binary")
    return df.select(
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.concat(http_header, F.coalesce("payload", F.lit(b""))).alias("block"),
    )


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
