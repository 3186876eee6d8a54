"""Exactly-once ingestion of profile fetches into the page store or quarantine."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, when
from pyspark.sql.streaming import StreamingQuery

from rosterloom.functions.text import null_to_empty
from rosterloom.sources.formats import PARQUET
from rosterloom.sources.inputs import SCHEMAS
from rosterloom.sources.tables import Store
from rosterloom.streaming.runner import Streams, await_queries


def rejection_reason() -> Column:
    """Return the reason for quarantining a fetch, or null if it is a valid page."""
    status = col("status")
    return (
        when(status.isNull(), "transport_error")
        .when(status.between(300, 399), "redirect")
        .when(status != 200, "http_error")
        .when(null_to_empty("html") == "", "empty_body")
    )


def _start_file_sink(
    streams: Streams, destination: str, condition: str
) -> StreamingQuery:
    """Append the fetches matching ``condition`` to a table partitioned by ``run_date``.

    The deduplication state holds one ID per fetch. Spark's file sink keeps a commit log, so
    readers never see files from an incomplete batch.
    """
    fetches_df = streams.read("profile_fetches").withColumn(
        "reason", rejection_reason()
    )
    writer = streams.writer(
        streams.distinct(fetches_df.filter(condition), "fetch_id"), destination
    )
    return writer.partitionBy("run_date").start(
        f"{streams.store.path}/{destination}", "parquet"
    )


def start_pages(streams: Streams) -> StreamingQuery:
    """Start a query that writes valid pages to ``pages``."""
    return _start_file_sink(streams, "pages", "reason IS NULL")


def start_quarantine(streams: Streams) -> StreamingQuery:
    """Start a query that writes invalid fetches to ``quarantine`` with their rejection reason."""
    return _start_file_sink(streams, "quarantine", "reason IS NOT NULL")


def read_ingested_fetches(store: Store, destination: str) -> DataFrame:
    """Read the fetches in ``pages`` or ``quarantine``, tagged with their destination."""
    schema = f"{SCHEMAS['profile_fetches']}, reason string"
    df = PARQUET.read(store.spark, f"{store.path}/{destination}", schema)
    return df.withColumn("destination", lit(destination))


def stream_fetch_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the available profile fetches and return each fetch with its destination."""
    streams = Streams(data_dir, Store(spark, out_dir))
    await_queries(start_pages(streams), start_quarantine(streams))
    ingested_df = read_ingested_fetches(streams.store, "pages").unionByName(
        read_ingested_fetches(streams.store, "quarantine")
    )
    digest = sha2("html", 256).alias("html_sha256")
    return ingested_df.select(
        "fetch_id", "url", "run_date", "destination", "reason", digest
    )
