"""Streaming crawl health metrics: ten-minute request aggregates and failure bursts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from rosterloom.crawl.worklists import union_fetch_logs
from rosterloom.operators.frontier import FETCH_ORDER, is_failure
from rosterloom.operators.ordering import sessionize
from rosterloom.operators.skew import salted_join
from rosterloom.operators.upsert import KeyedTable
from rosterloom.sources.scratch import materialize
from rosterloom.sources.tables import Store
from rosterloom.streaming.runner import Streams, await_queries, is_batch_committed
from rosterloom.streaming.timeline import read_history, append_history, get_time_range

BURST_GAP = timedelta(minutes=10)
MIN_OUTAGE_FAILURES = 5

_WINDOWS_SCHEMA = (
    "kind string, window_start timestamp_ntz, requests bigint, retries bigint, "
    "transport_errors bigint, http_errors bigint, mean_elapsed_ms double, max_elapsed_ms int"
)
_BURSTS_SCHEMA = (
    "listing_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, failures bigint, "
    "urls bigint, throttled bigint"
)


def fetch_health(store: Store) -> KeyedTable:
    """Return the table of request metrics per fetch kind and ten-minute window."""
    return KeyedTable(
        store.table("fetch_health"), _WINDOWS_SCHEMA, ["kind", "window_start"]
    )


def failure_bursts(store: Store) -> KeyedTable:
    """Return the table of all bursts, including short ones that late data may turn into outages."""
    return KeyedTable(
        store.table("failure_bursts"), _BURSTS_SCHEMA, ["listing_id", "started_at"]
    )


def start_health(streams: Streams) -> StreamingQuery:
    """Start a query that upserts windowed request metrics, including updates from late data."""
    requests_df = union_fetch_logs(
        streams.read("listing_fetches"), streams.read("profile_fetches")
    )
    metrics_df = (
        requests_df.select("kind", *FETCH_ORDER, "attempt", "status", "elapsed_ms")
        .transform(streams.distinct, "kind", "fetch_id")
        .groupBy(
            "kind", window("fetched_at", "10 minutes")["start"].alias("window_start")
        )
        .agg(
            count("*").alias("requests"),
            count_if(col("attempt") > 1).alias("retries"),
            count_if(isnull("status")).alias("transport_errors"),
            count_if(col("status") >= 400).alias("http_errors"),
            avg("elapsed_ms").alias("mean_elapsed_ms"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
    )
    table = fetch_health(streams.store)
    return streams.each_batch(
        metrics_df, "fetch_health", lambda df, _: table.upsert(df)
    )


def find_bursts(failures_df: DataFrame) -> DataFrame:
    """Sessionize each listing's failures into bursts, split at gaps of ``BURST_GAP`` or more."""
    sessionized_df = sessionize(
        failures_df.distinct(),
        ["listing_id"],
        FETCH_ORDER,
        "fetched_at",
        lambda previous, current: current - previous >= BURST_GAP,
        "burst",
    )
    bursts_df = sessionized_df.groupBy("listing_id", "burst").agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        count("*").alias("failures"),
        count_distinct("url").alias("urls"),
        count_if(col("status") == 429).alias("throttled"),
    )
    return bursts_df.drop("burst")


def _time_range_per_listing(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    return df.groupBy("listing_id").agg(
        F.min(start_col).alias("start"), F.max(end_col).alias("end")
    )


def process_failure_batch(batch_df: DataFrame, batch_id: int, store: Store) -> None:
    """Append a micro-batch of failures to the history and recompute only the affected bursts."""
    history_path = f"{store.path}/stream_history/failures"
    bursts_table = failure_bursts(store)
    batch_df = materialize(batch_df)
    if is_batch_committed(bursts_table, batch_id) or batch_df.isEmpty():
        return
    append_history(batch_df, history_path)
    if not bursts_table.table.exists():
        bursts_table.upsert(find_bursts(batch_df), batch=batch_id)
        return

    start, end = col("start"), col("end")
    ranges_df = _time_range_per_listing(batch_df, "fetched_at", "fetched_at")
    existing_df = bursts_table.read(matching=ranges_df.select("listing_id"))
    within_gap = (col("ended_at") > start - BURST_GAP) & (
        col("started_at") < end + BURST_GAP
    )
    affected_df = materialize(
        existing_df.join(ranges_df, "listing_id")
        .filter(within_gap)
        .select(*existing_df.columns)
    )
    combined_df = ranges_df.union(
        affected_df.select("listing_id", "started_at", "ended_at")
    )
    ranges_df = materialize(_time_range_per_listing(combined_df, "start", "end"))
    failures_df = (
        read_history(batch_df, history_path, *get_time_range(ranges_df, "start", "end"))
        .transform(salted_join, ranges_df, ["listing_id"], ["fetch_id"])
        .filter(col("fetched_at").between(start, end))
        .select(*batch_df.columns)
    )
    bursts_table.upsert(find_bursts(failures_df), delete=affected_df, batch=batch_id)


def start_outages(streams: Streams) -> StreamingQuery:
    """Stream failed profile fetches into ``failure_bursts``. A late row may merge two bursts."""
    failures_df = streams.read("profile_fetches").filter(is_failure())
    return streams.each_batch(
        failures_df.select("listing_id", *FETCH_ORDER, "url", "status"),
        "failure_bursts",
        lambda batch_df, batch_id: process_failure_batch(
            batch_df, batch_id, streams.store
        ),
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update and return ``fetch_health``: requests, failures and latency per ten-minute window."""
    store = Store(spark, out_dir)
    await_queries(start_health(Streams(data_dir, store)))
    return fetch_health(store).read()


def stream_outages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update ``failure_bursts`` and return the bursts that meet the outage threshold."""
    store = Store(spark, out_dir)
    await_queries(start_outages(Streams(data_dir, store)))
    return failure_bursts(store).read().filter(col("failures") >= MIN_OUTAGE_FAILURES)
