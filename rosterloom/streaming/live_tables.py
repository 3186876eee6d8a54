"""Streaming roster and stats tables, updated as pages arrive instead of twice a week.

Both streams upsert whole rows by key, so replaying a micro-batch after a restart is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode_outer, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from rosterloom.functions.text import null_to_empty
from rosterloom.operators.attributes import split_value_by_type, with_cells
from rosterloom.operators.frontier import FETCH_ORDER, is_successful_fetch, latest_pages
from rosterloom.operators.upsert import KeyedTable
from rosterloom.plans.cards import extract_cards, with_slugs
from rosterloom.sites import CARD_FIELDS, RINGSIDE, Site
from rosterloom.sources.inputs import read_input
from rosterloom.sources.tables import Store
from rosterloom.streaming.runner import Streams, await_queries

_ROSTER_SCHEMA = (
    "slug string, img string, nick_name string, name string, weight_class string, record string, "
    "fetch_id bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, sightings bigint"
)
_STATS_SCHEMA = (
    "url string, fetched_at timestamp_ntz, fetch_id bigint, cells map<string,string>"
)


def live_roster(store: Store) -> KeyedTable:
    """Return the table holding the latest card for every slug seen so far."""
    return KeyedTable(store.table("live_roster"), _ROSTER_SCHEMA, ["slug"])


def live_stats(store: Store) -> KeyedTable:
    """Return the table of cells from each URL's latest fetch, regardless of write order."""
    return KeyedTable(
        store.table("live_stats"), _STATS_SCHEMA, ["url"], newest_by=FETCH_ORDER
    )


def start_roster(streams: Streams, site: Site = RINGSIDE) -> StreamingQuery:
    """Start a query that upserts one roster row per slug from incoming listing pages.

    Late pages count toward the aggregates but never overwrite a newer card. The slug rules are
    read once, when the stream starts.
    """
    rules_df = read_input(streams.store.spark, streams.data_dir, "slug_rules")
    pages_df = streams.read("listing_fetches").select(*FETCH_ORDER, "html")
    latest_card = max_by(
        struct(*CARD_FIELDS, "fetch_id"), struct(*FETCH_ORDER, "card_pos")
    )
    athletes_df = (
        with_slugs(
            extract_cards(streams.distinct(pages_df, "fetch_id"), site), rules_df
        )
        .groupBy("slug")
        .agg(
            latest_card.alias("card"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count("*").alias("sightings"),
        )
        .select("slug", "card.*", "first_seen", "last_seen", "sightings")
    )
    table = live_roster(streams.store)
    return streams.each_batch(
        athletes_df, "live_roster", lambda df, _: table.upsert(df)
    )


def start_stats(streams: Streams, site: Site = RINGSIDE) -> StreamingQuery:
    """Start a query that upserts the cells of successfully fetched profiles.

    Cells are stored in a map column, so new labels do not require a restart.
    """
    table = live_stats(streams.store)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(
            with_cells(latest_pages(batch_df, ["url"], *FETCH_ORDER), site.sections)
        )

    pages_df = streams.read("profile_fetches").filter(is_successful_fetch())
    return streams.each_batch(
        pages_df.select("url", *FETCH_ORDER, "html"), "live_stats", upsert_batch
    )


def stream_roster(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update ``live_roster`` from the available listing pages and return it."""
    store = Store(spark, out_dir)
    await_queries(start_roster(Streams(data_dir, store)))
    return live_roster(store).read()


def stream_stats_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update ``live_stats`` and return it exploded to one row per cell."""
    store = Store(spark, out_dir)
    await_queries(start_stats(Streams(data_dir, store)))
    cells_df = (
        live_stats(store).read().select("url", "fetch_id", explode_outer("cells"))
    )
    return split_value_by_type(
        cells_df.select("url", null_to_empty("key").alias("label"), "fetch_id", "value")
    )
