"""Forward as-of join of each listing card to the next fetch of its profile.

A stream-stream join would need a watermark, and would pair every card of a frequently listed slug
with every fetch of its profile. Instead, cards and fetches are unioned and ordered by event time,
and each card is matched to the next profile fetch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from rosterloom.operators.frontier import FETCH_ORDER
from rosterloom.operators.ordering import with_running_aggregate
from rosterloom.operators.skew import salted_join
from rosterloom.operators.upsert import KeyedTable
from rosterloom.plans.cards import extract_cards, with_slugs
from rosterloom.sites import RINGSIDE, Site
from rosterloom.sources.inputs import read_input
from rosterloom.sources.scratch import materialize
from rosterloom.sources.tables import Store
from rosterloom.streaming.runner import Streams, await_queries, is_batch_committed
from rosterloom.streaming.timeline import (
    timestamp_ntz_literal,
    read_history,
    append_history,
    get_time_range,
)

MAX_WAIT = timedelta(hours=1)

_ATHLETE_KEYS = ["slug", "listing_id"]
_MATCHES_SCHEMA = (
    "listing_fetch_id bigint, slug string, listed_at timestamp_ntz, profile_fetch_id bigint, "
    "profile_at timestamp_ntz"
)


def card_matches(store: Store) -> KeyedTable:
    """Return the table of each card's earliest matching profile fetch (null while unmatched)."""
    return KeyedTable(
        store.table("card_matches"), _MATCHES_SCHEMA, ["listing_fetch_id", "slug"]
    )


def match_cards(events_df: DataFrame) -> DataFrame:
    """Match each card event to the athlete's next profile fetch within ``MAX_WAIT``, if any."""
    profile_fetch = when(~col("is_card"), struct(*FETCH_ORDER))
    latest_first = [desc("fetched_at"), "is_card", "fetch_id"]
    within_max_wait = col("next.fetched_at") <= col("fetched_at") + MAX_WAIT
    return (
        with_running_aggregate(
            events_df.distinct(),
            _ATHLETE_KEYS,
            latest_first,
            F.min,
            profile_fetch,
            "next",
        )
        .filter("is_card")
        .withColumn("next", when(within_max_wait, col("next")))
        .selectExpr(
            "fetch_id AS listing_fetch_id",
            "slug",
            "fetched_at AS listed_at",
            "next.fetch_id AS profile_fetch_id",
            "next.fetched_at AS profile_at",
        )
    )


def process_event_batch(batch_df: DataFrame, batch_id: int, store: Store) -> None:
    """Append a micro-batch of card and profile events to the history and rematch affected cards."""
    history_path = f"{store.path}/stream_history/sightings"
    matches_table = card_matches(store)
    affected_df = batch_df = materialize(batch_df)
    if is_batch_committed(matches_table, batch_id) or batch_df.isEmpty():
        return
    append_history(batch_df, history_path)
    if matches_table.table.exists():
        # Extend the range by MAX_WAIT on both sides: an earlier card may match a fetch in this
        # batch, and a card in this batch may match a later fetch.
        earliest, latest = get_time_range(batch_df, "fetched_at", "fetched_at")
        athlete_keys_df = batch_df.select(*_ATHLETE_KEYS).distinct()
        affected_df = (
            read_history(batch_df, history_path, earliest - MAX_WAIT, latest + MAX_WAIT)
            .filter(
                ~col("is_card") | (col("fetched_at") <= timestamp_ntz_literal(latest))
            )
            .transform(
                salted_join, athlete_keys_df, _ATHLETE_KEYS, ["fetch_id"], "left_semi"
            )
        )
    matches_table.upsert(match_cards(affected_df), batch=batch_id)


def start_matching(streams: Streams, site: Site = RINGSIDE) -> StreamingQuery:
    """Start the ``card_matches`` query. Either side may arrive first, with unbounded lateness."""
    rules_df = read_input(streams.store.spark, streams.data_dir, "slug_rules")
    pages_df = streams.read("listing_fetches").select(
        "listing_id", *FETCH_ORDER, "html"
    )
    cards_df = with_slugs(extract_cards(pages_df, site), rules_df).withColumn(
        "is_card", lit(True)
    )
    profiles_df = (
        streams.read("profile_fetches")
        .withColumns({"slug": site.slug_of(), "is_card": lit(False)})
        .filter("status = 200 AND slug IS NOT NULL")
    )
    columns = [*_ATHLETE_KEYS, *FETCH_ORDER, "is_card"]
    events_df = cards_df.select(*columns).union(profiles_df.select(*columns))
    return streams.each_batch(
        events_df,
        "card_matches",
        lambda batch_df, batch_id: process_event_batch(
            batch_df, batch_id, streams.store
        ),
    )


def stream_card_profile_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update and return ``card_matches``, including cards with no match within ``MAX_WAIT``."""
    store = Store(spark, out_dir)
    await_queries(start_matching(Streams(data_dir, store)))
    return card_matches(store).read()
