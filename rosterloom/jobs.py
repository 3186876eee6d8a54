"""Registry of the jobs and streams that the CLI can run by name."""

from rosterloom.analytics import distributions, divisions, similar
from rosterloom.crawl import (
    links,
    monitoring,
    page_store,
    publishing,
    selectors,
    worklists,
)
from rosterloom.history import careers, identity, snapshots, visits
from rosterloom.models import next_bout, reach, styles, weight_class
from rosterloom.plans import (
    cards,
    curate,
    exports,
    incremental,
    merge,
    refresh,
    republish,
    roster,
    stats,
    web_pages,
)
from rosterloom.quality import profiling, sketches, validation
from rosterloom.streaming import column_types, health, ingest, live_tables, matching

JOBS = {
    job.__name__: job
    for job in (
        roster.roster_build,
        stats.stats_build,
        stats.stats_build_compat,
        stats.percent_corrections,
        curate.curate_athletes,
        curate.curate_strict,
        curate.curated_column_names,
        curate.athlete_table,
        refresh.full_refresh,
        refresh.refresh_resume,
        refresh.crawl_gaps,
        publishing.crawl_to_publish,
        republish.curated_republish,
        merge.roster_upsert,
        merge.stats_upsert,
        incremental.stats_incremental,
        cards.card_extract,
        stats.section_extract,
        web_pages.html_select_blocks,
        web_pages.html_first_fields,
        exports.attributes_widen,
        exports.cards_csv_export,
        exports.api_documents,
        exports.serving_database_load,
        worklists.listing_frontier,
        worklists.profile_lookup,
        worklists.refetch_worklist,
        monitoring.listing_completeness,
        monitoring.crawl_concurrency,
        page_store.page_store_compact,
        selectors.selector_drift,
        selectors.selector_repair,
        selectors.stats_recovered,
        links.redirect_resolve,
        links.link_discovery,
        links.opponent_rank,
        links.slug_repair,
        snapshots.roster_backfill,
        snapshots.roster_changes,
        snapshots.roster_history,
        careers.record_progress,
        careers.win_streaks,
        careers.division_moves,
        visits.visit_attributes,
        visits.pair_quarantine,
        visits.stats_as_of,
        identity.namesake_losses,
        identity.identity_clusters,
        validation.stage_validation,
        profiling.column_profile,
        profiling.type_blockers,
        profiling.label_drift,
        sketches.label_cardinality_approx,
        sketches.frequent_values_approx,
        divisions.division_leaderboard,
        divisions.division_summary,
        distributions.stat_percentiles,
        distributions.stat_outliers,
        distributions.stat_quantiles_approx,
        similar.similar_athletes_approx,
        weight_class.weight_class_model,
        reach.reach_imputation,
        styles.style_clusters,
        next_bout.next_bout_model,
        ingest.stream_fetch_ingest,
        live_tables.stream_roster,
        live_tables.stream_stats_upsert,
        health.stream_fetch_health,
        health.stream_outages,
        matching.stream_card_profile_join,
        column_types.stream_type_inference,
    )
}

STREAMS = {
    "pages": ingest.start_pages,
    "quarantine": ingest.start_quarantine,
    "live_roster": live_tables.start_roster,
    "live_stats": live_tables.start_stats,
    "fetch_health": health.start_health,
    "failure_bursts": health.start_outages,
    "card_matches": matching.start_matching,
    "column_types": column_types.start_column_types,
}
