"""Check that every job expressible in SQL matches its DuckDB reference query."""

import pytest

from rosterloom.analytics import distributions, divisions
from rosterloom.analytics import duckdb_sql as analytics_sql
from rosterloom.crawl import duckdb_sql as crawl_sql
from rosterloom.crawl import links, monitoring, page_store, worklists
from rosterloom.history import careers, identity, snapshots, visits
from rosterloom.history import duckdb_sql as history_sql
from rosterloom.plans import duckdb_sql as plans_sql
from rosterloom.plans import exports
from rosterloom.quality import duckdb_sql as quality_sql
from rosterloom.quality import profiling, validation
from rosterloom.streaming import column_types, health, ingest
from rosterloom.streaming import duckdb_sql as streaming_sql
from tests.helpers import assert_matches_sql, run_job

SQL_BY_JOB = {
    exports.attributes_widen: plans_sql.ATTRIBUTES_WIDEN,
    exports.api_documents: plans_sql.API_DOCUMENTS,
    exports.cards_csv_export: plans_sql.CARDS_CSV_EXPORT,
    worklists.profile_lookup: crawl_sql.PROFILE_LOOKUP,
    worklists.refetch_worklist: crawl_sql.REFETCH_WORKLIST,
    monitoring.crawl_concurrency: crawl_sql.CRAWL_CONCURRENCY,
    page_store.page_store_compact: crawl_sql.PAGE_STORE_COMPACT,
    links.redirect_resolve: crawl_sql.REDIRECT_RESOLVE,
    snapshots.roster_backfill: history_sql.ROSTER_BACKFILL,
    snapshots.roster_changes: history_sql.ROSTER_CHANGES,
    snapshots.roster_history: history_sql.ROSTER_HISTORY,
    careers.record_progress: history_sql.RECORD_PROGRESS,
    careers.win_streaks: history_sql.WIN_STREAKS,
    careers.division_moves: history_sql.DIVISION_MOVES,
    visits.visit_attributes: history_sql.VISIT_ATTRIBUTES,
    visits.pair_quarantine: history_sql.PAIR_QUARANTINE,
    visits.stats_as_of: history_sql.STATS_AS_OF,
    identity.namesake_losses: history_sql.NAMESAKE_LOSSES,
    identity.identity_clusters: history_sql.IDENTITY_CLUSTERS,
    validation.stage_validation: quality_sql.STAGE_VALIDATION,
    profiling.column_profile: quality_sql.COLUMN_PROFILE,
    profiling.type_blockers: quality_sql.TYPE_BLOCKERS,
    profiling.label_drift: quality_sql.LABEL_DRIFT,
    divisions.division_leaderboard: analytics_sql.DIVISION_LEADERBOARD,
    divisions.division_summary: analytics_sql.DIVISION_SUMMARY,
    distributions.stat_percentiles: analytics_sql.STAT_PERCENTILES,
    distributions.stat_outliers: analytics_sql.STAT_OUTLIERS,
    ingest.stream_fetch_ingest: streaming_sql.STREAM_FETCH_INGEST,
    health.stream_fetch_health: streaming_sql.STREAM_FETCH_HEALTH,
    health.stream_outages: streaming_sql.STREAM_OUTAGES,
    column_types.stream_type_inference: streaming_sql.STREAM_TYPE_INFERENCE,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(run_job(job, spark, data_dir), data_dir, SQL_BY_JOB[job])
