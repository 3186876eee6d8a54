"""Tests that partitioning-sensitive jobs return the same rows after shuffle output is lost."""

import pytest

from rosterloom.analytics import distributions
from rosterloom.crawl import monitoring, page_store
from rosterloom.history import identity, snapshots
from tests.helpers import assert_matches_sql
from tests.test_against_sql import SQL_BY_JOB


@pytest.mark.parametrize(
    "job",
    [
        snapshots.roster_backfill,
        page_store.page_store_compact,
        monitoring.crawl_concurrency,
        distributions.stat_percentiles,
        identity.identity_clusters,
    ],
    ids=lambda job: job.__name__,
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, as_if_large, awkward_dir, losses, job, request
):
    if job is not snapshots.roster_backfill and not request.config.getoption(
        "thorough", False
    ):
        pytest.skip("runs only with --thorough")
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, SQL_BY_JOB[job])
    assert losses
