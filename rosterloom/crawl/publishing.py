"""End-to-end pipeline from the live site to the published table.

Runs the same stages as a refresh, but each stage first fetches the pages it needs. A retried or
resumed stage therefore requests only the pages that are still missing.
"""

from dataclasses import KW_ONLY, dataclass, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rosterloom.crawl.live import Crawl
from rosterloom.operators.fetch import Fetcher, RetryPolicy
from rosterloom.plans.refresh import Refresh, refresh_and_read_cells
from rosterloom.sites import RINGSIDE
from rosterloom.sources.http import HttpFetcher
from rosterloom.sources.tables import Store

# Each row of ``site_listings`` provides the base URL for its own pages.
LISTED_SITE = replace(RINGSIDE, listing_url="{page_url}{page_no}")
# Placeholder ID: the roster does not record which listing an athlete came from.
_NO_LISTING_ID = -1


@dataclass(frozen=True)
class LiveRefresh(Refresh):
    """A refresh that crawls the data directory's ``site_listings`` and logs fetches to the store.

    Pages are fetched once per ``run_date``. By default, no HTTP status triggers a retry.
    """

    _: KW_ONLY
    run_date: date
    fetcher: Fetcher = HttpFetcher()
    retries: RetryPolicy = RetryPolicy(when_busy=False)

    def _crawl(self) -> Crawl:
        log_dir = f"{self.store.path}/fetch_logs"
        return Crawl(
            self.store.spark,
            log_dir,
            self.run_date,
            self.fetcher,
            self.site,
            self.retries,
        )

    def _listing_fetches(self) -> DataFrame:
        return self._crawl().fetch_listings(self._input("site_listings"))

    def _profile_fetches(self, roster: DataFrame) -> DataFrame:
        return self._crawl().fetch_profiles(
            roster.withColumn("listing_id", lit(_NO_LISTING_ID))
        )


def crawl_to_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **crawling
) -> DataFrame:
    """Crawl the site, run all three stages and return the published table with one row per cell.

    ``crawling`` accepts the ``fetcher``, ``retries`` and ``run_date`` options of :class:`LiveRefresh`.
    """
    crawling.setdefault("run_date", datetime.now(UTC).date())
    return refresh_and_read_cells(
        LiveRefresh(data_dir, Store(spark, out_dir), LISTED_SITE, **crawling)
    )
