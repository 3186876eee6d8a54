"""Live crawler that writes the two fetch logs read by all downstream jobs.

Pages are always persisted before they are read, so a restart fetches only the missing ones.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, monotonically_increasing_id, nvl2

from rosterloom.crawl.worklists import union_fetch_logs, get_listing_totals
from rosterloom.operators.fetch import (
    Fetcher,
    RetryPolicy,
    fetch_pages,
    iter_pending_batches,
)
from rosterloom.operators.frontier import (
    is_failure,
    build_key_frontier,
    build_page_frontier,
)
from rosterloom.plans.roster import read_listings, deduplicate_cards
from rosterloom.sites import RINGSIDE, Site
from rosterloom.sources.files import exists
from rosterloom.sources.formats import PARQUET
from rosterloom.sources.http import HttpFetcher
from rosterloom.sources.inputs import SCHEMAS, input_path
from rosterloom.sources.tables import Table, create_empty_df

WAVE_SIZE = 1_000_000

_PAGES_SCHEMA = "url string, attempts int, status int, html string, error string"
# Columns the crawler logs in addition to those read by other jobs: the original URL before any
# redirects, and whether the request was the last one made for that URL.
_EXTRA_COLUMNS_BY_TABLE = {
    "listing_fetches": "redirect_to string, target_url string, is_last boolean",
    "profile_fetches": "target_url string, is_last boolean",
}
# Size of the id range that ``monotonically_increasing_id`` reserves for each partition.
_IDS_PER_TASK = 2**33


def fetch_missing_pages(
    frontier: DataFrame,
    table: Table,
    fetcher: Fetcher,
    max_concurrency: int = 100,
    retry_policy: RetryPolicy = RetryPolicy(),
    wave_size: int = WAVE_SIZE,
) -> DataFrame:
    """Fetch URLs missing from ``table``, append the last request for each, and return the table."""
    for batch in iter_pending_batches(
        frontier.select("url"), table.read(if_absent=_PAGES_SCHEMA), wave_size
    ):
        last_requests = fetch_pages(
            batch, fetcher, max_concurrency, retry_policy
        ).filter("is_last")
        table.append(
            last_requests.selectExpr(
                "url", "attempt AS attempts", "status", "html", "error"
            )
        )
    return table.read(if_absent=_PAGES_SCHEMA)


@dataclass(frozen=True)
class Crawl:
    """A scheduled crawl that writes to a data directory. Reruns retry only failed or missing URLs."""

    spark: SparkSession
    data_dir: str
    run_date: date
    fetcher: Fetcher = HttpFetcher()
    site: Site = RINGSIDE
    retries: RetryPolicy = RetryPolicy()
    wave_size: int = WAVE_SIZE

    def run(self, listings: DataFrame, slug_rules: DataFrame) -> DataFrame:
        """Fetch the listings and then the profile of every slug on them.

        Returns this run's requests, including redirects and retries, without response bodies.
        """
        cards = read_listings(self.fetch_listings(listings), self.site).cards
        self.fetch_profiles(deduplicate_cards(cards, slug_rules))
        requests = union_fetch_logs(*map(self._logged, _EXTRA_COLUMNS_BY_TABLE))
        return requests.select("kind", *requests.drop("kind", "html").columns)

    def fetch_listings(self, listings: DataFrame) -> DataFrame:
        """Fetch all pages of each ``listing_id``, paginating by the total count on its first page.

        ``listings`` must also contain any other columns referenced by the site's URL template.
        """
        table_name, site = "listing_fetches", self.site

        def fetch(totals: DataFrame) -> DataFrame:
            pages = build_page_frontier(totals, site.listing_url, site.page_size)
            return self._fetch(
                table_name,
                pages["listing_id", "page_no", "url"],
                site.max_open_listings,
            )

        first_pages = fetch(listings.withColumn("total", lit(0)))
        return fetch(listings.join(get_listing_totals(first_pages, site), "listing_id"))

    def fetch_profiles(self, athletes: DataFrame) -> DataFrame:
        """Fetch the profile page for each ``slug`` and log it under its ``listing_id``."""
        profiles = build_key_frontier(athletes, "slug", self.site.profile_base)[
            "listing_id", "url"
        ]
        return self._fetch("profile_fetches", profiles, self.site.max_open_profiles)

    def _log(self, table_name: str) -> DataFrame:
        path = input_path(self.data_dir, table_name)
        schema = f"{SCHEMAS[table_name]}, {_EXTRA_COLUMNS_BY_TABLE[table_name]}"
        if not exists(self.spark, path):
            return create_empty_df(self.spark, schema)
        return PARQUET.read(self.spark, path, schema)

    def _logged(self, table_name: str) -> DataFrame:
        return self._log(table_name).filter(col("run_date") == self.run_date)

    def _outcomes(self, table_name: str) -> DataFrame:
        """Return the last request for each target URL, with ``url`` set to the pre-redirect URL."""
        return (
            self._logged(table_name)
            .filter("is_last")
            .withColumn("url", col("target_url"))
        )

    def _fetch(
        self, table_name: str, frontier: DataFrame, max_concurrency: int
    ) -> DataFrame:
        """Fetch this run's pending URLs and return all of its pages, keyed by target URL."""
        is_retryable = is_failure() if self.retries.when_busy else isnull("status")
        fetch_log = self._log(table_name)
        id_offset = (fetch_log.agg(F.max("fetch_id")).first()[0] or 0) + 1
        for batch in iter_pending_batches(
            frontier, self._outcomes(table_name).filter(~is_retryable), self.wave_size
        ):
            requests = fetch_pages(
                batch, self.fetcher, max_concurrency, self.retries
            ).withColumns(
                {
                    "fetch_id": monotonically_increasing_id() + id_offset,
                    "run_date": lit(self.run_date),
                    "target_url": col("url"),
                    "url": col("requested_url"),
                }
            )
            if table_name == "listing_fetches":
                # Listings are keyed by page number, so a redirect body would be read as the page.
                requests = requests.withColumn(
                    "html", nvl2("redirect_to", lit(None), "html")
                )
            requests.to(fetch_log.schema).write.parquet(
                input_path(self.data_dir, table_name), mode="append"
            )
            id_offset += max_concurrency * _IDS_PER_TASK
        return self._outcomes(table_name).withColumns(
            {
                "html": nvl2("redirect_to", lit(None), "html"),
                "redirect_to": lit(None).cast("string"),
            }
        )
