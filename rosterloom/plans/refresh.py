"""Scheduled refresh: run the roster, stats and curate stages in order, with retry and resume.

Each stage reads the previous stage's stored output. Every attempt is recorded in the run's journal
under ``refresh_runs/``, which also determines where a restarted run resumes.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exists,
    expr,
    lit,
    when,
)

from rosterloom.functions.numbers import RECORD_PARTS, to_number
from rosterloom.operators.attributes import TooManyLabelsError, unpivot_attributes
from rosterloom.operators.frontier import fill_template
from rosterloom.plans.curate import (
    SOURCE_ROW,
    curate,
    curated_cells,
    infer_stage_types,
    publish_curated,
    source_rows,
    stage_curated,
)
from rosterloom.plans.roster import (
    EmptyRosterError,
    prepare_roster,
    read_listings,
    deduplicate_cards,
)
from rosterloom.plans.stats import store_stats, find_unfetched_profiles
from rosterloom.sites import RINGSIDE, Site
from rosterloom.sources.files import Journal, list_names
from rosterloom.sources.inputs import read_input, read_inputs
from rosterloom.sources.tables import Store, create_empty_df

log = logging.getLogger(__name__)

# Max retries per stage, in run order. Curate reads only stored tables, so a retry would also fail.
STAGE_RETRIES = {"roster": 3, "stats": 3, "curate": 0}

_CELLS_SCHEMA = (
    "slug string, row_index bigint, column_name string, column_type string, "
    "number_value double, text_value string"
)
_SUMMARY_SCHEMA = "slug string, row_no bigint, stat_count bigint, wins bigint, losses bigint, draws bigint"


class IncompleteCrawlError(RuntimeError):
    """A strict refresh found unparseable counters or expected pages that were never fetched."""


class OptionMismatchError(ValueError):
    """The options for resuming a run differ from those it started with."""


class StageMismatchError(RuntimeError):
    """The roster, stats and curated tables do not contain the same athletes."""


def check_same_slugs(*tables: DataFrame) -> None:
    """Raise ``StageMismatchError`` unless every slug appears exactly once in each table."""
    tagged = [
        table.select("slug", lit(i).alias("side")) for i, table in enumerate(tables)
    ]
    counts = array(*(count_if(col("side") == i) for i in range(len(tables))))
    slug_counts = (
        reduce(DataFrame.union, tagged).groupBy("slug").agg(counts.alias("counts"))
    )
    if mismatch := slug_counts.filter(
        exists("counts", lambda count: count != 1)
    ).first():
        raise StageMismatchError(
            f"the tables hold {mismatch.slug!r} {mismatch.counts} times"
        )


@dataclass(frozen=True)
class Refresh:
    """Refresh pipeline for one data directory and store. Stages can also be run individually.

    With ``strict``, an incomplete crawl fails before overwriting any data. With ``compat``,
    percentages are parsed from their first two characters.
    """

    data_dir: str
    store: Store
    site: Site = RINGSIDE
    strict: bool = False
    compat: bool = False

    def roster(self) -> None:
        fetches = self._listing_fetches()
        rules = self._input("slug_rules")
        roster = prepare_roster(fetches, rules, self.store, self.site)
        if self.strict:
            self._require_complete(roster)
        self.store.table("roster").replace(roster)

    def stats(self) -> None:
        roster = self.store.table("roster").read()
        store_stats(
            roster, self._profile_fetches(roster), self.store, self.site, self.compat
        )

    def curate(self) -> None:
        roster = self.store.table("roster").read()
        stats = self.store.table("stats").read()
        # The slug check guarantees that the join drops no rows, so ``row_no`` can serve as the
        # row index and types can be inferred before the join.
        types = infer_stage_types(roster, stats)
        staged = stage_curated(curate(roster, stats, types, renumber=False), self.store)
        check = partial(check_same_slugs, roster, stats, source_rows(staged.read()))
        publish_curated(staged, self.store, check)

    def run(self, resume: bool = False) -> None:
        """Start a new run or, with ``resume``, complete the latest run's unfinished stages.

        A resumed run keeps its original site and options. Options left at their defaults inherit
        the saved values, and conflicting values raise ``OptionMismatchError``.
        """
        run_count = len(list_names(self.store.spark, f"{self.store.path}/refresh_runs"))
        journal = self.journal(max(run_count - 1, 0) if resume else run_count)
        refresh = self._as_begun(Journal(self.store.spark, f"{journal.folder}/options"))
        entries = map(journal.read, range(len(journal)))
        finished_stages = {
            entry["stage"] for entry in entries if entry["outcome"] == "finished"
        }
        for stage, max_retries in STAGE_RETRIES.items():
            if stage not in finished_stages:
                _run_with_retries(stage, getattr(refresh, stage), max_retries, journal)

    def publishes(self, resume: bool = False) -> bool:
        """Run the refresh and return whether there were any athletes to publish."""
        try:
            self.run(resume)
        except EmptyRosterError as error:
            log.error("nothing was published: %s", error)
            return False
        return True

    def journal(self, run_index: int) -> Journal:
        """Return the journal of stage attempts for a zero-based run index."""
        return Journal(
            self.store.spark, f"{self.store.path}/refresh_runs/{run_index:08d}"
        )

    def _as_begun(self, options_journal: Journal) -> "Refresh":
        """Return a copy with the run's saved options. A new run saves the current options first."""
        if not len(options_journal):
            options_journal.write(
                0, dict(site=asdict(self.site), strict=self.strict, compat=self.compat)
            )
        options = options_journal.read(0)
        options["site"] = Site.from_dict(options["site"])
        for name, value in options.items():
            if getattr(self, name) not in (value, getattr(Refresh, name)):
                raise OptionMismatchError(f"the run began with another value of {name}")
        return replace(self, **options)

    def _input(self, name: str) -> DataFrame:
        return read_input(self.store.spark, self.data_dir, name)

    def _listing_fetches(self) -> DataFrame:
        return self._input("listing_fetches")

    def _profile_fetches(self, roster: DataFrame) -> DataFrame:
        return self._input("profile_fetches")

    def _require_complete(self, roster: DataFrame) -> None:
        unfetched = find_unfetched_profiles(
            roster[["slug"]], self._profile_fetches(roster), self.site
        )
        self.store.report("profile_gaps", unfetched)
        for report in map(self.store.table, ("listing_gaps", "profile_gaps")):
            if not report.read().isEmpty():
                raise IncompleteCrawlError(f"the crawl has gaps; see {report.path}")


def _run_with_retries(
    stage: str, run_stage: Callable[[], None], max_retries: int, journal: Journal
) -> None:
    def record_attempt(
        attempt: int, outcome: str, start_time: float, error: Exception | None = None
    ) -> None:
        entry = {"stage": stage, "attempt": attempt, "outcome": outcome}
        entry |= {
            "seconds": time.monotonic() - start_time,
            "error": error and repr(error),
        }
        journal.write(len(journal), entry)
        log.info("%(stage)s, attempt %(attempt)d: %(outcome)s (%(seconds).1f s)", entry)

    for attempt in range(1, max_retries + 2):
        start_time = time.monotonic()
        record_attempt(attempt, "started", start_time)
        try:
            run_stage()
        except Exception as error:
            record_attempt(attempt, "failed", start_time, error)
            is_non_retryable = isinstance(
                error, EmptyRosterError | IncompleteCrawlError | TooManyLabelsError
            )
            if attempt > max_retries or is_non_retryable:
                raise
        else:
            record_attempt(attempt, "finished", start_time)
            return


def promote_numeric_cells(cells: DataFrame) -> DataFrame:
    """Parse numeric strings in ``text_value`` and move them to ``number_value``."""
    number = coalesce("number_value", to_number("text_value"))
    text = when(number.isNull(), col("text_value"))
    return cells.withColumns({"number_value": number, "text_value": text})


def refresh_and_read_cells(refresh: Refresh) -> DataFrame:
    """Run a refresh and return the published table, one cell per row."""
    if not refresh.publishes():
        return create_empty_df(refresh.store.spark, _CELLS_SCHEMA)
    return promote_numeric_cells(
        curated_cells(refresh.store.table("curated_rows").read())
    )


def summarize_published_outputs(store: Store) -> DataFrame:
    """Return each athlete's roster position, stat count and record from the stored outputs."""
    records = (
        store.table("curated_rows").read().select(f"{SOURCE_ROW}.slug", *RECORD_PARTS)
    )
    cells = unpivot_attributes(store.table("stats").read())
    counts = cells.groupBy("slug").agg(F.count("label").alias("stat_count"))
    return (
        store.table("roster")
        .read()["slug", "row_no"]
        .join(counts, "slug")
        .join(records, "slug")
    )


def crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps that would fail a strict refresh: unparseable counters and missing page bodies.

    Consecutive missing listing pages form one row, with the first ``url`` and a count of ``pages``.
    """
    listing_fetches, profile_fetches, rules = read_inputs(
        spark, data_dir, "listing_fetches", "profile_fetches", "slug_rules"
    )
    listings = read_listings(listing_fetches)
    listing_gaps = listings.gaps.withColumn("page_no", col("first_page")).select(
        "problem",
        "listing_id",
        fill_template(RINGSIDE.listing_url).alias("url"),
        expr("last_page - first_page + 1 AS pages"),
    )
    athletes = deduplicate_cards(listings.cards, rules).select("slug", "listing_id")
    profile_gaps = find_unfetched_profiles(athletes, profile_fetches)
    return listing_gaps.union(
        profile_gaps.select(lit("missing_profile"), "listing_id", "url", lit(1))
    )


def full_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Run all three stages and return the published table, one cell per row."""
    return refresh_and_read_cells(
        Refresh(data_dir, Store(spark, out_dir), strict=strict)
    )


def refresh_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume the latest refresh from its first unfinished stage and summarize the outputs."""
    store = Store(spark, out_dir)
    if not Refresh(data_dir, store).publishes(resume=True):
        return create_empty_df(spark, _SUMMARY_SCHEMA)
    return summarize_published_outputs(store)
