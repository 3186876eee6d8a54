"""Update the stats incrementally, parsing only profiles whose content hash has changed."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    create_map,
    expr,
    lit,
    map_filter,
    map_keys,
    map_zip_with,
    sha2,
    size,
    when,
)

from rosterloom.functions.numbers import to_number
from rosterloom.operators.attributes import with_cells
from rosterloom.operators.calendar import (
    digest_per_date,
    deserialize_run_digests,
    split_runs,
    serialize_run_digests,
)
from rosterloom.operators.entities import dedup_keep_last
from rosterloom.operators.frontier import FETCH_ORDER, is_successful_fetch, latest_pages
from rosterloom.operators.upsert import KeyedTable
from rosterloom.sites import RINGSIDE, Site
from rosterloom.sources.inputs import read_input
from rosterloom.sources.scratch import spill
from rosterloom.sources.tables import Store

_STORED = ("url", "html_sha256", "cells")
_CELLS = "url string, html_sha256 string, cells map<string,string>"
_CHANGES = (
    "url string, run_date date, action string, label_count bigint, labels_added bigint, "
    "labels_removed bigint, values_changed bigint"
)
_TOLERANCE = 1e-9


def get_current_cells_table(store: Store) -> KeyedTable:
    """Return the table of current cells and source page digests, keyed by profile URL."""
    return KeyedTable(store.table("profile_cells"), _CELLS, ["url"])


def _differs(_label: Column, old: Column, new: Column) -> Column:
    is_same_number = F.abs(to_number(old) - to_number(new)) <= _TOLERANCE
    return (old != new) & ~coalesce(is_same_number, lit(False))


def compare_pages(
    pages: DataFrame, stored: DataFrame, site: Site = RINGSIDE
) -> DataFrame:
    """Return each page's cells with a summary of changes from the ``stored`` cells for its URL."""
    new = col("cells")
    old = coalesce("old_cells", create_map())
    hash_matches = col("html_sha256").eqNullSafe(col("old_sha256"))
    changed_cells = map_filter(
        map_zip_with(old, new, _differs), lambda _, differs: differs
    )
    counts = {
        "label_count": size(new),
        "labels_added": size(array_except(map_keys(new), map_keys(old))),
        "labels_removed": size(array_except(map_keys(old), map_keys(new))),
        "values_changed": size(changed_cells),
    }
    action = (
        when(col("old_sha256").isNull(), "new")
        .when(hash_matches, "skipped")
        .when(expr("labels_added + labels_removed + values_changed = 0"), "same")
        .otherwise("changed")
    )
    return (
        pages.withColumn("html_sha256", sha2("html", 256))
        .join(
            stored.toDF("url", "old_sha256", "old_cells").hint("merge"), "url", "left"
        )
        .withColumn("html", when(~hash_matches, col("html")))
        .transform(with_cells, site.sections)
        .withColumn("cells", when(hash_matches, old).otherwise(new))
        .withColumns({name: count.cast("bigint") for name, count in counts.items()})
        .select(*_STORED, action.alias("action"), *counts)
    )


def _get_run_pages(fetches: DataFrame, run: date) -> DataFrame:
    return latest_pages(fetches.filter(col("run_date") == run), ["url"])


def _build_log_entries(page_diffs: DataFrame, run: date) -> DataFrame:
    summary_cols = page_diffs.drop(*_STORED).columns
    return page_diffs.select(
        "url", lit(run).alias("run_date"), *summary_cols, "html_sha256"
    )


def apply_run(
    fetches: DataFrame, runs: Mapping[date, int], store: Store, site: Site = RINGSIDE
) -> None:
    """Log changes and upsert cells from the successful fetches of the latest run in ``runs``."""
    cells = get_current_cells_table(store)
    run = max(runs)
    page_diffs = spill(compare_pages(_get_run_pages(fetches, run), cells.read(), site))
    store.table("profile_changes").append(
        _build_log_entries(page_diffs, run), runs=serialize_run_digests(runs)
    )
    cells.upsert(
        page_diffs.filter("action != 'skipped'").select(*_STORED),
        runs=serialize_run_digests(runs),
    )


def find_stale_urls(
    fetches: DataFrame, change_log: DataFrame, runs: Sequence[date]
) -> DataFrame:
    """Return the URLs whose page digest in any of ``runs`` no longer matches the change log."""
    keys = ["url", "run_date"]
    in_runs = col("run_date").isin(*runs)
    digests = fetches.filter(in_runs).select(
        *keys, *FETCH_ORDER, sha2("html", 256).alias("now")
    )
    joined = dedup_keep_last(digests, keys, FETCH_ORDER).join(
        change_log.filter(in_runs), keys, "full"
    )
    return joined.filter("now IS DISTINCT FROM html_sha256").select("url").distinct()


def backfill_runs(
    fetches: DataFrame, runs: Mapping[date, int], store: Store, site: Site = RINGSIDE
) -> None:
    """Backfill late-arriving and corrected fetches for past runs.

    Only affected URLs are reprocessed. Results are staged so that each table is updated in one
    commit. The change log is committed last, so a failure between commits is detected on restart.
    """
    cells = get_current_cells_table(store)
    changes = store.table("profile_changes")
    logged_runs = deserialize_run_digests(changes.marks().get("runs"))
    valid_runs, pending_runs = split_runs(logged_runs, runs)
    if not pending_runs:
        return
    changed_runs = [
        run for run in pending_runs if logged_runs.get(run) != pending_runs[run]
    ]
    stale_urls = spill(find_stale_urls(fetches, changes.read(), changed_runs))
    affected_fetches = spill(fetches.join(stale_urls, "url", "left_semi"))
    before_backfill = col("run_date") < min(pending_runs)

    baseline_pages = dedup_keep_last(
        affected_fetches.filter(before_backfill), ["url"], ["run_date", *FETCH_ORDER]
    )
    current_cells = cells.read(matching=stale_urls)
    state = spill(compare_pages(baseline_pages, current_cells, site).select(*_STORED))
    entries = []
    for run in pending_runs:
        page_diffs = spill(
            compare_pages(_get_run_pages(affected_fetches, run), state, site)
        )
        entries.append(_build_log_entries(page_diffs, run))
        state = spill(
            page_diffs.select(*_STORED).union(
                state.join(page_diffs, "url", "left_anti")
            )
        )

    change_log = changes.read()
    run_digests = serialize_run_digests(valid_runs | pending_runs)
    entries += [
        change_log.filter(before_backfill),
        change_log.filter(~before_backfill).join(stale_urls, "url", "left_anti"),
    ]
    cells.upsert(state, delete=current_cells, runs=run_digests)
    changes.replace(reduce(DataFrame.unionByName, entries), runs=run_digests)


def stats_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply unprocessed runs to ``profile_cells`` and return the change log.

    Duplicate fetches have no effect. A late-arriving or corrected fetch reprocesses only its URL.
    """
    store = Store(spark, out_dir)
    fetches = read_input(spark, data_dir, "profile_fetches")
    fetches = fetches.filter(is_successful_fetch()).select(
        "url", "run_date", *FETCH_ORDER, "html"
    )
    changes = store.table("profile_changes")
    runs = digest_per_date(fetches, "run_date")
    applied_runs = deserialize_run_digests(
        get_current_cells_table(store).marks().get("runs")
    )
    if (
        deserialize_run_digests(changes.marks().get("runs")).keys()
        - applied_runs.keys()
    ):
        # Roll back the log entries of a run that was interrupted before its cells were committed.
        entries = changes.read().filter(col("run_date").isin(list(applied_runs)))
        changes.replace(entries, runs=serialize_run_digests(applied_runs))

    past_runs = {
        run: runs[run] for run in runs if run <= max(applied_runs, default=date.min)
    }
    backfill_runs(fetches, past_runs, store)
    applied_runs |= past_runs
    for run in sorted(runs.keys() - past_runs.keys()):
        applied_runs[run] = runs[run]
        apply_run(fetches, applied_runs, store)
    return changes.read(if_absent=_CHANGES).drop("html_sha256")
