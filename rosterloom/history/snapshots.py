"""Roster snapshots, change feed and SCD Type 2 history built from the archived runs."""

from collections.abc import Collection, Sequence
from datetime import date
from itertools import accumulate, batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    lag,
    lead,
    lit,
    row_number,
    size,
    stack,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from rosterloom.operators.calendar import (
    digest_per_date,
    distinct_dates,
    deserialize_run_digests,
    next_date,
    previous_date,
    split_runs,
    serialize_run_digests,
)
from rosterloom.operators.ordering import with_row_index
from rosterloom.plans.cards import CARD_ORDER, clean_cards
from rosterloom.plans.roster import deduplicate_cards
from rosterloom.sites import CARD_FIELDS
from rosterloom.sources.inputs import SCHEMAS, read_inputs
from rosterloom.sources.tables import Store, Table, create_small_df

_SNAPSHOTS_SCHEMA = f"run_date date, {SCHEMAS['stored_roster']}"
_HISTORY_SCHEMA = (
    "slug string, valid_from date, valid_to date, version int, "
    + ", ".join(f"{field} string" for field in CARD_FIELDS)
)


def slug_history_window() -> WindowSpec:
    """Return a window partitioned by slug and ordered by run date."""
    return Window.partitionBy("slug").orderBy("run_date")


def build_snapshots(cards: DataFrame, slug_rules: DataFrame) -> DataFrame:
    """Clean and deduplicate raw cards, keeping the last card per run and slug."""
    return deduplicate_cards(clean_cards(cards), slug_rules, "run_date")


def read_archive(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the archived cards and the slug rules from ``data_dir``."""
    return read_inputs(spark, data_dir, "card_archive", "slug_rules")


def add_snapshot_row_numbers(snapshots: DataFrame) -> DataFrame:
    """Add ``row_no``, each card's zero-based position within its run, in listing order."""
    indexed = with_row_index(snapshots, ["run_date", *CARD_ORDER], "index")
    row_counts = dict(sorted(indexed.groupBy("run_date").count().collect()))
    offset_rows = list(zip(row_counts, accumulate(row_counts.values(), initial=0)))
    offsets = create_small_df(
        snapshots.sparkSession, offset_rows, "run_date date, first bigint"
    )
    row_no = (col("index") - col("first")).alias("row_no")
    # The offsets have only one row per run, so they are safe to broadcast.
    with_offsets = indexed.join(broadcast(offsets), "run_date")
    return with_offsets.select("run_date", "slug", row_no, *CARD_FIELDS)


def backfill(
    cards: DataFrame,
    slug_rules: DataFrame,
    table: Table,
    redo: Collection[date] = (),
    runs_per_commit: int = 16,
) -> None:
    """Write a partition for each run that is new, has changed, or is listed in ``redo``.

    Runs are committed in batches to limit the work lost if the backfill is interrupted.
    """
    committed, available = deserialize_run_digests(
        table.marks().get("runs")
    ), digest_per_date(cards, "run_date")
    pending = [
        run
        for run, digest in available.items()
        if committed.get(run) != digest or run in redo
    ]
    for runs in batched(pending, runs_per_commit):
        snapshots = build_snapshots(
            cards.filter(col("run_date").isin(*runs)), slug_rules
        )
        committed |= {run: available[run] for run in runs}
        table.replace_partitions(
            add_snapshot_row_numbers(snapshots),
            "run_date",
            runs=serialize_run_digests(committed),
        )


def diff_snapshots(snapshots: DataFrame, runs: Sequence[date]) -> DataFrame:
    """Return slugs added, removed or changed between consecutive runs, with the changed fields."""
    window = slug_history_window()
    field_diffs = [
        when(lag(field).over(window) != col(field), field)
        for field in sorted(CARD_FIELDS)
    ]
    previous_run = previous_date(runs, "run_date")
    next_run = next_date(runs, "run_date")
    diffs = snapshots.select(
        "slug",
        "run_date",
        array_compact(array(*field_diffs)).alias("differing"),
        lag("run_date").over(window).eqNullSafe(previous_run).alias("was_there"),
        lead("run_date").over(window).eqNullSafe(next_run).alias("stays"),
    )
    empty_array = array().cast("array<string>")
    change_type = when(~col("was_there"), "added").when(
        size("differing") > 0, "changed"
    )
    changed_fields = when(col("was_there"), col("differing")).otherwise(empty_array)
    upsert_event = ["run_date", "slug", previous_run, change_type, changed_fields]
    removal_event = [
        next_run,
        "slug",
        "run_date",
        when(~col("stays"), "removed"),
        empty_array,
    ]
    return (
        diffs.select(stack(lit(2), *upsert_event, *removal_event))
        .toDF("run_date", "slug", "previous_run", "change", "changed_fields")
        .filter("change IS NOT NULL")
    )


def history_as_of(history: DataFrame, run: date) -> DataFrame:
    """Return the card history rolled back to its state just after ``run`` was merged."""
    valid_to_as_of = when(col("valid_to") <= run, col("valid_to"))
    return history.filter(col("valid_from") <= run).withColumn(
        "valid_to", valid_to_as_of
    )


def merge_history(
    history: DataFrame, snapshots: DataFrame, runs: Sequence[date]
) -> DataFrame:
    """Merge the snapshots of later runs into the SCD Type 2 card history.

    ``runs`` must start with the last run already in ``history``, if any. The open versions serve
    as that run's snapshot, which avoids rereading earlier cards.
    """
    open_versions = history.filter("valid_to IS NULL").withColumn(
        "run_date", lit(runs[0])
    )
    columns = ["slug", "run_date", "valid_from", struct(*CARD_FIELDS).alias("card")]
    combined = open_versions.select(*columns).union(
        snapshots.withColumn("valid_from", col("run_date")).select(*columns)
    )
    window = slug_history_window()
    run_and_card = struct("run_date", "card")
    previous_run = previous_date(runs, "run_date")
    next_run = next_date(runs, "run_date")
    matches_previous = (
        lag(run_and_card).over(window).eqNullSafe(struct(previous_run, "card"))
    )
    matches_next = lead(run_and_card).over(window).eqNullSafe(struct(next_run, "card"))
    versions = (
        combined.withColumn("opened", when(~matches_previous, col("valid_from")))
        .withColumn("continues", matches_next)
        .withColumn("valid_from", F.max("opened").over(window))
        .filter("NOT continues")
        .select("slug", "valid_from", next_run.alias("valid_to"), "card.*")
    )
    version_no = row_number().over(Window.partitionBy("slug").orderBy("valid_from"))
    closed = history.filter("valid_to IS NOT NULL").drop("version")
    return (
        closed.unionByName(versions)
        .withColumn("version", version_no)
        .select(*history.columns)
    )


def roster_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    redo: Collection[date] = (),
) -> DataFrame:
    """Backfill ``roster_snapshots`` from the archive, with one partition per run."""
    table = Store(spark, out_dir).table("roster_snapshots")
    backfill(*read_archive(spark, data_dir), table, redo)
    return table.read(if_absent=_SNAPSHOTS_SCHEMA)


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of athletes added, removed or changed since each previous run."""
    cards, slug_rules = read_archive(spark, data_dir)
    return diff_snapshots(
        build_snapshots(cards, slug_rules), distinct_dates(cards, "run_date")
    )


def roster_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update ``roster_history``, the SCD Type 2 table of card versions.

    Cards are reprocessed only from the earliest new or changed run onward.
    """
    cards, slug_rules = read_archive(spark, data_dir)
    table = Store(spark, out_dir).table("roster_history")
    history = table.read(if_absent=_HISTORY_SCHEMA)
    committed = deserialize_run_digests(table.marks().get("runs"))
    unchanged, pending = split_runs(committed, digest_per_date(cards, "run_date"))
    if not pending:
        return history
    history = history_as_of(history, max(unchanged)) if unchanged else history.limit(0)
    snapshots = build_snapshots(
        cards.filter(col("run_date") >= min(pending)), slug_rules
    )
    updated_history = merge_history(
        history, snapshots, [*list(unchanged)[-1:], *pending]
    )
    return table.replace(
        updated_history, runs=serialize_run_digests(unchanged | pending)
    )
