"""Run calendar utilities. The calendar has at most one entry per day, regardless of table size."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, expr, isnull, try_element_at, xxhash64


def digest_per_date(df: DataFrame, date_col: str) -> dict[date, int]:
    """Return a digest of each date's distinct rows, sorted by date.

    Row order and duplicates do not affect the digest; any other change does.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).alias("row")
    digests = (
        df.select(date_col, row_hash).distinct().groupBy(date_col).agg(bit_xor("row"))
    )
    return dict(sorted(digests.dropna().collect()))


def distinct_dates(df: DataFrame, date_col: str) -> list[date]:
    """Return a column's distinct non-null dates in ascending order."""
    return sorted(day for (day,) in df.select(date_col).dropna().distinct().collect())


def serialize_run_digests(digests: Mapping[date, int]) -> dict[str, int]:
    """Serialize run digests as commit metadata that records which runs a table was built from."""
    return {str(run): digest for run, digest in sorted(digests.items())}


def deserialize_run_digests(metadata: Mapping[str, int] | None) -> dict[date, int]:
    """Invert :func:`serialize_run_digests`. Missing metadata means no runs were applied."""
    return {date.fromisoformat(run): digest for run, digest in (metadata or {}).items()}


def split_runs(
    applied: Mapping[date, int], available: Mapping[date, int]
) -> tuple[dict[date, int], dict[date, int]]:
    """Return the applied runs that are still valid and the pending runs to apply after them.

    Each run depends on the previous one, so the first new or changed run invalidates all
    later runs.
    """
    first_pending = min(
        (run for run in available if applied.get(run) != available[run]),
        default=date.max,
    )
    if missing := [
        str(run) for run in applied if run >= first_pending and run not in available
    ]:
        raise ValueError(
            f"the run of {first_pending} has changed, but the runs after it are gone: {missing}"
        )
    unchanged = {run: digest for run, digest in applied.items() if run < first_pending}
    return unchanged, {
        run: digest for run, digest in available.items() if run >= first_pending
    }


def next_date(dates: Sequence[date], date_col: Column | str) -> Column:
    """Return the entry of ``dates`` that follows ``date_col``, or null for the last entry."""
    pairs = ", ".join(
        f"DATE'{current}', DATE'{following}'" for current, following in pairwise(dates)
    )
    return try_element_at(expr(f"map({pairs})").cast("map<date,date>"), date_col)


def previous_date(dates: Sequence[date], date_col: Column | str) -> Column:
    """Return the entry of ``dates`` that precedes ``date_col``, or null for the first entry."""
    return next_date(dates[::-1], date_col)
