"""Event history that streams use to recompute results when late data arrives."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rosterloom.sources.files import list_names
from rosterloom.sources.formats import PARQUET


def get_time_range(df: DataFrame, start_col: str, end_col: str) -> list[datetime]:
    """Return the minimum ``start_col`` and maximum ``end_col``. ``df`` must not be empty."""
    bounds = df.agg(
        F.min(start_col).cast("string"), F.max(end_col).cast("string")
    ).first()
    return [datetime.fromisoformat(bound) for bound in bounds]


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A plain ``datetime`` would use the local time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def append_history(df: DataFrame, path: str) -> None:
    """Append rows to the history, partitioned by the date of ``fetched_at``.

    A replayed batch appends duplicate rows, which is safe because consumers deduplicate them.
    """
    with_day_df = df.withColumn("day", col("fetched_at").cast("date"))
    with_day_df.write.parquet(path, mode="append", partitionBy="day")


def read_history(
    template_df: DataFrame, path: str, start: datetime, end: datetime
) -> DataFrame:
    """Read the history from ``start`` to ``end`` inclusive, pruning partitions for other days."""
    partitions = list_names(template_df.sparkSession, path)
    partition_paths = [
        f"{path}/{name}"
        for name in partitions
        if f"day={start.date()}" <= name <= f"day={end.date()}"
    ]
    df = PARQUET.read(template_df.sparkSession, partition_paths, template_df.schema)
    return df.filter(
        col("fetched_at").between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end)
        )
    )
