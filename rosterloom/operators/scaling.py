"""Feature scaling, so that numeric columns contribute equally to distances."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop, struct, when


def steady(number: float) -> float:
    """Round to 12 significant digits to remove order-dependent noise from a distributed sum."""
    return float(f"{number:.12g}")


def standardize_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return z-scores using the population standard deviation. Constant columns become 0."""
    moments = [
        struct(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
        for name in columns
    ]
    return [
        (col(name) - steady(mean)) / steady(stddev) if stddev else lit(0.0)
        for name, (mean, stddev) in zip(columns, df.agg(*moments).first())
    ]
