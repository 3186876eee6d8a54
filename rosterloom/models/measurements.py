"""Body measurement features, with unit normalization for profiles that use the wrong unit."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

MEASUREMENT_LABELS = {
    "weight": "Weight",
    "height": "Height",
    "reach": "Reach",
    "leg_reach": "Leg reach",
}

TypicalValues = Mapping[str, float | None]

# Conversion factors between inches and centimetres, metres or feet, and pounds and kilograms.
_LENGTH_UNIT_FACTORS = (1.0, 1 / 2.54, 2.54, 39.37, 12.0)
_WEIGHT_UNIT_FACTORS = (1.0, 2.2046, 1 / 2.2046)


def compute_medians(athletes: DataFrame) -> TypicalValues:
    """Return each measurement's median, accurate to about 1%, or None if it is always null."""
    # Log-scale bucketing keeps cardinality low, so an exact (deterministic) median is cheap.
    median_exprs = [
        f"pow(2, median(rint(log2({name}) * 64)) / 64) AS {name}"
        for name in MEASUREMENT_LABELS
    ]
    return athletes.selectExpr(*median_exprs).first().asDict()


def normalize_unit(name: str, medians: TypicalValues) -> Column:
    """Apply the first unit conversion that puts a measurement near its median, else return null."""
    factors, max_ratio = (
        (_WEIGHT_UNIT_FACTORS, 1.9) if name == "weight" else (_LENGTH_UNIT_FACTORS, 1.5)
    )
    lower_bound = lit(medians[name]) / max_ratio
    upper_bound = lit(medians[name]) * max_ratio
    candidates = [col(name) * factor for factor in factors]
    return coalesce(
        *(when(value.between(lower_bound, upper_bound), value) for value in candidates)
    )
