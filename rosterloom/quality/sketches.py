"""Approximate profiling of large archives, using sketches with bounded memory per label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    trunc,
    xxhash64,
)

from rosterloom.operators.attributes import drop_invalid_pairs, explode_pairs
from rosterloom.sources.inputs import read_input

# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# With this many counters, a value's count error is below 0.1% of its label's pair count.
_MAX_TRACKED_VALUES = 4096


def extract_raw_pairs(blocks: DataFrame) -> DataFrame:
    """Deduplicate containers and pair their labels and raw values by position."""
    return drop_invalid_pairs(explode_pairs(blocks.distinct()), "raw_value")


def estimate_cardinalities(pairs: DataFrame) -> DataFrame:
    """Estimate distinct slugs and values per label and month, with a rollup in period ``all``."""
    source_columns = {"slugs": "slug", "distinct_values": "raw_value"}
    # Hash the values first because the HLL sketch ignores empty strings.
    sketches = [
        hll_sketch_agg(xxhash64(column), _HLL_BITS).alias(name)
        for name, column in source_columns.items()
    ]
    month = trunc(col("seen_at").cast("date"), "month")
    periods = array(date_format("month", "yyyy-MM"), lit("all"))
    return (
        pairs.groupBy(month.alias("month"), "label")
        .agg(count("*").alias("pairs"), *sketches)
        .withColumn("period", explode(periods))
        .groupBy("period", "label")
        .agg(
            F.sum("pairs").alias("pairs"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in source_columns
            ),
        )
    )


def estimate_frequent_values(pairs: DataFrame, min_share: float = 0.045) -> DataFrame:
    """Return the values estimated to make up at least ``min_share`` of their label's pairs."""
    top_k = expr(
        f"approx_top_k(raw_value, {int(1 / min_share) + 1}, {_MAX_TRACKED_VALUES})"
    )
    return (
        pairs.groupBy("label")
        .agg(count("*").alias("label_pairs"), top_k.alias("top"))
        .select("label", "label_pairs", inline("top").alias("raw_value", "occurrences"))
        .filter(col("occurrences") >= min_share * col("label_pairs"))
        .select("label", "raw_value", "label_pairs", "occurrences")
    )


def label_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct athlete and value counts for each raw label, by month and overall."""
    return estimate_cardinalities(
        extract_raw_pairs(read_input(spark, data_dir, "block_archive"))
    )


def frequent_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each label's most frequent raw values to help identify placeholders.

    Every value above 5% of its label's pairs is listed, and none below 4%.
    """
    return estimate_frequent_values(
        extract_raw_pairs(read_input(spark, data_dir, "block_archive"))
    )
