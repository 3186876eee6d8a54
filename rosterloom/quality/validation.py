"""Data quality rules for the stored roster and stats, including cross-table checks."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    explode,
    expr,
    lit,
    when,
)

from rosterloom.functions.numbers import to_number
from rosterloom.functions.text import is_present
from rosterloom.operators.columns import split_record
from rosterloom.sources.inputs import read_inputs
from rosterloom.sources.tables import Store

log = logging.getLogger(__name__)

_COUNT_LABELS = {
    "landed": "Sig. Strikes Landed",
    "attempted": "Sig. Strikes Attempted",
    "knockouts": "KO/TKO",
    "submissions": "SUB",
    "decisions": "DEC",
}

# Violation predicate per rule. Comparing a non-numeric value yields null, which is not a violation.
RULES = {
    "empty_slug": "slug = ''",
    "no_stats_row": "has_values IS NULL",
    "no_roster_row": "in_roster IS NULL",
    "empty_stats": "NOT has_values",
    "unreadable_record": "in_roster AND wins IS NULL",
    "landed_over_attempted": "landed > attempted",
    "methods_over_wins": "knockouts + submissions + decisions > wins",
}


def find_violations(roster: DataFrame, stats: DataFrame) -> DataFrame:
    """Return one row per slug and violated rule, covering slugs from either table."""
    label = col("label")
    stats_by_slug = stats.groupBy("slug").agg(
        bool_or(label.isNotNull() & is_present("val")).alias("has_values"),
        *(
            F.max(when(label == label_text, to_number("val"))).alias(name)
            for name, label_text in _COUNT_LABELS.items()
        ),
    )
    athletes = split_record(roster, "record").withColumn("in_roster", lit(True))
    violated_rules = array_compact(
        array(*(when(expr(predicate), rule) for rule, predicate in RULES.items()))
    )
    joined = athletes.join(stats_by_slug, "slug", "full")
    return joined.select("slug", explode(violated_rules).alias("rule"), "name")


def stage_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write violations to ``stage_quarantine``, with per-rule counts in the commit metadata."""
    table = Store(spark, out_dir).table("stage_quarantine")
    inputs = read_inputs(spark, data_dir, "stored_roster", "stored_stats")
    staged = table.stage(find_violations(*inputs))
    violations = staged.read()
    counts = dict.fromkeys(RULES, 0) | dict(
        violations.groupBy("rule").count().collect()
    )
    staged.commit(violations=counts)
    log.info("violations per rule: %s", counts)
    return violations
