"""Nearest-neighbor search for athletes with similar fighting stats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from rosterloom.functions.text import is_present
from rosterloom.operators.attributes import pivot_numeric_labels
from rosterloom.operators.neighbors import nearest_neighbors
from rosterloom.operators.scaling import standardize_columns
from rosterloom.sources.inputs import read_inputs
from rosterloom.sources.scratch import materialize

RATE_LABELS = {
    "landed_pm": "Sig. Str. Landed",
    "absorbed_pm": "Sig. Str. Absorbed",
    "takedown_avg": "Takedown avg",
    "submission_avg": "Submission avg",
}
DEFENSE_LABELS = {
    "strike_defense": "Sig. Str. Defense",
    "takedown_defense": "Takedown Defense",
}


def find_similar_athletes(roster: DataFrame, stats: DataFrame, k: int = 5) -> DataFrame:
    """Find each athlete's ``k`` approximate nearest neighbors within their weight class.

    Athletes missing any of the six stats are excluded.
    """
    labels = RATE_LABELS | DEFENSE_LABELS
    weight_classes = roster.filter(is_present("weight_class")).select(
        "slug", "weight_class"
    )
    athletes = materialize(
        pivot_numeric_labels(stats, ["slug"], labels, "val")
        .dropna()
        .join(weight_classes, "slug")
    )
    vector = array(*standardize_columns(athletes, list(labels)))
    points = athletes.select("weight_class", "slug", vector).toDF(
        "group", "id", "vector"
    )
    return nearest_neighbors(points, k).selectExpr(
        "id AS slug",
        "place",
        "group AS weight_class",
        "neighbor AS similar_slug",
        "distance",
    )


def similar_athletes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five similar athletes per athlete, using standardized striking and grappling stats."""
    return find_similar_athletes(
        *read_inputs(spark, data_dir, "stored_roster", "stored_stats")
    )
