"""Entity resolution for athletes who share a slug or whose slug changed after a rename."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    lower,
    max_by,
    min_by,
    sha2,
    struct,
    unhex,
    unix_date,
)

from rosterloom.history.snapshots import read_archive, build_snapshots
from rosterloom.operators.entities import dedup_keep_last
from rosterloom.operators.graph import connected_components
from rosterloom.operators.skew import salted_join
from rosterloom.plans.cards import CARD_ORDER, clean_cards, with_slugs
from rosterloom.sources.scratch import materialize


def find_slug_collisions(cards: DataFrame, slug_rules: DataFrame) -> DataFrame:
    """Summarize, per slug and nickname, the cards dropped in favor of one with another nickname."""
    nickname_counts = materialize(
        with_slugs(clean_cards(cards), slug_rules)
        .filter("slug != ''")
        .select("slug", "run_date", "nick_name", *CARD_ORDER)
        .distinct()
        .groupBy("slug", "run_date", "nick_name")
        .agg(count("*").alias("cards"), F.max(struct(*CARD_ORDER)).alias("place"))
    )
    retained_nicknames = dedup_keep_last(
        nickname_counts, ["slug", "run_date"], ["place"]
    ).selectExpr("slug", "run_date", "nick_name AS kept")
    return (
        salted_join(
            nickname_counts, retained_nicknames, ["slug", "run_date"], ["nick_name"]
        )
        .filter("nick_name != '' AND nick_name != kept")
        .groupBy("slug", "nick_name")
        .agg(
            F.sum("cards").alias("cards_lost"),
            count("*").alias("runs_lost"),
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
            concat_ws("-", "slug", lower("nick_name")).alias("proposed_slug"),
            max_by("kept", "run_date").alias("kept_nick_name"),
        )
    )


def build_photo_edges(snapshots: DataFrame) -> DataFrame:
    """Build an edge from each slug to the smallest slug that has used the same photo.

    Photos that appear more than once in any run are excluded, to filter out placeholder images.
    """
    # Inline images are large, so group by their digest. This yields one row per photo and run.
    photo_counts = (
        snapshots.filter("img != ''")
        .groupBy(unhex(sha2("img", 256)).alias("photo"), "run_date")
        .agg(count("*").alias("cards"), F.min("slug").alias("src"))
    )
    photo_window = Window.partitionBy("photo")
    return (
        photo_counts.withColumn("dst", F.min("src").over(photo_window))
        .withColumn("most", F.max("cards").over(photo_window))
        .filter("most = 1")
        .select("src", "dst")
    )


def cluster_identities(snapshots: DataFrame) -> DataFrame:
    """Cluster slugs into connected components linked by shared non-placeholder photos."""
    slug_photos = materialize(
        snapshots.filter("slug != ''").select("slug", "run_date", "img")
    )
    components = connected_components(build_photo_edges(slug_photos)).toDF(
        "slug", "identity"
    )
    slugs = materialize(
        slug_photos.groupBy("slug")
        .agg(F.max("run_date").alias("last_run"))
        .join(components, "slug", "left")
        .withColumn("identity", coalesce("identity", "slug"))
    )
    recency_sort_key = struct(-unix_date("last_run"), "slug")
    clusters = slugs.groupBy("identity").agg(
        count("*").alias("cluster_size"),
        min_by("slug", recency_sort_key).alias("current_slug"),
    )
    return salted_join(slugs, clusters, ["identity"], ["slug"]).select(
        "slug", *clusters.columns
    )


def namesake_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report athletes dropped by a slug collision and propose a disambiguated slug for each."""
    return find_slug_collisions(*read_archive(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each of an athlete's slugs to a stable identity and the athlete's current slug."""
    return cluster_identities(build_snapshots(*read_archive(spark, data_dir)))
