"""Export data to consumers: a fixed-schema table, JSON documents, CSV and a serving database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnotnull,
    sort_array,
    struct,
)

from rosterloom.functions.numbers import RECORD_PARTS, to_number, to_whole_number
from rosterloom.functions.text import is_present, null_if_missing
from rosterloom.operators.attributes import unpivot_attributes, pivot_attributes
from rosterloom.operators.columns import rename_columns, split_record
from rosterloom.operators.ordering import with_row_index
from rosterloom.plans.cards import CARD_ORDER
from rosterloom.plans.curate import (
    ROW_INDEX,
    SOURCE_ROW,
    curate,
    read_stages,
    table_cells,
)
from rosterloom.sites import CARD_FIELDS
from rosterloom.sources.formats import INDEXED_CSV, JSON_LINES, PARQUET
from rosterloom.sources.inputs import input_path, read_input, read_inputs
from rosterloom.sources.jdbc import Database
from rosterloom.sources.scratch import is_local
from rosterloom.sources.tables import Store, create_small_df

SERVING_URL_SETTING = "spark.rosterloom.serving.url"
# Embedded database for testing the load locally. It is visible only to the process that opens it.
_DEFAULT_JDBC_URL = "jdbc:derby:memory:rosterloom;create=true"

# Output column name -> (source label, data type).
DECLARED_COLUMNS = {
    "status": ("Status", "string"),
    "hometown": ("Hometown", "string"),
    "age": ("Age", "bigint"),
    "ko_tko": ("KO/TKO", "bigint"),
    "height": ("Height", "double"),
    "reach": ("Reach", "double"),
    "leg_reach": ("Leg reach", "double"),
    "sig_str_landed_pm": ("Sig. Str. Landed", "double"),
    "sig_str_absorbed_pm": ("Sig. Str. Absorbed", "double"),
    "sig_str_defense": ("Sig. Str. Defense", "double"),
}
_CONVERTERS = {"string": col, "bigint": to_whole_number, "double": to_number}


def apply_declared_schema(
    roster: DataFrame,
    stats: DataFrame,
    columns: dict[str, tuple[str, str]] = DECLARED_COLUMNS,
) -> DataFrame:
    """Pivot stats to a declared schema. Invalid values become null and count as ``rejected``."""
    labels = [label for label, _ in columns.values()]
    cells = stats.filter(col("label").isin(labels) & is_present("val"))
    pivoted = pivot_attributes(cells, "slug", "val", labels).toDF("slug", *columns)
    typed_columns = {
        name: _CONVERTERS[dtype](name) for name, (_, dtype) in columns.items()
    }
    rejected_count = sum(
        (isnotnull(name) & value.isNull()).cast("int")
        for name, value in typed_columns.items()
    )
    return (
        roster.select("slug")
        .join(pivoted, "slug", "left")
        .withColumns({**typed_columns, "rejected": rejected_count})
    )


def build_athlete_documents(roster: DataFrame, stats: DataFrame) -> DataFrame:
    """Build one document per non-empty slug: card, record and non-missing stats sorted by label."""
    stats_by_slug = (
        stats.filter(col("label").isNotNull() & is_present("val"))
        .groupBy("slug")
        .agg(sort_array(collect_list(struct("label", "val"))).alias("stats"))
    )
    athletes = split_record(roster.filter("slug != ''"), "record")
    return athletes.join(stats_by_slug, "slug", "left").select(
        "slug",
        *(
            null_if_missing(field).alias(field)
            for field in ("name", "nick_name", "weight_class", "img")
        ),
        *RECORD_PARTS,
        coalesce("stats.label", array()).alias("stat_labels"),
        coalesce("stats.val", array()).alias("stat_values"),
    )


def load_athletes(curated: DataFrame, database: Database) -> DataFrame:
    """Overwrite the ``athletes`` database table and read it back with the curated column names.

    Column names are never truncated. Names the database rejects are replaced, and the
    ``athlete_columns`` table maps each ``column_name`` to its ``curated_name``.
    """
    athletes = curated.drop(SOURCE_ROW)
    db_columns = database.column_names(athletes.columns)
    schema = "column_name string, curated_name string"
    name_mapping = create_small_df(
        database.spark, list(zip(db_columns, athletes.columns)), schema
    )
    tables = {"athletes": athletes.toDF(*db_columns), "athlete_columns": name_mapping}
    row_counts = database.replace_tables(tables, index_on=[ROW_INDEX, "slug"])
    return database.read("athletes", ROW_INDEX, row_counts["athletes"]).toDF(
        *athletes.columns
    )


def export_stages(store: Store, data_dir: str) -> None:
    """Export a store's roster and stats to a new data directory as input for other jobs."""
    stats = unpivot_attributes(store.table("stats").read(), "val")
    PARQUET.write(store.table("roster").read(), input_path(data_dir, "stored_roster"))
    PARQUET.write(stats, input_path(data_dir, "stored_stats"))


def attributes_widen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the stats to a typed schema that is stable across runs. Missing values are null."""
    return apply_declared_schema(
        *read_inputs(spark, data_dir, "stored_roster", "stored_stats")
    )


def api_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``athlete_documents`` as JSON Lines and read the result back."""
    documents = build_athlete_documents(
        *read_inputs(spark, data_dir, "stored_roster", "stored_stats")
    )
    return (
        Store(spark, out_dir).table("athlete_documents", JSON_LINES).replace(documents)
    )


def cards_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the archived cards to the indexed CSV ``cards_csv`` and read the result back."""
    cards = read_input(spark, data_dir, "card_archive").distinct()
    indexed = with_row_index(cards, ["run_date", *CARD_ORDER], "row_index")
    table = Store(spark, out_dir).table("cards_csv", INDEXED_CSV)
    # CSV does not distinguish nulls from empty strings.
    return table.replace(indexed.select("row_index", *cards.columns)).fillna(
        "", CARD_FIELDS
    )


def serving_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the ``athletes`` table in the API's serving database with the curated table.

    Returns the loaded table, one cell per row. The JDBC URL comes from the setting
    ``spark.rosterloom.serving.url``. If it is unset, a local session falls back to its own
    in-memory database.
    """
    url = spark.conf.get(
        SERVING_URL_SETTING, _DEFAULT_JDBC_URL if is_local(spark) else None
    )
    if not url:
        raise ValueError(
            f"set {SERVING_URL_SETTING} to the JDBC URL of the serving database"
        )
    loaded = load_athletes(curate(*read_stages(spark, data_dir)), Database(spark, url))
    return rename_columns(table_cells(loaded, keys=1), {ROW_INDEX: "row_index"})
