"""Input table schemas and readers.

Each table is stored in the data directory as ``NAME.parquet``, either a file or a directory.
"""

from pyspark.sql import DataFrame, SparkSession

from rosterloom.sources.files import exists, is_file
from rosterloom.sources.formats import PARQUET
from rosterloom.sources.tables import create_empty_df

_REQUEST_SCHEMA = (
    "url string, run_date date, attempt int, fetched_at timestamp_ntz, elapsed_ms int, "
    "status int, error string"
)
_CARD_SCHEMA = (
    "img string, nick_name string, name string, weight_class string, record string"
)

SCHEMAS = {
    "listing_fetches": (
        f"fetch_id bigint, listing_id bigint, page_no bigint, {_REQUEST_SCHEMA}, html string"
    ),
    "profile_fetches": (
        f"fetch_id bigint, listing_id bigint, {_REQUEST_SCHEMA}, redirect_to string, html string"
    ),
    "card_archive": f"listing_id bigint, run_date date, page_no bigint, card_pos int, {_CARD_SCHEMA}",
    "block_archive": (
        "slug string, seen_at timestamp_ntz, section_no int, block_pos int, "
        "label_texts array<string>, value_texts array<string>"
    ),
    "stored_roster": f"slug string, row_no bigint, {_CARD_SCHEMA}",
    "stored_stats": "slug string, label string, val string",
    "slug_rules": "slug string, nick_name string",
    "site_listings": "listing_id bigint, page_url string",
    "pages": "page_id bigint, url string, html string",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_input(
    spark: SparkSession, data_dir: str, name: str, optional: bool = False
) -> DataFrame:
    """Read an input table. ``optional`` tables and ``slug_rules`` read as empty if missing."""
    path = input_path(data_dir, name)
    if (optional or name == "slug_rules") and not exists(spark, path):
        return create_empty_df(spark, SCHEMAS[name])
    return PARQUET.read(spark, path, SCHEMAS[name])


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_input(spark, data_dir, name) for name in names]


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    path = input_path(data_dir, name)
    if is_file(spark, path):
        # File streams require a directory or a glob, so match the single file with a glob.
        path = input_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(SCHEMAS[name])
    # Without this, a file that is moved in with an old modification time would be ignored.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
