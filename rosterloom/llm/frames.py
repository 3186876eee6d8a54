"""Corpus table schemas, document keys and materialization of intermediate DataFrames.

A document is keyed by its ``doc_id`` and a hash of its text, which distinguishes rows that share an
id. Null text is treated as empty, and a null id as the maximum id.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    nullif,
    regexp_replace,
    struct,
)

from rosterloom.operators.extract import repartition_if_needed
from rosterloom.sources.inputs import input_path
from rosterloom.sources.scratch import new_scratch_path, temporary_dir

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
KEY = ["doc", "version"]
LAST_ID = 2**63 - 1
# Some tables have multi-megabyte rows, so check the row group size from the first row onwards.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning it if there are fewer input splits than cores."""
    df = spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))
    return repartition_if_needed(df, df.columns[0])


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit("")).alias(name)


def to_valid_utf8(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(name), lit(""))).alias(name)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    # The pattern skips single spaces, which avoids a no-op replacement per word.
    return regexp_replace(text, r"[\x09-\x0D\x20](?:(?<!\x20)|[\x09-\x0D\x20])\s*", " ")


def document_key() -> list[Column]:
    """Return the non-null ``doc`` and ``version`` columns that form the document key."""
    doc = coalesce(col("doc_id").cast("bigint"), lit(LAST_ID))
    return [doc.alias("doc"), F.hash(text_or_empty()).alias("version")]


def to_doc_id(doc: Column | str) -> Column:
    """Convert a ``doc`` from :func:`document_key` back to the original nullable id."""
    return nullif(doc, lit(LAST_ID))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return each document's key columns, with its original columns in a ``row`` struct."""
    return docs.select(*document_key(), struct("*").alias("row"))


def select_keyed_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter :func:`with_document_key` rows by the ``doc_id`` and ``version`` in ``decisions``."""
    keys = decisions.select(document_key()[0], "version")
    return with_document_key(docs).join(keys, KEY, "left_semi")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Force the next join to be a sort-merge join, for when both sides grow with the corpus.

    Spark estimates sizes from compressed files and ignores the rows added by ``explode``, so it
    could otherwise build tables on the driver that are a hundred times the broadcast threshold.
    """
    return df.hint("merge")


def _written(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(_RELEASE_SHUFFLES)
    # Once the table is written, its upstream shuffle files are no longer needed for recovery.
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage, clean up its shuffle files and read it back."""
    return _written(df, new_scratch_path(df.sparkSession))


@contextmanager
def stored_briefly(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but the result is only valid inside the ``with`` block."""
    with temporary_dir(df.sparkSession) as temp_dir:
        yield _written(df, f"{temp_dir}/table")
