"""Extraction from DataFrames of HTML pages.

Each operator takes a DataFrame with an ``html`` column, parses every page once, and passes the
other columns through. None of them shuffles, so the input partitioning is preserved.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, posexplode, struct, transform

from rosterloom.functions.markup import (
    AllMatches,
    FirstMatch,
    Selector,
    NestedFields,
    extract_html_fields,
)
from rosterloom.functions.numbers import parse_leading_count
from rosterloom.functions.text import null_to_empty, strip
from rosterloom.sites import Section


def repartition_if_needed(pages: DataFrame, *keys: str) -> DataFrame:
    """Repartition a batch DataFrame only if it has fewer partitions than there are cores.

    HTML compresses so well that a single input split can take minutes to parse.
    """
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    if pages.isStreaming or pages.rdd.getNumPartitions() >= parallelism:
        return pages
    return pages.repartition(parallelism, *keys)


def select_blocks(pages: DataFrame, selectors: Mapping[str, Selector]) -> DataFrame:
    """Return one row per match: ``selector`` name, ``pos`` in document order and ``text``."""
    extracted = extract_html_fields(
        "html", {name: AllMatches(selector) for name, selector in selectors.items()}
    )
    by_selector = array(
        *(
            struct(lit(name).alias("selector"), col("_found")[name].alias("_texts"))
            for name in selectors
        )
    )
    return (
        pages.withColumn("_found", extracted)
        .select("*", inline(by_selector))
        .select("*", posexplode("_texts").alias("pos", "text"))
        .drop("html", "_found", "_texts")
    )


def extract_first_fields(pages: DataFrame, fields: Mapping[str, Selector]) -> DataFrame:
    """Add one column per field with its selector's first match, or ``''`` if there is none."""
    extracted = extract_html_fields(
        "html", {name: FirstMatch(selector) for name, selector in fields.items()}
    )
    return (
        pages.withColumn("_found", extracted)
        .withColumns({name: null_to_empty(col("_found")[name]) for name in fields})
        .drop("html", "_found")
    )


def extract_total(pages: DataFrame, counter: Selector) -> DataFrame:
    """Parse each page's counter into ``total``, which is null if missing or unparseable."""
    counters = extract_first_fields(pages, {"total": counter})
    return counters.withColumn("total", parse_leading_count("total"))


def build_record_query(
    container: Selector, fields: Mapping[str, Selector]
) -> NestedFields:
    """Build a query for one record per container, using each field's first match within it."""
    return NestedFields(
        container, {name: FirstMatch(selector) for name, selector in fields.items()}
    )


def explode_records(df: DataFrame, column: str, position_col: str = "pos") -> DataFrame:
    """Explode an array of records into one row per record, with its position in the array."""
    exploded = df.select("*", posexplode(column).alias(position_col, "_record"))
    return exploded.select("*", "_record.*").drop(column, "_record")


def extract_records(
    pages: DataFrame,
    container: Selector,
    fields: Mapping[str, Selector],
    position_col: str = "pos",
) -> DataFrame:
    """Return one row per container with its position and fields. Missing fields are null."""
    extracted = extract_html_fields(
        "html", {"records": build_record_query(container, fields)}
    )
    records = pages.withColumn("_records", extracted["records"]).drop("html")
    return explode_records(records, "_records", position_col)


def parse_sections(html: Column | str, sections: Sequence[Section]) -> Column:
    """Parse the raw ``label_texts`` and ``value_texts`` of each container, grouped by section."""
    queries = {
        f"section_{i}": NestedFields(
            section.container,
            {
                "label_texts": AllMatches(section.label),
                "value_texts": AllMatches(section.value),
            },
        )
        for i, section in enumerate(sections)
    }
    # Binding the result to a lambda variable lets all sections share a single parse.
    extracted = array(extract_html_fields(html, queries))
    return transform(extracted, lambda page: array(*(page[name] for name in queries)))[
        0
    ]


def extract_sections(
    pages: DataFrame, sections: Sequence[Section], distinct_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per container: ``section_no``, ``block_pos`` and stripped labels and values.

    Containers without labels are kept because they indicate a malformed section. Pages are
    deduplicated on ``distinct_by`` after parsing, when the rows are small.
    """
    parsed = pages.withColumn("_found", parse_sections("html", sections)).drop("html")
    if distinct_by:
        parsed = parsed.dropDuplicates(list(distinct_by))
    by_section = parsed.select("*", posexplode("_found").alias("section_no", "_blocks"))
    blocks = explode_records(by_section.drop("_found"), "_blocks", "block_pos")
    return blocks.withColumns(
        {column: transform(column, strip) for column in ("label_texts", "value_texts")}
    )
