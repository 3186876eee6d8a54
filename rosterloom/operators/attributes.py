"""Reduce label/value containers to one value per label and pivot them into a wide table.

The rules have two implementations. :func:`with_cells` applies them within each page's row and
needs no shuffle. :func:`blocks_to_cells` applies them to containers stored one per row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    forall,
    get,
    inline_outer,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    zip_with,
)

from rosterloom.functions.numbers import percent_to_fraction, to_number
from rosterloom.functions.text import first_token, strip
from rosterloom.operators.columns import rename_by_position, deduplicate_names
from rosterloom.operators.entities import dedup_keep_last
from rosterloom.operators.extract import parse_sections
from rosterloom.operators.skew import salted_join
from rosterloom.sites import Section

PAIR_ORDER = ("section_no", "block_pos", "pair_pos")
# A task needs about 200 MB to group and sort this many containers.
CONTAINERS_PER_TASK = 250_000


class TooManyLabelsError(ValueError):
    """Raised when there are too many labels to pivot. The long format has no such limit."""


def _parse_value(
    raw_value: Column, section_no: Column, sections: Sequence[Section], compat: bool
) -> Column:
    def uses_rule(rule: str) -> Column:
        return section_no.isin(
            [i for i, section in enumerate(sections) if section.rule == rule]
        )

    return (
        when(uses_rule("percent"), percent_to_fraction(raw_value, compat))
        .when(uses_rule("first_token"), first_token(raw_value))
        .otherwise(raw_value)
    )


def _is_valid(label: Column, value: Column) -> Column:
    return (label != "") & value.isNotNull()


def container_salt_columns() -> list[Column]:
    """Return salt columns for hot keys. Duplicate containers differ only by input partition."""
    return [col("block_pos"), spark_partition_id()]


def flag_broken_sections(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_broken``: whether any container in the row's section has no label element.

    Joining on ``keys`` alone lets later steps group by key and label without another shuffle.
    """
    unlabelled = blocks.filter(size("label_texts") == 0)
    broken = unlabelled.groupBy(*keys).agg(collect_set("section_no").alias("_broken"))
    joined = salted_join(
        blocks, broken, keys, container_salt_columns(), "left", CONTAINERS_PER_TASK
    )
    is_broken = coalesce(array_contains("_broken", col("section_no")), lit(False))
    return joined.withColumn("is_broken", is_broken).drop("_broken")


def drop_broken_sections(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop every container in a broken section, since its markup is unreliable."""
    return flag_broken_sections(blocks, keys).filter("NOT is_broken").drop("is_broken")


def explode_pairs(blocks: DataFrame) -> DataFrame:
    """Explode to one row per ``pair_pos``, with a stripped ``label`` and ``raw_value``.

    The shorter array is padded with nulls.
    """
    pairs = posexplode(arrays_zip("label_texts", "value_texts")).alias(
        "pair_pos", "_pair"
    )
    texts = {
        "label": strip("_pair.label_texts"),
        "raw_value": strip("_pair.value_texts"),
    }
    return (
        blocks.select("*", pairs)
        .withColumns(texts)
        .drop("label_texts", "value_texts", "_pair")
    )


def convert_values(
    pairs: DataFrame, sections: Sequence[Section], compat: bool = False
) -> DataFrame:
    """Add ``value`` by parsing ``raw_value`` with its section's rule; null if parsing fails."""
    value = _parse_value(col("raw_value"), col("section_no"), sections, compat)
    return pairs.withColumn("value", value)


def drop_invalid_pairs(pairs: DataFrame, value: str = "value") -> DataFrame:
    """Keep pairs with a non-empty label and a non-null value. Empty values are allowed."""
    return pairs.filter(_is_valid(col("label"), col(value)))


def deduplicate_labels(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the last pair per key and label, ordered by section, container and position."""
    projected = pairs.select(*keys, "label", *PAIR_ORDER, "value")
    return dedup_keep_last(projected, [*keys, "label"], PAIR_ORDER)


def blocks_to_cells(
    blocks: DataFrame,
    keys: Sequence[str],
    sections: Sequence[Section],
    compat: bool = False,
) -> DataFrame:
    """Reduce containers stored one per row to one ``value`` per key and ``label``."""
    pairs = explode_pairs(drop_broken_sections(blocks, keys))
    return deduplicate_labels(
        drop_invalid_pairs(convert_values(pairs, sections, compat)), keys
    )


def build_cell_map(
    parsed: Column, sections: Sequence[Section], compat: bool = False
) -> Column:
    """Build a label-to-value map from the containers returned by ``parse_sections``."""

    def extract_section_pairs(containers: Column, section_no: Column) -> Column:
        def build_pair(label: Column, raw_value: Column) -> Column:
            value = _parse_value(raw_value, section_no, sections, compat)
            return struct(strip(label).alias("label"), value.alias("value"))

        def extract_container_pairs(texts: Column) -> Column:
            return zip_with(
                texts["label_texts"], transform(texts["value_texts"], strip), build_pair
            )

        all_labelled = forall(containers, lambda texts: size(texts["label_texts"]) > 0)
        pairs = flatten(transform(containers, extract_container_pairs))
        return when(all_labelled, pairs).otherwise(array())

    def to_deduplicated_map(sorted_entries: Column) -> Column:
        def is_last(entry: Column, i: Column) -> Column:
            return ~entry["label"].eqNullSafe(get(sorted_entries, i + 1)["label"])

        return map_from_entries(F.filter(sorted_entries, is_last)["pair"])

    pairs = flatten(transform(parsed, extract_section_pairs))
    valid_pairs = F.filter(pairs, lambda pair: _is_valid(pair["label"], pair["value"]))
    indexed_pairs = transform(
        valid_pairs,
        lambda pair, i: struct(pair["label"].alias("label"), i, pair.alias("pair")),
    )
    # Passing the sorted array through a lambda makes Spark sort it once, not once per entry.
    return transform(array(sort_array(indexed_pairs)), to_deduplicated_map)[0]


def with_cells(
    pages: DataFrame, sections: Sequence[Section], compat: bool = False
) -> DataFrame:
    """Replace ``html`` with ``cells``, a label-to-value map that is empty for a null page."""
    parsed = pages.withColumn("cells", parse_sections("html", sections)).drop("html")
    return parsed.withColumn("cells", build_cell_map(col("cells"), sections, compat))


def split_value_by_type(cells: DataFrame, value: str = "value") -> DataFrame:
    """Split a string column into ``number_value`` for numbers and ``text_value`` for the rest."""
    return (
        cells.withColumn("number_value", to_number(value))
        .withColumn("text_value", when(col("number_value").isNull(), col(value)))
        .drop(value)
    )


def pivot_numeric_labels(
    cells: DataFrame,
    keys: Sequence[str],
    labels: Mapping[str, str],
    value: str = "value",
) -> DataFrame:
    """Pivot the given labels into double columns, with one row per key that has any of them.

    ``labels`` maps each output column name to its label.
    """
    pivot_exprs = {
        name: when(col("label") == label, col(value)) for name, label in labels.items()
    }
    return (
        cells.filter(col("label").isin(*labels.values()))
        .withColumn(value, to_number(value))
        .groupBy(*keys)
        .agg(*(F.max(expr).alias(name) for name, expr in pivot_exprs.items()))
    )


def collect_labels(pairs: DataFrame) -> list[str]:
    """Collect distinct labels in code point order. They become columns, so enforce the pivot limit."""
    limit = int(pairs.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    labels = (
        pairs.select("label")
        .dropna()
        .distinct()
        .orderBy("label")
        .limit(limit + 1)
        .collect()
    )
    if len(labels) > limit:
        raise TooManyLabelsError(
            f"more than {limit} labels; see spark.sql.pivotMaxValues"
        )
    return [row.label for row in labels]


def expand_cell_map(df: DataFrame, key: str, labels: Sequence[str]) -> DataFrame:
    """Expand the ``cells`` map into one nullable column per label, after the key column.

    Spark column names are case-insensitive, so a label that collides with the key or an earlier
    label gets a numeric suffix. :func:`get_original_labels` recovers the original spelling.
    """
    label_array = lit(list(labels)).cast("array<string>")
    # Zipping two maps takes linear time, whereas each individual lookup scans the map.
    values = map_values(
        map_zip_with(
            map_from_arrays(label_array, label_array), "cells", lambda _, __, cell: cell
        )
    )
    names = deduplicate_names([key, *labels], fold=str.casefold)
    values_df = df.select(col(key).alias("_key"), values.alias("_values"))
    wide_df = values_df.selectExpr(
        "_key", *(f"_values[{i}] AS _{i}" for i in range(len(labels)))
    )
    for i, (label, name) in enumerate(zip(labels, names[1:])):
        if name != label:
            wide_df = wide_df.withMetadata(f"_{i}", {"label": label})
    return wide_df.toDF(*names)


def get_original_labels(wide_df: DataFrame) -> list[str]:
    """Return the label of each pivoted column, as spelled on the source pages."""
    return [
        field.metadata.get("label", field.name) for field in wide_df.schema.fields[1:]
    ]


def pivot_attributes(
    pairs: DataFrame,
    key: str,
    value: str = "value",
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot to one row per key and one column per label, retaining keys with only a null label.

    Each (key, label) combination must be unique. The number of labels is given or checked, so the
    data collected per key is bounded by the size of one output row.
    """
    is_selected = (
        col("label").isNotNull() if labels is None else col("label").isin(*labels)
    )
    cells = map_from_entries(collect_list(when(is_selected, struct("label", value))))
    columns = collect_labels(pairs) if labels is None else labels
    return expand_cell_map(pairs.groupBy(key).agg(cells.alias("cells")), key, columns)


def unpivot_attributes(wide_df: DataFrame, value: str = "value") -> DataFrame:
    """Invert :func:`pivot_attributes`, returning one row per non-null cell.

    A key with no values gets a single row with a null label and value.
    """
    positional_df = rename_by_position(wide_df)
    key, *columns = positional_df.columns
    cells = arrays_zip(
        lit(get_original_labels(wide_df)).cast("array<string>").alias("label"),
        F.expr(f"array({', '.join(columns)})").cast("array<string>").alias(value),
    )
    non_null_cells = F.filter(cells, lambda cell: cell[value].isNotNull())
    return positional_df.select(key, inline_outer(non_null_cells)).toDF(
        wide_df.columns[0], "label", value
    )
