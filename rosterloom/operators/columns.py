"""Column renaming, type inference and null handling for tables with a data-driven schema.

Scraped labels can contain dots or backticks, or differ only in case, so these operators reference
columns by position.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    count_if,
    expr,
    isnull,
    lit,
    lower,
    posexplode,
    raise_error,
    translate,
    when,
)

from rosterloom.functions.numbers import (
    is_valid_record,
    is_safe_integer,
    parse_record,
    to_number,
)
from rosterloom.functions.text import MISSING_TOKENS, is_present, null_to_empty

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NAME_PUNCTUATION = str.maketrans(" /", "--", ".")


def rename_by_position(df: DataFrame, prefix: str = "_") -> DataFrame:
    """Rename the columns to ``_0``, ``_1`` and so on, which are safe in any expression."""
    return df.toDF(*(f"{prefix}{i}" for i in range(len(df.columns))))


def deduplicate_names(
    names: Sequence[str], fold: Callable[[str], str] = str
) -> list[str]:
    """Make duplicate names unique by appending the first unused suffix: ``-2``, ``-3``, etc."""
    seen = set()
    unique_names = []
    suffix_counters = defaultdict(lambda: count(2))
    for name in names:
        candidate = name
        suffixes = suffix_counters[fold(name)]
        while fold(candidate) in seen:
            candidate = f"{name}-{next(suffixes)}"
        seen.add(fold(candidate))
        unique_names.append(candidate)
    return unique_names


def join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join with the key column first. Suffix overlapping columns with ``_x`` and ``_y``."""
    sides, non_key_cols = [], []
    for prefix, side in (("_left", left), ("_right", right)):
        key_index = side.columns.index(key)
        sides.append(
            rename_by_position(side, prefix).withColumnRenamed(
                f"{prefix}{key_index}", "_key"
            )
        )
        non_key_cols.append(side.columns[:key_index] + side.columns[key_index + 1 :])
    overlapping = set(non_key_cols[0]) & set(non_key_cols[1])
    names = [
        name + suffix if name in overlapping else name
        for columns, suffix in zip(non_key_cols, ("_x", "_y"))
        for name in columns
    ]
    return sides[0].join(sides[1], "_key").toDF(key, *names)


def normalize_columns(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Lowercase column names, replace spaces and slashes with hyphens, and remove dots.

    Columns in ``exclude`` keep their names.
    """
    names = set(df.columns).difference(exclude)
    return rename_columns(
        df, {name: name.lower().translate(_NAME_PUNCTUATION) for name in names}
    )


def normalize_label(label: Column) -> Column:
    """Apply the :func:`normalize_columns` naming rules to a column of labels."""
    return translate(lower(label), " /.", "--")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by exact match, ignoring names that are not in the schema."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def nullify_tokens(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Replace missing-value tokens in string columns and NaN in float columns with null."""
    cleaned = (
        rename_by_position(df).replace(list(tokens), None).replace(float("nan"), None)
    )
    return cleaned.toDF(*df.columns)


def all_numeric(text: Column | str, number: Column | str) -> Column:
    """Aggregate: whether every non-missing ``text`` has a parsed ``number``."""
    return count_if(is_present(text) & isnull(number)) == 0


def all_integral(number: Column | str) -> Column:
    """Aggregate: whether every number fits a bigint exactly."""
    return count_if(~is_safe_integer(number)) == 0


def narrowest_type(text: Column | str, number: Column | str) -> Column:
    """Aggregate: the narrowest type that fits a group's strings, given their parsed numbers."""
    return (
        when(~all_numeric(text, number), "string")
        .when(all_integral(number), "bigint")
        .otherwise("double")
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the type of each string or double column from all its values in a single pass.

    A column is ``bigint`` if all its non-missing values are integers or it has none, ``double``
    if all are numeric, and ``string`` otherwise.
    """
    columns = {
        i: name
        for i, (name, dtype) in enumerate(df.dtypes)
        if dtype in ("string", "double")
    }
    texts = expr(f"array({', '.join(f'string(_{i})' for i in columns)})").cast(
        "array<string>"
    )
    cells = (
        rename_by_position(df).select(posexplode(texts).alias("at", "text")).dropna()
    )
    by_column = cells.withColumn("number", to_number("text")).groupBy("at")
    inferred_types = dict(by_column.agg(narrowest_type("text", "number")).collect())
    return {
        name: inferred_types.get(i, "bigint") for i, name in enumerate(columns.values())
    }


def apply_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Integers are cast via double, so ``72.00`` becomes 72."""
    cast_templates = {
        "bigint": "bigint(double(_{}))",
        "double": "double(_{})",
        "string": "string(_{})",
    }
    cast_exprs = [
        cast_templates[types[name]].format(i) if name in types else f"_{i}"
        for i, name in enumerate(df.columns)
    ]
    return rename_by_position(df).selectExpr(*cast_exprs).toDF(*df.columns)


def fill_missing(
    df: DataFrame, numeric_fill: int | None = -1, string_fill: str | None = "-"
) -> DataFrame:
    """Fill nulls in numeric and string columns. Pass ``None`` to skip columns of that type."""
    filled = rename_by_position(df)
    for fill_value in (numeric_fill, string_fill):
        if fill_value is not None:
            filled = filled.fillna(fill_value)
    return filled.toDF(*df.columns)


def split_record(
    df: DataFrame, record: Column | str, strict: bool = False
) -> DataFrame:
    """Parse a record into ``wins``, ``losses`` and ``draws``, overwriting any such columns.

    A malformed record yields three nulls, or fails the job if ``strict``.
    """
    parts = parse_record(record)
    if strict:
        error = raise_error(concat(lit("unreadable record: "), null_to_empty(record)))
        is_valid = is_valid_record(record)
        parts = {
            name: when(is_valid, part).otherwise(error) for name, part in parts.items()
        }
    return df.withColumns(parts)


def finalize_columns(
    df: DataFrame, drop_cols: Collection[str] = (), leading_cols: Collection[str] = ()
) -> DataFrame:
    """Drop ``drop_cols`` and sort the other columns by code point, with ``leading_cols`` first."""
    order = sorted(
        (name not in leading_cols, name, i)
        for i, name in enumerate(df.columns)
        if name not in drop_cols
    )
    ordered = rename_by_position(df).selectExpr(*(f"_{i}" for _, _, i in order))
    return ordered.toDF(*(name for _, name, _ in order))
