"""DuckDB SQL equivalents of the column functions.

Each package has a ``duckdb_sql`` module with reference implementations of its jobs in plain SQL over
the input tables. They are not designed to scale; the tests compare the Spark jobs against them.
"""

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"
_NUMBER_PATTERN = r"[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*"
_RECORD_PATTERN = r"(?s)^(\d{1,9})-(\d{1,9})-(\d{1,9})(-.*)?$"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def clean_text(text: str) -> str:
    return f"""regexp_replace({strip(text)}, '["'']', '', 'g')"""


def is_present(text: str) -> str:
    return f"coalesce({text} NOT IN ('', 'None'), false)"


def null_if_missing(text: str) -> str:
    return f"nullif(nullif({text}, ''), 'None')"


def to_number(text: str) -> str:
    number = f"try_cast({text} AS DOUBLE)"
    is_number = f"regexp_full_match({text}, '{_NUMBER_PATTERN}') AND isfinite({number})"
    return f"(CASE WHEN {is_number} THEN {number} END)"


def is_safe_integer(number: str) -> str:
    return f"({number} = floor({number}) AND abs({number}) <= pow(2, 53))"


def number_for_label(label: str) -> str:
    """Build an aggregate over a slug's stats that returns the numeric value for ``label``."""
    return f"max({to_number('val')}) FILTER (label = '{label}')"


def infer_column_type(number: str, text: str) -> str:
    """Build an aggregate that infers a column's type from its non-missing numeric and text values."""
    return f"""CASE WHEN count({text}) > 0 THEN 'string'
                    WHEN bool_or(NOT {is_safe_integer(number)}) THEN 'double' ELSE 'bigint' END"""


RECORD_PARTS = ", ".join(
    f"try_cast(regexp_extract(split_part(record, ' ', 1), '{_RECORD_PATTERN}', {group}) AS BIGINT) {name}"
    for group, name in enumerate(("wins", "losses", "draws"), 1)
)
