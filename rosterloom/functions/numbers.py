"""Strict parsing of numbers, percentages and win-loss-draw records from text.

Invalid input returns null instead of raising an error, regardless of ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, rint, split, substring, substring_index, when

from rosterloom.functions.text import as_column, first_token

# Plain decimal and exponent forms. A bare cast would also accept "12d", "0x1p3" and "NaN".
NUMBER_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
# Fast path for nearly all numbers. These cannot overflow, which saves a second cast.
_SHORT_NUMBER_PATTERN = r"^\d{1,18}+(?:\.\d*+)?\z"
LEADING_COUNT_PATTERN = r"^\d{1,9}(?: |\z)"
RECORD_PATTERN = r"^\d{1,9}-\d{1,9}-\d{1,9}(?:[- ]|\z)"
RECORD_PARTS = ("wins", "losses", "draws")

# A double represents every integer up to this value exactly.
MAX_EXACT_INTEGER = 2**53


def to_number(text: Column | str) -> Column:
    """Parse text as a finite double, or return null."""
    text = as_column(text)
    number = text.try_cast("double")
    finite = when(F.abs(number) < float("inf"), number)
    return when(text.rlike(_SHORT_NUMBER_PATTERN), number).when(
        text.rlike(NUMBER_PATTERN), finite
    )


def is_safe_integer(number: Column | str) -> Column:
    """Check whether a double can be cast to bigint without loss of precision."""
    number = as_column(number)
    return (number == rint(number)) & (F.abs(number) <= float(MAX_EXACT_INTEGER))


def to_whole_number(text: Column | str) -> Column:
    """Parse text such as ``72`` or ``72.00`` as a bigint, or return null."""
    number = to_number(text)
    return when(is_safe_integer(number), number.try_cast("bigint"))


def parse_leading_count(text: Column | str) -> Column:
    """The count that opens a text such as ``120 Athletes``; null for ``1,200 Athletes``."""
    return when(
        as_column(text).rlike(LEADING_COUNT_PATTERN),
        first_token(text).try_cast("bigint"),
    )


def percent_to_fraction(text: Column | str, compat: bool = False) -> Column:
    """Convert ``57%`` to ``0.57``. Other text passes through; an invalid percentage becomes null.

    ``compat`` parses only the first two characters, to match previously published tables:
    ``100%`` then becomes 0.1 and ``5%`` becomes null.
    """
    text = as_column(text)
    digits = substring(text, 1, 2) if compat else substring_index(text, "%", 1)
    return when(text.contains("%"), (to_number(digits) / 100).cast("string")).otherwise(
        text
    )


def is_valid_record(record: Column | str) -> Column:
    """Check whether a record starts with wins, losses and draws, as in ``20-3-1 (W-L-D)``."""
    return as_column(record).rlike(RECORD_PATTERN)


def parse_record(record: Column | str) -> dict[str, Column]:
    """Return wins, losses and draws as bigint columns keyed by name, all null for an invalid record."""
    parts = when(is_valid_record(record), split(first_token(record), "-"))
    return {
        name: get(parts, index).try_cast("bigint")
        for index, name in enumerate(RECORD_PARTS)
    }
