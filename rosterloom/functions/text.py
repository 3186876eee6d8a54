"""Clean scraped text using built-in Spark expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    replace,
    substring_index,
    when,
)

# Unicode whitespace, including the non-breaking space. Spark's built-in trim removes only U+0020.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
# Reversed to put the space first, since Spark scans the trim characters in order.
_ASCII_WHITESPACE = "".join(filter(str.isascii, reversed(WHITESPACE)))

# Placeholder strings that the site uses for missing values.
MISSING_TOKENS = ("", "None")


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column if needed, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    # Trim cost is proportional to the character set size, so use the ASCII subset for ASCII text.
    is_ascii = octet_length(text) == length(text)
    return btrim(text, when(is_ascii, _ASCII_WHITESPACE).otherwise(WHITESPACE))


def clean_text(text: Column | str) -> Column:
    """Strip whitespace, then remove ASCII quotes and apostrophes. Spaces inside quotes are preserved."""
    return replace(replace(strip(text), lit('"')), lit("'"))


def slugify(name: Column | str) -> Column:
    """Lowercase a name and replace each space with a hyphen, preserving accents and punctuation."""
    return replace(lower(name), lit(" "), lit("-"))


def first_token(text: Column | str) -> Column:
    """Return the text before the first space, e.g. ``12`` for ``12 (40%)``."""
    return substring_index(text, " ", 1)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_present(text: Column | str) -> Column:
    """Check whether a value is neither null nor a missing-value token. The result is never null."""
    text = as_column(text)
    return text.isNotNull() & ~text.isin(*MISSING_TOKENS)


def null_if_missing(text: Column | str) -> Column:
    """Replace missing-value tokens with null."""
    return when(is_present(text), as_column(text))
