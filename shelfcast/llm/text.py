"""Column expressions for text. Whitespace means the six ASCII characters matched by ``\\s`` in Java."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. ``lower`` is much faster, but is equivalent only for pure ASCII input."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def strip(text: Column) -> Column:
    return F.btrim(text, F.lit(string.whitespace))


def words(text: Column | str) -> Column:
    """Split the text on whitespace. Null yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(r"\S+"), 0)


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("bigint")


def lines(text: Column | str) -> Column:
    """Split the text on line feeds. Null or empty text yields a single empty line."""
    return F.split(null_to_empty(text), "\n")
