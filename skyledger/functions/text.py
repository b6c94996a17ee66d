"""String helpers for checking length limits and extracting code prefixes from identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTRY_CODE_WIDTH = 2


def code_prefix(identifier: Column | str, width: int) -> Column:
    """Return the first `width` characters of an identifier."""
    return F.substring(identifier, 1, width)


def country_code(station_id: Column | str) -> Column:
    """Extract the country code prefix from a station id."""
    return code_prefix(station_id, COUNTRY_CODE_WIDTH)


def text_length(text: Column | str) -> Column:
    """Return the length in characters (not bytes), excluding trailing spaces."""
    return F.length(F.rtrim(text))


def exceeds_width(text: Column | str, width: int) -> Column:
    """Return whether the text is longer than `width` characters, ignoring trailing spaces."""
    return (F.octet_length(text) > width) & (text_length(text) > width)
