"""Text cleaning and key building."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    expr,
    left,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_replace,
    replace,
    try_element_at,
)

# The characters with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITESPACE))


def normalize_text(column: str) -> Column:
    """Trim spaces and lowercase the text, returning null if the result is empty."""
    return expr(f"nullif(lower(trim({column})), '')")


def normalize_alphanumeric(column: str) -> Column:
    """Lowercase the text and keep only Unicode letters and digits, returning null if there are none."""
    return nullif(regexp_replace(lower(column), r"[^\p{L}\p{N}]+", ""), lit(""))


def strip_source_tag(column: str, tag: str) -> Column:
    """Remove every occurrence of a source system's tag from an ID so it can be used as a join key across systems."""
    return replace(column, lit(tag))


def is_blank(column: str) -> Column:
    """Check whether the value is null, empty or contains only spaces."""
    return expr(f"coalesce(trim({column}), '') = ''")


def composite_key(*columns: str) -> Column:
    """Build a collision-free composite key from string columns.

    Values are length-prefixed, so embedded separators cannot cause collisions. Null is encoded
    differently from any string.
    """
    parts = (
        f"coalesce(concat(octet_length({column}), ':', {column}), '-')"
        for column in columns
    )
    return expr(f"concat({', '.join(parts)})")


def map_values(column: str, mapping: Mapping[str, str]) -> Column:
    """Look up the column's value in ``mapping``, returning null if there is no exact match."""
    if not mapping:
        return lit(None).cast("string")
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(lookup_map, col(column))


def concat_ordered(value_expr: str, order_by: str, separator: str) -> Column:
    """Concatenate a group's values into one string, sorted by the ``order_by`` expressions.

    Skips null values and returns null if the result is empty. The caller must limit the group size.
    """
    sorted_values = expr(
        f"sort_array(collect_list(struct({order_by}, {value_expr} AS entry))).entry"
    )
    return nullif(array_join(sorted_values, separator), lit(""))


def truncate_text(text: Column, max_chars: int | None) -> Column:
    """Truncate the text to ``max_chars`` code points, or return it unchanged if ``max_chars`` is None."""
    return text if max_chars is None else left(text, lit(max_chars))
