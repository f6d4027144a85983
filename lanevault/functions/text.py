"""String helpers written as Spark column expressions.

All tests are ASCII-only on purpose: a digit means 0-9 and white space means
space, tab, CR, LF, FF and VT, so that non-ASCII digits in a header lane are
reported instead of silently accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE_CLASS = "[\\t\\n\\x0B\\f\\r ]"
ASCII_DIGITS = "0123456789"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ascii_space(c) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.regexp_replace(col_of(c), f"^{ASCII_SPACE_CLASS}+|{ASCII_SPACE_CLASS}+\\z", "")


def drop_ascii_digits(c) -> Column:
    """Remove every ASCII digit, anywhere in the string ('M03543R' -> 'MR')."""
    return F.translate(col_of(c), ASCII_DIGITS, "")


def all_ascii_digits(c) -> Column:
    """True when the string is non-empty and made of ASCII digits only; false for null."""
    return F.coalesce(col_of(c).rlike("^[0-9]+\\z"), F.lit(False))


def base_name(c) -> Column:
    """Text after the last '/' (the whole string when it has none)."""
    return F.substring_index(col_of(c), "/", -1)


def parent_path(c) -> Column:
    """Text before the last '/'; null when the path has no '/'."""
    p = col_of(c)
    cut = F.length(p) - F.length(base_name(p)) - F.lit(1)
    return F.when(F.instr(p, "/") > 0, p.substr(F.lit(1), cut))


def strip_leading_zeros(c) -> Column:
    """Drop leading zeros of a digit string, keeping the last digit ('0000' -> '0')."""
    return F.regexp_replace(col_of(c), "^0+(?=[0-9])", "")


def pad_lane(c) -> Column:
    """Left-pad with '0' to three characters; a longer value is kept whole."""
    v = col_of(c)
    return F.lpad(v, F.greatest(F.lit(3), F.length(v)), "0")


def with_fields_once(df, fields: dict):
    """Add ``fields`` (name -> Column) computed once per row.

    The fields are built as one struct and expanded with ``inline``. Filters
    on the new columns then stay above the generator instead of being pushed
    below it with every derived expression substituted in, which would repeat
    costly parses (regular expressions, splits) once per reference.
    """
    parsed = F.struct(*[c.alias(n) for n, c in fields.items()])
    keep = [c for c in df.columns if c not in fields]
    return df.select(*keep, F.inline(F.array(parsed)))
