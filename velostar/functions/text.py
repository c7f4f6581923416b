"""Text conforming expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The five canonical product categories, spelled as the product master intends.
CANONICAL_CATEGORIES = ("Accessories", "Bikes", "Clothing", "Components", "Outlet")

# Leading and trailing white space: the characters Python's str.isspace accepts
# (Java regex escapes).
_EDGE_SPACE = r"^[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+|[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+$"


def trim_ws(c: Column | str) -> Column:
    """Remove white space at both ends; inner characters are kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_SPACE, "")


def canonical_category(c: Column | str, keep_unknown: bool = True) -> Column:
    """Map a category onto its canonical spelling, ignoring case and edge spaces.

    A value matching none of the canonical categories stays as trimmed when
    ``keep_unknown`` is true, else becomes null.  Null stays null.
    """
    trimmed = trim_ws(c)
    expr = None
    for name in CANONICAL_CATEGORIES:
        cond = F.lower(trimmed) == F.lit(name.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(trimmed if keep_unknown else F.lit(None).cast("string"))


def canonical_account(c: Column | str) -> Column:
    """Account numbers trimmed and upper-cased."""
    return F.upper(trim_ws(c))
