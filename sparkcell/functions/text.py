"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of any Unicode white space (Java's \s with the
# UNICODE_CHARACTER_CLASS flag covers spaces, tabs, CR, LF, NBSP, ...).
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def strip_whitespace(col: Column | str) -> Column:
    """Remove white space of any kind from both ends; inner characters stay.

    ``trim`` only removes the space character, so it would keep tabs and
    carriage returns.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")
