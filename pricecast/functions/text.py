"""Text cleaning of names and numbers as they arrive from the feeds."""
from __future__ import annotations

from pyspark.sql import Column, functions as F

NBSP = " "


def trimmed(c) -> Column:
    """Text without white space of any kind (blanks, tabs, line ends) at its ends."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_name(c) -> Column:
    """Trim white space including no-break space; an inner no-break space becomes a plain space."""
    c = F.col(c) if isinstance(c, str) else c
    return trimmed(F.regexp_replace(c, NBSP, " "))


def decimal_text(c) -> Column:
    """Read a number written with a decimal comma and optional space thousands separators.

    Empty text, '-' and anything else that is not a number give null.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = F.regexp_replace(F.regexp_replace(c, NBSP, ""), r"\s", "")
    s = F.regexp_replace(s, ",", ".")
    return F.when(s.rlike(r"^[-+]?(\d+\.?\d*|\.\d+)$"), s.try_cast("double"))


def point_decimal(c) -> Column:
    """Read a decimal written with a point; empty text or a dash gives null."""
    s = trimmed(c)
    return F.when(s.rlike(r"^[-+]?(\d+\.?\d*|\.\d+)$"), s.try_cast("double"))


def is_blank_cell(c, dashes: tuple[str, ...] = ("—", "-", "–")) -> Column:
    """True for an empty cell or one of the ``dashes`` that a feed writes for 'no value'."""
    s = trimmed(c)
    return (s == "") | s.isin(*dashes)


def strip_tags(c) -> Column:
    """Text content of an HTML fragment: tags removed, white space trimmed."""
    c = F.col(c) if isinstance(c, str) else c
    return trimmed(F.regexp_replace(F.regexp_replace(c, r"<[^>]*>", ""), "&nbsp;|" + NBSP, " "))
