"""Click-id validation and canonical form.

A click id is usable when, ignoring case, it is 32 hex digits, either plain or
hyphenated 8-4-4-4-12. Its canonical form is lower-case and hyphenated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of a usable id: hyphenated 8-4-4-4-12 hex, or 32 plain hex digits.
HYPHENATED_ID = "^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$"
PLAIN_ID = "^[0-9A-Fa-f]{32}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_usable_click_id(c: str | Column) -> Column:
    """True for a usable id, false for anything else, NULL included.

    The length checks keep a trailing newline from passing the ``$`` anchor.
    """
    c = _col(c)
    n = F.length(c)
    usable = ((n == 36) & c.rlike(HYPHENATED_ID)) | ((n == 32) & c.rlike(PLAIN_ID))
    return F.coalesce(usable, F.lit(False))


def compact_click_id(c: str | Column) -> Column:
    """Lower-case hex digits without hyphens; equal for equal usable ids."""
    return F.lower(F.regexp_replace(_col(c), "-", ""))


def canonical_click_id(c: str | Column) -> Column:
    """Lower-case hyphenated form of a usable id (meaningless for others)."""
    h = compact_click_id(c)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
