"""String and id expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space, as Python's str.strip removes it:
# \s under UNICODE_CHARACTER_CLASS plus the four information separators.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_unicode(c: Column) -> Column:
    """Remove surrounding Unicode white space (tabs and no-break spaces too).

    Spark's ``trim`` only removes ASCII spaces, so a regular expression is used.
    """
    return F.regexp_replace(c, _EDGE_SPACE, "")


def fold_key(c: Column) -> Column:
    """Lower-case (Unicode) and strip: the key under which spellings that differ
    only in case or surrounding white space compare equal."""
    return strip_unicode(F.lower(c))


def join_nonempty(parts: list[Column], sep: str = ", ") -> Column:
    """Join the parts that are neither null nor empty; '' when none is left."""
    arr = F.filter(F.array(*parts), lambda x: x.isNotNull() & (x != ""))
    return F.array_join(arr, sep)


def join_labels(labels: Column, sep: str = ", ") -> Column:
    """Join an array of labels in order, a null label written as ''.

    A null or empty array gives ''.
    """
    return F.coalesce(F.array_join(labels, sep, ""), F.lit(""))


def row_id(cols: list[str]) -> Column:
    """A deterministic UUID-shaped id of a row's values.

    The MD5 of the row as JSON with its columns sorted by name and null fields
    left out, so that the id depends only on the row's own values and does not
    change when other rows or whole sources come and go.
    """
    h = F.md5(F.to_json(F.struct(*[F.col(c) for c in sorted(cols)])))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
