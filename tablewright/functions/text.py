"""Address splitting and text matching as column expressions.

Three splitting rules are in use, all lazy and fully JVM-side:

* :func:`split_first` cuts at the first separator.  The tail keeps the space
  that follows the separator; without a separator the head is NULL and the
  tail is the whole text.
* :func:`split_from_right` cuts at every comma and dot and counts parts from
  the right, like the object-name parser the original cleaning relied on: more
  than four parts gives all NULLs, a missing or empty part gives NULL.
* :func:`split_chained` cuts off the first field together with the comma and
  the character after it, then splits the rest with :func:`split_first`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators for the right-aligned owner-address split: commas and dots.
RIGHT_SPLIT_PATTERN = "[,.]"
# At most this many parts can be addressed from the right.
RIGHT_SPLIT_MAX_PARTS = 4


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_ignore_case(c: str | Column, needle: str) -> Column:
    """Plain substring test ignoring case; ``%`` and ``_`` are ordinary text."""
    return F.lower(_col(c)).contains(needle.lower())


def plain_spelling(c: str | Column) -> Column:
    """Text with A-Z in lower case, runs of spaces made one, and no outer spaces."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.trim(F.regexp_replace(F.translate(_col(c), capitals, capitals.lower()), " +", " "))


def _parts(parts: list[Column], trim: bool) -> list[Column]:
    return [F.trim(p) for p in parts] if trim else parts


def split_first(c: str | Column, sep: str = ",", trim: bool = False) -> tuple[Column, Column]:
    """(head, tail) of a text cut at its first ``sep``; ``trim`` drops the spaces around both."""
    s = _col(c)
    pos = F.instr(s, sep)
    head = F.when(pos > 0, F.substring_index(s, sep, 1))
    tail = F.when(pos > 0, F.substr(s, pos + F.lit(len(sep)))).otherwise(s)
    return tuple(_parts([head, tail], trim))


def split_from_right(
    c: str | Column, n: int = 3, pattern: str = RIGHT_SPLIT_PATTERN, trim: bool = False
) -> list[Column]:
    """Parts 1..n counted from the right of a text cut at every separator.

    Returns ``[part_1, ..., part_n]`` (part 1 is the right-most); ``trim`` drops
    the spaces around each.
    """
    s = _col(c)
    parts = F.split(s, pattern, -1)
    usable = s.isNotNull() & (F.size(parts) <= RIGHT_SPLIT_MAX_PARTS)
    found = [
        F.when(usable, F.nullif(F.try_element_at(parts, F.lit(-k)), F.lit("")))
        for k in range(1, n + 1)
    ]
    return _parts(found, trim)


def split_chained(c: str | Column, sep: str = ",", trim: bool = False) -> tuple[Column, Column, Column]:
    """(first, second, third) by successive first-separator cuts.

    ``rest`` drops everything up to and including the first ``sep`` and the
    character after it (empty text when there is no ``sep``); the second and
    third parts are :func:`split_first` of ``rest``.  ``trim`` drops the spaces
    around all three.
    """
    s = _col(c)
    first, _ = split_first(s, sep)
    pos = F.instr(s, sep)
    rest = F.when(pos > 0, F.substr(s, pos + F.lit(len(sep) + 1))).otherwise(
        F.when(s.isNotNull(), F.lit(""))
    )
    second, third = split_first(rest, sep)
    return tuple(_parts([first, second, third], trim))
