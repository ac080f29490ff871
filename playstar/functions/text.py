"""Text helpers for matching names and parsing listener attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(s: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(_col(s), r"(?U)^\s+|\s+$", "")


def normalize_name(s: Column | str) -> Column:
    """Case- and blank-insensitive form of a name: trimmed, Unicode lower case."""
    return F.lower(trim_space(s))


def platform_of(user_agent: Column | str) -> Column:
    """Client operating system named in a user agent.

    The text inside the first pair of parentheses, up to its first ';',
    trimmed; null when there is no user agent or no parentheses.
    """
    ua = _col(user_agent)
    inside = F.regexp_extract(ua, r"\(([^)]*)\)", 1)
    return F.when(ua.rlike(r"\([^)]*\)"), trim_space(F.substring_index(inside, ";", 1)))


def city_of(location: Column | str) -> Column:
    """Text before the last comma of a location, trimmed; null without a comma."""
    loc = _col(location)
    return F.when(loc.contains(","), trim_space(F.regexp_extract(loc, r"^(.*),[^,]*$", 1)))


def state_of(location: Column | str) -> Column:
    """Text after the last comma of a location, trimmed; null without a comma."""
    loc = _col(location)
    return F.when(loc.contains(","), trim_space(F.substring_index(loc, ",", -1)))
