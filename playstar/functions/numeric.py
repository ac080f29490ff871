"""Numeric conversions applied when rows are inserted into the star tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def float_to_numeric(x: Column | str, scale: int = 0, precision: int = 18) -> Column:
    """Double to ``decimal(precision, scale)``, rounding half away from zero.

    The warehouse declares durations and coordinates as bare ``numeric``,
    which has scale 0: 213.5 becomes 214 and -0.5 becomes -1.
    """
    c = F.col(x) if isinstance(x, str) else x
    return c.cast(f"decimal({precision},{scale})")
