"""Column expressions shared by the loads, the star build and the reports.

Every function here returns a ``pyspark.sql.Column`` built from built-in
Spark functions, so it stays inside whole-stage code generation.
"""

from playstar.functions.numeric import float_to_numeric
from playstar.functions.time import (
    calendar_parts,
    epoch_millis_to_timestamp,
    event_date,
    iso_week_text,
    weekday_sunday_zero,
)

__all__ = [
    "calendar_parts",
    "epoch_millis_to_timestamp",
    "event_date",
    "iso_week_text",
    "weekday_sunday_zero",
]
