"""Generated keys.

``assign_ordered_ids`` numbers rows densely in a total order without funnelling
them through one task: a range-partitioned sort spreads the rows, each row
records its partition and position in it, the result is stored in the
shared checkpoint folder (so counts and rows come from the same frozen data,
even after executor loss), and a tiny per-partition offset table, one row per
partition, is broadcast back.  ``running_totals`` adds up amounts in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstar.session import stored

_PART = "__part"
_POS = "__pos"


def ascending_nulls_first(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def _in_order(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """The sorted rows, stored with their partition and their position in it."""
    return stored(df.orderBy(*ascending_nulls_first(order_by)).select(
        "*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_POS)), "ordered")


def _before_partition(tagged: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """For every partition, the ``sums`` over all partitions before it."""
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return tagged.groupBy(_PART).agg(*(value.alias(name) for name, value in sums.items())).select(
        _PART, *(F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name) for name in sums))


def running_totals(df: DataFrame, order_by: Sequence[str], amounts: dict[str, str]) -> DataFrame:
    """Add columns with the sum of an amount over all rows before: ``amounts`` maps their names to the amounts'."""
    tagged = _in_order(df, order_by)
    offsets = _before_partition(tagged, {f"{name}_offset": F.sum(amount) for name, amount in amounts.items()})
    before = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.select("*", *(F.coalesce(F.sum(amount).over(before), F.lit(0)).alias(name) for name, amount in amounts.items()))
    return local.join(F.broadcast(offsets), _PART).select(
        *df.columns, *((F.col(name) + F.col(f"{name}_offset")).alias(name) for name in amounts))


def assign_ordered_ids(df: DataFrame, order_by: Sequence[str], id_col: str,
                       start: int | Column = 0, step: int = 1) -> DataFrame:
    """Add ``id_col = start + step * position`` where position is 0-based in ``order_by``.

    Ties must be identical rows for the numbering to be fully determined; the
    order uses ascending values with NULLs first and text by code point.
    The id column is placed first.
    """
    cols = df.columns
    tagged = _in_order(df, order_by)
    offsets = _before_partition(tagged, {"__offset": F.count(F.lit(1))})
    local_pos = F.col(_POS) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    start_col = start if isinstance(start, Column) else F.lit(start)
    new_id = (start_col.cast("bigint") + F.lit(step) * (F.col("__offset") + local_pos)).alias(id_col)
    return tagged.join(F.broadcast(offsets), _PART).select(new_id, *cols)


def with_row_identity(df: DataFrame, prefix: str) -> tuple[DataFrame, list[str]]:
    """Attach where each row was stored (file hash, row index) when it comes from files.

    Identical copies of a record are otherwise indistinguishable; their
    storage position is a deterministic tie-breaker that lets a sort spread
    even a very large group of copies over many tasks.  Rows that do not come
    straight from files get no extra columns.
    """
    names = [f"{prefix}_file", f"{prefix}_row"]
    try:
        out = df.select("*", F.xxhash64(F.col("_metadata.file_path")).alias(names[0]),
                        F.col("_metadata.row_index").alias(names[1]))
        out.schema
    except AnalysisException:
        return df, []
    return out, names


def assign_unique_ids(df: DataFrame, id_col: str, start: int | Column = 0) -> DataFrame:
    """Unique non-negative ids with no order guarantee and no extra pass."""
    start_col = start if isinstance(start, Column) else F.lit(start)
    return df.select((start_col.cast("bigint") + F.monotonically_increasing_id()).alias(id_col), "*")
