"""Keep one row per group, chosen by a total order over the row's columns.

``row_number() == 1`` over a window lets Spark insert a partial group limit before the
shuffle, so each map task forwards at most one row per key: a key holding a third of
all rows costs one row per input partition in the exchange, not a third of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiberlens.functions.keys import premises_key

_RANK = "__rank"


def first_per_group(
    df: DataFrame, partition_by: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """The first row of each group, ordering ascending with NULLs last by ``order_by``.

    NULL group keys form one group. With every column in ``order_by`` the survivor is
    fully determined: ties are identical rows.
    """
    order = [F.col(c).asc_nulls_last() for c in order_by]
    window = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def dedup_by_line(df: DataFrame, order_by: Sequence[str], line: str = "line_id") -> DataFrame:
    """One row per line id."""
    return first_per_group(df, [line], order_by)


def dedup_by_premises(
    df: DataFrame,
    order_by: Sequence[str],
    composite_key: bool = False,
    address: str = "address_id",
    unit: str = "unit_id",
) -> DataFrame:
    """One row per premises.

    By default premises are grouped by their text key (address then unit, no separator),
    so colliding premises such as (1, 23) and (12, 3) keep a single row and all rows
    with a NULL id form one group. ``composite_key`` groups by the (address, unit) pair.
    """
    keys: list[Column | str] = [address, unit] if composite_key else [premises_key(address, unit)]
    return first_per_group(df, keys, order_by)
