"""Generic casts, filters, aggregates and set operations used by the footprint."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiberlens.functions.keys import lenient_decimal, lenient_int
from fiberlens.functions.status import collect_rendered_set


def cast_lenient(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast text columns to int, decimal(24,20) or date; bad or overflowing values
    become NULL instead of failing the job."""
    out = {}
    for name, data_type in types.items():
        if data_type == "int":
            out[name] = lenient_int(name)
        elif data_type.startswith("decimal"):
            out[name] = lenient_decimal(name, data_type)
        else:
            out[name] = F.col(name).try_cast(data_type)
    return df.withColumns(out)


def filter_valid(df: DataFrame, flag: str = "is_valid") -> DataFrame:
    """Rows whose validity flag equals 1; 0 and NULL are dropped."""
    return df.where(F.col(flag) == 1)


def split_blank_key(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows with a non-empty key, rows with key exactly ''). A NULL key is in neither;
    a key of spaces counts as non-empty."""
    return df.where(F.length(key) != 0), df.where(F.col(key) == "")


def filter_target_segments(df: DataFrame, segments: Sequence[str], column: str = "segment") -> DataFrame:
    """Rows whose segment is exactly one of ``segments`` (case and spaces matter)."""
    return df.where(F.col(column).isin(*segments))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def collect_sets(df: DataFrame, keys: Sequence[str], values: Mapping[str, str]) -> DataFrame:
    """Per group, each value column's distinct non-NULL values rendered as '[a, b]'
    (sorted, '[]' when only NULLs): ``{output_name: value column}``."""
    aggs = [collect_rendered_set(src).alias(out) for out, src in values.items()]
    return df.groupBy(*keys).agg(*aggs)
