"""Choosing which snapshot of a dated source a run reads.

Two layouts are supported. A table with a date column (``snapshot_date``, ``period``,
``month``) is narrowed by a filter on that column: the newest value is a scalar
subquery that Spark evaluates when the query runs and pushes into the Parquet scan as
a runtime filter, so the plan stays lazy and the scan still skips other snapshots.
The run month is a literal filter; its presence check is a scalar-subquery guard that
fails the query when the month is absent. A folder of snapshot directories is narrowed
by listing the directories and reading only the chosen one.

Only single values ever reach the driver, never table data.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiberlens.rules import run_month


class SnapshotNotFoundError(LookupError):
    """The requested snapshot is absent."""


def newest_values(df: DataFrame, column: str, n: int = 1) -> list:
    """The ``n`` greatest distinct non-NULL values of ``column``, newest first.

    Only the distinct values of one column are shuffled (a handful of dates), and at
    most ``n`` of them reach the driver.
    """
    rows = (
        df.select(column)
        .where(F.col(column).isNotNull())
        .distinct()
        .orderBy(F.col(column).desc())
        .limit(n)
        .collect()
    )
    return [r[0] for r in rows]


def newest_value_column(df: DataFrame, column: str):
    """The greatest value of ``column`` as a lazily evaluated scalar subquery."""
    return df.select(F.max(column)).scalar()


def latest_snapshot(df: DataFrame, column: str) -> DataFrame:
    """Rows of the newest snapshot: ``column`` equal to its greatest value. A table
    without snapshots gives no rows. Rows without that column were read from a snapshot's
    own folder, and are all of it."""
    if column not in df.columns:
        return df
    return df.where(F.col(column) == newest_value_column(df, column))


def latest_two_snapshots(df: DataFrame, column: str):
    """(newest, previous) values of ``column``; previous is None with one snapshot."""
    values = newest_values(df, column, 2)
    if not values:
        raise SnapshotNotFoundError(f"no {column} value to choose a snapshot from")
    return values[0], (values[1] if len(values) > 1 else None)


def run_month_rows(df: DataFrame, column: str, as_of: dt.date, source: str = "source") -> DataFrame:
    """Rows of the run date's month; the query fails when that month is absent.

    The month is a literal filter pushed into the scan. The guard is a scalar
    subquery counting the month's rows (with the same pushed filter) that raises an
    error instead of yielding 1 when there are none; it runs once per query. Rows without
    that column were read from the month's own folder, and are all of it.
    """
    if column not in df.columns:
        return df
    month = run_month(as_of)
    rows = df.where(F.col(column) == F.lit(month))
    message = f"{source} has no rows for month {month.isoformat()}"
    guard = rows.select(
        F.when(F.count(F.lit(1)) > 0, F.lit(1)).otherwise(F.raise_error(F.lit(message)))
    ).scalar()
    return rows.where(guard == F.lit(1))



# ---------------------------------------------------------------------------------------
# Directory layouts


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def child_directories(spark: SparkSession, base: str) -> list[str]:
    """Names of the visible child directories of ``base`` (names starting with '_' or
    '.' are skipped, as Spark skips them when reading)."""
    fs, hpath = _hadoop_fs(spark, base)
    if not fs.exists(hpath):
        raise SnapshotNotFoundError(f"snapshot folder {base} does not exist")
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            names.append(name)
    return names


def _sort_key(name: str):
    # 'month=9' < 'month=10': compare all-digit values as numbers, other text as text.
    value = name.split("=", 1)[-1]
    parts = re.split(r"(\d+)", value)
    return [(0, int(p)) if p.isdigit() else (1, p) for p in parts if p != ""]


def newest_directory(spark: SparkSession, base: str) -> str:
    """Path of the child directory of ``base`` whose name sorts last (numbers compared
    as numbers)."""
    names = child_directories(spark, base)
    if not names:
        raise SnapshotNotFoundError(f"snapshot folder {base} has no snapshot directories")
    return f"{base.rstrip('/')}/{max(names, key=_sort_key)}"


def scan_latest_snapshot(spark: SparkSession, base: str, fmt: str = "parquet", depth: int = 1) -> DataFrame:
    """Read only the newest snapshot directory of ``base``, descending ``depth`` levels
    (``depth=2`` picks the newest year, then the newest month inside it)."""
    path = base
    for _ in range(depth):
        path = newest_directory(spark, path)
    return spark.read.format(fmt).option("basePath", path).load(path)


def scan_latest_nested_snapshot(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """Read the newest year directory's newest month directory."""
    return scan_latest_snapshot(spark, base, fmt, depth=2)


def run_month_path(base: str, as_of: dt.date) -> str:
    """``<base>/year=YYYY/month=MM`` for the run date (month zero-padded)."""
    return f"{base.rstrip('/')}/year={as_of.year:04d}/month={as_of.month:02d}"


def scan_run_month(spark: SparkSession, base: str, as_of: dt.date, fmt: str = "parquet") -> DataFrame:
    """Read the run month's partition folder, including any sub-partitions below it;
    fails when the month is absent."""
    path = run_month_path(base, as_of)
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        raise SnapshotNotFoundError(f"no partition for month {as_of:%Y-%m} under {base}")
    return spark.read.format(fmt).load(path)
