"""Publishing the daily footprint to dated files, a catalog table and a database table.

Order of a run: the footprint is computed once and written to the run date's folder;
the catalog table is recreated over all stored days; then the database table is
refreshed from the written folder. Reading the database load back from the committed
files cuts the lineage, so a lost executor during the load recomputes nothing, and all
three stores hold exactly the same rows. The three stores are not updated atomically:
a rerun of the day repeats every step and converges to the same state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiberlens.plans.footprint import DAILY_FIBER_FOOTPRINT_SQL
from fiberlens.sources.jdbc import refresh_jdbc, scan_jdbc

PARTITION_COLUMNS = ("year", "month", "day")


def day_partition(as_of: dt.date) -> dict[str, str]:
    """Zero-padded partition values of a run date."""
    return {"year": f"{as_of.year:04d}", "month": f"{as_of.month:02d}", "day": f"{as_of.day:02d}"}


def day_path(base: str, as_of: dt.date) -> str:
    """``<base>/year=YYYY/month=MM/day=DD``."""
    p = day_partition(as_of)
    return f"{base.rstrip('/')}/year={p['year']}/month={p['month']}/day={p['day']}"


def write_daily_snapshot(df: DataFrame, base: str, as_of: dt.date, files: int | None = None) -> str:
    """Replace the run date's folder with ``df`` as Parquet; other days are untouched.
    An empty ``df`` leaves the day empty. ``files`` fixes the number of files written."""
    path = day_path(base, as_of)
    out = df.repartition(files) if files else df
    out.write.mode("overwrite").parquet(path)
    return path


def read_day(spark: SparkSession, base: str, as_of: dt.date) -> DataFrame:
    """The rows stored for one run date."""
    return spark.read.parquet(day_path(base, as_of))


def _ddl(schema: Sequence[tuple[str, str]]) -> str:
    return ",\n  ".join(f"`{name}` {data_type.upper()}" for name, data_type in schema)


def register_external_table(
    spark: SparkSession, table: str, schema: Sequence[tuple[str, str]], base: str
) -> None:
    """Drop and recreate a Parquet table over ``base``, partitioned by year, month and day
    strings. Dropping the table keeps the stored files."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    partitions = ", ".join(f"`{p}` STRING" for p in PARTITION_COLUMNS)
    spark.sql(
        f"CREATE TABLE {table} (\n  {_ddl(schema)},\n  {partitions}\n) USING parquet "
        f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION '{base}'"
    )


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Make every stored day folder visible as a partition of ``table``."""
    spark.catalog.recoverPartitions(table)


def catalog_day(spark: SparkSession, table: str, as_of: dt.date) -> DataFrame:
    """Rows of ``table`` in the run date's partition (partition pruning on strings)."""
    p = day_partition(as_of)
    cond = (F.col("year") == p["year"]) & (F.col("month") == p["month"]) & (F.col("day") == p["day"])
    return spark.table(table).where(cond)


def publish_footprint(
    spark: SparkSession,
    footprint: DataFrame,
    schema: Sequence[tuple[str, str]],
    base: str,
    table: str,
    jdbc_options: Mapping[str, str] | None,
    jdbc_table: str | None,
    as_of: dt.date,
    truncate_sql: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Publish one day's footprint and return, per store, the rows read back:
    (store, run_date, row_count)."""
    write_daily_snapshot(footprint, base, as_of, files)
    register_external_table(spark, table, schema, base)
    recover_partitions(spark, table)
    stored = read_day(spark, base, as_of)
    counts = [("files", stored.count()), ("catalog", catalog_day(spark, table, as_of).count())]
    if jdbc_options is not None and jdbc_table is not None:
        refresh_jdbc(stored, jdbc_options, jdbc_table, truncate_sql=truncate_sql)
        counts.append(("database", scan_jdbc(spark, jdbc_options, jdbc_table).count()))
    rows = [(store, as_of, int(n)) for store, n in counts]
    return spark.createDataFrame(rows, "store string, run_date date, row_count bigint")


# Expected-result SQL (DuckDB) for the publication queries at the default run date:
# each store reads back exactly the distinct footprint rows of the day.

WRITE_DAY_PARTITION_SQL = DAILY_FIBER_FOOTPRINT_SQL

REGISTER_FOOTPRINT_TABLE_SQL = f"""
SELECT *, '2024' AS year, '06' AS month, '15' AS day FROM ({DAILY_FIBER_FOOTPRINT_SQL})
"""

PUBLISH_FOOTPRINT_DAY_SQL = f"""
WITH f AS ({DAILY_FIBER_FOOTPRINT_SQL})
SELECT 'files' AS store, DATE '2024-06-15' AS run_date, count(*) AS row_count FROM f
UNION ALL
SELECT 'catalog', DATE '2024-06-15', count(*) FROM f
"""
