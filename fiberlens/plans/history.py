"""What held when: how long lines stayed at their premises, what they had under contract, and
the footprint of past days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fiberlens.functions.keys import lenient_int
from fiberlens.operators.relational import collect_sets, filter_valid
from fiberlens.plans.footprint import DAILY_FIBER_FOOTPRINT_SQL
from fiberlens.plans.oracle import sql_int, sql_set
from fiberlens.plans.publish import day_path, read_day
from fiberlens.rules import run_month
from fiberlens.sources.snapshots import latest_snapshot, newest_value_column
from fiberlens.sources.tables import Sources
from fiberlens.workspace import checkpoint_root

#: Sources of one month each: column with the month, and whether the day's own month counts
#: or the newest one before it.
MONTHLY_SOURCES = {
    "line_products": ("period", False), "product_holdings": ("period", False),
    "rival_presence": ("month", True), "company_segments": ("month", True),
}

#: Up to so many changed rows are found by broadcasting their digests, about 40 MB.
MOST_BROADCAST_DIGESTS = 1_000_000


def line_validity_periods(terminations: DataFrame) -> DataFrame:
    """From when to when each line was at which premises: a row for each unbroken run of
    snapshots (valid_from, valid_to, n_snapshots), and whether it lasts (is_current)."""
    dates = terminations.select("snapshot_date").where("snapshot_date is not null").distinct()
    # One row per snapshot of the table, however many rows it has.
    numbered = dates.select("snapshot_date", F.row_number().over(Window.orderBy("snapshot_date")).alias("number"))
    seen = terminations.where(F.length("line_id") > 0).select(
        "line_id", lenient_int("address_id").alias("address_id"), lenient_int("unit_id").alias("unit_id"), "snapshot_date"
    ).distinct()
    at = ["line_id", "address_id", "unit_id"]
    # Within an unbroken run, the snapshot's number and the row's own grow alike.
    run = F.col("number") - F.row_number().over(Window.partitionBy(*at).orderBy("number"))
    runs = seen.join(numbered, "snapshot_date").withColumn("run", run).groupBy(*at, "run").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"), F.count("*").alias("n_snapshots")
    )
    is_current = F.col("valid_to") == dates.select(F.max("snapshot_date")).scalar()
    return runs.select(*at, "valid_from", "valid_to", "n_snapshots", is_current.cast("int").alias("is_current"))


def contracts_at_snapshot(terminations: DataFrame, line_products: DataFrame) -> DataFrame:
    """What each occupied line had under contract at each snapshot: its product and speed sets
    of the latest period before the snapshot's month that has valid products of the line; NULL
    without one.

    Snapshots and contracts of a line are put in one order, and each snapshot takes the last
    contracts before it."""
    lines = terminations.where(F.length("line_id") > 0).select("line_id", "snapshot_date").distinct()
    sets = {"contracted_products": "product_family", "contracted_speeds": "download_speed"}
    contracts = collect_sets(filter_valid(line_products), ["service_id", "period"], sets)
    contract = F.struct("period", *sets)
    # On the same day snapshots come first: contracts count only from the next month on.
    events = contracts.select(F.col("service_id").alias("line_id"), F.col("period").alias("day"), F.lit(1).alias("kind"), contract.alias("contract"))
    events = events.unionByName(
        lines.select("line_id", F.trunc("snapshot_date", "month").alias("day"), F.lit(0).alias("kind"), "snapshot_date"), allowMissingColumns=True
    )
    before = Window.partitionBy("line_id").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = events.withColumn("latest", F.last("contract", ignorenulls=True).over(before))
    return latest.where("kind = 0").select("snapshot_date", "line_id", "latest.*")


def snapshot_days(terminations: DataFrame) -> list[dt.date]:
    """The snapshots of the inventory, oldest first."""
    return sorted(r[0] for r in terminations.select("snapshot_date").distinct().collect() if r[0])


def sources_as_of(sources: Sources, day: dt.date) -> Sources | None:
    """The sources as a run of ``day`` would have read them: that day's inventory snapshot, the
    newest contracts and holdings before its month, and its month's rivals and segments. None
    if one of these is missing."""
    month, frames = run_month(day), {"terminations": sources.terminations.where(F.col("snapshot_date") == F.lit(day))}
    for name, (column, own_month) in MONTHLY_SOURCES.items():
        rows = sources[name]
        if not own_month:
            newest = rows.where(F.col(column) < F.lit(month)).agg(F.max(column)).first()[0]
        else:
            newest = None if rows.where(F.col(column) == F.lit(month)).isEmpty() else month
        if newest is None:
            return None
        frames[name] = rows.where(F.col(column) == F.lit(newest))
    return Sources(sources.spark, sources.base, sources.fmt, sources.formats, sources.paths, {**sources.read(), **frames})


def sources_before_and_after_late_rows(sources: Sources, day: dt.date) -> tuple[Sources, Sources]:
    """The sources as they were at the end of ``day`` (UTC), and with the rows that landed later
    for the same inventory snapshot and contract period."""
    end = F.lit(dt.datetime.combine(day + dt.timedelta(1), dt.time(), dt.timezone.utc))
    before, after = {}, {}
    for name, column in (("terminations", "snapshot_date"), ("line_products", "period")):
        landed = sources[name].where(F.col("loaded_at") < end)
        before[name] = latest_snapshot(landed, column)
        after[name] = sources[name].where(F.col(column) == newest_value_column(landed, column))
    return tuple(
        Sources(sources.spark, sources.base, sources.fmt, sources.formats, sources.paths, {**sources.read(), **frames})
        for frames in (before, after)
    )


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that only one of two tables has, with ``change`` 'removed' or 'added'.
    NULLs are equal to each other.

    Tables are compared by 128-bit digests of their rows, so that rows that both have aren't
    shuffled. Both tables are read twice."""
    checkpoint_root(before.sparkSession)
    columns = [F.col(c) for c in before.columns]
    # A hash passes over NULLs, so it also takes in where they are.
    digest = {f"__digest_{k}": F.xxhash64(F.lit(k), *columns, *(c.isNull() for c in columns)) for k in range(2)}
    rows = before.withColumn("change", F.lit("removed")).unionByName(after.withColumn("change", F.lit("added"))).withColumns(digest)
    sides = rows.groupBy(*digest).agg(F.min("change").alias("change"), F.max("change").alias("other"))
    changed = sides.where(F.col("change") == F.col("other")).select(*digest).checkpoint()
    few = changed.count() <= MOST_BROADCAST_DIGESTS
    return rows.join(changed.hint("broadcast" if few else "merge"), list(digest), "left_semi").select("change", *before.columns).distinct()


def stored_day_counts(spark: SparkSession, base: str, days: dict[dt.date, bool]) -> DataFrame:
    """Per day: run_date and the stored rows, companies and lines; NULL for days that aren't
    stored (False in ``days``)."""
    none = spark.createDataFrame([(day,) for day, stored in days.items() if not stored], "run_date date")
    none = none.select("run_date", *(F.lit(None).cast("long").alias(c) for c in ("n_rows", "n_companies", "n_lines")))
    for day in (day for day, stored in days.items() if stored):
        counts = read_day(spark, base, day).agg(
            F.count("*").alias("n_rows"), F.countDistinct("tax_id10").alias("n_companies"),
            F.countDistinct(F.when(F.length("line_id") > 0, F.col("line_id"))).alias("n_lines"),
        )
        none = none.unionByName(counts.select(F.lit(day).alias("run_date"), "*"))
    return none


def is_stored(spark: SparkSession, base: str, day: dt.date) -> bool:
    """Whether the day's folder was written to its end."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(day_path(base, day), "_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


# Expected-result SQL (DuckDB) for the queries of this module.

LINE_VALIDITY_PERIODS_SQL = f"""
WITH d AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS k FROM (SELECT DISTINCT snapshot_date FROM terminations)),
s AS (
  SELECT DISTINCT line_id, {sql_int('address_id')} AS address_id, {sql_int('unit_id')} AS unit_id, snapshot_date, k
  FROM terminations JOIN d USING (snapshot_date) WHERE length(line_id) > 0
),
starts AS (
  SELECT s.*, k <> 1 + coalesce(lag(k) OVER w, -1) AS is_start FROM s WINDOW w AS (PARTITION BY line_id, address_id, unit_id ORDER BY k)
),
runs AS (SELECT *, sum(CAST(is_start AS INTEGER)) OVER (PARTITION BY line_id, address_id, unit_id ORDER BY k) AS run FROM starts)
SELECT line_id, address_id, unit_id, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to, count(*) AS n_snapshots,
       CAST(max(snapshot_date) = (SELECT max(snapshot_date) FROM terminations) AS INTEGER) AS is_current
FROM runs GROUP BY line_id, address_id, unit_id, run
"""

CONTRACTS_AT_SNAPSHOT_SQL = f"""
WITH l AS (SELECT DISTINCT snapshot_date, line_id FROM terminations WHERE length(line_id) > 0),
c AS (
  SELECT service_id, period, {sql_set('product_family')} AS contracted_products, {sql_set('download_speed')} AS contracted_speeds
  FROM line_products WHERE is_valid = 1 GROUP BY ALL
)
SELECT l.snapshot_date, l.line_id, c.period, c.contracted_products, c.contracted_speeds
FROM l LEFT JOIN c ON c.service_id = l.line_id AND c.period < date_trunc('month', l.snapshot_date)
QUALIFY row_number() OVER (PARTITION BY l.snapshot_date, l.line_id ORDER BY c.period DESC NULLS LAST) = 1
"""


def _sql_late_rows(late: bool) -> str:
    """The footprint over the rows landed by the run date, with or without later ones."""
    tables = ", ".join(
        f"""{name} AS (
  SELECT * FROM main.{name} WHERE {"true" if late else landed}
    AND {column} = (SELECT max({column}) FROM main.{name} WHERE {landed})
)"""
        for landed in ["loaded_at < TIMESTAMPTZ '2024-06-16 00:00:00+00'"]
        for name, column in (("terminations", "snapshot_date"), ("line_products", "period"))
    )
    return f"SELECT * FROM (WITH {tables} SELECT * FROM ({DAILY_FIBER_FOOTPRINT_SQL}))"


LATE_FOOTPRINT_CORRECTIONS_SQL = f"""
WITH published AS ({_sql_late_rows(False)}), corrected AS ({_sql_late_rows(True)})
SELECT 'added' AS change, * FROM (SELECT * FROM corrected EXCEPT SELECT * FROM published)
UNION ALL
SELECT 'removed', * FROM (SELECT * FROM published EXCEPT SELECT * FROM corrected)
"""
