"""Alerts for lines that have left the inventory.

A line tells nothing about its own absence: it is gone if the inventory's later snapshots
don't have it. So the lines seen are logged by snapshot as rows land, and once a snapshot
can't get further rows, the lines that have been missing up to it are found in a single
aggregation over the few snapshots that matter. Each snapshot's alerts are a folder of their
own, written once; a batch that is replayed after a stop finds it there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fiberlens.functions.keys import lenient_int
from fiberlens.streaming.landing import path_exists

#: Days without a line before it is alerted, and days that rows may land after their snapshot.
ABSENT_DAYS, LATE_DAYS = 14, 10

_SECONDS_PER_DAY = 86400
_SEEN = "line_id string, address_id int, unit_id int, batch_id long, snapshot_date date"
_ALERTS = "line_id string, last_seen date, alert_date date, address_id int, unit_id int"


def _place() -> list[Column]:
    """Fields that order premises by address and unit, NULLs last."""
    return [F.isnull("address_id").alias("no_address"), F.col("address_id"), F.isnull("unit_id").alias("no_unit"), F.col("unit_id")]


def _seen(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SEEN).parquet(f"{folder}/seen")


def _alert(spark: SparkSession, folder: str, absent_days: int, complete_before: dt.date | None) -> None:
    """Write the alerts of all snapshots before ``complete_before`` (None: of all) that have none yet."""
    if not path_exists(spark, f"{folder}/seen"):
        return
    # One date for each snapshot, read from the names of folders.
    snapshots = sorted(r[0] for r in _seen(spark, folder).select("snapshot_date").distinct().collect())
    for before, day in zip([None, *snapshots], snapshots, strict=False):
        if complete_before and day >= complete_before:
            break
        # Snapshots for which this is the first one late enough.
        due = [s for s in snapshots if s <= day - dt.timedelta(absent_days) and (before is None or s > before - dt.timedelta(absent_days))]
        target = f"{folder}/alerts/alert_date={day}"
        if not due or path_exists(spark, f"{target}/_SUCCESS"):
            continue
        lines = _seen(spark, folder).where(F.col("snapshot_date").between(F.lit(due[0]), F.lit(day)) & F.col("line_id").isNotNull())
        newest_first = F.struct((-F.unix_date("snapshot_date")).alias("age"), "snapshot_date", *_place())
        last = lines.groupBy("line_id").agg(F.min(newest_first).alias("last")).where(F.col("last.snapshot_date") <= F.lit(due[-1]))
        gone = last.select("line_id", F.col("last.snapshot_date").alias("last_seen"), "last.address_id", "last.unit_id")
        gone.write.mode("overwrite").parquet(target)


def watch_lines(
    rows: DataFrame, folder: str, checkpoint: str, absent_days: int = ABSENT_DAYS, late_days: int = LATE_DAYS, available_now: bool = True
) -> StreamingQuery:
    """Alert lines of the landing inventory ``rows`` that were in a snapshot, but in none after
    it up to the first one at least ``absent_days`` later.

    Rows must land in the order of their load days. Those loaded over ``late_days`` after their
    snapshot are ignored, so a snapshot is complete, and its alerts are written, when rows of a
    later day have landed. ``folder`` keeps the lines seen and the alerts."""
    spark = rows.sparkSession
    load_day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / _SECONDS_PER_DAY).cast("int"))  # in UTC

    def store(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("load_day", load_day)
        counted = dated.where(F.datediff("load_day", "snapshot_date") <= late_days).select(
            "snapshot_date", F.when(F.length("line_id") > 0, F.col("line_id")).alias("line_id"),
            lenient_int("address_id").alias("address_id"), lenient_int("unit_id").alias("unit_id"),
        )
        # Rows without a line leave one row for each snapshot, which tells that it exists.
        lines = counted.groupBy("snapshot_date", "line_id").agg(F.min(F.struct(*_place())).alias("place"))
        lines = lines.select("snapshot_date", "line_id", "place.address_id", "place.unit_id")
        lines.write.mode("overwrite").partitionBy("snapshot_date").parquet(f"{folder}/seen/batch_id={batch_id}")
        newest = dated.agg(F.max("load_day")).first()[0]
        if newest:
            _alert(spark, folder, absent_days, newest - dt.timedelta(late_days))

    writer = rows.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def end_watch(spark: SparkSession, folder: str, absent_days: int = ABSENT_DAYS) -> None:
    """Write the alerts that still wait for late rows; for when no more rows will land."""
    _alert(spark, folder, absent_days, None)


def vacated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts so far: the line, the snapshot that had it last, the one that it was missed
    in, and its smallest premises."""
    columns = [c.split()[0] for c in _ALERTS.split(", ")]
    if not path_exists(spark, f"{folder}/alerts"):
        return spark.createDataFrame([], _ALERTS)
    return spark.read.schema(_ALERTS).parquet(f"{folder}/alerts").select(*columns)
