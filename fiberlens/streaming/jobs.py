"""Incremental jobs over landing inventory and line product rows.

Every job keeps its progress and state in a checkpoint folder, so a stop at any point
followed by a restart resumes from the last committed micro-batch; sinks are written
so that replaying that batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from fiberlens.functions.status import render_set
from fiberlens.streaming.landing import TERMINATIONS_SCHEMA, ChangelogTable, path_exists

_SECONDS_PER_DAY = 86400

INVENTORY_FIELDS = tuple(f.name for f in TERMINATIONS_SCHEMA.fields if f.name != "loaded_at")


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


# ---------------------------------------------------------------------------------------
# Deduplicating ingest


def _earliest_copies(rows: DataFrame) -> DataFrame:
    """One row per group of rows equal in every column but ``loaded_at``, with its earliest."""
    return rows.groupBy(*INVENTORY_FIELDS).agg(F.min("loaded_at").alias("loaded_at"))


def ingest_inventory(
    rows: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Store landing inventory rows in ``table`` (Parquet partitioned by micro-batch and
    snapshot date), without the copies inside a batch.

    A batch reads nothing that is stored: ``read_ingested_inventory`` merges copies of
    different batches, so files may land in any order. A batch that is replayed after a
    stop replaces its folder. Late rows land in their own snapshot's partition.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        writer = _earliest_copies(batch).write.mode("overwrite").partitionBy("snapshot_date")
        writer.parquet(f"{table}/batch_id={batch_id}")

    writer = rows.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_ingested_inventory(spark: SparkSession, table: str) -> DataFrame:
    """The ingested inventory in source column order: one row per group of copies, with its
    earliest load time. A filter on the snapshot date prunes partitions."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], TERMINATIONS_SCHEMA)
    stored = spark.read.schema(TERMINATIONS_SCHEMA).parquet(table)
    return _earliest_copies(stored).select(*TERMINATIONS_SCHEMA.fieldNames())


# ---------------------------------------------------------------------------------------
# Running aggregates


def _log_distinct(rows: DataFrame, log: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Write each micro-batch's distinct rows to its own folder of ``log``. A batch that is
    replayed after a stop replaces its folder."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")

    writer = rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def _logged(spark: SparkSession, log: str, schema: str) -> DataFrame:
    """The distinct rows of all batches in ``log``."""
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, log):
        return empty
    return spark.read.schema(schema).parquet(log).select(empty.columns).distinct()  # without the batch number


def line_occupancy(rows: DataFrame, log: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Log the occupied lines of each (snapshot, central office) as they land.

    The result is a union of sets, so batches need no state of each other, and a row that
    lands however late still counts for its own snapshot."""
    line = F.when(F.length("line_id") > 0, F.col("line_id")).alias("line_id")
    return _log_distinct(rows.select("snapshot_date", "central_office", line), log, checkpoint, available_now)


def current_line_occupancy(spark: SparkSession, log: str) -> DataFrame:
    """Distinct occupied lines per (snapshot, central office) logged so far; an office whose
    rows carry no line counts 0."""
    lines = _logged(spark, log, "snapshot_date date, central_office string, line_id string")
    return lines.groupBy("snapshot_date", "central_office").agg(F.count("line_id").alias("n_lines"))


def contract_sets(rows: DataFrame, log: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Log the valid product families of each (period, service line) as they land."""
    valid = rows.where(F.col("is_valid") == 1).select("period", "service_id", "product_family")
    return _log_distinct(valid, log, checkpoint, available_now)


def current_contract_sets(spark: SparkSession, log: str) -> DataFrame:
    """The rendered set of valid product families per (period, service line) logged so far."""
    families = _logged(spark, log, "period date, service_id string, product_family string")
    sets = families.groupBy("period", "service_id").agg(F.collect_set("product_family").alias("families"))
    return sets.select("period", "service_id", render_set("families").alias("contracted_products"))


ONTIME_COUNTS_SCHEMA = StructType(
    [
        StructField("snapshot_date", DateType()),
        StructField("district", StringType()),
        StructField("n_rows", LongType()),
    ]
)


def ontime_termination_counts(
    rows: DataFrame, log: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Rows per (snapshot, district) that landed on the snapshot's own UTC day; rows
    landing later are dropped before counting, whatever the arrival order."""
    load_day = F.floor(F.unix_seconds(F.col("loaded_at")) / _SECONDS_PER_DAY)
    on_time = rows.where(load_day == F.unix_date(F.col("snapshot_date")))
    counts = on_time.groupBy("snapshot_date", "district").agg(F.count(F.lit(1)).alias("n_rows"))
    table = ChangelogTable(rows.sparkSession, log, ["snapshot_date", "district"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()
