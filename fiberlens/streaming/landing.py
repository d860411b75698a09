"""Reading rows as they land, and tables that absorb micro-batch results idempotently.

Landing folders are read with a declared schema (never inferred from the stream) and
files are taken oldest first, so rows are processed in arrival order.

Streaming results are written as a changelog: every micro-batch overwrites its own
``batch_id=N`` folder with the groups it updated. A batch replayed after a stop writes
the same folder again, so the table never double counts. The current value of a key is
its row from the highest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TERMINATIONS_SCHEMA = StructType(
    [StructField("snapshot_date", DateType())]
    + [
        StructField(c, StringType())
        for c in (
            "street", "street_number", "complement", "apartment", "line_id", "project_id",
            "latitude", "longitude", "district", "central_office", "address_id", "unit_id",
        )
    ]
    + [StructField("free_ports", IntegerType()), StructField("loaded_at", TimestampType())]
)

LINE_PRODUCTS_SCHEMA = StructType(
    [
        StructField("service_id", StringType()),
        StructField("holder_tax_id", StringType()),
        StructField("holder_segment", StringType()),
        StructField("is_valid", IntegerType()),
        StructField("product_family", StringType()),
        StructField("download_speed", StringType()),
        StructField("period", DateType()),
        StructField("loaded_at", TimestampType()),
    ]
)


def read_landing(
    spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None, bytes_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files landing in ``path``, oldest first, in micro-batches of a number
    of files or of bytes. With bytes, many small files make few batches."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


class ChangelogTable:
    """Per-batch folders of updated groups; the latest batch wins per key.

    ``compact`` folds every batch up to the newest into one snapshot kept in a hidden
    ``_compacted/upto=N`` folder; readers then take that snapshot plus only the batch
    folders after N (pruned by partition), so reads stay bounded however long the
    stream has run. A batch at or before N replayed after a restart is already part of
    the snapshot and is ignored."""

    def __init__(self, spark: SparkSession, location: str, keys: Sequence[str]):
        self.spark = spark
        self.location = location.rstrip("/")
        self.keys = list(keys)

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{self.location}/batch_id={batch_id}")

    def _committed_children(self, folder: str, prefix: str) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(folder)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    found.append(int(name[len(prefix):]))
        return sorted(found)

    def _log(self, schema: StructType) -> DataFrame | None:
        values = [c for c in schema.fieldNames() if c not in self.keys]
        compactions = self._committed_children(f"{self.location}/_compacted", "upto=")
        upto = compactions[-1] if compactions else None
        parts = []
        if self._committed_children(self.location, "batch_id="):
            with_batch = StructType(schema.fields + [StructField("batch_id", LongType())])
            log = self.spark.read.schema(with_batch).parquet(self.location)
            if upto is not None:
                log = log.where(F.col("batch_id") > F.lit(upto))
            parts.append(log.select(*self.keys, *values, F.col("batch_id").cast("long")))
        if upto is not None:
            base = self.spark.read.schema(schema).parquet(f"{self.location}/_compacted/upto={upto}")
            parts.append(base.select(*self.keys, *values, F.lit(upto).cast("long").alias("batch_id")))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def current(self, schema: StructType) -> DataFrame:
        """The latest value of every key (an empty frame before the first batch)."""
        log = self._log(schema)
        if log is None:
            return self.spark.createDataFrame([], schema)
        values = [c for c in schema.fieldNames() if c not in self.keys]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("__v")
        )
        return latest.select(*self.keys, *[F.col(f"__v.{c}").alias(c) for c in values]).select(
            *schema.fieldNames()
        )

    def compact(self, schema: StructType) -> int | None:
        """Write the current state as the snapshot up to the newest committed batch;
        returns that batch id (None when there is nothing to compact)."""
        batches = self._committed_children(self.location, "batch_id=")
        if not batches:
            return None
        upto = batches[-1]
        self.current(schema).write.mode("overwrite").parquet(f"{self.location}/_compacted/upto={upto}")
        return upto


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
