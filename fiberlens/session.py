"""Session settings sized for the input.

The command line applies them before a job; the jobs themselves never change a session's
settings, so other callers compute and apply them here.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

MB = 1024 * 1024


def input_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Total stored size of ``paths`` (files or folders), read from file system
    metadata only."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        if fs.exists(hpath):
            total += fs.getContentSummary(hpath).getLength()
    return total


def scale_settings(
    total_bytes: int,
    partition_bytes: int = 256 * MB,
    min_partitions: int = 200,
) -> dict[str, str]:
    """Adaptive execution with coalescing and skew splitting (a join partition four times
    the target is split), file splits and advisory shuffle partitions of
    ``partition_bytes``, and an initial shuffle partition count of one per
    ``partition_bytes`` of input, but at least ``min_partitions``."""
    partitions = max(math.ceil(total_bytes / partition_bytes), min_partitions)
    size = f"{max(partition_bytes // MB, 1)}m"
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # A join partition four times the target size (and the median) is split.
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{max(4 * partition_bytes // MB, 1)}m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.shuffle.partitions": str(partitions),
    }


def apply_settings(spark: SparkSession, settings: Mapping[str, str], only_unset: bool = True) -> dict[str, str]:
    """Set ``settings`` on the session; with ``only_unset`` a value the caller already
    set explicitly is kept. Returns what was set."""
    applied = {}
    explicit = dict(spark.sparkContext.getConf().getAll())
    for key, value in settings.items():
        if only_unset and key in explicit:
            continue
        spark.conf.set(key, value)
        applied[key] = value
    return applied
