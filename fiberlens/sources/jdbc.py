"""Database reads and writes over JDBC with a bounded number of connections.

The connection options (``url``, ``driver``, ``user``, ``password`` …) are passed in by
the caller; nothing about a particular database is assumed beyond what Spark's JDBC
source supports.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(
    spark: SparkSession, options: Mapping[str, str], table: str, init_sql: str | None = None
) -> DataFrame:
    """Read ``table`` over one connection; ``init_sql`` runs on that connection first
    (it fires when an action reads the table)."""
    reader = spark.read.format("jdbc").options(**options).option("dbtable", table).option("numPartitions", 1)
    if init_sql:
        reader = reader.option("sessionInitStatement", init_sql)
    return reader.load()


def append_jdbc(df: DataFrame, options: Mapping[str, str], table: str, connections: int = 2) -> None:
    """Append rows over at most ``connections`` connections (one transaction each)."""
    (
        df.write.format("jdbc").options(**options).option("dbtable", table)
        .option("numPartitions", connections).mode("append").save()
    )


def execute_statement(spark: SparkSession, options: Mapping[str, str], sql: str) -> None:
    """Run one statement on a fresh connection from the driver (for maintenance calls
    such as a truncation procedure)."""
    jvm = spark.sparkContext._jvm
    if options.get("driver"):
        jvm.java.lang.Class.forName(options["driver"])
    props = jvm.java.util.Properties()
    for key in ("user", "password"):
        if options.get(key) is not None:
            props.setProperty(key, options[key])
    conn = jvm.java.sql.DriverManager.getConnection(options["url"], props)
    try:
        stmt = conn.createStatement()
        stmt.execute(sql)
        stmt.close()
    finally:
        conn.close()


def refresh_jdbc(
    df: DataFrame,
    options: Mapping[str, str],
    table: str,
    truncate_sql: str | None = None,
    connections: int = 2,
) -> None:
    """Empty ``table`` keeping its definition, then load ``df`` over at most
    ``connections`` connections.

    Pass a ``df`` that is already materialised (for instance read back from written
    files), so that the table is never left empty by a failing computation. With
    ``truncate_sql`` that statement empties the table before an append; otherwise
    Spark truncates it as part of an overwrite.
    """
    if truncate_sql:
        execute_statement(df.sparkSession, options, truncate_sql)
        append_jdbc(df, options, table, connections)
        return
    (
        df.write.format("jdbc").options(**options).option("dbtable", table)
        .option("numPartitions", connections).option("truncate", "true").mode("overwrite").save()
    )
