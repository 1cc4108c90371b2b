"""Copy the six stored tables to and from an external relational database over JDBC.

The dashboard of a deployment may read from a relational database instead of
Parquet. Export writes each table in parallel through Spark's JDBC sink (one
connection per partition, batched inserts); import reads each table back with the
declared schema, split into ranges of its numeric key where it has one, so large
tables are read by many tasks. The JDBC driver of the target database must be on
the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallypoint.schemas import TABLES
from rallypoint.sources.tables import conform_schema


def export_tables(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
                  mode: str = "overwrite", batch_size: int = 10000, partitions: int | None = None) -> None:
    """Write each table to ``url``; ``mode`` 'overwrite' replaces, 'append' adds rows."""
    for name, df in tables.items():
        out = conform_schema(df, name)
        if partitions:
            out = out.repartition(partitions)
        (out.write.mode(mode).option("batchsize", batch_size)
         .option("isolationLevel", "READ_COMMITTED")
         .jdbc(url, name, properties=properties))


def import_tables(spark: SparkSession, url: str, properties: dict[str, str],
                  partitions: int = 16) -> dict[str, DataFrame]:
    """Read the six tables from ``url`` with their declared schemas."""
    out = {}
    for name, spec in TABLES.items():
        reader_props = dict(properties)
        if name == "competitor_rankings":
            bounds = (spark.read.jdbc(url, f"(SELECT MIN(rank_id) AS lo, MAX(rank_id) AS hi FROM {name}) b",
                                      properties=reader_props).first())
            if bounds and bounds.lo is not None:
                df = spark.read.jdbc(url, name, column="rank_id", lowerBound=int(bounds.lo),
                                     upperBound=int(bounds.hi) + 1, numPartitions=partitions,
                                     properties=reader_props)
                out[name] = conform_schema(df, name)
                continue
        df = spark.read.jdbc(url, name, properties=reader_props)
        out[name] = conform_schema(df.select([F.col(c) for c in spec.columns]), name)
    return out
